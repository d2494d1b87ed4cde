"""Compare ticket prices and sales with those of rival cinemas.

``shows`` holds show listings, and ``comparison_sets`` maps each own cinema to the cinemas it is compared with. A
rival can belong to many sets, so shows are pre-aggregated per cinema before the join wherever the result allows it.
"""

from collections.abc import Mapping
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import matches_filters, all_not_null
from showtally.functions.ratios import safe_divide
from showtally.functions.times import (
    calendar_date,
    format_time_of_day,
    epoch_hour,
    minutes,
)
from showtally.operators.competitors import OWN, RIVAL
from showtally.operators.paging import (
    PAGE_SIZE,
    ascending,
    count_matches,
    first_n_per_group,
    paginate,
    page_offset,
)
from showtally.operators.screenings import total
from showtally.operators.tuning import prepare_for_skew_join

SHOW_COLUMNS = (
    "movie_name",
    "show_date",
    "show_time",
    "price",
    "sold_count",
    "hall_name",
    "seats",
    "version",
)

# Search result columns. They also break ties, in this order, between shows with the same start time.
SEARCH_COLUMNS = (
    "compete_cinema_code",
    "show_time",
    "movie_name",
    "hall_name",
    "version",
    "price",
    "sold_count",
    "seats",
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _when_relation(relation: str, column: str) -> Column:
    return F.when(F.col("compete_relation") == relation, F.col(column))


def select_comparison_columns(shows: DataFrame) -> DataFrame:
    """Deduplicate shows on ``compete_cinema_code`` and ``SHOW_COLUMNS``, keeping the latest ``pulled_at``."""
    with_show_time = shows.withColumn("show_time", format_time_of_day("show_ts"))
    grouped = with_show_time.groupBy(
        F.col("cinema_code").alias("compete_cinema_code"), *SHOW_COLUMNS
    )
    return grouped.agg(F.max("pulled_at").alias("pulled_at"))


def price_comparison(edges: DataFrame, comparison_shows: DataFrame) -> DataFrame:
    """Join each edge to the shows of its ``compete_cinema_code``, keeping unmatched edges with null show columns.

    This is equivalent to a left join, but Spark can split a skewed key on both sides only in an inner join. Both
    inputs are read twice, so they should be cached or materialized.
    """
    cinemas_with_shows = prepare_for_skew_join(
        comparison_shows.select("compete_cinema_code").distinct()
    )
    unmatched = edges.join(cinemas_with_shows, "compete_cinema_code", "left_anti")
    matched = edges.join(comparison_shows, "compete_cinema_code").select(
        *edges.columns, *SHOW_COLUMNS, "pulled_at"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def compute_price_freshness(comparison: DataFrame, as_of: date | None) -> DataFrame:
    """Return the load date, show count, latest pull time and age in days per cinema pair in the stored comparison."""
    pairs = comparison.groupBy(
        "own_code", "compete_cinema_code", "compete_relation", "fetch_date"
    )
    pair_stats = pairs.agg(
        F.count("show_date").alias("shows"), F.max("pulled_at").alias("pulled_at")
    )
    return pair_stats.withColumn(
        "age_days", F.datediff(F.lit(as_of).cast("date"), calendar_date("pulled_at"))
    )


def search_prices(
    edges: DataFrame,
    comparison_shows: DataFrame,
    cinema: str | None = None,
    show_date: date | None = None,
    film: str | None = None,
    begin: time | None = None,
    end: time | None = None,
    relation: str | None = None,
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of matching shows per own cinema, ordered by start time.

    The stored comparison can be passed as both inputs. ``cinema`` is an own cinema's code, and both time bounds
    are inclusive. Omitted filters match all rows. Without a date, the result includes a ``show_date`` column and
    is sorted by it first. Each rival's shows are counted and pruned to those that could appear on the page before
    the join fans them out to the cinemas that share that rival.
    """
    matches = comparison_shows.filter(
        all_not_null("show_time")
        & matches_filters(show_date=show_date, movie_name=film)
    )
    if begin is not None:
        matches = matches.filter(F.col("show_time") >= begin.isoformat("seconds"))
    if end is not None:
        matches = matches.filter(F.col("show_time") <= end.isoformat("seconds"))
    date_columns = [] if show_date else ["show_date"]
    order = ascending(*date_columns, "show_time")

    shows = matches.select(*date_columns, *SEARCH_COLUMNS).distinct()
    rival_key = ["compete_cinema_code"]
    tie_breakers = ascending(*SEARCH_COLUMNS)
    earliest_shows = first_n_per_group(
        shows, rival_key, [*order, *tie_breakers], page_offset(page, size) + size
    )
    pairs = (
        edges.filter(matches_filters(own_code=cinema, compete_relation=relation))
        .select("own_code", *rival_key)
        .distinct()
    )
    pair_counts = pairs.join(
        prepare_for_skew_join(count_matches(shows, rival_key)), rival_key
    )
    totals = pair_counts.groupBy("own_code").agg(total("total").alias("total"))
    candidates = pairs.join(prepare_for_skew_join(earliest_shows), rival_key).select(
        "own_code", *shows.columns
    )
    return paginate(candidates, order, page, size, ["own_code"], totals)


def list_priced_films(comparison_sets: DataFrame, shows: DataFrame) -> DataFrame:
    """Return the distinct raw titles on sale at each own cinema or its rivals, per date."""
    titles = (
        shows.filter(all_not_null("movie_name"))
        .select("cinema_code", "show_date", "movie_name")
        .distinct()
    )
    return (
        comparison_sets.join(titles, "cinema_code")
        .select("own_code", "show_date", "movie_name")
        .distinct()
    )


def compute_rival_price_gap(comparison_sets: DataFrame, shows: DataFrame) -> DataFrame:
    """Compare each cinema's average ticket price with its rivals', for each film that both offer on a date."""
    per_cinema = (
        shows.filter(all_not_null("movie_name") & (F.col("price") > 0))
        .groupBy("cinema_code", "show_date", "movie_name")
        .agg(
            F.count("*").alias("shows"),
            F.sum("price").alias("asked"),
            F.min("price").alias("lowest"),
        )
    )
    show_counts = {
        relation: F.sum(_when_relation(relation, "shows")) for relation in (OWN, RIVAL)
    }
    return (
        comparison_sets.join(per_cinema, "cinema_code")
        .groupBy("own_code", "show_date", "movie_name")
        .agg(
            *[
                count.alias(f"{relation}_shows")
                for relation, count in show_counts.items()
            ],
            *[
                safe_divide(F.sum(_when_relation(relation, "asked")), count).alias(
                    f"{relation}_avg_price"
                )
                for relation, count in show_counts.items()
            ],
            F.min(_when_relation(RIVAL, "lowest")).alias("rival_min_price"),
        )
        .filter(all_not_null("own_shows", "rival_shows"))
        .withColumn("price_index", safe_divide("own_avg_price", "rival_avg_price"))
    )


def undercut_shows(
    comparison_sets: DataFrame, shows: DataFrame, within_hours: int = 1
) -> DataFrame:
    """Return own shows for which a rival offers the same film and version at a lower price within ``within_hours``.

    The range join uses time buckets twice as wide as the tolerance. Each show's time range then spans exactly two
    buckets, so it is joined only to the rival shows in those buckets instead of the rival's whole schedule.
    """
    product_key = ["movie_id", "version"]
    offers = (
        shows.filter(all_not_null("cinema_code", *product_key) & (F.col("price") > 0))
        .groupBy("cinema_code", *product_key, "show_ts")
        .agg(F.min("price").alias("price"))
    )
    range_start, range_end = (
        F.col("show_ts") + minutes(sign * 60 * within_hours) for sign in (-1, 1)
    )

    def time_bucket(timestamp: Column) -> Column:
        return F.floor(epoch_hour(timestamp) / (2 * within_hours))

    own_offers = (
        offers.withColumnRenamed("cinema_code", "own_code")
        .join(comparison_sets.filter(F.col("compete_relation") == RIVAL), "own_code")
        .withColumn(
            "slot", F.explode(F.array(time_bucket(range_start), time_bucket(range_end)))
        )
    )
    rival_offers = offers.withColumn(
        "slot", time_bucket(F.col("show_ts"))
    ).withColumnsRenamed({"show_ts": "their_ts", "price": "their_price"})
    return (
        own_offers.join(rival_offers, ["cinema_code", *product_key, "slot"])
        .filter(
            F.col("their_ts").between(range_start, range_end)
            & (F.col("their_price") < F.col("price"))
        )
        .groupBy("own_code", *product_key, "show_ts", "price")
        .agg(
            F.count("*").alias("cheaper_offers"),
            F.min("their_price").alias("best_price"),
            F.min(F.struct("their_price", "cinema_code"))["cinema_code"].alias(
                "best_rival"
            ),
        )
    )


def compute_rival_market_share(
    comparison_sets: DataFrame, shows: DataFrame
) -> DataFrame:
    """Compute each cinema's share and rank of tickets sold within its comparison set, per date."""
    aggregates = [total("sold_count").alias("sold"), total("seats").alias("seats")]
    sales = shows.groupBy("cinema_code", "show_date").agg(*aggregates)
    own_sales = sales.toDF("own_code", "show_date", "own_sold", "own_seats")
    return (
        comparison_sets.join(sales, "cinema_code")
        .join(prepare_for_skew_join(own_sales), ["own_code", "show_date"], "left")
        .fillna(0, ["own_sold", "own_seats"])
        .groupBy("own_code", "show_date")
        .agg(
            F.count("*").alias("cinemas"),
            F.max("own_sold").alias("own_sold"),
            F.sum("sold").alias("market_sold"),
            F.max("own_seats").alias("own_seats"),
            F.sum("seats").alias("market_seats"),
            safe_divide(F.max("own_sold"), F.sum("sold")).alias("sold_share"),
            (F.count_if(F.col("sold") > F.col("own_sold")) + 1).alias("sold_rank"),
        )
    )


def compute_price_quantiles(
    shows: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    sketch_size: int = 4096,
) -> DataFrame:
    """Compute approximate price quantiles per film and date. Each quantile is an observed price.

    Tasks shuffle KLL sketches of integer cents, so widely shown films cause no skew and no price is rounded.
    Ranks are exact for up to ``sketch_size`` shows. Beyond that, the rank error is probabilistic, and at most
    about 0.1% with the default size.
    """
    priced_shows = shows.filter(all_not_null("movie_name") & (F.col("price") > 0))
    sketch = F.kll_sketch_agg_bigint((F.col("price") * 100).cast("long"), sketch_size)
    sketches = priced_shows.groupBy("movie_name", "show_date").agg(
        F.count("*").alias("shows"), sketch.alias("sketch")
    )

    def price_quantile(rank: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(rank)))
        return (cents.cast("decimal(19,0)") / 100).cast(shows.schema["price"].dataType)

    return sketches.withColumns(
        {name: price_quantile(rank) for name, rank in quantiles.items()}
    ).drop("sketch")
