"""Performance trends and comparisons for films, formats and cinema schedules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_of, all_not_null
from showtally.functions.ratios import safe_divide
from showtally.functions.times import business_date, is_weekend, week_start
from showtally.functions.titles import extract_title_format
from showtally.operators.screenings import (
    MEASURES,
    SLOT_KEY,
    measure_aggregates,
    sum_money,
    sum_by_title,
    total,
    with_film,
)
from showtally.operators.shares import sum_by_area
from showtally.operators.venues import GEO_COLUMNS, LEVELS, enrich_venue, in_level
from showtally.schemas import MONEY_SUM

CITY = LEVELS["city"]

MIN_STREAK_DAYS = 3

# A HyperLogLog sketch has 2 ** SKETCH_BITS registers, which gives a standard error of about 1%.
SKETCH_BITS = 13


def compute_weekly_film_share(
    screenings: DataFrame, venues: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Compute each film's revenue share, rank and cumulative revenue per city and week."""
    weekly_df = screenings.filter(all_not_null("film_raw")).withColumn(
        "week_start", week_start("op_date")
    )
    city_totals = sum_by_area(
        sum_by_title(weekly_df, aliases, ["week_start", "pos_cinema"]),
        venues,
        "city",
        ["week_start"],
    )
    city_week_window = Window.partitionBy(*CITY, "week_start")
    cumulative_window = Window.partitionBy(*CITY, "film").orderBy("week_start")
    return city_totals.select(
        *CITY,
        "week_start",
        "film",
        *MEASURES,
        (safe_divide("bo", F.sum("bo").over(city_week_window)) * 100).alias(
            "bo_percent"
        ),
        F.row_number()
        .over(city_week_window.orderBy(F.desc("bo"), "film"))
        .alias("bo_rank"),
        F.sum("bo").over(cumulative_window).cast(MONEY_SUM).alias("running_bo"),
    )


def find_overscheduled_streaks(
    film_totals: DataFrame, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Find runs of consecutive days on which a film's share of a cinema's screenings exceeded its revenue share.

    ``film_totals`` has one row per ``op_date``, ``pos_cinema`` and film. Shares are compared by
    cross-multiplying decimals, so rounding errors cannot flag equal shares as overscheduled.
    """
    cinema_day_window = Window.partitionBy("pos_cinema", "op_date")
    total_bo, total_sessions = (
        F.sum(name).over(cinema_day_window) for name in ("bo", "session")
    )
    is_overscheduled = (total_bo > 0) & (
        F.col("bo") * total_sessions < total_bo * F.col("session")
    )
    row_num = F.row_number().over(
        Window.partitionBy("pos_cinema", "film").orderBy("op_date")
    )
    return (
        film_totals.filter(all_not_null("pos_cinema"))
        .withColumn("overscheduled", is_overscheduled)
        .filter("overscheduled")
        .withColumn("streak", F.unix_date("op_date") - row_num)
        .groupBy("pos_cinema", "film", "streak")
        .agg(
            F.min("op_date").alias("first_date"),
            F.max("op_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            total("session").alias("session"),
            sum_money("bo").alias("bo"),
        )
        .filter(F.col("days") >= min_days)
        .drop("streak")
    )


def compute_city_mix_distance(cinema_totals: DataFrame) -> DataFrame:
    """Compute the total variation distance between each cinema's screening mix and its city's (0 means identical).

    Half the sum of absolute share differences equals the sum of the positive differences. Films that a cinema
    does not show add nothing to that sum, so only the films it shows are joined to the city totals.
    """
    city_day_key = ["op_date", *CITY]
    cinema_df = (
        cinema_totals.filter(all_not_null("city", "film"))
        .select("op_date", *GEO_COLUMNS, "film", "session")
        .alias("own")
    )
    city_window = Window.partitionBy(*city_day_key)
    city_df = (
        cinema_df.groupBy(*city_day_key, "film")
        .agg(F.sum("session").alias("in_city"))
        .withColumns(
            {
                "city_total": F.sum("in_city").over(city_window),
                "city_films": F.count("*").over(city_window),
            }
        )
        .alias("town")
    )
    join_condition = all_of(
        F.col(f"own.{name}").eqNullSafe(F.col(f"town.{name}"))
        for name in [*city_day_key, "film"]
    )
    joined_df = (
        cinema_df.join(city_df, join_condition)
        .select("own.*", "in_city", "city_total", "city_films")
        .withColumn(
            "own_total",
            F.sum("session").over(Window.partitionBy("op_date", *GEO_COLUMNS)),
        )
    )

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("double") * F.col(right)

    positive_diff = F.greatest(
        multiply("session", "city_total") - multiply("in_city", "own_total"), F.lit(0.0)
    )
    return joined_df.groupBy("op_date", *GEO_COLUMNS).agg(
        F.sum("session").alias("session"),
        F.count("*").alias("films"),
        (F.max("city_films") - F.count("*")).alias("missing_films"),
        (F.sum(positive_diff) / F.max(multiply("own_total", "city_total"))).alias(
            "mix_distance"
        ),
    )


def compute_format_hour_performance(
    screenings: DataFrame, venues: DataFrame
) -> DataFrame:
    """Compute occupancy, average ticket price and empty screenings per city, format, weekend flag and start hour."""
    dimensions = {
        "format": F.coalesce(extract_title_format("film_raw"), F.lit("other")),
        "weekend": is_weekend("op_date"),
        "start_hour": F.hour("session_ts"),
    }
    cinema_totals = (
        screenings.withColumns(dimensions)
        .groupBy("pos_cinema", *dimensions)
        .agg(
            *measure_aggregates(F.count("*")),
            F.count_if(F.col("people") == 0).alias("empty_sessions"),
        )
    )
    return (
        enrich_venue(cinema_totals, venues, CITY)
        .filter(in_level("city"))
        .groupBy(*CITY, *dimensions)
        .agg(
            *measure_aggregates(total("session")),
            (safe_divide(total("people"), total("seats")) * 100).alias("occupancy"),
            safe_divide(total("bo"), total("people")).alias("avg_price"),
            total("empty_sessions").alias("empty_sessions"),
        )
    )


def estimate_film_reach(
    screenings: DataFrame, aliases: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct cinemas and bookings per film and week. A null ``week_start`` marks the all-weeks rollup.

    Only HyperLogLog sketches are shuffled. They are merged across title variants and weeks rather than rebuilt.
    """
    key_hashes = {
        "cinemas": F.xxhash64("pos_cinema"),
        "bookings": F.xxhash64(*SLOT_KEY),
    }
    weekly_sketches = (
        screenings.filter(all_not_null(*SLOT_KEY, "film_raw"))
        .groupBy("film_raw", week_start(business_date("session_ts")).alias("week"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.hll_sketch_agg(key_hash, sketch_bits).alias(name)
                for name, key_hash in key_hashes.items()
            ],
        )
    )
    return (
        with_film(weekly_sketches, aliases)
        .withColumn("week_start", F.explode(F.array("week", F.lit(None))))
        .groupBy("film", "week_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )
