"""Recommend the unscheduled films that are expected to sell best at each cinema.

A film's revenue per seat at a cinema is modelled as its chain-wide revenue per seat (appeal), times a cinema
factor, times the cinema's affinity for the film. Affinity is the residual left by the first two. For an unscheduled
film, it is estimated from peer cinemas with similar affinities for other films (collaborative filtering). If too few
peers have shown the film, or the cinema has no history, the estimate falls back to the film's chain-wide appeal.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.models.peers import find_nearest_cinemas
from showtally.operators.coverage import missing_pairs
from showtally.operators.paging import top_n_per_group
from showtally.operators.screenings import combine_measures, total
from showtally.operators.tuning import prepare_for_skew_join
from showtally.operators.venues import (
    GEO_COLUMNS,
    enrich_venue,
    filter_operating_venues,
)
from showtally.scratch import materialize

NUM_PEERS = 20
NUM_RECOMMENDATIONS = 3

# Minimum fraction of a cinema's peers that must have shown a film. Filters out outliers and mistyped titles.
MIN_SUPPORT = 0.25

# Weight of the prior, in revenue (a few screenings' worth), when smoothing affinity towards 1.
_PRIOR_REVENUE = 3000.0

# Empty seats added to the chain-wide estimate to damp small-sample outliers when a film lacks peer support.
_PRIOR_SEATS = 2000

# Sources of an estimate, from most to least reliable.
RECOMMENDATION_BASES = ("peers", "chain", "bookings")


def _smoothed_affinity(earned: Column, expected: Column) -> Column:
    return (earned + _PRIOR_REVENUE) / (expected + _PRIOR_REVENUE)


def _filter_with_revenue(film_sums: DataFrame) -> DataFrame:
    valid_sums = film_sums.filter(
        all_not_null("pos_cinema", "film") & (F.col("seats") > 0) & (F.col("bo") >= 0)
    )
    return valid_sums.withColumn("bo", F.col("bo").cast("double"))


def estimate_revenue(film_sums: DataFrame, num_peers: int = NUM_PEERS) -> DataFrame:
    """Estimate ``expected_bo`` per screening for each cinema and each film shown by at least one of its peers.

    ``film_sums`` holds ``MEASURES`` of past screenings per ``pos_cinema`` and film. ``peer_lift`` is the smoothed ratio
    of actual to expected revenue at the peers that showed the film (``peers_showing`` out of ``peers``).
    """
    sales = materialize(_filter_with_revenue(film_sums), "sales")
    appeal = (
        sales.groupBy("film")
        .agg((F.sum("bo") / F.sum("seats")).alias("appeal"))
        .filter(F.col("appeal") > 0)
    )

    cinema_window = Window.partitionBy("pos_cinema")
    bo_at_chain_rate = F.col("seats") * F.col("appeal")
    baseline = sales.join(prepare_for_skew_join(appeal), "film").withColumns(
        {
            "pull": F.sum("bo").over(cinema_window)
            / F.sum(bo_at_chain_rate).over(cinema_window),
            "hall_seats": F.sum("seats").over(cinema_window)
            / F.sum("session").over(cinema_window),
        }
    )
    baseline = materialize(
        baseline.withColumn("expected", F.col("pull") * bo_at_chain_rate), "tastes"
    )

    weight = F.log(_smoothed_affinity(F.col("bo"), F.col("expected")))
    neighbours = find_nearest_cinemas(
        baseline.withColumn("weight", weight), num_peers
    ).filter(F.col("similarity") > 0)
    earned, expected = (
        total(F.col("similarity") * F.col(name)) for name in ("bo", "expected")
    )
    peer_stats = (
        neighbours.withColumn("peers", F.count("*").over(cinema_window))
        .join(baseline.withColumnRenamed("pos_cinema", "peer"), "peer")
        .groupBy("pos_cinema", "peers", "film")
        .agg(
            F.max("appeal").alias("appeal"),
            _smoothed_affinity(earned, expected).alias("peer_lift"),
            F.count("*").alias("peers_showing"),
        )
    )
    effective_seats = baseline.groupBy("pos_cinema").agg(
        F.max(F.col("pull") * F.col("hall_seats")).alias("house")
    )
    expected_bo = F.col("house") * F.col("appeal") * F.col("peer_lift")
    return peer_stats.join(effective_seats, "pos_cinema").select(
        "pos_cinema",
        "film",
        expected_bo.alias("expected_bo"),
        "peer_lift",
        "peers_showing",
        "peers",
    )


def recommend_missing_films(
    film_sums: DataFrame,
    scheduled: DataFrame,
    venues: DataFrame,
    limit: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return, for each operating venue, the top films that are ``scheduled`` elsewhere but not at its cinema.

    Feed names that map to the same cinema name share a history, schedule and recommendations. Films are ranked
    by ``basis`` in ``RECOMMENDATION_BASES`` order, then by ``expected_bo``. Films that were never shown have no
    estimate and are ranked by the number of cinemas that have booked them.
    """
    history = combine_measures(_with_cinema_key(film_sums, venues), ["cinema", "film"])
    history = materialize(
        _filter_with_revenue(history.withColumnRenamed("cinema", "pos_cinema")),
        "history",
    )
    # Use a placeholder date so that the whole week's schedule is compared as a single day.
    placeholder_date = {"op_date": F.lit(date.max)}
    schedule = (
        _with_cinema_key(scheduled.select("pos_cinema", "film").distinct(), venues)
        .select("cinema", "film")
        .dropna()
    )
    schedule = materialize(
        schedule.distinct().withColumns(placeholder_date), "programme"
    )
    operating_venues = filter_operating_venues(venues).withColumn(
        "identity", _cinema_key()
    )
    cinemas = operating_venues.withColumns(
        {**dict.fromkeys(GEO_COLUMNS, F.lit("")), "cinema": F.col("identity")}
    )

    appeal = history.groupBy("film").agg(
        (F.sum("bo") / (F.sum("seats") + _PRIOR_SEATS)).alias("appeal")
    )
    available_films = (
        schedule.groupBy(*placeholder_date, "film")
        .agg(F.count("*").alias("bookings"))
        .join(appeal, "film", "left")
    )
    available_films = materialize(available_films, "offer")
    peer_estimates = estimate_revenue(history).filter(
        F.col("peers_showing") >= MIN_SUPPORT * F.col("peers")
    )
    hall_seats = (F.sum("seats") / F.sum("session")).alias("hall_seats")
    default_hall_seats = F.lit(history.agg(hall_seats).first()[0]).cast("double")
    estimated = (
        _candidates(cinemas, available_films, schedule, peer_estimates, limit)
        .join(history.groupBy("pos_cinema").agg(hall_seats), "pos_cinema", "left")
        .withColumn(
            "trust",
            F.when(all_not_null("expected_bo"), 0)
            .when(all_not_null("appeal"), 1)
            .otherwise(2),
        )
        .withColumn(
            "expected_bo",
            F.coalesce(
                "expected_bo",
                F.coalesce("hall_seats", default_hall_seats) * F.col("appeal"),
            ),
        )
    )
    sort_order = ["trust", F.desc("expected_bo"), F.desc("bookings"), "film"]
    output_columns = [
        "film_rank",
        "film",
        "basis",
        "expected_bo",
        "peer_lift",
        "peers_showing",
    ]
    ranked = top_n_per_group(estimated, ["pos_cinema"], sort_order, limit, "film_rank")
    ranked = ranked.withColumns(
        {
            "basis": F.lit(list(RECOMMENDATION_BASES))[F.col("trust")],
            "identity": F.col("pos_cinema"),
        }
    )
    return (
        operating_venues.join(ranked.select("identity", *output_columns), "identity")
        .select("pos_cinema", *GEO_COLUMNS, *output_columns)
        .distinct()
    )


def _candidates(
    cinemas: DataFrame,
    available_films: DataFrame,
    schedule: DataFrame,
    peer_estimates: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each cinema's unscheduled films that could rank in its top ``limit``, with peer estimates where available.

    Films without a peer estimate rank in the same order at every cinema. Those ranked beyond the size of the largest
    schedule plus ``limit`` can never be recommended, so they are pruned before being paired with cinemas.
    """
    max_schedule_size = (
        schedule.groupBy("cinema").count().agg(F.max("count")).first()[0] or 0
    )
    top_films = available_films.orderBy(
        F.desc("appeal"), F.desc("bookings"), "film"
    ).limit(max_schedule_size + limit)
    join_keys = ["pos_cinema", "film"]
    chain_candidates = missing_pairs(
        cinemas, materialize(top_films, "favourites"), schedule, [date.max]
    )
    peer_candidates = peer_estimates.join(
        schedule.select("cinema", "film").toDF(*join_keys), join_keys, "left_anti"
    )
    return (
        chain_candidates.select("cinema", "film")
        .toDF(*join_keys)
        .join(peer_candidates, join_keys, "full")
        .join(available_films, "film")
    )


def _cinema_key() -> Column:
    """Return a venue's cinema name, falling back to its feed name, with a prefix to prevent collisions between the two."""
    return F.coalesce(
        F.concat(F.lit("cinema "), "cinema"), F.concat(F.lit("feed "), "pos_cinema")
    )


def _with_cinema_key(rows: DataFrame, venues: DataFrame) -> DataFrame:
    return enrich_venue(rows, venues, ["cinema"]).withColumn("cinema", _cinema_key())
