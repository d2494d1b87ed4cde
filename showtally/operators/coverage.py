"""Screening status counts and film coverage gaps per cinema."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.operators.paging import top_n_per_group
from showtally.operators.screenings import combine_statuses, count_statuses, with_film
from showtally.operators.tuning import get_shuffle_partitions
from showtally.operators.venues import (
    GEO_COLUMNS,
    drop_suspended,
    enrich_venue,
    filter_operating_venues,
)

HORIZON_DAYS = 15
TOP_FILMS = 3

# Sorting this many (cinema, film) pairs takes about 100 MB per task.
PAIRS_PER_SHARD = 500_000

STATUS_KEY = ("op_date", "pos_cinema", "film")


def count_statuses_by_film(
    screenings: DataFrame, aliases: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Count open, planned and approved screenings per ``op_date``, ``pos_cinema`` and ``film``."""
    film_screenings = with_film(
        screenings.filter(all_not_null("pos_cinema", "film_raw")), aliases
    )
    return count_statuses(film_screenings, [*also_by, *STATUS_KEY])


def build_status_summary(
    screenings: DataFrame, venues: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Enrich ``count_statuses_by_film`` with area names, which are null unless the venue is operating."""
    return enrich_venue(
        count_statuses_by_film(screenings, aliases), filter_operating_venues(venues)
    )


def missing_pairs(
    cinemas: DataFrame,
    expected: DataFrame,
    actual: DataFrame,
    dates: Collection[date],
    num_shards: int | None = None,
) -> DataFrame:
    """Return the ``expected`` films that are missing from ``actual`` for each cinema and date.

    ``expected`` has one row per ``op_date`` and ``film``; ``actual`` also has a ``cinema`` column. The cross product
    of cinemas and films is never shuffled or materialized. Each cinema-day carries an array of its distinct films,
    and the final join emits only the films not in that array. Dates have low cardinality, so the join key is
    salted: cinemas are hashed into shards and each date's films are replicated to every shard. If ``num_shards``
    is given, there is about one task per date and shard.
    """
    num_partitions = (
        num_shards * max(len(dates), 1)
        if num_shards
        else get_shuffle_partitions(cinemas)
    )
    num_shards = num_shards or num_partitions
    programmes = actual.groupBy("cinema", "op_date").agg(
        F.collect_set("film").alias("programme")
    )
    cinema_days = (
        cinemas.filter(all_not_null("cinema"))
        .select(*GEO_COLUMNS)
        .distinct()
        .withColumn("op_date", F.explode(F.lit(sorted(set(dates))).cast("array<date>")))
        .join(programmes, ["cinema", "op_date"], "left")
        .withColumn("shard", F.pmod(F.hash(*GEO_COLUMNS), F.lit(num_shards)))
        .repartition(num_partitions, "op_date", "shard")
    )
    replicated_films = expected.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    is_missing = F.col("programme").isNull() | ~F.array_contains(
        "programme", F.col("film")
    )
    return (
        cinema_days.join(replicated_films.hint("shuffle_hash"), ["op_date", "shard"])
        .filter(is_missing)
        .drop("programme", "shard")
    )


def compute_shard_count(counts: DataFrame, venues: DataFrame) -> int:
    """Return the shard count needed to keep each shard within ``PAIRS_PER_SHARD`` (cinema, film) pairs per date."""
    max_daily_films = (
        counts.select("op_date", "film")
        .distinct()
        .groupBy("op_date")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    return (max_daily_films or 0) * filter_operating_venues(
        venues
    ).count() // PAIRS_PER_SHARD + 1


def unscheduled_films(
    counts: DataFrame,
    venues: DataFrame,
    dates: Collection[date],
    num_shards: int | None = None,
) -> DataFrame:
    """Return the films each operating cinema has not scheduled on a date but another cinema, even an unknown one, has."""
    scheduled = counts.select(*STATUS_KEY)
    operating_venues = filter_operating_venues(venues)
    actual = enrich_venue(scheduled, operating_venues, ["cinema"])
    missing = missing_pairs(
        operating_venues,
        scheduled.select("op_date", "film").distinct(),
        actual,
        dates,
        num_shards,
    )
    return missing.select("op_date", *GEO_COLUMNS, "film")


def top_film_gaps(
    counts: DataFrame,
    venues: DataFrame,
    suspended: DataFrame,
    dates: Collection[date],
    top: int = TOP_FILMS,
) -> DataFrame:
    """Return operating, non-suspended cinemas with no on-sale screening of one of a date's most screened films.

    Films are ranked by active screenings at named venues, but only an on-sale screening counts as coverage.
    """
    counts_for_dates = counts.filter(F.col("op_date").isin(list(dates))).drop(
        *GEO_COLUMNS
    )
    venue_counts = enrich_venue(counts_for_dates, venues, ["cinema"]).filter(
        all_not_null("cinema")
    )
    film_counts = combine_statuses(venue_counts, ["op_date", "film"])
    top_films = top_n_per_group(
        film_counts, ["op_date"], [F.desc("status_total"), "film"], top, "film_rank"
    )
    eligible_venues = drop_suspended(filter_operating_venues(venues), suspended)
    gaps = missing_pairs(
        eligible_venues, top_films, venue_counts.filter(F.col("status_open") > 0), dates
    )
    return gaps.select(
        F.col("op_date").alias("presale_date"), *GEO_COLUMNS, "film", "film_rank"
    )
