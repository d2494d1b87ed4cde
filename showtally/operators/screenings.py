"""Status filters, film title normalization and additive measures for screenings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.titles import clean_title
from showtally.schemas import MONEY_SUM

OPEN = "open"

# Maps each active status (the screening is expected to take place) to its count column.
STATUS_COLUMNS = {
    OPEN: "status_open",
    "planned": "status_plan",
    "approved": "status_approve",
}
ACTIVE_STATUSES = tuple(STATUS_COLUMNS)
STATUS_COUNT_COLUMNS = (*STATUS_COLUMNS.values(), "status_total")

# Identifies a screening slot by cinema, hall and start time.
SLOT_KEY = ("pos_cinema", "hall", "session_ts")

# Screening count, admissions, seats offered and box office revenue.
MEASURES = ("session", "people", "seats", "bo")


def is_active() -> Column:
    """Return a predicate for screenings that are on sale, planned or approved."""
    return F.col("session_status").isin(*ACTIVE_STATUSES)


def is_open() -> Column:
    """Return a predicate for screenings that are on sale."""
    return F.col("session_status") == OPEN


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: str | Column) -> Column:
    """Sum a monetary column as an exact decimal, returning 0 for empty or all-null input."""
    return total(column).cast(MONEY_SUM)


def measure_aggregates(session_count: Column) -> list[Column]:
    """Return the aggregate expressions for ``MEASURES``, using ``session_count`` to count screenings."""
    return [
        session_count.alias("session"),
        total("people").alias("people"),
        total("seats").alias("seats"),
        sum_money("bo").alias("bo"),
    ]


def sum_measures(screenings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count screenings, including duplicates, and sum their admissions, seats and revenue."""
    return screenings.groupBy(*keys).agg(*measure_aggregates(F.count("*")))


def combine_measures(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up pre-aggregated ``MEASURES`` to a coarser grain."""
    return measures.groupBy(*keys).agg(*measure_aggregates(total("session")))


def count_statuses(screenings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count active screenings by status and in total. A status with no screenings gets 0."""
    counts = [
        F.count_if(F.col("session_status") == status).alias(name)
        for status, name in STATUS_COLUMNS.items()
    ]
    return (
        screenings.filter(is_active())
        .groupBy(*keys)
        .agg(*counts, F.count("*").alias("status_total"))
    )


def combine_statuses(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up pre-aggregated ``STATUS_COUNT_COLUMNS`` to a coarser grain."""
    return counts.groupBy(*keys).agg(
        *[total(name).alias(name) for name in STATUS_COUNT_COLUMNS]
    )


def with_film(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add a canonical ``film`` column by cleaning ``film_raw`` and applying a non-recursive alias lookup."""
    alias_lookup = aliases.select(
        F.col("variant").alias("_cleaned"), F.col("film").alias("_proper")
    )
    return (
        df.withColumn("_cleaned", clean_title("film_raw"))
        .join(alias_lookup, "_cleaned", "left")
        .select(*df.columns, F.coalesce("_proper", "_cleaned").alias("film"))
    )


def sum_by_title(
    screenings: DataFrame, aliases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``MEASURES`` by key and raw title, then add the canonical ``film``.

    Aggregating first means titles are cleaned once per group and hot cinema or film keys are reduced before
    any join. A film with several spellings has several rows, which the next aggregation merges.
    """
    return with_film(sum_measures(screenings, [*keys, "film_raw"]), aliases)


def sum_by_film(
    screenings: DataFrame, aliases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``MEASURES`` by key and film, excluding screenings with a null title."""
    titled_screenings = screenings.filter(F.col("film_raw").isNotNull())
    return sum_measures(with_film(titled_screenings, aliases), [*keys, "film"])
