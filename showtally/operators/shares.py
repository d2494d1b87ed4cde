"""Compute each film's share of screenings, seats, admissions and revenue at every level of the chain.

The same code handles actual and advance sales; only the date columns differ. The ``measures`` input holds
``MEASURES`` per date, feed cinema and film, as returned by ``sum_by_title``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import any_of, all_not_null
from showtally.functions.ratios import percent, safe_ratio
from showtally.functions.times import format_time_of_day
from showtally.operators.screenings import (
    MEASURES,
    combine_measures,
    measure_aggregates,
    total,
    with_film,
)
from showtally.operators.tuning import estimate_partition_count
from showtally.operators.venues import GEO_COLUMNS, LEVELS, enrich_venue, in_level

HORIZON_DAYS = 21

METRICS = (
    "session",
    "session_percent",
    "people",
    "people_percent",
    "seats",
    "seats_percent",
    "bo",
    "bo_percent",
    "supply_demand_ratio",
    "arrange_film_effect",
    "arrange_film_benefit",
    "occupancy",
    "people_per_session",
    "avg_price",
)


def sum_by_area(
    measures: DataFrame,
    venues: DataFrame,
    level: str,
    date_columns: Sequence[str] = ("op_date",),
    arranged: bool = False,
) -> DataFrame:
    """Aggregate ``MEASURES`` by date, area and film at one level. Screenings without a title keep a null film.

    If ``arranged``, rows are range-partitioned by the first date column and area, so writing needs no extra shuffle.
    """
    area_columns = LEVELS[level]
    enriched = enrich_venue(measures, venues, area_columns).filter(in_level(level))
    if arranged:
        enriched = enriched.repartitionByRange(
            estimate_partition_count(measures), date_columns[0], *area_columns
        )
    elif level == "cinema":
        # Each cinema and show date has only one row per title and fetch date. Shares and trends reuse this shuffle.
        enriched = enriched.repartition(
            estimate_partition_count(measures),
            *(name for name in date_columns if name != "fetch_date"),
            *area_columns,
        )
    return combine_measures(enriched, [*date_columns, *area_columns, "film"])


def rollup_hierarchy(
    measures: DataFrame, venues: DataFrame, date_columns: Sequence[str] = ("op_date",)
) -> DataFrame:
    """Roll up ``MEASURES`` by ``level``, date, area and film for all four levels in a single aggregation.

    Area columns finer than the level are null. Screenings without a title count towards their areas under a
    null film, but not towards the chain total. Screenings without a venue count only towards the chain total.
    """
    return _roll_up(enrich_venue(measures, venues), date_columns, total("session"))


def _roll_up(
    enriched: DataFrame, date_columns: Sequence[str], session_count: Column
) -> DataFrame:
    grouped = enriched.groupingSets(
        [[*date_columns, *area_columns, "film"] for area_columns in LEVELS.values()],
        *date_columns,
        *GEO_COLUMNS,
        "film",
    )
    depth = len(GEO_COLUMNS) - sum(F.grouping(name) for name in GEO_COLUMNS)
    rollup = grouped.agg(
        F.lit(list(LEVELS))[depth].alias("level"), *measure_aggregates(session_count)
    )
    level_filters = {
        **{level: in_level(level) for level in LEVELS},
        "total": all_not_null("film"),
    }
    return rollup.filter(
        any_of(
            (F.col("level") == level) & predicate
            for level, predicate in level_filters.items()
        )
    )


def compute_share_metrics(
    film_measures: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute all ``METRICS`` from one row of ``MEASURES`` per group and film.

    A null film counts towards its group's totals but is dropped from the output. The three indexes are ratios of
    the rounded percentages, as displayed. Each window partition has one row per film, regardless of screening count.
    """
    window = Window.partitionBy(*group_columns)
    shares = {
        f"{name}_percent": percent(name, F.sum(name).over(window)) for name in MEASURES
    }
    ratios = {
        "supply_demand_ratio": safe_ratio("bo_percent", "session_percent"),
        "arrange_film_effect": safe_ratio("people_percent", "seats_percent"),
        "arrange_film_benefit": safe_ratio("bo_percent", "seats_percent"),
        "occupancy": percent("people", "seats"),
        "people_per_session": safe_ratio("people", "session"),
        "avg_price": safe_ratio("bo", "people"),
    }
    return (
        film_measures.withColumns(shares)
        .withColumns(ratios)
        .filter(all_not_null("film"))
        .select(*group_columns, "film", *METRICS)
    )


def compute_chain_shares(
    measures: DataFrame, date_columns: Sequence[str] = ("op_date",)
) -> DataFrame:
    """Compute chain-wide film shares, including unmapped cinemas. The input does not need ``pos_cinema``."""
    return compute_share_metrics(
        combine_measures(
            measures.filter(all_not_null("film")), [*date_columns, "film"]
        ),
        date_columns,
    )


def compute_area_shares(
    measures: DataFrame,
    venues: DataFrame,
    level: str,
    date_columns: Sequence[str] = ("op_date",),
    arranged: bool = False,
) -> DataFrame:
    """Compute film shares within each centre, city or cinema. See ``sum_by_area`` for ``arranged``."""
    return compute_share_metrics(
        sum_by_area(measures, venues, level, date_columns, arranged),
        [*date_columns, *LEVELS[level]],
    )


def compute_all_level_shares(
    measures: DataFrame,
    venues: DataFrame,
    date_columns: Sequence[str] = ("op_date",),
    tasks: int | None = None,
) -> DataFrame:
    """Compute film shares for the chain and all its areas in a single pass, distinguished by ``level``.

    If ``tasks`` is set, rows are range-partitioned into that many partitions by level, first date column and area.
    This spreads a high-volume date over many tasks, and the result can be written without another shuffle.
    """
    return _compute_level_shares(
        rollup_hierarchy(measures, venues, date_columns), date_columns, tasks
    )


def compute_shares_from_detail(
    detail: DataFrame,
    date_columns: Sequence[str] = ("op_date",),
    tasks: int | None = None,
) -> DataFrame:
    """Compute film shares at all levels from the screening detail, which already has film and area columns."""
    return _compute_level_shares(
        _roll_up(detail, date_columns, F.count("*")), date_columns, tasks
    )


def _compute_level_shares(
    rollup: DataFrame, date_columns: Sequence[str], tasks: int | None
) -> DataFrame:
    # All rows for an area and date land in the same range partition, so the window reuses this shuffle.
    partitioned = (
        rollup.repartitionByRange(tasks, "level", date_columns[0], *GEO_COLUMNS)
        if tasks
        else rollup
    )
    return compute_share_metrics(partitioned, ["level", *date_columns, *GEO_COLUMNS])


def screening_detail(
    screenings: DataFrame, venues: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Enrich each screening with its venue, film, start time, average ticket price and occupancy."""
    return enrich_venue(with_film(screenings, aliases), venues).withColumns(
        {
            "session_time": format_time_of_day("session_ts", seconds=False),
            "avg_price": safe_ratio("bo", "people"),
            "occupancy": F.coalesce(percent("people", "seats"), F.lit(0.0)),
        }
    )


def compute_unmapped_measures(measures: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the measures that count towards the chain total but are missing from each lower level.

    The input holds ``MEASURES`` per ``op_date`` and ``pos_cinema``. The ``reason`` is ``no_venue`` if the feed
    name is not in the venue list, and ``no_name`` if the venue has no area name at that level.
    """
    unmapped_levels = F.array_compact(
        F.array(*[F.when(~in_level(level), level) for level in LEVELS])
    )
    return enrich_venue(measures, venues, ["venue_id", *GEO_COLUMNS]).select(
        F.explode(unmapped_levels).alias("level"),
        "op_date",
        "pos_cinema",
        F.when(F.col("venue_id").isNull(), "no_venue")
        .otherwise("no_name")
        .alias("reason"),
        *MEASURES,
    )
