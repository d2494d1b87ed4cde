"""Presale queries: film share history, trends, and replays of the jobs that load the presale tables."""

from pyspark.sql import DataFrame, SparkSession

from showtally.dates import ALL_DATES
from showtally.jobs.presale import (
    close_presale_day,
    extend_calendar,
    load_presale,
    refresh_presale,
)
from showtally.operators import presale
from showtally.operators.presale import PRESALE_DATES
from showtally.operators.screenings import (
    MEASURES,
    is_active,
    sum_by_film,
    sum_by_title,
)
from showtally.operators.shares import compute_area_shares, compute_chain_shares
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.plans.replay import get_last_two_days, open_replay
from showtally.sources.inputs import Inputs

_LEVEL_SUM_COLUMNS = ("level", *GEO_COLUMNS, *PRESALE_DATES, "film", *MEASURES)


def _load_advance_sales(inputs: Inputs) -> DataFrame:
    return presale.advance_sales(
        inputs.feed.final_exports(), inputs["presale_calendar"]
    )


def _build_share_history(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    if level == "total":
        return compute_chain_shares(
            sum_by_title(_load_advance_sales(inputs), inputs.aliases, PRESALE_DATES),
            PRESALE_DATES,
        )
    cinema_totals = sum_by_title(
        _load_advance_sales(inputs), inputs.aliases, [*PRESALE_DATES, "pos_cinema"]
    )
    return compute_area_shares(cinema_totals, inputs.venues, level, PRESALE_DATES)


def presale_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's share of chain-wide presales per end-of-day snapshot and tracked show date."""
    return _build_share_history(spark, data_dir, "total")


def presale_share_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each film's presale share within each scheduling centre."""
    return _build_share_history(spark, data_dir, "center")


def presale_share_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each film's presale share within each city cluster."""
    return _build_share_history(spark, data_dir, "city")


def presale_share_cinema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each film's presale share within each cinema."""
    return _build_share_history(spark, data_dir, "cinema")


def presale_trend(
    spark: SparkSession,
    data_dir: str,
    level: str = "cinema",
    metric: str = "bo_percent",
) -> DataFrame:
    """Return the daily trend of one metric per film ahead of each show date, filling gaps with zero."""
    return presale.presale_trend(
        _build_share_history(spark, data_dir, level), LEVELS[level], metric
    )


def presale_trend_series(
    spark: SparkSession, data_dir: str, level: str = "city"
) -> DataFrame:
    """Return presale occupancy, attendance per screening and average ticket price as time series for charting."""
    metrics = ["occupancy", "people_per_session", "avg_price"]
    return presale.build_presale_series(
        _build_share_history(spark, data_dir, level), LEVELS[level], metrics
    )


def presale_pickup(
    spark: SparkSession, data_dir: str, level: str = "city"
) -> DataFrame:
    """Compute the change in each film's presale tickets and revenue since its previous observation."""
    return presale.compute_presale_pickup(
        _build_share_history(spark, data_dir, level), LEVELS[level]
    )


def presale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presales as a share of each film's final revenue, by cinema and lead time in days."""
    inputs = Inputs(spark, data_dir)
    presale_totals = sum_by_film(
        _load_advance_sales(inputs), inputs.aliases, [*PRESALE_DATES, "pos_cinema"]
    )
    actuals = sum_by_film(
        inputs.feed.closed_rows().filter(is_active()),
        inputs.aliases,
        ["op_date", "pos_cinema"],
    )
    return presale.compute_presale_conversion(
        presale_totals, actuals, inputs.feed.closed_dates
    )


def presale_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the presale tables after refreshing from yesterday's and today's first exports, then the latest one."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    for export in [
        *map(feed.first_export, get_last_two_days(feed)),
        feed.newest_export(),
    ]:
        refresh_presale(export, inputs, store.folder)
    return store.read_levels("presale_share").select(*_LEVEL_SUM_COLUMNS)


def presale_day_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the presale tables after a provisional load of every day and the day-close job for yesterday."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    load_presale(feed.first_exports(), ALL_DATES, inputs, store)
    close_presale_day(feed.yesterday, inputs, store.folder)
    return store.read_levels("presale_share").select(*_LEVEL_SUM_COLUMNS)


def extend_presale_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the week starting today into the presale calendar and return the result."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    return extend_calendar(feed.today, inputs, store.folder)
