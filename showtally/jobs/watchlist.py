"""Maintain the watchlist counts and the report of watchlisted screenings outside allowed hours.

Allowed hours are wall-clock times, so these tables use the calendar date rather than the business date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.dates import DateRange
from showtally.functions.times import MIDNIGHT
from showtally.jobs.ordering import check_and_record_export, record_loaded_export
from showtally.operators.exports import (
    filter_by_op_date,
    identify_export,
    with_fetch_date,
)
from showtally.operators.watchlist import (
    ALLOWED_HOURS,
    TimeWindow,
    filter_watchlisted,
    watchlist_counts,
    watchlist_off_hours,
)
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore

JOB = "watchlist"

_LOOKUP_TABLES = ("venues", "title_aliases", "watchlist")


def refresh_watchlist(
    export: DataFrame,
    inputs: Inputs,
    target: str,
    hours: TimeWindow = ALLOWED_HOURS,
    force: bool = False,
) -> None:
    """Overwrite the export's snapshot date and all later dates, with no upper bound, from the export.

    An export older than one already loaded is skipped unless ``force`` is set.
    """
    export_info = identify_export(export)
    store = ReportStore(inputs.spark, target)
    inputs.check(*_LOOKUP_TABLES)
    if check_and_record_export(store, JOB, export_info, force):
        date_range = DateRange(export_info.snapshot_date)
        screenings_df = with_fetch_date(filter_by_op_date(export, date_range, MIDNIGHT))
        replace_watchlist(
            screenings_df, date_range.contains("op_date"), inputs, store, hours
        )


def close_watchlist_day(
    day: date, inputs: Inputs, target: str, hours: TimeWindow = ALLOWED_HOURS
) -> None:
    """Recompute one date from its final export, with ``fetch_date`` set to the following day."""
    feed = inputs.check("screenings", *_LOOKUP_TABLES).feed
    date_range = DateRange.single(day)
    store = ReportStore(inputs.spark, target)
    record_loaded_export(store, JOB, feed.day(day).final)
    screenings_df = filter_by_op_date(
        feed.final_export(day), date_range, MIDNIGHT
    ).withColumn("fetch_date", F.lit(day + timedelta(1)))
    replace_watchlist(
        screenings_df, date_range.contains("op_date"), inputs, store, hours
    )


def rebuild_watchlist(
    inputs: Inputs, target: str, hours: TimeWindow = ALLOWED_HOURS
) -> None:
    """Rebuild both tables from the current view. Dates before the start of the feed are preserved."""
    feed = inputs.check("screenings", *_LOOKUP_TABLES).feed
    store = ReportStore(inputs.spark, target)
    record_loaded_export(store, JOB, feed.day(feed.today).final)
    current_df = with_fetch_date(feed.current_view(start_hour=MIDNIGHT))
    replace_watchlist(
        current_df, feed.covered.contains("op_date"), inputs, store, hours
    )


def replace_watchlist(
    screenings: DataFrame,
    scope: Column,
    inputs: Inputs,
    store: ReportStore,
    hours: TimeWindow = ALLOWED_HOURS,
) -> None:
    """Overwrite the dates in ``scope`` in both tables. ``screenings`` must have ``op_date`` and ``fetch_date``."""
    watchlisted_df = filter_watchlisted(screenings, inputs.aliases, inputs["watchlist"])
    reports = {
        "watchlist_counts": watchlist_counts(
            watchlisted_df, inputs.venues, hours, also_by=["fetch_date"]
        ),
        "watchlist_off_hours": watchlist_off_hours(
            watchlisted_df, inputs.venues, hours
        ),
    }
    store.replace_slices(reports, scope)
