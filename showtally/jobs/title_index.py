"""Maintain the film title search index, using the same dates and exports as the share tables."""

from datetime import date

from pyspark.sql import DataFrame

from showtally.dates import DateRange
from showtally.jobs.ordering import check_and_record_export, record_loaded_export
from showtally.operators.exports import Feed, filter_by_op_date, identify_export
from showtally.operators.shares import HORIZON_DAYS
from showtally.operators.title_index import build_index_entries
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore

JOB = "titles"


def refresh_title_index(
    export: DataFrame,
    inputs: Inputs,
    target: str,
    horizon_days: int = HORIZON_DAYS,
    force: bool = False,
) -> None:
    """Overwrite the index with the export's titles from its snapshot date onward.

    An export older than one already loaded is skipped unless ``force`` is set.
    """
    export_id = identify_export(export)
    store = ReportStore(inputs.spark, target)
    inputs.check("title_aliases")
    if check_and_record_export(store, JOB, export_id, force):
        rows = filter_by_op_date(
            export, DateRange.horizon(export_id.snapshot_date, horizon_days)
        )
        _replace(rows, DateRange(export_id.snapshot_date), inputs, store)


def close_title_day(day: date, inputs: Inputs, target: str) -> None:
    """Restate one business date from its final export."""
    feed = inputs.check("screenings", "title_aliases").feed
    store = ReportStore(inputs.spark, target)
    record_loaded_export(store, JOB, feed.day(day).final)
    _replace(
        filter_by_op_date(feed.final_export(day), DateRange.single(day)),
        DateRange.single(day),
        inputs,
        store,
    )


def rebuild_title_index(
    feed: Feed, inputs: Inputs, target: str, horizon_days: int | None = None
) -> None:
    """Rebuild the index from the feed's current view, with no horizon limit by default. Earlier dates are preserved."""
    store = ReportStore(inputs.check("title_aliases").spark, target)
    if feed.today:
        record_loaded_export(store, JOB, feed.day(feed.today).final)
    _replace(
        feed.current_view(feed.span(last=horizon_days)), feed.covered, inputs, store
    )


def _replace(
    screenings: DataFrame, dates: DateRange, inputs: Inputs, store: ReportStore
) -> None:
    store["title_index"].replace_slice(
        build_index_entries(screenings, inputs.aliases), dates.contains("op_date")
    )
