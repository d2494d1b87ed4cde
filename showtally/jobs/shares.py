"""Maintain the four film-share tables and the screening detail."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.dates import DateRange
from showtally.jobs.ordering import check_and_record_export, record_loaded_export
from showtally.jobs.refresh_log import record_refresh, record_summary
from showtally.operators.exports import (
    Export,
    filter_by_op_date,
    summarize_export,
    with_fetch_date,
)
from showtally.operators.screenings import is_active, sum_by_title
from showtally.operators.shares import (
    HORIZON_DAYS,
    screening_detail,
    compute_all_level_shares,
    compute_shares_from_detail,
)
from showtally.operators.tuning import estimate_partition_count
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore, get_level_table_names
from showtally.views import get_current_detail, get_current_screenings

JOB = "shares"
TABLES = (*get_level_table_names("film_share"), "screening_detail")

# Each business date has one export, so grouping by fetched_at carries the column through without changing the grain.
DATE_SNAPSHOT_KEY = ("op_date", "fetched_at")


def refresh_shares(
    export: DataFrame,
    inputs: Inputs,
    target: str,
    horizon_days: int = HORIZON_DAYS,
    fetch_date: date | None = None,
    force: bool = False,
) -> None:
    """Atomically overwrite all five tables from the export's snapshot date onward, and log the load.

    Rows are stamped with ``fetch_date``, which defaults to the date the export was fetched. An export older than
    one already loaded is skipped unless ``force`` is set.
    """
    summary = summarize_export(export, F.max("landed_at").alias("landed_at"))
    export_id = Export(summary.snapshot_date, summary.fetched_at)
    store = ReportStore(inputs.spark, target)
    inputs.check("venues", "title_aliases")
    if check_and_record_export(store, JOB, export_id, force):
        load_shares(export, export_id, inputs, store, horizon_days, fetch_date)
        record_summary(inputs.spark, summary, target)


def load_shares(
    export: DataFrame,
    export_id: Export,
    inputs: Inputs,
    store: ReportStore,
    horizon_days: int = HORIZON_DAYS,
    fetch_date: date | None = None,
) -> None:
    """Write the share tables and screening detail for an export already known to be the latest."""
    rows = filter_by_op_date(
        export, DateRange.horizon(export_id.snapshot_date, horizon_days)
    )
    fetch_date_col = F.lit(fetch_date or export_id.fetched_at.date())
    replace_dates(
        rows,
        fetch_date_col,
        DateRange(export_id.snapshot_date).contains("op_date"),
        inputs,
        store,
    )


def close_share_day(day: date, inputs: Inputs, target: str) -> None:
    """Restate one business date from its final export, with ``fetch_date`` set to the following day."""
    feed = inputs.check("screenings", "venues", "title_aliases").feed
    store = ReportStore(inputs.spark, target)
    export_id = feed.day(day).final
    day_range = DateRange.single(day)
    record_loaded_export(store, JOB, export_id)
    rows = filter_by_op_date(feed.export(export_id), day_range)
    replace_dates(
        rows, F.lit(day + timedelta(1)), day_range.contains("op_date"), inputs, store
    )


def build_current_shares(inputs: Inputs) -> DataFrame:
    """Compute the rows of all four share tables from the current view, already partitioned for writing."""
    screenings = get_current_screenings(inputs)
    title_totals = sum_by_title(
        screenings, inputs.aliases, [*DATE_SNAPSHOT_KEY, "pos_cinema"]
    )
    return with_fetch_date(
        compute_all_level_shares(
            title_totals,
            inputs.venues,
            DATE_SNAPSHOT_KEY,
            estimate_partition_count(screenings),
        )
    )


def rebuild_shares(inputs: Inputs, target: str) -> None:
    """Rebuild the four share tables from the current view and log the load. Dates before the feed starts are preserved."""
    feed = inputs.check("screenings", "venues", "title_aliases").feed
    store = ReportStore(inputs.spark, target)
    record_loaded_export(store, JOB, feed.day(feed.today).final)
    store.replace_levels(
        "film_share",
        build_current_shares(inputs),
        feed.covered.contains("op_date"),
        arranged=True,
    )
    record_refresh(feed.newest_export(), target)


def rebuild_detail(inputs: Inputs, target: str) -> None:
    """Rebuild the screening detail from the current view. Dates before the feed starts are preserved."""
    feed = inputs.check("screenings", "venues", "title_aliases").feed
    table = ReportStore(inputs.spark, target)["screening_detail"]
    table.replace_slice(
        with_fetch_date(get_current_detail(inputs)), feed.covered.contains("op_date")
    )


def replace_dates(
    rows: DataFrame,
    fetch_date: Column,
    scope: Column,
    inputs: Inputs,
    store: ReportStore,
) -> None:
    """Atomically overwrite the dates in ``scope`` in all five tables, from dated screenings with one export per date.

    Shares are aggregated from the written detail, so the title and venue lookups run only once.
    """
    detail = screening_detail(rows.filter(is_active()), inputs.venues, inputs.aliases)
    with store.publishing() as txn:
        table = txn["screening_detail"]
        table.replace_slice(detail.withColumn("fetch_date", fetch_date), scope)
        stored_detail = table.read_slice(scope)
        shares = compute_shares_from_detail(
            stored_detail,
            [*DATE_SNAPSHOT_KEY, "fetch_date"],
            estimate_partition_count(stored_detail),
        )
        txn.replace_levels("film_share", shares, scope, arranged=True)
