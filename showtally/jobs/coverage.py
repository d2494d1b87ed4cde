"""Refresh the status counts and report the films missing from cinema schedules."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.dates import DateRange
from showtally.jobs.ordering import check_and_record_export
from showtally.operators import coverage
from showtally.operators.exports import Export, filter_by_op_date, identify_export
from showtally.sources.inputs import Inputs
from showtally.sources.report_files import export_csv
from showtally.sources.store import REPORTS, ReportStore

JOB = "status"

# Day offsets from today that the gap alert covers.
GAP_LEAD_DAYS = (1, 2)

# Display headers for the gap alert's CSV export.
GAP_LABELS = {
    "cinema": "影城名",
    "city": "同城",
    "film_center": "排片中心",
    "film": "影片名",
    "presale_date": "预售日期",
}
GAP_EXPORT_FOLDER = "top_film_gaps_csv"


def refresh_status(
    export: DataFrame,
    inputs: Inputs,
    target: str,
    horizon_days: int = coverage.HORIZON_DAYS,
    force: bool = False,
) -> None:
    """Overwrite the status counts from an export, then rebuild the unscheduled films table from them.

    An export older than one already loaded is skipped unless ``force`` is set.
    """
    export_id = identify_export(export)
    store = ReportStore(inputs.spark, target)
    inputs.check("venues", "title_aliases")
    if check_and_record_export(store, JOB, export_id, force):
        load_status(export, export_id, inputs, store, horizon_days)


def load_status(
    export: DataFrame,
    source: Export,
    inputs: Inputs,
    store: ReportStore,
    horizon_days: int = coverage.HORIZON_DAYS,
) -> None:
    """Atomically overwrite the status and unscheduled films tables from an export known to be the latest."""
    horizon = DateRange.horizon(source.snapshot_date, horizon_days)
    metadata_cols = {"fetch_date": F.lit(source.fetched_at.date())}

    summary_df = coverage.build_status_summary(
        filter_by_op_date(export, horizon), inputs.venues, inputs.aliases
    )
    with store.publishing() as txn:
        txn["status_refresh"].overwrite(summary_df.withColumns(metadata_cols))
        counts_df = txn["status_refresh"].read()
        venues_df = inputs.venues
        # The output is much larger than the counts, so avoid a shuffle: each task writes the shard it computes.
        unscheduled_df = coverage.unscheduled_films(
            counts_df,
            venues_df,
            horizon.days(),
            coverage.compute_shard_count(counts_df, venues_df),
        )
        txn["unscheduled_films"].as_arranged().overwrite(
            unscheduled_df.withColumns(metadata_cols)
        )


def report_top_film_gaps(
    day: date,
    inputs: Inputs,
    target: str,
    top: int = coverage.TOP_FILMS,
    extra_dates: Collection[date] = (),
) -> None:
    """Write the top-film gaps for the next two days and any extra dates, based on the day's latest export.

    The report is also exported as CSV for the scheduling centres to act on.
    """
    export = inputs.check("screenings", "title_aliases").feed.final_export(day)
    dates = get_gap_dates(day, extra_dates)
    counts_df = coverage.count_statuses_by_film(
        filter_by_op_date(export, DateRange(dates[0], dates[-1])), inputs.aliases
    )
    publish_gaps(counts_df, dates, inputs, target, top)


def get_gap_dates(day: date, extra_dates: Collection[date] = ()) -> list[date]:
    """Return the sorted dates covered by the gap alert for ``day``."""
    return sorted(
        {*(day + timedelta(lead_days) for lead_days in GAP_LEAD_DAYS), *extra_dates}
    )


def publish_gaps(
    counts_df: DataFrame,
    dates: Collection[date],
    inputs: Inputs,
    target: str,
    top: int = coverage.TOP_FILMS,
) -> None:
    """Overwrite the gaps table and its CSV export from status counts that cover ``dates``."""
    inputs.check("venues", "suspended_venues")
    store = ReportStore(inputs.spark, target)
    gaps_table = store["top_film_gaps"]
    gaps_table.overwrite(
        coverage.top_film_gaps(
            counts_df, inputs.venues, inputs["suspended_venues"], dates, top
        )
    )
    sort_keys = REPORTS["top_film_gaps"].sort_keys()
    export_csv(
        gaps_table.read(),
        f"{store.folder}/{GAP_EXPORT_FOLDER}",
        GAP_LABELS,
        sort_keys,
        mode="overwrite",
    )
