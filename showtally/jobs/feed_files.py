"""Load raw daily CSV files and backfill the film shares and screening detail from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange
from showtally.functions.predicates import all_not_null
from showtally.functions.times import timestamp_literal
from showtally.operators.exports import filter_by_op_date
from showtally.operators.screenings import is_active, sum_by_title
from showtally.operators.shares import (
    HORIZON_DAYS,
    screening_detail,
    compute_all_level_shares,
)
from showtally.operators.title_index import build_index_entries
from showtally.operators.tuning import estimate_partition_count
from showtally.scratch import cached
from showtally.session import run_concurrently
from showtally.sources import feed_files
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore
from showtally.sources.tables import Table


def load_feed_files(spark: SparkSession, feed_location: str, target: str) -> None:
    """Reload the typed screenings from all landed files and quarantine invalid input, in one atomic commit."""
    lines = feed_files.parse_lines(feed_files.read_feed_lines(spark, feed_location))
    with cached(lines) as parsed, ReportStore(spark, target).publishing() as store:
        run_concurrently(
            spark,
            [
                lambda: store["loaded_screenings"].overwrite(
                    feed_files.good_lines(parsed)
                ),
                lambda: store["quarantined_lines"].overwrite(
                    feed_files.get_rejected_lines(parsed)
                ),
                lambda: store["quarantined_files"].overwrite(
                    feed_files.get_rejected_files(parsed)
                ),
            ],
        )


def backfill_shares(
    feed_location: str,
    dates: DateRange,
    inputs: Inputs,
    target: str,
    archived_before: date = feed_files.ARCHIVE_CUTOFF_DATE,
) -> None:
    """Rebuild the film shares, screening detail and title index for the given business dates from their daily files.

    Files overlap because each covers several weeks ahead. A past date is therefore read only from its own files,
    while the latest files supply their snapshot date and the horizon after it. A date whose files are missing or
    contain no valid lines keeps its existing rows.
    """
    inputs.check("venues", "title_aliases")
    files = feed_files.list_files(inputs.spark, feed_location)
    in_expected_folder = feed_files.is_in_expected_folder(archived_before)
    latest_date = (
        files.filter(in_expected_folder).agg(F.max("snapshot_date")).first()[0]
    )

    file_dates = DateRange(
        dates.first and min(dates.first, latest_date or dates.first), dates.last
    )
    raw_lines = feed_files.read_feed_lines(inputs.spark, feed_location, file_dates)
    file_fault = F.coalesce("file_fault", F.when(~in_expected_folder, "misplaced_file"))
    lines = feed_files.parse_lines(raw_lines).withColumn("file_fault", file_fault)
    num_partitions = estimate_partition_count(raw_lines)
    with cached(lines) as parsed, ReportStore(
        inputs.spark, target
    ).publishing() as store:
        screenings = feed_files.good_lines(parsed)
        valid_dates = [
            day for (day,) in screenings.select("snapshot_date").distinct().collect()
        ]
        backfill_scope = dates.contains("op_date") & _source_file_date(
            latest_date
        ).isin(valid_dates)
        rows = filter_by_op_date(screenings, dates).filter(
            is_active() & (F.col("snapshot_date") == _source_file_date(latest_date))
        )
        title_totals = sum_by_title(rows, inputs.aliases, ["op_date", "pos_cinema"])
        shares = compute_all_level_shares(
            title_totals, inputs.venues, tasks=num_partitions
        )
        detail = screening_detail(rows, inputs.venues, inputs.aliases)
        fetch_columns = {
            "fetch_date": F.lit(latest_date),
            "fetched_at": timestamp_literal(None),
        }
        run_concurrently(
            inputs.spark,
            [
                lambda: store.replace_levels(
                    "film_share",
                    shares.withColumns(fetch_columns),
                    backfill_scope,
                    arranged=True,
                ),
                lambda: store["screening_detail"].replace_slice(
                    detail.withColumns(fetch_columns), backfill_scope
                ),
                lambda: store["title_index"].replace_slice(
                    build_index_entries(rows, inputs.aliases), backfill_scope
                ),
                lambda: _write_quarantine(
                    store["quarantined_lines"],
                    feed_files.get_rejected_lines(parsed),
                    file_dates,
                ),
                lambda: _write_quarantine(
                    store["quarantined_files"],
                    feed_files.get_rejected_files(parsed),
                    file_dates,
                ),
            ],
        )


def _write_quarantine(table: Table, rejected: DataFrame, file_dates: DateRange) -> None:
    """Overwrite the quarantined rows for the dates. Rows from unrecognized files have no date and are appended if new."""
    table.replace_slice(rejected, file_dates.contains("snapshot_date"))
    if file_dates != ALL_DATES:
        is_undated = ~all_not_null("snapshot_date")
        table.append_missing(
            rejected.filter(is_undated), rejected.columns, among=is_undated
        )


def _source_file_date(latest_date: date | None) -> Column:
    """Return the snapshot date of the source files for each ``op_date``, or null beyond the horizon."""
    latest_date_col = F.lit(latest_date).cast("date")
    return F.when(
        F.col("op_date") <= F.date_add(latest_date_col, HORIZON_DAYS),
        F.least("op_date", latest_date_col),
    )
