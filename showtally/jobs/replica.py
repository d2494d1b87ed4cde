"""Keep a replica of the cinema-level tables, such as a serving copy, in sync with its source.

The source and replica can each be a directory or a relational database. Only the reports' declared columns are
copied, so a store's own surrogate keys are not replicated. Each run updates the replica atomically.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from showtally.dates import ALL_DATES, DateRange, Dates, DateSet
from showtally.errors import LoadError
from showtally.jobs.upkeep import get_changed_dates
from showtally.operators.differences import compute_checksums, count_unmatched_rows
from showtally.schemas import BOOLEAN, DATE, LONG, TEXT, columns
from showtally.sources.database import Database, DateSlice
from showtally.sources.folders import leave_marker, list_names
from showtally.sources.sites import (
    ParquetBackend,
    Location,
    ReportBackend,
    open_backend,
)
from showtally.sources.store import REPORTS, ReportStore

logger = logging.getLogger(__name__)

SHARES_TABLE = "film_share_cinema"
PRESALE_TABLE = "presale_share_cinema"

REPLICA_DIFF_SCHEMA = columns(
    report=TEXT, slice_date=DATE, missing_rows=LONG, surplus_rows=LONG, repaired=BOOLEAN
)


def replicate_partitions(
    spark: SparkSession,
    source: Location,
    replica: Location,
    dates_by_report: Mapping[str, Dates],
) -> None:
    """Overwrite the given date partitions in the replica from the source, clearing any that are empty in the source."""
    _copy(
        open_backend(spark, source, frozen=True),
        open_backend(spark, replica),
        dates_by_report,
    )


def refresh_replica(
    spark: SparkSession, source: Location, replica: Location, day: date
) -> None:
    """Replicate the shares from ``day`` onward and the advance sales observed on that day."""
    replicate_partitions(
        spark,
        source,
        replica,
        {SHARES_TABLE: DateRange(day), PRESALE_TABLE: DateRange.single(day)},
    )


def close_replica_day(
    spark: SparkSession, source: Location, replica: Location, day: date
) -> None:
    """Replicate the shares for a closed business date."""
    replicate_partitions(spark, source, replica, {SHARES_TABLE: DateRange.single(day)})


def sync_replica(
    spark: SparkSession,
    source: str,
    replica: Location,
    reports: Sequence[str] = (SHARES_TABLE, PRESALE_TABLE),
) -> dict[str, Dates]:
    """Replicate the date partitions changed in the source directory since the last sync, and return them by report.

    Changes come from the source's commit log, so backfills and restatements are picked up without scanning either
    side. A report is copied in full on the first sync, if it is missing from the replica, or if the checkpointed commit
    has expired. The checkpoint is written last, so the next sync recovers from an interrupted one. Use
    ``repair_replica`` to detect corruption in the replica itself.
    """
    store = ReportStore(spark, source)
    replica_backend = open_backend(spark, replica)
    commits, stale_dates = store.commits.numbers(), {}
    latest_commit = max(commits, default=None)
    for report in reports:
        checkpoint = max(
            map(int, list_names(spark, _sync_checkpoint_path(store, replica, report))),
            default=None,
        )
        is_incremental = checkpoint in commits and replica_backend.has(report)
        if dates := (
            get_changed_dates(store, report, checkpoint, latest_commit)
            if is_incremental
            else ALL_DATES
        ):
            stale_dates[report] = dates
    _copy(ParquetBackend(store.snapshot(latest_commit)), replica_backend, stale_dates)
    for report in reports:
        leave_marker(
            spark,
            f"{_sync_checkpoint_path(store, replica, report)}/{latest_commit or 0}",
        )
    return stale_dates


def repair_replica(
    spark: SparkSession,
    source: Location,
    replica: Location,
    reports: Sequence[str] = (SHARES_TABLE, PRESALE_TABLE),
) -> DataFrame:
    """Reconcile the replica with the source and return one ``REPLICA_DIFF_SCHEMA`` row per report and date.

    Both sides are scanned once to compute a checksum per date partition. Only mismatched partitions are compared row
    by row and rewritten; any that are absent from the source are deleted. Their checksums are then verified, and
    ``LoadError`` is raised if they still differ. A report missing from the replica is copied in full.
    """
    source_backend = open_backend(spark, source, frozen=True)
    replica_backend = open_backend(spark, replica)
    diffs, source_checksums, dates_to_repair = [], {}, {}
    for report in reports:
        exists_in_replica = replica_backend.has(report)
        source_checksums[report] = _compute_partition_checksums(
            source_backend.read(report), report
        )
        replica_checksums = (
            _compute_partition_checksums(replica_backend.read(report), report)
            if exists_in_replica
            else {}
        )
        mismatched_dates, unmatched_counts = (
            DateSet(
                day
                for day, _ in source_checksums[report].items()
                ^ replica_checksums.items()
            ),
            {},
        )
        if mismatched_dates:
            logger.info(
                "%d dates of %s differ from the source.", len(mismatched_dates), report
            )
            dates_to_repair[report], source_rows = (
                mismatched_dates,
                source_backend.read(report, mismatched_dates),
            )
            replica_rows = (
                replica_backend.read(report, mismatched_dates)
                if exists_in_replica
                else source_rows.limit(0)
            )
            unmatched_counts = {
                day: counts
                for day, *counts in count_unmatched_rows(
                    source_rows, replica_rows, REPORTS[report].partition
                ).collect()
            }
        diffs += [
            (report, day, *unmatched_counts.get(day, (0, 0)), day in mismatched_dates)
            for day in source_checksums[report] | replica_checksums
        ]

    _copy(source_backend, replica_backend, dates_to_repair)
    for report, dates in dates_to_repair.items():
        repaired_checksums = _compute_partition_checksums(
            replica_backend.read(report, dates), report
        )
        if failed_dates := [
            str(day)
            for day in dates
            if repaired_checksums.get(day) != source_checksums[report].get(day)
        ]:
            raise LoadError(
                f"{report} still differs from the source on {sorted(failed_dates)}."
            )
    records = [
        dict(zip(REPLICA_DIFF_SCHEMA.names, diff, strict=True)) for diff in diffs
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(REPLICA_DIFF_SCHEMA)),
        REPLICA_DIFF_SCHEMA,
    )


def _sync_checkpoint_path(store: ReportStore, replica: Location, report: str) -> str:
    """Return a replica's checkpoint path in the source store. Its address is hashed as it may contain a password."""
    address = replica.url if isinstance(replica, Database) else str(replica).rstrip("/")
    return f"{store.folder}/replicas/{hashlib.sha256(address.encode()).hexdigest()[:16]}/{report}"


def _compute_partition_checksums(
    rows: DataFrame, report: str
) -> dict[date | None, str]:
    """Collect one checksum per date partition. The result size does not depend on the number of cinemas."""
    return dict(compute_checksums(rows, REPORTS[report].partition).collect())


def _copy(
    source_backend: ReportBackend,
    replica_backend: ReportBackend,
    dates_by_report: Mapping[str, Dates],
) -> None:
    slices = [
        DateSlice(
            name, source_backend.read(name, dates), REPORTS[name].partition, dates
        )
        for name, dates in dates_by_report.items()
    ]
    if slices:
        replica_backend.replace(slices)
