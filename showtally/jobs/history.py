"""Maintain an SCD Type 2 history of each screening's states and their validity intervals.

Closed records are immutable, so a merge reads and rewrites only the open ones. They are committed atomically
with the merge log entry; until then readers see the previous history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.errors import InputError
from showtally.operators.changes import merge_states, build_state_history
from showtally.operators.exports import EXPORT_KEY, Export, identify_export, is_export
from showtally.schemas import SCREENINGS, require_columns
from showtally.sources.store import ReportStore

_OPEN_SEGMENT = "open"


def rebuild_history(screenings: DataFrame, target: str) -> None:
    """Rebuild the history from all the given exports, overwriting the existing table."""
    require_columns(screenings, SCREENINGS, "screenings")
    with ReportStore(screenings.sparkSession, target).publishing() as txn:
        txn["screening_history"].as_arranged().overwrite(
            _with_segment(build_state_history(screenings), 0)
        )
        txn["history_merges"].overwrite(_build_merge_log_entries(screenings, 0))


def merge_into_history(export: DataFrame, target: str) -> None:
    """Extend, close and insert history records for a new export. Merging the same export again is a no-op."""
    export_id = identify_export(export)
    with ReportStore(export.sparkSession, target).publishing() as txn:
        history = txn["screening_history"]
        merge_log = txn["history_merges"]
        history.create()
        merge_log.create()
        last_merge = merge_log.read().orderBy(*EXPORT_KEY, ascending=False).first()
        if last_merge is None or export_id > Export(
            last_merge.snapshot_date, last_merge.fetched_at
        ):
            merge_no = last_merge.merge_no + 1 if last_merge else 1
            open_records = history.read_slice(F.col("segment") == _OPEN_SEGMENT)
            merged = _with_segment(
                merge_states(open_records, export, export_id), merge_no
            )
            history.replace_slice(
                merged,
                F.col("segment").isin(_OPEN_SEGMENT, _closed_segment_name(merge_no)),
            )
            merge_log.append(_build_merge_log_entries(export, merge_no))
        elif merge_log.read().filter(is_export(export_id)).isEmpty():
            raise InputError(
                f"{export_id} is older than the history's last export; rebuild the history to include it."
            )


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """Return the history as of the last committed merge. The result stays readable during later merges."""
    return ReportStore(spark, target)["screening_history"].read().drop("segment")


def _closed_segment_name(merge_no: int) -> str:
    return f"closed-{merge_no}"


def _with_segment(records: DataFrame, merge_no: int) -> DataFrame:
    return records.withColumn(
        "segment",
        F.when(F.isnull("valid_to"), _OPEN_SEGMENT).otherwise(
            _closed_segment_name(merge_no)
        ),
    )


def _build_merge_log_entries(screenings: DataFrame, merge_no: int) -> DataFrame:
    return (
        screenings.select(*EXPORT_KEY)
        .distinct()
        .withColumn("merge_no", F.lit(merge_no))
    )
