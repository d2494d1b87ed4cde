"""Maintain the log of loaded exports, which tells report users how fresh their data is."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from showtally.functions.predicates import any_of
from showtally.functions.times import timestamp_literal
from showtally.operators.arrivals import LOG_KEY, get_last_load, build_log_entries
from showtally.sources.store import ReportStore


def record_refresh(screenings: DataFrame, target: str) -> None:
    """Append a log entry for each export in ``screenings`` that is not already logged."""
    ReportStore(screenings.sparkSession, target)["refresh_log"].append_missing(
        build_log_entries(screenings), LOG_KEY
    )


def record_summary(spark: SparkSession, summary: Row, target: str) -> None:
    """Log an export from its precomputed ``row_count`` and latest ``landed_at``, without rescanning it."""
    timestamp_columns = {
        name: timestamp_literal(summary[name]) for name in ("fetched_at", "landed_at")
    }
    export = spark.range(1, numPartitions=1).withColumns(
        {"snapshot_date": F.lit(summary.snapshot_date), **timestamp_columns}
    )
    ReportStore(spark, target)["refresh_log"].append_missing(
        build_log_entries(export, F.lit(summary.row_count)), LOG_KEY
    )


def read_refresh_log(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per export, with ``is_last_load``. Deduplicates exports that a stream logged again for late rows."""
    log = ReportStore(spark, target)["refresh_log"].read()
    is_last_load = any_of(
        (F.col("snapshot_date") == last_load.snapshot_date)
        & (F.col("update_time") == timestamp_literal(last_load.update_time))
        for last_load in get_last_load(log).collect()
    )
    entries = log.groupBy(*LOG_KEY).agg(
        *[F.max(name).alias(name) for name in log.columns if name not in LOG_KEY]
    )
    return entries.withColumn("is_last_load", is_last_load)
