"""Partition sizing and query hints for cases where the optimizer lacks the statistics to choose a good plan."""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.sources.folders import get_file_size

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Screening data is highly compressible: aggregating this many file bytes takes a few hundred MB of task memory.
FILE_BYTES_PER_TASK = 4 << 20

# Above this many partitions Spark sorts each task's output in memory first, so only the session config may exceed it.
_DEFAULT_MAX_PARTITIONS = 200


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def clamp_partition_count(rows: DataFrame, requested: float) -> int:
    """Clamp a requested partition count to at least one per core and at most the shuffle partition limit."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        min(
            max(requested, cores),
            max(get_shuffle_partitions(rows), _DEFAULT_MAX_PARTITIONS),
        )
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate the partition count for a high-cardinality aggregation from the size of the input files.

    Adaptive query execution coalesces partitions by compressed size, which would leave millions of groups in each
    task. It does not coalesce a shuffle with an explicit partition count. This function triggers no Spark job.
    """
    files = rows.inputFiles()
    max_partitions = clamp_partition_count(rows, math.inf)
    estimate = 0.0
    for file in files:
        estimate += get_file_size(rows.sparkSession, file) / FILE_BYTES_PER_TASK
        if estimate >= max_partitions:
            break
    return (
        clamp_partition_count(rows, estimate) if files else get_shuffle_partitions(rows)
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that a join on its grouping key can use skew join optimization.

    Spark splits a skewed key across tasks only if both sides of the join come directly from a shuffle. Without the
    hint, the join would reuse the aggregation's partitioning and process the other side's hot key in a single task.
    """
    return aggregated.hint("rebalance")


def fits_broadcast(rows: DataFrame, size: int | None = None) -> bool:
    """Return whether the DataFrame fits within the session's broadcast threshold.

    If ``size`` (in bytes) is not given, it is estimated conservatively from the length of the rows as JSON.
    """
    amount, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", rows.sparkSession.conf.get(BROADCAST_SETTING).lower()
    ).groups()
    threshold_bytes = int(amount) * 1024 ** "bkmgtp".index(unit or "b")
    json_bytes = F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))), F.lit(0)
    )
    return (
        threshold_bytes > 0
        and (rows.agg(json_bytes).first()[0] if size is None else size)
        <= threshold_bytes
    )


def broadcast_if_small(aggregated: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the given or measured size allows it; otherwise prepare for a skew-aware shuffle join.

    Spark estimates an aggregate of a large table to be large too, and would shuffle the large table before
    runtime statistics showed otherwise.
    """
    return (
        F.broadcast(aggregated)
        if fits_broadcast(aggregated, size)
        else prepare_for_skew_join(aggregated)
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a one-row generator so that it is not inlined and re-evaluated in downstream filters."""
    return F.explode(F.array(value))
