"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ADAPTIVE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_persist_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="showtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer
    accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, at_once: bool = True, rebalanced: bool = False
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions. Lineage is retained, so lost blocks are recomputed.

    ``at_once`` populates the cache eagerly; otherwise the first action does, and should not run concurrently with
    others. ``rebalanced`` lets adaptive query execution split large partitions and coalesce small ones, which Spark
    disables by default for cached plans.
    """
    conf = rows.sparkSession.conf
    with _persist_lock:
        previous_value = conf.get(ADAPTIVE_CACHE_KEY)
        conf.set(ADAPTIVE_CACHE_KEY, rebalanced or previous_value)
        try:
            rows.persist()
        finally:
            conf.set(ADAPTIVE_CACHE_KEY, previous_value)
    try:
        if at_once:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
