"""Shared infrastructure for streaming jobs: file sources, checkpoints and state persisted across batches."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from showtally.schemas import LONG, RAW_TABLES
from showtally.sources.inputs import Inputs
from showtally.sources.tables import Table


@dataclass(frozen=True)
class BatchLog:
    """A log of per-batch results, partitioned by the ``partition`` column and then by ``batch``.

    Writes are idempotent: a replayed batch overwrites its own partitions, so nothing is double-counted and the
    replay repairs any report derived from the log. A batch lists and reads only the partitions it requests, so its
    cost does not grow with the age of the stream.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def record(self, df: DataFrame, batch_id: int, arranged: bool = False) -> None:
        """Write a batch's results. Set ``arranged`` to skip the shuffle if rows are already clustered by partition."""
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        clustered_df = (
            typed_df if arranged else typed_df.hint("rebalance", self.partition)
        )
        writer = clustered_df.withColumn("batch", F.lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", [self.partition, "batch"]
        )

    def read(self, partition_values: Collection) -> DataFrame:
        """Read the rows written by all batches so far for the given partition values."""
        table = Table(
            self.spark,
            self.path,
            StructType([*self.schema, StructField("batch", LONG)]),
            self.partition,
        )
        return table.read_slice(F.col(self.partition).isin(list(partition_values)))


@dataclass(frozen=True)
class StateTable:
    """State that each batch reads from the previous batch and rewrites in full.

    Batches alternate between two copies (double buffering), so a replayed batch finds its input state intact.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def before(self, batch_id: int) -> DataFrame:
        """Return the state written by the previous batch, or an empty DataFrame for the first batch."""
        previous_table = self._copy(batch_id - 1)
        return previous_table.read() if batch_id else previous_table.no_rows()

    def update(
        self, batch_id: int, update_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``update_fn`` to the previous state, write the result and read it back."""
        current_table = self._copy(batch_id)
        current_table.overwrite(update_fn(self.before(batch_id)))
        return current_table.read()

    def _copy(self, batch_id: int) -> Table:
        return Table(self.spark, f"{self.path}/{batch_id % 2}", self.schema)


@dataclass(frozen=True)
class Stream:
    """The source, target, checkpoint and trigger settings of a streaming job.

    Every job needs its own ``checkpoint``, on storage shared by all executors. The default ``trigger``
    processes all available data and then stops; ``{"processingTime": "5 minutes"}`` keeps the job running.
    ``options``, such as ``maxFilesPerTrigger``, are passed to the file source. New files must have new names.
    """

    spark: SparkSession
    source: str
    target: str
    checkpoint: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    options: Mapping[str, object] = field(default_factory=dict)

    def inputs(self) -> Inputs:
        """Return a fresh view of the raw tables, so each batch sees the latest manually maintained lookup tables."""
        return Inputs(self.spark, self.source)

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table as a file stream with its declared schema."""
        parent_dir, basename = self.inputs().path(table_name).rsplit("/", 1)
        reader = self.spark.readStream.schema(RAW_TABLES[table_name]).options(
            basePath=parent_dir, **self.options
        )
        # A plain path must be a directory; a glob pattern also supports single-file tables.
        return reader.parquet(f"{parent_dir}/{{{basename}}}")

    def ledger(
        self, name: str, schema: StructType, partition_col: str = "snapshot_date"
    ) -> BatchLog:
        """Return a batch log stored under the checkpoint, since batch IDs are only meaningful per checkpoint."""
        return BatchLog(
            self.spark, f"{self.checkpoint}/ledgers/{name}", schema, partition_col
        )

    def carried(self, name: str, schema: StructType) -> StateTable:
        """Return a state table that is stored under the checkpoint and persists across batches."""
        return StateTable(self.spark, f"{self.checkpoint}/carried/{name}", schema)

    def start(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the streaming query, calling ``process_batch`` with each micro-batch and its ID."""
        writer = df.writeStream.foreachBatch(process_batch).trigger(**self.trigger)
        return writer.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        ).start()
