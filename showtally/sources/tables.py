"""Parquet tables with a declared schema, and their read and write operations.

Every write except a plain append is idempotent. Writes that span partitions are not atomic, so a table supports
one writer at a time, and an interrupted job is simply rerun. These tables are modified in place, which suits logs
and internal job state; user-facing reports use the tables in ``versions`` instead.
"""

import logging
import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtally.functions.predicates import all_of
from showtally.sources.folders import is_folder, list_partitions

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files, optionally partitioned by the ``partition`` column.

    Rows in each file are sorted by the ``sorted_by`` columns, so filters on them can skip most Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    rebalances: bool = True
    sorted_by: Sequence[str] = ()

    def as_arranged(self) -> Self:
        """Return a copy that skips rebalancing, for writing rows already clustered by the partition column."""
        return replace(self, rebalances=False)

    def read(self) -> DataFrame:
        """Read the table. If it was never written, this raises instead of returning an empty DataFrame."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return is_folder(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._writer(self.no_rows()).mode("ignore").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        # With the default attempt ID, the job commit would also publish files left behind by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(self._laid_out(rows)).options(**attempt_options).mode(
            "append"
        ).parquet(self.path)

    def append_missing(
        self, rows: DataFrame, key: Sequence[str], among: Column | None = None
    ) -> None:
        """Append the rows whose key is not already in the table, using null-safe equality.

        ``among`` limits the partitions scanned, for callers that know which ones could contain the keys.
        """
        self.append(self._missing(rows, key, among))

    def _missing(
        self, rows: DataFrame, key: Sequence[str], among: Column | None
    ) -> DataFrame:
        if not self.exists():
            return rows
        existing_df = self.read() if among is None else self.read_slice(among)
        join_condition = all_of(
            F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in key
        )
        return rows.alias("new").join(
            existing_df.alias("stored"), join_condition, "left_anti"
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        logger.info("Overwriting %s.", self.path)
        writer = self._writer(self._laid_out(rows)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path)

    def replace_slice(self, rows: DataFrame, scope: Column) -> None:
        """Overwrite the partitions in ``scope`` with the matching rows, leaving other partitions unchanged.

        Spark's dynamic overwrite keeps partitions that receive no new rows. A date whose screenings were all
        cancelled would then keep stale data, so such partitions are explicitly emptied.
        """
        logger.info("Replacing a slice of %s.", self.path)
        self.create()
        folders = self.folders(scope)
        old_files = self._files_in(folders)
        writer = self._writer(self._laid_out(rows.filter(scope))).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
        unchanged_folders = {
            f"{self.path}/{file.split('/')[-2]}"
            for file in old_files & self._files_in(folders)
        }
        if not unchanged_folders:
            return

        stale_partitions_df = (
            self._read_folders(unchanged_folders)
            .select(F.col(self.partition).cast("string"))
            .distinct()
        )
        stale_values = {value for (value,) in stale_partitions_df.collect()}
        for folder, value in list_partitions(
            self.spark, self.path, self.partition
        ).items():
            if value in stale_values:
                logger.info("Emptying %s, which has no rows any more.", folder)
                self.no_rows().drop(self.partition).write.mode("overwrite").parquet(
                    folder
                )

    def folders(self, scope: Column) -> list[str]:
        """Return the existing partition folders in ``scope``. Only the table's root folder is listed."""
        return self._in_scope(
            list_partitions(self.spark, self.path, self.partition), scope
        )

    def _in_scope(
        self, partitions: Mapping[str, str | None], scope: Column
    ) -> list[str]:
        """Return the folders whose partition value is in ``scope``. The optimizer evaluates this without a job."""
        if not partitions:
            return []
        partition_listing = pa.table(
            {
                "folder": list(partitions),
                "value": pa.array(partitions.values(), pa.string()),
            }
        )
        partition_value = F.col("value").cast(self.schema[self.partition].dataType)
        in_scope_df = (
            self.spark.createDataFrame(partition_listing)
            .withColumn(self.partition, partition_value)
            .filter(scope)
        )
        return [row.folder for row in in_scope_df.select("folder").collect()]

    def read_slice(self, scope: Column) -> DataFrame:
        """Read the partitions in ``scope`` without listing files in other partitions."""
        return self._read_folders(self.folders(scope))

    def _files_in(self, folders: Collection[str]) -> set[str]:
        return set(self._read_folders(folders).inputFiles()) if folders else set()

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return (
            reader.parquet(*folders).selectExpr(*self.schema.names)
            if folders
            else self.no_rows()
        )

    def clear(self, scope: Column) -> None:
        """Delete all rows from the partitions in ``scope``."""
        self.replace_slice(self.no_rows(), scope)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Cast to the table's schema and rebalance, so a small partition becomes one file and a large one many."""
        typed_df = rows.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
        )
        return (
            typed_df.hint("rebalance", self.partition)
            if self.partition and self.rebalances
            else typed_df
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_columns = [self.partition] if self.partition else []
        sorted_df = (
            rows.sortWithinPartitions(*partition_columns, *self.sorted_by)
            if self.sorted_by
            else rows
        )
        return (
            sorted_df.write.partitionBy(*partition_columns)
            if partition_columns
            else sorted_df.write
        )
