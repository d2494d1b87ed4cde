"""Versioned tables bucketed by a join key, so that joining two of them needs no shuffle.

Spark reads bucketing metadata only from its catalog. Since the store is the source of truth, each read or write
registers a uniquely named catalog table and then drops it. The table is external, so dropping it deletes no files.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from showtally.operators.tuning import get_shuffle_partitions
from showtally.sources.folders import qualify_path
from showtally.sources.versions import VersionedTable


@dataclass(frozen=True, kw_only=True)
class BucketedTable(VersionedTable):
    """A table bucketed by ``key`` and always rewritten in full. ``buckets`` defaults to the shuffle partition count."""

    key: Sequence[str]
    buckets: int | None = None

    def stored_buckets(self) -> int:
        """Return the bucket count of the published version."""
        return _parse_bucket_count(*self._held())

    def with_buckets(self, num_buckets: int | None) -> Self:
        """Return a copy of this table that writes the given number of buckets."""
        return replace(self, buckets=num_buckets)

    def append(self, df: DataFrame) -> None:
        """Append rows by rewriting the whole table."""
        self.overwrite(self.read().unionByName(df.select(self.schema.names)))

    def _write(self, df: DataFrame, version: str) -> Collection[str]:
        num_buckets = self.buckets or get_shuffle_partitions(df)
        folder = f"{version}-{num_buckets}"
        # Repartitioning and bucketing use the same hash, so each task writes exactly one bucket.
        writer = (
            df.repartition(num_buckets, *self.key)
            .write.bucketBy(num_buckets, *self.key)
            .sortBy(*self.key)
        )
        with self._catalog_entry() as temp_table:
            writer.saveAsTable(
                temp_table, "parquet", path=qualify_path(self.spark, folder)
            )
        return [folder]

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        (folder,), key_columns = folders, ", ".join(self.key)
        bucket_clause = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {_parse_bucket_count(folder)} BUCKETS"
        with self._catalog_entry() as temp_table:
            statement = f"CREATE TABLE {temp_table} ({self.schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder"
            self.spark.sql(statement, {"folder": qualify_path(self.spark, folder)})
            return self.spark.table(temp_table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        temp_table = f"{self.name}_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _parse_bucket_count(folder: str) -> int:
    return int(folder.rpartition("-")[2])
