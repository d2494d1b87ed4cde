"""Shared DataFrame helpers for partitioning, batching and processing documents."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.arrays import byte_lengths, slice_by_weight
from showtally.operators.paging import Order, number_rows
from showtally.scratch import materialize

# At this batch size, arrays that use several bytes per character still fit in the CPU cache.
_TEXT_BYTES_PER_BATCH = 1 << 20

# Keys with more rows than this are treated as skewed and numbered across multiple tasks.
SKEW_THRESHOLD_ROWS = 1 << 17

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings and invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique column name that cannot collide with the caller's columns."""
    return f"held_{uuid.uuid4().hex}"


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Cap the session's Arrow batch size in bytes, unless a limit is already configured.

    Spark's default allows ten thousand long texts in one batch, and a task holds several copies of each batch.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * _TEXT_BYTES_PER_BATCH)


def estimate_num_partitions(
    docs: DataFrame, text_col: str, bytes_per_partition: int
) -> int:
    """Return the partition count that gives about ``bytes_per_partition`` of text each, with at least one per core."""
    total_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / bytes_per_partition),
    )


def count_copies(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows and add their count as ``copies``. If all ids are unique, only the id column is shuffled."""
    id_counts = df.groupBy(F.col(id_col).alias("shared_id")).count()
    duplicate_ids = materialize(
        id_counts.where("count > 1").drop("count"), "shared-ids"
    )
    one = F.lit(1).cast("long")
    if duplicate_ids.isEmpty():
        return df.withColumn("copies", one)
    same_id = F.col(id_col).eqNullSafe(F.col("shared_id"))
    deduplicated = (
        df.join(duplicate_ids, same_id, "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        df.join(duplicate_ids, same_id, "left_anti")
        .withColumn("copies", one)
        .unionByName(deduplicated)
    )


def row_number_by_key(
    df: DataFrame, key: str, order: Order, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key. The key must not be null.

    Keys with more than ``skew_threshold`` rows are range-partitioned and numbered across multiple tasks.
    """
    skewed_keys = materialize(
        df.groupBy(key).count().where(F.col("count") > skew_threshold).select(key),
        "crowded",
    )
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")
    )
    if skewed_keys.isEmpty():
        return df.withColumn("position", row_number)
    numbered = number_rows(df.join(skewed_keys, key, "left_semi"), [key, *order])
    offsets = materialize(
        numbered.groupBy(key).agg((F.min("position") - 1).alias("_before")), "starts"
    )
    skewed_df = (
        numbered.join(offsets, key)
        .withColumn("position", F.col("position") - F.col("_before"))
        .drop("_before")
    )
    return (
        df.join(skewed_keys, key, "left_anti")
        .withColumn("position", row_number)
        .unionByName(skewed_df)
    )


def with_text_features(
    docs: DataFrame,
    text_col: str,
    schema: pa.Schema,
    feature_fn: Callable[[pa.Array], Mapping[str, Sequence]],
) -> DataFrame:
    """Add the columns that ``feature_fn`` computes from full texts, replacing existing columns of the same names.

    No shuffle is needed, and only the text column is transferred from the JVM to Python.
    """

    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_by_weight(byte_lengths(texts), _TEXT_BYTES_PER_BATCH)
            yield pa.concat_arrays(
                [
                    pa.record_batch(feature_fn(texts[chunk]), schema).to_struct_array()
                    for chunk in chunks
                ]
            )

    limit_arrow_batch_size(docs)
    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a downstream filter.
    features_udf = F.arrow_udf(
        compute_features, from_arrow_schema(schema)
    ).asNondeterministic()
    temp_col = temp_column_name()
    features_df = docs.withColumn(temp_col, features_udf(sanitize_text(text_col)))
    return features_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)
