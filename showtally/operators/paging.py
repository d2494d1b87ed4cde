"""Ranking, row numbering and pagination that avoid moving a whole group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.scratch import materialize

PAGE_SIZE = 30

Order = Sequence[str | Column]

# Spark pushes window group limits below the shuffle only up to this size. Larger limits use number_rows instead.
_MAX_LIMIT_PUSHDOWN_ROWS = 1000

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def ascending(*col_names: str) -> list[Column]:
    """Build ascending sort keys with nulls last, the convention for all reports."""
    return [F.asc_nulls_last(name) for name in col_names]


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Build nulls-last sort keys from column names, where a leading ``-`` means descending."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in order
    ]


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``rank_col``. Spark applies the limit before the shuffle."""
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def page_offset(page: int, size: int) -> int:
    """Return the row offset of a 1-based page."""
    if page < 1 or size < 1:
        raise ValueError(f"Page and page size count from 1, but are {page} and {size}.")
    return (page - 1) * size


def count_matches(
    rows: DataFrame, groups: Sequence[str] = (), share_work: bool = False
) -> DataFrame:
    """Count the rows of each group as ``total``, with partial aggregation before the shuffle.

    For expensive inputs, ``share_work`` prevents column pruning by making the count depend on every column, as
    the page query does. Spark can then reuse the upstream shuffles for both queries.
    """
    count_expr = (
        F.count_if(F.hash(*rows.columns) >= -(2**31)) if share_work else F.count("*")
    )
    return rows.groupBy(*groups).agg(count_expr.alias("total"))


def paginate(
    rows: DataFrame,
    order: Order,
    page: int = 1,
    size: int = PAGE_SIZE,
    groups: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one page per group, with each row's ``position`` and the group's ``total`` before pagination.

    Ties are broken by the remaining columns, so pages neither overlap nor skip rows. Each task emits only the
    rows that could reach the page. ``totals`` overrides ``count_matches`` and is required if the input has
    already been pruned.
    """
    offset = page_offset(page, size)
    value_cols = [name for name in rows.columns if name not in groups]
    top_df = first_n_per_group(
        rows, groups, [*order, *ascending(*value_cols)], offset + size
    )
    totals = count_matches(rows, groups) if totals is None else totals
    page_df = _join_group_value(
        top_df.filter(F.col("position") > offset), totals, groups, "total"
    )
    return page_df.select(*groups, F.col("position").cast("long"), "total", *value_cols)


def first_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group with their ``position``. Scales to arbitrarily large limits."""
    if limit <= _MAX_LIMIT_PUSHDOWN_ROWS:
        return top_n_per_group(rows, groups, order, limit, "position")
    numbered_df = number_rows(rows, [*groups, *order])
    group_starts = numbered_df.groupBy(*groups).agg(F.min("position").alias("_first"))
    position = (F.col("position") - F.col("_first") + 1).alias("position")
    ranked_df = _join_group_value(numbered_df, group_starts, groups, "_first").select(
        *rows.columns, position
    )
    return ranked_df.filter(F.col("position") <= limit)


def _join_group_value(
    rows: DataFrame, lookup_df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``value_col`` from a lookup table with one row per group, using a null-safe join."""
    if not groups:
        return rows.withColumn(value_col, lookup_df.select(value_col).scalar())
    join_key = F.struct(*groups).alias("_group")
    return rows.select("*", join_key).join(
        lookup_df.select(join_key, value_col), "_group", "left"
    )


def number_rows(
    rows: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Assign consecutive 1-based row numbers in the given order, without a single-partition window.

    Rows are range-partitioned by the sort and numbered within each partition, then offset by the row counts of
    the preceding partitions (one count per task). Ties are broken by source partition ID, so heavily duplicated
    keys spread over several partitions. The sorted rows are materialized because recomputing them could sample
    different range boundaries.
    """
    sorted_df = rows.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    materialized_df = materialize(
        sorted_df.select(*rows.columns, F.monotonically_increasing_id().alias("_id")),
        "sorted",
    )

    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    position = (
        F.lit(offsets).cast("array<long>")[partition_id]
        + F.col("_id") % (1 << _ROW_BITS)
        + 1
    )
    return materialized_df.select(position.alias(output_col), *rows.columns)


def cut_into_pages(rows: DataFrame, order: Order, size: int = PAGE_SIZE) -> DataFrame:
    """Add each row's ``position`` in the given order and its ``page`` number."""
    page = F.expr(f"(position - 1) div {size:d} + 1")
    return number_rows(rows, order).select(
        "position", page.alias("page"), *rows.columns
    )
