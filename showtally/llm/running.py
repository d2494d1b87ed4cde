"""Running totals for keys that may have too many rows for a single window partition."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningTotals:
    """Computes running totals per non-null ``key``, ordered by ``index``, a gapless row number starting at 0 or above.

    Rows are split into chunks of at most ``stretch`` rows, one per window partition. The chunk totals are accumulated
    recursively, and each is carried into the next chunk. ``combine`` must be the binary equivalent of ``aggregate``,
    with 0 as its identity.
    """

    key: str
    index: str
    stretch: int
    aggregate: Callable[[str], Column] = F.sum
    combine: Callable[[Column, Column], Column] = operator.add
    backwards: bool = False

    def __post_init__(self) -> None:
        if self.stretch < 2:
            raise ValueError("A stretch must have room for at least two rows.")

    def of(self, df: DataFrame, columns: Sequence[str], max_index: int) -> DataFrame:
        """Replace ``columns``, which must not contain nulls, with their inclusive running totals."""
        chunked_df = df.withColumn(
            "_stretch", F.call_function("div", F.col(self.index), F.lit(self.stretch))
        )
        window = Window.partitionBy(self.key, "_stretch").orderBy(
            (F.desc if self.backwards else F.asc)(self.index)
        )
        partial_df = chunked_df.withColumns(
            {name: self.aggregate(name).over(window) for name in columns}
        )
        if max_index < self.stretch:
            return partial_df.drop("_stretch")

        chunks = chunked_df.groupBy(self.key, F.col("_stretch").alias(self.index))
        chunk_totals_df = chunks.agg(
            *[self.aggregate(name).alias(name) for name in columns]
        )
        next_chunk = (F.col(self.index) + (-1 if self.backwards else 1)).alias(
            "_stretch"
        )
        cumulative_df = self.of(chunk_totals_df, columns, max_index // self.stretch)
        carry_df = cumulative_df.select(
            self.key, next_chunk, F.struct(*columns).alias("_before")
        )
        totals = {
            name: self.combine(
                F.col(name), F.coalesce(F.col("_before")[name], F.lit(0))
            )
            for name in columns
        }
        return (
            partial_df.join(carry_df, [self.key, "_stretch"], "left")
            .withColumns(totals)
            .select(df.columns)
        )
