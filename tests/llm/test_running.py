"""Test chunked running totals against a sequential cumulative sum."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from showtally.llm.running import RunningTotals
from tests.llm.corpus import create_partitioned_df
from tests.support import rows, settings


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("stretch", [3, 100])
def test_chunked_totals_match_cumulative_sum(spark, stretch, backwards):
    rng = random.Random(1)
    step = -1 if backwards else 1
    positions_by_key = {
        -1: range(1),
        0: range(9),
        1: range(1, 10),
        2: range(28),
        3: range(5, 40),
    }
    series_by_key = {
        key: [(position, rng.randrange(-9, 99)) for position in positions][::step]
        for key, positions in positions_by_key.items()
    }
    records = [
        (key, position, value, value)
        for key, series in series_by_key.items()
        for position, value in series
    ]
    expected = [
        (key, position, total, value)
        for key, series in series_by_key.items()
        for (position, value), total in zip(
            series, accumulate(value for _, value in series)
        )
    ]
    input_df = create_partitioned_df(
        spark, records, "key long, at long, total long, value long"
    )
    assert rows(
        RunningTotals("key", "at", stretch, backwards=backwards).of(
            input_df, ["total"], 39
        )
    ) == sorted(expected)


def test_hot_key_is_distributed_across_partitions(spark):
    input_df = spark.range(100_000).selectExpr(
        "id div 100000 AS key", "id AS at", "1L AS total"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = RunningTotals("key", "at", 100).of(input_df, ["total"], 99_999)
        correct_counts = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("total") == F.col("at") + 1))
            .collect()
        )
    assert (
        sum(count for _, count in correct_counts) == 100_000
        and max(count for _, count in correct_counts) < 25_000
    )


def test_rejects_chunk_size_of_one():
    with pytest.raises(ValueError, match="two rows"):
        RunningTotals("key", "at", 1)
