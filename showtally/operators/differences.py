"""Reconciliation of two copies or versions of a table. Comparisons are null-safe and ignore row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import any_of
from showtally.operators.screenings import total

# Number of hash seeds; a checksum contains one sum of 64-bit row hashes per seed.
_SEEDS = 2


def compute_checksums(df: DataFrame, key: str) -> DataFrame:
    """Compute a ``checksum`` over all columns per key value, in one scan that shuffles one row per task and key value.

    Hashes are summed because XOR would cancel out duplicate rows. Spark's hash skips nulls, so each value is hashed
    with a null flag; otherwise a value shifted into an adjacent null column would go undetected.
    """
    hash_inputs = [
        expr for name in df.columns for expr in (F.isnull(name), F.col(name))
    ]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in range(_SEEDS)
    ]
    return df.groupBy(key).agg(
        F.concat_ws(":", F.count("*"), *hash_sums).alias("checksum")
    )


def count_unmatched_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return exact counts of missing and surplus rows in ``target`` per key value, including duplicates."""
    net_counts = (
        _union_with_sign(target, source)
        .groupBy(*source.columns)
        .agg(F.sum("sign").alias("balance"))
    )
    missing, surplus = (
        F.greatest(delta, F.lit(0)) for delta in (F.col("balance"), -F.col("balance"))
    )
    return net_counts.groupBy(key).agg(
        total(missing).alias("missing_rows"), total(surplus).alias("surplus_rows")
    )


def diff_measures(
    old: DataFrame, new: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys with the delta (new minus old) of each measure.

    Both tables must have one row per key. They are diffed in a single aggregation, so null keys need no special handling.
    """
    deltas = {
        f"{name}_change": total(F.col(name) * F.col("sign")).cast(
            new.schema[name].dataType
        )
        for name in measures
    }
    row_delta = F.sum("sign")
    change_type = (
        F.when(row_delta > 0, "added")
        .when(row_delta < 0, "removed")
        .otherwise("changed")
        .alias("change")
    )
    diff = (
        _union_with_sign(old, new)
        .groupBy(*key)
        .agg(change_type, *[delta.alias(name) for name, delta in deltas.items()])
    )
    return diff.filter(
        (F.col("change") != "changed") | any_of(F.col(name) != 0 for name in deltas)
    )


def _union_with_sign(negative_df: DataFrame, positive_df: DataFrame) -> DataFrame:
    sign = F.lit(1).cast("byte")
    return negative_df.withColumn("sign", -sign).unionByName(
        positive_df.withColumn("sign", sign)
    )
