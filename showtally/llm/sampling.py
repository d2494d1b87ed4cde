"""Deterministic, size-bounded text samples for model fitting, independent of how the input is partitioned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.paging import top_n_per_group
from showtally.scratch import materialize

# Above this size, the per-label sampling fractions are joined with a shuffle instead of a broadcast.
_BROADCAST_BYTES = 8 << 20


def sample_texts(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct ``text`` values with the lowest hashes per non-null ``label``, with their ``rank``.

    A first pass estimates a hash threshold per label, so that only about twice that many texts need to be ranked.
    """
    hashed_df = df.filter(F.col("label").isNotNull()).select(
        "label", "text", F.xxhash64("text").alias("draw")
    )
    fraction = ((2 * size + 50) / F.approx_count_distinct("draw")).alias("share")
    fractions_df = materialize(hashed_df.groupBy("label").agg(fraction), "shares")
    can_broadcast = (
        fractions_df.agg(F.sum(F.octet_length("label") + 32)).first()[0] or 0
    ) <= _BROADCAST_BYTES
    joined_df = hashed_df.join(
        F.broadcast(fractions_df) if can_broadcast else fractions_df, "label"
    )
    candidates_df = (
        joined_df.filter(F.col("draw") / 2.0**64 + 0.5 <= F.col("share"))
        .drop("share")
        .distinct()
    )
    return materialize(
        top_n_per_group(candidates_df, ["label"], ["draw", "text"], size, "rank").drop(
            "draw"
        ),
        "sample",
    )
