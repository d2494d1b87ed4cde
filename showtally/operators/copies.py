"""Expansion of counted rows back into individual duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 1 << 12


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to avoid building one very large array."""
    remaining_copies = F.explode(
        F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("copies", F.lit(_COPIES_PER_CHUNK)))
    )
    return (
        df.withColumn("copies", remaining_copies)
        .withColumn("copies", copy_index)
        .drop("copies")
    )
