"""The price comparison as a shuffle-free bucketed join, with skewed cinemas salted in advance.

Spark cannot split a hot key in a bucketed join. If a cinema has many shows, or is tracked by many competitors, its
shows are therefore spread over several salt values (the ``lane`` column) and its edges are replicated for each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.operators.competitors import EDGE_COLUMNS
from showtally.operators.prices import SHOW_COLUMNS
from showtally.operators.tuning import prepare_for_skew_join

_CODE_COLUMN = "compete_cinema_code"

SALTED_KEY = (_CODE_COLUMN, "lane")

# Approximate limit on join output rows per salted key.
ROWS_PER_SALT = 1_000_000


def salt_shows(
    shows: DataFrame, edges: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Add the ``lane`` salt column to each show, dropping shows with a null cinema code."""
    edge_counts = edges.groupBy(_CODE_COLUMN).agg(F.count("*").alias("edges"))
    num_salts = F.ceil(
        F.col("count") * F.coalesce("edges", F.lit(1)) / rows_per_salt
    ).alias("lanes")
    salt_counts = (
        shows.groupBy(_CODE_COLUMN)
        .count()
        .join(edge_counts, _CODE_COLUMN, "left")
        .select(_CODE_COLUMN, num_salts)
    )
    joined_df = shows.filter(all_not_null(_CODE_COLUMN)).join(
        prepare_for_skew_join(salt_counts), _CODE_COLUMN
    )
    return joined_df.select(
        *shows.columns, F.pmod(F.xxhash64(*SHOW_COLUMNS), "lanes").alias("lane")
    )


def replicate_edges_by_salt(edges: DataFrame, shows: DataFrame) -> DataFrame:
    """Replicate each edge for every salt value of its cinema's shows. Edges with no matching shows are kept once."""
    salted_keys = prepare_for_skew_join(shows.select(*SALTED_KEY).distinct())
    return edges.join(salted_keys, _CODE_COLUMN, "left").withColumn(
        "lane", F.coalesce("lane", F.xxhash64(*EDGE_COLUMNS))
    )


def join_salted(edges: DataFrame, shows: DataFrame) -> DataFrame:
    """Join salted edges and shows, producing the same result as ``price_comparison``."""
    return edges.join(shows.hint("merge"), list(SALTED_KEY), "left").select(
        *EDGE_COLUMNS, *SHOW_COLUMNS, "pulled_at"
    )
