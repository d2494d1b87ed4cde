"""Identify markets as the connected components of the graph of competing cinemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.components import LINKS_PER_TASK, connected_components
from showtally.operators.tuning import prepare_for_skew_join
from showtally.scratch import materialize


def find_competition_markets(
    pairs: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each cinema code in the competitor pairs with its ``market`` (the smallest member code) and market size."""
    edges = materialize(
        pairs.select(
            F.col("own_code").alias("node"), F.col("cinema_code").alias("other")
        ),
        "links",
    )
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, is_own)")
    nodes = endpoints.groupBy("node").agg(F.bool_or("is_own").alias("is_own"))
    members = materialize(
        nodes.join(connected_components(edges, links_per_task), "node"), "members"
    )
    markets = members.groupBy("root").agg(
        F.min("node").alias("market"),
        F.count("*").alias("market_size"),
        F.count_if("is_own").alias("own_cinemas"),
    )
    return members.join(prepare_for_skew_join(markets), "root").select(
        F.col("node").alias("cinema_code"), "market", "market_size", "own_cinemas"
    )
