"""Distributed connected components by iterative graph contraction.

Each task runs union-find on its own partition of the edges, and the next iteration's graph connects only those
local components that share a node. Nodes are re-ranked by hash in every iteration, so a constant fraction of
them is eliminated even in a long chain and the number of iterations is logarithmic. Edges are range-partitioned,
which spreads a high-degree node over many tasks and avoids skew.
"""

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.scratch import materialize

LINKS_PER_TASK = 1_000_000

# Maximum number of Arrow batches a task holds in memory at once, regardless of partition size.
_BATCHES_IN_MEMORY = 100

# Maximum factor by which the task count shrinks between iterations.
_FAN_IN = 16


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the ``root`` that identifies its connected component.

    ``edges`` must have two non-null columns of the same type. It is scanned several times, so materialize it first.
    """
    root_mappings = []
    num_tasks = edges.sparkSession.sparkContext.defaultParallelism
    remaining_edges = edges.count()
    for iteration in count():
        num_tasks = max(num_tasks, math.ceil(remaining_edges / edges_per_task), 1)
        local_roots = materialize(
            _merge_within_tasks(edges, iteration, num_tasks), "merged"
        )
        min_roots = materialize(
            local_roots.groupBy("node").agg(F.min("root").alias("root")), "roots"
        )
        root_mappings.append(min_roots)
        remaining_edges = local_roots.count() - min_roots.count()
        if remaining_edges == 0:
            break
        cross_edges = (
            local_roots.toDF("node", "other")
            .join(min_roots, "node")
            .where(F.col("root") != F.col("other"))
        )
        edges = cross_edges.select(F.col("root").alias("node"), "other").distinct()
        num_tasks //= _FAN_IN

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = mapping.join(roots.toDF("root", "later_root"), "root", "left")
        roots = joined.select("node", F.coalesce("later_root", "root").alias("root"))
    return roots


def _merge_within_tasks(edges: DataFrame, iteration: int, num_tasks: int) -> DataFrame:
    """Map each ``node`` to its local ``root``, the lowest-ranked node reachable through one task's edges."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(iteration), name).alias("rank"), F.col(name).alias("node")
        )
        for name in edges.columns
    ]
    high = F.greatest(*endpoints)
    low = F.least(*endpoints)
    oriented_edges = edges.select(
        high["node"].alias("high"),
        low["node"].alias("low"),
        high["rank"].alias("high_rank"),
        low["rank"].alias("low_rank"),
    )

    # Keep this self-contained so it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered_batches := list(islice(batches, _BATCHES_IN_MEMORY)):
            chunk = pd.concat(buffered_batches)
            rank_order = np.argsort(
                np.concatenate([chunk["high_rank"], chunk["low_rank"]])
            )
            nodes = pd.Index(
                np.concatenate([chunk["high"], chunk["low"]])[rank_order]
            ).unique()
            high_idx = nodes.get_indexer(chunk["high"])
            low_idx = nodes.get_indexer(chunk["low"])
            root = np.arange(len(nodes))
            while (root[high_idx] != root[low_idx]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[high_idx], root[low_idx]),
                    np.minimum(root[high_idx], root[low_idx]),
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    partitioned = (
        oriented_edges.repartitionByRange(num_tasks, "high_rank", "low_rank")
        if num_tasks > 1
        else oriented_edges.repartition(1)
    )
    return partitioned.mapInPandas(union_find, edges.toDF("node", "root").schema)
