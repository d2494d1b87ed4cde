"""Approximate nearest neighbour search by inner product, with one robust-pruned graph per shard (see ``pruned_graph``).

Distinct rows are hash-partitioned into shards of bounded size, so a hot id or a cluster of equal or similar vectors
is spread across all shards. Edges connect vectors by cosine similarity, ignoring their norms. A search starts from the
vectors with the largest norms plus some random ones, and ranks nodes by the raw inner product.

At search time, each task loads a shard group (the ``rack`` column) sized to fit in memory, streams the queries through
it in blocks, and emits only each query's top k for the whole group. The index is therefore shuffled once regardless of
the number of queries, and neither side is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.arrays import list_array, concat_ranges, run_start_mask
from showtally.llm.pruned_graph import (
    ENTRY_POINTS,
    GraphParams,
    InnerProductSpace,
    beam_search,
    build_graph,
)
from showtally.operators.paging import top_n_per_group
from showtally.operators.tuning import get_shuffle_partitions
from showtally.scratch import materialize

SHARD_ROWS = 8192
SHARD_GROUP_BYTES = 192 << 20
QUERY_BLOCK_ROWS = 256
SEARCH_BEAM_WIDTH = 96

# A node is a distinct vector within a shard, with the sorted ids of the rows that share it.
_NODE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "node": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "vector": pa.list_(pa.float64()),
        "edges": pa.list_(pa.int32()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's vectors and edges, and returns a function that maps query vectors to candidate nodes.
_CandidateGenerator = Callable[
    [np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def build_graph_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    params: GraphParams = GraphParams(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build the graph index, one row per node, and materialize it in shared storage. It can be saved like any table.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or non-finite component.
    Duplicate rows are indexed once, other columns are ignored, and an empty input produces an empty index.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        points, row_to_node = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        shuffled = np.random.default_rng(0).permutation(len(points))
        top_by_norm = np.argsort(
            -np.square(points).sum(axis=1)[shuffled], kind="stable"
        )[: ENTRY_POINTS // 2]
        order = np.concatenate(
            [shuffled[top_by_norm], np.delete(shuffled, top_by_norm)]
        )
        points = points[order]
        row_to_node = np.argsort(order)[row_to_node]
        nodes, ids = np.unique(np.stack([row_to_node, rows["id"].to_numpy()]), axis=1)
        edges = build_graph(InnerProductSpace(_l2_normalize(points)), params)
        columns = (
            rows["shard"][: len(points)],
            np.arange(len(points)),
            list_array(np.bincount(nodes), ids),
        )
        return pa.table([*columns, _lists(points), _lists(edges)], schema=_NODE_SCHEMA)

    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    num_shards = max(1, math.ceil(valid_df.count() / shard_rows))
    sharded = valid_df.withColumns(
        {"shard": _hash_bucket(num_shards), "size": F.size("vector")}
    )
    # Shards are small but CPU-intensive, so the partition count must not be derived from the data size.
    grouped = sharded.repartition(
        max(num_shards, get_shuffle_partitions(valid_df)), "shard", "size"
    ).groupBy("shard", "size")
    return materialize(
        grouped.applyInArrow(build_shard, from_arrow_schema(_NODE_SCHEMA)), "graphs"
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_rows: int = QUERY_BLOCK_ROWS,
    shard_group_bytes: int = SHARD_GROUP_BYTES,
) -> DataFrame:
    """Return each valid query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision, with ties broken by the smaller id.
    A query never matches its own id or a vector of another dimension, and gets fewer rows only if no more exist.
    An id with several vectors appears once, with its best score. Block and shard group sizes do not affect the result.
    """

    def make_graph_searcher(
        points: np.ndarray, edges: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        space = InnerProductSpace(points)
        return lambda query_vectors: beam_search(
            space, edges, query_vectors, max(beam_width, 2 * k)
        )[0][:, : 2 * k]

    return _search_top_k(
        index,
        _filter_valid_vectors(queries, id_col, vector_col),
        k,
        make_graph_searcher,
        block_rows,
        shard_group_bytes,
    )


def search_brute_force(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Score every node to get the exact top ``k``, as ground truth for measuring ``search_graph_index`` recall."""

    def make_scanner(
        points: np.ndarray, _: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        def get_candidates(query_vectors: np.ndarray) -> np.ndarray:
            scores = query_vectors @ points.T
            order = np.argsort(-scores)
            cutoff = np.take_along_axis(scores, order[:, : 2 * k][:, -1:], axis=1)
            return order[:, : (scores >= cutoff).sum(axis=1).max()]

        return get_candidates

    return _search_top_k(
        index,
        _filter_valid_vectors(queries, id_col, vector_col),
        k,
        make_scanner,
        QUERY_BLOCK_ROWS,
        SHARD_GROUP_BYTES,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return df.where(F.col("id").isNotNull() & is_finite & is_nonzero).distinct()


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_buckets))


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    generator: _CandidateGenerator,
    block_rows: int,
    shard_group_bytes: int,
) -> DataFrame:
    def load_shard(batches: Iterable[pa.RecordBatch]) -> tuple:
        nodes = pa.Table.from_batches(batches)
        points = _to_matrix(nodes["vector"])
        return (
            points,
            pa.concat_arrays(nodes["ids"].chunks),
            generator(points, _to_matrix(nodes["edges"])),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in _group_batches_by_key(batches, "rack", "size"):
            graphs = []
            for (shard,), shard_batches in _group_batches_by_key(
                group_batches, "shard"
            ):
                if shard < num_shards:
                    graphs.append(load_shard(shard_batches))
                elif graphs:
                    for block in _split_batches(shard_batches, block_rows):
                        matches = pa.concat_tables(
                            _rerank_candidates(block, *graph, k) for graph in graphs
                        )
                        yield from matches.take(
                            _top_k_indices(
                                *(col.to_numpy() for col in matches.columns), k
                            )
                        ).to_batches()

    node_bytes = 8 * (F.size("vector") + F.size("ids")) + 4 * F.size("edges")
    num_shards, index_bytes = (
        index.agg(F.max("shard") + 1, F.sum(node_bytes)).fillna(1).first()
    )
    num_groups = min(
        num_shards,
        max(
            math.ceil(index_bytes / shard_group_bytes),
            index.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    # Give the queries a sentinel shard id so that they sort after the last shard of every group.
    tagged_queries = queries.withColumn("shard", F.lit(num_shards))
    group_ids = F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    sides = index.withColumn(
        "rack", (F.col("shard") % num_groups).cast("int")
    ), tagged_queries.withColumn("rack", group_ids)
    partitioned = DataFrame.unionByName(
        *sides, allowMissingColumns=True
    ).repartitionById(num_groups, "rack")
    ordered = partitioned.withColumn("size", F.size("vector")).sortWithinPartitions(
        "rack", "size", "shard", "node"
    )
    matches = ordered.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key_cols``, yielding each key with an iterator over its batch slices."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in key_cols]
            run_starts = np.flatnonzero(
                np.any([run_start_mask(key) for key in keys], axis=0)
            ).tolist()
            for start, end in pairwise([*run_starts, len(batch)]):
                yield tuple(key[start] for key in keys), batch[start:end]

    return (
        (key, map(itemgetter(1), run))
        for key, run in groupby(iter_slices(), key=itemgetter(0))
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(start, max_rows))
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _top_k_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct ids, in descending score order."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    by_id = np.lexsort((vec_ids[order], query_ids[order]))
    order = order[
        np.sort(
            by_id[
                run_start_mask(query_ids[order[by_id]])
                | run_start_mask(vec_ids[order[by_id]])
            ]
        )
    ]
    run_starts = np.flatnonzero(run_start_mask(query_ids[order]))
    return order[
        concat_ranges(run_starts, np.minimum(np.diff(run_starts, append=len(order)), k))
    ]


def _rerank_candidates(
    queries: pa.Table,
    points: np.ndarray,
    ids: pa.ListArray,
    get_candidates: Callable[[np.ndarray], np.ndarray],
    k: int,
) -> pa.Table:
    """Score the candidate nodes on the original vectors and return each query's top ``k`` ids.

    A query whose candidates yield fewer than ``k`` ids falls back to a full scan of the shard.
    """
    query_vectors = _to_matrix(queries["vector"])
    query_ids = queries["id"].to_numpy()
    candidates = get_candidates(query_vectors)
    query_idx, candidate_idx = np.nonzero(candidates < len(points))
    nodes = candidates[query_idx, candidate_idx]
    # Sum from left to right so that equal vectors get identical scores regardless of their position.
    scores = np.cumsum(query_vectors[query_idx] * points[nodes], axis=1)[:, -1]
    counts = np.minimum(ids.value_lengths().to_numpy()[nodes], k + 1)
    vec_ids = ids.values.to_numpy()[
        concat_ranges(ids.offsets.to_numpy()[nodes], counts)
    ]
    query_idx = np.repeat(query_idx, counts)
    scores = np.repeat(scores, counts)
    non_self = np.flatnonzero(vec_ids != query_ids[query_idx])
    top_k = non_self[
        _top_k_indices(query_idx[non_self], vec_ids[non_self], scores[non_self], k)
    ]

    needs_scan = (np.bincount(query_idx[top_k], minlength=len(queries)) < k) & (
        candidates.shape[1] < len(points)
    )
    top_k = top_k[~needs_scan[query_idx[top_k]]]
    all_nodes = np.arange(len(points))[None]
    scanned = (
        _rerank_candidates(queries.slice(row, 1), points, ids, lambda _: all_nodes, k)
        for row in np.flatnonzero(needs_scan)
    )
    return pa.concat_tables(
        [
            pa.table(
                [query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]],
                schema=_MATCH_SCHEMA,
            ),
            *scanned,
        ]
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    scaled = points / np.abs(points).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())
