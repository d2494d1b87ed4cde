"""Approximate nearest-neighbour search over cinemas, by cosine similarity of their film profiles.

Cinemas are sorted by several locality-sensitive hashes (LSH), and each ordering is split into fixed-size blocks.
Cinemas are compared only within a block, so the cost grows linearly, and a large group of identical cinemas
fills more blocks instead of causing skew. Similarities are exact; the choice of neighbours is approximate.

Larger chains need more orderings, so their number is adaptive. A bounded sample of cinemas is compared with all
others, and orderings are added until the sample's neighbours are nearly as similar as its exact nearest neighbours.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.operators.paging import number_rows, top_n_per_group
from showtally.operators.screenings import total
from showtally.operators.tuning import get_shuffle_partitions, clamp_partition_count
from showtally.scratch import materialize

# Stop when the audit sample's neighbours reach this fraction of the similarity of its exact nearest neighbours.
TARGET_QUALITY = 0.99
AUDIT_SAMPLE_SIZE = 500

# A cinema's sort key in an ordering has _SORT_KEY_DIGITS digits. Each digit identifies which of
# _CHOICES_PER_DIGIT random directions gives the largest projection of its profile.
_CHOICES_PER_DIGIT = 8
_SORT_KEY_DIGITS = 16
_ORDERINGS_PER_ROUND = 8

_PAIRS_PER_TASK = 250_000

# Round cosine similarities so that floating-point noise from summation order does not break ties.
_DECIMALS = 12

_PAIR_SCHEMA = "pos_cinema string, peer string, similarity double"


class _TaskFunctions(NamedTuple):
    place: Callable[[Iterator[pd.DataFrame], int], Iterator[pd.DataFrame]]
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def find_nearest_cinemas(
    weights: DataFrame,
    num_peers: int = 5,
    quality: float = TARGET_QUALITY,
    block_size: int = 256,
) -> DataFrame:
    """Return each cinema's ``num_peers`` most similar cinemas with their ``peer_rank`` and ``similarity``.

    ``weights`` has one ``weight`` per ``pos_cinema`` and ``film``. Measured on the audit sample, mean similarity is
    at least ``quality`` times that of the exact nearest neighbours, regardless of chain size.
    """
    if block_size <= num_peers or not 0 < quality < 1:
        raise ValueError(
            f"Blocks of {block_size} cinemas cannot supply {num_peers} peers each at a quality of {quality}."
        )
    task_functions = _make_task_functions(num_peers, block_size)
    profiles = materialize(_build_profiles(weights), "profiles")
    sample = profiles.orderBy(F.xxhash64("pos_cinema"), "pos_cinema").limit(
        AUDIT_SAMPLE_SIZE
    )
    sample_pdf = sample.toArrow().to_pandas()
    find_neighbours = task_functions.compare
    num_cinemas = profiles.count()
    num_partitions = clamp_partition_count(
        profiles, num_cinemas * num_peers * _ORDERINGS_PER_ROUND / _PAIRS_PER_TASK
    )

    def select_top_peers(pairs: DataFrame) -> DataFrame:
        by_cinema = pairs.repartition(num_partitions, "pos_cinema")
        deduplicated = by_cinema.groupBy("pos_cinema", "peer").agg(
            F.max("similarity").alias("similarity")
        )
        return top_n_per_group(
            deduplicated,
            ["pos_cinema"],
            [F.desc("similarity"), "peer"],
            num_peers,
            "peer_rank",
        )

    def sum_sample_similarity(neighbours: DataFrame) -> float:
        return (
            neighbours.join(sample, "pos_cinema", "left_semi")
            .agg(total("similarity"))
            .first()[0]
        )

    exact_pairs = profiles.mapInPandas(
        lambda batches: (find_neighbours(sample_pdf, batch) for batch in batches),
        _PAIR_SCHEMA,
    )
    exact_total = sum_sample_similarity(select_top_peers(exact_pairs))
    top_peers = exact_pairs.limit(0).withColumn("peer_rank", F.lit(0))
    for round_no in count():
        pairs = _find_candidate_pairs(
            profiles,
            num_cinemas,
            _get_similarity_thresholds(top_peers, num_peers),
            task_functions,
            round_no,
            block_size,
        )
        top_peers = materialize(
            select_top_peers(pairs.union(top_peers.drop("peer_rank"))), "peers"
        )
        if (
            exact_total - sum_sample_similarity(top_peers)
            <= (1 - quality) * abs(exact_total) + 1e-6
        ):
            return top_peers.select("pos_cinema", "peer_rank", "peer", "similarity")


def _get_similarity_thresholds(top_peers: DataFrame, num_peers: int) -> DataFrame:
    """Return the similarity of the lowest-ranked peer for each cinema that already has ``num_peers`` peers."""
    return top_peers.where(F.col("peer_rank") == num_peers).select(
        "pos_cinema", F.col("similarity").alias("to_beat")
    )


def _find_candidate_pairs(
    profiles: DataFrame,
    num_cinemas: int,
    thresholds: DataFrame,
    task_functions: _TaskFunctions,
    round_no: int,
    block_size: int,
) -> DataFrame:
    """Return each cinema's nearest neighbours within its block, for each ordering in this round.

    Pairs below the cinema's ``to_beat`` threshold cannot replace a current peer, so they are dropped before the shuffle.
    """
    compute_sort_keys, find_neighbours = task_functions

    def find_block_candidates(block_pdf: pd.DataFrame) -> pd.DataFrame:
        pairs = find_neighbours(block_pdf, block_pdf)
        min_similarity = (
            block_pdf.set_index("pos_cinema")["to_beat"]
            .reindex(pairs["pos_cinema"])
            .to_numpy(float)
        )
        return pairs[~(pairs["similarity"] < min_similarity)]

    hashed = profiles.mapInPandas(
        lambda batches: compute_sort_keys(batches, round_no),
        "pos_cinema string, places array<long>",
    )
    sort_keys = hashed.select(
        "pos_cinema", F.posexplode("places").alias("order_no", "place")
    )
    ordered = number_rows(sort_keys, ["order_no", "place", "pos_cinema"])
    offset = F.col("position") - 1 - F.col("order_no").cast("long") * num_cinemas
    # Merge the remainder into the last block of each ordering to avoid an undersized block.
    block = F.least(
        F.floor(offset / block_size), F.lit(max(num_cinemas // block_size - 1, 0))
    )
    return (
        ordered.select("order_no", block.alias("block"), "pos_cinema")
        .join(profiles.join(thresholds, "pos_cinema", "left"), "pos_cinema")
        .repartition(get_shuffle_partitions(profiles), "order_no", "block")
        .groupBy("order_no", "block")
        .applyInPandas(find_block_candidates, _PAIR_SCHEMA)
    )


def _build_profiles(weights: DataFrame) -> DataFrame:
    """Collect each cinema's non-zero weights into parallel ``films`` and ``weights`` arrays, one entry per title."""
    entry = F.struct("film", F.col("weight").cast("double").alias("weight"))
    grouped = (
        weights.where(F.col("weight") != 0)
        .groupBy("pos_cinema")
        .agg(F.collect_list(entry).alias("entries"))
    )
    return grouped.selectExpr(
        "pos_cinema", "entries.film AS films", "entries.weight AS weights"
    )


def _make_task_functions(num_peers: int, block_size: int) -> _TaskFunctions:
    """Build the executor-side functions. Nested functions are pickled by value, so executors do not need this package."""

    def to_normalized_matrix(profiles: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the profiles as L2-normalized matrix rows, along with the film for each column."""
        columns, films = pd.factorize(
            np.concatenate(profiles["films"].to_numpy()), sort=True
        )
        rows = np.repeat(np.arange(len(profiles)), profiles["films"].map(len))
        matrix = np.zeros((len(profiles), len(films)))
        matrix[rows, columns] = np.concatenate(profiles["weights"].to_numpy())
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), films

    def compute_sort_keys(
        batches: Iterator[pd.DataFrame], round_no: int
    ) -> Iterator[pd.DataFrame]:
        """Yield each cinema's LSH sort key per ordering. Directions are seeded by film name so they match across tasks."""
        shape = (_ORDERINGS_PER_ROUND, _SORT_KEY_DIGITS, _CHOICES_PER_DIGIT)
        for batch in batches:
            for start in range(0, len(batch), block_size):
                profiles = batch[start : start + block_size]
                matrix, films = to_normalized_matrix(profiles)
                seeds = ([zlib.crc32(film.encode()), round_no] for film in films)
                directions = [
                    np.random.default_rng(seed).normal(size=shape) for seed in seeds
                ]
                digits = np.tensordot(matrix, directions, axes=1).argmax(axis=-1)
                yield profiles[["pos_cinema"]].assign(
                    places=list(
                        digits @ _CHOICES_PER_DIGIT ** np.arange(_SORT_KEY_DIGITS)
                    )
                )

    def find_neighbours(
        cinemas: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        """Return each cinema's ``num_peers`` nearest neighbours among ``candidates``, breaking ties by name."""
        candidates = candidates.sort_values("pos_cinema")
        names = cinemas["pos_cinema"].to_numpy()
        candidate_names = pd.Index(candidates["pos_cinema"])
        matrix, _ = to_normalized_matrix(pd.concat([cinemas, candidates]))
        # Pad with a sentinel column: when masking self-matches, a cinema that is not a candidate gets index -1.
        cosines = np.pad(
            np.around(matrix[: len(names)] @ matrix[len(names) :].T, _DECIMALS),
            ((0, 0), (0, 1)),
        )
        rows = np.arange(len(names))
        top_indices = []
        similarities = []
        cosines[:, -1] = cosines[rows, candidate_names.get_indexer(names)] = -np.inf
        for _ in range(num_peers):
            top_indices.append(cosines.argmax(axis=1))
            similarities.append(cosines[rows, top_indices[-1]])
            cosines[rows, top_indices[-1]] = -np.inf
        pairs = pd.DataFrame(
            {
                "pos_cinema": np.tile(names, num_peers),
                "peer": candidate_names[np.ravel(top_indices)],
            }
        )
        return pairs.assign(similarity=np.ravel(similarities))[
            np.isfinite(similarities).ravel()
        ]

    return _TaskFunctions(compute_sort_keys, find_neighbours)
