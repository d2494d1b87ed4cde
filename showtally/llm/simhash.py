"""SimHash near-duplicate detection, using an exact, tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared with NumPy's XOR and bit count,
unless their popcounts differ by more than the Hamming radius, which rules out any match between them.

That alone would be quadratic in the corpus size, so tiles are built within hash buckets (the ``section`` column). The
64 bits are split into more than ``radius`` bands, so two matching fingerprints agree on some combination of all but
``radius`` bands. Each such combination buckets the fingerprints by those bits. No match is missed, and bucket size
stays constant as the corpus grows. A skewed bucket just has more tiles, whose pairs are spread across tasks.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.llm.frames import with_text_features
from showtally.operators.components import connected_components
from showtally.operators.tuning import get_shuffle_partitions, prepare_for_skew_join
from showtally.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE_SIZE = 2048
SECTION_SIZE = 16_384

_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 32


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the fingerprint as a signed 64-bit integer. A bit is set if it is set in over half the shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``radius``. Null and empty texts have fingerprint zero and
    match like any other. Duplicate rows each produce an output row, and ``component_id`` is null only if every id in
    the group is null. Other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    texts_df = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fingerprints_df = with_text_features(
        texts_df, "text", pa.schema({"fingerprint": pa.int64()}), compute_fingerprints
    )
    return group_fingerprints(
        materialize(fingerprints_df.drop("text"), "fingerprints"), radius
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, with all its columns.

    Ids may be duplicated or null. Null ids sort last, and ties on id are broken by a hash of the text. If several
    rows have the same id and text, only one is kept.
    """
    row_key = F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
    )
    keyed_df = docs.select(row_key.alias("doc_id"), F.struct("*").alias("row"))
    groups_df = near_duplicate_groups(
        keyed_df, radius, shingle_words, text_col=f"row.{text_col}"
    )
    canonical_df = (
        groups_df.filter(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .count()
    )
    canonical_df = materialize(canonical_df, "leaders")
    deduped_df = keyed_df.join(canonical_df.filter("count = 1"), "doc_id", "left_semi")
    duplicate_keys_df = canonical_df.filter("count > 1")
    if not duplicate_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            keyed_df.join(duplicate_keys_df, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduped_df.select("row.*")


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    bucket_size: int = SECTION_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``. Sizes only affect performance."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    tile_pairs_df = _candidate_tile_pairs(
        _build_tiles(distinct_df, radius, tile_size, bucket_size), radius
    )
    edges_df = tile_pairs_df.mapInArrow(
        lambda batches: _find_spanning_edges(batches, radius), "node long, other long"
    )
    roots_df = connected_components(materialize(edges_df, "links")).withColumnRenamed(
        "node", "fingerprint"
    )
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = with_root_df.join(prepare_for_skew_join(component_ids_df), "root")
    return fingerprints_df.join(labeled_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_band_masks(radius: int, num_buckets: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Uses the fewest bands that still leave every mask enough bits to distinguish ``num_buckets`` buckets.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be between 0 and 63.")
    valid_band_counts = (
        n for n in range(radius + 1, 65) if 1 << (64 // n) * (n - radius) >= num_buckets
    )
    num_bands = next(valid_band_counts, 64)
    bands = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    return [
        np.uint64(sum(subset)).view(np.int64).item()
        for subset in combinations(bands, num_bands - radius)
    ]


def _build_tiles(
    distinct_df: DataFrame, radius: int, tile_size: int, bucket_size: int
) -> DataFrame:
    """Group fingerprints by bucket (``section``) and popcount (``ones``), and split each group into ``tiles`` tiles."""
    num_buckets = max(1, math.ceil(distinct_df.count() / bucket_size))
    bucket_exprs = [
        mask_index * F.lit(num_buckets).cast("long")
        + F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), num_buckets)
        for mask_index, mask in enumerate(build_band_masks(radius, num_buckets))
    ]
    bucketed_df = distinct_df.select(
        "fingerprint",
        F.explode(F.array(*bucket_exprs)).alias("section"),
        F.bit_count("fingerprint").alias("ones"),
    )
    tile_counts_df = bucketed_df.groupBy("section", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile_id = F.pmod(F.hash("fingerprint"), "tiles")
    tiled_df = bucketed_df.join(
        prepare_for_skew_join(tile_counts_df), ["section", "ones"]
    ).withColumn("tile", tile_id)
    members = F.collect_list("fingerprint").alias("members")
    return materialize(
        tiled_df.groupBy("section", "ones", "tiles", "tile").agg(members), "tiles"
    )


def _candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in the same bucket whose popcounts differ by at most ``radius``."""
    probes_df = tiles_df.select(
        "section",
        F.col("ones").alias("own_ones"),
        F.col("tile").alias("own_tile"),
        F.col("members").alias("own_members"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    tile_counts_df = tiles_df.filter("tile = 0").select("section", "ones", "tiles")
    first_tile = F.when(
        F.col("ones") == F.col("own_ones"), F.col("own_tile")
    ).otherwise(0)
    candidates_df = probes_df.join(tile_counts_df, ["section", "ones"]).withColumn(
        "tile", F.explode(F.sequence(first_tile, F.col("tiles") - 1))
    )
    # Tile pairs are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    join_keys = ["section", "ones", "tile"]
    return (
        candidates_df.repartition(get_shuffle_partitions(tiles_df), *join_keys)
        .join(tiles_df, join_keys)
        .select("own_members", "members")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile pair's matches, which has fewer edges than the pair has fingerprints."""
    for batch in batches:
        forests = []
        for left, right in zip(*batch.columns):
            forests.append(
                _spanning_forest_edges(
                    _find_pairs_within_radius(
                        left.values.to_numpy(), right.values.to_numpy(), radius
                    )
                )
            )
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["node", "other"])


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    pairs = []
    for start in range(0, len(left), _ROWS_PER_BATCH):
        left_batch = left[start : start + _ROWS_PER_BATCH]
        distances = np.bitwise_count((left_batch[:, None] ^ right).view(np.uint64))
        left_indices, right_indices = np.divmod(
            np.flatnonzero(distances <= radius), len(right)
        )
        pairs.append([left_batch[left_indices], right[right_indices]])
    return np.concatenate(pairs, axis=1)


def _spanning_forest_edges(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root fingerprint in ``pairs`` to the smallest one in its connected component."""
    nodes, (src, dst) = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]
