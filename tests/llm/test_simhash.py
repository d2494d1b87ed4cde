"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from showtally.llm import simhash
from showtally.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_partitioned_df,
    generate_text,
)
from tests.support import rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        )
    )


def reference_duplicate_groups(fingerprints: list[int], radius: int) -> list[tuple]:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(fingerprints))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
    ).any():
        labels = min_labels
    return list(zip(range(len(fingerprints)), fingerprints, labels.tolist()))


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(20)]
    near_duplicates = [text.replace(" ", " changed ", 1) for text in originals]
    texts = [
        *originals,
        *near_duplicates,
        originals[0].upper(),
        *[originals[1]] * 25,
        *EDGE_CASE_TEXTS,
        "a b",
        "a b c d",
        generate_text(rng, 40_000),
    ]
    expected = reference_duplicate_groups(list(map(plain_simhash, texts)), 3)
    assert rows(simhash.near_duplicate_groups(documents(spark, texts))) == expected
    assert sum(component_id < 20 for _, _, component_id in expected[20:40]) > 10


@pytest.mark.parametrize(
    ("radius", "tile_size", "section_size"), [(3, 7, 40), (0, 2048, 100), (20, 16, 60)]
)
def test_groups_fingerprints_across_tile_and_section_boundaries(
    spark, radius, tile_size, section_size
):
    rng = random.Random(2)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    cluster_center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(
            flip_random_bits(chain[-1], rng.choice([radius] * 9 + [radius + 1]))
        )
    fingerprints = [
        *chain,
        *(flip_random_bits(cluster_center, rng.randrange(4)) for _ in range(150)),
        0,
        7,
        15,
        2**64 - 1,
        2**63 - 1,
    ]
    fingerprints = [
        to_signed_int64(bits) for bits in rng.sample(fingerprints, len(fingerprints))
    ]
    fingerprints_df = materialize(
        create_partitioned_df(
            spark, list(enumerate(fingerprints)), "doc_id long, fingerprint long"
        ),
        "prints",
    )
    assert rows(
        simhash.group_fingerprints(fingerprints_df, radius, tile_size, section_size)
    ) == reference_duplicate_groups(fingerprints, radius)


@pytest.mark.parametrize(
    ("sections", "count"), [(1, 4), (65_536, 4), (10**6, 10), (10**9, 20)]
)
def test_band_masks_guarantee_a_match_at_hamming_distance_three(sections, count):
    masks = np.array(simhash.build_band_masks(3, sections)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert len(masks) == count and (differences[:, None] & masks == 0).any(axis=1).all()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 50) for seed in range(3)
    )
    records = [
        (4, text_a, "a"),
        (2, text_a, "b"),
        (None, text_a, "c"),
        (7, text_b, "d"),
        (7, text_b, "d"),
        (None, text_c, "e"),
    ]
    docs_df = create_partitioned_df(
        spark,
        [*records, (8, None, "f"), (9, "", "g")],
        "doc_id long, text string, component_id string",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == [
        (None, text_c, "e"),
        (2, text_a, "b"),
        (7, text_b, "d"),
        (8, None, "f"),
    ]
    assert rows(simhash.near_duplicate_groups(docs_df), "doc_id", "component_id")[
        :4
    ] == [(None, None), (None, 2), (2, 2), (4, 2)]


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.near_duplicate_groups(documents(spark, []))) == []
