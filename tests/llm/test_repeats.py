"""Test substring deduplication and the underlying LCP array against brute-force references."""

import os
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from showtally.llm.burrows_wheeler import (
    build_lcp_array,
    build_suffix_array,
    window_classes,
)
from showtally.llm.frames import count_copies
from showtally.llm.repeats import DedupSizeConfig, remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_partitioned_df,
    generate_text,
)
from tests.support import get_physical_plan, rows


def reference_remove_repeats(
    records: list[tuple[int, str | None]], length: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, doc_rows in groupby(
        sorted((key, (text or "").encode()) for key, text in records),
        lambda row: row[0],
    ):
        doc_windows = set()
        for _, data in doc_rows:
            removal_mask = bytearray(len(data))
            for offset in range(len(data) - length + 1):
                doc_windows.add(data[offset : offset + length])
                if data[offset : offset + length] in seen:
                    removal_mask[offset : offset + length] = b"\1" * length
            spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
            results.append(
                (
                    doc_id,
                    len(data),
                    spans,
                    bytes(
                        byte for byte, removed in zip(data, removal_mask) if not removed
                    ),
                )
            )
        seen |= doc_windows
    return sorted(results)


@hypothesis_settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 20),
)
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    cyclic_text = text * (limit + 1)
    suffix_array = build_suffix_array(data, limit)
    windows = [cyclic_text[offset : offset + limit] for offset in suffix_array]
    assert windows == sorted(windows) and sorted(suffix_array) == list(range(len(text)))
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(windows, windows[1:])),
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_window_classes_handles_input_too_long_for_packed_sort_keys():
    data = np.random.default_rng(0).integers(256, size=2_300_000, dtype=np.uint8)
    data[-1000:] = data[5000:6000]
    classes = window_classes(data, 12)
    assert (classes[-1000:-11] == classes[5000:5989]).all() and len(data) - (
        classes.max() + 1
    ) in range(989, 993)


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, DedupSizeConfig()),
        (50, DedupSizeConfig(block=9000, shard=1500, route=900, fan_out=4)),
        (50, DedupSizeConfig(block=9000, shard=1500, route=900, heat=3)),
        (17, DedupSizeConfig(route=20_000)),
        (3, DedupSizeConfig(shard=5000)),
    ],
)
def test_substring_deduplication_matches_brute_force(spark, length, sizes):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(150), rng.choice(["ka", "vo"]))
        for _ in range(60)
    ]
    boilerplate = generate_text(rng, 25)
    for _ in range(60):
        source = rng.choice(texts)
        size = rng.choice([24, 25, 26, 48, 49, 50, 51, 200])
        start = rng.randrange(len(source) + 1)
        texts.append(
            generate_text(rng, rng.randrange(5))
            + source[start : start + size]
            + rng.choice(["", boilerplate, boilerplate * 2])
        )
    texts += [
        *[texts[3]] * 60,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 900,
        generate_text(rng, 12_000) + boilerplate,
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert rows(
        remove_duplicate_substrings(
            create_partitioned_df(spark, records), length, sizes=sizes
        )
    ) == reference_remove_repeats(records, length)


def test_windows_stay_within_documents_and_match_against_original_text(spark):
    texts = ["abc", "def", "bcde", "xabcy", "zxabq", "mmmmmmm"]
    actual = rows(
        remove_duplicate_substrings(documents(spark, texts), min_length=3),
        "doc_id",
        "kept",
    )
    assert [kept for _, kept in actual] == [
        b"abc",
        b"def",
        b"bcde",
        b"xy",
        b"zq",
        b"mmmmmmm",
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    records = [
        (1, "abcd", 0),
        (1, "abcd", 0),
        (1, "bcde", 0),
        (2, "cde!", 0),
        (2, "cde!", 0),
        (None, "de!?", 0),
    ]
    docs_df = create_partitioned_df(spark, records, "id long, body string, block int")
    actual = rows(
        remove_duplicate_substrings(docs_df, 3, "id", "body"), "doc_id", "kept"
    )
    assert actual == [
        (None, b"?"),
        (1, b"abcd"),
        (1, b"abcd"),
        (1, b"bcde"),
        (2, b"!"),
        (2, b"!"),
    ]
    assert rows(remove_duplicate_substrings(documents(spark, []))) == []


def test_identical_rows_are_processed_once_and_row_counts_are_preserved(spark):
    docs_df = create_partitioned_df(
        spark, [(1, "abcd"), *[(2, "bcde")] * 8193, (2, "xyz"), *[(None, None)] * 4096]
    )
    assert rows(count_copies(docs_df, "doc_id")) == [
        (None, None, 4096),
        (1, "abcd", 1),
        (2, "bcde", 8193),
        (2, "xyz", 1),
    ]
    actual = rows(
        remove_duplicate_substrings(docs_df, 3).groupBy("doc_id", "kept").count()
    )
    assert actual == [
        (None, b"", 4096),
        (1, b"abcd", 1),
        (2, b"e", 8193),
        (2, b"xyz", 1),
    ]


def test_texts_are_shuffled_once(spark):
    result_df = remove_duplicate_substrings(
        spark.range(20).selectExpr("id AS doc_id", "repeat('text ', 20) AS text")
    )
    result_df.collect()
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
