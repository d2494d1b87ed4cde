"""Test retrieval against brute-force scoring and leak detection on injected leaks. All test items are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from showtally.llm import decontamination
from showtally.llm.block_max_wand import K1, B, build_index, retrieve
from showtally.llm.decontamination import find_leaks, split_words
from showtally.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_partitioned_df,
    generate_text,
)
from tests.support import get_physical_plan, rows

ITEMS_SCHEMA = "item_id long, text string"


def collect_leaked_item_ids(leaks_df) -> list[list[int]]:
    return [
        [leak.item_id for leak in leaks]
        for _, leaks in rows(leaks_df, "doc_id", "leaks")
    ]


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.5), (8, 0.5), (8, 0.15), (500, 0.3), (16, 1.0)]
)
def test_block_max_wand_matches_brute_force_scoring(block_size, threshold):
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 301)]
    entries = [
        list(range(300)),
        *(rng.choices(range(300), weights, k=rng.randint(1, 30)) for _ in range(200)),
    ]
    queries = [
        [],
        *(
            sorted({*rng.choices(range(300), weights, k=40), *rng.choice(entries)[:20]})
            for _ in range(150)
        ),
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))

    expected = {}
    for entry_id, entry in enumerate(entries):
        bm25 = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * (K1 + 1)
                / (term_freq + K1 * (1 - B + B * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        scores = (
            round(sum(bm25.get(term, 0) for term in query) / sum(bm25.values()), 9)
            for query in queries
        )
        expected |= {
            (query, entry_id): score
            for query, score in enumerate(scores)
            if score >= threshold
        }

    def flatten(term_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([term for terms in term_lists for term in terms]), np.array(
            list(map(len, term_lists))
        )

    actual = retrieve(
        build_index(*flatten(entries), block_size), *flatten(queries), threshold
    )
    assert len(actual) == len(expected) > 50
    assert {(query, entry): score for query, entry, score in actual} == pytest.approx(
        expected
    )


def test_split_words_ignores_case_and_punctuation_across_scripts():
    texts = pa.array(["It’s  ÉTÉ—42,x_y", "", "汉字かa。b", "end", "Да!"])
    expected = [
        ["it", "s", "été", "42", "x", "y"],
        [],
        ["汉", "字", "か", "a", "b"],
        ["end"],
        ["да"],
    ]
    assert split_words(texts).to_pylist() == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 9000])
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_bytes):
    rng = random.Random(2)
    items = [generate_text(rng, n_words) for n_words in [15, 30, 48, 49, 130] * 10]
    contaminated = [
        f"{generate_text(rng, offset)} {item} {generate_text(rng, rng.randrange(99))}"
        for offset, item in enumerate(items * 2)
    ]
    reworded = items[1].upper().replace(" ", " -\n").replace(" -\n", " extra ", 1)
    scrambled = " ".join(rng.sample(items[2].split(), 48))
    clean = [
        scrambled,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 500) for _ in range(100)),
    ]
    texts = [
        *contaminated,
        reworded,
        f"{items[7]} {generate_text(rng, 250_000)} {items[5]}",
        *clean,
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_partitioned_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
        index_bytes=index_bytes,
    )
    assert collect_leaked_item_ids(leaks_df) == [[i % 50] for i in range(100)] + [
        [1],
        [5, 7],
    ] + [[]] * len(clean)


def test_very_long_item_is_verified_without_truncation(spark):
    item = generate_text(random.Random(4), 60_000)
    leaks_df = find_leaks(
        documents(spark, [f"before {item} after", item[:9000]]),
        create_partitioned_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    prefix_leak = (1, 1.0, pytest.approx(0.04, abs=0.03), pytest.approx(0, abs=0.02))
    assert rows(leaks_df, "doc_id", "leaks") == [
        (0, [(1, 1.0, 1.0, 1.0)]),
        (1, [prefix_leak]),
    ]


def reference_leaks(text: str, items: list[str]) -> list[tuple]:
    """Score every passage against every segment, and verify each pair that meets the score threshold."""

    def window_starts(count: int, size: int) -> set[int]:
        return {min(start, max(count - size, 0)) for start in range(0, count, 48)}

    def ngram_overlap(part: list[str], words: list[str]) -> float:
        n = min(3, len(part))
        part_ngrams, doc_ngrams = (
            {tuple(seq[i : i + n]) for i in range(len(seq) - n + 1)}
            for seq in (part, words)
        )
        return len(part_ngrams & doc_ngrams) / len(part_ngrams)

    segments, parts = [], {}
    for item_id, item in enumerate(re.findall(r"\w+", item) for item in items):
        parts[item_id] = item[: -(len(item) // 3)], item[-(len(item) // 3) :]
        windows = [
            part[i : i + 48]
            for part in parts[item_id]
            if len(part) >= 8
            for i in window_starts(len(part), 48)
        ]
        segments += [(item_id, part, [part]) for part in windows] or [
            (item_id, item, parts[item_id])
        ]
    doc_freq = Counter(term for _, segment, _ in segments for term in set(segment))
    avg_length = np.mean([len(segment) for _, segment, _ in segments])
    words = re.findall(r"\w+", text)
    best_scores = {}
    for (item_id, segment, required_parts), start in product(
        segments, window_starts(len(words), 96)
    ):
        bm25 = {
            term: math.log(
                1 + (len(segments) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * (K1 + 1)
                / (term_freq + K1 * (1 - B + B * len(segment) / avg_length))
            )
            for term, term_freq in Counter(segment).items()
        }
        score = sum(bm25.get(term, 0) for term in set(words[start : start + 96])) / sum(
            bm25.values()
        )
        if score >= 0.5 - 1e-10 and all(
            ngram_overlap(part, words[max(start - 96, 0) : start + 192]) >= 0.6
            for part in required_parts
        ):
            best_scores[item_id] = max(best_scores.get(item_id, 0), score)
    return [
        (
            i,
            pytest.approx(best_scores[i]),
            *(ngram_overlap(part, words) for part in parts[i]),
        )
        for i in sorted(best_scores)
    ]


def test_leaks_match_brute_force_reference(spark):
    rng = random.Random(6)
    items = [generate_text(rng, n_words) for n_words in [300, 6, 10, 20, 45, 100] * 2]
    excerpts = [
        " ".join(items[0].split()[start : start + 110]) for start in (0, 47, 150)
    ]
    for words in (item.split() for item in items * 4):
        start, keep_prob = rng.randrange(len(words) // 2), rng.choice([1, 1, 0.9, 0.7])
        excerpts.append(
            " ".join(
                word
                for word in words[start : start + rng.randrange(70)]
                if rng.random() < keep_prob
            )
        )
    texts = [
        f"{generate_text(rng, rng.randrange(150))} {excerpt} {generate_text(rng, 60)}"
        for excerpt in excerpts
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_partitioned_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    actual = [leaks for _, leaks in rows(leaks_df, "doc_id", "leaks")]
    assert actual == [reference_leaks(text, items) for text in texts]
    assert all(actual[:3]) and 10 < sum(map(bool, actual)) < len(texts) - 10


def test_question_and_answer_are_verified_separately(spark):
    question = "Which river runs through the old harbour town of Velmora in spring"
    records = [
        ("long", question, "the Oss"),
        ("short", "Capital of Brandia", "Tolm"),
        ("open", "Name one moon of Yr", None),
    ]
    items_df = create_partitioned_df(
        spark, records, "item_id string, question string, answer string"
    )
    texts = [
        f"{question}? The Oss!",
        f"{question}?",
        "the Oss",
        "capital of Brandia: Tolm",
        "the capital of Brandia",
        records[2][1],
    ]
    actual = rows(
        find_leaks(documents(spark, texts), items_df, "question", "answer"),
        "doc_id",
        "leaks",
    )
    assert [[(leak.item_id, *leak[2:]) for leak in leaks] for _, leaks in actual] == [
        [("long", 1.0, 1.0)],
        [("long", 1.0, 0.0)],
        [],
        [("short", 1.0, 1.0)],
        [],
        [("open", 1.0, None)],
    ]


def test_detects_standalone_question_or_answer_regardless_of_relative_length(spark):
    rng = random.Random(5)
    records = [
        (i, generate_text(rng, question_len), generate_text(rng, 48 - question_len))
        for i, question_len in enumerate([8, 12, 36, 40])
    ]
    texts = [
        f"{generate_text(rng, 70)} {part} {generate_text(rng, 70)}"
        for _, *parts in records
        for part in parts
    ]
    items_df = create_partitioned_df(
        spark, records, "item_id long, question string, answer string"
    )
    leaks_df = find_leaks(documents(spark, texts), items_df, "question", "answer")
    assert collect_leaked_item_ids(leaks_df) == [[i // 2] for i in range(len(texts))]


def test_sharded_benchmark_uses_one_index_per_task_and_does_not_materialize_text(spark):
    items_df = create_partitioned_df(
        spark,
        [(i, generate_text(random.Random(i), 20)) for i in range(9)],
        ITEMS_SCHEMA,
    )
    with patch.object(
        decontamination, "materialize", side_effect=materialize
    ) as materialize_spy:
        leaks_df = find_leaks(documents(spark, ["text"]), items_df, index_bytes=600)
    assert get_physical_plan(leaks_df).count(
        "ArrowEvalPython"
    ) == 1 and leaks_df.columns == ["doc_id", "text", "leaks"]
    assert materialize_spy.call_count > 1 and all(
        "text" not in call.args[0].columns for call in materialize_spy.call_args_list
    )


def test_handles_edge_case_items_duplicates_column_collisions_and_empty_tables(spark):
    item = generate_text(random.Random(3), 20)
    items_df = create_partitioned_df(
        spark,
        [(1, item), (1, item), (2, item), (None, item), (3, None), (4, "?!")],
        ITEMS_SCHEMA,
    )
    docs_df = create_partitioned_df(
        spark,
        [(1, item, "stale"), (1, item, "stale"), (None, None, None)],
        "doc_id long, text string, leaks string",
    )
    assert collect_leaked_item_ids(find_leaks(docs_df, items_df)) == [
        [],
        [None, 1, 2],
        [None, 1, 2],
    ]
    assert collect_leaked_item_ids(find_leaks(docs_df, items_df.limit(0))) == [
        [],
        [],
        [],
    ]
    assert collect_leaked_item_ids(find_leaks(docs_df.limit(0), items_df)) == []


def test_corpus_is_searched_once_without_shuffle(spark):
    docs_df = spark.range(9).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        find_leaks(
            docs_df, create_partitioned_df(spark, [(1, "7")], ITEMS_SCHEMA)
        ).filter("size(leaks) > 0")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
