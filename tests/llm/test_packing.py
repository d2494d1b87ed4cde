"""Test packing plans against brute force, and round-trip packed sequences against the tokenizers library."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from showtally.llm import exact_complements, packing
from showtally.llm.exact_complements import best_fit_decreasing, plan_packing
from showtally.llm.files import get_tokenizer_path
from showtally.llm.packing import PIECE_COLUMNS, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_partitioned_df,
    generate_text,
)
from tests.support import rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def length_histogram(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_patterns(patterns) -> list[list[int]]:
    return sorted(
        sorted(pieces.elements(), reverse=True)
        for pieces, repeats, _ in patterns
        for _ in range(repeats)
    )


def tokenize_and_chunk(
    text: str | None, capacity: int, tokenizer: Tokenizer
) -> list[list[int]]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def assert_contiguous_packing(pieces: list, capacity: int) -> int:
    """Assert that every sequence is contiguous from offset 0 and within capacity. Return the sequence count."""
    placements = sorted(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    sequences = [
        list(group)
        for _, group in groupby(placements, key=lambda placement: placement[0])
    ]
    for i, sequence in enumerate(sequences):
        ends = list(accumulate((length for *_, length in sequence), initial=0))
        assert [placement[:2] for placement in sequence] == [
            (i, end) for end in ends[:-1]
        ] and ends[-1] <= capacity
    return len(sequences)


def test_fills_gaps_with_up_to_three_pieces_then_falls_back_to_best_fit():
    lengths = [100, 70, 30, 59, 21, 20, 54, 17, 15, 14, 52, 45, 44]
    assert expand_patterns(plan_packing(length_histogram(lengths, 100))) == [
        [44],
        [52, 45],
        [54, 17, 15, 14],
        [59, 21, 20],
        [70, 30],
        [100],
    ]


def test_exact_combinations_use_fewer_sequences_than_best_fit():
    counts = length_histogram([4, 3, 3] * 600, 10)
    assert (
        len(expand_patterns(plan_packing(counts))),
        len(expand_patterns(best_fit_decreasing(counts))),
    ) == (600, 700)


def test_scarce_short_pieces_are_not_exhausted_on_one_gap_size():
    counts = length_histogram([48] * 6 + [37] * 24 + [26] * 12, 100)
    assert expand_patterns(plan_packing(counts)) == [[37, 37, 26]] * 12 + [[48, 48]] * 3


@pytest.mark.parametrize(
    "mean, spread",
    [(300, 50), (450, 80), (600, 100), (700, 150), (900, 200), (900, 300)],
)
def test_outperforms_best_fit_on_normally_distributed_lengths(mean, spread):
    counts = length_histogram(
        np.random.default_rng(2).normal(mean, spread, 20_000).clip(1, 2048), 2048
    )
    assert len(expand_patterns(plan_packing(counts))) < len(
        expand_patterns(best_fit_decreasing(counts))
    )


def test_long_context_packing_minimizes_sequence_count():
    capacity = 16_384
    lengths = np.random.default_rng(3).lognormal(6.3, 1.4, 1_000_000).astype(int)
    counts = length_histogram(lengths % capacity + 1, capacity)
    patterns = plan_packing(counts)
    packed_counts = np.zeros_like(counts)
    for pieces, repeats, padding in patterns:
        assert (
            padding >= 0
            and sum(length * count for length, count in pieces.items()) + padding
            == capacity
        )
        packed_counts[list(pieces)] += np.array(list(pieces.values())) * repeats
    assert (packed_counts == counts).all() and sum(
        padding * repeats for _, repeats, padding in patterns
    ) < capacity


def test_length_batch_size_does_not_affect_plan(monkeypatch):
    counts = length_histogram(np.random.default_rng(4).integers(1, 200, 150), 256)
    expected = plan_packing(counts)
    monkeypatch.setattr(exact_complements, "_LENGTHS_AT_ONCE", 3)
    assert plan_packing(counts) == expected


def test_plan_does_not_exceed_available_count_per_length():
    assert expand_patterns(plan_packing(length_histogram([6, 2, 5], 10))) == [
        [5],
        [6, 2],
    ]


def test_plan_size_does_not_grow_with_piece_count():
    counts = np.zeros(2049, int)
    counts[[1, 7, 700]] = 10**12
    patterns = plan_packing(counts)
    assert len(patterns) < 20
    assert sum(pieces[700] * repeats for pieces, repeats, _ in patterns) == 10**12


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=25))
    )
)
def test_every_piece_is_packed_once_and_no_exact_combination_remains(case):
    capacity, lengths = case
    patterns = plan_packing(length_histogram(lengths, capacity))
    assert all(
        sum(pieces.elements()) + padding == capacity and padding >= 0
        for pieces, _, padding in patterns
    )
    sequences = expand_patterns(patterns)
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )
    residual_lengths = [
        length
        for sequence in sequences
        if sum(sequence) < capacity
        for length in sequence
    ]
    assert all(
        sum(subset) != capacity
        for size in range(1, 5)
        for subset in combinations(residual_lengths, size)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= 30]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(length_histogram(lengths, 30))))
    ) == sorted(bin_loads)


@pytest.mark.parametrize("broadcast_bound", [packing.MOST_TALLIES_BROADCAST, 0])
def test_sequences_contain_every_document_split_only_at_capacity(
    spark, monkeypatch, broadcast_bound
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    texts = (
        [generate_text(rng, rng.randrange(30)) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["the same"] * 150
    )
    texts += [
        generate_text(rng, 20_000),
        *("a " * n_words for n_words in (62, 63, 64, 127)),
    ]
    monkeypatch.setattr(packing, "MOST_TALLIES_BROADCAST", broadcast_bound)
    packed_df = pack_documents(
        documents(spark, texts),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        0,
        capacity=64,
        by_snippet=True,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = {
        (doc_id, i): ids
        for doc_id, text in enumerate(texts)
        for i, ids in enumerate(tokenize_and_chunk(text, 64, tokenizer))
    }
    assert sorted((piece.doc_id, piece.piece) for piece in pieces) == sorted(expected)
    for piece in pieces:
        ids, sequence = (
            expected[piece.doc_id, piece.piece],
            sequences[piece.sequence_id],
        )
        assert (piece.start, piece.length, piece.tokens) == (
            64 * piece.piece,
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        assert sequence.input_ids[piece.offset : piece.offset + piece.length] == ids
        assert (
            sequence.doc_ids[[0, *accumulate(sequence.lengths)].index(piece.offset)]
            == piece.doc_id
        )
    assert (
        assert_contiguous_packing(pieces, 64)
        <= sum(map(len, expected.values())) / 64 + 2
    )


def test_handles_null_ids_duplicates_and_column_collisions(spark):
    records = [
        (None, "a", 9, "x"),
        (7, None, 9, "x"),
        (7, "a b", None, None),
        (7, "a b", None, None),
    ]
    docs_df = create_partitioned_df(
        spark, records, "doc_id long, text string, length long, task string"
    )
    packed_df = pack_documents(docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE), 0)
    assert tuple(packed_df.columns) == PIECE_COLUMNS
    assert rows(packed_df, "doc_id", "length", "sequence_id") == [
        (None, 2, 0),
        (7, 1, 0),
        (7, 3, 0),
        (7, 3, 0),
    ]


def test_empty_table_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(
                documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE), 0
            )
        ).count()
        == 0
    )
