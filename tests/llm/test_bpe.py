"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import sys
from itertools import chain

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from showtally.llm import bpe, snippets
from showtally.llm.arrays import list_array
from showtally.llm.files import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_partitioned_df,
    generate_text,
)
from tests.support import get_physical_plan, rows

# The pre-tokenization pattern as published with the vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def assert_matches_tiktoken(
    spark, texts: list[str | None], ranks: bpe.Ranks, **options
) -> None:
    reference = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(documents(spark, texts), ranks, **options).withColumn(
        "bytes", bpe.decode("token_ids", ranks)
    )
    expected_texts = [text or "" for text in texts]
    assert rows(encoded_df) == [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in enumerate(expected_texts)
    ]


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, 100, language)
            for language in SYLLABLES
            for _ in range(5)
        ),
    ]
    assert_matches_tiktoken(
        spark, texts, bpe.read_ranks(get_tokenizer_path(vocabulary))
    )


def test_encodes_long_texts_and_words_around_max_fold_length(spark, ranks):
    rng = random.Random(2)
    lengths = [bpe.MAX_FOLD_WORD_BYTES + offset for offset in (-1, 0, 1)] + [20_000]
    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "etaoin", " ", "0")
    ]
    assert_matches_tiktoken(spark, [*words, generate_text(rng, 200_000)], ranks)


def test_ties_and_rank_lowering_merges_match_tiktoken(spark):
    rng = random.Random(3)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(80)}
    )
    shuffled = rng.sample(
        [*tokens, *(bytes([byte]) for byte in range(256))], len(tokens) + 256
    )
    texts = [
        "".join(rng.choices("aab", k=length))
        for length in [*range(1, 40)] * 8 + [1500] * 3
    ]
    assert_matches_tiktoken(
        spark, texts, {token: rank for rank, token in enumerate(shuffled)}
    )


def test_pretokenization_matches_tiktoken_for_all_unicode_characters():
    # With these ranks, a character merges with the previous one if and only if both are in the same word.
    pairs = [bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256)]
    tokens = [*(bytes([byte]) for byte in range(256)), *pairs]
    custom_ranks = {token: rank for rank, token in enumerate(tokens)}
    encode = tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=custom_ranks,
        special_tokens={},
    ).encode_ordinary
    match_single_word = bpe.split_pattern().fullmatch
    code_points = chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    texts = (prefix + chr(code_point) for code_point in code_points for prefix in "a1!")
    assert [
        text
        for text in texts
        if (encode(text)[0] > 255) != bool(match_single_word(text))
    ] == []


def test_recently_assigned_unicode_characters_match_tiktoken(spark, ranks):
    recent_chars = "\u088f\u1c89\ua7ce\U00010d40\U00011de0\U000323b0"
    assert_matches_tiktoken(
        spark, [f"a{character}'s 1{character}'ll" for character in recent_chars], ranks
    )


def test_word_cache_eviction_does_not_change_encoding(spark, ranks):
    rng = random.Random(4)
    assert_matches_tiktoken(
        spark, [generate_text(rng, 60) for _ in range(30)], ranks, remembered_bytes=2000
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, ranks
):
    docs_df = create_partitioned_df(
        spark,
        [(1, "Hi", 7, 8), (1, "Hi", 7, 8), (None, None, 7, 8)],
        "doc_id long, body string, row int, token_ids int",
    )
    encoded_df = bpe.encode(docs_df, ranks, "body", keep=["doc_id", "row", "token_ids"])
    assert rows(encoded_df) == [(None, 7, []), (1, 7, [17250]), (1, 7, [17250])]
    assert rows(bpe.encode(documents(spark, []), ranks)) == []


def test_encode_avoids_shuffle_and_merges_in_jvm(spark, ranks):
    plan = get_physical_plan(
        bpe.encode(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"), ranks
        )
    )
    assert "Exchange" not in plan and "aggregate(" in plan


def test_decode_preserves_null_and_replaces_unknown_ids(spark, ranks):
    ids_df = create_partitioned_df(
        spark,
        [(1, None), (2, [17250, 99_999, None]), (3, [127])],
        "doc_id long, ids array<int>",
    )
    assert rows(ids_df.select("doc_id", bpe.decode("ids", ranks))) == [
        (1, None),
        (2, "Hi��".encode()),
        (3, b"\xc3"),
    ]


@hypothesis_settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("ast'é1.,! \n\t\x1c\x85  　汉", max_size=12), min_size=1, max_size=4
    )
)
def test_snippet_boundaries_never_split_a_pretoken(texts):
    pretokenize = regex.compile(PRETOKENIZE_PATTERN).findall
    flat_snippets, counts = snippets.split_into_snippets(pa.array(texts))
    snippets_by_text = list_array(counts, flat_snippets).to_pylist()
    assert [
        [word for snippet in text_snippets for word in pretokenize(snippet)]
        for text_snippets in snippets_by_text
    ] == list(map(pretokenize, texts))


def test_string_indexer_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(snippets.xxhash, "xxh3_64_intdigest", len)
    indexer = snippets.StringIndexer()
    for strings in (["ab", "cd", "ab"], ["cd", "e", "ab", "fg"]):
        indices, _ = indexer.add(pa.array(strings, pa.large_string()))
        assert indexer.known.take(indices).to_pylist() == strings


def test_worker_splits_text_in_blocks_of_about_one_megabyte(ranks):
    batch = pa.record_batch(
        {"row": list(range(300)), "text": ["kari mori " * 1000] * 300}
    )
    blocks = bpe._dictionary_encode_words(
        iter([batch]), bpe.split_pattern(), ranks, snippets.MAX_CACHE_BYTES
    )
    block_sizes = [len(block["rows"][0]) for block in blocks]
    assert sum(block_sizes) == 300 and max(block_sizes) <= 135
