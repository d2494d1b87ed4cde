"""Test every predefined query, column by column, against a Python reference on tables with nulls and duplicates."""

import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from showtally.llm import bpe, queries
from showtally.llm.files import get_tokenizer_path
from tests.llm.test_bpe import PRETOKENIZE_PATTERN
from tests.llm.test_packing import assert_contiguous_packing, tokenize_and_chunk
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_duplicate_groups, plain_simhash
from tests.llm.test_token_files import reference_token_ids
from tests.support import rows


@pytest.fixture(scope="module")
def folder(samples) -> Path:
    """Return the directory of dirty sample tables, falling back to clean tables of the same scale factor."""
    return samples / ("odd" if (samples / "odd").exists() else "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in sorted(records(folder, "documents", "doc_id", "text"))
    }


def records(folder: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(folder / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def result(query, spark, folder: Path, schema: str) -> list[tuple]:
    """Run the query, assert that its leading columns match ``schema``, and collect those columns."""
    result_df = query(spark, str(folder))
    expected_dtypes = [tuple(column.split()) for column in schema.split(",")]
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return rows(result_df, *dict(expected_dtypes))


def test_bpe_round_trip(spark, folder, texts):
    ranks = bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS_FILE))
    encode = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    ids_by_doc = {
        doc_id: list(map(str, encode(text))) for doc_id, text in texts.items()
    }
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    expected = [
        (doc_id, len(ids), sha(" ".join(ids)), sha(texts[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert result(queries.bpe_round_trip, spark, folder, schema) == expected


def test_token_file_round_trip(spark, folder, texts):
    ids = reference_token_ids(list(texts.values()))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    expected = list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), map(crc, ids))
    )
    assert result(queries.token_file_round_trip, spark, folder, schema) == expected


def test_simhash_groups(spark, folder, texts):
    doc_ids = list(texts)
    groups = reference_duplicate_groups(list(map(plain_simhash, texts.values())), 3)
    expected = [
        (doc_ids[i], f"{fingerprint % 2**64:016x}", doc_ids[component])
        for i, fingerprint, component in groups
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert result(queries.simhash_groups, spark, folder, schema) == expected


def test_language_predictions(spark, folder, texts):
    labels = dict(records(folder, "documents", "doc_id", "lang"))
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    actual = result(queries.language_predictions, spark, folder, schema)
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    for doc_id, _, language, score in actual:
        allowed = (
            set(labels.values()) - {None}
            if regex.search(r"\p{L}", texts[doc_id])
            else {"und"}
        )
        assert language in allowed and 0 <= score <= 1
    assert (
        np.mean(
            [
                row[2] == labels[row[0]]
                for row in actual
                if row[1] and labels[row[0]] and row[2] != "und"
            ]
        )
        > 0.95
    )


def test_benchmark_leaks(spark, folder, texts):
    def extract_ngrams(text: str | None, n: int) -> set[tuple]:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    items = records(folder, "benchmark", "text")
    long_ngrams, short_ngrams = (
        {ngram for (item,) in items for ngram in extract_ngrams(item, n)}
        for n in (13, 5)
    )
    actual = result(
        queries.benchmark_leaks,
        spark,
        folder,
        "doc_id bigint, contaminated boolean, n_items bigint",
    )
    assert [row[0] for row in actual] == list(texts) and all(
        flagged == (count > 0) for _, flagged, count in actual
    )
    long_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text, 13) & long_ngrams
    }
    short_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text, 5) & short_ngrams
    }
    assert (
        set()
        < long_match_ids
        <= {doc_id for doc_id, flagged, _ in actual if flagged}
        <= short_match_ids
    )


def test_nearest_neighbours(spark, folder):
    embeddings = {
        key: np.array(vector or [], float)
        for key, vector in records(folder, "embeddings", "vec_id", "embedding")
    }
    vectors = {
        key: vector
        for key, vector in sorted(embeddings.items())
        if vector.any() and np.isfinite(vector).all()
    }
    nearest = {
        query: sorted(
            set(vectors) - {query},
            key=lambda vec_id: (-vectors[query] @ vectors[vec_id], vec_id),
        )[:20]
        for query in vectors
        if query % 20 == 0
    }
    actual = result(
        queries.nearest_neighbours,
        spark,
        folder,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in nearest for rank in range(1, 21)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    assert np.mean([vec_id in nearest[query] for query, _, vec_id, _ in actual]) >= 0.95


def test_repeated_passages(spark, folder, texts):
    reference = reference_remove_repeats(list(texts.items()), 50)
    expected = [
        (doc_id, size, size - len(kept), len(spans), sha(kept))
        for doc_id, size, spans, kept in reference
    ]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert result(queries.repeated_passages, spark, folder, schema) == expected


def test_warc_round_trip(spark, folder):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(records(folder, "pages", "page_id", "html")):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha(payload), *type_and_ref))
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    assert result(queries.warc_round_trip, spark, folder, schema) == expected


def test_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected = [
        (doc_id, piece_index, 2048 * piece_index, len(ids), crc(ids))
        for doc_id, text in texts.items()
        for piece_index, ids in enumerate(tokenize_and_chunk(text, 2048, tokenizer))
    ]
    packed_df = queries.packed_pieces(spark, str(folder))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    actual = sorted(packed_df.collect())
    assert [piece[:5] for piece in actual] == expected
    assert assert_contiguous_packing(actual, 2048) == -(
        -sum(piece.length for piece in actual) // 2048
    )
