"""Test token file round trips against the tokenizers library, and random access for training."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from showtally.llm.files import publishing, get_tokenizer_path
from showtally.llm.token_files import (
    SequenceLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_partitioned_df,
    generate_text,
)
from tests.support import Stopped, rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SMALL_LAYOUT = SequenceLayout(
    end_id=1, pad_id=9, sequence_length=16, sequences_per_batch=4
)


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("tokenizer", "by_snippet"),
    [
        (WORD_TOKENIZER_FILE, True),
        (WORD_TOKENIZER_FILE, False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_writes_all_documents_in_id_order(spark, tmp_path, tokenizer, by_snippet):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(80), language)
        for language in SYLLABLES
        for _ in range(15)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        texts[20].title(),
        '"""" the end id is also a quote',
        generate_text(rng, 30_000),
    ]
    docs_df = documents(spark, texts)
    write_token_files(
        docs_df,
        tmp_path,
        get_tokenizer_path(tokenizer),
        SMALL_LAYOUT,
        by_snippet,
        text_bytes_per_file=25_000,
    )
    expected = reference_token_ids(texts, tokenizer)
    start_offsets = accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, tmp_path)) == list(
        zip(range(len(texts)), start_offsets, expected)
    )
    assert len(list(tmp_path.glob("*.arrows"))) > 3


def test_sequences_are_zero_copy_views_of_standard_arrow_streams(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(60)) for _ in range(40)]
    write_token_files(
        documents(spark, texts),
        tmp_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        SMALL_LAYOUT,
    )
    table = pa.concat_tables(
        pa.ipc.open_stream(path).read_all()
        for path in sorted(tmp_path.glob("*.arrows"))
    )
    assert table.schema.types[:2] == [
        pa.list_(pa.uint16(), 16),
        pa.list_(pa.bool_(), 16),
    ]

    sequences = TokenSequences(str(tmp_path))
    assert len(sequences) == len(table)
    allocated_before = pa.total_allocated_bytes()
    samples = {
        index: sequences[index] for index in rng.sample(range(len(table)), len(table))
    }
    assert pa.total_allocated_bytes() <= allocated_before and not any(
        ids.flags.owndata for ids, _ in samples.values()
    )
    ids, mask = (
        np.concatenate(column)
        for column in zip(*(samples[index] for index in sorted(samples)))
    )
    assert ids[mask].tolist() == [
        token for doc_tokens in reference_token_ids(texts) for token in doc_tokens
    ]
    assert set(ids[~mask]) == {SMALL_LAYOUT.pad_id}
    with pytest.raises(IndexError):
        sequences[len(table)]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, tmp_path):
    records = [
        (5, "b", "x"),
        (5, "a", "x"),
        (5, "a", "x"),
        (None, "c", "x"),
        (-3, None, "x"),
    ]
    docs_df = create_partitioned_df(spark, records, "id long, body string, text string")
    write_token_files(
        docs_df,
        tmp_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        SMALL_LAYOUT,
        id_col="id",
        text_col="body",
    )
    a_tokens, b_tokens, c_tokens = reference_token_ids(["a", "b", "c"])
    assert rows(read_token_files(spark, tmp_path)) == [
        (None, 0, c_tokens),
        (-3, 2, [1]),
        (5, 3, a_tokens),
        (5, 5, a_tokens),
        (5, 7, b_tokens),
    ]


@pytest.mark.parametrize("text", ["'the same'", "concat(repeat('one start ', 9), id)"])
def test_hot_key_is_distributed_across_files(spark, tmp_path, text):
    docs_df = spark.range(800, numPartitions=8).selectExpr(
        "7 AS doc_id", f"{text} AS text"
    )
    write_token_files(
        docs_df, tmp_path, get_tokenizer_path(WORD_TOKENIZER_FILE), SMALL_LAYOUT
    )
    actual = read_token_files(spark, tmp_path).collect()
    assert sorted(row.token_ids for row in actual) == sorted(
        reference_token_ids([row.text for row in docs_df.collect()])
    )
    assert len(list(tmp_path.glob("*.arrows"))) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_empty_input_writes_no_sequences_and_existing_output_is_rejected(
    spark, tmp_path
):
    write_token_files(
        documents(spark, []),
        tmp_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        SMALL_LAYOUT,
    )
    assert (
        rows(read_token_files(spark, tmp_path)) == []
        and len(TokenSequences(str(tmp_path))) == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]),
            tmp_path,
            get_tokenizer_path(WORD_TOKENIZER_FILE),
            SMALL_LAYOUT,
        )


def test_failed_write_publishes_no_file_and_retries_are_idempotent(tmp_path):
    with pytest.raises(Stopped), publishing(tmp_path.as_uri(), "part") as sink:
        sink.write(b"half")
        raise Stopped
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with publishing(tmp_path.as_uri(), "part") as sink:
            sink.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"
