"""Test the pipeline on injected cases, its stages on edge cases, and the queries on sample data. Secrets are fake."""

import hashlib
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from showtally.llm import bpe, queries
from showtally.llm.files import get_tokenizer_path
from showtally.plans.statements import load_statement
from showtally.scratch import materialize
from tests.llm.corpus import create_partitioned_df, generate_text
from tests.support import assert_same_table, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(random.Random(0), 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_partitioned_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_handles_its_injected_case_and_retains_clean_documents(
    spark, folder
):
    rng = random.Random(1)
    clean = [
        (generate_text(rng, 300, language), language)
        for language in ("ka", "lu")
        for _ in range(40)
    ]
    clean.append((generate_text(rng, 100_000), None))
    prefix = generate_text(rng, 300)
    injected = [
        (f"{prefix} password: 'Zx81kQp0Lm'", "ka"),
        (generate_text(rng, 300, "qi"), None),
        (None, "ka"),
        (clean[0][0], "ka"),
        (clean[1][0].upper().replace(" ", "\n"), "ka"),
        (f"{generate_text(rng, 100)} {BENCHMARK_ITEM} {generate_text(rng, 100)}", "ka"),
    ]
    records = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in enumerate(clean + injected)
    ]
    create_partitioned_df(spark, records, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    decoded_text = bpe.decode(
        "token_ids", bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS_FILE))
    ).cast("string")
    expected = [*(text for text, _ in clean), f"{prefix} password: '[SECRET]'"]
    assert rows(
        run(spark, folder).select("doc_id", decoded_text.alias("text"))
    ) == list(enumerate(expected))


EXPECTED_RETAINED = {
    "language_id": [None, 1, 1],
    "simhash_near_dedup": [None, 1, 2],
    "benchmark_decontamination": [None, 1, 1, 2, 3],
    "secret_scan": [None, 1, 1, 2, 3],
    "byte_bpe": [None, 1, 1, 2, 3],
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, folder, name, stage
):
    secret = (1, "kari token=12345678901 mo", "ka", None, None)
    records = [
        secret,
        secret,
        (2, None, None, None, None),
        (3, "", "ka", "web", 0),
        (None, "mori ka", None, None, 7),
    ]
    colliding_cols = dict.fromkeys(
        ["rejected", "leaks", "redacted", "document", "row", "fingerprint"],
        F.lit("mine"),
    )
    docs_df = materialize(
        create_partitioned_df(spark, records, DOCUMENTS_SCHEMA).withColumns(
            colliding_cols
        ),
        "documents",
    )
    result_df = stage(spark, docs_df, folder)
    actual = result_df.collect()
    assert (
        sorted((row.doc_id for row in actual), key=lambda doc_id: doc_id or 0)
        == EXPECTED_RETAINED[name]
    )
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.dtypes and {
            row[column] for row in actual for column in colliding_cols
        } == {"mine"}
    if name == "secret_scan":
        assert {(row.text, row.n_chars) for row in actual if row.doc_id == 1} == {
            ("kari token=[SECRET] mo", 22)
        }
    assert rows(stage(spark, materialize(docs_df.limit(0), "none"), folder)) == []


def test_round_trip_queries_match_sample_tables(spark, samples):
    sample_dir = str(samples / "sf0.001")
    texts = rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    pages = rows(queries.read_table(spark, sample_dir, "pages"), "page_id", "html")

    def hash_records(records: list[tuple]) -> list[tuple]:
        return [
            (key, hashlib.sha256(text.encode()).hexdigest()) for key, text in records
        ]

    assert rows(
        queries.bpe_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
    ) == hash_records(texts)
    assert rows(
        queries.warc_round_trip(spark, sample_dir), "page_id", "payload_digest"
    ) == hash_records(pages)
    token_rows = rows(queries.token_file_round_trip(spark, sample_dir))
    assert len(token_rows) == len(texts)
    assert [start for _, start, *_ in token_rows] == [
        0,
        *(start + size for _, start, size, _ in token_rows[:-1]),
    ]


def test_warc_round_trip_matches_reference_sql(spark, samples, tmp_path):
    pages_df = queries.read_table(spark, str(samples / "sf0.001"), "pages")
    edge_cases = [
        (-1, None, None),
        (-2, None, ""),
        *((key, None, "é" * 50) for key in (None, -3, -4, -4)),
    ]
    duplicates_df = pages_df.withColumn("page_id", F.col("page_id") + 10**9)
    path = f"{tmp_path}/pages.parquet"
    pages_df.union(duplicates_df).union(
        create_partitioned_df(
            spark, edge_cases, "page_id long, url string, html string"
        )
    ).write.parquet(path)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{path}/*.parquet").create_view("pages")
        expected = pa.table(conn.sql(load_statement(queries.warc_round_trip)))
    assert_same_table(queries.warc_round_trip(spark, str(tmp_path)).toArrow(), expected)


def test_language_id_is_accurate_on_held_out_sample_documents(spark, samples):
    sample_dir = str(samples / "sf0.01")
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.02
