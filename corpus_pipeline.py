"""Corpus preprocessing: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the raw table directory.
No stage truncates long texts, and empty input produces empty output. All stages but the last pass input columns
through, including any whose name collides with an operator's output column.

Usage: ``spark-submit corpus_pipeline.py RAW_FOLDER TARGET``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm import bpe
from showtally.llm.decontamination import find_leaks
from showtally.llm.files import get_tokenizer_path
from showtally.llm.language_id import identify_language, train_language_models
from showtally.llm.queries import BYTE_RANKS_FILE, read_table
from showtally.llm.secret_scan import (
    label_samples,
    redact_secrets,
    train_randomness_model,
)
from showtally.llm.simhash import drop_near_duplicates
from showtally.scratch import materialize
from showtally.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the models trained on the labelled languages, including null and letterless texts.

    Unlabelled documents can pass. If no document is labelled, every text containing letters is kept. Texts are
    scored in full, duplicate rows get the same result, columns are unchanged, and empty input gives empty output.
    """
    identified_df = identify_language(
        _nest_row_with_text(docs), train_language_models(docs)
    )
    return identified_df.filter(~F.col("rejected")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, null ids sort last, and duplicate rows collapse to one. Texts are hashed
    in full, columns are unchanged, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table anywhere in their text.

    Null and empty texts are kept, and duplicate rows get the same result. Columns are unchanged, and either table
    may be empty.
    """
    scanned_df = find_leaks(
        _nest_row_with_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter(F.size("leaks") == 0).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Other rows, including null texts, are unchanged.

    Texts are scanned in full, duplicate rows are kept, other columns are unchanged, and empty input gives empty output.
    """
    scanned_df = redact_secrets(
        _nest_row_with_text(docs), train_randomness_model(label_samples(docs))
    )
    document = F.col("document").withField("text", F.coalesce("redacted", "text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.coalesce(F.length("redacted"), "document.n_chars")
        )
    return scanned_df.withColumn("document", document).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, byte-level BPE ``token_ids`` and ``n_tokens``. Null or empty texts have no tokens.

    Texts are encoded in full, duplicate rows are kept, other columns are dropped, and empty input gives empty output.
    """
    encoded_df = bpe.encode(docs, bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE)))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so operator output columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
