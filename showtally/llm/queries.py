"""Predefined queries that run each operator over a whole table and return one verifiable row per input.

Each takes a SparkSession and a folder containing the ``documents``, ``pages``, ``embeddings`` and ``benchmark`` tables
as ``NAME.parquet``.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm import bpe
from showtally.llm.decontamination import find_leaks
from showtally.llm.files import get_tokenizer_path
from showtally.llm.language_id import identify_language, train_language_models
from showtally.llm.neighbours import build_graph_index, search_graph_index
from showtally.llm.packing import pack_documents
from showtally.llm.repeats import remove_duplicate_substrings
from showtally.llm.simhash import near_duplicate_groups
from showtally.llm.token_files import (
    SequenceLayout,
    read_token_files,
    write_token_files,
)
from showtally.llm.warc import build_capture_index, read_warc, write_warc
from showtally.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    return bpe.encode(read_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""

    @F.arrow_udf("long")
    def compute_crc32(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids],
            pa.int64(),
        )

    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        SequenceLayout(end_id=1),
        by_snippet=True,
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        compute_crc32("token_ids").alias("ids_crc32"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained without the 25% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    predictions = identify_language(
        docs, train_language_models(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of leaked benchmark items and top-scoring leak's metrics."""
    with_leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    top_leak = F.array_max(
        F.transform("leaks", lambda leak: F.struct(leak["score"], leak.alias("leak")))
    )["leak"]
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            top_leak[name].alias(name)
            for name in ("item_id", "score", "question_overlap", "answer_overlap")
        ),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return search_graph_index(
        build_graph_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, returning removal counts and a digest of the rest."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read back each page's capture index entry."""
    output_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), output_path)
    captures = build_capture_index(read_warc(spark, output_path))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's placement and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=0, by_snippet=True
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
