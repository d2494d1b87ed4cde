"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Each task tokenizes and splits its documents, numbers its pieces within each length and writes them out. The length
histogram, whose size is bounded by the capacity, yields one packing plan for the whole corpus (see
``exact_complements``). A piece's global rank within its length then determines its slot in the plan. Ranks come from
running totals of the per-task counts, so a skewed length is never shuffled into a single task.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.arrays import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from showtally.llm.exact_complements import PackingPattern, plan_packing
from showtally.llm.frames import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    sanitize_text,
)
from showtally.llm.token_files import encode_batches
from showtally.scratch import materialize, new_scratch_path

SEQUENCE_LENGTH = 2048

# Small input splits are coalesced up to this size, because snippets repeat more often within a larger task.
TEXT_BYTES_PER_TASK = 128 << 20

# Broadcast threshold for count rows (three integers each), enough for 1,000 tasks. Above it, use a sort-merge join.
MOST_TALLIES_BROADCAST = 1 << 21

PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "tokens",
    "sequence_id",
    "offset",
)

# A task buffers a whole Parquet row group of tokens in memory while writing or reading it.
_ROW_GROUP_BYTES = 16 << 20

_TOKEN_DTYPE = np.dtype("<u4")

# ``ordinal`` is the piece's 0-based index among pieces with the same ``length`` and ``task``.
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "tokens": pa.binary(),
        "task": pa.int32(),
        "ordinal": pa.int64(),
    }
)

# Pieces of one length with rank in ``[first_rank, end_rank)`` go to consecutive sequences, ``abreast`` per sequence.
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "length",
            "first_rank",
            "end_rank",
            "abreast",
            "first_sequence",
            "first_offset",
        ],
        pa.int64(),
    )
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    by_snippet: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text with a ``tokenizers`` file and assign each of its pieces to a position in a sequence.

    A document is its token ids followed by ``end_id``. If it exceeds ``capacity``, it is split into pieces of that
    length plus a remainder. The output has ``PIECE_COLUMNS``: the 0-based ``piece`` index, its ``start`` in the
    document, its ``length``, its ``tokens`` as little-endian 32-bit integers, the 0-based ``sequence_id`` and the
    ``offset`` in that sequence, with no gaps. See ``write_token_files`` for ``by_snippet``.

    A null or empty text yields only the end id. Rows with a null or duplicate id, and duplicate rows, are all packed.
    Pieces of equal length are interchangeable, so their placement depends on the input order; the number of
    sequences does not. Other columns are ignored, and an empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive.")
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        tokenizer_json = tokenizer_file.read()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_counts = np.zeros(capacity + 1, np.int64)
        for doc_ids, token_ids in encode_batches(batches, tokenizer_json, by_snippet):
            yield _split_into_pieces(doc_ids, token_ids, end_id, length_counts)

    limit_arrow_batch_size(docs)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    coalesced = texts.coalesce(
        estimate_num_partitions(docs, text_col, TEXT_BYTES_PER_TASK)
    )
    pieces = coalesced.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))
    path = new_scratch_path(docs.sparkSession, "pieces")
    pieces.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return _assign_to_sequences(
        docs.sparkSession.read.schema(pieces.schema).parquet(path), capacity
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``input_ids``, ``doc_ids`` and ``lengths``.

    The lengths give a trainer the boundaries for attention masking. Sequences are not padded.
    """

    @F.arrow_udf("array<int>")
    def concat_tokens(tokens: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(tokens.flatten())
        byte_sizes = np.diff(
            byte_offsets[lengths_to_offsets(tokens.value_lengths().to_numpy())]
        )
        return list_array(
            byte_sizes // _TOKEN_DTYPE.itemsize,
            data.view(_TOKEN_DTYPE).astype(np.int32),
        )

    limit_arrow_batch_size(pieces)
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "tokens"))
    ).alias("members")
    sequences = pieces.groupBy("sequence_id").agg(members)
    metadata_cols = F.col("members.doc_id").alias("doc_ids"), F.col(
        "members.length"
    ).alias("lengths")
    return sequences.select(
        "sequence_id",
        concat_tokens("members.tokens").alias("input_ids"),
        *metadata_cols
    )


def _split_into_pieces(
    doc_ids: pa.ChunkedArray,
    token_ids: pa.ListArray,
    end_id: int,
    length_counts: np.ndarray,
) -> pa.RecordBatch:
    """Split documents into pieces, updating ``length_counts``, the task's piece count per length, in place."""
    capacity = len(length_counts) - 1
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
    flat_tokens = np.insert(
        token_ids.flatten().to_numpy().astype(_TOKEN_DTYPE),
        np.cumsum(doc_lengths),
        end_id,
    )
    num_pieces = doc_lengths // capacity + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), num_pieces)
    piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
    lengths = np.minimum(doc_lengths[doc_idx] + 1 - piece_idx * capacity, capacity)
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(lengths) * _TOKEN_DTYPE.itemsize, flat_tokens)
    )
    tokens = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, *buffers])

    batch_counts = np.bincount(lengths, minlength=capacity + 1)
    ordinals = np.empty_like(lengths)
    ordinals[np.argsort(lengths, kind="stable")] = concat_ranges(
        length_counts, batch_counts
    )
    length_counts += batch_counts
    task_ids = np.full(len(lengths), TaskContext.get().partitionId())
    piece_doc_ids = doc_ids.combine_chunks().take(doc_idx)
    return pa.record_batch(
        [
            piece_doc_ids,
            piece_idx,
            piece_idx * capacity,
            lengths,
            tokens,
            task_ids,
            ordinals,
        ],
        _PIECE_SCHEMA,
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Build a packing plan from the length histogram, then look up each piece's placement by length and rank."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    task_counts = materialize(
        pieces.groupBy("task", "length").count().withColumn("earlier", rank_offset),
        "tallies",
    )
    totals = task_counts.groupBy("length").agg(F.sum("count").alias("count")).toArrow()
    histogram = np.zeros(capacity + 1, int)
    histogram[totals["length"].to_numpy()] = totals["count"].to_numpy()
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_packing(histogram))
    )

    # The plan's size is bounded by the capacity, but the per-task counts grow with the number of tasks.
    join_hint = (
        "broadcast" if task_counts.count() <= MOST_TALLIES_BROADCAST else "merge"
    )
    ranked = pieces.join(task_counts.drop("count").hint(join_hint), ["task", "length"])
    rank = F.col("earlier") + F.col("ordinal")
    placed = ranked.join(F.broadcast(placements), "length").where(
        rank.between(F.col("first_rank"), F.col("end_rank") - 1)
    )
    relative_rank = rank - F.col("first_rank")
    pieces_per_sequence = F.col("abreast")
    return placed.withColumns(
        {
            "sequence_id": F.col("first_sequence")
            + F.call_function("div", relative_rank, pieces_per_sequence),
            "offset": F.col("first_offset")
            + relative_rank % pieces_per_sequence * F.col("length"),
        }
    ).select(*PIECE_COLUMNS)


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Assign consecutive rank ranges of each length to the packing patterns, in order."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pieces, repeats, _ in patterns:
        offset = 0
        for length, count in pieces.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_SCHEMA.names,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(placements, _PLACEMENT_SCHEMA)
