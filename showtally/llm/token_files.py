"""Read and write token ids as Arrow IPC stream files of fixed-length sequences and attention masks.

Each document's token ids are followed by an EOS token and concatenated into one stream, ordered by document id.
Documents are range-partitioned across files. Each file packs its tokens into sequences, pads the last one, and has
these columns:

- ``input_ids``: fixed-size list of the narrowest unsigned integer type that fits the vocabulary;
- ``attention_mask``: fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and the offset after each one's EOS token.

A Parquet manifest, committed last, records each file's offset in the stream and the byte offset of each batch, so
any sequence can be accessed through a memory map without reading or copying other sequences.
"""

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from showtally.llm.arrays import (
    byte_lengths,
    merge_by_mask,
    list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from showtally.llm.files import (
    MANIFEST_FILE,
    create_output_folder,
    resolve_uri,
    open_file,
    publishing,
)
from showtally.llm.frames import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    sanitize_text,
)
from showtally.llm.snippets import (
    PLAIN_LETTERS,
    MAX_CACHE_BYTES,
    StringIndexer,
    rebatch_by_bytes,
    split_into_snippets,
    is_plain_word,
    expand_ids,
)

TEXT_BYTES_PER_FILE = 128 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": _TOKEN_IDS_TYPE}
)


@dataclass(frozen=True)
class SequenceLayout:
    """Settings for packing and padding the token stream. ``end_id`` is the EOS token id."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: SequenceLayout,
    by_snippet: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Tokenize each document in full with a ``tokenizers`` file and write the ids to ``folder``, which must be empty.

    Set ``by_snippet`` if the tokenizer splits at every boundary that ``split_into_snippets`` does. Each task then
    caches the tokens of each distinct snippet, which produces the same ids several times faster.

    Null or empty text produces only the EOS token, and null document ids sort first. Rows with duplicate ids are all
    written, ordered by text prefix and then by hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer_json = source.read()
    max_token_id = max(
        *Tokenizer.from_str(tokenizer_json).get_vocab().values(),
        layout.end_id,
        layout.pad_id,
    )
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    uri = create_output_folder(docs.sparkSession, folder)
    limit_arrow_batch_size(docs)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.arrows"
        with publishing(uri, file_name) as sink:
            writer = _SequenceWriter(sink, layout, id_type)
            for doc_ids, token_ids in encode_batches(
                chain([first_batch], batches), tokenizer_json, by_snippet
            ):
                writer.add(doc_ids, token_ids)
            writer.finish()
        manifest_entry = (
            [file_name],
            [writer.n_tokens],
            [writer.n_sequences],
            [writer.batch_offsets],
        )
        yield pa.record_batch(list(manifest_entry), _MANIFEST_SCHEMA)

    text_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    # Compact tie-breakers avoid skew by spreading a hot id or many duplicate rows across files.
    sort_keys = ["doc_id", F.left("text", F.lit(32)), F.xxhash64("text"), "origin"]
    num_partitions = estimate_num_partitions(docs, text_col, text_bytes_per_file)
    partitioned_df = text_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *sort_keys)
    manifest_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .drop("origin")
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    cumulative_window = Window.orderBy("file")
    manifest_df.withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - F.col("n_sequences"),
            "sequences_per_batch": F.lit(layout.sequences_per_batch),
        }
    ).write.parquet(f"{folder}/{MANIFEST_FILE}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``token_ids`` including EOS, and the ``start`` offset in the stream."""
    uri = resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{entry['file']}", mapped=True) as source:
                yield from _decode_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST_FILE}").select(
        "file", "first_token"
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


class TokenSequences:
    """Random-access sequence reader for training loops without Spark. ``folder`` must be an absolute path or URI."""

    def __init__(self, folder: str):
        self._folder = folder
        self._files = pq.read_table(f"{folder}/{MANIFEST_FILE}").sort_by("file")
        self._firsts = lengths_to_offsets(self._files["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. On a mounted file system, both are zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        (entry,) = self._files.slice(
            bisect_right(self._firsts, index) - 1, 1
        ).to_pylist()
        batch_index, row = divmod(
            index - entry["first_sequence"], entry["sequences_per_batch"]
        )
        with open_file(f"{self._folder}/{entry['file']}", mapped=True) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, by_snippet: bool
) -> Iterator[tuple[pa.ChunkedArray, pa.ListArray]]:
    """Tokenize the input, yielding the document ids and token ids for each chunk of rows."""
    # Disable tokenizer threads because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    indexer = None
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_map = _build_plain_char_map(tokenizer) if by_snippet else None

    def tokenize(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        parts = (
            texts[part].to_numpy(False).tolist()
            for part in slice_by_weight(byte_lengths(texts), 1 << 14)
        )
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(part, add_special_tokens=False)
            for part in parts
        )
        return pa.array((encoding.ids for encoding in encodings), _TOKEN_IDS_TYPE)

    def tokenize_snippets(snippets: pa.Array) -> pa.ListArray:
        is_plain = is_plain_word(snippets) & bool(char_map)
        tokenize_word = tokenizer.model.tokenize
        words = (
            word.translate(char_map)
            for word in snippets.filter(is_plain).to_numpy(False)
        )
        plain_token_ids = pa.array(
            ([token.id for token in tokenize_word(word)] for word in words),
            _TOKEN_IDS_TYPE,
        )
        return merge_by_mask(
            is_plain, plain_token_ids, tokenize(snippets.filter(~is_plain))
        )

    for chunk in rebatch_by_bytes(
        batches, MAX_CACHE_BYTES // 8 if by_snippet else 1 << 20
    ):
        if not by_snippet:
            yield chunk["doc_id"], tokenize(chunk["text"])
            continue
        if indexer is None or indexer.known.nbytes > MAX_CACHE_BYTES:
            indexer = StringIndexer()
            token_cache = pa.array([], _TOKEN_IDS_TYPE)
        chunk_snippets, snippet_counts = split_into_snippets(chunk["text"])
        snippet_ids, new_snippets = indexer.add(chunk_snippets)
        token_cache = pa.concat_arrays([token_cache, tokenize_snippets(new_snippets)])
        yield chunk["doc_id"], expand_ids(
            list_array(snippet_counts, snippet_ids), token_cache
        )


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table that reproduces the tokenizer's preprocessing of plain words.

    Normalization and pre-tokenization dominate tokenizer runtime, and this table lets plain words skip both.
    Return ``None`` if preprocessing is not character by character, or if any added token is a plain word.
    """

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(256))))
    char_map = {
        ord(character): "".join(preprocess(character)) for character in [" ", *letters]
    }
    samples = ["".join(letters), " " + "".join(reversed(letters))]
    added_tokens = pa.array(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        pa.string(),
    )
    is_per_character = all(
        preprocess(sample) == [sample.translate(char_map)] for sample in samples
    )
    return (
        char_map if is_per_character and not is_plain_word(added_tokens).any() else None
    )


class _SequenceWriter:
    """Packs the token ids of consecutive documents into fixed-length sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, layout: SequenceLayout, id_type: np.dtype):
        self.n_tokens = 0
        self.n_sequences = 0
        self.batch_offsets = []
        self._sink = sink
        self._layout = layout
        self._id_type = id_type
        self._waiting = np.empty(0, id_type)
        self._doc_ids = []
        self._doc_ends = []
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_type), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)

    def add(self, doc_ids: pa.ChunkedArray, token_ids: pa.ListArray) -> None:
        lengths = token_ids.value_lengths().to_numpy()
        ids = np.insert(
            token_ids.flatten().to_numpy().astype(self._id_type),
            np.cumsum(lengths),
            self._layout.end_id,
        )
        self._doc_ids += doc_ids.to_pylist()
        self._doc_ends += (
            self.n_tokens + len(self._waiting) + np.cumsum(lengths + 1)
        ).tolist()
        self._waiting = np.concatenate([self._waiting, ids])
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        while len(self._waiting) >= tokens_per_batch:
            self._write(tokens_per_batch)

    def finish(self) -> None:
        if len(self._waiting):
            self._write(len(self._waiting))
        self._stream.close()

    def _write(self, size: int) -> None:
        seq_len, ids, self._waiting = (
            self._layout.sequence_length,
            self._waiting[:size],
            self._waiting[size:],
        )
        padded = np.pad(
            ids, (0, -len(ids) % seq_len), constant_values=self._layout.pad_id
        )
        n_complete_docs = bisect_right(self._doc_ends, self.n_tokens + len(ids))
        eos_rows, eos_offsets = np.divmod(
            np.array(self._doc_ends[:n_complete_docs], np.int64) - self.n_tokens - 1,
            seq_len,
        )
        docs_per_row = np.bincount(eos_rows, minlength=len(padded) // seq_len)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), seq_len
            ),
            list_array(
                docs_per_row, pa.array(self._doc_ids[:n_complete_docs], pa.int64())
            ),
            list_array(docs_per_row, (eos_offsets + 1).astype(np.int32)),
        ]
        # The schema is written lazily with the first batch, so that batch's offset is the serialized schema size.
        self.batch_offsets.append(self._sink.tell() or self._schema.serialize().size)
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self.n_tokens += len(ids)
        self.n_sequences += len(docs_per_row)
        del self._doc_ids[:n_complete_docs], self._doc_ends[:n_complete_docs]


def _decode_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from one file's batches. ``start`` is the stream offset of the file's first token."""
    pending: list[np.ndarray] = []
    for batch in batches:
        n_pending = sum(map(len, pending))
        seq_len = batch["input_ids"].type.list_size
        pending.append(
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        rows = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = batch["doc_ends"].flatten().to_numpy()
        if len(rows):
            ids = np.concatenate(pending, dtype=np.int32)
            offsets = np.append(0, n_pending + rows * seq_len + doc_ends)
            token_ids = list_array(np.diff(offsets), ids[: offsets[-1]])
            yield pa.record_batch(
                [batch["doc_ids"].flatten(), start + offsets[:-1], token_ids],
                _DOCUMENT_SCHEMA,
            )
            pending = [ids[offsets[-1] :]]
            start = start + offsets[-1]
