"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

Each task reads its documents in blocks and dictionary-encodes their words. Spark folds the ranked merges over the
bytes of every new word, looking up ranks in a literal map, and the documents are then reassembled from their word
ids. A word is therefore merged once per task, however often it occurs. There is no shuffle, so there are no hot
keys, and a failed task can simply be retried.
"""

import base64
import heapq
import json
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from showtally.llm.arrays import (
    byte_lengths,
    merge_by_mask,
    flatten_bytes,
    list_array,
    merge_spans,
    slice_by_weight,
)
from showtally.llm.frames import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    sanitize_text,
)
from showtally.llm.snippets import (
    MAX_CACHE_BYTES,
    StringIndexer,
    rebatch_by_bytes,
    split_into_snippets,
    is_plain_word,
    expand_ids,
)

# Maps each piece (a byte sequence in the vocabulary) to its rank, which is also its token id.
Ranks = dict[bytes, int]

# GPT-2 pre-tokenization pattern, with placeholders for letters, numbers and whitespace. Each match is a word.
_SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Coalesce small input splits up to this size, because words repeat more often within a larger task.
TEXT_BYTES_PER_TASK = 256 << 20

# Pre-tokenizing a block uses about 20 times its size in Python worker memory.
_BLOCK_BYTES = 1 << 20

# The fold copies a word on every merge, which takes quadratic time, so longer words are merged with a heap instead.
MAX_FOLD_WORD_BYTES = 1024

# Spark map lookups are linear scans, so the rank map is split into this many hash buckets (a prime number).
_RANK_BUCKETS = 32_749

# A fold cell packs two bit fields into one integer: the rank of merging with the next cell, and its own token id.
_FIELD_BITS = 20
_NULL_FIELD = (1 << _FIELD_BITS) - 1
_UNRANKED = _NULL_FIELD << _FIELD_BITS


def read_ranks(path: str) -> Ranks:
    """Read a ``.tiktoken`` file, which has one base64-encoded piece and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in filter(None, map(bytes.split, lines))
        }
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NULL_FIELD
    ):
        raise ValueError(
            f"{path} must rank all 256 single bytes, and have ranks below {_NULL_FIELD}."
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    remembered_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Tokenize each row's full text without special tokens, and return the ``keep`` columns and ``token_ids``.

    Null or empty text yields no ids. Merges of equal rank are applied left to right. Duplicate rows are each
    encoded, nulls in ``keep`` columns are preserved, other columns are dropped, and empty input returns no rows.
    A ``keep`` column named ``token_ids`` is overwritten.
    """
    limit_arrow_batch_size(docs)
    keep_cols = [name for name in keep if name.lower() != "token_ids"]
    pattern = split_pattern()
    input_df = docs.select(
        F.struct(*keep_cols).alias("row"), sanitize_text(text_col).alias("text")
    )
    row_type = input_df.schema["row"].dataType
    block_schema = StructType.fromDDL(
        "known int, new_words array<array<bigint>>, counts binary, numbers binary"
    )
    blocks_df = input_df.coalesce(
        estimate_num_partitions(docs, text_col, TEXT_BYTES_PER_TASK)
    ).mapInArrow(
        lambda batches: _release_memory_after(
            _dictionary_encode_words(batches, pattern, ranks, remembered_bytes)
        ),
        block_schema.add("rows", ArrayType(row_type)),
    )
    # As a column, the map is stored unboxed in contiguous memory, which avoids several cache misses per lookup.
    merged_words = F.transform(
        "new_words", lambda word: _apply_bpe_merges(word, F.col("rank_map"))
    )
    merged_df = (
        blocks_df.withColumn("rank_map", _build_rank_map(ranks))
        .withColumn("new_words", merged_words)
        .drop("rank_map")
    )
    result_schema = (
        StructType().add("row", row_type).add("token_ids", ArrayType(IntegerType()))
    )
    encoded_df = merged_df.mapInArrow(
        lambda batches: _release_memory_after(_assemble_documents(batches)),
        result_schema,
    )
    return encoded_df.select("row.*", "token_ids")


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes by concatenating their pieces. Null stays null; an unknown id becomes U+FFFD."""
    pieces = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = base64.b64encode(piece).decode()
    # Casts between binary and string preserve the bytes, and only strings can be joined in linear time.
    vocabulary = F.from_json(F.lit(json.dumps(pieces)), "array<binary>").cast(
        "array<string>"
    )
    return F.array_join(
        F.transform(token_ids, lambda token: F.get(vocabulary, token)), "", "\ufffd"
    ).cast("binary")


def split_pattern() -> re.Pattern:
    """Compile the pre-tokenization regex that splits text into words.

    The letter and number classes are built from Arrow's tables, which use the same Unicode version as tiktoken.
    Python's are older and those of ``regex`` newer, and either would split thousands of characters differently.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))

    def build_char_class(predicate: Callable[[pa.Array], pa.Array]) -> str:
        members = code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        return "".join(
            f"{chr(start)}-{chr(end - 1)}"
            for start, end in zip(*merge_spans(members, members + 1))
        )

    return re.compile(
        _SPLIT_PATTERN.format(
            L=build_char_class(pc.utf8_is_alpha),
            N=build_char_class(pc.utf8_is_numeric),
            S=_WHITE_SPACE,
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which runs as the finish function of an empty aggregate."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _build_rank_map(ranks: Ranks) -> Column:
    """Build a bucketed literal map from a packed pair of token ids to the rank field of their merged piece."""
    buckets = [([], []) for _ in range(_RANK_BUCKETS)]
    for piece, rank in ranks.items():
        for split_at in range(1, len(piece)):
            if piece[:split_at] in ranks and piece[split_at:] in ranks:
                key = ranks[piece[:split_at]] << _FIELD_BITS | ranks[piece[split_at:]]
                keys, values = buckets[key % _RANK_BUCKETS]
                keys.append(key)
                values.append(rank << _FIELD_BITS)
    # The optimizer constant-folds the JSON into one literal, whereas a call per entry would add a plan node for each.
    literal = F.from_json(
        F.lit(json.dumps(buckets, separators=(",", ":"))), "array<array<array<bigint>>>"
    )
    return F.transform(literal, lambda bucket: F.map_from_arrays(bucket[0], bucket[1]))


def _apply_bpe_merges(word: Column, rank_map: Column) -> Column:
    """Merge the lowest-ranked pair of adjacent cells until no mergeable pair remains.

    A piece is always formed from the same two tokens, so cells of equal rank are equal and the leftmost is found first.
    """
    unranked = F.lit(_UNRANKED)
    token_mask = F.lit(_NULL_FIELD).cast("long")

    def pack_cell(token: Column, next_token: Column) -> Column:
        key = F.shiftleft(token, _FIELD_BITS).bitwiseOR(next_token)
        return F.coalesce(
            F.get(rank_map, (key % _RANK_BUCKETS).cast("int"))[key], unranked
        ).bitwiseOR(token)

    def merge_at(cells: Column, pos: Column, merged_token: Column) -> Column:
        updated_cells = F.array(
            _let(
                F.get(cells, pos - 2).bitwiseAND(token_mask),
                lambda prev_token: pack_cell(prev_token, merged_token),
            ),
            _let(
                F.get(cells, pos + 1).bitwiseAND(token_mask),
                lambda next_token: pack_cell(merged_token, next_token),
            ),
        )
        return F.flatten(
            F.array(
                F.slice(cells, 1, pos - 2),
                updated_cells,
                F.slice(cells, pos + 2, MAX_FOLD_WORD_BYTES),
            )
        )

    def merge_lowest_rank(cells: Column, _: Column) -> Column:
        def merge(min_cell: Column) -> Column:
            min_pos = F.array_position(cells, min_cell).cast("int")
            merged_token = F.shiftright(min_cell, _FIELD_BITS)
            return F.when(min_cell >= unranked, cells).otherwise(
                _let(min_pos, lambda pos: merge_at(cells, pos, merged_token))
            )

        return _let(F.array_min(cells), merge)

    is_foldable = F.size(word) <= MAX_FOLD_WORD_BYTES + 1
    return F.when(
        is_foldable,
        F.aggregate(F.slice(word, 3, MAX_FOLD_WORD_BYTES), word, merge_lowest_rank),
    ).otherwise(word)


def _release_memory_after(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, then release the unused Arrow memory that an idle worker would retain."""
    yield from batches
    pa.default_memory_pool().release_unused()


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch],
    pattern: re.Pattern,
    ranks: Ranks,
    remembered_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with the number of cached words, the new words, and the documents as word ids."""
    word_indexer = StringIndexer()
    encode_cells = _make_cell_encoder(ranks)
    for block in rebatch_by_bytes(batches, min(remembered_bytes // 8, _BLOCK_BYTES)):
        if word_indexer.known.nbytes > remembered_bytes:
            word_indexer = StringIndexer()
        n_cached = len(word_indexer.known)
        snippets, snippet_counts = split_into_snippets(block["text"])
        encoded_snippets = snippets.dictionary_encode()
        matches = _pretokenize(encoded_snippets.dictionary, pattern)
        word_ids, new_words = word_indexer.add(matches.values)
        word_ids_by_snippet = pa.ListArray.from_arrays(matches.offsets, word_ids)
        documents = expand_ids(
            list_array(snippet_counts, encoded_snippets.indices), word_ids_by_snippet
        )
        yield pa.record_batch(
            {
                "known": pa.array([n_cached], pa.int32()),
                "new_words": list_array(
                    [len(new_words)], encode_cells(new_words.cast(pa.large_binary()))
                ),
                "counts": [documents.value_lengths().to_numpy().tobytes()],
                "numbers": [documents.values.to_numpy().tobytes()],
                "rows": list_array([len(block)], block["row"].combine_chunks()),
            }
        )


def _pretokenize(snippets: pa.Array, pattern: re.Pattern) -> pa.ListArray:
    """Split each snippet into words using the pre-tokenization pattern."""
    is_plain = is_plain_word(snippets)
    find_words = pattern.findall
    regex_matches = pa.array(
        map(find_words, snippets.filter(~is_plain).to_numpy(zero_copy_only=False)),
        pa.list_(snippets.type),
    )
    return merge_by_mask(
        is_plain,
        list_array(np.ones(is_plain.sum(), int), snippets.filter(is_plain)),
        regex_matches,
    )


def _make_cell_encoder(ranks: Ranks) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes words as their initial fold cells, one per byte.

    Words that are already in the vocabulary or are too long for the fold are fully tokenized here instead.
    Each word starts with a sentinel cell that never merges, so every merge has a preceding cell.
    """
    pieces = pa.array(list(ranks), pa.large_binary())
    byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
    pair_ranks = np.array(
        [
            [ranks.get(bytes([left, right]), _NULL_FIELD) for right in range(256)]
            for left in range(256)
        ]
    )

    def encode_cells(words: pa.Array) -> pa.ListArray:
        skip_fold = pc.is_in(words, pieces).to_numpy(zero_copy_only=False) | (
            byte_lengths(words) > MAX_FOLD_WORD_BYTES
        )
        token_lists = (
            _merge_by_heap(word, ranks) for word in words.filter(skip_fold).to_pylist()
        )
        merged_cells = [
            [_UNRANKED | token for token in (_NULL_FIELD, *tokens)]
            for tokens in token_lists
        ]
        data, offsets = flatten_bytes(words.filter(~skip_fold))
        merge_ranks = pair_ranks[data, np.roll(data, -1)]
        merge_ranks[offsets[1:] - 1] = _NULL_FIELD
        cells = np.insert(
            merge_ranks << _FIELD_BITS | byte_tokens[data],
            offsets[:-1],
            _UNRANKED | _NULL_FIELD,
        )
        unmerged_cells = list_array(np.diff(offsets) + 1, cells)
        return merge_by_mask(
            skip_fold, pa.array(merged_cells, unmerged_cells.type), unmerged_cells
        )

    return encode_cells


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokenize a word in ``O(n log n)`` time, applying the same merges in the same order as the fold."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = list(range(1, len(word) + 1))
    start_by_end = list(range(-1, len(word)))
    heap = []

    def push_candidate(start: int, middle: int, end: int) -> None:
        if word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 1, start + 2)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start[start] == middle and end_by_start[middle] == end:
            end_by_start[start], end_by_start[middle], start_by_end[end] = (
                end,
                None,
                start,
            )
            if start > 0:
                push_candidate(start_by_end[start], start, end)
            if end < len(word):
                push_candidate(start, end, end_by_start[end])
    return [ranks[word[start:end]] for start, end in enumerate(end_by_start) if end]


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents in each block by expanding their word ids into token ids."""
    tokens_by_word = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for n_cached, new_words, word_counts, word_ids, rows in zip(*batch.columns):
            tokens = (new_words.values.flatten().to_numpy() & _NULL_FIELD).astype(
                np.int32
            )
            new_tokens = list_array(
                new_words.values.value_lengths().to_numpy() - 1,
                tokens[tokens != _NULL_FIELD],
            )
            tokens_by_word = pa.concat_arrays(
                [tokens_by_word[: n_cached.as_py()], new_tokens]
            )
            pa.default_memory_pool().release_unused()
            word_counts, word_ids = (
                np.frombuffer(packed.as_buffer(), np.int32)
                for packed in (word_counts, word_ids)
            )
            documents = list_array(word_counts, word_ids)
            for row_slice in slice_by_weight(word_counts, 1 << 18):
                token_ids = expand_ids(documents[row_slice], tokens_by_word)
                yield pa.record_batch(
                    {"row": rows.values[row_slice], "token_ids": token_ids}
                )
