"""Benchmark decontamination: detect test items that have leaked into training documents.

Questions and answers are indexed for BM25 (see ``block_max_wand``), with long ones split into segments. Each document
is split into overlapping passages, sized so that any copied segment fits entirely in one, and each passage is run as a
query. Every retrieved segment is then verified by its word n-gram overlap with the text around the passage.

Each task receives a copy of the index, whose size is bounded. A larger benchmark is sharded into several indexes, and
the corpus is scanned once per shard, so no task holds more than one. Only the matches are materialized, and they are
joined back to the corpus once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.llm.arrays import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from showtally.llm.block_max_wand import build_index, retrieve
from showtally.llm.frames import sanitize_text, temp_column_name, with_text_features
from showtally.scratch import materialize

INDEX_BYTES = 16 << 20

# Returns the distinct n-grams of a word sequence for a given n.
_NgramLookup = Callable[[int], set[tuple]]


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark item as leaked.

    A passage must reach ``min_score`` as a fraction of an item segment's BM25 score against itself. The surrounding
    text must then contain at least the fraction ``min_overlap`` of that segment's n-grams. A segment is the question,
    the answer, or ``segment_words`` words of a longer one. A question or answer with fewer than ``telling_words``
    words is not sufficient evidence on its own; if both are that short, both must match.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    gram_words: int = 3
    telling_words: int = 8
    segment_words: int = 48


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    question_col: str = "text",
    answer_col: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    text_col: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add or overwrite a ``leaks`` column listing the items found in each row's full text, sorted by ``item_id``.

    Each leak has the item's best ``score``, and its ``question_overlap`` and ``answer_overlap`` with the full text.
    Without ``answer_col``, an item is treated as a completion task whose answer is the last third of its words. Words
    are lowercased runs of letters, marks and digits, or single Han or kana characters, so matching ignores case,
    punctuation and line breaks.

    Null or empty text has no leaks. An item without words never matches, and the overlap of a missing question or
    answer is null. Identical items are deduplicated, while items that differ only in id are each reported. Duplicate
    documents get the same result, and either DataFrame may be empty.
    """
    answer = sanitize_text(answer_col) if answer_col else F.lit(None).cast("string")
    items_df = items.select(
        "item_id", sanitize_text(question_col).alias("question"), answer.alias("answer")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / index_bytes)
    leaks_col = temp_column_name()
    other_leaks_col = temp_column_name()
    hash_col = temp_column_name()

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(n_shards)) == shard
        )
        return _with_leaks(
            df, text_col, _BenchmarkIndex(shard_df.toArrow(), criteria), leaks_col
        )

    if n_shards == 1:
        return (
            search_shard(docs, 0)
            .withColumn("leaks", F.sort_array(leaks_col))
            .drop(leaks_col)
        )
    hashed_df = docs.withColumn(hash_col, F.sha2(sanitize_text(text_col), 256))
    shard_hits = (
        search_shard(hashed_df, shard)
        .filter(F.size(leaks_col) > 0)
        .select(hash_col, leaks_col)
        .distinct()
        for shard in range(1, n_shards)
    )
    hits_df = reduce(DataFrame.union, (materialize(df, "leaks") for df in shard_hits))
    other_leaks_df = materialize(
        hits_df.groupBy(hash_col).agg(
            F.flatten(F.collect_list(leaks_col)).alias(other_leaks_col)
        ),
        "leaks",
    )
    leaks = F.sort_array(F.concat(leaks_col, F.coalesce(other_leaks_col, F.array())))
    return (
        search_shard(hashed_df, 0)
        .join(other_leaks_df, hash_col, "left")
        .withColumn("leaks", leaks)
        .drop(leaks_col, other_leaks_col, hash_col)
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Split each text into lowercase words."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10)
    is_boundary = np.zeros(len(data) + 1, bool)
    # Non-ASCII characters have low cardinality, so classify each distinct one only once.
    char_starts = np.flatnonzero(data >= 0xC0)
    char_widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    characters = _strings_from_buffers(
        data[data >= 128], lengths_to_offsets(char_widths)
    ).dictionary_encode()

    def match_chars(pattern: str) -> np.ndarray:
        matches = [
            bool(regex.match(pattern, char))
            for char in characters.dictionary.to_pylist()
        ]
        return np.array(matches, bool)[characters.indices.to_numpy()]

    is_separator = match_chars(r"[^\p{L}\p{M}\p{N}]")
    is_han_or_kana = match_chars(r"[\p{Han}\p{Hiragana}\p{Katakana}]")
    in_word[concat_ranges(char_starts[is_separator], char_widths[is_separator])] = False
    is_boundary[
        np.concatenate(
            [
                offsets,
                char_starts[is_han_or_kana],
                char_starts[is_han_or_kana] + char_widths[is_han_or_kana],
            ]
        )
    ] = True
    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return list_array(
        np.diff(np.searchsorted(starts, offsets)),
        _strings_from_buffers(data[in_word], lengths_to_offsets(ends - starts)),
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def _sliding_windows(
    lengths: np.ndarray, size: int, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index, start offset and length of each sliding window over consecutive lists of these lengths.

    The last window is aligned to the end of its list, so a window is shorter than ``size`` only if the list is.
    """
    window_counts = np.where(
        lengths > 0, 1 + -(-np.maximum(lengths - size, 0) // step), 0
    )
    list_indices = np.repeat(np.arange(len(lengths)), window_counts)
    sizes = np.minimum(lengths[list_indices], size)
    relative_starts = np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * step,
        lengths[list_indices] - sizes,
    )
    return (
        list_indices,
        lengths_to_offsets(lengths)[list_indices] + relative_starts,
        sizes,
    )


def _segment_items(
    lengths: np.ndarray, question_lengths: np.ndarray, criteria: LeakCriteria
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start offset and length of each segment, given item and question lengths in words.

    A question or answer long enough to count as a leak on its own is segmented separately, so it can match alone.
    """
    has_long_part = (
        np.maximum(question_lengths, lengths - question_lengths)
        >= criteria.telling_words
    )
    split_points = np.where(has_long_part, question_lengths, lengths)
    part_lengths = np.column_stack([split_points, lengths - split_points]).ravel()
    part_indices, starts, sizes = _sliding_windows(
        part_lengths, criteria.segment_words, criteria.segment_words
    )
    should_index = (
        part_lengths[part_indices] >= criteria.telling_words
    ) | ~has_long_part[part_indices // 2]
    return part_indices[should_index] // 2, starts[should_index], sizes[should_index]


class _BenchmarkIndex:
    """Benchmark items encoded as term ids, with an inverted index over their segments."""

    def __init__(self, tasks: pa.Table, criteria: LeakCriteria):
        item_texts = pc.binary_join_element_wise(
            tasks["question"], tasks["answer"].fill_null(""), " "
        )
        words = split_words(item_texts)
        encoded_words = words.values.dictionary_encode()
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        question_lengths = split_words(tasks["question"]).value_lengths().to_numpy()
        self.criteria = criteria
        self.item_ids = tasks["item_id"]
        self.vocabulary = encoded_words.dictionary
        self.terms = encoded_words.indices.to_numpy()
        self.offsets = lengths_to_offsets(lengths)
        self.question_lengths = np.where(
            tasks["answer"].is_null().to_numpy(),
            lengths - lengths // 3,
            question_lengths,
        )
        self.item_of_segment, starts, sizes = _segment_items(
            lengths, self.question_lengths, criteria
        )
        self.segment_starts = starts
        self.segment_sizes = sizes
        segment_terms = self.terms[concat_ranges(starts, sizes)]
        self.index = (
            build_index(segment_terms, sizes, n_terms=len(self.vocabulary))
            if len(sizes)
            else None
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the (item id, score, question overlap, answer overlap) of every leaked item in each text."""
        scores_by_doc = [{} for _ in range(len(texts))]
        if self.index is None:
            return [[] for _ in scores_by_doc]
        words = split_words(texts)
        term_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        offsets = words.offsets.to_numpy().astype(np.int64)
        step = self.criteria.segment_words
        doc_indices, starts, sizes = _sliding_windows(np.diff(offsets), 2 * step, step)
        candidates = retrieve(
            self.index, *self._queries(term_ids, starts, sizes), self.criteria.min_score
        )
        for passage, segment, score in sorted(candidates, key=lambda hit: -hit[2]):
            doc, item = doc_indices[passage], self.item_of_segment[segment]
            start, end = (
                starts[passage] - 2 * step,
                starts[passage] + sizes[passage] + 2 * step,
            )
            context_terms = term_ids[
                max(start, offsets[doc]) : min(end, offsets[doc + 1])
            ]
            if item not in scores_by_doc[doc] and self._verify(
                segment, _make_ngram_lookup(context_terms)
            ):
                scores_by_doc[doc][item] = score
        ngram_lookups = (
            _make_ngram_lookup(term_ids[start:end]) if scores else None
            for scores, start, end in zip(scores_by_doc, offsets, offsets[1:])
        )
        return [
            [
                (self.item_ids[item].as_py(), score, *self._overlaps(item, doc_ngrams))
                for item, score in scores.items()
            ]
            for scores, doc_ngrams in zip(scores_by_doc, ngram_lookups)
        ]

    def _queries(
        self, term_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct in-vocabulary term ids of each passage, concatenated, and the count per passage."""
        positions = np.minimum(
            np.arange(2 * self.criteria.segment_words), sizes[:, None] - 1
        )
        passages = np.sort(term_ids[starts[:, None] + positions])
        is_distinct = np.diff(passages, prepend=np.int32(-1)) > 0
        return passages[is_distinct], is_distinct.sum(axis=1)

    def _verify(self, segment: int, context_ngrams: _NgramLookup) -> bool:
        """Check whether the text around a passage has enough n-gram overlap with the retrieved segment."""
        criteria = self.criteria
        item = self.item_of_segment[segment]
        start = self.segment_starts[segment]
        if max(map(len, self._parts(item))) >= criteria.telling_words:
            required_parts = [self.terms[start : start + self.segment_sizes[segment]]]
        else:
            required_parts = filter(len, self._parts(item))
        return all(
            _ngram_overlap(part, context_ngrams, criteria.gram_words)
            >= criteria.min_overlap
            for part in required_parts
        )

    def _overlaps(self, item: int, text: _NgramLookup) -> list[float | None]:
        return [
            _ngram_overlap(part, text, self.criteria.gram_words) if len(part) else None
            for part in self._parts(item)
        ]

    def _parts(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the term ids of an item's question and of its answer."""
        item_terms = self.terms[self.offsets[item] : self.offsets[item + 1]]
        split_at = self.question_lengths[item]
        return item_terms[:split_at], item_terms[split_at:]


def _make_ngram_lookup(term_ids: np.ndarray) -> _NgramLookup:
    return cache(partial(_distinct_ngrams, term_ids.tolist()))


def _distinct_ngrams(term_ids: list[int], size: int) -> set[tuple]:
    return set(zip(*(term_ids[offset:] for offset in range(size))))


def _ngram_overlap(part: np.ndarray, text: _NgramLookup, ngram_size: int) -> float:
    """Return the fraction of the part's distinct n-grams found in the text. A part shorter than n is one n-gram."""
    size = min(ngram_size, len(part))
    ngrams = _distinct_ngrams(part.tolist(), size)
    return len(ngrams & text(size)) / len(ngrams)


def _with_leaks(
    docs: DataFrame, text_col: str, benchmark: _BenchmarkIndex, name: str
) -> DataFrame:
    metric_fields = dict.fromkeys(
        ["score", "question_overlap", "answer_overlap"], pa.float64()
    )
    schema = pa.schema(
        {
            name: pa.list_(
                pa.struct({"item_id": benchmark.item_ids.type} | metric_fields)
            )
        }
    )
    return with_text_features(
        docs, text_col, schema, lambda texts: {name: benchmark.leaks(texts)}
    )
