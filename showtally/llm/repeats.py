"""Exact substring deduplication: remove every byte of a long substring that also occurs in an earlier document.

Identical windows are found with the Burrows-Wheeler transform (see ``burrows_wheeler``). The transform of a whole
corpus does not fit on one machine, so the text is sharded such that identical windows are always co-located:

1. Documents are hash-partitioned into blocks. Every window gets a *minimizer*, the minimum hash of its substrings of
   a fixed shorter length. Identical windows have the same minimizer, and about ten adjacent windows share one.
2. Each block emits its distinct minimizers. A minimizer that occurs only once in the corpus cannot be part of a
   duplicate. Every other gets a *route*, a partition key derived from the position of one of its occurrences, so
   that a duplicated region keeps one route and is not fragmented.
3. Each block extracts passages (consecutive windows with the same route) and emits each distinct passage once.
4. Shards of whole routes are transformed to find the windows that also occur under a smaller document id.
5. Each block removes those spans.

Hashes only decide where bytes are compared, so a collision costs time but never changes the result. The more frequent
a minimizer is, the fewer others share its route. If it is too frequent for one shard, its windows are routed
individually by their own hash. Such a window may occur in every block, so it is first deduplicated within a group of
adjacent blocks, and only the earliest occurrences in each group are compared globally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.arrays import (
    find_sorted,
    flatten_bytes,
    list_array,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from showtally.llm.burrows_wheeler import window_classes
from showtally.llm.frames import count_copies, estimate_num_partitions
from showtally.llm.parcels import MESSAGE_TYPE, ShuffleRouter, unpack_messages
from showtally.operators.copies import explode_copies
from showtally.operators.tuning import get_shuffle_partitions

MIN_LENGTH = 50

# Minimizers whose representative positions fall in the same range of 2**_STRETCH_BITS bytes may share a route.
_STRETCH_BITS = 10
_SINGLE_WINDOW = -1
_MAX_ID = np.iinfo(np.int64).max
_WINDOWS_PER_BATCH = 1 << 15
_PASSAGES_PER_BATCH = 200_000

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
        "copies": pa.int64(),
    }
)
_REMOVAL_SCHEMA = pa.schema(
    {"block": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)

# A passage occurs at ``starts`` in one document of its block. A row with ``ends`` holds confirmed removals instead.
_PASSAGE_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "rank": pa.int64(),
        "block": pa.int64(),
        "passage": pa.binary(),
        "starts": pa.list_(pa.int64()),
        "ends": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class DedupSizeConfig:
    """Performance tuning parameters, none of which affects the result.

    ``block``, ``shard`` and ``route`` are sizes in bytes, ``fan_out`` is the number of shuffle messages per block,
    and ``heat`` is the number of blocks per pre-deduplication group.
    """

    block: int = 8 << 20
    shard: int = 1 << 17
    route: int = 1 << 17
    fan_out: int = 1 << 14
    heat: int = 1 << 11


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: DedupSizeConfig = DedupSizeConfig(),
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, removed ``spans`` (maximal, in bytes, end exclusive) and ``kept`` bytes.

    A byte is removed if it is part of ``min_length`` bytes of UTF-8 that also occur in the original text of a
    document with a smaller id. A span boundary may fall inside a character. Duplicates within one document are kept,
    and null text is treated as empty. Rows that share an id each produce an output row and are not deduplicated
    against each other; a null id sorts last. Other columns are ignored, and empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    router = ShuffleRouter(
        estimate_num_partitions(docs, text_col, sizes.block), sizes.fan_out
    )
    input_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
    )
    # Collapse identical rows, which would all hash to the same block and cause skew.
    distinct_df = count_copies(input_df, "doc_id")
    # All three passes over the blocks reuse this single shuffle of the text.
    blocks = distinct_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(router.count))
    ).groupBy("block")

    def emit_minimizers(table: pa.Table) -> pa.Table:
        return _DocumentBlock(table, min_length).report_anchors(router)

    def assign_routes(messages: pa.Table) -> pa.Table:
        return _assign_routes(messages, router, sizes.route)

    def extract_passages(table: pa.Table, route_messages: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _DocumentBlock(table, min_length).cut_passages(route_messages, sizes.heat),
            _PASSAGE_SCHEMA,
        )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_duplicate_spans(batches, min_length, sizes.shard)

    def pre_deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pre_deduplicate(batches, min_length, sizes.shard)

    def partition_by_route(df: DataFrame) -> DataFrame:
        return df.repartition(
            max(router.count, get_shuffle_partitions(docs)), "route"
        ).sortWithinPartitions("route", "rank")

    def remove_spans(table: pa.Table, removals: pa.Table) -> pa.Table:
        return _DocumentBlock(table, min_length).without(
            removals["start"].to_numpy(), removals["end"].to_numpy()
        )

    minimizers = router.deliver(blocks.applyInArrow(emit_minimizers, MESSAGE_TYPE))
    routes = router.deliver(minimizers.applyInArrow(assign_routes, MESSAGE_TYPE))
    passages_df = blocks.cogroup(routes).applyInArrow(
        extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)
    )
    if router.count > sizes.heat:
        passages_df = partition_by_route(passages_df).mapInArrow(
            pre_deduplicate, from_arrow_schema(_PASSAGE_SCHEMA)
        )
    removals_df = partition_by_route(passages_df).mapInArrow(
        find_duplicates, from_arrow_schema(_REMOVAL_SCHEMA)
    )
    return explode_copies(
        blocks.cogroup(removals_df.groupBy("block")).applyInArrow(
            remove_spans, from_arrow_schema(_RESULT_SCHEMA)
        )
    )


class _DocumentBlock:
    """The documents of one block, sorted by id and concatenated. Positions are byte offsets into that buffer."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = table["block"][0].as_py()
        self.length = length
        self.doc_ids = table["doc_id"]
        self.ranks = self.doc_ids.fill_null(_MAX_ID).to_numpy()
        self.copies = table["copies"]
        self.data, self.offsets = flatten_bytes(table["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, exclusive end and minimizer of each run of a document's windows that share a minimizer."""
        num_windows = max(0, len(self.data) - self.length + 1)
        is_run_start = np.zeros(len(self.data) + 1, bool)
        is_run_start[self.offsets] = True
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, _WINDOWS_PER_BATCH):
            min_hashes = _compute_minimizers(
                self.data[offset : offset + _WINDOWS_PER_BATCH + self.length],
                self.length,
            )
            is_run_start[offset + 1 : offset + len(min_hashes)] |= (
                min_hashes[1:] != min_hashes[:-1]
            )
            run_starts = np.flatnonzero(
                is_run_start[offset : offset + min(len(min_hashes), _WINDOWS_PER_BATCH)]
            )
            starts.append(offset + run_starts)
            minimizers.append(splitmix64(min_hashes[run_starts]))
        starts = np.concatenate(starts)
        minimizers = np.concatenate(minimizers)
        document_ends = np.repeat(
            self.offsets[1:], np.diff(np.searchsorted(starts, self.offsets))
        )
        ends = np.minimum(
            np.append(starts, num_windows)[1:], document_ends - self.length + 1
        )
        return starts[starts < ends], ends[starts < ends], minimizers[starts < ends]

    def report_anchors(self, router: ShuffleRouter) -> pa.Table:
        """Emit each distinct minimizer to its hash bucket, with its first position and the total bytes of its runs.

        The bucket is derived from the upper 32 bits of the minimizer, so only the lower 32 bits are sent.
        """
        starts, ends, minimizers = self.runs()
        codes = pa.array(minimizers).dictionary_encode().indices.to_numpy()
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        weights = np.bincount(codes, ends - starts + self.length - 1).astype(np.int64)
        # The low bit of the weight is a flag: even for a minimizer with a single run, odd otherwise.
        weights = np.where(np.bincount(codes) > 1, weights | 1, (weights | 255) + 1)
        minimizers = minimizers[first_indices]
        block_ids = np.full(len(first_indices), self.number)
        return router.send(
            self.number,
            (minimizers >> 32) % router.count,
            starts[first_indices],
            block_ids,
            minimizers,
            weights,
        )

    def routed_spans(
        self, route_messages: pa.Table
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (route, document rank, start, exclusive end) for each span of consecutive windows with one route."""
        starts, ends, minimizers = self.runs()
        positions, high_bits, low_bits = unpack_messages(route_messages)
        routed_minimizers = minimizers[np.searchsorted(starts, positions)]
        routes = high_bits << 32 | low_bits
        order = np.argsort(routed_minimizers)
        has_route, match_indices = find_sorted(routed_minimizers[order], minimizers)
        starts = starts[has_route]
        ends = ends[has_route]
        routes = routes[order][match_indices]
        doc_indices = self.document_at(starts)
        is_span_start = (
            run_start_mask(routes)
            | run_start_mask(doc_indices)
            | (starts != np.roll(ends, 1))
        )
        columns = (
            routes[is_span_start],
            self.ranks[doc_indices[is_span_start]],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )
        return zip(*(column.tolist() for column in columns))

    def cut_passages(
        self, route_messages: pa.Table, blocks_per_group: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each distinct routed passage for the first document that contains it.

        Occurrences in later documents are emitted directly as confirmed removals.
        """
        if not len(route_messages):
            return
        text = self.data.tobytes()
        length = self.length
        seen = {}
        removals = []
        first_rank_by_span = {}
        for route, rank, span_start, span_end in self.routed_spans(route_messages):
            per_window = route == _SINGLE_WINDOW
            if (
                per_window
                and first_rank_by_span.setdefault(
                    text[span_start : span_end + length - 1], rank
                )
                < rank
            ):
                removals.append([span_start, span_end + length - 1])
                continue
            for start, stop in (
                pairwise(range(span_start, span_end + 1))
                if per_window
                else [(span_start, span_end)]
            ):
                passage = text[start : stop + length - 1]
                if passage not in seen:
                    passage_route = (
                        _salted_window_route(passage, self.number // blocks_per_group)
                        if per_window
                        else route
                    )
                    seen[passage] = (
                        passage_route,
                        rank,
                        self.number,
                        passage,
                        [start],
                        None,
                    )
                elif seen[passage][1] == rank:
                    seen[passage][4].append(start)
                elif removals and removals[-1][1] > start:
                    removals[-1][1] = start + len(passage)
                else:
                    removals.append([start, start + len(passage)])
                if len(seen) == _PASSAGES_PER_BATCH:
                    yield _to_passage_batch(list(seen.values()))
                    seen.clear()
        removal_rows = (
            [(self.number, 0, self.number, None, *zip(*removals))] if removals else []
        )
        yield _to_passage_batch([*seen.values(), *removal_rows])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Remove the given spans and return one result row per document in the block."""
        # Shift each document by its index so that spans in adjacent documents are not merged.
        shift = self.document_at(starts)
        starts, ends = merge_spans(starts + shift, ends + shift)
        doc_indices = (
            np.searchsorted(
                self.offsets + np.arange(len(self.offsets)), starts, "right"
            )
            - 1
        )
        starts = starts - doc_indices
        ends = ends - doc_indices
        num_docs = len(self.ranks)
        segment_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(self.data)
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_offsets = self.offsets - lengths_to_offsets(
            np.bincount(doc_indices, ends - starts, num_docs).astype(np.int64)
        )
        doc_offsets = self.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - doc_offsets), pa.array(ends - doc_offsets)],
            type=_SPAN_TYPE,
        )
        texts = pa.Array.from_buffers(
            pa.large_binary(),
            num_docs,
            [None, *map(pa.py_buffer, (kept_offsets, kept_bytes))],
        )
        span_lists = list_array(np.bincount(doc_indices, minlength=num_docs), spans)
        return pa.table(
            [self.doc_ids, np.diff(self.offsets), span_lists, texts, self.copies],
            schema=_RESULT_SCHEMA,
        )


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about two thirds the window length."""
    word_bytes = 8 if length >= 12 else 1
    # View the data as overlapping words of ``word_bytes`` bytes, one starting at every position.
    hashes = np.ndarray(
        len(data) - word_bytes + 1, f"<u{word_bytes}", data, strides=1
    ).astype(np.uint64)
    substring_length = word_bytes
    while True:
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
        if 3 * substring_length > length:
            break
        hashes = (
            hashes[:-substring_length] * 0xD6E8FEB86659FD93 + hashes[substring_length:]
        )
        substring_length *= 2
    num_covered = 1
    while step := min(num_covered, length - substring_length + 1 - num_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    return hashes


def _assign_routes(
    messages: pa.Table, router: ShuffleRouter, route_bytes: int
) -> pa.Table:
    """Assign routes to this bucket's repeated minimizers, and send each block their first positions and routes."""
    positions, block_ids, minimizers, weights = unpack_messages(messages)
    codes = pa.array(minimizers).dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
    repeated = np.flatnonzero((np.bincount(codes)[codes] > 1) | (weights & 1 == 1))
    total_bytes = np.bincount(codes, weights)[codes[repeated]]
    representatives = first_indices[codes[repeated]]
    # A byte range has at most one minimizer per byte, so it is made short enough for all of them to fit in one route.
    # The range is identified by its midpoint in half bytes, which is unique across ranges of different lengths.
    capacity_bits = np.floor(np.log2(route_bytes / total_bytes)).astype(np.int64)
    bits = np.clip(capacity_bits, 0, _STRETCH_BITS) & ~1
    routes = np.where(
        capacity_bits < 0,
        _SINGLE_WINDOW,
        block_ids[representatives] << 32
        | (positions[representatives] >> bits << 1 | 1) << bits,
    )
    return router.send(
        messages["address"][0].as_py(),
        block_ids[repeated],
        positions[repeated],
        routes >> 32,
        routes,
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove, given passages sorted by route and rank.

    When a route crosses a shard boundary, its distinct passages are carried over to the next shard so that later
    passages can still be matched against them.
    """
    seen, pending, pending_bytes = {}, [], 0
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    for route, rank, block_id, passage, starts, ends in rows:
        if passage is None:
            yield pa.record_batch(
                [[block_id] * len(starts), starts, ends], _REMOVAL_SCHEMA
            )
            continue
        if pending_bytes >= shard_bytes:
            yield _find_shard_duplicates(seen, pending, length)
            seen, pending, pending_bytes = (
                {
                    text: route_rank
                    for text, route_rank in seen.items()
                    if route_rank[0] == route
                },
                [],
                0,
            )
        pending_bytes += 1 if passage in seen else len(passage)
        seen.setdefault(passage, (route, rank))
        pending.append((passage, rank, block_id, starts))
    if pending:
        yield _find_shard_duplicates(seen, pending, length)


def _salted_window_route(window: bytes, salt: int = 0) -> int:
    """Return the route of an individually routed window. Only these routes are negative."""
    return ~(xxhash.xxh3_64_intdigest(window, salt) >> 1)


def _pre_deduplicate(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each block group ahead of the global pass.

    Yields the output of ``_find_duplicate_spans`` as confirmed removal rows, along with the earliest occurrences of
    each individually routed window, re-keyed to its unsalted route.
    """
    earliest_rows = []

    def track_earliest_windows() -> Iterator[pa.RecordBatch]:
        current_route, min_rank_by_window = None, {}
        for batch in batches:
            single_windows = batch.filter(batch["route"].to_numpy() < 0)
            for route, rank, block_id, window, *bounds in zip(
                *(column.to_pylist() for column in single_windows.columns)
            ):
                if route != current_route:
                    current_route, min_rank_by_window = route, {}
                if min_rank_by_window.setdefault(window, rank) == rank:
                    earliest_rows.append(
                        (_salted_window_route(window), rank, block_id, window, *bounds)
                    )
            yield batch

    for removals in _find_duplicate_spans(
        track_earliest_windows(), length, shard_bytes
    ):
        block_ids, ones = removals["block"], np.ones(len(removals), int)
        spans = [list_array(ones, removals[bound]) for bound in ("start", "end")]
        yield pa.record_batch(
            [block_ids, ones, block_ids, pa.nulls(len(block_ids)), *spans],
            _PASSAGE_SCHEMA,
        )
        yield _to_passage_batch(earliest_rows)
        earliest_rows.clear()


def _find_shard_duplicates(
    seen: dict[bytes, tuple[int, int]], pending: list[tuple], length: int
) -> pa.RecordBatch:
    """Return the spans of pending passages whose windows also occur in a seen passage with a lower rank."""
    passage_lengths = np.fromiter(map(len, seen), np.int64)
    offsets = lengths_to_offsets(passage_lengths)[:-1]
    window_counts = passage_lengths - length + 1
    classes = window_classes(np.frombuffer(b"".join(seen), np.uint8), length)
    min_ranks = np.full(len(classes), _MAX_ID)
    np.minimum.at(
        min_ranks,
        classes[concat_ranges(offsets, window_counts)],
        np.repeat([rank for _, rank in seen.values()], window_counts),
    )

    passage_to_id = dict(zip(seen, range(len(seen))))
    passages, ranks, block_ids, starts = zip(*pending)
    passage_ids, occurrence_counts = [
        passage_to_id[passage] for passage in passages
    ], list(map(len, starts))
    passage_ids, ranks, block_ids = (
        np.repeat(values, occurrence_counts)
        for values in (passage_ids, ranks, block_ids)
    )
    positions = concat_ranges(offsets[passage_ids], window_counts[passage_ids])
    occurrence_ids = np.repeat(np.arange(len(passage_ids)), window_counts[passage_ids])
    is_duplicate = min_ranks[classes[positions]] < ranks[occurrence_ids]
    positions = positions[is_duplicate]
    occurrence_ids = occurrence_ids[is_duplicate]
    is_span_start = run_start_mask(occurrence_ids) | (
        np.diff(positions, prepend=0) > length
    )
    shift = (np.fromiter(chain.from_iterable(starts), np.int64) - offsets[passage_ids])[
        occurrence_ids[is_span_start]
    ]
    spans = (
        positions[is_span_start] + shift,
        positions[np.roll(is_span_start, -1)] + shift + length,
    )
    return pa.record_batch(
        [block_ids[occurrence_ids[is_span_start]], *spans], _REMOVAL_SCHEMA
    )


def _to_passage_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(_PASSAGE_SCHEMA))], _PASSAGE_SCHEMA
    )
