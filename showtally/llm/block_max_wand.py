"""A BM25 inverted index with threshold retrieval using block-max WAND.

Blocks are fixed ranges of entries, as in Dimopoulos, Nepomnyachiy and Suel (2013). A query first sums its terms'
maximum impacts per block and prunes the blocks that cannot reach the threshold. In the remaining blocks, WAND advances
one cursor per term from pivot to pivot, using the block maxima as upper bounds. Each batch of queries is vectorized.
"""

from dataclasses import dataclass

import numpy as np

from showtally.llm.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
)

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-6
_CURSORS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term and entry, grouped into one *run* per non-empty (term, block) pair.

    A posting's impact is its BM25 weight divided by the entry's score against itself, so a query that contains all
    of an entry's terms scores 1 regardless of the entry's length.
    """

    n_entries: int
    n_blocks: int
    posting_keys: np.ndarray
    impacts: np.ndarray
    first_run_of_term: np.ndarray
    first_posting_of_run: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray


def build_index(
    term_ids: np.ndarray, lengths: np.ndarray, block_size: int = 8, n_terms: int = 0
) -> InvertedIndex:
    """Build an index from the concatenated term ids of all entries and their lengths, which must be positive.

    Queries may also use any term id below ``n_terms``, even if no entry contains it.
    """
    n_entries = len(lengths)
    occurrences = term_ids.astype(np.int64) * n_entries + np.repeat(
        np.arange(n_entries), lengths
    )
    keys, term_freqs = np.unique(occurrences, return_counts=True)
    term, entry = np.divmod(keys, n_entries)
    doc_freqs = np.bincount(term)[term]
    idf = np.log(1 + (n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * lengths[entry] / lengths.mean()))
    )
    impacts = weights / np.bincount(entry, weights)[entry]
    run_starts = np.flatnonzero(
        run_start_mask(term) | run_start_mask(entry // block_size)
    )
    return InvertedIndex(
        n_entries=n_entries,
        n_blocks=-(-n_entries // block_size),
        posting_keys=keys,
        impacts=impacts,
        first_run_of_term=lengths_to_offsets(
            np.bincount(term[run_starts], minlength=n_terms)
        ),
        first_posting_of_run=np.append(run_starts, len(keys)),
        run_blocks=entry[run_starts] // block_size,
        run_maxima=np.maximum.reduceat(impacts, run_starts),
    )


def retrieve(
    index: InvertedIndex, term_ids: np.ndarray, lengths: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Return every (query, entry, score) at or above a positive threshold. Terms must be distinct within a query."""
    first_runs = index.first_run_of_term[term_ids]
    run_counts = index.first_run_of_term[term_ids + 1] - first_runs
    query_offsets = lengths_to_offsets(lengths)
    cursor_counts = np.diff(lengths_to_offsets(run_counts)[query_offsets])
    results = []
    for batch in slice_by_weight(cursor_counts + index.n_blocks, _CURSORS_PER_BATCH):
        term_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
        runs = concat_ranges(first_runs[term_slice], run_counts[term_slice])
        # A lane identifies one (query, block) pair.
        lanes = np.repeat(
            np.arange(batch.stop - batch.start) * index.n_blocks, cursor_counts[batch]
        )
        lanes += index.run_blocks[runs]
        candidates = np.flatnonzero(
            (
                np.bincount(lanes, index.run_maxima[runs])
                >= threshold - _SCORE_TOLERANCE
            )[lanes]
        )
        hits = _run_wand(index, lanes[candidates], runs[candidates], threshold)
        results += [
            (batch.start + lane // index.n_blocks, entry, score)
            for lane, entry, score in hits
        ]
    return results


def _run_wand(
    index: InvertedIndex, lanes: np.ndarray, runs: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Return every (lane, entry, score) at or above the threshold, given the lane and run of each cursor."""
    cursors = index.first_posting_of_run[runs]
    results = []
    while len(lanes):
        entries = index.posting_keys[cursors] % index.n_entries
        order = np.argsort(lanes * index.n_entries + entries, kind="stable")
        lanes = lanes[order]
        runs = runs[order]
        cursors = cursors[order]
        entries = entries[order]
        lane_starts = np.flatnonzero(run_start_mask(lanes))
        lane_sizes = np.diff(lane_starts, append=len(lanes))
        # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
        upper_bounds = np.append(0, np.cumsum(index.run_maxima[runs]))
        pivot_indices = np.maximum(
            np.searchsorted(
                upper_bounds, upper_bounds[lane_starts] + threshold - _SCORE_TOLERANCE
            )
            - 1,
            lane_starts,
        )
        has_pivot = pivot_indices < lane_starts + lane_sizes
        pivots = np.repeat(entries[pivot_indices[has_pivot]], lane_sizes[has_pivot])
        is_active = np.repeat(has_pivot, lane_sizes)
        lanes = lanes[is_active]
        runs = runs[is_active]
        cursors = cursors[is_active]
        entries = entries[is_active]

        # Skip lagging cursors to the pivot, score the pivot, then advance the cursors that point to it.
        pivot_keys = index.posting_keys[cursors] - entries + pivots
        before_pivot = entries < pivots
        cursors[before_pivot] = np.searchsorted(
            index.posting_keys, pivot_keys[before_pivot]
        )
        on_pivot = np.flatnonzero(
            index.posting_keys.take(cursors, mode="clip") == pivot_keys
        )
        group_starts = np.flatnonzero(run_start_mask(lanes[on_pivot]))
        scores = np.add.reduceat(index.impacts[cursors[on_pivot]], group_starts).round(
            9
        )
        hits = on_pivot[group_starts[scores >= threshold]]
        results += zip(
            lanes[hits].tolist(),
            pivots[hits].tolist(),
            scores[scores >= threshold].tolist(),
        )
        cursors[on_pivot] += 1
        has_next = cursors < index.first_posting_of_run[runs + 1]
        lanes = lanes[has_next]
        runs = runs[has_next]
        cursors = cursors[has_next]
    return results
