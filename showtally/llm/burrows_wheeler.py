"""Find identical fixed-length windows in a string by interval expansion on its Burrows-Wheeler transform (BWT).

Beller, Gog, Ohlebusch and Schnattinger (2013) showed that breadth-first backward extension of suffix intervals visits
the boundaries between adjacent suffixes in order of their longest common prefix (LCP) length. Stopping at the window
length leaves exactly the boundaries within groups of identical windows unset. The string is treated as cyclic, so it
needs no sentinel and may contain any bytes.
"""

import numpy as np

from showtally.llm.arrays import concat_ranges, run_start_mask


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position. Two positions share an id exactly when their next ``length`` bytes are equal."""
    suffix_array = build_suffix_array(data, length)
    lcp = build_lcp_array(data[suffix_array - 1], length)
    class_ids = np.empty(len(data), np.int32)
    class_ids[suffix_array] = np.cumsum(lcp < length, dtype=np.int32) - 1
    return class_ids


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array, sorted on at least the first ``depth`` bytes, by generalized prefix doubling.

    This partial sort is sufficient for backward extension of patterns up to that length.
    """
    size = len(data)
    ranks = data.astype(np.uint64)
    sorted_depth = 1
    position_bits = size.bit_length()
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        # When the position fits in the key, sorting the packed keys is several times faster than ``argsort``.
        pack_position = 2 * rank_bits + position_bits <= 64
        ranks_per_key = (64 - position_bits * pack_position) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_depth)
        if pack_position:
            packed = np.sort(keys << position_bits | np.arange(size, dtype=np.uint64))
            suffix_array = (packed & (1 << position_bits) - 1).view(np.int64)
            keys = packed >> position_bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_start_mask(keys), dtype=np.uint64) - 1


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the length of each sorted suffix's common prefix with the previous one, capped at ``max_lcp``."""
    size = len(bwt)
    # LF mapping: row ``lf_mapping[i]`` holds the suffix of row ``i`` with its preceding byte prepended.
    byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    is_first_occurrence = run_start_mask(bwt[byte_order])
    lf_mapping[byte_order] = np.arange(size, dtype=np.int32)
    prev_occurrence[byte_order] = np.where(
        is_first_occurrence, -1, np.roll(byte_order, 1)
    )
    next_occurrence[byte_order] = np.where(
        np.roll(is_first_occurrence, -1), size, np.roll(byte_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # The first and last occurrences of each byte in an interval give the bounds of its backward extension.
        # The extended intervals are disjoint, so sorting starts and ends separately keeps them paired.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, sizes)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, sizes)]])
            + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = level
    return lcp[:size]
