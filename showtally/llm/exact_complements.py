"""Plan sequence packing from a histogram of piece lengths.

Each sequence starts with a seed piece. Its remaining capacity is looked up in tables of the sums of one, two or three
available lengths, and an exact fit is repeated as often as the inventory allows. Pieces without an exact fit are then
packed with best-fit decreasing. Each step handles all identical sequences at once, so the running time and the size of
the plan depend on the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# One of the first candidates for a gap nearly always fits, so candidate lengths are scanned in batches of this size.
_LENGTHS_AT_ONCE = 256


class PackingPattern(NamedTuple):
    """``repeats`` identical sequences, each with ``pieces`` (counts by length) and ``room`` unused capacity."""

    pieces: Counter
    repeats: int
    room: int


def plan_packing(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` pieces of each length ``n``. The last index is the sequence capacity.

    When short pieces are plentiful, the longest pieces make the best seeds because they are the hardest to place. When
    short pieces are scarce, that order would use several on one gap, and it is better for each to seed its own
    sequence. Both orders are tried, and the plan with fewer sequences is returned.
    """
    lengths = np.flatnonzero(counts).tolist()
    plans = _plan_in_order(counts, lengths[::-1]), _plan_in_order(counts, lengths)
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def _plan_in_order(
    counts: np.ndarray, seed_lengths: Sequence[int]
) -> list[PackingPattern]:
    """Build a plan that seeds sequences in the given order. Exact pairs go first because they are always optimal."""
    inventory, patterns = _PieceInventory(counts), []
    for fill_fn in (_pair_exactly, _fill_exactly):
        for seed_length in seed_lengths:
            while inventory.counts[seed_length] and (
                pieces := fill_fn(inventory, seed_length)
            ):
                patterns.append(PackingPattern(pieces, inventory.consume(pieces), 0))
    return patterns + best_fit_decreasing(inventory.counts)


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Place each piece, longest first, in the fullest sequence that has room for it."""
    capacity = len(counts) - 1
    patterns = []
    by_room = attrgetter("room")
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(patterns, length, key=by_room)
            best_fit = (
                patterns.pop(idx)
                if idx < len(patterns)
                else PackingPattern(Counter(), remaining, capacity)
            )
            # A sequence is still the best fit after receiving a piece, so add as many pieces as it can hold.
            per_seq = min(best_fit.room // length, remaining)
            n_seqs = min(best_fit.repeats, remaining // per_seq)
            updated = PackingPattern(
                best_fit.pieces + Counter({length: per_seq}),
                n_seqs,
                best_fit.room - per_seq * length,
            )
            insort(patterns, updated, key=by_room)
            if best_fit.pieces and n_seqs < best_fit.repeats:
                insort(
                    patterns,
                    best_fit._replace(repeats=best_fit.repeats - n_seqs),
                    key=by_room,
                )
            remaining -= per_seq * n_seqs
    return patterns


class _PieceInventory:
    """Unpacked pieces, with lookup tables counting the ordered ways to form each sum from 1, 2 or 3 of their lengths.

    The tables are indexed directly by sum. They ignore how many pieces of each length remain, so every match must be
    validated against the counts.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        self._ways = np.zeros((4, len(counts)), np.int64)
        self._ways[0, 0] = 1
        # Each table is the convolution of the previous one with the mask of available lengths.
        fft_size = 2 * len(counts)
        mask_fft = np.fft.rfft(counts > 0, fft_size)
        for size in (1, 2, 3):
            self._ways[size] = np.rint(
                np.fft.irfft(np.fft.rfft(self._ways[size - 1], fft_size) * mask_fft)[
                    : len(counts)
                ]
            )

    def _forget(self, length: int) -> None:
        """Remove a length from the tables by subtracting the combinations that use it first, second or third."""
        for position in (1, 2, 3):
            for size in range(3, position - 1, -1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def _candidates(self, gap: int, size: int) -> Iterator[int]:
        """Yield available lengths, longest first, that could be the shortest of ``size`` pieces filling the gap."""
        for max_length in range(gap // size, 0, -_LENGTHS_AT_ONCE):
            lengths = np.arange(max_length, max(max_length - _LENGTHS_AT_ONCE, 0), -1)
            yield from lengths[
                (self.counts[lengths] > 0) & (self._ways[size - 1, gap - lengths] > 0)
            ].tolist()

    def spare(self, selected: Counter) -> np.ndarray:
        """Return the counts minus the pieces already selected for a sequence."""
        counts = self.counts.copy()
        counts[list(selected)] -= list(selected.values())
        return counts

    def complete(self, selected: Counter, gap: int, size: int) -> Counter | None:
        """Return ``selected`` plus ``size`` available pieces that fill the gap exactly, or ``None`` if there are none.

        Short pieces fit the most gaps, so the combination that maximizes its shortest piece is preferred.
        """
        if size == 0 or not self._ways[size, gap]:
            return selected if gap == 0 else None
        for length in self._candidates(gap, size):
            is_available = self.counts[length] > selected[length]
            if is_available and (
                pieces := self.complete(
                    selected + Counter([length]), gap - length, size - 1
                )
            ):
                return pieces
        return None

    def consume(self, pieces: Counter) -> int:
        """Remove the combination from the inventory as many times as possible and return the number of repeats."""
        repeats = min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self._forget(length)
        return repeats


def _pair_exactly(inventory: _PieceInventory, seed_length: int) -> Counter | None:
    return inventory.complete(
        Counter([seed_length]), inventory.capacity - seed_length, 1
    )


def _fill_exactly(inventory: _PieceInventory, seed_length: int) -> Counter | None:
    """Find an exact fit containing the seed, greedily adding long pieces until up to three more can fill the gap."""
    selected = Counter([seed_length])
    gap = inventory.capacity - seed_length
    while True:
        for size in (1, 2, 3):
            if pieces := inventory.complete(selected, gap, size):
                return pieces
        available_counts = inventory.spare(selected)
        fitting_lengths = np.flatnonzero(available_counts[:gap])
        if not len(fitting_lengths):
            return None
        longest = int(fitting_lengths[-1])
        count = min(int(available_counts[longest]), max(1, gap // longest - 3))
        selected[longest] += count
        gap -= count * longest
