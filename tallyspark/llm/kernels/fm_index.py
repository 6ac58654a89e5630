"""An FM-index over multiple sequences that computes matching statistics by backward search.

Follows Ohlebusch, Gog and Kügel (2010). A match is extended to the left by backward search. When
that fails, it is truncated on the right by expanding its suffix array interval to the parent LCP
(longest common prefix) interval. In this variant every sequence has an owner id, and only
sequences with a smaller owner id count as matches.
"""

from __future__ import annotations

import numpy as np

from tallyspark.llm.kernels.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from tallyspark.llm.kernels.wavelet_tree import WaveletTree


class FMIndex:
    """An index of sequences over a dense, zero-based alphabet: every symbol must occur.

    Stores only the Burrows-Wheeler transform, in a wavelet tree, and each suffix's owner and LCP
    with the preceding suffix. The sequences and their suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        lengths = np.diff(bounds)
        ends = bounds[1:] + np.arange(len(lengths))
        # Shift symbols up by one to reserve 0 as the sequence terminator.
        text = np.zeros(len(symbols) + len(lengths), dtype=np.int32)
        text[concat_ranges(ends - lengths, lengths)] = symbols + 1

        suffixes, lcp = _build_suffix_and_lcp_arrays(text, ends)
        self.size = len(text)
        self.transform = WaveletTree(text[suffixes - 1])
        self.shared = np.concatenate([[-1], lcp, [-1]], dtype=np.int32)
        self.previous_smaller = _previous_smaller_indices(self.shared)
        self.next_smaller = (
            self.size - _previous_smaller_indices(self.shared[::-1].copy())[::-1]
        )
        self.owners, ranks = np.unique(owners, return_inverse=True)
        self.earliest = _RangeMinimumTree(
            np.repeat(ranks.astype(np.int32), lengths + 1)[suffixes]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        owner_limit: np.ndarray,
        shortest: int = 1,
    ) -> np.ndarray:
        """Return, for each query position, the length of the longest substring starting there that
        also occurs in an indexed sequence whose owner is less than that query's `owner_limit`.

        Lengths below `shortest` may be reported as 0. All queries are processed in lockstep.
        """
        statistics = np.zeros(len(symbols), dtype=np.int64)
        start = bounds[:-1]
        pos = bounds[1:]
        owner_limit = np.searchsorted(self.owners, owner_limit)
        length = np.zeros_like(start)
        interval = np.stack([length, length + self.size])
        while True:
            active = np.flatnonzero((pos > start) & (pos - start + length >= shortest))
            if not len(active):
                return statistics
            start = start[active]
            pos = pos[active]
            owner_limit = owner_limit[active]
            length = length[active]
            interval = interval.take(active, axis=1)

            symbol = symbols[pos - 1] + 1
            extended = (
                self.transform.rank(symbol, interval) + self.transform.smaller[symbol]
            )
            can_extend = self.earliest.of(*extended) < owner_limit
            must_trim = ~can_extend & (length > 0)
            length[must_trim], interval[:, must_trim] = self._enclosing(
                *interval[:, must_trim]
            )
            interval = np.where(can_extend, extended, interval)
            length += can_extend
            pos -= ~must_trim
            statistics[pos[can_extend]] = length[can_extend]

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and bounds of each interval's parent LCP interval."""
        edge = np.where(self.shared[low] >= self.shared[high], low, high)
        return self.shared[edge], np.stack(
            [self.previous_smaller[edge], self.next_smaller[edge]]
        )


class _RangeMinimumTree:
    """A segment tree for range minimum queries over an array."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self.levels.append(values)

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range, or the int32 maximum for an empty range."""
        minima = np.full(len(low), np.iinfo(np.int32).max, dtype=np.int32)
        queries = np.arange(len(low))
        for values in self.levels:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            queries = queries[active]
            low = low[active]
            high = high[active]
            minima[queries] = np.minimum(
                minima[queries], np.minimum(values[low], values[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP length of each adjacent pair.

    Each terminator is treated as a unique symbol, so comparisons never cross a sequence boundary.
    A suffix's rank is the first row of its group, and each round sorts only the groups still tied.
    """
    keys = text.astype(np.int64) + len(ends)
    keys[ends] = np.arange(len(ends))
    suffixes = np.arange(len(text))
    tied_rows = np.arange(len(text))
    rank = np.empty(len(text), dtype=np.int32)
    ranks_by_round = []
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = reordered = suffixes[tied_rows][order]
        group_bounds = run_bounds(keys[order])
        sizes = np.diff(group_bounds)
        rank[reordered] = tied_rows[group_bounds[:-1]][lengths_to_segment_ids(sizes)]
        is_tied = np.repeat(sizes > 1, sizes)
        tied_rows = tied_rows[is_tied]
        reordered = reordered[is_tied]
        keys = (
            rank[reordered].astype(np.int64) << 32
            | rank[reordered + (1 << len(ranks_by_round))]
        )
        ranks_by_round.append(rank.copy())

    left = suffixes[:-1].copy()
    right = suffixes[1:].copy()
    for level, rank in reversed(list(enumerate(ranks_by_round[:-1]))):
        step = (rank.take(left) == rank.take(right)) * (1 << level)
        left += step
        right += step
    return suffixes, left - suffixes[:-1]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, using pointer jumping.

    The first and last elements must be sentinels smaller than all other values.
    """
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
