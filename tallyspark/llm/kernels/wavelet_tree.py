"""Wavelet tree for rank queries over a compressed symbol sequence."""

from __future__ import annotations

import numpy as np

from tallyspark.llm.kernels.arrays import lengths_to_bounds

_LEAF = -1
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bit vector with a precomputed rank at the start of each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_bounds(np.bitwise_count(self.words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits = self.words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        return self.ones_before.take(word_indices) + np.bitwise_count(low_bits)


class WaveletTree:
    """Wavelet tree over the symbols 0 to k, where k > 0 and every symbol occurs at least once.

    Each node splits its symbols into a lower and an upper range of roughly equal frequency, and
    stores one bit per occurrence to identify the range. Frequent symbols therefore have leaves near
    the root, and storage exceeds the sequence's entropy by only one or two bits per symbol. All
    nodes share one bit vector.

    Attributes:
        smaller: For each symbol, the number of smaller elements in the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_bounds(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        n_nodes = 1
        while len(low):
            size = self.smaller[high] - self.smaller[low]
            median = np.searchsorted(self.smaller, self.smaller[low] + size // 2)
            split = np.clip(median, low + 1, high - 1)
            is_upper = sequence >= np.repeat(split.astype(sequence.dtype), size)

            # The next level holds all lower children, then all upper children, excluding leaves.
            is_internal = np.stack([split - low > 1, high - split > 1])
            child_ids = n_nodes - 1 + np.cumsum(is_internal).reshape(is_internal.shape)
            n_nodes += int(is_internal.sum())
            bits.append(is_upper)
            sizes.append(size)
            splits.append(split)
            children.append(np.where(is_internal, child_ids, _LEAF).T.ravel())

            child_masks = np.stack([~is_upper, is_upper]) & np.repeat(
                is_internal, size, axis=1
            )
            sequence = np.concatenate(
                [sequence.take(np.flatnonzero(mask)) for mask in child_masks]
            )
            low = np.stack([low, split])[is_internal]
            high = np.stack([split, high])[is_internal]

        self.bits = BitVector(np.concatenate(bits))
        self.starts = lengths_to_bounds(np.concatenate(sizes))
        self.ones_before = self.bits.rank(self.starts)
        self.splits = np.concatenate(splits)
        self.children = np.concatenate(children)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of `positions`."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), dtype=np.int64)
        while len(query_ids):
            is_upper = symbols >= self.splits.take(nodes)
            ones = self.bits.rank(
                positions + self.starts.take(nodes)
            ) - self.ones_before.take(nodes)
            positions = np.where(is_upper, ones, positions - ones)
            nodes = self.children.take(2 * nodes + is_upper)
            if len(done := np.flatnonzero(nodes == _LEAF)):
                ranks[:, query_ids[done]] = positions[:, done]
                active = np.flatnonzero(nodes != _LEAF)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks
