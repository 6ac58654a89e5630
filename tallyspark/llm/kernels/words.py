"""Vectorized whitespace tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspark.llm.kernels.arrays import (
    lengths_to_bounds,
    lengths_to_segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
)
from tallyspark.llm.kernels.batches import bytes_and_bounds, to_string_array

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Words:
    """The words in a text column, indexed consecutively across rows. Null texts have no words.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a line feed.
        byte_bounds: Byte offsets delimiting each text in `data`.
        starts, lengths: Byte offset and length of each word in `data`.
        bounds: Word indices delimiting each text.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.byte_bounds = bytes_and_bounds(terminated)
        self._is_blank = (self.data == _SPACE) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        word_boundaries = np.flatnonzero(np.diff(self._is_blank, prepend=True))
        self.starts = word_boundaries[0::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def as_strings(self) -> pa.Array:
        return to_string_array(
            self.data[~self._is_blank], lengths_to_bounds(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.lengths)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `size`-word n-gram within a text."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        return lengths_to_segment_ids(ngram_counts), concat_ranges(
            self.bounds[:-1], ngram_counts
        )

    def joined(self, word_indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the selected words with spaces, one string per group delimited by `bounds`."""
        word_lists = pa.LargeListArray.from_arrays(
            bounds, self.as_strings().take(word_indices)
        )
        return pc.binary_join(word_lists, " ")


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range in `data`, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) >> 3
    range_ids = np.repeat(long_ranges, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    mask = _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    chunk_hashes = splitmix64(
        (uint64_view[starts[range_ids] + offsets] & mask) ^ splitmix64(offsets)
    )
    hashes[long_ranges] += segment_sums(chunk_hashes, lengths_to_bounds(n_extra_chunks))
    return hashes ^ lengths.astype(np.uint64)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of `size` consecutive values."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)
