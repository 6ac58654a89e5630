"""Approximate substring search with a q-gram filter (based on Rasmussen, Stoye and Myers, 2006).

One edit changes at most q of an excerpt's q-grams. A match of m characters with at most k edits
therefore shares at least m + 1 - q (k + 1) of them (the q-gram lemma), on at most k + 1 adjacent
diagonals of the alignment matrix. Sliding a window along half-overlapping diagonal bands thus gives
no false negatives, and only the few offsets with enough shared q-grams need to be aligned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyspark.llm.kernels.arrays import (
    lengths_to_bounds,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)

# These padding characters never occur in normalized text, so they match neither it nor each other.
_BETWEEN_TEXTS, _AROUND_ITEMS = "\n", "\t"

_SEGMENT_CHARS = 1 << 17
_MAX_HITS = 1 << 21
_TILE_BITS = 5
_TILES_PER_COUNT = 1 << 9
_BANDS_PER_ALIGNMENT = 1 << 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A matrix cell is packed into one integer: the diagonal in the high bits, and the row (an offset
# into the concatenated items) in these low bits.
_ROW_MASK = 0xFFFFFFFF


def normalised(text: str | None) -> str:
    """Case-fold the text and collapse each run of whitespace to a single space."""
    return " ".join((text or "").casefold().split())


class PassageIndex:
    """A hash index with one entry per q-gram of the normalized items, none shorter than q.

    Excerpts of at least `excerpt_chars` are searched for at every offset; shorter items must match
    in full. If an excerpt of at least twice that length is within the edit rate, so is one of its
    halves, so longer excerpts need no separate search. A full passage is an excerpt of
    `passage_chars`, or all of a shorter item. If neither length is given, only whole items match.

    Hash collisions are treated as q-gram hits, which can only add candidates to align.
    """

    def __init__(
        self,
        items: Sequence[str],
        q: int,
        edit_rate: float,
        excerpt_chars: int | None = None,
        passage_chars: int | None = None,
    ):
        self.q, self.short_q = q, (q + 1) // 2
        lengths = np.array([len(item) for item in items])
        max_length = int(lengths.max())
        excerpt_chars = excerpt_chars or max_length
        passage_chars = passage_chars or max_length
        self.shortest = np.minimum(lengths, excerpt_chars)
        self.full = np.minimum(lengths, passage_chars)
        self.longest = min(max(2 * excerpt_chars - 1, passage_chars), max_length)

        # Cap the edit budget so at least one q-gram is intact; otherwise the lemma gives no bound.
        span_lengths = np.arange(self.longest + 1)
        allowed_edits = np.floor(span_lengths * edit_rate + 1e-9).astype(np.int64)
        self.budgets = np.minimum(allowed_edits, span_lengths // q - 1)
        thresholds = span_lengths + 1 - q * (self.budgets + 1)
        min_hits = [
            thresholds[low : high + 1].min()
            for low, high in zip(self.shortest, lengths)
        ]
        self.half_band = 1 << int(self.budgets.max()).bit_length()
        # One window per budget is enough: the shortest excerpt is a prefix of the longer ones.
        self.windows = (
            excerpt_chars
            + np.unique(self.budgets[excerpt_chars:], return_index=True)[1]
        )

        self.margin = self.longest + (1 << _TILE_BITS) + 2 * self.half_band
        padding = _AROUND_ITEMS * self.margin
        self.characters = _code_points(padding + "".join(items) + padding)
        self.short_grams = _hashes(self.characters, self.short_q, 16).astype(np.uint16)
        self.ends = self.margin + np.cumsum(lengths)
        starts = self.ends - lengths
        self.is_start, self.is_short_item = np.zeros(
            (2, len(self.characters)), dtype=bool
        )
        self.is_start[concat_ranges(starts, lengths - self.shortest + 1)] = True
        self.is_short_item[starts[lengths < excerpt_chars]] = True

        rows = concat_ranges(starts, lengths - q + 1)
        self.least_shared = np.ones(len(self.characters), dtype=np.int32)
        self.least_shared[rows] = np.take(
            min_hits, lengths_to_segment_ids(lengths - q + 1)
        )
        self.slot_bits = min(len(rows).bit_length() + 4, 24)
        slots = _hashes(self.characters, q, self.slot_bits)[rows]
        sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.is_used = sizes > 0
        self.slot_bounds = lengths_to_bounds(sizes).astype(np.int32)
        # Adding a text position to an entry's diagonal gives the packed cell for that hit.
        self.entries = (rows - (rows << 32))[np.argsort(slots)]

    def search(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the text index, item index and minimum edit distance of each match."""
        return self.counted_search(texts)[:3]

    def counted_search(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Like `search`, but also return whether each match is partial (has no full passage) and
        its number of excerpt start offsets. Edits are reported for a full passage if one exists.
        """
        padding = _BETWEEN_TEXTS * self.margin
        separator = _BETWEEN_TEXTS * (3 * self.half_band)
        characters = _code_points(padding + separator.join(texts) + padding)
        short_grams = _hashes(characters, self.short_q, 16).astype(np.uint16)
        text_ends = len(padding) + np.cumsum(
            [len(text) + len(separator) for text in texts]
        )

        matches = []
        pending = np.empty((4, 0), dtype=np.int64)
        for segment_end, hits in self._hits(characters):
            cells = self._promising_starts(short_grams, self._promising_tiles(hits))
            parts = [pending]
            for start in range(0, len(cells), _BANDS_PER_ALIGNMENT):
                end, *rest = self._align(
                    characters, cells[start : start + _BANDS_PER_ALIGNMENT]
                )
                parts.append(np.stack([np.searchsorted(text_ends, end), *rest]))
            excerpts = _best_match_per_pair(np.hstack(parts))[:4]
            is_finished = text_ends[excerpts[0]] <= segment_end
            finished = excerpts[:, is_finished]
            pending = excerpts[:, ~is_finished]
            finished[1] = np.searchsorted(self.ends, finished[1], side="right")
            matches.append(_best_match_per_pair(finished))
        text, item, is_partial, edits, offset_counts = np.hstack(matches)
        return text, item, edits, is_partial.astype(bool), offset_counts

    def _hits(self, characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text segment's end offset and the cells of its q-gram hits.

        Segments overlap by the maximum match length, so every match is fully contained in some
        segment. A segment with too many hits to hold in memory is split in half.
        """
        overlap = self.longest + int(self.budgets.max())
        segments = [
            (start, _SEGMENT_CHARS)
            for start in range(0, len(characters), _SEGMENT_CHARS)
        ]
        segments.reverse()
        while segments:
            start, size = segments.pop()
            slots = _hashes(
                characters[start : start + size + overlap], self.q, self.slot_bits
            )
            positions = np.flatnonzero(self.is_used.take(slots))
            hit_slots = slots[positions]
            slot_starts = self.slot_bounds.take(hit_slots)
            hit_counts = self.slot_bounds.take(hit_slots + 1) - slot_starts
            if hit_counts.sum() > _MAX_HITS and size > overlap:
                segments += [(start + size // 2, size // 2), (start, size // 2)]
                continue
            entries = self.entries.take(concat_ranges(slot_starts, hit_counts))
            yield start + size, entries + np.repeat(
                (positions + start) << 32, hit_counts
            )

    def _promising_tiles(self, hits: np.ndarray) -> np.ndarray:
        """Return the first cell of each candidate tile (a few rows of a band). A tile qualifies if
        one of its hits starts an excerpt-length window that meets the q-gram threshold.
        """
        tiles = []
        for shift in (0, self.half_band << 32):
            cells = np.sort((hits + shift) & ~((2 * self.half_band - 1) << 32)) - shift
            last_hit = (
                np.arange(len(cells)) + self.least_shared.take(cells & _ROW_MASK) - 1
            )
            in_window = (
                cells.take(last_hit, mode="clip") - cells <= self.longest - self.q
            )
            tiles.append(cells[in_window & (last_hit < len(cells))] >> _TILE_BITS)
        return np.unique(np.concatenate(tiles)) << _TILE_BITS

    def _promising_starts(
        self, short_grams: np.ndarray, tiles: np.ndarray
    ) -> np.ndarray:
        """Return candidate start cells for excerpts whose first hit is in one of the tiles.

        Two common words can meet the q-gram threshold, but rarely the one for half-length grams.
        """
        lookback = self.longest - self.q
        width = 2 * self.half_band
        n_offsets = lookback + (1 << _TILE_BITS)
        height = n_offsets + self.longest - self.short_q
        starts = [np.empty(0, dtype=np.int64)]
        for batch_start in range(0, len(tiles), _TILES_PER_COUNT):
            cells = tiles[batch_start : batch_start + _TILES_PER_COUNT] - lookback
            rows = cells & _ROW_MASK
            item_grams = _windows_as_columns(self.short_grams, rows, height)
            text_grams = _windows_as_columns(
                short_grams, rows + (cells >> 32), height + width - 1
            )
            is_shared = np.zeros(item_grams.shape, dtype=bool)
            for diagonal in range(width):
                is_shared |= text_grams[diagonal : diagonal + height] == item_grams
            cum_hits = np.zeros(
                (height + 1, len(cells)), dtype=np.min_scalar_type(height)
            )
            np.cumsum(is_shared, axis=0, dtype=cum_hits.dtype, out=cum_hits[1:])

            is_candidate = _windows_as_columns(self.is_short_item, rows, n_offsets)
            for length in self.windows.tolist():
                n_grams = length + 1 - self.short_q
                min_hits = n_grams - self.short_q * int(self.budgets[length])
                is_candidate |= (
                    cum_hits[n_grams : n_grams + n_offsets] - cum_hits[:n_offsets]
                    >= min_hits
                )
            offset, tile = np.divmod(np.flatnonzero(is_candidate), len(cells))
            starts.append(cells[tile] + offset)
        cells = np.unique(np.concatenate(starts))
        return cells[self.is_start[cells & _ROW_MASK]]

    def _align(self, characters: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Compute banded edit distances with a free start position in the text.

        For each cell with an excerpt within its edit budget, return the best excerpt's text end
        offset, start row, partial-match flag and edit distance. All bands are processed in
        lockstep, one row at a time.
        """
        rows = cells & _ROW_MASK
        width = 2 * self.half_band
        positions = rows + (cells >> 32)
        items = np.searchsorted(self.ends, rows, side="right")
        min_len = self.shortest[items]
        full_len = self.full[items]
        max_len = self.ends[items] - rows
        text_chars = _windows_as_columns(
            characters, positions, self.longest + width - 1
        )
        edits = np.zeros(
            (width, len(cells)), dtype=np.min_scalar_type(self.longest + width)
        )
        ends, lengths, best_edits = np.zeros((3, len(cells)), dtype=np.int64)
        for length, item_chars in enumerate(
            _windows_as_columns(self.characters, rows, self.longest), start=1
        ):
            next_edits = edits + (
                text_chars[length - 1 : length - 1 + width] != item_chars
            )
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            for shift in (1 << bit for bit in range(self.half_band.bit_length() - 1)):
                np.minimum(
                    next_edits[shift:],
                    next_edits[:-shift] + shift,
                    out=next_edits[shift:],
                )
            edits = next_edits
            min_edits = next_edits.min(axis=0)
            valid = (
                (min_edits <= self.budgets[length])
                & (min_len <= length)
                & (length <= max_len)
            )
            improved = np.flatnonzero(valid & ((lengths == 0) | (full_len == length)))
            ends[improved] = (
                positions[improved] + edits[:, improved].argmin(axis=0) + length
            )
            lengths[improved], best_edits[improved] = length, min_edits[improved]
        return np.stack([ends, rows, lengths != full_len, best_edits])[:, lengths > 0]


def _best_match_per_pair(matches: np.ndarray) -> np.ndarray:
    """Group columns by their first two values and return each group's lexicographically smallest
    column, with the group size appended."""
    matches = matches[:, np.lexsort(matches[::-1])]
    bounds = run_bounds(*matches[:2])
    return np.vstack([matches[:, bounds[:-1]], np.diff(bounds)])


def _windows_as_columns(
    values: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    return sliding_window_view(values, window_size)[starts].T.copy()


def _hashes(characters: np.ndarray, q: int, bits: int) -> np.ndarray:
    count = max(len(characters) - q + 1, 0)
    hashes = np.zeros(count, dtype=np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes >> np.uint32(32 - bits)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
