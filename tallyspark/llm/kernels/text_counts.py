"""Per-text counts used to compute quality metrics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspark.llm.kernels.arrays import (
    counts,
    interval_mask,
    splitmix64,
    segment_sums,
)
from tallyspark.llm.kernels.batches import to_binary_array
from tallyspark.llm.kernels.words import Words, ngram_hashes

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_echo_words",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute `COUNT_COLUMNS` per text. See `tallyspark.llm.quality.compute_quality_metrics`."""
    words = Words(texts)
    hashes = words.hashes()
    continuation_bytes = counts(words.data & 0xC0 == 0x80, words.byte_bounds)
    n_lines, n_distinct_lines = _count_nonblank_lines(words)
    is_uppercase = pc.utf8_is_upper(words.as_strings()).to_numpy(zero_copy_only=False)
    text_ids, starts = words.windows(2)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.bounds) - continuation_bytes,
        "n_symbols": counts(_IS_SYMBOL.take(words.data), words.byte_bounds),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_words_in_repeats(words, hashes),
        "n_lines": n_lines,
        "n_capital_words": counts(is_uppercase, words.bounds),
        "n_echo_words": np.bincount(
            text_ids[hashes[starts] == hashes[starts + 1]], minlength=len(texts)
        ),
    }


def _count_nonblank_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_bounds = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    text_ids = (np.searchsorted(words.byte_bounds, line_bounds[:-1], side="right") - 1)[
        has_word
    ]
    line_codes = (
        to_binary_array(words.data, line_bounds)
        .dictionary_encode()
        .indices.to_numpy()[has_word]
    )
    distinct_line_text_ids = np.unique(text_ids << 32 | line_codes) >> 32
    n_texts = len(words.counts)
    return np.bincount(text_ids, minlength=n_texts), np.bincount(
        distinct_line_text_ids, minlength=n_texts
    )


def _count_words_in_repeats(words: Words, hashes: np.ndarray) -> np.ndarray:
    text_ids, starts = words.windows(REPEAT_WINDOW)
    ngram_keys = ngram_hashes(hashes, REPEAT_WINDOW)[starts] ^ splitmix64(text_ids)
    order = np.argsort(ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return counts(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )
