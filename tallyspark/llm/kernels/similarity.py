"""Shingling, MinHash signatures, Bayesian candidate pruning and exact intersection counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tallyspark.llm.kernels.arrays import (
    lengths_to_bounds,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    splitmix64,
)
from tallyspark.llm.kernels.words import Words, ngram_hashes

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_PRODUCT = 4096


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `size`-word shingles, including duplicates, and per-text bounds.

    A text with fewer than `size` words yields a single shingle. A text with no words yields none.
    """
    words = Words(texts)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - size + 1, 1), 0
    )
    padded_bounds = lengths_to_bounds(np.maximum(words.counts, size))
    padded = np.zeros(padded_bounds[-1], dtype=np.uint64)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    return ngram_hashes(padded, size)[
        concat_ranges(padded_bounds[:-1], shingle_counts)
    ], lengths_to_bounds(shingle_counts)


def minhash_signatures(
    hashes: np.ndarray, bounds: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return one signature per text: the low 16 bits of its minimum hash under each permutation."""
    values = hashes.astype(np.uint32)
    has_shingles = np.diff(bounds) > 0
    starts = bounds[:-1][has_shingles]
    min_hashes = np.empty((num_perm, len(starts)), dtype=np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        min_hashes, splitmix64(np.arange(num_perm)).astype(np.uint32) | np.uint32(1)
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(has_shingles), num_perm), dtype=SIGNATURE_TYPE)
    signatures[has_shingles] = min_hashes.T
    return signatures


def probability_above_threshold(
    threshold: float, matches: int, n_compared: int
) -> float:
    """Return the posterior probability that similarity >= `threshold`, given a uniform prior.

    The posterior is Beta(matches + 1, n_compared - matches + 1), whose tail is a binomial sum.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def pruning_schedule(
    threshold: float, tolerance: float, num_perm: int, step: int
) -> dict[int, int]:
    """Map the number of hashes compared to the minimum matches needed to remain a candidate."""
    return {
        n_compared: next(
            (
                m
                for m in range(n_compared)
                if probability_above_threshold(threshold, m, n_compared) >= tolerance
            ),
            n_compared,
        )
        for n_compared in [*range(step, num_perm, step), num_perm]
    }


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping pairs with too few matches at each step."""
    matches = np.zeros(len(left), dtype=np.int64)
    offset = 0
    for n_compared, min_matches in schedule.items():
        chunk = np.ascontiguousarray(signatures[:, offset:n_compared])
        matches += np.count_nonzero(
            chunk.take(left, axis=0) == chunk.take(right, axis=0), axis=1
        )
        keep = matches >= min_matches
        left = left[keep]
        right = right[keep]
        matches = matches[keep]
        offset = n_compared
    return left, right


def count_shared_shingles(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts. The diagonal holds set sizes."""
    n_texts = len(bounds) - 1
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    posting_keys = np.sort(
        shingle_ids * n_texts + lengths_to_segment_ids(np.diff(bounds))
    )
    shingle_ids, text_ids = np.divmod(
        posting_keys[run_bounds(posting_keys)[:-1]], n_texts
    )
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    doc_freqs = np.diff(run_bounds(shingle_ids))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    posting_bounds = lengths_to_bounds(doc_freqs)
    intersections = np.zeros((n_texts, n_texts), dtype=np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        columns = lengths_to_segment_ids(
            doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros((n_texts, columns[-1] + 1), dtype=np.float32)
        incidence[text_ids[posting_bounds[start] :][: len(columns)], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, set_sizes)
    return intersections


def leaders(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    parent = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
