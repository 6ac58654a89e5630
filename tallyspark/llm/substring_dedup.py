"""Deduplicate passages across documents using one FM-index per shard.

A word is removed if it is in a 50-word window that also occurs in a document with a smaller id.
Querying every shard with every document would be quadratic in the corpus size, so the data is
sharded by content, which guarantees that identical windows are co-located:

1. A window's anchor is its minimizer: the minimum hash over its n-grams of half the window length.
   Adjacent windows usually share an anchor and are merged into a segment (the `piece` column).
   Only segment hashes are shuffled.
2. Segments whose anchor occurs in no other document cannot match and are dropped. One copy of each
   remaining segment is extracted from its text and partitioned by anchor.
3. Each shard builds an FM-index over its segments and queries it with each one, once for the
   segment's first document and once for its later documents. The matching statistics against
   earlier documents give the duplicate intervals that are at least one window long.
4. A skewed anchor with too many distinct segments for one shard, such as a passage quoted by a
   third of all documents, goes through the same steps again with each window as its own anchor.

Windows are matched against the original input. Null text has no words. Documents with the same id
are not deduplicated against each other, so duplicate rows produce identical output. A null id is
neither earlier nor later than any other. Empty input produces empty output. Other document columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    broadcast_or_salted_lookup,
    map_texts,
    stored,
)
from tallyspark.llm.hash_tables import bloom_might_contain, bloom_prefilter
from tallyspark.llm.kernels.arrays import (
    lengths_to_bounds,
    interval_mask,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from tallyspark.llm.kernels.batches import releasing_memory, rebatch_by_key
from tallyspark.llm.kernels.fm_index import FMIndex
from tallyspark.llm.kernels.words import Words, ngram_hashes
from tallyspark.operators.frames import salted_join, union_by_name


@dataclass(frozen=True)
class PassageDedupConfig:
    """Match length and skew handling settings for passage deduplication.

    Attributes:
        window_words: Minimum length, in words, of a passage to remove.
        most_pieces: Skew threshold. Anchors with more distinct segments are split by window. Does
            not affect the results.
    """

    window_words: int = 50
    most_pieces: int = 1024


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined by
    spaces) and `removed`, the sorted half-open [`start`, `end`) intervals of word offsets.
    """
    texts = docs.select(document_key(docs).alias("doc"), "text")
    seed_words = (config.window_words + 1) // 2
    duplicates = _find_duplicate_intervals(
        texts.filter(F.col("doc.doc_id").isNotNull()), config, seed_words
    )
    # The collected set is bounded: a document has fewer intervals than words.
    span = F.struct("start", "end")
    spans = stored(duplicates.groupBy("doc").agg(F.collect_set(span).alias("spans")))
    may_have_spans = bloom_might_contain(spans, "doc")
    with_spans = union_by_name(
        texts.filter(may_have_spans).join(spans, "doc", "left"),
        texts.filter(~may_have_spans),
    )
    return map_texts(
        with_spans.select("doc.doc_id", "text", "spans"),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string,"
        " removed array<struct<start: bigint, end: bigint>>",
    )


def _find_duplicate_intervals(
    texts: DataFrame, config: PassageDedupConfig, seed_words: int
) -> DataFrame:
    """Find word intervals in each `doc` that also occur in earlier documents. They may overlap."""
    window = config.window_words
    occurrences = _find_shared_anchor_spans(texts, window, seed_words)
    segments = stored(
        occurrences.groupBy("anchor", "piece").agg(
            F.min(F.struct("doc", "start", "end")).alias("first"),
            F.max("doc.doc_id").alias("last_id"),
        )
    )
    skewed_anchors = stored(
        segments.groupBy("anchor").count().filter(F.col("count") > config.most_pieces)
    )
    if seed_words == window or skewed_anchors.isEmpty():
        matches = _search_shards(_extract_segment_texts(texts, segments), window)
    else:
        flagged = broadcast_or_salted_lookup(
            segments, skewed_anchors, "anchor", "piece"
        )
        regular_segments = _extract_segment_texts(
            texts, flagged.filter(F.isnull("count"))
        )
        skewed_segments = stored(
            _extract_segment_texts(texts, flagged.filter(F.isnotnull("count")))
        )
        matches = union_by_name(
            _search_shards(regular_segments, window),
            _search_by_window(skewed_segments, config),
        )

    segment_matches = matches.groupBy(
        F.struct("anchor", "piece").alias("content"), "first_id"
    ).agg(F.collect_list(F.struct("is_later", "start", "end")).alias("matches"))
    segment_offsets = occurrences.select(
        F.struct("anchor", "piece").alias("content"), "doc", "start"
    )
    return (
        salted_join(segment_offsets, segment_matches, ["content"], "doc", "inner")
        .select("doc", "first_id", F.col("start").alias("offset"), F.inline("matches"))
        .filter(F.col("is_later") == (F.col("doc.doc_id") > F.col("first_id")))
        .select(
            "doc",
            *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")),
        )
    )


def _find_shared_anchor_spans(
    texts: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Return the spans of segments whose anchor occurs under more than one document id."""
    occurrences = stored(
        map_texts(
            texts,
            partial(_split_into_segments, window=window, seed_words=seed_words),
            f"doc {DOCUMENT_KEY_TYPE}, anchor bigint, piece bigint, start bigint, end bigint",
        )
    )
    shared_anchors = stored(
        occurrences.groupBy("anchor")
        .agg((F.min("doc.doc_id") < F.max("doc.doc_id")).alias("is_shared"))
        .filter("is_shared")
        .select("anchor")
    )
    return stored(
        salted_join(
            bloom_prefilter(occurrences, shared_anchors, "anchor"),
            shared_anchors,
            ["anchor"],
            "doc",
            "inner",
        )
    )


def _extract_segment_texts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract each segment's `text` from the first document that contains it."""
    span = F.struct("first.start", "first.end", "anchor", "piece", "last_id")
    doc_spans = stored(
        segments.groupBy("first.doc").agg(F.collect_list(span).alias("spans"))
    )
    return map_texts(
        bloom_prefilter(texts, doc_spans, "doc")
        .dropDuplicates(["doc"])
        .join(doc_spans, "doc"),
        _extract_span_texts,
        "anchor bigint, piece bigint, first_id bigint, last_id bigint, text string",
    )


def _search_shards(segments: DataFrame, window: int) -> DataFrame:
    """Find each segment's matching intervals for its first document and later ones (`is_later`)."""

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_matching_intervals(shard, window)
            for shard in rebatch_by_key(batches, "anchor")
        )

    schema = (
        "anchor long, piece long, first_id long, is_later boolean, start long, end long"
    )
    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, schema)
    )


def _search_by_window(segments: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Find the same matches as `_search_shards` by treating each segment as a separate document."""
    doc_key = F.struct("doc_id", F.xxhash64("anchor", "piece").alias("text_hash"))
    doc_ids = F.explode(F.array_distinct(F.array("first_id", "last_id")))
    segment_docs = segments.withColumn("doc_id", doc_ids).withColumns(
        {"doc": doc_key, "is_later": F.col("doc_id") > F.col("first_id")}
    )
    duplicates = _find_duplicate_intervals(
        segment_docs.select("doc", "text"), config, config.window_words
    )
    return duplicates.join(segment_docs, "doc").select(
        "anchor", "piece", "first_id", "is_later", "start", "end"
    )


def _split_into_segments(
    chunk: pa.RecordBatch, window: int, seed_words: int
) -> pa.RecordBatch:
    words = Words(chunk["text"])
    seeds = ngram_hashes(words.hashes(), seed_words)
    seeds_per_window = window - seed_words + 1
    rolling_min, width = seeds, 1
    while step := min(width, seeds_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    row_ids, window_starts = words.windows(window)
    anchors = rolling_min[window_starts]
    # Only repetitive text keeps an anchor beyond `seeds_per_window` windows; such runs are split.
    run_offsets = concat_ranges(0, np.diff(run_bounds(row_ids, anchors)))
    first_windows = np.flatnonzero(run_offsets % seeds_per_window == 0)
    window_counts = np.diff(first_windows, append=len(anchors))
    row_ids = row_ids[first_windows]
    start = window_starts[first_windows]
    end = start + window_counts + window - 1

    # The seeds at both ends of a segment's first and last windows cover all of its words.
    seed_offsets = [start, start + window - seed_words, end - window, end - seed_words]
    hash_inputs = np.column_stack(
        [*(seeds[offset] for offset in seed_offsets), window_counts.astype(np.uint64)]
    )
    return pa.record_batch(
        {
            "doc": chunk["doc"].take(row_ids),
            "anchor": anchors[first_windows].view(np.int64),
            "piece": ngram_hashes(hash_inputs.ravel(), hash_inputs.shape[1])[
                :: hash_inputs.shape[1]
            ].astype(np.int64),
            "start": start - words.bounds[row_ids],
            "end": end - words.bounds[row_ids],
        }
    )


def _flatten_spans(
    chunk: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten `spans` into row indices and chunk-relative start and end word offsets."""
    row_ids = lengths_to_segment_ids(
        chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    spans = chunk["spans"].flatten()
    start, end = (
        spans.field(name).to_numpy() + words.bounds[row_ids]
        for name in ("start", "end")
    )
    return row_ids, start, end


def _extract_span_texts(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(chunk["text"])
    spans = chunk["spans"].flatten()
    row_ids, start, end = _flatten_spans(chunk, words)
    return pa.record_batch(
        {
            "anchor": spans.field("anchor"),
            "piece": spans.field("piece"),
            "first_id": chunk["doc"].field("doc_id").take(row_ids),
            "last_id": spans.field("last_id"),
            "text": words.joined(
                concat_ranges(start, end - start), lengths_to_bounds(end - start)
            ),
        }
    )


def _find_matching_intervals(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(shard["text"])
    symbols = words.as_strings().dictionary_encode().indices.to_numpy()
    first_id = shard["first_id"].to_numpy()
    last_id = shard["last_id"].to_numpy()
    index = FMIndex(symbols, words.bounds, first_id)

    repeated_rows = np.flatnonzero(last_id > first_id)
    query_rows = np.concatenate([np.arange(len(shard)), repeated_rows])
    doc_id_cutoffs = np.concatenate([first_id, last_id[repeated_rows]])
    bounds = lengths_to_bounds(words.counts[query_rows])
    query_symbols = symbols[
        concat_ranges(words.bounds[query_rows], words.counts[query_rows])
    ]
    match_lengths = index.matching_statistics(
        query_symbols, bounds, doc_id_cutoffs, shortest=window
    )

    start = np.flatnonzero(match_lengths >= window)
    # Drop matches that end at the same offset as the previous match, since they are its suffixes.
    start = start[run_bounds(start + match_lengths[start])[:-1]]
    query_ids = np.searchsorted(bounds, start, side="right") - 1
    key_cols = {
        name: shard[name].take(query_rows[query_ids])
        for name in ("anchor", "piece", "first_id")
    }
    offset = start - bounds[query_ids]
    match_cols = {
        "is_later": query_ids >= len(shard),
        "start": offset,
        "end": offset + match_lengths[start],
    }
    return pa.record_batch(key_cols | match_cols)


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(chunk["text"])
    is_removed = interval_mask(*_flatten_spans(chunk, words)[1:], len(words))
    kept_indices = np.flatnonzero(~is_removed)
    kept_bounds = np.searchsorted(kept_indices, words.bounds)

    word_row_ids = lengths_to_segment_ids(words.counts)
    runs = run_bounds(word_row_ids, is_removed)
    removed_runs = np.flatnonzero(is_removed[runs[:-1]])
    row_ids = word_row_ids[runs[removed_runs]]
    endpoints = [
        runs[removed_runs] - words.bounds[row_ids],
        runs[removed_runs + 1] - words.bounds[row_ids],
    ]
    intervals = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    list_offsets = lengths_to_bounds(np.bincount(row_ids, minlength=len(chunk)))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(kept_bounds),
            "text": words.joined(kept_indices, kept_bounds),
            "removed": pa.ListArray.from_arrays(list_offsets, intervals),
        }
    )
