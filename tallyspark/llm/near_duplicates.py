"""Join documents by the Jaccard similarity of their word shingles, with Bayesian pruning.

1. Identical texts are deduplicated, and each text gets a MinHash signature.
2. Texts that match on a signature band share an LSH bucket. Large buckets are split into blocks,
   and each pair of blocks forms a tile, so no task holds more than two blocks.
3. Within a tile, signatures are compared a few values at a time. A pair is pruned as soon as the
   posterior probability that it reaches the threshold falls below the tolerance (BayesLSH-Lite;
   Satuluri and Parthasarathy, 2012). A pair is counted only in its first matching band.
4. The texts of the remaining candidate pairs are fetched, and their exact similarity is computed.
5. A tile emits only a link count and one edge per text, which is enough to find the clusters as
   connected components.

There are no false positives. With the defaults, a pair exactly at the threshold is missed with a
probability under one in a million, and a more similar pair far less often. Counting the links in a
group of distinct near-duplicates takes time quadratic in its size, spread evenly over tiles.

A text shorter than the shingle length is a single shingle. Null texts and texts without words have
no links. Every row is a document, so duplicate rows link to each other. Null ids sort last, and
ties are broken by text hash. Empty input gives empty output. Other columns do not affect matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import DOCUMENT_KEY_TYPE, document_key, map_texts, stored
from tallyspark.llm.hash_tables import bloom_prefilter, bloom_anti_join
from tallyspark.llm.kernels import similarity
from tallyspark.llm.kernels.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    size_limited_slices,
)
from tallyspark.llm.kernels.batches import (
    to_binary_array,
    bytes_and_bounds,
    iter_groups,
    releasing_memory,
    rebatch_by_key,
)
from tallyspark.operators.frames import salted_join, cross_join_values
from tallyspark.operators.graph import connected_components

_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and candidate generation settings.

    Attributes:
        tolerance: A pair is pruned once its probability of reaching the threshold is below this.
        step: Number of signature values compared between pruning checks.
        block_texts, block_shingles: Upper limits on the average block size in a large bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 4
    tolerance: float = 1e-7
    step: int = 16
    block_texts: int = 512
    block_shingles: int = 500_000

    @property
    def signature_length(self) -> int:
        return self.bands * self.band_values


def cluster_near_duplicates(
    docs: DataFrame, join: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and `n_links` for each row.

    A cluster is a connected component of linked documents, identified by its smallest id. `n_links`
    counts the other rows whose similarity to this one meets the threshold, including exact copies.
    """
    clustered = _assign_clusters(docs, join)
    return clustered.select(
        "doc.doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the row with the smallest `doc_id` in each cluster, unchanged."""
    linked = _assign_clusters(docs, join).filter(F.col("n_links") > 0)
    doc_counts = stored(
        linked.groupBy("doc", (F.col("doc") == F.col("leader")).alias("leads")).count()
    )
    is_duplicated = F.col("count") > 1
    unique_docs = bloom_anti_join(
        docs,
        document_key(docs),
        doc_counts.filter(~F.col("leads") | is_duplicated).select("doc"),
    )
    duplicated_leaders = doc_counts.filter(F.col("leads") & is_duplicated)
    if duplicated_leaders.isEmpty():
        return unique_docs
    keyed_docs = docs.select(
        document_key(docs).alias("doc"), F.struct("*").alias("row")
    )
    deduped_leaders = (
        bloom_prefilter(keyed_docs, duplicated_leaders, "doc")
        .dropDuplicates(["doc"])
        .join(duplicated_leaders, "doc", "semi")
    )
    return unique_docs.union(deduped_leaders.select("row.*"))


def _assign_clusters(docs: DataFrame, join: NearDedupConfig) -> DataFrame:
    """Return each row's key (`doc`), its cluster representative's key (`leader`) and `n_links`."""
    keyed_docs = docs.select(document_key(docs).alias("doc"), "text")
    signatures = stored(
        map_texts(
            keyed_docs.withColumn("digest", F.unhex(F.md5("text"))),
            partial(_compute_signatures, join=join),
            f"doc {DOCUMENT_KEY_TYPE}, digest binary, shingles bigint, signature binary",
        )
    )
    texts = stored(
        signatures.filter(F.col("shingles") > 0)
        .groupBy("digest", "shingles", "signature")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("doc.doc_id").alias("has_no_id"), "doc")).alias(
                "first"
            ),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    links = stored(
        _build_similarity_edges(
            stored(_find_candidates(texts, join)), texts, keyed_docs, join
        )
    )
    return salted_join(
        signatures.select("doc", "digest"),
        _build_clusters(texts, links),
        ["digest"],
        "doc",
    ).select(
        "doc",
        F.coalesce("leader", "doc").alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _find_candidates(texts: DataFrame, join: NearDedupConfig) -> DataFrame:
    """Return, per `tile`, the texts in pairs that pass pruning, with their `partners` in it."""
    band_bytes = join.band_values * similarity.SIGNATURE_TYPE.itemsize
    band = F.col("band")
    banded = cross_join_values(texts, band=range(join.bands)).select(
        F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "text_no",
        "shingles",
    )
    blocks_needed = F.greatest(
        F.count("*") / join.block_texts, F.sum("shingles") / join.block_shingles
    )
    buckets = stored(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.ceil(blocks_needed).alias("blocks"))
        .filter(F.col("size") > 1)
    )
    members = salted_join(
        bloom_prefilter(banded, buckets, "bucket"),
        buckets,
        ["bucket"],
        "text_no",
        "inner",
    )
    tiled = (
        members.join(texts.select("text_no", "signature"), "text_no")
        .withColumn("block", F.pmod(F.xxhash64("bucket", "text_no"), F.col("blocks")))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "facing"), F.greatest("block", "facing")
    )
    schedule = similarity.pruning_schedule(
        join.threshold, join.tolerance, join.signature_length, join.step
    )
    return (
        tiled.select(
            tile.alias("tile"), "block", "facing", "band", "text_no", "signature"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "block", "text_no")
        .mapInArrow(
            releasing_memory(partial(_prune_candidates, join=join, schedule=schedule)),
            "tile bigint, text_no bigint, place int, partners array<int>",
        )
    )


def _build_similarity_edges(
    candidates: DataFrame,
    texts: DataFrame,
    keyed_docs: DataFrame,
    join: NearDedupConfig,
) -> DataFrame:
    """Return a count of linked `documents` and one edge (`tied_to`) per tile and linked text."""
    candidate_docs = stored(
        candidates.join(texts.select("text_no", "copies", "first.doc"), "text_no")
    )
    verify = releasing_memory(partial(_verified, join=join))
    return (
        bloom_prefilter(keyed_docs, candidate_docs, "doc")
        .dropDuplicates(["doc"])
        .join(candidate_docs, "doc")
        .drop("doc")
        .repartition("tile")
        .sortWithinPartitions("tile", "place")
        .mapInArrow(verify, "text_no bigint, tied_to bigint, documents bigint")
    )


def _build_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `leader` and `n_links` for each text with an exact or near duplicate."""
    edges = links.filter(F.col("text_no") != F.col("tied_to")).select(
        F.col("text_no").cast("string").alias("node"),
        F.col("tied_to").cast("string").alias("other"),
    )
    components = connected_components(stored(edges.distinct())).distinct()
    components = components.select(
        F.col("node").cast("bigint").alias("text_no"), F.col("component").cast("bigint")
    )
    degrees = links.groupBy("text_no").agg(F.sum("documents").alias("documents"))
    labelled = stored(
        texts.join(degrees.join(components, "text_no"), "text_no", "left")
        .select(
            "digest",
            "first",
            F.coalesce("component", "text_no").alias("component"),
            (F.zeroifnull("documents") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    leaders = labelled.groupBy("component").agg(F.min("first")["doc"].alias("leader"))
    return salted_join(labelled, leaders, ["component"], "digest").select(
        "digest", "leader", "n_links"
    )


def _compute_signatures(chunk: pa.RecordBatch, join: NearDedupConfig) -> pa.RecordBatch:
    hashes, bounds = similarity.shingles(chunk["text"], join.shingle_words)
    signatures = similarity.minhash_signatures(hashes, bounds, join.signature_length)
    packed = to_binary_array(
        signatures.ravel(), np.arange(len(bounds)) * join.signature_length
    )
    signature_cols = {"shingles": np.diff(bounds), "signature": packed}
    return pa.record_batch(
        {"doc": chunk["doc"], "digest": chunk["digest"]} | signature_cols
    )


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], join: NearDedupConfig, schedule: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile, block, other_block, band = (
            batch[name].to_numpy() for name in ("tile", "block", "facing", "band")
        )
        signatures = bytes_and_bounds(batch["signature"])[0].view(
            similarity.SIGNATURE_TYPE
        )
        signatures = signatures.reshape(len(batch), join.signature_length)
        # Dictionary-encode the bands so that comparing two is a single integer comparison.
        packed_bands = signatures.view(f"V{join.band_values * signatures.itemsize}")
        band_codes = np.unique(packed_bands, return_inverse=True)[1].reshape(
            packed_bands.shape
        )

        tile_bounds = run_bounds(tile)
        block_bounds = run_bounds(tile, block)
        row_idx = np.arange(len(batch))
        pos_in_tile = (
            row_idx - np.repeat(tile_bounds[:-1], np.diff(tile_bounds))
        ).astype(np.int32)
        first_partner = np.where(
            block == other_block,
            row_idx + 1,
            np.repeat(block_bounds[1:], np.diff(block_bounds)),
        )
        partner_counts = (
            np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - first_partner
        )

        candidate_positions = []
        candidate_counts = np.zeros(len(batch), dtype=np.int64)
        is_partner = np.zeros(len(batch), dtype=bool)
        for row_slice in size_limited_slices(
            lengths_to_bounds(partner_counts), _PAIRS_PER_BATCH
        ):
            pairs = row_idx[row_slice].repeat(partner_counts[row_slice]), concat_ranges(
                first_partner[row_slice], partner_counts[row_slice]
            )
            left, right = similarity.prune_candidate_pairs(signatures, *pairs, schedule)
            is_first_matching_band = (band_codes[left] == band_codes[right]).argmax(
                axis=1
            ) == band[left]
            left = left[is_first_matching_band]
            right = right[is_first_matching_band]
            candidate_counts += np.bincount(left, minlength=len(batch))
            is_partner[right] = True
            candidate_positions.append(pos_in_tile[right])

        partner_lists = pa.ListArray.from_arrays(
            lengths_to_bounds(candidate_counts), np.concatenate(candidate_positions)
        )
        columns = {
            "tile": tile,
            "text_no": batch["text_no"],
            "place": pos_in_tile,
            "partners": partner_lists,
        }
        yield pa.record_batch(columns).filter(
            pa.array(is_partner | (candidate_counts > 0))
        )


def _verified(
    batches: Iterator[pa.RecordBatch], join: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    threshold = Fraction(join.threshold).limit_denominator()

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        text_no, pos_in_tile, copies = (
            tile[name].to_numpy() for name in ("text_no", "place", "copies")
        )
        left = np.repeat(
            np.arange(len(tile)), tile["partners"].value_lengths().to_numpy()
        )
        right = np.searchsorted(pos_in_tile, tile["partners"].flatten().to_numpy())
        overlaps = similarity.count_shared_shingles(
            *similarity.shingles(tile["text"], join.shingle_words)
        )
        intersection = overlaps[left, right]
        union = overlaps[left, left] + overlaps[right, right] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        left, right = left[is_match], right[is_match]

        degrees = np.zeros(len(tile), dtype=np.int64)
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        leaders = text_no[similarity.leaders(len(tile), left, right)]
        has_links = degrees > 0
        return pa.record_batch(
            {
                "text_no": text_no[has_links],
                "tied_to": leaders[has_links],
                "documents": degrees[has_links],
            }
        )

    for batch in rebatch_by_key(batches, "tile"):
        yield pa.concat_batches(map(verify_tile, iter_groups([batch], "tile")))
