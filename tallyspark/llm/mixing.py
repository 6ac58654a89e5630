"""Mix sources to target weights by capped water-filling.

Each source's target is its weight times a shared level, capped at `max_epochs` times its size. The
budget that capped sources cannot supply is redistributed to the others. A source repeats all its
documents for each full epoch of its target, and adds a seeded sample for the fractional epoch.

Sizes are word counts. A null source is treated as a regular source. A source without a positive
weight gets a target of 0, and documents without words are never selected. Duplicate rows all count
and are sampled together; a null `doc_id` is sampled like any other. Empty input gives empty output.
Document columns other than `doc_id`, `text` and `source` do not affect sampling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import (
    WORD_PATTERN,
    broadcast_or_salted_lookup,
    stored,
    with_exclusive_prefix_sum,
)

# Each source's documents are hashed into this many buckets, which are sampled whole. A source misses
# its target by at most half a bucket, and a bucket is one document or about 0.1% of the source.
NUM_BUCKETS = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    Attributes:
        budget_share: Output size as a multiple of the total input size. If the caps make this
            unreachable, every source stops at its cap.
        max_epochs: Maximum number of passes over a source.
        seed: Seed for sampling the documents of fractional epochs.
    """

    budget_share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, F.col("source").asc_nulls_last(), F.lit(1), "rank"
    )
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` (in
    words). `weights` has the columns `source` and `weight`. Weights for the same source are summed.
    """
    planned = _with_copy_counts(
        docs.select("doc_id", "text", "source"), weights, config
    )
    return planned.select(
        "row.doc_id",
        _word_count(F.col("row.text")).alias("size"),
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "row.source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each input row unchanged, repeated as many times as `plan_mix` specifies."""
    planned = _with_copy_counts(docs, weights, config)
    return planned.select(F.inline(F.array_repeat("row", F.col("copies"))))


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` column computed from each source's `source_size` and `weight`.

    Each iteration caps the sources saturated at the current level and distributes the remaining
    budget among the others. The level only rises, so the loop ends once no new source is capped.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = F.try_divide(cap, weight) > level
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, cap).otherwise(0.0)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped == prev_num_uncapped:
            break
        if not num_uncapped:
            level = math.inf
            break
        level = (config.budget_share * total_size - capped_size) / uncapped_weight
        prev_num_uncapped = num_uncapped
    target = F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    return sources.withColumn("target", target)


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document as a `row` struct, with its source statistics and number of `copies`."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("origin"),
        F.pmod(
            F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(NUM_BUCKETS)
        ).alias("lot"),
    )
    buckets = rows.groupBy("origin", "lot").agg(
        F.sum(_word_count(F.col("row.text"))).alias("size")
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    sources = buckets.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("lot", "size"))).alias("lots"),
    )
    targets = water_fill(stored(sources.join(source_weights, "origin", "left")), config)

    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    selected_buckets = _select_buckets(
        F.col("lots"), F.col("target") - epochs * F.col("source_size")
    )
    source_plans = targets.select(
        "origin",
        "source_size",
        "target",
        epochs.alias("epochs"),
        selected_buckets.alias("drawn"),
    )
    copies = F.col("epochs") + F.array_contains("drawn", F.col("lot")).cast("int")
    return broadcast_or_salted_lookup(
        rows, source_plans, "origin", "row.doc_id"
    ).withColumn(
        "copies",
        F.when(F.col("row.text").rlike(WORD_PATTERN), copies).otherwise(0).cast("int"),
    )


def _word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def _select_buckets(buckets: Column, word_budget: Column) -> Column:
    """Greedily select, in order, the buckets that fit in `word_budget`, then add the smallest
    skipped bucket if that brings the total closer to the budget."""

    def make_state(remaining: Column, selected: Column, min_skipped: Column) -> Column:
        return F.struct(
            remaining.alias("left"), selected.alias("drawn"), min_skipped.alias("spare")
        )

    def update_state(state: Column, bucket: Column) -> Column:
        remaining = state["left"]
        selected = state["drawn"]
        min_skipped = state["spare"]
        if_selected = make_state(
            remaining - bucket["size"],
            F.array_append(selected, bucket["lot"]),
            min_skipped,
        )
        if_skipped = make_state(
            remaining,
            selected,
            F.when(min_skipped["size"] <= bucket["size"], min_skipped).otherwise(
                bucket
            ),
        )
        return F.when(bucket["size"] <= remaining, if_selected).otherwise(if_skipped)

    def finish_selection(state: Column) -> Column:
        reduces_error = state["spare"]["size"] < 2 * state["left"]
        with_min_skipped = F.array_append(state["drawn"], state["spare"]["lot"])
        return F.when(reduces_error, with_min_skipped).otherwise(state["drawn"])

    null_bucket = F.lit(None).cast("struct<lot: bigint, size: bigint>")
    initial_state = make_state(
        F.round(word_budget).cast("bigint"),
        F.array().cast("array<bigint>"),
        null_bucket,
    )
    return F.aggregate(buckets, initial_state, update_state, finish_selection)
