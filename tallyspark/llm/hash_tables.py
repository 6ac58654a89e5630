"""Bounded-size lookup arrays and Bloom filters for all tasks, built with native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import stored

_SLOTS_PER_PART = 4096

# Bloom filters use 16 bits per key, capped at this many 64-bit words (32 MiB).
_MAX_BLOOM_WORDS = 1 << 22
_MAX_BLOOM_KEYS = 32 * _MAX_BLOOM_WORDS


def dense_array(entries: DataFrame, size: int) -> Column:
    """Build a zero-filled array with each row's `value` at index `slot`. Slots must be unique.

    The result is a scalar subquery, so it is sent once per executor rather than stored in each row.
    """
    zero = F.lit(0).cast(entries.schema["value"].dataType)
    parts = entries.sparkSession.range(-(-size // _SLOTS_PER_PART)).toDF("part")
    part_entry = F.struct(
        (F.col("slot") % _SLOTS_PER_PART).cast("int").alias("at"), "value"
    )
    grouped = entries.groupBy(
        (F.col("slot") / _SLOTS_PER_PART).cast("bigint").alias("part")
    ).agg(F.sort_array(F.collect_list(part_entry)).alias("entries"))

    def left_pad_entry(entry: Column, index: Column) -> Column:
        prev_offset = F.coalesce(F.get("entries", index - 1)["at"], F.lit(-1))
        return F.array_append(
            F.array_repeat(zero, entry["at"] - prev_offset - 1), entry["value"]
        )

    zeros = F.array_repeat(zero, _SLOTS_PER_PART)
    padded = F.concat(F.flatten(F.transform("entries", left_pad_entry)), zeros)
    values = F.coalesce(F.slice(padded, 1, _SLOTS_PER_PART), zeros).alias("values")
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", values)))
    return stored(
        parts.join(grouped, "part", "left").agg(F.flatten(sorted_parts["values"]))
    ).scalar()


def bloom_might_contain(keys_df: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that matches every key in `keys_df`, plus false positives.

    Each key sets two bits in one word. If there are enough keys to saturate the largest allowed
    filter, the predicate is always true.
    """

    def build_bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    n_keys = keys_df.count()
    if n_keys > _MAX_BLOOM_KEYS:
        return F.lit(True)
    n_words = min(n_keys // 4 + 1, _MAX_BLOOM_WORDS)
    slot = F.pmod(F.shiftright(F.xxhash64(key), 12), F.lit(n_words)).cast("int")
    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(6))
    words = dense_array(
        keys_df.groupBy(slot.alias("slot")).agg(F.bit_or(mask).alias("value")), n_words
    )
    return words[slot].bitwiseAND(mask) == mask


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a join input without shuffling it or dropping any row with a matching join key."""
    return df.filter(bloom_might_contain(keys_df, key))


def bloom_anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in the single-column `excluded_keys`, leaving the rest unchanged.

    Rows that miss the Bloom filter bypass the join, so few are shuffled when most are retained.
    """
    keys_df = stored(excluded_keys.toDF("key").distinct())
    might_match = bloom_might_contain(keys_df, "key")
    keyed = df.select(key.alias("key"), F.struct("*").alias("row"))
    false_positives = keyed.filter(might_match).join(keys_df, "key", "left_anti")
    return keyed.filter(~might_match).unionByName(false_positives).select("row.*")
