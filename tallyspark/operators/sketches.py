"""Sketch-based approximations for profiling the data before an exact run."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import is_true
from tallyspark.functions.text import normal_email
from tallyspark.operators import stores
from tallyspark.operators.frames import (
    is_broadcast_enabled,
    union_by_name,
    cross_join_values,
)
from tallyspark.scope import DateRange
from tallyspark.sinks.folder import materialize
from tallyspark.sources.schemas import ORDER, TENANT_DAY_KEY

MAX_SPAN_DAYS = 60
SPAN_DAYS = (7, 30, MAX_SPAN_DAYS)

# 2^14 registers: a standard error of 0.8% in at most 16 kB.
HYPERLOGLOG_BITS = 14

# The quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Eight 64-bit words per block of 32 ids gives 16 bits per id and a 0.1% false positive rate.
BLOOM_WORDS = [f"word_{index}" for index in range(8)]
BLOOM_IDS_PER_BLOCK = 32

# Maximum size of a broadcast Bloom filter: 36 MB, for 16 million ids.
BLOOM_MAX_BROADCAST_BLOCKS = 500_000

# A frequent-items sketch of this size has a per-item count error below 0.05% of its input rows.
FREQUENT_ITEMS_TRACKED = 12_000
FREQUENT_ITEM_SKETCHES = 256
FREQUENT_ITEM_MIN_SHARE = 0.0015


def build_daily_order_sketches(wh_orders: DataFrame, an_orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of real order ids per store, tenant and day."""
    orders = union_by_name(
        stores.real_warehouse_orders(wh_orders).withColumn("store", F.lit("warehouse")),
        stores.real_analytics_orders(an_orders).withColumn("store", F.lit("analytics")),
    )
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("order_id"), HYPERLOGLOG_BITS)
    return orders.groupBy("store", *TENANT_DAY_KEY).agg(sketch.alias("sketch"))


def span_estimates(
    sketches: DataFrame, end: date, spans: Sequence[int] = SPAN_DAYS
) -> DataFrame:
    """Estimate distinct orders per store and tenant for each trailing window ending on `end`."""
    return (
        cross_join_values(sketches, window_days=spans)
        .filter(DateRange.ending(end, max(spans)).covers("sale_date"))
        .filter(F.datediff(F.lit(end), "sale_date") < F.col("window_days"))
        .groupBy("store", "client_id", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("order_estimate"))
    )


def estimate_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Return approximate `lag_seconds` quantiles and the exact row count per tenant."""
    quantiles = F.percentile_approx(
        "lag_seconds", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lags.groupBy("client_id").agg(
        F.count("*").alias("versions"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
    )


def bloom_block_count(num_ids: int) -> int:
    return num_ids // BLOOM_IDS_PER_BLOCK + 1


def build_bloom_filter(orders: DataFrame, num_blocks: int) -> DataFrame:
    """Build a split-block Bloom filter of the orders as a DataFrame with one row per block."""
    words = [F.bit_or(mask).alias(word) for word, mask in _bloom_bits().items()]
    return _with_bloom_hashes(orders, num_blocks).groupBy("block_no").agg(*words)


def find_orders_not_in_bloom(
    df: DataFrame,
    bloom: DataFrame,
    num_blocks: int,
    max_broadcast_blocks: int = BLOOM_MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Return orders that are definitely absent from the Bloom filter, with their first sale date.

    A filter known to be small is broadcast, so only the few unmatched rows are shuffled. For a
    larger filter, the input is first deduplicated by order and then joined on the block number.
    """

    def deduplicate_orders(order_rows: DataFrame) -> DataFrame:
        return order_rows.groupBy(*ORDER).agg(F.min("date_of_sale").alias("sale_date"))

    def find_unmatched(probe_df: DataFrame, bloom_df: DataFrame) -> DataFrame:
        joined = _with_bloom_hashes(probe_df, num_blocks).join(
            bloom_df, "block_no", "left"
        )
        return joined.filter(~is_true(_has_all_bits())).select(probe_df.columns)

    if num_blocks <= max_broadcast_blocks:
        return deduplicate_orders(find_unmatched(df, F.broadcast(bloom)))
    return find_unmatched(deduplicate_orders(df), bloom)


def prefilter_with_bloom(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep all rows matching `orders`, plus a few false positives, without shuffling `df`.

    The broadcast Bloom filter is sized from the order count up to a fixed cap, beyond which only
    the false positive rate grows. If the session disables broadcasts, `df` is returned unfiltered.
    """
    if not is_broadcast_enabled(df.sparkSession):
        return df
    num_blocks = min(bloom_block_count(orders.count()), BLOOM_MAX_BROADCAST_BLOCKS)
    joined = _with_bloom_hashes(df, num_blocks).join(
        F.broadcast(build_bloom_filter(orders, num_blocks)), "block_no"
    )
    return joined.filter(_has_all_bits()).select(df.columns)


def find_frequent_emails(
    drops: DataFrame, min_share: float = FREQUENT_ITEM_MIN_SHARE
) -> DataFrame:
    """Return billing emails estimated to appear in at least `min_share` of the drop rows.

    Each task sketches its own partition, so the long tail of emails is never shuffled. The
    sketches are merged in groups so that no single task has to merge them all.
    """
    max_items = F.lit(FREQUENT_ITEMS_TRACKED)
    email = normal_email(F.col("bill_email"))
    sketches = materialize(
        drops.select(email.alias("email"))
        .groupBy(
            F.pmod(F.spark_partition_id(), FREQUENT_ITEM_SKETCHES).alias("sketch_no")
        )
        .agg(
            F.call_function("approx_top_k", F.col("email"), max_items, max_items).alias(
                "items"
            ),
            F.count("email").alias("rows"),
        )
    )
    total_rows = sketches.select(F.sum("rows")).scalar()
    return (
        sketches.select(F.inline("items").alias("email", "estimate"))
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.sum("estimate").alias("row_estimate"))
        .filter(F.col("row_estimate") >= total_rows * min_share)
        .withColumn("looks_like_test", F.col("email").contains("test"))
    )


def _with_bloom_hashes(orders: DataFrame, num_blocks: int) -> DataFrame:
    """Add two independent hashes of the order key: one selects the block, the other the bits."""
    return orders.withColumns(
        {
            "block_no": F.pmod(F.xxhash64(*ORDER), num_blocks),
            "fingerprint": F.xxhash64(F.lit(1), *ORDER),
        }
    )


def _has_all_bits() -> Column:
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bits().items()
    ]
    return reduce(operator.and_, bit_checks)


def _bloom_bits() -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from six bits of the order's fingerprint."""
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(fingerprint, {6 * index}) & 63))")
        for index, word in enumerate(BLOOM_WORDS)
    }
