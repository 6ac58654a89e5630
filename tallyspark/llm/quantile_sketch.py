"""A mergeable quantile sketch stored as bucket counts (DDSketch; Masson, Rim and Lee, 2019).

Bucket boundaries grow geometrically, so every quantile estimate has a bounded relative error.
Sketches are merged by summing their counts, which makes the result independent of how the data was
partitioned. Values up to a billion need fewer than 1,600 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Values at or below this threshold are treated as 0.
MIN_VALUE = 1e-4

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `count` per key and `bucket`. Nulls are ignored; values must be non-negative."""
    log_index = F.log(F.greatest(F.col(value_col) / MIN_VALUE, F.lit(1.0))) / math.log(
        _GAMMA
    )
    non_null = df.filter(F.col(value_col).isNotNull())
    return non_null.groupBy(*keys, F.ceil(log_index).alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the unioned sketches of finer-grained keys or multiple batches into one per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's `count` of values and a quantile estimate for each named probability."""
    key_window = Window.partitionBy(*keys)
    bucket = F.col("bucket")
    cdf = F.sum("count").over(key_window.orderBy(bucket)) / F.sum("count").over(
        key_window
    )
    bucket_value = F.when(
        bucket > 0, F.pow(F.lit(_GAMMA), bucket) * (2 * MIN_VALUE / (1 + _GAMMA))
    )
    quantile_cols = [
        F.min(
            F.when(F.col("reached") >= probability, bucket_value.otherwise(0.0))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
