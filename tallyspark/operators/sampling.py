"""Stratified sampling of orders for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import week_start
from tallyspark.functions.text import words
from tallyspark.operators.stores import real_warehouse_orders

ORDERS_PER_WEEK = 5


def sample_weekly_orders(
    wh_orders: DataFrame, sample_size: int = ORDERS_PER_WEEK
) -> DataFrame:
    """Sample up to `sample_size` real orders per tenant and week, with sampling weights.

    Orders with the lowest hashes are selected, so the sample is deterministic.
    Spark applies the top-k limit within each task before shuffling by week.
    """
    stratum_keys = ["client_id", "week_start"]
    orders = (
        real_warehouse_orders(wh_orders)
        .select(
            "client_id", week_start(F.col("sale_date")).alias("week_start"), "order_id"
        )
        .distinct()
    )
    order_hash = F.sha2(words(F.col("client_id"), ":", F.col("order_id")), 256)
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(order_hash)
    )
    sampled_orders = orders.withColumn("draw_no", sample_rank).filter(
        F.col("draw_no") <= sample_size
    )
    stratum_sizes = orders.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_orders")
    )
    weight = F.col("stratum_orders") / F.least("stratum_orders", F.lit(sample_size))
    return sampled_orders.join(stratum_sizes, stratum_keys).withColumn("weight", weight)
