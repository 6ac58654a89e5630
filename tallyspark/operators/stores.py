"""Order counts for staging, the warehouse, the analytics replica and the enriched table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.functions.logic import all_not_null
from tallyspark.functions.sql_text import columns
from tallyspark.operators.frames import get_top_row_per_key, union_by_name
from tallyspark.scope import DateRange
from tallyspark.sources.schemas import (
    LINE_KEY,
    MONEY_SUM_TYPE,
    ORDER_DAY_KEY,
    SYSTEM_DAY_KEY,
    TENANT_DAY_KEY,
)

# Order line columns that must match between the source and a replica.
LINE_VALUE_COLUMNS = ["date_of_sale", "order_total"]


def real_warehouse_orders(wh_orders: DataFrame) -> DataFrame:
    """Return the tenant, sale date and order id of current, non-test, non-excluded rows."""
    return _select_order_days(
        wh_orders.filter(rules.is_current() & rules.is_real_in_warehouse())
    )


def real_analytics_orders(an_orders: DataFrame) -> DataFrame:
    """Apply the `real_warehouse_orders` selection using the analytics replica's integer flags."""
    return _select_order_days(
        an_orders.filter(rules.is_current() & rules.is_real_in_analytics())
    )


def real_enriched_orders(an_enriched: DataFrame) -> DataFrame:
    """Select real orders from the enriched table, excluding post-sale event rows."""
    return _select_order_days(
        an_enriched.filter(rules.is_sale_line() & rules.is_real_in_analytics())
    )


def compute_order_presence(**sources: DataFrame) -> DataFrame:
    """Return one row per tenant, day and order in any source, with a presence flag per source."""
    tagged = union_by_name(
        *[df.withColumn("side", F.lit(i)) for i, df in enumerate(sources.values())]
    )
    return tagged.groupBy(*ORDER_DAY_KEY).agg(
        *[F.bool_or(F.col("side") == i).alias(name) for i, name in enumerate(sources)]
    )


def count_distinct_orders_by_day(**sources: DataFrame) -> DataFrame:
    """Return exact distinct order counts per tenant and day, with one column per source.

    The only large shuffle is keyed by order, which avoids skew from high-volume tenants and days.
    """
    presence = compute_order_presence(**sources)
    return presence.groupBy(*TENANT_DAY_KEY).agg(
        *[F.count_if(name).alias(name) for name in sources]
    )


def warehouse_row_counts(wh_orders: DataFrame) -> DataFrame:
    """Count total and confirmed non-test current rows per tenant and day."""
    return _count_current_rows(wh_orders, TENANT_DAY_KEY)


def warehouse_daily_counts(wh_orders: DataFrame) -> DataFrame:
    """Compute `warehouse_row_counts` and the distinct real order count in a single scan."""
    is_real = F.bool_or(rules.is_real_in_warehouse()).alias("is_real")
    aggs = columns(
        row_count="sum(row_count)",
        non_test_rows="sum(non_test_rows)",
        distinct_orders="count(order_id) FILTER (WHERE is_real)",
    )
    return (
        _count_current_rows(wh_orders, ORDER_DAY_KEY, is_real)
        .groupBy(*TENANT_DAY_KEY)
        .agg(*aggs)
    )


def filter_staged_by_date(
    wh_transactions: DataFrame, date_range: DateRange
) -> DataFrame:
    """Filter on the raw timestamp; casting it to a date would prevent predicate pushdown."""
    start = F.lit(date_range.start).cast("timestamp_ntz")
    stop = F.lit(date_range.end + timedelta(days=1)).cast("timestamp_ntz")
    return wh_transactions.filter(
        (F.col("date_created") >= start) & (F.col("date_created") < stop)
    )


def staging_daily_counts(wh_transactions: DataFrame) -> DataFrame:
    """Count current staged transactions per tenant, system and day in the source's time zone."""
    dated_rows = wh_transactions.filter(
        rules.is_current() & F.col("date_created").isNotNull()
    )
    return (
        dated_rows.withColumn("sale_date", F.col("date_created").cast("date"))
        .groupBy(*SYSTEM_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(rules.is_order_transaction()).alias("order_rows"),
            F.count_distinct("transaction_id").alias("distinct_transactions"),
        )
    )


def get_current_lines(orders: DataFrame, timestamp_col: str) -> DataFrame:
    """Deduplicate a versioned table to the most recently written current row per order line."""
    valid_rows = orders.filter(rules.is_current() & all_not_null(*LINE_KEY))
    rank_cols = [timestamp_col, *LINE_VALUE_COLUMNS]
    row_count = F.count("*").alias("current_rows")
    return get_top_row_per_key(
        valid_rows, LINE_KEY, rank_cols, [*LINE_VALUE_COLUMNS, timestamp_col], row_count
    )


def get_current_rows_with_null_keys(orders: DataFrame) -> DataFrame:
    """Return the current rows that `get_current_lines` excludes because of a null key column."""
    return orders.filter(rules.is_current() & ~all_not_null(*LINE_KEY))


def export_totals(tenants: DataFrame, wh_orders: DataFrame) -> DataFrame:
    """Aggregate all row versions per tenant; totals are 0 if empty and null unless `available`."""
    totals = wh_orders.groupBy("client_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(rules.is_current()).alias("current_rows"),
        F.count_if(F.isnull("date_of_sale")).alias("undated_rows"),
        F.count_distinct("date_of_sale").alias("sale_days"),
        F.max("date_of_sale").alias("last_sale_date"),
        F.sum("order_total").cast(MONEY_SUM_TYPE).alias("amount"),
    )
    metric_cols = [
        F.when(F.col("available"), F.col(name)).alias(name)
        for name in totals.columns[1:]
    ]
    tenant_totals = tenants.join(totals, "client_id", "left").fillna(
        0, totals.columns[1:]
    )
    return tenant_totals.select("client_id", "available", *metric_cols)


def _count_current_rows(
    wh_orders: DataFrame, grain: list[str], *extra_aggs: Column
) -> DataFrame:
    dated_rows = wh_orders.filter(rules.is_current() & all_not_null("date_of_sale"))
    return (
        dated_rows.withColumnRenamed("date_of_sale", "sale_date")
        .groupBy(grain)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(rules.is_confirmed_non_test()).alias("non_test_rows"),
            *extra_aggs,
        )
    )


def _select_order_days(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(all_not_null("date_of_sale", "order_id"))
    return valid_rows.select(
        "client_id", F.col("date_of_sale").alias("sale_date"), "order_id"
    )
