"""Order drops: the files that a commerce system exports as daily snapshots and later updates.

An order's rows can appear in its sale date's `initial` drop and in any later `updated` drop.
Instead of scanning later snapshots for each sale date, all snapshots are read once and each row
is assigned to its own sale date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.functions.dates import strict_date
from tallyspark.functions.logic import case_when, zero_if_null
from tallyspark.functions.sql_text import columns, with_sql_columns
from tallyspark.operators.frames import get_top_row_per_key, salted_join, union_by_name
from tallyspark.scope import DateRange
from tallyspark.sources.schemas import (
    INITIAL,
    ORDER,
    ORDER_DAY_KEY,
    TENANT_DAY_KEY,
    UPDATED,
)

SNAPSHOT_KEYS = ["client_id", "feed", "snapshot_date"]
ROW_CLASSES = ("bad_date", "misfiled", "bad_id", "good")

# Columns to store with a deduplicated row so that later rows can be ranked against it.
RANKING_COLUMNS = ["feed", "snapshot_date", "file_name", "row_no", "transaction_id"]
DEDUP_COLUMNS = [*RANKING_COLUMNS, "bill_email", "is_test"]


def with_sale_date(drops: DataFrame) -> DataFrame:
    """Parse `date_of_sale` into `sale_date`, which is null if parsing fails."""
    return drops.withColumn("sale_date", strict_date(F.col("date_of_sale")))


def filter_by_sale_date(drops: DataFrame, days: DateRange) -> DataFrame:
    """Exclude rows that cannot count toward the date range, using filters that push down."""
    in_date_range = F.col("date_of_sale").between(
        days.start.isoformat(), days.end.isoformat()
    )
    return drops.filter(in_date_range & (F.col("snapshot_date") >= days.start))


def filter_candidate_rows(
    drops: DataFrame, cutoff_date: date | None = None
) -> DataFrame:
    """Keep rows whose snapshot is valid for their sale date and no later than `cutoff_date`.

    `is_test` is converted to a boolean.
    """
    if cutoff_date is not None:
        drops = drops.filter(F.col("snapshot_date") <= cutoff_date)
    candidates = with_sale_date(drops).filter(_is_in_valid_snapshot())
    return candidates.withColumn("is_test", rules.is_test_drop()).select(
        *ORDER_DAY_KEY, *DEDUP_COLUMNS
    )


def with_effective_sale_date(file_rows: DataFrame, cutoff_date: date) -> DataFrame:
    """Add the `sale_date` that each drop file row counts toward, or null if there is none.

    Updates after `cutoff_date` do not count yet. If no file in an initial snapshot has a date
    column, the snapshot date is used. Only rows of initial files without that column are shuffled.
    """
    is_initial = F.col("feed") == INITIAL
    snapshot_date = F.col("snapshot_date")
    lacks_dates = is_initial & ~F.col("has_date_column")
    is_eligible = _is_in_valid_snapshot() & (
        is_initial | (snapshot_date <= cutoff_date)
    )
    dated_rows = with_sale_date(file_rows.filter(~lacks_dates))
    fallback_dates = (
        file_rows.filter(is_initial)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.when(~F.bool_or("has_date_column"), snapshot_date).alias("sale_date"))
    )
    return union_by_name(
        dated_rows.withColumn("sale_date", F.when(is_eligible, F.col("sale_date"))),
        salted_join(
            file_rows.filter(lacks_dates), fallback_dates, SNAPSHOT_KEYS, "row_no"
        ),
    ).drop("has_date_column")


def winners(rows: DataFrame, kept: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """Deduplicate by order and sale date, preferring a real transaction id, then the latest row.

    The operation is associative, so its output can be deduplicated again with newer candidates.
    """
    rank = [
        rules.has_real_transaction_id(),
        F.col("feed") == UPDATED,
        "snapshot_date",
        "file_name",
        "row_no",
    ]
    return get_top_row_per_key(rows, ORDER_DAY_KEY, rank, kept)


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Count deduplicated orders per tenant and day. A missing row means the drop is unavailable."""
    return orders.groupBy(*TENANT_DAY_KEY).agg(
        *_order_count_aggregates(),
        F.count_if(F.col("feed") == UPDATED).alias("won_by_update"),
    )


def count_warehouse_matches(orders: DataFrame, wh_orders: DataFrame) -> DataFrame:
    """Count each day's deduplicated orders and the current warehouse rows of the non-test ones.

    Orders are matched by id alone, because an update may change an order's date in the warehouse.
    The warehouse is aggregated to one row per order first, so duplicates cannot fan out the join.
    """
    wh_counts = (
        wh_orders.filter(rules.is_current())
        .groupBy(*ORDER)
        .agg(F.count("*").alias("rows"))
    )
    is_usable = ~F.col("is_test") & rules.has_usable_order_id()
    matched_rows = F.when(F.col("is_usable"), F.col("rows"))
    return (
        orders.withColumn("is_usable", is_usable)
        .join(wh_counts, ORDER, "left")
        .groupBy(*TENANT_DAY_KEY)
        .agg(
            *_order_count_aggregates(),
            F.count_if("is_usable").alias("usable_ids"),
            F.count(matched_rows).alias("matched_ids"),
            zero_if_null(F.sum(matched_rows)).alias("matched_rows"),
        )
    )


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare `compute_daily_totals` before and after a merge and flag changed days for recheck."""
    old_totals = before.select(
        *TENANT_DAY_KEY,
        *columns(total_before="drop_total", non_test_before="drop_non_test"),
    )
    new_totals = after.select(*TENANT_DAY_KEY, "drop_total", "drop_non_test")
    return with_sql_columns(
        old_totals.join(new_totals, TENANT_DAY_KEY, "right").fillna(
            0, ["total_before", "non_test_before"]
        ),
        needs_recheck="total_before != drop_total OR non_test_before != drop_non_test",
    )


def classify_rows(drops: DataFrame) -> DataFrame:
    """Add `row_class`: the first validation rule that a row fails, or 'good'."""
    row_class = (
        F.when(F.col("sale_date").isNull(), "bad_date")
        .when(~_is_in_valid_snapshot(), "misfiled")
        .when(~rules.has_usable_order_id(), "bad_id")
        .otherwise("good")
    )
    return with_sale_date(drops).withColumn("row_class", row_class).drop("sale_date")


def build_snapshot_report(drops: DataFrame) -> DataFrame:
    """Count files and rows per tenant, feed and snapshot date. Duplicate rows are counted once."""
    row_counts = (
        classify_rows(drops)
        .groupBy(*SNAPSHOT_KEYS, "file_name", "row_no", "row_class")
        .count()
    )
    file_stats = row_counts.groupBy(*SNAPSHOT_KEYS, "file_name").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        *[
            F.count_if(F.col("row_class") == name).alias(f"{name}_rows")
            for name in ROW_CLASSES
        ],
    )
    sum_cols = ["row_count", "repeated_rows", *[f"{name}_rows" for name in ROW_CLASSES]]
    return file_stats.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("files"), *[F.sum(name).alias(name) for name in sum_cols]
    )


def compute_lateness_distribution(drops: DataFrame) -> DataFrame:
    """Compute each tenant's distribution of days from a sale to the order's last snapshot."""
    lag = F.datediff("snapshot_date", "sale_date")
    order_lags = (
        with_sale_date(drops)
        .filter(F.col("order_id").isNotNull() & (lag >= 0))
        .groupBy(*ORDER_DAY_KEY)
        .agg(F.max(lag).alias("lag_days"))
    )
    histogram = order_lags.groupBy("client_id", "lag_days").agg(
        F.count("*").alias("order_count")
    )
    tenant_window = Window.partitionBy("client_id")
    running_total = F.sum("order_count").over(tenant_window.orderBy("lag_days"))
    return histogram.withColumn(
        "settled_share", running_total / F.sum("order_count").over(tenant_window)
    )


def _is_in_valid_snapshot() -> Column:
    days_late = F.datediff("snapshot_date", "sale_date")
    return case_when("feed", {INITIAL: days_late == 0, UPDATED: days_late >= 0}, False)


def _order_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("drop_total"),
        F.count_if("is_test").alias("drop_test"),
        F.count_if(~F.col("is_test")).alias("drop_non_test"),
    ]
