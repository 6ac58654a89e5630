"""Warehouse history checks: invalid SCD2 versions, restated counts and volume anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.functions.arrays import median
from tallyspark.functions.logic import all_not_null, case_when, is_true, zero_if_null
from tallyspark.functions.sql_text import columns, with_sql_columns
from tallyspark.operators.frames import cross_join_days, cross_join_values
from tallyspark.operators.roster import active_tenants
from tallyspark.operators.stores import warehouse_row_counts
from tallyspark.scope import DateRange
from tallyspark.sources.schemas import LINE_KEY, ORDER_DAY_KEY, TENANT_DAY_KEY

RESTATEMENT_AGES = (1, 3, 7)

# A day is anomalous if its row count differs from the median of the preceding BASELINE_DAYS by more
# than both ANOMALY_MAD_MULTIPLIER median absolute deviations (MAD) and ANOMALY_ROW_THRESHOLD rows.
BASELINE_DAYS = 14
ANOMALY_MAD_MULTIPLIER = 5
ANOMALY_ROW_THRESHOLD = 5

# Flag a day as loaded twice if its duplicated lines exceed both this count and half of its lines.
DUPLICATE_ROW_TOLERANCE = 5


def find_invalid_versions(wh_orders: DataFrame) -> DataFrame:
    """Return order lines without exactly one current row, or with inconsistent validity periods.

    Periods are deduplicated first, so the window sorts at most one row per start and end date.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    row_count = F.col("rows")
    periods = (
        wh_orders.filter(all_not_null(*LINE_KEY))
        .groupBy(*LINE_KEY, start, end)
        .agg(F.count("*").alias("rows"))
    )
    is_valid = end > start
    preceding_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.col("covered_until")
    line_stats = (
        periods.withColumn(
            "covered_until", F.max(F.when(is_valid, end)).over(preceding_window)
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.sum(F.when(rules.is_current(), row_count).otherwise(0)).alias(
                "current_rows"
            ),
            F.sum(F.when(is_valid.isNull(), row_count).otherwise(0)).alias(
                "undated_rows"
            ),
            F.count_if(~is_valid).alias("empty_periods"),
            F.count_if(is_valid & (start < covered_until)).alias("overlap_count"),
            F.count_if(is_valid & (start > covered_until)).alias("gap_count"),
        )
    )
    has_violation = (
        F.greatest("undated_rows", "empty_periods", "overlap_count", "gap_count") > 0
    )
    return line_stats.filter((F.col("current_rows") != 1) | has_violation)


def find_duplicate_loads(wh_orders: DataFrame) -> DataFrame:
    """Return tenant days that have duplicate current order lines, with the surplus row count."""
    aggregations = columns(
        lines="count(*)",
        repeated_lines="count_if(copies > 1)",
        surplus_rows="sum(copies - 1)",
    )
    daily_counts = (
        wh_orders.filter(rules.is_current() & all_not_null(*LINE_KEY, "date_of_sale"))
        .groupBy(*LINE_KEY, F.col("date_of_sale").alias("sale_date"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*TENANT_DAY_KEY)
        .agg(*aggregations)
        .filter("repeated_lines > 0")
    )
    return with_sql_columns(
        daily_counts,
        loaded_twice=f"repeated_lines > greatest({DUPLICATE_ROW_TOLERANCE}, lines / 2)",
    )


def compute_restatements(
    wh_orders: DataFrame, ages: Sequence[int] = RESTATEMENT_AGES
) -> DataFrame:
    """Compare each sale date's current order count with its counts as of `ages` days later."""

    def is_valid_at_age(age: int) -> Column:
        as_of_date = F.date_add("sale_date", age)
        return is_true(
            (F.col("start_date") <= as_of_date) & (F.col("end_date") > as_of_date)
        )

    snapshot_conditions = {f"after_{age}": is_valid_at_age(age) for age in ages}
    snapshot_conditions["orders_now"] = is_true(rules.is_current())
    daily_counts = (
        wh_orders.filter(all_not_null("order_id", "date_of_sale"))
        .withColumnRenamed("date_of_sale", "sale_date")
        .groupBy(*ORDER_DAY_KEY)
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in snapshot_conditions.items()
            ]
        )
        .groupBy(*TENANT_DAY_KEY)
        .agg(*[F.count_if(name).alias(name) for name in snapshot_conditions])
    )
    orders_as_of = case_when("age_days", {age: F.col(f"after_{age}") for age in ages})
    return cross_join_values(daily_counts, age_days=ages).select(
        *TENANT_DAY_KEY,
        "age_days",
        orders_as_of.alias("orders_then"),
        "orders_now",
        (F.col("orders_now") - orders_as_of).alias("restated"),
    )


def detect_volume_anomalies(
    tenants: DataFrame, wh_orders: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the days on which an active tenant's row count deviates from its rolling baseline.

    Uses the median and MAD so that one outlier (a flash sale or missing day) cannot mask the next.
    """
    extended_range = date_range.extended_back(BASELINE_DAYS)
    counts = warehouse_row_counts(
        wh_orders.filter(extended_range.covers("date_of_sale"))
    )
    volumes = (
        cross_join_days(active_tenants(tenants), extended_range)
        .join(counts, TENANT_DAY_KEY, "left")
        .select(*TENANT_DAY_KEY, zero_if_null("row_count").alias("row_count"))
    )
    baseline_window = (
        Window.partitionBy("client_id")
        .orderBy("sale_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    volume = F.col("row_count")
    baseline = F.col("baseline")
    recent_volumes = F.col("recent")
    threshold = F.greatest(
        F.lit(ANOMALY_ROW_THRESHOLD), ANOMALY_MAD_MULTIPLIER * F.col("spread")
    )
    return (
        volumes.withColumn("recent", F.collect_list(volume).over(baseline_window))
        .filter(date_range.covers("sale_date"))
        .withColumn("baseline", median(recent_volumes))
        .filter(F.abs(volume - baseline) > ANOMALY_ROW_THRESHOLD)
        .withColumn(
            "spread", median(F.transform(recent_volumes, lambda x: F.abs(x - baseline)))
        )
        .filter(F.abs(volume - baseline) > threshold)
        .withColumn("direction", F.when(volume < baseline, "low").otherwise("high"))
        .drop("recent")
    )
