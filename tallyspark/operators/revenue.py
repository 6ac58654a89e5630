"""Billable revenue and the resulting price tier for each tenant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.logic import zero_if_null
from tallyspark.functions.rules import (
    is_billable,
    is_offline,
    is_real_in_analytics,
    is_sale_line,
)
from tallyspark.functions.tiers import DEFAULT_PRICES, PriceList
from tallyspark.operators.frames import cross_join_days
from tallyspark.operators.roster import active_tenants
from tallyspark.scope import DateRange
from tallyspark.sources.schemas import MONEY_SUM_TYPE

# Trailing revenue covers the report day and this many days before it.
LOOKBACK_DAYS = 30


def trailing_window(report_day: date) -> DateRange:
    return DateRange.ending(report_day, LOOKBACK_DAYS + 1)


def daily_revenue(an_enriched: DataFrame) -> DataFrame:
    """Aggregate billable row count and revenue by tenant and report date. Supports streaming."""
    billable = an_enriched.filter(is_billable() & F.col("report_date").isNotNull())
    return billable.groupBy("client_id", "report_date").agg(
        F.count("*").alias("sale_rows"),
        zero_if_null(F.sum("order_total")).cast(MONEY_SUM_TYPE).alias("revenue"),
    )


def compute_trailing_tiers(
    tenants: DataFrame,
    an_enriched: DataFrame,
    report_day: date,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Return each active tenant's trailing revenue and price tier.

    A tenant whose enriched table is offline shows revenue 0, with `revenue_available` false.
    """
    revenue_totals = (
        an_enriched.filter(
            is_billable() & trailing_window(report_day).covers("report_date")
        )
        .groupBy("client_id")
        .agg(F.sum("order_total").alias("revenue"))
    )
    tenant_revenue = (
        active_tenants(tenants)
        .join(revenue_totals, "client_id", "left")
        .select(
            "client_id",
            "client_name",
            _revenue_or_zero(F.col("revenue")).alias("revenue"),
            (~is_offline("an_enriched")).alias("revenue_available"),
        )
    )
    return tenant_revenue.withColumn(
        "price_tier", prices.tier(F.col("client_id"), F.col("revenue"))
    )


def compute_rolling_tiers(
    tenants: DataFrame,
    an_enriched: DataFrame,
    date_range: DateRange,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Compute each day's tier as in `compute_trailing_tiers`, plus the previous day's tier."""
    extended_range = date_range.extended_back(LOOKBACK_DAYS)
    daily_totals = daily_revenue(
        an_enriched.filter(extended_range.covers("report_date"))
    )
    date_spine = cross_join_days(active_tenants(tenants), extended_range, "report_date")
    tenant_window = Window.partitionBy("client_id").orderBy("report_date")
    trailing_revenue = F.sum("revenue").over(
        tenant_window.rowsBetween(-LOOKBACK_DAYS, 0)
    )
    return (
        date_spine.join(daily_totals, ["client_id", "report_date"], "left")
        .withColumn("revenue", _revenue_or_zero(trailing_revenue))
        .filter(date_range.covers("report_date"))
        .withColumn("price_tier", prices.tier(F.col("client_id"), F.col("revenue")))
        .select(
            "client_id",
            F.col("report_date").alias("report_day"),
            "revenue",
            "price_tier",
            F.lag("price_tier").over(tenant_window).alias("previous_tier"),
        )
    )


def compute_revenue_breakdown(
    tenants: DataFrame,
    an_enriched: DataFrame,
    report_day: date,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Break down each tenant's trailing revenue and add a tier based on real orders only.

    Billing also includes alert-generated rows (`alert_revenue`) and test or excluded rows
    (`test_revenue`). Tenants whose enriched table is offline are omitted.
    """
    is_real = is_real_in_analytics()
    amount = F.col("order_total")
    revenue_exprs = {
        "revenue": amount,
        "order_revenue": F.when(is_real & is_sale_line(), amount),
        "alert_revenue": F.when(is_real & ~is_sale_line(), amount),
        "test_revenue": F.when(~is_real, amount),
    }
    revenue_totals = (
        an_enriched.filter(
            is_billable() & trailing_window(report_day).covers("report_date")
        )
        .groupBy("client_id")
        .agg(*[F.sum(expr).alias(name) for name, expr in revenue_exprs.items()])
    )
    tenant_id = F.col("client_id")
    return (
        active_tenants(tenants)
        .filter(~is_offline("an_enriched"))
        .join(revenue_totals, "client_id", "left")
        .select(
            "client_id",
            *[
                zero_if_null(name).cast(MONEY_SUM_TYPE).alias(name)
                for name in revenue_exprs
            ],
        )
        .withColumn("price_tier", prices.tier(tenant_id, F.col("revenue")))
        .withColumn("tier_by_orders", prices.tier(tenant_id, F.col("order_revenue")))
    )


def _revenue_or_zero(revenue: Column) -> Column:
    return zero_if_null(F.when(~is_offline("an_enriched"), revenue)).cast(
        MONEY_SUM_TYPE
    )
