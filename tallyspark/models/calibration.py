"""Calibrate each tenant's tolerance from its mismatch rate between warehouse and analytics."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import all_not_null, zero_if_null
from tallyspark.functions.tolerance import DEFAULT_TOLERANCE
from tallyspark.sources.schemas import TENANT_DAY_KEY

# Prior weight, in orders, given to the pooled rate when smoothing each tenant's rate.
PRIOR_ORDERS = 1000


def fit(sync_checks: DataFrame, train_end_date: date) -> DataFrame:
    """Estimate each tenant's `fitted_rate` from passing days, shrunk towards the pooled rate."""
    is_training_row = F.col("sync_pass") & (F.col("sale_date") <= train_end_date)
    mismatches = F.sum(F.when(is_training_row, F.col("difference")))
    orders = F.sum(F.when(is_training_row, F.greatest("wh_count", "an_count")))

    complete_checks = sync_checks.filter(all_not_null("wh_count", "an_count"))
    pooled_rate_expr = F.coalesce(
        F.try_divide(mismatches, orders), F.lit(DEFAULT_TOLERANCE.rate)
    )
    pooled_rate = complete_checks.select(pooled_rate_expr).scalar()
    smoothed_rate = (zero_if_null("mismatches") + PRIOR_ORDERS * pooled_rate) / (
        zero_if_null("orders") + PRIOR_ORDERS
    )
    return (
        complete_checks.groupBy("client_id")
        .agg(mismatches.alias("mismatches"), orders.alias("orders"))
        .select("client_id", smoothed_rate.alias("fitted_rate"))
    )


def evaluate_fitted_rates(sync_checks: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each tenant-day's sync check result under both the fitted and default rates."""
    fitted_tolerance = replace(DEFAULT_TOLERANCE, rate=F.col("fitted_rate"))
    warehouse_count = F.col("wh_count")
    analytics_count = F.col("an_count")
    return (
        sync_checks.filter(all_not_null("wh_count", "an_count"))
        .join(rates, "client_id")
        .select(
            *TENANT_DAY_KEY,
            "difference",
            "fitted_rate",
            fitted_tolerance.allowed(
                F.greatest(warehouse_count, analytics_count)
            ).alias("fitted_allowed"),
            fitted_tolerance.agree(warehouse_count, analytics_count).alias(
                "fitted_pass"
            ),
            F.col("sync_pass").alias("default_pass"),
        )
    )
