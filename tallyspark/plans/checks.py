"""Queries for the individual checks that make up a verdict, and their input tenants and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.tolerance import match_pct, ratio_pct
from tallyspark.operators import alignment, checks, roster, verdict_summaries
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.scope import FLAGGED, IDLIST, NESTED, TOTALS, Scope
from tallyspark.sources.schemas import SYSTEM_DAY_KEY, TENANT_DAY_KEY
from tallyspark.sources.tables import Tables


def tenant_crm_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tenant's commerce systems, with the skip reason for a default run, if any."""
    tables = Tables(spark, data_dir)
    return roster.build_roster(tables["tenants"], tables["crm_credentials"])


def tenant_local_day_bounds(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each active tenant's local day boundaries in New York time, used for API requests."""
    tables = Tables(spark, data_dir)
    active_tenants = roster.active_tenants(tables["tenants"])
    return roster.local_day_bounds(active_tenants, tables["tenant_status"], period.days)


def aligned_source_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each source's count per tenant and day; null means unavailable and 0 means empty."""
    scope = Scope(period.days, period.report_day, systems=None)
    counts = alignment.align_source_counts(
        Tables(spark, data_dir), scope, alignment.ALL_SOURCES
    )
    return counts.select(
        *SYSTEM_DAY_KEY,
        "api_count",
        F.when(F.col("crm_name") == IDLIST, F.col("drop_total")).alias("drop_total"),
        "staged_rows",
        "wh_rows",
        "wh_count",
        "an_count",
        "enriched_count",
    )


def three_way_check(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run the idlist system's core check: API against drops, then drops against the warehouse."""
    return _core_verdicts(Tables(spark, data_dir), period, IDLIST).select(
        *TENANT_DAY_KEY,
        "status",
        "error",
        "step_failed",
        "api_count",
        "drop_total",
        "drop_non_test",
        "db_count",
        match_pct(F.col("api_count"), F.col("db_count")).alias("api_db_pct"),
    )


def two_way_check(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run the core check for the nested and totals systems: API against the warehouse."""
    return _core_verdicts(Tables(spark, data_dir), period, NESTED, TOTALS).select(
        *SYSTEM_DAY_KEY,
        "status",
        "error",
        "api_count",
        "db_count",
        match_pct(F.col("api_count"), F.col("db_count")).alias("api_db_pct"),
    )


def dual_ratio_check(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run the flagged system's core check: two ratios must reach 90% on fully landed days."""
    return _core_verdicts(Tables(spark, data_dir), period, FLAGGED).select(
        *TENANT_DAY_KEY,
        "status",
        "error",
        "api_total",
        "api_count",
        "staged_count",
        "db_count",
        ratio_pct(F.col("staged_count"), F.col("api_total")).alias("staged_pct"),
        ratio_pct(F.col("db_count"), F.col("api_count")).alias("orders_pct"),
    )


def analytics_sync_check(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare distinct real order counts in the warehouse and its replica, per tenant and day."""
    return checks.sync_check(Tables(spark, data_dir), period.days)


def enrichment_check(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare distinct real order counts in the replica and enriched table, per tenant and day."""
    return checks.enrichment_check(Tables(spark, data_dir), period.days)


def worst_sync_tenants(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank the ten tenants with the largest warehouse-to-replica discrepancies in each week."""
    return verdict_summaries.worst_sync_tenants(
        analytics_sync_check(spark, data_dir, period)
    )


def tolerance_rule_comparison(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the strictness of three tolerance rules for low- and high-volume tenants."""
    return verdict_summaries.compare_tolerance_rules(
        analytics_sync_check(spark, data_dir, period)
    )


def _core_verdicts(tables: Tables, period: Period, *systems: str) -> DataFrame:
    return checks.compute_core_verdicts(
        tables, Scope(period.days, period.report_day, systems)
    )
