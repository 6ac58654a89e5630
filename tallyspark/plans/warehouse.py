"""Queries on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs import maintenance
from tallyspark.operators import history, lineage, sampling, stores
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.scope import DEFAULT_TRAILING_DAYS, DateRange
from tallyspark.sinks.folder import new_run_folder
from tallyspark.sources.tables import Tables


def publish_current_orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a clean snapshot with the current version of every order line."""
    return maintenance.publish_snapshot(Tables(spark, data_dir), new_run_folder(spark))


def count_daily_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current orders per tenant and day under the three definitions used by the checks."""
    return stores.warehouse_daily_counts(Tables(spark, data_dir)["wh_orders"])


def count_daily_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged transactions and their orders per tenant, system and day."""
    return stores.staging_daily_counts(Tables(spark, data_dir)["wh_transactions"])


def audit_version_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with an invalid version history, which distort counts of current rows."""
    return history.find_invalid_versions(Tables(spark, data_dir)["wh_orders"])


def find_duplicate_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with duplicate order lines, separating repeated loads from isolated duplicates."""
    return history.find_duplicate_loads(Tables(spark, data_dir)["wh_orders"])


def compute_count_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's count with its value as of one, three and seven days after the sale."""
    return history.compute_restatements(Tables(spark, data_dir)["wh_orders"])


def volume_anomaly_days(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Detect missing and duplicate loads using only warehouse order volume."""
    tables = Tables(spark, data_dir)
    date_range = DateRange.ending(period.report_day, DEFAULT_TRAILING_DAYS)
    return history.detect_volume_anomalies(
        tables["tenants"], tables["wh_orders"], date_range
    )


def sample_orders_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five orders per tenant and week for manual review."""
    return sampling.sample_weekly_orders(Tables(spark, data_dir)["wh_orders"])


def find_root_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every rebill and retry back to its root order."""
    return lineage.find_root_ancestors(Tables(spark, data_dir)["wh_orders"])


def find_linked_test_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged orders linked to test orders by lineage or billing email."""
    tables = Tables(spark, data_dir)
    return lineage.group_linked_orders(tables["wh_orders"], tables["order_drops"])
