"""Queries on the order file drops from the idlist system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.jobs import ingest
from tallyspark.operators import drops
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.sinks.folder import new_run_folder
from tallyspark.sources.schemas import TENANT_DAY_KEY
from tallyspark.sources.tables import Tables

# Snapshot cutoffs, in days before the report day, for the initial load and each incremental batch.
MERGE_DAYS_AGO = (8, 4, 0)


def drop_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest file drops into date partitions and report each snapshot's files and invalid rows."""
    return ingest.load_drops(
        Tables(spark, data_dir)["order_drops"], new_run_folder(spark)
    )


def drop_order_dedup(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Deduplicate the initial file drops and their updates to one row per order and sale date."""
    candidates_df = drops.filter_candidate_rows(
        Tables(spark, data_dir)["order_drops"], period.report_day
    )
    return drops.winners(
        candidates_df,
        ["feed", "snapshot_date", "transaction_id", "bill_email", "is_test"],
    )


def drop_daily_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count total and test orders in the file drops per tenant and sale date."""
    candidates_df = drops.filter_candidate_rows(
        Tables(spark, data_dir)["order_drops"], period.report_day
    )
    return drops.compute_daily_totals(drops.winners(candidates_df, ["feed", "is_test"]))


def drop_ids_in_warehouse(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count warehouse rows of any date that match each day's non-test file drop orders."""
    tables = Tables(spark, data_dir)
    orders_df = drops.winners(
        drops.filter_candidate_rows(tables["order_drops"], period.report_day),
        ["is_test"],
    )
    return drops.count_warehouse_matches(orders_df, tables["wh_orders"]).select(
        *TENANT_DAY_KEY,
        "usable_ids",
        "matched_ids",
        F.col("matched_rows").alias("db_count")
    )


def incremental_drop_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Load the file drop orders, merge later snapshots, and report which daily totals changed."""
    drops_df = Tables(spark, data_dir)["order_drops"]
    output_folder = new_run_folder(spark)
    versions = [
        ingest.merge_drop_snapshots(drops_df, period.days_ago(n), output_folder)
        for n in MERGE_DAYS_AGO
    ]
    return drops.compare_daily_totals(
        drops.compute_daily_totals(versions[0]),
        drops.compute_daily_totals(versions[-1]),
    )


def drop_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving order updates per tenant to size a check's lookahead window."""
    return drops.compute_lateness_distribution(Tables(spark, data_dir)["order_drops"])
