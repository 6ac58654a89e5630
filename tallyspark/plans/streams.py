"""Streaming jobs, run from an empty checkpoint until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.api_counts import select_first_successful_attempts
from tallyspark.operators.drops import RANKING_COLUMNS
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.sinks.folder import new_run_folder
from tallyspark.sources.schemas import ORDER_DAY_KEY
from tallyspark.sources.tables import Tables
from tallyspark.streaming import orders, pages, sync, totals


def stream_drop_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate file drops as they arrive, keeping the highest-ranked row per order."""
    deduplicated_df = orders.keep_drop_orders(
        Tables(spark, data_dir), new_run_folder(spark)
    )
    return deduplicated_df.select(*ORDER_DAY_KEY, *RANKING_COLUMNS)


def stream_sync_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each tenant-day's sync verdict as rows arrive in the warehouse and its replica."""
    return sync.keep_sync_verdicts(Tables(spark, data_dir), new_run_folder(spark))


def stream_replication_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match warehouse loads to the replica and report those not replicated within a day."""
    return orders.keep_replication_pairs(Tables(spark, data_dir), new_run_folder(spark))


def stream_dispute_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily counts and providers of alerts and chargebacks as events arrive."""
    return totals.keep_dispute_counts(Tables(spark, data_dir), new_run_folder(spark))


def stream_feed_silence(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Track the time since the last event for each active tenant and feed."""
    return totals.maintain_feed_states(
        Tables(spark, data_dir), period.yesterday, new_run_folder(spark)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each active tenant's daily billable revenue as enriched rows arrive."""
    return totals.keep_daily_revenue(Tables(spark, data_dir), new_run_folder(spark))


def stream_api_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each API response once on arrival and return each tenant-day's count after retries."""
    return select_first_successful_attempts(
        pages.keep_page_facts(Tables(spark, data_dir), new_run_folder(spark))
    )


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly metrics on failed and throttled calls to each commerce API."""
    return totals.keep_api_health(Tables(spark, data_dir), new_run_folder(spark))
