"""Queries on the alert and chargeback feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs import freshness as jobs
from tallyspark.operators import disputes, freshness
from tallyspark.operators.freshness import ALERT, CHARGEBACK
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.sinks.folder import new_run_folder
from tallyspark.sources.tables import Tables


def alert_freshness_report(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each active tenant's alerts and alert providers for the last week."""
    tables = Tables(spark, data_dir)
    output_folder = new_run_folder(spark)
    return jobs.run_feed_check(tables, ALERT, period.yesterday, output_folder)


def chargeback_freshness_report(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each active tenant's chargebacks for the last week, and whether any were received."""
    tables = Tables(spark, data_dir)
    output_folder = new_run_folder(spark)
    return jobs.run_feed_check(tables, CHARGEBACK, period.yesterday, output_folder)


def freshness_digest(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write a notification per feed and return its coverage and volume metrics."""
    return jobs.write_notices(
        Tables(spark, data_dir), period.yesterday, new_run_folder(spark)
    )


def freshness_notices(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build each feed's notification: a summary and a line per tenant with no events all week."""
    end_date = period.yesterday
    return freshness.notices(_feed_reach(Tables(spark, data_dir), end_date), end_date)


def silent_feed_tenants(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List active tenants with no events from a feed in the last 3 or 7 days, for follow-up."""
    return freshness.silent_tenants(
        _feed_reach(Tables(spark, data_dir), period.yesterday)
    )


def dispute_feed_gaps(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find gaps of three or more days in each tenant's feeds."""
    tables = Tables(spark, data_dir)
    return freshness.find_feed_gaps(
        tables["tenants"], tables["dispute_events"], period.closed_days
    )


def dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's weekly alert and chargeback rates relative to approved orders."""
    tables = Tables(spark, data_dir)
    return disputes.compute_weekly_rates(
        tables["tenants"], tables["wh_orders"], tables["dispute_events"]
    )


def alert_chargeback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each chargeback to a preceding alert, if any, with provider and lead time in days."""
    return disputes.match_preceding_alerts(Tables(spark, data_dir)["dispute_events"])


def duplicate_dispute_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts and chargebacks that were delivered more than once under different IDs."""
    return disputes.find_duplicate_cases(Tables(spark, data_dir)["dispute_events"])


def dispute_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's arrival lag distribution to assess freshness check reliability."""
    return disputes.compute_arrival_lag_distribution(
        Tables(spark, data_dir)["dispute_events"]
    )


def _feed_reach(tables: Tables, end_date: date) -> DataFrame:
    return freshness.feed_reach(tables["tenants"], tables["dispute_events"], end_date)
