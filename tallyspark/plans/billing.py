"""Queries on revenue, price tiers and subscriptions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs import billing as jobs
from tallyspark.operators import billing, revenue
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.sinks.folder import materialize, new_run_folder
from tallyspark.sources import billing_objects
from tallyspark.sources.tables import Tables


def revenue_report(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the report of payment dates and trailing revenue per subscription."""
    run_folder = new_run_folder(spark)
    accounts = jobs.write_accounts(
        Tables(spark, data_dir), period.report_day, run_folder
    )
    return jobs.write_report(accounts, period.report_day, run_folder)


def board_revenue_sync(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Update revenue, price tier and last payment date on a copy of the account board."""
    tables = Tables(spark, data_dir)
    run_folder = new_run_folder(spark)
    board = jobs.sync_board(
        tables, jobs.write_accounts(tables, period.report_day, run_folder), run_folder
    )
    return board.select(
        "record_id",
        "client_id",
        "revenue",
        "price_tier",
        "last_payment_date",
        "updated",
    )


def board_update_plan(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Preview the board sync: each reported tenant's new values and matching record, if any."""
    tables = Tables(spark, data_dir)
    accounts = billing.accounts(tables, period.report_day)
    return billing.build_board_updates(accounts, tables["board_records"])


def tier_change_feed(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the price changes for subscriptions that are about to renew on the wrong tier."""
    tables = Tables(spark, data_dir)
    run_folder = new_run_folder(spark)
    accounts = jobs.write_accounts(tables, period.report_day, run_folder)
    return billing.tier_changes(
        jobs.review_tiers(tables, accounts, period.report_day, run_folder)
    )


def subscription_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each subscription's status, price and payment dates, and list malformed objects."""
    tables = Tables(spark, data_dir)
    jobs.list_unreadable_objects(tables, new_run_folder(spark))
    return billing_objects.extract_subscription_facts(tables["billing_objects"])


def revenue_price_tiers(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Assign each active tenant a price tier based on its trailing revenue."""
    tables = Tables(spark, data_dir)
    tiers = revenue.compute_trailing_tiers(
        tables["tenants"], tables["an_enriched"], period.report_day
    )
    return tiers.select("client_id", "revenue", "price_tier")


def revenue_composition(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Split billed revenue into orders, alerts and tests to find tiers that rely on the latter."""
    tables = Tables(spark, data_dir)
    return revenue.compute_revenue_breakdown(
        tables["tenants"], tables["an_enriched"], period.report_day
    )


def rolling_revenue_tiers(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each tenant's daily tier to identify tenants crossing or near a tier threshold."""
    tables = Tables(spark, data_dir)
    return revenue.compute_rolling_tiers(
        tables["tenants"], tables["an_enriched"], period.days
    )


def tier_review_outcomes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the reason each reported subscription is repriced or left unchanged."""
    return _build_tier_reviews(Tables(spark, data_dir), period.report_day).select(
        "subscription_id", "client_id", "status", "next_payment_date", "outcome"
    )


def tier_migration_matrix(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the monthly fee impact of moving every paying subscription to its target tier."""
    return billing.build_migration_matrix(
        billing.accounts(Tables(spark, data_dir), period.report_day)
    )


def tier_change_digest(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the notification of applied and withheld tier changes, one row per paragraph."""
    reviews = materialize(
        _build_tier_reviews(Tables(spark, data_dir), period.report_day)
    )
    return billing.tier_notice(reviews, billing.DEFAULT_DAYS_AHEAD, dry_run=False)


def _build_tier_reviews(tables: Tables, report_day: date) -> DataFrame:
    accounts = billing.accounts(tables, report_day)
    return billing.tier_reviews(accounts, tables["board_records"], report_day)
