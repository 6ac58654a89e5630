"""Verification runs and the reports derived from the trailing run.

If `results_folder` points to a trailing run's persisted results, a report reads no input tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyspark.jobs import verification as jobs
from tallyspark.models import failure_causes
from tallyspark.operators import (
    flags,
    sheets,
    steps,
    verdict_reports,
    verdict_summaries,
)
from tallyspark.operators.checks import VERDICT_COLUMNS, compute_full_verdicts
from tallyspark.operators.frames import union_by_name
from tallyspark.operators.roster import find_first_inactive_tenant
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.scope import (
    DEMO_TENANTS,
    FLAGGED,
    NESTED,
    SYSTEMS,
    TOTALS,
    DateRange,
    Scope,
)
from tallyspark.sinks.folder import Folder, materialize, new_run_folder
from tallyspark.sinks.table import create_empty_df
from tallyspark.sources.tables import Tables

# A backfill starts with a quick pass, without retries, that skips the period's last days. A full
# pass then covers the recent days, overlapping the quick pass by a week.
QUICK_PASS_SKIPS = 17
FULL_PASS_DAYS = 23

# The largest tenant is rechecked over a two-week range that starts before the trailing window.
LARGEST_TENANT = 10013
SPOT_CHECK_DAYS = 14
SPOT_CHECK_ENDS_DAYS_AGO = 23

_REPORT_ROW = """
    run_no int, client_id bigint, crm_name string, sale_date date, status string, error string,
    api_count bigint, db_count bigint, wh_count bigint, an_count bigint, enriched_count bigint"""


def trailing_verification_run(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile every active tenant's last 30 days from the API through to the enriched table."""
    verdicts_df = jobs.run_trailing(
        Tables(spark, data_dir), period.trailing, new_run_folder(spark)
    )
    return verdicts_df.select(*VERDICT_COLUMNS)


def daily_verification_run(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Verify yesterday's data for all active tenants, without retries, and update their flags."""
    verdicts_df = jobs.run_daily(
        Tables(spark, data_dir), period.daily, new_run_folder(spark)
    )
    return verdicts_df.select(*VERDICT_COLUMNS, "is_verified")


def verify_all_systems(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run trailing verification for all systems and return each system's totals and exit code."""
    return jobs.run_scheduled(
        Tables(spark, data_dir), period.trailing, new_run_folder(spark)
    )


def backfill_date_ranges(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Backfill date ranges sequentially into one table; later runs overwrite overlapping days."""
    tables = Tables(spark, data_dir)
    output_folder = new_run_folder(spark)
    quick_scope = replace(
        period.trailing, days=period.without_last(QUICK_PASS_SKIPS), retries=0
    )
    full_scope = replace(
        period.trailing, days=DateRange.before(period.report_day, FULL_PASS_DAYS)
    )
    jobs.run_backfill(tables, quick_scope, output_folder, run_no=1)
    return jobs.run_backfill(tables, full_scope, output_folder, run_no=2)


def spot_check_tenants(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    tenant: int = LARGEST_TENANT,
) -> DataFrame:
    """Spot-check individual tenants after the trailing run, writing a separate report per run.

    Run 1 covers the full trailing scope, run 2 an earlier two weeks for one tenant, and run 3 the
    first inactive tenant, if any. Run 4 targets a demo account, so it produces no report.
    """
    tables = Tables(spark, data_dir)
    output_folder = new_run_folder(spark)
    trailing_scope = period.trailing
    spot_check_range = DateRange.ending(
        period.days_ago(SPOT_CHECK_ENDS_DAYS_AGO), SPOT_CHECK_DAYS
    )
    inactive_tenant = find_first_inactive_tenant(
        tables["tenants"], tables["crm_credentials"], SYSTEMS
    )
    jobs.run_report(tables, trailing_scope, output_folder, run_no=1)
    jobs.run_report(
        tables,
        replace(trailing_scope, tenant=tenant, days=spot_check_range),
        output_folder,
        run_no=2,
    )
    if inactive_tenant is not None:
        jobs.run_report(
            tables,
            replace(trailing_scope, tenant=inactive_tenant),
            output_folder,
            run_no=3,
        )
    jobs.run_report(
        tables, replace(trailing_scope, tenant=DEMO_TENANTS[0]), output_folder, run_no=4
    )
    empty_df = create_empty_df(spark, StructType.fromDDL(_REPORT_ROW))
    return union_by_name(empty_df, *jobs.read_reports(output_folder)).select(
        empty_df.columns
    )


def update_verified_flags(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Apply yesterday's verdicts to the status table and return each flag's old and new value."""
    tables = Tables(spark, data_dir)
    output_folder = new_run_folder(spark)
    return jobs.update_flags(
        tables,
        jobs.run_daily(tables, period.daily, output_folder, dry_run=True),
        output_folder,
    )


def verify_local_day_ratio(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check that the warehouse has 90% of the totals system's transactions for each local day."""
    return _run_ratio_check(spark, data_dir, TOTALS, period)


def verify_line_item_ratio(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check that the warehouse has 90% of the nested system's non-test line items for each day."""
    return _run_ratio_check(spark, data_dir, NESTED, period)


def verify_dual_ratio(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check that the flagged system has 90% of its transactions staged and 90% of orders loaded."""
    return _run_ratio_check(spark, data_dir, FLAGGED, period)


def verdict_tally(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Count passed, failed and errored days per tenant, per system and overall."""
    return verdict_summaries.rollup_verdicts(
        _get_trailing_verdicts(spark, data_dir, period, results_folder)
    )


def export_verification_csv(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Export the trailing run as one CSV report per system and return the exported rows."""
    verdicts_df = materialize(
        _get_trailing_verdicts(spark, data_dir, period, results_folder)
    )
    jobs.write_stage_export(verdicts_df, period.trailing, new_run_folder(spark))
    return verdict_reports.build_stage_report(verdicts_df).drop("sale_date")


def format_verification_console_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Format the trailing run for console output, with one compact row per tenant and day."""
    verdicts_df = _get_trailing_verdicts(spark, data_dir, period, results_folder)
    report_df = verdict_reports.build_stage_report(
        verdicts_df, decimals=sheets.CONSOLE_DECIMALS
    )
    return sheets.format_for_console(report_df.drop("sale_date"))


def trace_verification_steps(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Return every comparison behind the trailing verdicts, with its difference and threshold."""
    return steps.build_step_trace(
        _get_trailing_verdicts(spark, data_dir, period, results_folder)
    )


def summarize_daily_system_health(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Count verdicts per system and day, and flag days when many tenants did not pass."""
    return verdict_summaries.summarize_daily_health(
        _get_trailing_verdicts(spark, data_dir, period, results_folder)
    )


def get_latest_tenant_verdicts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Return whether all of a tenant's systems passed on the latest day; ERROR is not a pass."""
    verdicts_df = _get_trailing_verdicts(spark, data_dir, period, results_folder)
    return flags.get_latest_flags(verdicts_df)


def format_failure_digest_lines(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Format one digest line for each day that did not pass."""
    verdicts_df = _get_trailing_verdicts(spark, data_dir, period, results_folder)
    return verdict_reports.format_failure_lines(verdicts_df).drop("client_name")


def write_verification_digest(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Write one digest of the trailing run per system and report which were truncated."""
    verdicts_df = materialize(
        _get_trailing_verdicts(spark, data_dir, period, results_folder)
    )
    digests_df = materialize(
        verdict_reports.build_digests(verdicts_df, period.trailing.days)
    )
    jobs.write_digests(digests_df, period.trailing, new_run_folder(spark))
    return digests_df


def find_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Group consecutive non-passing days into incidents and flag those that are ongoing."""
    verdicts_df = _get_trailing_verdicts(spark, data_dir, period, results_folder)
    return verdict_summaries.find_incidents(verdicts_df, period.trailing.days.end)


def cluster_failures_by_cause(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    results_folder: Folder | None = None,
) -> DataFrame:
    """Cluster failed days by failure pattern and suggest a root cause."""
    diagnoses_df = failure_causes.diagnose(
        _get_trailing_verdicts(spark, data_dir, period, results_folder)
    )
    return failure_causes.with_cluster_sizes(materialize(diagnoses_df))


def _get_trailing_verdicts(
    spark: SparkSession, data_dir: str, period: Period, results_folder: Folder | None
) -> DataFrame:
    if results_folder:
        return jobs.read_verdicts(results_folder, period.trailing)
    return compute_full_verdicts(Tables(spark, data_dir), period.trailing)


def _run_ratio_check(
    spark: SparkSession, data_dir: str, system: str, period: Period
) -> DataFrame:
    scope = Scope(period.closed_days, period.report_day)
    verdicts_df = jobs.run_ratio_check(
        Tables(spark, data_dir), system, scope, new_run_folder(spark)
    )
    return verdicts_df.drop("client_name")
