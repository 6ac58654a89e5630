"""Aggregate verdicts into counts, incidents and rankings. Inputs have one row per tenant day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.exit_codes import CRASHED, FINDINGS, OK, INVALID_ARGUMENTS
from tallyspark.functions.dates import week_start
from tallyspark.functions.logic import all_not_null, case_when, is_true
from tallyspark.functions.tolerance import MIN_RATIO_PCT, match_pct, ratio_pct
from tallyspark.operators.checks import ERROR, FAIL, PASS
from tallyspark.operators.frames import build_placeholder_rows, union_by_name

FLAT_MATCH_PCT = 99

# A day is flagged as an outage if it affects at least this many tenants and that count exceeds the
# system's daily mean by more than this many (Poisson) standard deviations.
OUTAGE_MIN_TENANTS = 3
OUTAGE_Z_THRESHOLD = 3


def status_counts() -> list[Column]:
    """Return aggregate expressions that count verdicts as `passed`, `failed` and `errors`."""
    aliases = {PASS: "passed", FAIL: "failed", ERROR: "errors"}
    return [
        F.count_if(F.col("status") == status).alias(name)
        for status, name in aliases.items()
    ]


def rollup_verdicts(verdicts: DataFrame) -> DataFrame:
    """Count verdicts per tenant and system, per system, and overall."""
    # A rollup of empty input has no rows, so add a null-status row to guarantee a grand total.
    with_placeholder = union_by_name(
        verdicts, build_placeholder_rows(verdicts, status=[None])
    )
    level = case_when(F.grouping_id(), {0: "tenant", 1: "system"}, "all")
    return (
        with_placeholder.rollup("crm_name", "client_id")
        .agg(level.alias("level"), *status_counts())
        .filter((F.col("level") == "all") | F.col("crm_name").isNotNull())
        .select("level", "crm_name", "client_id", "passed", "failed", "errors")
        .withColumn("needs_attention", _has_failures_or_errors())
    )


def summarize_system_outcomes(
    verdicts: DataFrame,
    enrolled_tenants: DataFrame,
    systems: Sequence[str],
    crashed_systems: Sequence[str] = (),
) -> DataFrame:
    """Return one row per given system, with its exit code and the overall run result.

    Args:
        enrolled_tenants: The tenants of each system, including those excluded from the run.
        crashed_systems: Systems whose check did not run to completion.
    """
    combined = union_by_name(
        verdicts.select("crm_name", "client_id", "status"),
        enrolled_tenants.select("crm_name", F.lit(True).alias("has_tenants")),
        build_placeholder_rows(verdicts, crm_name=systems),
    )
    per_tenant = combined.groupBy("crm_name", "client_id").agg(
        *status_counts(), F.bool_or("has_tenants").alias("has_tenants")
    )
    per_system = per_tenant.groupBy("crm_name").agg(
        F.count("client_id").alias("tenant_count"),
        *[F.sum(name).alias(name) for name in ("passed", "failed", "errors")],
        F.count_if(_has_failures_or_errors()).alias("tenants_affected"),
        is_true(F.bool_or("has_tenants")).alias("has_tenants"),
    )
    exit_code = (
        F.when(F.col("crm_name").isin(*crashed_systems), CRASHED)
        .when(~F.col("has_tenants"), INVALID_ARGUMENTS)
        .when(_has_failures_or_errors(), FINDINGS)
        .otherwise(OK)
    )
    # An unpartitioned window is safe here because there is only one row per system.
    max_exit_code = F.max("exit_code").over(Window.partitionBy())
    return (
        per_system.withColumn("exit_code", exit_code)
        .withColumn(
            "run_result", F.when(max_exit_code == OK, "SUCCESS").otherwise("UNSTABLE")
        )
        .drop("has_tenants")
    )


def find_incidents(verdicts: DataFrame, end_date: date) -> DataFrame:
    """Group consecutive non-passing days into incidents, per tenant and system."""
    date_window = Window.partitionBy("client_id", "crm_name").orderBy("sale_date")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    island_id = F.date_sub("sale_date", F.row_number().over(date_window))
    return (
        verdicts.filter(F.col("status") != PASS)
        .withColumn("run", island_id)
        .groupBy("client_id", "crm_name", "run")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count_if(F.col("status") == FAIL).alias("failed_days"),
            F.count_if(F.col("status") == ERROR).alias("error_days"),
            (F.max("sale_date") == end_date).alias("is_open"),
        )
        .drop("run")
    )


def summarize_daily_health(verdicts: DataFrame) -> DataFrame:
    """Count verdicts per system and day, flagging significant spikes in failures and errors.

    A spike suggests a system outage or a failed load rather than tenant-specific problems.
    """
    observed = F.col("failed") + F.col("errors")
    baseline = F.col("usual_bad")
    is_outage = (observed > baseline + OUTAGE_Z_THRESHOLD * F.sqrt(baseline)) & (
        observed >= OUTAGE_MIN_TENANTS
    )
    return (
        verdicts.groupBy("crm_name", "sale_date")
        .agg(*status_counts())
        .withColumn("usual_bad", F.avg(observed).over(Window.partitionBy("crm_name")))
        .withColumn("is_shared", is_outage)
    )


def worst_sync_tenants(sync_checks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top tenants by order count difference on days failing the sync check."""
    weekly_totals = (
        sync_checks.filter(~F.col("sync_pass") & F.col("difference").isNotNull())
        .groupBy(week_start(F.col("sale_date")).alias("week_start"), "client_id")
        .agg(F.count("*").alias("failed_days"), F.sum("difference").alias("orders_off"))
    )
    # Spark applies the limit in every task before the shuffle, so no task processes a whole week.
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("orders_off"), "client_id"
    )
    return (
        weekly_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("week_start", "place", "client_id", "failed_days", "orders_off")
    )


def compare_tolerance_rules(sync_checks: DataFrame) -> DataFrame:
    """Count days failing the adaptive, flat and ratio rules, by order of magnitude of volume."""
    wh_count = F.col("wh_count")
    an_count = F.col("an_count")
    volume = F.greatest(wh_count, an_count)
    magnitude = F.pow(10, F.length(volume.cast("string")) - 1).cast("bigint")
    return (
        sync_checks.filter(all_not_null("wh_count", "an_count"))
        .groupBy(F.when(volume == 0, 0).otherwise(magnitude).alias("volume_floor"))
        .agg(
            F.count("*").alias("tenant_days"),
            F.count_if(~F.col("sync_pass")).alias("adaptive_fails"),
            F.count_if(match_pct(wh_count, an_count) < FLAT_MATCH_PCT).alias(
                "flat_fails"
            ),
            F.count_if(ratio_pct(an_count, wh_count) < MIN_RATIO_PCT).alias(
                "ratio_fails"
            ),
        )
    )


def _has_failures_or_errors() -> Column:
    return F.col("failed") + F.col("errors") > 0
