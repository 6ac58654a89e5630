"""Format verdicts as human-readable reports and notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import REPORT_DATE_STRFTIME, report_date
from tallyspark.functions.text import empty_as_null, words
from tallyspark.functions.tolerance import (
    abs_difference,
    rounded_match_pct,
    rounded_pct,
)
from tallyspark.operators.checks import ERROR, PASS
from tallyspark.operators.verdict_summaries import status_counts
from tallyspark.scope import FLAGGED, IDLIST, DateRange
from tallyspark.sources.schemas import SYSTEM_DAY_KEY

# Character limit for a chat notification.
MAX_MESSAGE_LENGTH = 4000

_BULLET = "\n  • "
_MIN_ENTRY_LENGTH = len(f"{_BULLET}01/01/2000 — ")


def build_stage_report(
    verdicts: DataFrame, with_staging: bool = False, decimals: int = 2
) -> DataFrame:
    """Report full verdicts with per-stage counts and stage-to-stage match percentages.

    Args:
        with_staging: Include the staging ratio, which is only checked for the flagged system.
        decimals: Decimal places for the percentages, which are rounded once from the raw counts.
    """
    api_count = F.col("api_count")
    drop_total = F.col("drop_total")
    non_test = F.col("drop_non_test")
    db_count = F.col("db_count")
    an_count = F.col("an_count")
    drop_db_pct = rounded_match_pct(non_test, db_count, decimals)
    staging_cols = [
        "api_total",
        "staged_count",
        _staged_pct(decimals).alias("staged_pct"),
    ]
    return verdicts.select(
        *SYSTEM_DAY_KEY,
        report_date(F.col("sale_date")).alias("report_date"),
        "client_name",
        *(staging_cols if with_staging else []),
        "api_count",
        "drop_total",
        (drop_total - non_test).alias("drop_test"),
        "drop_non_test",
        "db_count",
        "wh_count",
        "an_count",
        "enriched_count",
        F.when(api_count != 0, rounded_pct(drop_total, api_count, decimals)).alias(
            "api_drop_pct"
        ),
        F.when(non_test + db_count > 0, drop_db_pct).alias("drop_db_pct"),
        _api_to_warehouse_pct(decimals).alias("api_db_pct"),
        rounded_match_pct(F.col("wh_count"), an_count, decimals).alias("sync_pct"),
        rounded_match_pct(an_count, F.col("enriched_count"), decimals).alias(
            "enriched_pct"
        ),
        "status",
        "error",
    )


def format_failure_lines(verdicts: DataFrame) -> DataFrame:
    """Format one line of text per non-passing day, numbered within each tenant and system."""
    date_window = Window.partitionBy("client_id", "crm_name").orderBy("sale_date")
    return verdicts.filter(F.col("status") != PASS).select(
        *SYSTEM_DAY_KEY,
        "client_name",
        F.row_number().over(date_window).alias("line_no"),
        words(report_date(F.col("sale_date")), " — ", _failure_description()).alias(
            "line"
        ),
    )


def build_digests(
    verdicts: DataFrame, date_range: DateRange, max_length: int = MAX_MESSAGE_LENGTH
) -> DataFrame:
    """Build one notification per system, listing failures by tenant or reporting none.

    `verdicts` is read twice, so it should be materialized first to avoid recomputation.
    """
    per_tenant = verdicts.groupBy("crm_name", "client_id").agg(*status_counts())
    totals = per_tenant.groupBy("crm_name").agg(
        F.count("*").alias("tenants"),
        F.count_if(F.col("failed") + F.col("errors") > 0).alias("affected"),
        F.sum("failed").alias("failed"),
        F.sum("errors").alias("errors"),
    )
    start, end = (
        day.strftime(REPORT_DATE_STRFTIME) for day in (date_range.start, date_range.end)
    )
    heading = F.format_string(
        f"<b>Weekly verification — %s</b>\nRange: {start} → {end}\n", "crm_name"
    )
    success_text = F.format_string(
        f"All clear ✅ — %d client(s) × {len(date_range)} day(s), 0 failures, 0 errors",
        "tenants",
    )
    failure_text = F.format_string(
        "Failures: %d | Errors: %d | Clients affected: %d%s",
        "failed",
        "errors",
        "affected",
        "list",
    )
    message = F.concat(
        heading, F.when(F.col("affected") == 0, success_text).otherwise(failure_text)
    )
    return totals.join(
        _build_failure_lists(verdicts, max_length), "crm_name", "left"
    ).select(
        "crm_name",
        F.substring(message, 1, max_length).alias("message"),
        (F.length(message) > max_length).alias("was_cut"),
    )


def _build_failure_lists(verdicts: DataFrame, max_length: int) -> DataFrame:
    """Build a capped failure list per system, which exceeds `max_length` if entries were omitted.

    The number of collected entries is bounded by what could fit, regardless of the failure count.
    """
    client_name = F.coalesce(empty_as_null(F.col("client_name")), F.lit("?"))
    heading = words("\n\n<b>", client_name, "</b> (", F.col("client_id"), "):")
    entry = words(
        F.when(F.col("line_no") == 1, heading).otherwise(""), _BULLET, F.col("line")
    )
    position = F.row_number().over(
        Window.partitionBy("crm_name").orderBy("client_id", "line_no")
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", "entry")))
    return (
        format_failure_lines(verdicts)
        .select("crm_name", entry.alias("entry"), position.alias("place"))
        .filter(F.col("place") <= max_length // _MIN_ENTRY_LENGTH + 1)
        .groupBy("crm_name")
        .agg(F.array_join(sorted_entries["entry"], "").alias("list"))
    )


def _staged_pct(decimals: int = 2) -> Column:
    return rounded_pct(F.col("staged_count"), F.col("api_total"), decimals)


def _api_to_warehouse_pct(decimals: int = 2) -> Column:
    api_count = F.col("api_count")
    db_count = F.col("db_count")
    flagged_pct = F.when(
        F.col("crm_name") == FLAGGED, rounded_pct(db_count, api_count, decimals)
    )
    return flagged_pct.otherwise(rounded_match_pct(api_count, db_count, decimals))


def _failure_description() -> Column:
    """Describe a day's failure using the message format for its system's core check."""
    system = F.col("crm_name")
    db_count = F.col("db_count")
    api_db_pct = _format_pct(_api_to_warehouse_pct())
    dual_ratio_text = F.format_string(
        "API total %d → staged %d (%s%%), API orders %d → orders %d (%s%%)",
        "api_total",
        "staged_count",
        _format_pct(_staged_pct()),
        "api_count",
        db_count,
        api_db_pct,
    )
    three_way_text = F.format_string(
        "API %d, blob %d (non-test %d), DB %d (Δ%d)",
        "api_count",
        "drop_total",
        "drop_non_test",
        db_count,
        abs_difference(F.col("drop_non_test"), db_count),
    )
    two_way_text = F.format_string(
        "API %d vs DB %d (Δ%d, %s%%)",
        "api_count",
        db_count,
        abs_difference(F.col("api_count"), db_count),
        api_db_pct,
    )
    return (
        F.when(F.col("status") == ERROR, F.format_string("ERROR: %s", "error"))
        .when(system == FLAGGED, dual_ratio_text)
        .when(db_count.isNull(), F.format_string("API %d — FAIL", "api_count"))
        .when(system == IDLIST, three_way_text)
        .otherwise(two_way_text)
    )


def _format_pct(pct: Column) -> Column:
    """Strip one trailing zero from a two-decimal percentage: 87.50 -> 87.5, 100.00 -> 100.0."""
    return F.regexp_replace(pct.cast("string"), "0$", "")
