"""Format verdicts as sorted reports with human-readable column headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import report_date
from tallyspark.functions.text import words
from tallyspark.operators.verdict_reports import build_stage_report
from tallyspark.sources.schemas import TENANT_DAY_KEY

# Display headers for all sheet columns. The system has none, as it appears in the folder name.
COLUMN_HEADERS = {
    "client_id": "Client ID",
    "client_name": "Client Name",
    "report_date": "Date",
    "api_total": "API Total",
    "api_count": "API Count",
    "drop_total": "Blob Count",
    "drop_test": "Test Orders",
    "drop_non_test": "Non-Test Orders",
    "staged_count": "Staged Count",
    "db_count": "DB Count",
    "api_drop_pct": "API→Blob %",
    "drop_db_pct": "Blob→DB %",
    "api_db_pct": "API→DB %",
    "match_pct": "Match %",
    "staged_pct": "Staged Match %",
    "orders_pct": "Orders Match %",
    "wh_count": "Warehouse Orders",
    "an_count": "Analytics Orders",
    "sync_pct": "Warehouse→Analytics %",
    "enriched_count": "Enriched",
    "enriched_pct": "Analytics→Enriched %",
    "status": "Status",
    "error": "Error",
}

CONSOLE_NAME_LENGTH = 20
CONSOLE_DECIMALS = 1


def build_stage_sheet(verdicts: DataFrame) -> DataFrame:
    """Format full verdicts with per-stage counts, sorted by system, tenant and date."""
    sorted_verdicts = verdicts.orderBy("crm_name", *TENANT_DAY_KEY)
    return _apply_headers(
        build_stage_report(sorted_verdicts, with_staging=True), "crm_name"
    )


def build_ratio_sheet(verdicts: DataFrame) -> DataFrame:
    """Format ratio check verdicts with two-decimal percentages, sorted by tenant and date."""
    formatted_columns = {
        name: F.col(name).try_cast("decimal(20,2)")
        for name in verdicts.columns
        if name.endswith("_pct")
    }
    formatted_columns["report_date"] = report_date(F.col("sale_date"))
    return _apply_headers(
        verdicts.orderBy(*TENANT_DAY_KEY).withColumns(formatted_columns)
    )


def format_for_console(report: DataFrame) -> DataFrame:
    """Format a report for the console: truncated names, one-decimal percentages, '-' for null.

    Percentages must be exact or already rounded to `CONSOLE_DECIMALS` to avoid double rounding.
    """

    def format_column(name: str) -> Column:
        if name == "client_name":
            return F.substring(name, 1, CONSOLE_NAME_LENGTH)
        if name.endswith("_pct"):
            return words(F.round(name, CONSOLE_DECIMALS), "%")
        return F.col(name).cast("string")

    return report.select(
        [format_column(name).alias(name) for name in report.columns]
    ).fillna("-")


def _apply_headers(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    headers = {
        name: header for name, header in COLUMN_HEADERS.items() if name in df.columns
    }
    return df.select(*headers, *passthrough_columns).toDF(
        *headers.values(), *passthrough_columns
    )
