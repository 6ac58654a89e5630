"""Quick checks, per commerce system, that the warehouse has at least 90% of the API count.

These are more lenient than the core checks. Only the first attempt is used, and pages read before
a pagination failure still count; a day is an ERROR only if its first page failed or a table is
offline. A surplus in the warehouse always passes.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_clock_time
from tallyspark.functions.logic import all_not_null, is_true
from tallyspark.functions.sql_text import columns, sql_in, with_sql_columns
from tallyspark.functions.tolerance import MIN_RATIO_PCT, ratio_pct
from tallyspark.operators.alignment import (
    STAGING,
    WAREHOUSE,
    CountSource,
    align_source_counts,
)
from tallyspark.operators.api_counts import day_answered_sql
from tallyspark.operators.checks import status_sql
from tallyspark.operators.frames import union_by_name
from tallyspark.operators.paging import REQUEST_KEYS, page_facts, traverse_pagination
from tallyspark.operators.roster import get_enrolled_tenants, local_day_bounds
from tallyspark.scope import FLAGGED, NESTED, TOTALS, Scope
from tallyspark.sinks.folder import materialize
from tallyspark.sources.api_bodies import API_SPECS
from tallyspark.sources.schemas import TENANT_DAY_KEY
from tallyspark.sources.tables import Tables


def local_day_ratio(tables: Tables, scope: Scope) -> DataFrame:
    """Totals system: compare transactions created in the tenant's local day with all order rows."""
    sources = [CountSource(_local_day_counts, TENANT_DAY_KEY), WAREHOUSE]
    counts = align_source_counts(tables, replace(scope, systems=(TOTALS,)), sources)
    return _evaluate_ratios(
        counts,
        figures={"api_count": "order_units", "db_count": "wh_rows"},
        ratios={"match_pct": ("db_count", "api_count")},
    )


def line_item_ratio(tables: Tables, scope: Scope) -> DataFrame:
    """Nested system: compare non-test line items with order rows explicitly marked non-test."""
    sources = [CountSource(_paginated_counts, TENANT_DAY_KEY), WAREHOUSE]
    counts = align_source_counts(tables, replace(scope, systems=(NESTED,)), sources)
    return _evaluate_ratios(
        counts,
        figures={"api_count": "order_units", "db_count": "wh_non_test_rows"},
        ratios={"match_pct": ("db_count", "api_count")},
    )


def dual_ratio(tables: Tables, scope: Scope) -> DataFrame:
    """Flagged system: compare all transactions with staging, and real orders with order rows."""
    sources = [CountSource(_paginated_counts, TENANT_DAY_KEY), WAREHOUSE, STAGING]
    counts = align_source_counts(tables, replace(scope, systems=(FLAGGED,)), sources)
    return _evaluate_ratios(
        counts,
        figures={
            "api_total": "all_units",
            "api_count": "order_units",
            "staged_count": "staged_rows",
            "db_count": "wh_rows",
        },
        ratios={
            "staged_pct": ("staged_count", "api_total"),
            "orders_pct": ("db_count", "api_count"),
        },
    )


RATIO_CHECKS = {TOTALS: local_day_ratio, NESTED: line_item_ratio, FLAGGED: dual_ratio}


def _evaluate_ratios(
    counts: DataFrame, figures: dict[str, str], ratios: dict[str, tuple[str, str]]
) -> DataFrame:
    """Alias the count columns in `figures` and pass days where every ratio meets the threshold."""
    has_counts = is_true("answered") & all_not_null(*figures.values())
    report = counts.select(
        *TENANT_DAY_KEY,
        "client_name",
        *[
            F.when(has_counts, F.col(count_column)).alias(name)
            for name, count_column in figures.items()
        ],
    ).withColumns(
        {
            name: ratio_pct(F.col(numerator), F.col(denominator))
            for name, (numerator, denominator) in ratios.items()
        }
    )
    pass_condition = " AND ".join(f"{name} >= {MIN_RATIO_PCT}" for name in ratios)
    return with_sql_columns(
        report, status=status_sql("api_count IS NULL", pass_condition)
    )


def _first_attempt_calls(tables: Tables, system: str) -> DataFrame:
    is_order_request = sql_in("request", API_SPECS[system].order_requests)
    return tables["api_pages"].filter(f"attempt = 0 AND {is_order_request}")


def _paginated_counts(tables: Tables, scope: Scope) -> DataFrame:
    (system,) = scope.systems
    calls = _first_attempt_calls(tables, system).filter(scope.days.covers("sale_date"))
    aggregations = columns(
        answered=day_answered_sql(system),
        all_units="sum(all_units)",
        order_units="sum(order_units)",
    )
    return (
        traverse_pagination(page_facts(calls, [system]))
        .groupBy(*TENANT_DAY_KEY)
        .agg(*aggregations)
    )


def _local_day_counts(tables: Tables, scope: Scope) -> DataFrame:
    """Count transactions on traversed pages by local creation date rather than requested date."""
    # Every time zone is within two days of the API's, so filter out other timestamps at scan time.
    lower_bound = scope.days.start - timedelta(days=2)
    upper_bound = scope.days.end + timedelta(days=3)
    created_expr = f"filter({API_SPECS[TOTALS].entries}.dateCreated, at -> at >= '{lower_bound}' AND at < '{upper_bound}')"
    # Both traversal and counting read the pages; materialize them to avoid parsing bodies twice.
    pages = materialize(
        page_facts(_first_attempt_calls(tables, TOTALS), [TOTALS], created=created_expr)
    )
    traversals = traverse_pagination(pages).select(*REQUEST_KEYS, "pages_walked")
    counts_per_second = (
        pages.join(traversals, REQUEST_KEYS)
        .filter(F.col("page_no").between(1, F.col("pages_walked")))
        .select("client_id", F.explode("created").alias("created"))
        .groupBy("client_id", strict_clock_time(F.col("created")).alias("created_at"))
        .agg(F.count("*").alias("transactions"))
        .withColumn("api_date", F.col("created_at").cast("date"))
    )

    # A local day overlaps about two dates in the API time zone. Explode those dates to turn the
    # range join into an equi-join.
    tenants = get_enrolled_tenants(tables["tenants"], tables["crm_credentials"], scope)
    api_dates = F.sequence(F.col("start_at").cast("date"), F.col("end_at").cast("date"))
    day_bounds = local_day_bounds(tenants, tables["tenant_status"], scope.days)
    bounds_by_api_date = day_bounds.withColumn("api_date", F.explode(api_dates))
    local_day_transactions = (
        counts_per_second.join(bounds_by_api_date, ["client_id", "api_date"])
        .filter(F.col("created_at").between(F.col("start_at"), F.col("end_at")))
        .select(*TENANT_DAY_KEY, "transactions")
    )
    first_pages = pages.filter(F.col("good") & (F.col("page_no") == 1))
    combined = union_by_name(
        local_day_transactions,
        first_pages.select(*TENANT_DAY_KEY, "request", "answered"),
    )
    return combined.groupBy(*TENANT_DAY_KEY).agg(
        *columns(
            answered=day_answered_sql(TOTALS),
            order_units="coalesce(sum(transactions), 0)",
        )
    )
