"""Reconciliation checks per tenant and day.

A commerce system's *core check* reconciles its order counts from the API to the warehouse. The
*full verdict* also covers the two downstream stages: the analytics copy and the enriched table.
ERROR means that a count needed by the core check is unavailable, FAIL that counts do not match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.sql_text import case_by_system, with_sql_columns
from tallyspark.functions.tolerance import (
    DEFAULT_TOLERANCE,
    MIN_RATIO_PCT,
    Tolerance,
    abs_difference,
    strict_greatest,
    match_pct,
    ratio_pct,
)
from tallyspark.operators import stores
from tallyspark.operators.alignment import (
    ANALYTICS,
    API,
    DROPS,
    STAGING,
    WAREHOUSE,
    WAREHOUSE_ORDERS,
    CountSource,
    align_source_counts,
    null_if_offline,
)
from tallyspark.operators.frames import cross_join_days
from tallyspark.operators.roster import active_tenants, filter_tables_by_systems
from tallyspark.scope import FLAGGED, IDLIST, NESTED, SYSTEMS, TOTALS, DateRange, Scope
from tallyspark.sources.schemas import SYSTEM_DAY_KEY, TENANT_DAY_KEY
from tallyspark.sources.tables import Tables

PASS = "PASS"
FAIL = "FAIL"
ERROR = "ERROR"

# Error messages and the failed step's label, as they appear in reports.
NO_API_ORDERS = "Failed to fetch CRM order count"
NO_API_TRANSACTIONS = "Failed to fetch CRM transaction count"
NO_DROPS = "Failed to fetch blob data"
NO_WAREHOUSE_COUNT = "Failed to fetch database order count"
NO_WAREHOUSE_COUNTS = "Failed to fetch database counts"
API_VS_DROPS_STEP = "API vs Blob"

VERDICT_COLUMNS = [
    *SYSTEM_DAY_KEY,
    "status",
    "core_status",
    "error",
    "api_count",
    "drop_total",
    "drop_non_test",
    "db_count",
    "wh_count",
    "an_count",
    "enriched_count",
    "sync_pass",
    "enrichment_pass",
]
_REPORT_COLUMNS = ["client_name", "step_failed", "api_total", "staged_count"]

_ORDER_STORES = {
    "wh_orders": ("wh_count", stores.real_warehouse_orders),
    "an_orders": ("an_count", stores.real_analytics_orders),
    "an_enriched": ("enriched_count", stores.real_enriched_orders),
}

# The counts that a core check may report in addition to the API counts.
_METRIC_COLUMNS = ("drop_total", "drop_non_test", "staged_count", "db_count")


@dataclass(frozen=True)
class CoreCheck:
    """Rules for reconciling one system's order counts from the API to the warehouse.

    Conditions are SQL expressions over the metric columns and those from `_comparison_columns`.

    Attributes:
        sources: The count sources required in addition to the API.
        figures: Maps each reported metric to the aligned count column that supplies it.
        errors: Maps each ERROR condition to its message, in evaluation order.
        passes: The condition for a PASS.
    """

    sources: Sequence[CountSource]
    figures: Mapping[str, str]
    errors: Mapping[str, str]
    passes: str

    @property
    def error(self) -> str:
        branches = (
            f"WHEN {condition} THEN '{message}'"
            for condition, message in self.errors.items()
        )
        return f"CASE {' '.join(branches)} END"


_TWO_WAY_ERRORS = {
    "api_count IS NULL": NO_API_ORDERS,
    "db_count IS NULL": NO_WAREHOUSE_COUNT,
}

CORE_CHECKS = {
    # Compare the API with drops and, only if that passes, non-test drops with the warehouse.
    IDLIST: CoreCheck(
        sources=[DROPS],
        figures={
            "drop_total": "drop_total",
            "drop_non_test": "drop_non_test",
            "db_count": "matched_rows",
        },
        errors={
            "api_count IS NULL": NO_API_ORDERS,
            "drop_total IS NULL": NO_DROPS,
            "db_count IS NULL AND NOT drops_fall_short": NO_WAREHOUSE_COUNT,
        },
        passes="NOT drops_fall_short AND counts_agree",
    ),
    # Compare the API count with the warehouse count that has the same grain.
    NESTED: CoreCheck(
        sources=[WAREHOUSE],
        figures={"db_count": "wh_non_test_rows"},
        errors=_TWO_WAY_ERRORS,
        passes="counts_agree",
    ),
    TOTALS: CoreCheck(
        sources=[STAGING],
        figures={"db_count": "staged_orders"},
        errors=_TWO_WAY_ERRORS,
        passes="counts_agree",
    ),
    # Compare all transactions with staging, and the orders among them with the orders table.
    FLAGGED: CoreCheck(
        sources=[STAGING, WAREHOUSE],
        figures={"staged_count": "staged_rows", "db_count": "wh_rows"},
        errors={
            "api_count IS NULL": NO_API_TRANSACTIONS,
            "staged_count IS NULL OR db_count IS NULL": NO_WAREHOUSE_COUNTS,
        },
        passes=f"least(staged_pct, orders_pct) >= {MIN_RATIO_PCT}",
    ),
}


def status_sql(error_condition: str, pass_condition: str) -> str:
    return f"CASE WHEN {error_condition} THEN '{ERROR}' WHEN {pass_condition} THEN '{PASS}' ELSE '{FAIL}' END"


def compute_core_verdicts(
    tables: Tables, scope: Scope, extra_sources: Sequence[CountSource] = ()
) -> DataFrame:
    """Run each system's core check per tenant and day in scope. Metrics are null on ERROR rows."""
    checks = {system: CORE_CHECKS[system] for system in scope.supported_systems}
    sources = [API, *(source for check in checks.values() for source in check.sources)]
    counts = align_source_counts(tables, scope, [*sources, *extra_sources])

    metric_exprs = {
        name: case_by_system(
            {system: c.figures.get(name, "NULL") for system, c in checks.items()}
        )
        for name in _METRIC_COLUMNS
    }
    metrics = with_sql_columns(
        counts, **{name: f"bigint({expr})" for name, expr in metric_exprs.items()}
    )
    comparisons = _comparison_columns(scope.tolerance)

    # Unsupported systems cannot be queried, so they get the same error as a missing API count.
    error_expr = case_by_system(
        {name: c.error for name, c in checks.items()}, f"'{NO_API_ORDERS}'"
    )
    pass_condition = case_by_system(
        {name: c.passes for name, c in checks.items()}, "false"
    )
    verdicts = with_sql_columns(
        with_sql_columns(metrics.withColumns(comparisons), error=error_expr),
        status=status_sql("error IS NOT NULL", pass_condition),
        step_failed=f"if(error IS NULL AND drops_fall_short, '{API_VS_DROPS_STEP}', NULL)",
        **_null_unless(
            "error IS NULL", "api_total", "api_count", "drop_total", "staged_count"
        ),
        **_null_unless(
            "error IS NULL AND NOT drops_fall_short", "drop_non_test", "db_count"
        ),
    )
    return verdicts.drop(*comparisons)


def compute_full_verdicts(tables: Tables, scope: Scope) -> DataFrame:
    """Compute the verdict per tenant and day for all systems in scope, in a single query plan.

    A day passes if its core, sync and enrichment checks all pass. An unavailable analytics table is
    a FAIL, not an ERROR. The result has `VERDICT_COLUMNS` plus the columns that reports need.
    """
    if scope.supported_systems != SYSTEMS:
        tables = filter_tables_by_systems(
            tables, scope.supported_systems, _ORDER_STORES
        )
    warehouse = F.col("wh_count")
    analytics = F.col("an_count")
    enriched = F.col("enriched_count")
    downstream_checks = {
        "sync_pass": scope.tolerance.agree(warehouse, analytics),
        "enrichment_pass": scope.tolerance.agree(analytics, enriched),
    }
    core_verdicts = compute_core_verdicts(tables, scope, [WAREHOUSE_ORDERS, ANALYTICS])
    all_passed = f"core_status = '{PASS}' AND sync_pass AND enrichment_pass"
    verdicts = with_sql_columns(
        core_verdicts.withColumnRenamed("status", "core_status").withColumns(
            downstream_checks
        ),
        status=status_sql("error IS NOT NULL", all_passed),
        **_null_unless(
            "error IS NULL",
            "wh_count",
            "an_count",
            "enriched_count",
            *downstream_checks,
        ),
    )
    return verdicts.select(*VERDICT_COLUMNS, *_REPORT_COLUMNS)


def sync_check(
    tables: Tables, days: DateRange, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare warehouse and analytics order counts per active tenant and day."""
    return _compare_store_counts(
        tables, days, "wh_orders", "an_orders", "sync_pass", tolerance
    )


def enrichment_check(
    tables: Tables, days: DateRange, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare analytics and enriched order counts per active tenant and day."""
    return _compare_store_counts(
        tables, days, "an_orders", "an_enriched", "enrichment_pass", tolerance
    )


def _compare_store_counts(
    tables: Tables,
    days: DateRange,
    source: str,
    target: str,
    result_col: str,
    tolerance: Tolerance,
) -> DataFrame:
    store_specs = {table: _ORDER_STORES[table] for table in (source, target)}
    counts = stores.count_distinct_orders_by_day(
        **{
            count_col: filter_orders(tables[table].filter(days.covers("date_of_sale")))
            for table, (count_col, filter_orders) in store_specs.items()
        }
    )
    tenant_days = cross_join_days(active_tenants(tables["tenants"]), days)
    aligned = tenant_days.join(counts, TENANT_DAY_KEY, "left").select(
        *TENANT_DAY_KEY,
        *[
            null_if_offline(count_col, table).alias(count_col)
            for table, (count_col, _) in store_specs.items()
        ],
    )
    source_count, target_count = (
        F.col(count_col) for count_col, _ in store_specs.values()
    )
    return aligned.withColumns(
        {
            "difference": abs_difference(source_count, target_count),
            "allowed": tolerance.allowed(strict_greatest(source_count, target_count)),
            "match_pct": match_pct(source_count, target_count),
            result_col: tolerance.agree(source_count, target_count),
        }
    )


def _comparison_columns(tolerance: Tolerance) -> dict[str, Column]:
    api_count = F.col("api_count")
    drop_total = F.col("drop_total")
    db_count = F.col("db_count")
    return {
        "drops_fall_short": drop_total.isNotNull()
        & ~tolerance.keeps_up(api_count, drop_total),
        # Where there are drops, the warehouse is loaded from them rather than from the API.
        "counts_agree": tolerance.agree(
            F.coalesce("drop_non_test", api_count), db_count
        ),
        "staged_pct": ratio_pct(F.col("staged_count"), F.col("api_total")),
        "orders_pct": ratio_pct(db_count, api_count),
    }


def _null_unless(condition: str, *col_names: str) -> dict[str, str]:
    return {name: f"if({condition}, {name}, NULL)" for name in col_names}
