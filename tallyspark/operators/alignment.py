"""Join order counts from all sources into one row per tenant, system and day.

Each source is aggregated to that grain first, so the joins process only a few rows per tenant
regardless of order volume. Throughout, null means that a source is unavailable and 0 means that it
is available but empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import zero_if_null
from tallyspark.functions.rules import is_offline
from tallyspark.operators import api_counts, drops, sketches, stores
from tallyspark.operators.roster import filter_tables_by_systems, tenant_days
from tallyspark.scope import IDLIST, Scope
from tallyspark.sources.schemas import SYSTEM_DAY_KEY, TENANT_DAY_KEY
from tallyspark.sources.tables import Tables

# Table override that supplies materialized `parse_count_pages` output, to avoid parsing it again.
PAGE_FACTS = "page_facts"

_ROW_COUNT_COLUMNS = ["wh_rows", "wh_non_test_rows"]


@dataclass(frozen=True, eq=False)
class CountSource:
    """A source of daily order counts.

    Attributes:
        daily_counts: Computes the counts for the days in scope.
        keys: The grain of those counts, used as the join key.
        table_of_count: Maps count columns to their database tables. On a day without rows, a mapped
            count is 0 unless its table is offline, and an unmapped count is null.
        includes: A cheaper source whose counts this source also provides.
    """

    daily_counts: Callable[[Tables, Scope], DataFrame]
    keys: list[str]
    table_of_count: dict[str, str] = field(default_factory=dict)
    includes: CountSource | None = None


def null_if_offline(count_col: str, table: str) -> Column:
    """Return a left-joined count, with 0 for unmatched rows and null if the table is offline."""
    return F.when(~is_offline(table), zero_if_null(count_col))


def align_source_counts(
    tables: Tables, scope: Scope, sources: Sequence[CountSource]
) -> DataFrame:
    """Left-join counts onto every tenant, system and day in scope. Other sources are not read."""
    tables = tables.of_tenant(scope.tenant)
    aligned = tenant_days(tables["tenants"], tables["crm_credentials"], scope)
    redundant_sources = {source.includes for source in sources}
    required_sources = [
        source for source in dict.fromkeys(sources) if source not in redundant_sources
    ]
    masked_counts = {}
    # Join sources of the same grain consecutively so they reuse the same partitioning.
    for source in sorted(required_sources, key=lambda source: len(source.keys)):
        aligned = aligned.join(source.daily_counts(tables, scope), source.keys, "left")
        for count_col, table in source.table_of_count.items():
            masked_counts[count_col] = null_if_offline(count_col, table)
    return aligned.withColumns(masked_counts).drop("offline_tables")


def _api_counts(tables: Tables, scope: Scope) -> DataFrame:
    systems = scope.supported_systems
    in_scope = scope.days.covers("sale_date")
    if PAGE_FACTS in tables.overrides:
        pages = tables[PAGE_FACTS].filter(in_scope)
    else:
        calls = tables["api_pages"].filter(
            in_scope & F.col("attempt").between(0, scope.retries)
        )
        pages = api_counts.parse_and_materialize_pages(calls, systems)
    counts = api_counts.select_first_successful_attempts(pages, systems, scope.retries)
    return counts.select(*SYSTEM_DAY_KEY, "api_count", "api_total")


def _drop_counts(tables: Tables, scope: Scope) -> DataFrame:
    order_drops = drops.filter_by_sale_date(tables["order_drops"], scope.days)
    # IDs can match on any date, so the full history is scanned. The Bloom filter limits the shuffle
    # to likely matches.
    history = filter_tables_by_systems(tables, [IDLIST], ["wh_orders"])["wh_orders"]
    filtered_history = sketches.prefilter_with_bloom(history, order_drops)
    candidates = drops.filter_candidate_rows(order_drops, scope.report_day)
    counts = drops.count_warehouse_matches(
        drops.winners(candidates, ["is_test"]), filtered_history
    )
    return counts.select(*TENANT_DAY_KEY, "drop_total", "drop_non_test", "matched_rows")


def _staging_counts(tables: Tables, scope: Scope) -> DataFrame:
    staged = stores.filter_staged_by_date(tables["wh_transactions"], scope.days)
    return stores.staging_daily_counts(staged).select(
        *SYSTEM_DAY_KEY,
        F.col("row_count").alias("staged_rows"),
        F.col("order_rows").alias("staged_orders"),
    )


def _warehouse_row_counts(tables: Tables, scope: Scope) -> DataFrame:
    orders = tables["wh_orders"].filter(scope.days.covers("date_of_sale"))
    return stores.warehouse_row_counts(orders).toDF(
        *TENANT_DAY_KEY, *_ROW_COUNT_COLUMNS
    )


def _warehouse_order_counts(tables: Tables, scope: Scope) -> DataFrame:
    orders = tables["wh_orders"].filter(scope.days.covers("date_of_sale"))
    return stores.warehouse_daily_counts(orders).toDF(
        *TENANT_DAY_KEY, *_ROW_COUNT_COLUMNS, "wh_count"
    )


def _analytics_counts(tables: Tables, scope: Scope) -> DataFrame:
    in_scope = scope.days.covers("date_of_sale")
    return stores.count_distinct_orders_by_day(
        an_count=stores.real_analytics_orders(tables["an_orders"].filter(in_scope)),
        enriched_count=stores.real_enriched_orders(
            tables["an_enriched"].filter(in_scope)
        ),
    )


API = CountSource(_api_counts, SYSTEM_DAY_KEY)
DROPS = CountSource(_drop_counts, TENANT_DAY_KEY, {"matched_rows": "wh_orders"})
STAGING = CountSource(
    _staging_counts,
    SYSTEM_DAY_KEY,
    dict.fromkeys(["staged_rows", "staged_orders"], "wh_transactions"),
)
WAREHOUSE = CountSource(
    _warehouse_row_counts,
    TENANT_DAY_KEY,
    dict.fromkeys(_ROW_COUNT_COLUMNS, "wh_orders"),
)
WAREHOUSE_ORDERS = CountSource(
    _warehouse_order_counts,
    TENANT_DAY_KEY,
    dict.fromkeys([*_ROW_COUNT_COLUMNS, "wh_count"], "wh_orders"),
    includes=WAREHOUSE,
)
ANALYTICS = CountSource(
    _analytics_counts,
    TENANT_DAY_KEY,
    {"an_count": "an_orders", "enriched_count": "an_enriched"},
)
ALL_SOURCES = (API, DROPS, STAGING, WAREHOUSE_ORDERS, ANALYTICS)
