"""Deduplicate landed API calls into pages and aggregate the pages by request.

A page may be fetched many times; only its latest fetch is used. A paginated request is traversed
from page 1. Traversal completes at the first page marked as last, and stops early at a page that
is missing or unreadable.

Response bodies are reduced to a few metrics during the scan to avoid shuffling them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.json_values import as_count
from tallyspark.functions.sql_text import columns, sql_in, case_by_system
from tallyspark.scope import FLAGGED, NESTED, TOTALS
from tallyspark.sources.api_bodies import (
    API_SPECS,
    ApiSpec,
    classify_call_outcome,
    parse_valid_body,
)
from tallyspark.sources.schemas import SYSTEM_DAY_KEY

ATTEMPT_KEYS = [*SYSTEM_DAY_KEY, "attempt"]
REQUEST_KEYS = [*ATTEMPT_KEYS, "request"]
PAGE_KEYS = [*REQUEST_KEYS, "page_no"]

PAGED_SYSTEMS = (NESTED, TOTALS, FLAGGED)
PAGES_PER_BLOCK = 32_768


def get_latest_fetches(calls: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return one row per page with its fetch count and the `value_columns` of its latest fetch."""
    latest_values = {name: f"max_by({name}, fetch_id)" for name in value_columns}
    return calls.groupBy(PAGE_KEYS).agg(
        *columns(fetch_id="max(fetch_id)", fetches="count(*)", **latest_values)
    )


def validate_pages(calls: DataFrame) -> DataFrame:
    """Return each page with its body and outcome: good, no_answer, http_error or bad_body."""
    classified_calls = calls.withColumn("outcome", classify_call_outcome())
    return get_latest_fetches(
        classified_calls, ["outcome", "http_status", "fetched_at", "body"]
    )


def page_facts(
    calls: DataFrame, systems: Sequence[str], **extra_exprs: str
) -> DataFrame:
    """Return one row per page for the given systems, with the metrics needed for counting.

    Columns:
        good: Whether the page is readable. If false, the other metrics are undefined.
        is_last: Whether this is the final page.
        answered: For a day's first page, whether the API accepted the request.
        entries: The number of entries on the page.
        all_units: The page's contribution to the unfiltered daily count.
        order_units: The page's contribution to the daily count of real orders.
        declared: The total that the page reports for the whole request.

    Args:
        extra_exprs: Additional columns, as SQL expressions like those in `ApiSpec`.
    """

    def per_system_sql(get_expr: Callable[[ApiSpec], str], data_type: str) -> str:
        return f"cast({case_by_system({name: get_expr(API_SPECS[name]) for name in systems})} AS {data_type})"

    metric_exprs = {
        "good": f"{case_by_system({name: f'{name} IS NOT NULL' for name in systems})} IS TRUE",
        "is_last": per_system_sql(
            lambda spec: f"refused OR ({spec.has_more}) IS NOT TRUE", "boolean"
        ),
        "answered": per_system_sql(
            lambda spec: f"NOT refused AND ({spec.is_trusted}) IS TRUE", "boolean"
        ),
        "entries": per_system_sql(
            lambda spec: f"coalesce(array_size({spec.entries}), 0)", "bigint"
        ),
        "all_units": per_system_sql(
            lambda spec: _weighted_entry_count_sql(spec, "true"), "bigint"
        ),
        "order_units": per_system_sql(
            lambda spec: _weighted_entry_count_sql(spec, spec.is_order), "bigint"
        ),
        "declared": per_system_sql(lambda spec: spec.declared, "bigint"),
        **extra_exprs,
    }
    intermediate_columns = {
        "refused": F.expr(per_system_sql(lambda spec: spec.refused, "boolean")),
        "total": as_count(F.expr(per_system_sql(lambda spec: spec.total, "variant"))),
    }
    fetch_metrics = (
        calls.filter(sql_in("crm_name", systems))
        .withColumns({name: parse_valid_body(name) for name in systems})
        .withColumns(intermediate_columns)
        .select(*PAGE_KEYS, "fetch_id", *columns(**metric_exprs))
    )
    return get_latest_fetches(fetch_metrics, list(metric_exprs))


def traverse_pagination(
    pages: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Traverse the pages produced by `page_facts` and return one row per request.

    A page is reachable if every earlier page exists, is readable and indicates a next page. This is
    evaluated first within blocks of consecutive page numbers and then across blocks, so no task has
    to sort all pages of a very long request.

    Columns:
        is_complete, pages_walked, other_pages: Traversal progress.
        entries, all_units, order_units: Sums over the traversed pages.
        answered, declared: Values from page 1; false and null if it is missing or unreadable.
        listed: Total entries on all pages, traversed or not; null unless all are readable.
    """
    sum_columns = ["entries", "all_units", "order_units"]
    block_keys = [*REQUEST_KEYS, "block_no"]
    indexed_pages = pages.selectExpr(
        "*",
        f"floor((page_no - 1L) / {pages_per_block}) AS block_no",
        f"pmod(page_no - 1L, {pages_per_block}) AS place",
        "good AND NOT is_last AS leads_on",
    ).withColumn("reached", _is_reachable(block_keys, "place"))
    block_aggregations = columns(
        leads_on=f"count_if(leads_on AND page_no > 0) = {pages_per_block}",
        is_complete="bool_or(reached AND good AND is_last)",
        pages_walked="count_if(reached AND good)",
        **{
            name: f"sum({name}) FILTER (WHERE reached AND good)" for name in sum_columns
        },
        answered="bool_or(good AND page_no = 1 AND answered)",
        declared="max(declared) FILTER (WHERE good AND page_no = 1)",
        pages="count(*)",
        all_good="bool_and(good)",
        listed="sum(entries)",
    )
    blocks = indexed_pages.groupBy(block_keys).agg(*block_aggregations)

    def sum_reachable_sql(name: str) -> str:
        return f"coalesce(sum({name}) FILTER (WHERE reached), 0)"

    request_aggregations = columns(
        is_complete="bool_or(reached AND is_complete) IS TRUE",
        pages_walked=sum_reachable_sql("pages_walked"),
        other_pages=f"sum(pages) - {sum_reachable_sql('pages_walked')}",
        **{name: sum_reachable_sql(name) for name in sum_columns},
        answered="bool_or(answered) IS TRUE",
        declared="max(declared)",
        listed="CASE WHEN bool_and(all_good) THEN sum(listed) END",
    )
    # Repartition by day so downstream aggregations by attempt and by day reuse the partitioning.
    return (
        blocks.repartition(*SYSTEM_DAY_KEY)
        .withColumn("reached", _is_reachable(REQUEST_KEYS, "block_no"))
        .groupBy(REQUEST_KEYS)
        .agg(*request_aggregations)
    )


def check_pagination(calls: DataFrame) -> DataFrame:
    """Report whether each paginated request landed completely, from first page to last."""
    requests = traverse_pagination(page_facts(calls, PAGED_SYSTEMS))
    return requests.select(
        *REQUEST_KEYS, "is_complete", "pages_walked", "other_pages", "entries"
    )


def _is_reachable(partition_keys: Sequence[str], position: str) -> Column:
    """Check that positions 0 to position - 1 all exist in the partition with `leads_on` true."""
    return F.expr(f"""{position} = count_if(leads_on) OVER (
            PARTITION BY {", ".join(partition_keys)} ORDER BY {position}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")


def _weighted_entry_count_sql(spec: ApiSpec, predicate: str) -> str:
    """Build SQL summing the weights of matching entries, or NULL if the API has no entry weight."""
    if spec.weight is None:
        return "NULL"
    merge_lambda = f"(units, entry) -> units + if({predicate}, {spec.weight}, 0)"
    return f"if(refused, 0, coalesce(aggregate({spec.entries}, 0L, {merge_lambda}), 0))"
