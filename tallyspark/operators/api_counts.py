"""Compute the order counts reported by each commerce system's API, per tenant and day.

A null count means that the API returned no usable response. A count of 0 is a valid result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.sql_text import columns, sql_in, case_by_system
from tallyspark.operators.frames import salted_join
from tallyspark.operators.paging import ATTEMPT_KEYS, page_facts, traverse_pagination
from tallyspark.scope import DEFAULT_RETRIES, FLAGGED, IDLIST, NESTED, SYSTEMS, TOTALS
from tallyspark.sinks.folder import materialize
from tallyspark.sources.api_bodies import API_SPECS, ID_LIST_CAP
from tallyspark.sources.schemas import SYSTEM_DAY_KEY

_DAY_ATTEMPT_KEYS = ["client_id", "sale_date", "attempt"]
_IS_HALF_DAY = f"crm_name = '{IDLIST}' AND request IN ('AM', 'PM')"


def parse_count_pages(
    calls: DataFrame, systems: Sequence[str] = SYSTEMS, **extra_columns: str
) -> DataFrame:
    """Extract the `page_facts` needed for counting, for all systems in one pass over the calls.

    Half-day requests overlap, so their pages also keep `half_day_ids` for deduplication.
    """
    # Keep pages that do not contribute to a count, since they record that the attempt was made,
    # but null out their bodies to skip parsing.
    pruned_calls = calls.withColumn(
        "body", F.when(is_needed_for_count(), F.col("body"))
    )
    if IDLIST in systems:
        extra_columns["half_day_ids"] = (
            f"if({_IS_HALF_DAY}, {API_SPECS[IDLIST].entries}, NULL)"
        )
    return page_facts(pruned_calls, systems, **extra_columns).drop("fetches")


def parse_and_materialize_pages(
    calls: DataFrame, systems: Sequence[str] = SYSTEMS
) -> DataFrame:
    """Run `parse_count_pages`, materializing the result if the idlist count will reread it."""
    pages = parse_count_pages(calls, systems)
    return materialize(pages) if IDLIST in systems else pages


def count_orders_per_attempt(
    pages: DataFrame, systems: Sequence[str] = SYSTEMS, id_cap: int = ID_LIST_CAP
) -> DataFrame:
    """Return `api_count` and its component metrics per tenant, system, day and attempt."""
    requests = traverse_pagination(pages.filter(sql_in("crm_name", systems)))

    def pagination_complete_sql(system: str) -> str:
        all_complete = (
            f"count_if(is_complete) = {len(API_SPECS[system].order_requests)}"
        )
        return f"{day_answered_sql(system)} AND {all_complete}"

    pagination_complete = case_by_system(
        {name: pagination_complete_sql(name) for name in (NESTED, FLAGGED)}
    )
    metrics = columns(
        full_length=_request_value_sql("FULL", "listed"),
        am_length=_request_value_sql("AM", "listed"),
        pm_length=_request_value_sql("PM", "listed"),
        sale_count=_request_value_sql("SALE", "declared"),
        authorize_count=_request_value_sql("AUTHORIZE", "declared"),
        api_total=f"CASE WHEN {pagination_complete} THEN sum(all_units) END",
        order_units=f"CASE WHEN {pagination_complete} THEN sum(order_units) END",
    )
    attempts = requests.groupBy(ATTEMPT_KEYS).agg(*metrics)
    if IDLIST in systems:
        attempts = attempts.join(
            _distinct_half_day_ids(pages, id_cap), ATTEMPT_KEYS, "left"
        )

    count_exprs = {
        IDLIST: f"""
            CASE WHEN full_length < {id_cap} THEN full_length
            WHEN full_length + am_length + pm_length IS NOT NULL THEN coalesce(distinct_ids, 0) END
            """,
        TOTALS: "try_add(sale_count, authorize_count)",
        NESTED: "order_units",
        FLAGGED: "order_units",
    }
    api_count = case_by_system({name: count_exprs[name] for name in systems})
    return attempts.withColumn("api_count", F.expr(f"cast({api_count} AS bigint)"))


def idlist_counts(calls: DataFrame, id_cap: int = ID_LIST_CAP) -> DataFrame:
    """Count the IDs in the full-day list, or the distinct half-day IDs if that list hit the cap.

    `half_capped` indicates that a half-day list also hit the cap, so the count may be too low.
    """
    was_split = f"(full_length >= {id_cap}) IS TRUE"
    is_half_capped = (
        f"api_count IS NOT NULL AND greatest(am_length, pm_length) >= {id_cap}"
    )
    return _system_attempt_counts(calls, IDLIST, id_cap).select(
        *_DAY_ATTEMPT_KEYS,
        "full_length",
        *columns(was_split=was_split, half_capped=f"{was_split} AND {is_half_capped}"),
        "api_count",
    )


def totals_counts(calls: DataFrame) -> DataFrame:
    """Return the reported sale and authorisation counts and their sum (null if either is null)."""
    counts = _system_attempt_counts(calls, TOTALS)
    return counts.select(
        *_DAY_ATTEMPT_KEYS, "sale_count", "authorize_count", "api_count"
    )


def nested_counts(calls: DataFrame) -> DataFrame:
    """Count daily line items including (`api_total`) and excluding (`api_count`) test orders."""
    return _system_attempt_counts(calls, NESTED).select(
        *_DAY_ATTEMPT_KEYS, "api_total", "api_count"
    )


def flagged_counts(calls: DataFrame) -> DataFrame:
    """Count daily transactions (`api_total`), split into orders (`api_count`) and exclusions."""
    return _system_attempt_counts(calls, FLAGGED).selectExpr(
        *_DAY_ATTEMPT_KEYS,
        "api_total",
        "api_total - api_count AS excluded_count",
        "api_count",
    )


def daily_counts(
    calls: DataFrame, systems: Sequence[str] = SYSTEMS, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Parse the raw API calls and apply `select_first_successful_attempts`."""
    return select_first_successful_attempts(
        parse_and_materialize_pages(calls, systems), systems, retries
    )


def select_first_successful_attempts(
    pages: DataFrame, systems: Sequence[str] = SYSTEMS, retries: int = DEFAULT_RETRIES
) -> DataFrame:
    """Return the first successful attempt per tenant, system and day, or the last if all failed."""
    attempts = count_orders_per_attempt(
        pages.filter(f"attempt BETWEEN 0 AND {retries}"), systems
    )
    success_filter = "FILTER (WHERE api_count IS NOT NULL)"
    aggregations = columns(
        attempt=f"coalesce(min(attempt) {success_filter}, max(attempt))",
        attempts_landed="count(*)",
        api_count=f"min_by(api_count, attempt) {success_filter}",
        api_total=case_by_system(
            {FLAGGED: f"min_by(api_total, attempt) {success_filter}"}
        ),
    )
    return attempts.groupBy(SYSTEM_DAY_KEY).agg(*aggregations)


def is_needed_for_count() -> Column:
    """Match order requests in `api_pages`. For totals, only page 1 is needed for the count."""
    predicates = {
        name: sql_in("request", api.order_requests) for name, api in API_SPECS.items()
    }
    predicates[TOTALS] += " AND page_no = 1"
    return F.expr(case_by_system(predicates))


def day_answered_sql(system: str) -> str:
    """Return a SQL aggregate over a day's traversed requests, true if the first was answered."""
    return (
        f"{_request_value_sql(API_SPECS[system].order_requests[0], 'answered')} IS TRUE"
    )


def _request_value_sql(request: str, column: str) -> str:
    return f"max({column}) FILTER (WHERE request = '{request}')"


def _system_attempt_counts(
    calls: DataFrame, system: str, id_cap: int = ID_LIST_CAP
) -> DataFrame:
    return count_orders_per_attempt(
        parse_and_materialize_pages(calls, [system]), [system], id_cap
    )


def _distinct_half_day_ids(pages: DataFrame, id_cap: int) -> DataFrame:
    """Count distinct half-day IDs, exploding them only where the full-day list hit the cap."""
    full_lists = pages.filter(f"crm_name = '{IDLIST}' AND request = 'FULL'").groupBy(
        ATTEMPT_KEYS
    )
    capped_attempts = full_lists.agg(F.sum("entries").alias("listed")).filter(
        F.col("listed") >= id_cap
    )
    half_day_pages = salted_join(
        pages.filter(_IS_HALF_DAY), capped_attempts, ATTEMPT_KEYS, "fetch_id", "semi"
    )
    order_ids = half_day_pages.selectExpr(
        *ATTEMPT_KEYS, "explode(half_day_ids) AS order_id"
    )
    return order_ids.groupBy(ATTEMPT_KEYS).agg(
        *columns(distinct_ids="count(DISTINCT order_id)")
    )
