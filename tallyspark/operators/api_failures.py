"""Diagnose missing API counts and measure retry effectiveness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.logic import case_when
from tallyspark.functions.sql_text import columns, case_by_system, with_sql_columns
from tallyspark.operators import api_counts
from tallyspark.operators.paging import (
    ATTEMPT_KEYS,
    PAGE_KEYS,
    REQUEST_KEYS,
    traverse_pagination,
)
from tallyspark.scope import IDLIST, TOTALS
from tallyspark.sinks.folder import materialize
from tallyspark.sources.api_bodies import API_SPECS

_FAILURE_REASON_SQL = """
    CASE WHEN request IS NULL THEN 'unusable_answer'
    WHEN good IS NULL THEN 'missing_page'
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status != 200 THEN 'http_error'
    WHEN NOT good THEN 'bad_body'
    WHEN is_refusal THEN 'refused'
    ELSE 'unusable_answer' END"""


def get_failure_reasons(calls: DataFrame) -> DataFrame:
    """Return where and why the last attempt failed for each tenant, system and day without a count.

    The failure is attributed to the day's first failed request, at the page where pagination
    stopped. Later pages are ignored. ID lists are not traversed, so their lowest invalid page is
    reported, if any. A `reason` of 'unusable_answer' means that the response was parsed and was not
    a rejection, but provided no reliable count.
    """
    parsed_pages = api_counts.parse_count_pages(
        calls, http_status="http_status", is_refusal="refused"
    )
    pages = materialize(parsed_pages)
    request_order = case_when(
        "crm_name",
        {name: F.lit([*api.order_requests]) for name, api in API_SPECS.items()},
    )
    expected_requests = (
        api_counts.select_first_successful_attempts(pages)
        .filter(F.col("api_count").isNull())
        .select(*ATTEMPT_KEYS, F.posexplode(request_order).alias("turn", "request"))
    )
    invalid_pages = (
        pages.filter("NOT good")
        .groupBy(REQUEST_KEYS)
        .agg(F.min("page_no").alias("lowest_bad"))
    )
    pagination_started = "(turn > 0 OR answered)"
    requests = with_sql_columns(
        expected_requests.join(traverse_pagination(pages), REQUEST_KEYS, "left").join(
            invalid_pages, REQUEST_KEYS, "left"
        ),
        is_sound=case_by_system(
            {IDLIST: "listed IS NOT NULL", TOTALS: "declared IS NOT NULL"},
            otherwise=f"(is_complete AND {pagination_started}) IS TRUE",
        ),
        page_no=case_by_system(
            {IDLIST: "lowest_bad", TOTALS: "1"},
            otherwise=f"int(if({pagination_started}, coalesce(pages_walked, 0), 0) + 1)",
        ),
    )
    first_failure_exprs = {
        name: f"min_by({name}, turn) FILTER (WHERE NOT is_sound)"
        for name in PAGE_KEYS[-2:]
    }
    first_failures = requests.groupBy(ATTEMPT_KEYS).agg(*columns(**first_failure_exprs))
    return first_failures.join(pages, PAGE_KEYS, "left").select(
        *ATTEMPT_KEYS,
        *columns(reason=_FAILURE_REASON_SQL),
        "request",
        "page_no",
        "http_status",
    )


def compute_retry_yield(daily_counts: DataFrame) -> DataFrame:
    """Count tenant-days by system and first successful attempt (null if no attempt succeeded)."""
    successful_attempt = F.when(F.col("api_count").isNotNull(), F.col("attempt"))
    days_by_attempt = daily_counts.groupBy(
        "crm_name", successful_attempt.alias("answered_by_attempt")
    ).agg(F.count("*").alias("tenant_days"))
    system_window = Window.partitionBy("crm_name")
    running_total = F.sum("tenant_days").over(
        system_window.orderBy(F.asc_nulls_last("answered_by_attempt"))
    )
    return days_by_attempt.withColumn(
        "cumulative_share", running_total / F.sum("tenant_days").over(system_window)
    )
