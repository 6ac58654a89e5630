"""Queries on the raw responses landed from the commerce APIs."""

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs import ingest
from tallyspark.operators import api_counts, api_failures, paging
from tallyspark.scope import FLAGGED, NESTED, TOTALS
from tallyspark.sinks.folder import new_run_folder
from tallyspark.sources.tables import Tables


def api_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each page's latest fetch, quarantine malformed pages and return per-page outcomes."""
    pages = ingest.load_pages(_read_api_pages(spark, data_dir), new_run_folder(spark))
    return pages.select(*paging.PAGE_KEYS, "fetch_id", "fetches", "outcome")


def api_paging_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each request's pagination can be followed and whether it is complete."""
    return paging.check_pagination(_read_api_pages(spark, data_dir))


def idlist_api_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each attempt's orders from id lists, using half-day requests if the list is capped."""
    return api_counts.idlist_counts(_read_api_pages(spark, data_dir))


def totals_api_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each attempt's reported totals, distinguishing empty days from failed calls."""
    return api_counts.totals_counts(_read_api_pages(spark, data_dir))


def nested_api_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each attempt's line items, both including and excluding test orders."""
    return api_counts.nested_counts(_read_api_pages(spark, data_dir))


def flagged_api_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each attempt's total transactions and order transactions."""
    return api_counts.flagged_counts(_read_api_pages(spark, data_dir))


def api_retry_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count per tenant and day after up to two retries."""
    return api_counts.daily_counts(_read_api_pages(spark, data_dir))


def api_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days recovered by each retry per system, to help tune the retry limit."""
    return api_failures.compute_retry_yield(
        api_counts.daily_counts(_read_api_pages(spark, data_dir))
    )


def api_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last attempt's failing page and reason for each day without an API count."""
    return api_failures.get_failure_reasons(_read_api_pages(spark, data_dir))


def totals_api_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the totals system's transactions as typed rows."""
    return ingest.load_entries(
        _read_api_pages(spark, data_dir), TOTALS, new_run_folder(spark)
    )


def nested_api_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nested system's orders at the warehouse's grain, one row per line item."""
    return ingest.load_entries(
        _read_api_pages(spark, data_dir), NESTED, new_run_folder(spark)
    )


def flagged_api_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flagged system's transactions, classified as orders or post-sale events."""
    return ingest.load_entries(
        _read_api_pages(spark, data_dir), FLAGGED, new_run_folder(spark)
    )


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["api_pages"]
