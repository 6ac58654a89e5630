"""Parse the entries of raw API pages into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_clock_time
from tallyspark.functions.logic import zero_if_null
from tallyspark.functions.sql_text import sql_in
from tallyspark.operators.paging import PAGE_KEYS, get_latest_fetches
from tallyspark.scope import FLAGGED, IDLIST, NESTED, TOTALS
from tallyspark.sources.api_bodies import (
    ANCESTOR_ID,
    API_SPECS,
    IS_TEST_TRANSACTION,
    TRANSACTION_CLASS,
    parse_valid_body,
)
from tallyspark.sources.schemas import MONEY_TYPE

_ORIGIN_COLUMNS = ["client_id", "sale_date", "attempt"]


def extract_idlist_order_ids(calls: DataFrame) -> DataFrame:
    """Return one row per order ID on valid idlist pages, as strings and including duplicates."""
    return _entries(calls, IDLIST, API_SPECS[IDLIST].entries).withColumnRenamed(
        "entry", "order_id"
    )


def totals_transactions(calls: DataFrame) -> DataFrame:
    """Return one row per transaction on valid totals pages. Malformed times and amounts are null."""
    return _entries(calls, TOTALS, API_SPECS[TOTALS].entries).select(
        "fetch_id",
        "entry_no",
        *_ORIGIN_COLUMNS,
        "request",
        F.col("entry.transactionId").alias("transaction_id"),
        F.col("entry.orderId").alias("order_id"),
        strict_clock_time(F.col("entry.dateCreated")).alias("created_at"),
        F.col("entry.totalAmount").try_cast(MONEY_TYPE).alias("amount"),
        F.col("entry.responseType").eqNullSafe("SUCCESS").alias("is_approved"),
    )


def nested_line_items(calls: DataFrame) -> DataFrame:
    """Explode the nested system's orders into line items. An order without items keeps one row."""
    api = API_SPECS[NESTED]
    orders_sql = f"""transform({api.entries}, entry -> named_struct(
        'order_id', entry.order_id,
        'email', entry.customer.email,
        'prices', entry.line_items.price,
        'is_test', {IS_TEST_TRANSACTION}))"""
    entries = _entries(calls, NESTED, orders_sql, api.order_requests)
    line_items = entries.select(
        "*", F.posexplode_outer("entry.prices").alias("position", "price")
    )
    return line_items.select(
        "fetch_id",
        "entry_no",
        (zero_if_null("position") + 1).alias("line_no"),
        *_ORIGIN_COLUMNS,
        "entry.order_id",
        "entry.email",
        F.col("price").try_cast(MONEY_TYPE).alias("price"),
        "entry.is_test",
    )


def flagged_transactions(calls: DataFrame) -> DataFrame:
    """Return one row per transaction on the flagged system's successful pages, with its class."""
    api = API_SPECS[FLAGGED]
    transactions_sql = f"""transform(if({api.refused}, NULL, {api.entries}), entry -> named_struct(
        'transaction_id', entry.transactionId,
        'ancestor_id', {ANCESTOR_ID},
        'txn_class', {TRANSACTION_CLASS}))"""
    return _entries(calls, FLAGGED, transactions_sql).select(
        "fetch_id", "entry_no", *_ORIGIN_COLUMNS, "entry.*"
    )


def _entries(
    calls: DataFrame, system: str, entries_sql: str, requests: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `entries_sql` on each valid page body and explode it into `entry_no` and `entry`.

    Bodies are parsed during the scan, so only the required fields are shuffled when selecting
    each page's latest fetch.
    """
    calls = calls.filter(sql_in("crm_name", [system]))
    if requests:
        calls = calls.filter(sql_in("request", requests))
    parsed_calls = calls.withColumn(system, parse_valid_body(system)).withColumn(
        "entries", F.expr(entries_sql)
    )
    return get_latest_fetches(parsed_calls, ["entries"]).selectExpr(
        *PAGE_KEYS, "fetch_id", "posexplode(entries) AS (entry_no, entry)"
    )
