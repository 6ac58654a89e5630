"""Row-level reconciliation of commerce API records against stored data.

These diffs identify the transactions and lines behind a failed core check. An API may return the
same record on multiple pages or attempts; the latest fetch is kept. Both sides are reduced to one
row per key before the join, and each result row is labeled with the first `problem` that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.functions.logic import all_not_null, is_true, zero_if_null
from tallyspark.operators.frames import get_top_row_per_key
from tallyspark.scope import FLAGGED, TOTALS
from tallyspark.sources.schemas import LINE_KEY

TRANSACTION_KEYS = ["client_id", "transaction_id"]

_STAGING_PROBLEMS = {
    "not_staged": "staged_rows IS NULL",
    "not_in_api": "fetch_id IS NULL",
    "repeated": "staged_rows > 1",
}


def diff_totals_against_staging(
    api_transactions: DataFrame, wh_transactions: DataFrame
) -> DataFrame:
    """Find the totals system's missing, extra, duplicate or mispriced transactions in staging."""
    staged = (
        _current_staged_transactions(wh_transactions, TOTALS)
        .filter(rules.is_order_transaction())
        .groupBy(TRANSACTION_KEYS)
        .agg(F.max("amount").alias("staged_amount"), F.count("*").alias("staged_rows"))
    )
    joined = _get_latest_entries(api_transactions, TRANSACTION_KEYS, "amount").join(
        staged, TRANSACTION_KEYS, "full"
    )
    return _classify_discrepancies(
        joined, **_STAGING_PROBLEMS, amount="amount != staged_amount"
    ).select(
        *TRANSACTION_KEYS,
        "problem",
        F.col("amount").alias("api_amount"),
        "staged_amount",
        _counted("staged_rows"),
    )


def diff_flagged_against_staging(
    api_transactions: DataFrame, wh_transactions: DataFrame
) -> DataFrame:
    """Find the flagged system's missing, extra, duplicate or misclassified transactions in staging.

    A transaction is misclassified if it is an order on only one side.
    """
    staged = (
        _current_staged_transactions(wh_transactions, FLAGGED)
        .groupBy(TRANSACTION_KEYS)
        .agg(F.max("txn_type").alias("txn_type"), F.count("*").alias("staged_rows"))
        .withColumn("staged_as_order", is_true(rules.is_order_transaction()))
    )
    api_latest = _get_latest_entries(api_transactions, TRANSACTION_KEYS, "txn_class")
    joined = api_latest.join(staged, TRANSACTION_KEYS, "full")
    is_type_mismatch = "staged_as_order != (txn_class = 'order')"
    return _classify_discrepancies(
        joined, **_STAGING_PROBLEMS, type=is_type_mismatch
    ).select(
        *TRANSACTION_KEYS, "problem", "txn_class", "txn_type", _counted("staged_rows")
    )


def diff_nested_against_warehouse(
    api_lines: DataFrame, wh_orders: DataFrame
) -> DataFrame:
    """Find the nested system's missing, duplicate, misflagged or mispriced lines in the warehouse.

    A line is misflagged if its test flags differ, so the core check counts it on only one side.
    """
    wh_lines = (
        wh_orders.filter(rules.is_current())
        .groupBy(LINE_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.max("order_total").alias("stored_amount"),
            F.bool_or(is_true(rules.is_confirmed_non_test())).alias("is_counted"),
        )
    )
    api_latest = _get_latest_entries(
        api_lines, LINE_KEY, "sale_date", "is_test", "price"
    )
    discrepancies = _classify_discrepancies(
        api_latest.join(wh_lines, LINE_KEY, "left"),
        not_stored="stored_rows IS NULL",
        repeated="stored_rows > 1",
        test_mark="is_test = is_counted",
        amount="price != stored_amount",
    )
    return discrepancies.select(
        *LINE_KEY,
        "sale_date",
        "problem",
        "is_test",
        "price",
        "stored_amount",
        _counted("stored_rows"),
    )


def _current_staged_transactions(wh_transactions: DataFrame, system: str) -> DataFrame:
    matches_system = F.col("crm_name") == system
    return wh_transactions.filter(
        rules.is_current() & matches_system & all_not_null(*TRANSACTION_KEYS)
    )


def _get_latest_entries(
    entries: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    valid_entries = entries.filter(all_not_null(*keys))
    return get_top_row_per_key(
        valid_entries,
        keys,
        rank=["fetch_id", "entry_no"],
        columns=["fetch_id", *value_cols],
    )


def _classify_discrepancies(df: DataFrame, **conditions: str) -> DataFrame:
    """Return rows matching any SQL condition, with the name of the first match as `problem`."""
    first_match = F.coalesce(
        *[F.when(F.expr(sql), name) for name, sql in conditions.items()]
    )
    return df.withColumn("problem", first_match).filter("problem IS NOT NULL")


def _counted(col_name: str) -> Column:
    return zero_if_null(col_name).alias(col_name)
