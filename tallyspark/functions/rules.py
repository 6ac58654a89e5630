"""Row filter predicates. Each references columns of the tables named in its docstring."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.logic import is_true
from tallyspark.functions.text import trim_whitespace

# Sentinel end date that marks the current version of a row.
OPEN_END_DATE = date(9999, 12, 31)

# Placeholders that exporters write to drop files for missing IDs.
PLACEHOLDER_TRANSACTION_IDS = ("", "0", "nan", "none")
PLACEHOLDER_ORDER_IDS = ("", "nan", "None")


def is_active() -> Column:
    """Match `tenants` rows that are active and not deleted. A null flag excludes the row."""
    return F.expr("is_active AND NOT is_deleted")


def is_offline(table: str) -> Column:
    """Match `tenants` rows for which `table` is unavailable, regardless of its contents."""
    return F.expr(f"array_contains(offline_tables, '{table}') IS TRUE")


def is_current() -> Column:
    """Match the current version of each row in a versioned table."""
    return F.expr(f"end_date = DATE '{OPEN_END_DATE}'")


def is_real_in_warehouse() -> Column:
    """Match `wh_orders` rows not flagged as test or excluded. Null flags count as false."""
    return F.expr("is_test IS NOT TRUE AND is_exclude IS NOT TRUE")


def is_raised(flag: str) -> Column:
    """Match `an_orders` or `an_enriched` rows where the integer flag is non-null and non-zero."""
    return F.expr(f"{flag} IS NOT NULL AND {flag} != 0")


def is_real_in_analytics() -> Column:
    """Match `an_orders` or `an_enriched` rows not flagged as test or excluded."""
    return ~(is_raised("is_test") | is_raised("is_exclude"))


def is_confirmed_non_test() -> Column:
    """Match `wh_orders` rows that the source marks as non-test. A null excludes the row."""
    return F.expr("is_test_actual != 'Yes'")


def is_order_transaction() -> Column:
    """Match sales and authorisations in `wh_transactions`."""
    return F.expr("txn_type IN ('SALE', 'AUTHORIZE')")


def is_sale_line() -> Column:
    """Match an order's sale lines in `an_enriched`, excluding its later events."""
    return F.expr("kind = 'sale' AND row_kind = 'order'")


def is_billable() -> Column:
    """Match approved sales in `an_enriched` with a revenue-bearing `row_kind`."""
    return F.expr(
        "kind = 'sale' AND is_approved AND row_kind IN ('order', 'alert_orphan', 'alert_event')"
    )


def has_real_transaction_id() -> Column:
    """Match `order_drops` rows with a non-placeholder transaction ID (trimmed, case-insensitive)."""
    return is_true(
        ~F.lower(trim_whitespace("transaction_id")).isin(*PLACEHOLDER_TRANSACTION_IDS)
    )


def has_usable_order_id() -> Column:
    """Match `order_drops` rows with a non-placeholder order ID (trimmed, case-sensitive)."""
    return is_true(~trim_whitespace("order_id").isin(*PLACEHOLDER_ORDER_IDS))


def is_test_drop() -> Column:
    """Match `order_drops` rows flagged as tests or with 'test' in `bill_email`, ignoring case."""
    return F.expr(
        "(lower(is_test) = 'true' OR contains(lower(bill_email), 'test')) IS TRUE"
    )
