"""Response schemas and parsing rules for the four commerce APIs.

Rules are Spark SQL expressions. Page-level rules read the parsed body from a column named after
the source system. Transaction-level rules read `entry`, which is a column or a lambda argument.
Fields whose JSON type varies between responses are declared as `variant`.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.json_values import is_json_object, parse_object
from tallyspark.scope import FLAGGED, IDLIST, NESTED, TOTALS

# API limits: IDs per idlist response, and entries per nested or totals page.
ID_LIST_CAP = 50_000
PAGE_SIZE = 200

# Warehouse row count for a nested transaction: one per line item, with a minimum of one.
LINE_COUNT = "greatest(array_size(entry.line_items), 1)"

# A nested transaction is a test if any line's flag has one of these JSON values, or if it has a
# test email address.
IS_TEST_TRANSACTION = """(
    exists(
        entry.line_items,
        line -> to_json(line.is_test) IN ('true', '1', '1.0', '"true"', '"True"', '"1"'))
    OR contains(lower(entry.customer.email), 'test')) IS TRUE"""

# Parent transaction ID in the flagged API, which returns '' or numeric 0 if there is no parent.
ANCESTOR_ID = """
    CASE WHEN to_json(entry.originalTransactionId) NOT IN ('""', '0', '0.0')
    THEN try_cast(entry.originalTransactionId AS string) END"""

# Transaction type in the flagged API, which returns 'Unassigned' for an unset source.
TRANSACTION_CLASS = f"""
    CASE
        WHEN entry.alertSource != 'Unassigned' THEN 'alert'
        WHEN entry.application = 'Visa Fraud (TC40)' THEN 'fraud_notice'
        WHEN (entry.refundSource != 'Unassigned' OR entry.refunded) IS TRUE
            AND {ANCESTOR_ID} IS NOT NULL THEN 'refund'
        WHEN entry.chargedBack AND entry.success IS NOT TRUE THEN 'chargeback'
        ELSE 'order'
    END"""


@dataclass(frozen=True)
class ApiSpec:
    """Parsing and pagination rules for one commerce API.

    Attributes:
        body_schema: Schema of the response body, limited to the fields in use.
        order_requests: Requests that together return a day's orders, initial request first.
        entries: The array of records on a page.
        refused: Whether the page reports an error, in which case its records are ignored.
        total: The variant field with the total entry count across all pages of the request.
        has_more: Whether another page follows, unless `refused`. May reference `total` as a number.
        is_trusted: Whether a day's first page is a reliable response, unless `refused`.
        declared: The count the page reports for its request. May reference `total` and `refused`.
        weight: An entry's contribution to the daily count.
        is_order: Whether the entry also contributes to the daily count of real orders.
    """

    body_schema: str
    order_requests: tuple[str, ...]
    entries: str
    refused: str = "false"
    total: str = "cast(NULL AS variant)"
    has_more: str = f"page_no * {PAGE_SIZE}L < total"
    is_trusted: str = "true"
    declared: str = "NULL"
    weight: str | None = None
    is_order: str = "true"


API_SPECS = {
    IDLIST: ApiSpec(
        body_schema="order_id array<string>",
        order_requests=("FULL", "AM", "PM"),
        entries="idlist.order_id",
    ),
    TOTALS: ApiSpec(
        body_schema="""
            result string,
            message struct<
                totalResults: variant,
                data: array<struct<
                    transactionId: string, orderId: string, dateCreated: string,
                    totalAmount: string, responseType: string>>>""",
        order_requests=("SALE", "AUTHORIZE"),
        entries="totals.message.data",
        refused="totals.result <=> 'ERROR'",
        total="totals.message.totalResults",
        # On a day without transactions the message is a string, which the declared schema skips.
        declared="""
            CASE WHEN total IS NOT NULL THEN total
            WHEN refused OR get_json_object(body, '$.message') = 'EMPTY' THEN 0 END""",
    ),
    NESTED: ApiSpec(
        body_schema="""
            result string,
            total variant,
            transactions array<struct<
                order_id: string,
                customer: struct<email: string>,
                line_items: array<struct<price: string, is_test: variant>>>>""",
        order_requests=("1", "6", "7", "8"),
        entries="nested.transactions",
        refused="nested.result <=> 'ERROR'",
        total="nested.total",
        weight=LINE_COUNT,
        is_order=f"NOT {IS_TEST_TRANSACTION}",
    ),
    FLAGGED: ApiSpec(
        body_schema="""
            success boolean,
            moreResults boolean,
            transactions array<struct<
                transactionId: string, originalTransactionId: variant, application: string,
                alertSource: string, refundSource: string, success: boolean, refunded: boolean,
                chargedBack: boolean>>""",
        order_requests=("ALL",),
        entries="flagged.transactions",
        refused="flagged.success IS NOT TRUE",
        has_more="flagged.moreResults",
        # An empty day and a failed search return the same response, so neither is trusted.
        is_trusted="flagged.moreResults OR array_size(flagged.transactions) > 0",
        weight="1",
        is_order=f"{TRANSACTION_CLASS} = 'order'",
    ),
}


def classify_call_outcome() -> Column:
    """Classify an `api_pages` call as 'good' or give the reason its response is unreadable.

    An HTTP 200 response with a parseable error payload still counts as 'good'.
    """
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(is_json_object("body"), "good")
        .otherwise("bad_body")
    )


def parse_valid_body(system: str) -> Column:
    """Parse the `api_pages` body of a 'good' call to `system`; return null for other calls."""
    response_body = F.expr(
        f"CASE WHEN crm_name = '{system}' AND http_status = 200 THEN body END"
    )
    return parse_object(response_body, API_SPECS[system].body_schema)
