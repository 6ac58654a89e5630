"""Tests for malformed API responses. All payloads are synthetic and deliberately corrupted."""

from tallyspark.operators import api_counts, api_entries, paging
from tallyspark.sources.billing_objects import extract_subscription_facts
from tests.compare import collect_column, collect_rows
from tests.made_up import make_api_responses, billing_object, call


def test_json_object_with_trailing_content_is_a_bad_body(make_tables):
    tables = make_tables(
        api_pages=[call("idlist", "FULL", '{"order_id":["a","b"]},"x":2')],
        billing_objects=[
            billing_object("sub", "subscription", '{"status":"active"},"x":2')
        ],
    )
    assert collect_column(paging.validate_pages(tables["api_pages"]), "outcome") == [
        "bad_body"
    ]
    assert collect_column(
        api_counts.idlist_counts(tables["api_pages"]), "api_count"
    ) == [None]
    assert collect_column(
        extract_subscription_facts(tables["billing_objects"]), "status"
    ) == [None]


def test_malformed_array_element_does_not_drop_valid_entries(make_tables):
    order = {"order_id": "a", "line_items": [{"price": 1.5}, {"price": "2"}]}
    test_order = {"order_id": "t", "line_items": [7, {"is_test": 1}]}
    sale = {"transactionId": 5, "totalAmount": "9.99"}
    pages_df = make_tables(
        api_pages=[
            *make_api_responses("nested", 0),
            call(
                "nested",
                "1",
                {"total": 4, "transactions": [order, "x", order, test_order]},
            ),
            call(
                "flagged",
                "ALL",
                {"transactions": [3, sale, {"alertSource": ""}], "success": True},
            ),
            call(
                "totals",
                "SALE",
                {"message": {"data": [sale, [], "", sale], "totalResults": 4}},
            ),
        ]
    )["api_pages"]
    assert collect_rows(
        api_counts.nested_counts(pages_df), "api_total", "api_count"
    ) == [(7, 5)]
    assert collect_rows(
        api_counts.flagged_counts(pages_df), "api_total", "api_count"
    ) == [(3, 2)]
    pagination_df = paging.check_pagination(pages_df).filter("entries > 0")
    assert collect_rows(pagination_df, "crm_name", "entries") == [
        ("flagged", 3),
        ("nested", 4),
        ("totals", 4),
    ]

    line_items_df = api_entries.nested_line_items(pages_df).filter("price IS NOT NULL")
    assert collect_rows(line_items_df, "entry_no", "price") == [
        (0, 1.5),
        (0, 2),
        (2, 1.5),
        (2, 2),
    ]
    sales_rows = collect_rows(
        api_entries.totals_transactions(pages_df), "entry_no", "transaction_id"
    )
    assert sales_rows == [(0, "5"), (1, None), (2, None), (3, "5")]
    flagged_rows = collect_rows(
        api_entries.flagged_transactions(pages_df), "transaction_id", "txn_class"
    )
    assert flagged_rows == [(None, "alert"), (None, "order"), ("5", "order")]
