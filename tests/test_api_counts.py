"""Tests for counts from landed API responses. All responses, valid or malformed, are synthetic."""

import random
from collections import defaultdict

import pytest

from tallyspark.operators import api_counts, api_entries, paging
from tests.compare import sort_rows, collect_rows
from tests.made_up import make_api_responses, call, ids


@pytest.fixture
def calls(make_tables):
    return lambda *rows: make_tables(api_pages=list(rows))["api_pages"]


def make_flagged_page(page_no, num_transactions, has_more, **values):
    body = {
        "success": True,
        "moreResults": has_more,
        "transactions": [{}] * num_transactions,
    }
    return call("flagged", "ALL", body, page_no=page_no, **values)


def test_uses_latest_fetch_even_if_earlier_fetch_succeeded(calls):
    pages_df = paging.validate_pages(
        calls(
            call("idlist", "FULL", {}),
            call("idlist", "FULL", None, http_status=None),
            call("idlist", "AM", "<html>", http_status=502),
            call("idlist", "AM", {"message": "refused"}),
            call("idlist", "PM", []),
        )
    )
    assert collect_rows(pages_df, "request", "fetches", "outcome") == [
        ("AM", 2, "good"),
        ("FULL", 2, "no_answer"),
        ("PM", 1, "bad_body"),
    ]


@pytest.mark.parametrize("pages_per_block", [1, 3, paging.PAGES_PER_BLOCK])
def test_blockwise_pagination_matches_sequential_traversal(calls, pages_per_block):
    rng = random.Random(7)
    pages_by_client = defaultdict(dict)
    for client_id in range(150):
        for page_no in range(rng.choice([-3, 1, 1]), rng.randrange(2, 14)):
            if rng.random() > 0.06:
                pages_by_client[client_id][page_no] = (
                    rng.random() > 0.06,
                    rng.random() > 0.12,
                )

    def traverse(pages):
        num_visited, is_complete = 0, False
        while not is_complete and pages.get(num_visited + 1, (False,))[0]:
            num_visited += 1
            is_complete = not pages[num_visited][1]
        return (
            is_complete,
            num_visited,
            len(pages) - num_visited,
            sum(range(num_visited + 1)),
        )

    responses_df = calls(
        *[
            make_flagged_page(
                n,
                abs(n),
                has_more,
                client_id=client_id,
                http_status=200 if is_ok else 500,
            )
            for client_id, pages in pages_by_client.items()
            for n, (is_ok, has_more) in pages.items()
        ]
    )
    traversals_df = paging.traverse_pagination(
        paging.page_facts(responses_df, ["flagged"]), pages_per_block
    )
    actual = collect_rows(
        traversals_df,
        "client_id",
        "is_complete",
        "pages_walked",
        "other_pages",
        "entries",
    )
    assert actual == sort_rows(
        (client_id, *traverse(pages)) for client_id, pages in pages_by_client.items()
    )


def test_capped_id_list_falls_back_to_deduplicated_half_day_lists(calls):
    def make_responses(client_id, full_day_count):
        id_lists = {
            "FULL": ["1"] * full_day_count,
            "AM": ["1", 2, None],
            "PM": ["2", "3"],
        }
        return [
            call("idlist", r, {"order_id": o}, client_id=client_id)
            for r, o in id_lists.items()
        ]

    counts_df = api_counts.idlist_counts(
        calls(*make_responses(1, 49_999), *make_responses(2, 50_000))
    )
    assert collect_rows(counts_df, "client_id", "was_split", "api_count") == [
        (1, False, 49_999),
        (2, True, 3),
    ]


def test_split_day_requires_both_halves_and_flags_capped_half(calls):
    def make_responses(client_id, pm_status):
        return [
            call("idlist", "FULL", {"order_id": ids(3)}, client_id=client_id),
            call("idlist", "AM", {"order_id": ids(2)}, client_id=client_id, page_no=4),
            call("idlist", "AM", {"order_id": ["x"]}, client_id=client_id, page_no=9),
            call("idlist", "PM", {}, client_id=client_id, http_status=pm_status),
        ]

    counts_df = api_counts.idlist_counts(
        calls(*make_responses(1, 200), *make_responses(2, 500)), id_cap=3
    )
    assert collect_rows(counts_df, "client_id", "half_capped", "api_count") == [
        (1, True, 3),
        (2, False, None),
    ]


def test_totals_counts_distinguish_empty_day_from_invalid_response(calls):
    cases = [
        ({"message": {"totalResults": "12"}}, 13),
        ({"result": "ERROR", "message": {"totalResults": 4}}, 5),
        ({"message": "EMPTY"}, 1),
        ({"message": "No match", "result": "ERROR"}, 1),
        ({"message": "Back soon"}, None),
        ({"message": {"totalResults": "many"}}, None),
        ({"message": {"totalResults": 2**63 - 1}}, None),
    ]
    rows = []
    for client_id, (body, _) in enumerate(cases):
        rows.append(call("totals", "SALE", body, client_id=client_id))
        rows.append(
            call(
                "totals",
                "AUTHORIZE",
                {"message": {"totalResults": 1}},
                client_id=client_id,
            )
        )
    counts = collect_rows(
        api_counts.totals_counts(calls(*rows)), "client_id", "api_count"
    )
    assert [count for _, count in counts] == [count for _, count in cases]


def test_nested_counts_sum_line_items_with_minimum_of_one_per_order(calls):
    transactions = [
        {"line_items": None, "customer": None},
        {"line_items": [{"is_test": "TRUE"}, {"is_test": "1.0"}]},
        {"line_items": [{"is_test": False}, {"is_test": 1}, {}]},
        {"line_items": [], "customer": {"email": "conTEST@shop.example"}},
    ]
    empty_responses = make_api_responses("nested", 0)
    orders_page = call("nested", "6", {"total": 4, "transactions": transactions})
    refunds_page = call("nested", "2", {"total": 1, "transactions": [{}]})
    counts_df = api_counts.nested_counts(
        calls(*empty_responses, orders_page, refunds_page)
    )
    assert collect_rows(counts_df, "api_total", "api_count") == [(7, 3)]


@pytest.mark.parametrize("refused, expected", [("1", None), ("7", 2)])
def test_nested_count_is_null_only_when_first_request_is_rejected(
    calls, refused, expected
):
    responses_df = calls(
        *make_api_responses("nested", 2), call("nested", refused, {"result": "ERROR"})
    )
    assert collect_rows(api_counts.nested_counts(responses_df), "api_count") == [
        (expected,)
    ]


def test_flagged_count_is_null_for_empty_or_incomplete_day(calls):
    counts_df = api_counts.flagged_counts(
        calls(
            make_flagged_page(1, 0, False, client_id=1),
            make_flagged_page(1, 5, True, client_id=2),
            make_flagged_page(1, 0, True, client_id=3),
            make_flagged_page(2, 0, False, client_id=3),
        )
    )
    assert collect_rows(counts_df, "client_id", "api_count") == [
        (1, None),
        (2, None),
        (3, 0),
    ]


def test_flagged_transactions_are_classified_by_first_matching_rule(calls):
    cases = [
        ({"alertSource": "", "application": "Visa Fraud (TC40)"}, "alert"),
        (
            {"alertSource": "Unassigned", "application": "Visa Fraud (TC40)"},
            "fraud_notice",
        ),
        ({"originalTransactionId": "0", "refunded": True}, "refund"),
        ({"originalTransactionId": 0, "refunded": True}, "order"),
        ({"originalTransactionId": "", "refundSource": "Desk"}, "order"),
        ({"chargedBack": True}, "chargeback"),
        ({"chargedBack": True, "success": True}, "order"),
    ]
    page = call(
        "flagged",
        "ALL",
        {"success": True, "transactions": [entry for entry, _ in cases]},
    )
    actual = collect_rows(
        api_entries.flagged_transactions(calls(page)), "entry_no", "txn_class"
    )
    assert [txn_class for _, txn_class in actual] == [
        txn_class for _, txn_class in cases
    ]


@pytest.mark.parametrize("retries, expected", [(0, (0, 1, None)), (2, (1, 3, 0))])
def test_uses_first_successful_attempt_even_if_count_is_zero(calls, retries, expected):
    responses_df = calls(
        *make_api_responses("idlist", 4, attempt=0, http_status=429),
        *make_api_responses("idlist", 0, attempt=1),
        *make_api_responses("idlist", 9, attempt=2),
    )
    counts_df = api_counts.daily_counts(responses_df, retries=retries)
    assert collect_rows(counts_df, "attempt", "attempts_landed", "api_count") == [
        expected
    ]
