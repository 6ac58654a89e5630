"""Tests for the row-level audits, with a synthetic row for each issue they should detect."""

from datetime import timedelta
from decimal import Decimal

from tallyspark.operators import api_entries, disputes, history, revenue, source_diffs
from tests.compare import collect_rows
from tests.made_up import (
    DAY,
    NOON,
    TODAY,
    call,
    days_ago,
    enriched,
    many,
    notice,
    staged,
    stored,
    tenant,
)


def test_nested_diff_compares_line_items_from_latest_fetch(make_tables):
    def make_page(price, attempt):
        order_ids = ["right", "lost", "twice", "unmarked", "repriced"]
        orders = [
            {"order_id": order_id, "line_items": [{"price": price}]}
            for order_id in order_ids
        ]
        return call("nested", "1", {"transactions": orders}, attempt=attempt)

    tables = make_tables(
        api_pages=[make_page("3.00", attempt=0), make_page("10.00", attempt=1)],
        wh_orders=[
            stored("right", date_of_sale=TODAY),
            stored("lost", end_date=TODAY),
            *[stored("twice")] * 2,
            stored("unmarked", is_test_actual=None),
            stored("repriced", order_total=Decimal(3)),
            stored("of another system"),
        ],
    )
    line_items_df = api_entries.nested_line_items(tables["api_pages"])
    diff_df = source_diffs.diff_nested_against_warehouse(
        line_items_df, tables["wh_orders"]
    )
    assert dict(collect_rows(diff_df, "order_id", "problem")) == {
        "lost": "not_stored",
        "twice": "repeated",
        "unmarked": "test_mark",
        "repriced": "amount",
    }


def test_flagged_transactions_must_be_staged_once_with_matching_type(make_tables):
    entries = [{"transactionId": txn_id} for txn_id in ("right", "lost", "twice")]
    entries += [
        {"transactionId": txn_id, "alertSource": "Watch"}
        for txn_id in ("alert", "as sale")
    ]
    staged_txns = [
        ("right", "SALE"),
        ("twice", "SALE"),
        ("twice", "SALE"),
        ("invented", "VOID"),
    ]
    staged_txns += [("alert", "ALERT"), ("as sale", "SALE")]
    tables = make_tables(
        api_pages=[call("flagged", "ALL", {"success": True, "transactions": entries})],
        wh_transactions=[
            staged(txn_id, crm_name="flagged", txn_type=txn_type)
            for txn_id, txn_type in staged_txns
        ],
    )
    api_txns_df = api_entries.flagged_transactions(tables["api_pages"])
    diff_df = source_diffs.diff_flagged_against_staging(
        api_txns_df, tables["wh_transactions"]
    )
    assert dict(collect_rows(diff_df, "transaction_id", "problem")) == {
        "lost": "not_staged",
        "invented": "not_in_api",
        "twice": "repeated",
        "as sale": "type",
    }


def test_distinguishes_duplicate_load_from_isolated_duplicate_rows(make_tables):
    double_load = many(stored, 6) * 2
    partial_dupes = many(stored, 20, date_of_sale=days_ago(2)) + many(
        stored, 6, date_of_sale=days_ago(2)
    )
    revisions = [
        stored("a", date_of_sale=TODAY),
        stored("a", date_of_sale=TODAY, end_date=TODAY),
    ]
    loads_df = history.find_duplicate_loads(
        make_tables(wh_orders=double_load + partial_dupes + revisions)["wh_orders"]
    )
    assert collect_rows(
        loads_df, "sale_date", "lines", "surplus_rows", "loaded_twice"
    ) == [
        (days_ago(2), 20, 6, False),
        (DAY, 6, 6, True),
    ]


def test_duplicate_cases_may_differ_only_in_id_and_received_time(make_tables):
    original = notice(order_id="a")
    duplicate = notice(order_id="a", received_at=NOON)
    distinct_notices = [
        notice(order_id="a", source="Watch"),
        notice("chargeback", order_id="a"),
    ]
    tables = make_tables(
        dispute_events=[original, duplicate, *distinct_notices, notice(), notice()]
    )
    duplicates_df = disputes.find_duplicate_cases(tables["dispute_events"])
    assert collect_rows(
        duplicates_df, "notices", "first_dispute_id", "last_dispute_id"
    ) == [(2, original["dispute_id"], duplicate["dispute_id"])]


def test_arrival_lag_distribution_is_cumulative(make_tables):
    notices = [
        notice(received_at=NOON + timedelta(days=lag_days)) for lag_days in (0, 0, 0, 4)
    ]
    tables = make_tables(dispute_events=[*notices, notice(received_at=None)])
    distribution_df = disputes.compute_arrival_lag_distribution(
        tables["dispute_events"]
    )
    assert collect_rows(distribution_df, "lag_days", "arrived_share") == [
        (0, 0.75),
        (4, 1.0),
    ]


def test_revenue_breakdown_shows_tier_inflated_by_test_and_alert_rows(make_tables):
    tables = make_tables(
        tenants=[tenant(1), tenant(2, offline_tables=["an_enriched"])],
        an_enriched=[
            enriched("real", order_total=Decimal(9_995)),
            enriched("alerted", row_kind="alert_event"),
            enriched("trial", row_kind="alert_event", is_test=1),
            enriched("excluded", is_exclude=1),
        ],
    )
    breakdown_df = revenue.compute_revenue_breakdown(
        tables["tenants"], tables["an_enriched"], TODAY
    )
    assert collect_rows(breakdown_df) == [(1, 10_025, 9_995, 10, 20, 499, 99)]
