"""Tests for the billing job on synthetic subscriptions, with a tenant for each review outcome."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyspark.functions.tiers import PriceList
from tallyspark.jobs import billing as jobs
from tallyspark.operators import billing
from tallyspark.sinks.folder import Folder
from tests.compare import collect_column, collect_rows
from tests.made_up import (
    TODAY,
    billing_object,
    board_record,
    days_ago,
    enriched,
    to_epoch_seconds,
    subscription,
    tenant,
)
from tests.outputs import read_output_csv, read_output_table, read_output_texts

PAID, STALE = date(2025, 3, 3), date(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(make_tables):
    overrides = {8: {"client_name": ""}, 9: {"offline_tables": ["an_enriched"]}}
    overrides[1] = {"client_name": "A & <B>"}
    return make_tables(
        tenants=[
            tenant(client_id, **overrides.get(client_id, {}))
            for client_id in range(1, 11)
        ],
        billing_objects=[
            subscription(1, renews=TODAY + timedelta(days=3), latest_invoice="in_1"),
            billing_object(
                "in_1",
                "invoice",
                {"status_transitions": {"paid_at": to_epoch_seconds(PAID)}},
            ),
            subscription(2),
            subscription(3, renews=TODAY),
            subscription(4, renews=TODAY + timedelta(days=4)),
            subscription(5, cents=None, status=None),
            subscription(6, item_id=""),
            subscription(7),
            subscription(8),
            subscription(9, cents=49_850),
            billing_object(
                "sub_10", "subscription", '{"status": "active", "items":', 10
            ),
        ],
        an_enriched=[
            enriched(
                "first day", report_date=days_ago(30), order_total=Decimal("10000.00")
            ),
            enriched(
                "last day", report_date=TODAY, order_total=Decimal("0.01"), is_test=1
            ),
            enriched("too old", report_date=days_ago(31), order_total=Decimal(10**6)),
            enriched("unreadable", client_id=9, order_total=Decimal(20_000)),
        ],
        board_records=[
            board_record(1, record_id="earlier", new_pricing_model=None),
            *[
                board_record(
                    c, record_id=f"of {c}", last_payment_date=STALE, notes="keep"
                )
                for c in range(1, 11)
                if c != 7
            ],
        ],
    )


@pytest.fixture(scope="module")
def done(spark, tables, tmp_path_factory) -> Folder:
    output_folder = Folder(spark, str(tmp_path_factory.mktemp("billing")))
    jobs.run_billing(tables, TODAY, output_folder)
    return output_folder


@pytest.fixture(scope="module")
def reviews(tables, done):
    return billing.tier_reviews(
        read_output_table(done / "accounts"), tables["board_records"], TODAY
    )


def test_assigns_first_matching_outcome_to_each_account(reviews):
    assert dict(collect_rows(reviews, "client_id", "outcome")) == {
        1: "changed",
        2: "unchanged",
        3: "not_due",
        4: "not_due",
        5: "dunning",
        6: "no_price",
        7: "not_enrolled",
        9: "changed",
        10: "not_due",
    }


def test_skips_tier_change_when_target_tier_has_no_price_id(tables):
    prices = PriceList(tiers=(99, 700), bounds=(10_000,), price_ids={99: "basic"})
    accounts_df = billing.accounts(tables, TODAY, prices)
    reviews_df = billing.tier_reviews(
        accounts_df, tables["board_records"], TODAY, prices=prices
    )
    assert collect_rows(
        billing.tier_changes(reviews_df), "client_id", "new_price_id"
    ) == [(9, "basic")]


def test_revenue_report_covers_31_days_with_date_range_in_header(done):
    assert read_output_csv(done / "revenue_report")[0] == {
        "Client ID": "1",
        "Client Name": "A & <B>",
        "Subscription URL": "https://billing.example/subscriptions/sub_1",
        "Last Payment Date": "2025-03-03",
        "Next Payment Date": "2025-04-04",
        "Last 30 Days Revenue (2025-03-02 to 2025-04-01)": "10000.01",
    }
    assert read_output_csv(done / "totals") == [
        {"subscriptions": "9", "total_revenue": "10000.01"}
    ]


def test_reports_all_skipped_records(done):
    def read_client_ids(output_name):
        return [row["client_id"] for row in read_output_csv(done / output_name)]

    assert read_client_ids("unnamed_tenants") == ["8"]
    assert read_client_ids("tenants_without_record") == ["7"]
    assert read_client_ids("held_back") == ["5"]
    assert collect_column(
        read_output_table(done / "unreadable_objects"), "object_id"
    ) == ["sub_10"]


def test_payloads_omit_null_payment_date(done):
    lines = "".join(read_output_texts(done / "board_payloads")).splitlines()
    fields_by_id = {
        payload["id"]: payload["fields"] for payload in map(json.loads, lines)
    }
    payment_fields = {"last_payment_date": str(PAID)}
    assert fields_by_id["of 1"] == {
        "revenue": 10000.01,
        "price_tier": 499,
        **payment_fields,
    }
    assert fields_by_id["of 2"] == {"revenue": 0, "price_tier": 99}
    assert "earlier" not in fields_by_id


def test_board_sync_preserves_other_values_and_is_idempotent(tables, done):
    board_df = read_output_table(done / "board_records")
    records_df = board_df.filter("client_id <= 2")
    assert collect_rows(
        records_df, "record_id", "price_tier", "last_payment_date", "notes"
    ) == [
        ("earlier", None, None, None),
        ("of 1", 499, PAID, "keep"),
        ("of 2", 99, STALE, "keep"),
    ]
    jobs.sync_board(tables, read_output_table(done / "accounts"), done)
    assert collect_rows(read_output_table(done / "board_records")) == collect_rows(
        board_df
    )


def test_next_sync_updates_manually_added_record(tables, done, out, make_tables):
    accounts_df = read_output_table(done / "accounts")
    jobs.sync_board(tables, accounts_df, out)
    jobs.sync_board(
        make_tables(board_records=[board_record(7, record_id="new")]), accounts_df, out
    )
    assert collect_rows(
        read_output_table(out / "board_records"), "record_id", "price_tier"
    ) == [("new", 99)]


def test_daily_tier_changes_are_idempotent_and_not_overwritten_by_dry_run(
    tables, done, out
):
    def run_review(dry_run):
        jobs.review_tiers(
            tables, read_output_table(done / "accounts"), TODAY, out, dry_run=dry_run
        )
        return collect_rows(
            read_output_table(out / "tier_changes"),
            "client_id",
            "revenue_available",
            "dry_run",
        )

    assert run_review(dry_run=True) == [(1, True, True), (9, False, True)]
    assert "".join(read_output_texts(out / "tier_notice")).startswith(
        "<b>[DRY RUN] Tier changes</b>"
    )
    for dry_run in (False, False, True):
        assert run_review(dry_run) == [(1, True, False), (9, False, False)]


def test_notice_lists_changes_before_held_back_accounts(done):
    lines = "".join(read_output_texts(done / "tier_notice")).splitlines()
    assert [
        line for line in lines if "https" not in line and "Next payment" not in line
    ] == [
        "<b>Tier changes</b>",
        "5 subscription(s) due in the next 3 day(s): "
        "2 to change, 1 held back, 1 without a price, 1 right.",
        "<b>A &amp; &lt;B&gt;</b> (ID: 1)",
        "  Upgrade: $99 → $499",
        "  Trailing revenue: $10,000.01",
        "<b>Shop 9</b> (ID: 9)",
        "  Downgrade: $498 → $99",
        "  Trailing revenue: unavailable, check before applying",
        "<b>Shop 5</b> (ID: 5)",
        "  Held back, status: unknown",
    ]


@pytest.mark.parametrize(
    "tenants, sentence",
    [
        ([], "No subscription is due in the next 3 day(s)."),
        ([3, 7], "No subscription is due in the next 3 day(s)."),
        ([2, 3], "1 subscription(s) due in the next 3 day(s), all on the right tier."),
    ],
)
def test_notice_without_entries_includes_reason(reviews, tenants, sentence):
    filtered_reviews_df = reviews.filter(reviews["client_id"].isin(tenants))
    notice_df = billing.tier_notice(filtered_reviews_df, days_ahead=3, dry_run=False)
    assert collect_column(notice_df, "text") == [f"<b>Tier changes</b>\n{sentence}"]
