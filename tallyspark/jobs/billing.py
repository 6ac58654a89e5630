"""Billing job. Writes proposed changes without calling any external service."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.tiers import DEFAULT_PRICES, PriceList
from tallyspark.operators import billing
from tallyspark.operators.billing import DEFAULT_DAYS_AHEAD
from tallyspark.operators.revenue import LOOKBACK_DAYS, trailing_window
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.reports import (
    csv_report,
    json_feed,
    text_report,
    write_concurrently,
)
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.billing_objects import unreadable_objects
from tallyspark.sources.tables import Tables


def run_billing(
    tables: Tables,
    report_day: date,
    out: Folder,
    days_ahead: int = DEFAULT_DAYS_AHEAD,
    dry_run: bool = False,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Run all billing steps, computing revenue only once, and return the report."""
    accounts = write_accounts(tables, report_day, out, prices)
    write_concurrently(
        tables.spark,
        partial(list_unreadable_objects, tables, out),
        partial(write_report, accounts, report_day, out),
        partial(sync_board, tables, accounts, out),
        partial(
            review_tiers, tables, accounts, report_day, out, days_ahead, dry_run, prices
        ),
    )
    return billing.report(accounts)


def write_accounts(
    tables: Tables, report_day: date, out: Folder, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Write and return the `accounts` table used by downstream billing steps."""
    accounts = billing.accounts(tables, report_day, prices)
    return StoredTable(out / "accounts").replace(accounts).read()


def list_unreadable_objects(tables: Tables, out: Folder) -> None:
    StoredTable(out / "unreadable_objects").replace(
        unreadable_objects(tables["billing_objects"])
    )


def write_report(accounts: DataFrame, report_day: date, out: Folder) -> DataFrame:
    """Write the `revenue_report` CSV, its `totals`, and the excluded `unnamed_tenants`."""
    window = trailing_window(report_day)
    headers = {
        "client_id": "Client ID",
        "client_name": "Client Name",
        "subscription_url": "Subscription URL",
        "last_payment_date": "Last Payment Date",
        "next_payment_date": "Next Payment Date",
        "revenue": f"Last {LOOKBACK_DAYS} Days Revenue ({window.start} to {window.end})",
    }
    report = billing.report(accounts)
    sheet = (
        report.orderBy("client_id", "subscription_id")
        .select(*headers)
        .toDF(*headers.values())
    )
    unnamed_tenants = (
        accounts.filter(~billing.is_reportable()).select("client_id").distinct()
    )
    write_concurrently(
        out.spark,
        partial(csv_report(out / "revenue_report").replace, sheet),
        partial(csv_report(out / "totals").replace, billing.report_totals(report)),
        partial(csv_report(out / "unnamed_tenants").replace, unnamed_tenants),
    )
    return report


def sync_board(tables: Tables, accounts: DataFrame, out: Folder) -> DataFrame:
    """Write an updated copy of the `board_records` input table.

    The board is edited manually, so each run starts from the input rather than the previous output.
    Also writes the outbound `board_payloads` and the `tenants_without_record` report. Returns
    all board records with an `updated` column.
    """
    table = StoredTable(out / "board_records")
    input_board = tables["board_records"]
    updates = billing.build_board_updates(accounts, input_board)
    updated_board = billing.apply_board_updates(input_board, updates)
    unmatched_tenants = updates.filter(F.col("record_id").isNull()).drop("record_id")
    write_concurrently(
        tables.spark,
        partial(table.replace, updated_board.drop("updated")),
        partial(
            json_feed(out / "board_payloads").replace, billing.board_payloads(updates)
        ),
        partial(csv_report(out / "tenants_without_record").replace, unmatched_tenants),
    )
    return updated_board


def review_tiers(
    tables: Tables,
    accounts: DataFrame,
    report_day: date,
    out: Folder,
    days_ahead: int = DEFAULT_DAYS_AHEAD,
    dry_run: bool = False,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Write the day's `tier_changes` partition, the `held_back` accounts and the `tier_notice`.

    Returns the tier reviews. A rerun overwrites the day's partition, except that a dry run never
    overwrites changes from a live run.
    """
    board = tables["board_records"]
    reviews = billing.tier_reviews(accounts, board, report_day, days_ahead, prices)
    notice = billing.tier_notice(reviews, days_ahead, dry_run)

    def write_changes() -> None:
        table = StoredTable(out / "tier_changes", ["report_day"])
        is_live_change = (F.col("report_day") == report_day) & ~F.col("dry_run")
        if (
            dry_run
            and table.exists()
            and not table.read().filter(is_live_change).isEmpty()
        ):
            return
        metadata = {"dry_run": F.lit(dry_run), "report_day": F.lit(report_day)}
        table.replace_partitions(
            billing.tier_changes(reviews).withColumns(metadata), also=[report_day]
        )

    write_concurrently(
        tables.spark,
        write_changes,
        partial(csv_report(out / "held_back").replace, billing.held_back(reviews)),
        partial(text_report(out / "tier_notice").replace, notice.select("text")),
    )
    return reviews
