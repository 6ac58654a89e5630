"""Build the billing report, account board updates and tier changes from subscriptions and revenue.

An *account* is an active tenant's subscription, joined with that tenant's revenue and tier.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import is_true, zero_if_null
from tallyspark.functions.text import words
from tallyspark.functions.tiers import DEFAULT_PRICES, PriceList, tier_of_price
from tallyspark.operators.frames import get_top_row_per_key, salted_join, union_by_name
from tallyspark.operators.revenue import compute_trailing_tiers
from tallyspark.scope import DateRange
from tallyspark.sources.billing_objects import extract_subscription_facts
from tallyspark.sources.schemas import MONEY_SUM_TYPE
from tallyspark.sources.tables import Tables

SUBSCRIPTION_URL = "https://billing.example/subscriptions/"
PAYING_STATUS = "active"

# Prices are only changed within this many days before a renewal.
DEFAULT_DAYS_AHEAD = 3

CHANGED = "changed"
DUNNING = "dunning"

_BOARD_FIELDS = ("revenue", "price_tier", "last_payment_date")


def accounts(
    tables: Tables, report_day: date, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Return one row per subscription of an active tenant, each with the tenant's total revenue."""
    tiers = compute_trailing_tiers(
        tables["tenants"], tables["an_enriched"], report_day, prices
    )
    subscriptions = extract_subscription_facts(tables["billing_objects"])
    return salted_join(subscriptions, tiers, ["client_id"], "subscription_id", "inner")


def is_reportable() -> Column:
    """Match accounts with a tenant name. Others are excluded from reports and never repriced."""
    return is_true(F.col("client_name") != "")


def report(all_accounts: DataFrame) -> DataFrame:
    """Return payment dates and trailing revenue for each reportable subscription."""

    def format_date(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("N/A")).alias(name)

    return all_accounts.filter(is_reportable()).select(
        "subscription_id",
        "client_id",
        "client_name",
        _subscription_url().alias("subscription_url"),
        format_date("last_payment_date"),
        format_date("next_payment_date"),
        "revenue",
        "revenue_available",
    )


def report_totals(report_rows: DataFrame) -> DataFrame:
    """Return one row with the report's row count and the sum of its revenue column."""
    return report_rows.agg(
        F.count("*").alias("subscriptions"),
        zero_if_null(F.sum("revenue")).alias("total_revenue"),
    )


def build_board_updates(all_accounts: DataFrame, board: DataFrame) -> DataFrame:
    """Return each reportable tenant's new board values and its target record ID, if any.

    If a tenant has duplicate manual entries, the last record in the view is the target.
    """
    new_values = (
        all_accounts.filter(is_reportable())
        .groupBy("client_id")
        .agg(*[F.max(name).alias(name) for name in _BOARD_FIELDS])
    )
    target_records = get_top_row_per_key(
        board.filter(F.col("client_id") != 0),
        keys=["client_id"],
        rank=["view_position", "record_id"],
        columns=["record_id"],
    )
    return new_values.join(target_records, "client_id", "left")


def board_payloads(updates: DataFrame) -> DataFrame:
    """Format the updates as `{id, fields}` payloads for the board API."""
    return updates.filter(F.col("record_id").isNotNull()).select(
        F.col("record_id").alias("id"), F.struct(*_BOARD_FIELDS).alias("fields")
    )


def apply_board_updates(board: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the board and add an `updated` flag. Null dates keep the stored value."""
    payloads = board_payloads(updates)
    new_values = {name: F.coalesce(f"fields.{name}", name) for name in _BOARD_FIELDS}
    return (
        board.join(payloads, F.col("record_id") == F.col("id"), "left")
        .withColumns({**new_values, "updated": F.col("id").isNotNull()})
        .drop("id", "fields")
    )


def tier_reviews(
    all_accounts: DataFrame,
    board: DataFrame,
    report_day: date,
    days_ahead: int = DEFAULT_DAYS_AHEAD,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Assign each reportable account an `outcome`: 'changed', or the first reason to skip it.

    An account in dunning is deferred because a new price cannot apply to an invoice that is still
    being retried. It is reviewed again once it pays.
    """
    enrollment = board.groupBy("client_id").agg(
        F.bool_or("new_pricing_model").alias("is_enrolled")
    )
    is_due = DateRange.after(report_day, days_ahead).covers("next_payment_date")
    has_price = F.col("current_price").isNotNull() & (F.col("item_id") != "")
    current_tier = tier_of_price(F.col("current_price"))
    new_tier = F.col("price_tier")
    outcome = (
        F.when(~is_true("is_enrolled"), "not_enrolled")
        .when(~is_true(is_due), "not_due")
        .when(~F.col("status").eqNullSafe(PAYING_STATUS), DUNNING)
        .when(~is_true(has_price), "no_price")
        .when(current_tier == new_tier, "unchanged")
        .when(prices.price_id(new_tier).isNull(), "no_price")
        .otherwise(CHANGED)
    )
    reportable_accounts = all_accounts.filter(is_reportable())
    return salted_join(
        reportable_accounts, enrollment, ["client_id"], "subscription_id"
    ).withColumns(
        {
            "current_tier": current_tier,
            "new_tier": new_tier,
            "direction": F.when(new_tier > current_tier, "upgrade").otherwise(
                "downgrade"
            ),
            "new_price_id": prices.price_id(new_tier),
            "outcome": outcome,
        }
    )


def tier_changes(reviews: DataFrame) -> DataFrame:
    """Return the tier changes to apply. Check `revenue_available` before applying a downgrade."""
    return reviews.filter(F.col("outcome") == CHANGED).select(
        "subscription_id",
        "client_id",
        "item_id",
        "next_payment_date",
        "revenue",
        "revenue_available",
        "current_tier",
        "new_tier",
        "direction",
        "new_price_id",
    )


def held_back(reviews: DataFrame) -> DataFrame:
    """Return the due subscriptions that are deferred because they are in dunning."""
    return reviews.filter(F.col("outcome") == DUNNING).select(
        "subscription_id", "client_id", "client_name", "status", "next_payment_date"
    )


def tier_notice(reviews: DataFrame, days_ahead: int, dry_run: bool) -> DataFrame:
    """Build the billing notice as ordered paragraphs: summary, tier changes, deferred accounts.

    The notice grows with the number of tenants, so it is returned as one row per paragraph, to be
    written as sorted text files, rather than collected into a single string.
    """
    outcome = F.col("outcome")
    is_change = outcome == CHANGED
    tenant_text = F.format_string(
        "<b>%s</b> (ID: %d)", _escape_html("client_name"), "client_id"
    )
    renewal_text = words(
        "\n  Next payment: ", F.col("next_payment_date"), "\n  ", _subscription_url()
    )
    change_text = F.format_string(
        "\n  %s: $%d → $%d\n  Trailing revenue: %s",
        F.initcap("direction"),
        "current_tier",
        "new_tier",
        F.when(
            F.col("revenue_available"), words("$", F.format_number("revenue", 2))
        ).otherwise("unavailable, check before applying"),
    )
    deferred_text = words(
        "\n  Held back, status: ", F.coalesce(_escape_html("status"), F.lit("unknown"))
    )
    entries = reviews.filter(outcome.isin(CHANGED, DUNNING)).select(
        F.when(is_change, 2).otherwise(3).alias("section_no"),
        F.when(is_change, "change").otherwise("held_back").alias("section"),
        "client_id",
        "subscription_id",
        F.concat(
            tenant_text,
            F.when(is_change, change_text).otherwise(deferred_text),
            renewal_text,
        ).alias("text"),
    )
    summary = reviews.agg(
        F.lit(1).alias("section_no"),
        F.lit("summary").alias("section"),
        _notice_summary(days_ahead, dry_run).alias("text"),
    )
    return union_by_name(entries, summary).orderBy(
        "section_no", "client_id", "subscription_id"
    )


def build_migration_matrix(all_accounts: DataFrame) -> DataFrame:
    """Summarize monthly fee changes if every paying subscription moved to its new tier today."""
    price = F.col("current_price")
    paying_accounts = all_accounts.filter(
        (F.col("status") == PAYING_STATUS) & price.isNotNull()
    )
    return paying_accounts.groupBy(
        tier_of_price(price).alias("current_tier"),
        F.col("price_tier").alias("new_tier"),
    ).agg(
        F.count("*").alias("subscriptions"),
        F.count_distinct("client_id").alias("tenant_count"),
        F.sum(F.col("price_tier") - price).cast(MONEY_SUM_TYPE).alias("fee_change"),
    )


def _subscription_url() -> Column:
    return words(SUBSCRIPTION_URL, F.col("subscription_id"))


def _escape_html(column: str) -> Column:
    text = F.col(column)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _notice_summary(days_ahead: int, dry_run: bool) -> Column:
    """Return an aggregate over the reviews that renders the notice's title and summary sentence."""
    changed, deferred, unpriced, unchanged = (
        F.count_if(F.col("outcome") == name)
        for name in (CHANGED, DUNNING, "no_price", "unchanged")
    )
    total_due = changed + deferred + unpriced + unchanged
    due_text = f"due in the next {days_ahead} day(s)"
    all_unchanged_text = F.format_string(
        f"%d subscription(s) {due_text}, all on the right tier.", total_due
    )
    breakdown_text = F.format_string(
        f"%d subscription(s) {due_text}: %d to change, %d held back, %d without a price, %d right.",
        total_due,
        changed,
        deferred,
        unpriced,
        unchanged,
    )
    title = "[DRY RUN] Tier changes" if dry_run else "Tier changes"
    summary = F.when(total_due == 0, f"No subscription is {due_text}.").when(
        total_due == unchanged, all_unchanged_text
    )
    return words(f"<b>{title}</b>\n", summary.otherwise(breakdown_text))
