"""Parsers for subscriptions and invoices fetched from the billing service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import epoch_date
from tallyspark.functions.json_values import is_json_object, parse_object
from tallyspark.sources.schemas import MONEY_TYPE

# Timestamps are in epoch seconds and amounts are in cents.
BODY_SCHEMAS = {
    "subscription": """
        status string,
        latest_invoice string,
        items struct<data: array<struct<
            id: string,
            current_period_end: bigint,
            price: struct<id: string, unit_amount: bigint>,
            plan: struct<amount: bigint>>>>""",
    "invoice": "status_transitions struct<paid_at: bigint>",
}


def extract_subscription_facts(billing_objects_df: DataFrame) -> DataFrame:
    """Extract each subscription's status, price and payment dates, using its first item.

    Subscriptions with an unparseable body are retained with null values.
    """
    first_item = F.get("body.items.data", 0)
    price_cents = F.coalesce(
        first_item["price"]["unit_amount"], first_item["plan"]["amount"]
    )
    subscriptions_df = _parse_objects_of_type(
        billing_objects_df, "subscription"
    ).select(
        F.col("object_id").alias("subscription_id"),
        "client_id",
        "body.status",
        first_item["id"].alias("item_id"),
        first_item["price"]["id"].alias("price_id"),
        (price_cents.cast("decimal(20,0)") / 100)
        .try_cast(MONEY_TYPE)
        .alias("current_price"),
        epoch_date(first_item["current_period_end"]).alias("next_payment_date"),
        F.col("body.latest_invoice").alias("invoice_id"),
    )
    invoices_df = _parse_objects_of_type(billing_objects_df, "invoice").select(
        F.col("object_id").alias("invoice_id"),
        epoch_date(F.col("body.status_transitions.paid_at")).alias("last_payment_date"),
    )
    # Give subscriptions without an invoice distinct, non-matching join keys to avoid null-key skew.
    has_invoice_id = F.col("invoice_id").isNotNull().alias("is_named")
    join_key = F.struct(
        has_invoice_id, F.coalesce("invoice_id", "subscription_id").alias("invoice_id")
    )
    payments_df = invoices_df.filter(has_invoice_id).select(
        F.struct(has_invoice_id, "invoice_id").alias("key"), "last_payment_date"
    )
    keyed_subscriptions_df = subscriptions_df.withColumn("key", join_key)
    return keyed_subscriptions_df.join(payments_df, "key", "left").drop(
        "key", "invoice_id"
    )


def unreadable_objects(billing_objects_df: DataFrame) -> DataFrame:
    """Return the objects that need to be refetched, with a `reason` column."""
    reason = F.when(F.col("body").isNull(), "not_fetched").otherwise("bad_body")
    return billing_objects_df.filter(~is_json_object("body")).withColumn(
        "reason", reason
    )


def _parse_objects_of_type(
    billing_objects_df: DataFrame, object_type: str
) -> DataFrame:
    parsed_body = parse_object("body", BODY_SCHEMAS[object_type])
    return billing_objects_df.filter(F.col("object_type") == object_type).withColumn(
        "body", parsed_body
    )
