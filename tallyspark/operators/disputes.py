"""Alert and chargeback analysis: rates, alert matching, duplicates and arrival lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import week_start
from tallyspark.functions.logic import all_not_null
from tallyspark.operators.frames import salted_join, union_by_name
from tallyspark.operators.freshness import ALERT, CHARGEBACK, FEEDS
from tallyspark.operators.roster import active_tenants
from tallyspark.operators.stores import real_warehouse_orders
from tallyspark.sources.schemas import ORDER


def compute_weekly_rates(
    tenants: DataFrame, wh_orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute alerts and chargebacks per approved order for each active tenant and week."""
    orders = real_warehouse_orders(wh_orders.filter("is_approved")).select(
        "client_id", week_start(F.col("sale_date")).alias("week_start"), "order_id"
    )
    disputes = events.filter(
        F.col("feed").isin(*FEEDS) & F.col("event_date").isNotNull()
    ).select("client_id", week_start(F.col("event_date")).alias("week_start"), "feed")
    weekly_counts = (
        union_by_name(orders, disputes)
        .groupBy("client_id", "week_start")
        .agg(
            F.count_distinct("order_id").alias("approved_orders"),
            F.count_if(F.col("feed") == ALERT).alias("alerts"),
            F.count_if(F.col("feed") == CHARGEBACK).alias("chargebacks"),
        )
    )
    # Use an inner join, because Spark would push a semi join below the aggregate onto raw rows.
    return weekly_counts.join(
        active_tenants(tenants).select("client_id"), "client_id"
    ).withColumns(
        {
            "alert_rate": F.try_divide("alerts", "approved_orders"),
            "chargeback_rate": F.try_divide("chargebacks", "approved_orders"),
        }
    )


def match_preceding_alerts(events: DataFrame) -> DataFrame:
    """As-of join each chargeback to its order's latest alert on or before the chargeback date.

    Events are aggregated to one row per order and day, and the latest alert is forward-filled
    across those days. Each chargeback matches at most one row, so the join cannot fan out.
    """
    join_keys = [*ORDER, "event_date"]
    alert = F.when(
        F.col("feed") == ALERT, F.struct("event_date", "dispute_id", "source")
    )
    running_window = Window.partitionBy(*ORDER).orderBy("event_date")
    latest_alerts = (
        events.filter(F.col("feed").isin(*FEEDS) & all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            F.max(alert).alias("alert"),
            F.bool_or(F.col("feed") == CHARGEBACK).alias("is_asked"),
        )
        .withColumn("alert", F.max("alert").over(running_window))
        .filter(F.col("is_asked") & F.col("alert").isNotNull())
    )
    chargebacks = events.filter(F.col("feed") == CHARGEBACK)
    return salted_join(chargebacks, latest_alerts, join_keys, "dispute_id").select(
        "dispute_id",
        *join_keys,
        F.col("alert.dispute_id").alias("alert_id"),
        F.col("alert.source").alias("alert_source"),
        F.datediff("event_date", "alert.event_date").alias("lead_days"),
    )


def find_duplicate_cases(events: DataFrame) -> DataFrame:
    """Find cases that a feed delivered under multiple ids. Reports count each id separately."""
    has_case_key = all_not_null("client_id", "event_date") & (F.col("order_id") != "")
    return (
        events.filter(has_case_key)
        .groupBy("feed", *ORDER, "event_date", "source", "amount")
        .agg(
            F.count("*").alias("notices"),
            F.min("dispute_id").alias("first_dispute_id"),
            F.max("dispute_id").alias("last_dispute_id"),
        )
        .filter("notices > 1")
    )


def compute_arrival_lag_distribution(events: DataFrame) -> DataFrame:
    """Compute each feed's histogram of days from event to arrival, with the cumulative share."""
    lag = F.datediff(F.col("received_at").cast("date"), "event_date")
    histogram = (
        events.filter(
            F.col("feed").isin(*FEEDS) & all_not_null("event_date", "received_at")
        )
        .groupBy("feed", lag.alias("lag_days"))
        .agg(F.count("*").alias("notices"))
    )
    feed_window = Window.partitionBy("feed")
    running_total = F.sum("notices").over(feed_window.orderBy("lag_days"))
    return histogram.withColumn(
        "arrived_share", running_total / F.sum("notices").over(feed_window)
    )
