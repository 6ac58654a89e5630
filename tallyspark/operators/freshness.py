"""Per-tenant freshness checks for the alert and chargeback feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.exit_codes import FINDINGS, OK
from tallyspark.functions.logic import all_not_null, case_when, is_true, zero_if_null
from tallyspark.functions.text import words
from tallyspark.operators.frames import (
    build_placeholder_rows,
    union_by_name,
    cross_join_values,
)
from tallyspark.operators.roster import active_tenants
from tallyspark.scope import DateRange

ALERT = "alert"
CHARGEBACK = "chargeback"
FEEDS = (ALERT, CHARGEBACK)

# Lookback windows, in days. A feed with no events in the short window needs attention.
SHORT_WINDOW_DAYS = 3
LONG_WINDOW_DAYS = 7
WINDOWS = (SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS)

NO_DATA = "NO DATA"

# Prefix of the summary columns in each feed's report. The window length is appended to it.
SUMMARY_PREFIX = {ALERT: "sources", CHARGEBACK: "status"}


def summary_column(feed: str, window_days: int) -> str:
    return f"{SUMMARY_PREFIX[feed]}_{window_days}d"


def provider_list(source: Column) -> Column:
    """Aggregate distinct providers into a sorted, comma-separated string, or null if none."""
    providers = F.sort_array(F.collect_set(source))
    return F.when(F.array_size(providers) > 0, F.array_join(providers, ", "))


def daily_counts(events: DataFrame) -> DataFrame:
    """Count events and list their providers per feed, tenant and day. Supports streaming input."""
    return (
        events.filter(all_not_null("client_id", "event_date"))
        .groupBy("feed", "client_id", "event_date")
        .agg(
            F.count("*").alias("event_count"),
            provider_list(F.col("source")).alias("sources"),
        )
    )


def build_feed_report(
    tenants: DataFrame, events: DataFrame, feed: str, end: date
) -> DataFrame:
    """Report daily counts and window summaries per active tenant for the week ending on `end`.

    A day without events is null. The summary is 'NO DATA' for an empty window. Otherwise it lists
    the providers for alerts ('None' if unknown), and is 'OK' for chargebacks.
    """
    week = DateRange.ending(end, LONG_WINDOW_DAYS)
    day_counts = [
        F.nullifzero(F.count_if(F.col("event_date") == day)).alias(f"day_{day_number}")
        for day_number, day in enumerate(week.dates(), start=1)
    ]

    def summarize_window(window_days: int) -> Column:
        in_window = DateRange.ending(end, window_days).covers("event_date")
        providers = F.coalesce(
            provider_list(F.when(in_window, F.col("source"))), F.lit("None")
        )
        text = F.when(F.bool_or(in_window), providers if feed == ALERT else "OK")
        return text.alias(summary_column(feed, window_days))

    recent = events.filter((F.col("feed") == feed) & week.covers("event_date"))
    tenant_stats = recent.groupBy("client_id").agg(
        *day_counts, *[summarize_window(days) for days in WINDOWS]
    )
    report = (
        active_tenants(tenants)
        .drop("offline_tables")
        .join(tenant_stats, "client_id", "left")
    )
    return report.fillna(NO_DATA, [summary_column(feed, days) for days in WINDOWS])


def feed_reach(
    tenants: DataFrame, events: DataFrame, end: date, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Count events per feed, window and tenant, for active tenants and any others with events."""
    is_recent = F.col("feed").isin(*feeds) & DateRange.ending(
        end, LONG_WINDOW_DAYS
    ).covers("event_date")
    count_aggs = [
        F.count_if(DateRange.ending(end, days).covers("event_date")).alias(
            f"in_{days}d"
        )
        for days in WINDOWS
    ]
    volumes = events.filter(is_recent).groupBy("client_id", "feed").agg(*count_aggs)
    expected = cross_join_values(active_tenants(tenants), feed=feeds).withColumn(
        "is_active", F.lit(True)
    )
    per_tenant = expected.join(volumes, ["client_id", "feed"], "full")
    return cross_join_values(per_tenant, window_days=WINDOWS).select(
        "feed",
        "window_days",
        "client_id",
        "client_name",
        is_true("is_active").alias("is_active"),
        case_when(
            "window_days", {days: zero_if_null(f"in_{days}d") for days in WINDOWS}
        ).alias("events"),
    )


def silent_tenants(event_counts: DataFrame) -> DataFrame:
    """Return one row per feed, window and active tenant with no events."""
    return event_counts.filter(_is_missing()).select(
        "feed", "window_days", "client_id", "client_name"
    )


def compute_feed_coverage(
    event_counts: DataFrame, end: date, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Compute active tenant coverage, missing tenants and event volume per feed and window.

    The volume includes events of inactive and unknown tenants. `missing_list` is a single string,
    computed only if it is selected; for large numbers of tenants, use `silent_tenants` instead.
    """
    missing = F.when(
        _is_missing(), F.struct("client_id", _tenant_label().alias("label"))
    )
    labels = F.sort_array(F.collect_list(missing))["label"]
    placeholders = build_placeholder_rows(event_counts, feed=feeds, window_days=WINDOWS)
    coverage = (
        union_by_name(event_counts, placeholders)
        .groupBy("feed", "window_days")
        .agg(
            F.date_sub(F.lit(end), F.col("window_days") - 1).alias("start_date"),
            F.count_if("is_active").alias("active_tenants"),
            F.count_if(F.col("is_active") & ~_is_missing()).alias("with_data"),
            F.count_if(_is_missing()).alias("missing"),
            zero_if_null(F.sum("events")).alias("event_count"),
            F.array_join(labels, "\n").alias("missing_list"),
        )
    )
    is_overdue = (F.col("window_days") == SHORT_WINDOW_DAYS) & (F.col("missing") > 0)
    feed_is_overdue = F.bool_or(is_overdue).over(Window.partitionBy("feed"))
    return coverage.withColumn(
        "exit_code", F.when(feed_is_overdue, FINDINGS).otherwise(OK)
    )


def notices(
    event_counts: DataFrame, end: date, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Build each feed's notification: a summary, then a line per tenant with no events all week."""
    title = F.initcap("feed")

    def sum_in_window(window_days: int, value: Column) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("window_days") == window_days, value.cast("bigint")))
        )

    def format_window_summary(window_days: int) -> Column:
        start = DateRange.ending(end, window_days).start
        return F.format_string(
            f"<b>Last {window_days} Days ({start:%m/%d} - {end:%m/%d})</b>\n"
            "Clients with Data: %d/%d\nMissing: %d | %ss: %d",
            sum_in_window(window_days, F.col("is_active") & ~_is_missing()),
            sum_in_window(window_days, F.col("is_active")),
            sum_in_window(window_days, _is_missing()),
            title,
            sum_in_window(window_days, F.col("events")),
        )

    has_missing_tenants = sum_in_window(LONG_WINDOW_DAYS, _is_missing()) > 0
    summary = F.concat_ws(
        "\n\n",
        words("<b>", title, " Data Check</b>"),
        *map(format_window_summary, WINDOWS),
        F.when(has_missing_tenants, f"<b>Missing (all {LONG_WINDOW_DAYS} days):</b>"),
    )
    summaries = (
        union_by_name(event_counts, build_placeholder_rows(event_counts, feed=feeds))
        .groupBy("feed")
        .agg(summary.alias("text"))
    )
    tenant_lines = event_counts.filter(
        _is_missing() & (F.col("window_days") == LONG_WINDOW_DAYS)
    ).select("feed", "client_id", words("  - ", _tenant_label()).alias("text"))
    return union_by_name(tenant_lines, summaries).orderBy(
        "feed", F.asc_nulls_first("client_id")
    )


def get_delivery_days(events: DataFrame, end: date) -> DataFrame:
    """Return the latest event date up to `end`, and every later one, per tenant and feed.

    This is enough to evaluate freshness as of `end` or any later date. Supports streaming input.
    """
    event_date = F.col("event_date")
    return (
        events.filter(
            F.col("feed").isin(*FEEDS) & all_not_null("client_id", "event_date")
        )
        .groupBy(
            "client_id", "feed", F.when(event_date > end, event_date).alias("later_day")
        )
        .agg(F.max(event_date).alias("event_date"))
        .drop("later_day")
    )


def classify_feed_freshness(
    tenants: DataFrame, deliveries: DataFrame, end: date
) -> DataFrame:
    """Classify each active tenant's feeds as 'fresh', 'quiet', 'silent' or 'never', as of `end`."""
    last_events = (
        deliveries.filter(F.col("event_date") <= end)
        .groupBy("client_id", "feed")
        .agg(F.max("event_date").alias("last_event_date"))
    )
    days_since_event = F.datediff(F.lit(end), "last_event_date")
    freshness = (
        F.when(days_since_event.isNull(), "never")
        .when(days_since_event < SHORT_WINDOW_DAYS, "fresh")
        .when(days_since_event < LONG_WINDOW_DAYS, "quiet")
        .otherwise("silent")
    )
    return (
        _active_feeds(tenants)
        .join(last_events, ["client_id", "feed"], "left")
        .withColumns({"silent_days": days_since_event, "freshness": freshness})
    )


def find_feed_gaps(
    tenants: DataFrame,
    events: DataFrame,
    days: DateRange,
    min_days: int = SHORT_WINDOW_DAYS,
) -> DataFrame:
    """Find gaps of at least `min_days` consecutive days in each active tenant's feeds."""
    feed_day_key = ["client_id", "feed", "event_date"]
    in_scope = F.col("feed").isin(*FEEDS) & days.covers("event_date")
    event_days = events.filter(in_scope).select(*feed_day_key).distinct()
    # A sentinel row on the day after the range closes any open gap and marks the tenant as active.
    sentinels = _active_feeds(tenants).withColumn(
        "event_date", F.lit(days.end + timedelta(days=1))
    )
    feed_window = Window.partitionBy("client_id", "feed")
    day_after_previous = F.date_add(
        F.lag("event_date").over(feed_window.orderBy("event_date")), 1
    )
    gaps = union_by_name(event_days, sentinels).select(
        "client_id",
        "feed",
        F.coalesce(day_after_previous, F.lit(days.start)).alias("first_date"),
        F.date_sub("event_date", 1).alias("last_date"),
        (F.max("event_date").over(feed_window) > days.end).alias("is_active"),
    )
    return (
        gaps.withColumn("silent_days", F.datediff("last_date", "first_date") + 1)
        .filter(F.col("is_active") & (F.col("silent_days") >= min_days))
        .withColumn("is_open", F.col("last_date") == days.end)
        .drop("is_active")
    )


def _active_feeds(tenants: DataFrame) -> DataFrame:
    return cross_join_values(active_tenants(tenants).select("client_id"), feed=FEEDS)


def _is_missing() -> Column:
    return F.col("is_active") & (F.col("events") == 0)


def _tenant_label() -> Column:
    return words(F.col("client_id"), ": ", F.coalesce("client_name", F.lit("None")))
