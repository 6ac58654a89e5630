"""Streaming aggregations that keep running totals in Spark's state store.

None uses a watermark, because notices and revenue rows must be counted however late they arrive.
This is affordable since the state holds at most one row per tenant and day. Batches contain updated
totals rather than increments, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import freshness, revenue
from tallyspark.operators.roster import active_tenants
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable, create_empty_df
from tallyspark.sources.tables import Tables
from tallyspark.streaming.batch_log import BatchLog
from tallyspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"


def keep_dispute_counts(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain `dispute_counts`: notices and providers per feed, tenant and day."""
    counts_df = freshness.daily_counts(
        tables.stream("dispute_events", pace.files_per_batch)
    )
    table = StoredTable(out / "dispute_counts", ["event_date"])

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["feed", "client_id", "event_date"])

    run_stream(counts_df, "update", write_batch, table, pace)
    return table.read_or(create_empty_df(tables.spark, counts_df.schema))


def keep_daily_revenue(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain `daily_revenue`: billable rows and their sum per active tenant and report date."""
    revenue_df = revenue.daily_revenue(
        tables.stream("an_enriched", pace.files_per_batch)
    )
    table = StoredTable(out / "daily_revenue", ["report_date"])

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        active_tenants_df = active_tenants(tables["tenants"]).select("client_id")
        table.upsert(
            batch_df.join(active_tenants_df, "client_id"), ["client_id", "report_date"]
        )

    run_stream(revenue_df, "update", write_batch, table, pace)
    return table.read_or(create_empty_df(tables.spark, revenue_df.schema))


def maintain_feed_states(
    tables: Tables,
    end_date: date | Callable[[], date],
    out: Folder,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `feed_states`: the staleness of each active tenant's feeds as of `end_date`.

    The stream can be resumed with a later `end_date`. For a long-running stream, pass a callable
    that returns the current date, so the states advance even when no new files arrive.
    """
    get_end_date = end_date if callable(end_date) else lambda: end_date
    events_df = tables.stream("dispute_events", pace.files_per_batch)
    delivery_days_df = freshness.get_delivery_days(events_df, get_end_date())
    state_table = StoredTable(out / "feed_states")
    delivery_table = StoredTable(out / "deliveries")
    delivery_log = BatchLog(
        delivery_table,
        delivery_days_df.columns,
        lambda df: df.distinct(),
        pace.fold_after,
    )

    def refresh_states() -> None:
        history_df = delivery_log.read_or(
            create_empty_df(tables.spark, delivery_days_df.schema)
        )
        as_of = get_end_date()
        state_table.replace(
            freshness.classify_feed_freshness(tables["tenants"], history_df, as_of),
            as_of.isoformat(),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_log.add(batch_df.distinct(), batch_id)
        refresh_states()

    def refresh_on_date_change() -> None:
        # No batch is triggered without new files, which is exactly when feeds become stale.
        if state_table.progress() != get_end_date().isoformat():
            refresh_states()

    run_stream(
        delivery_days_df,
        "update",
        write_batch,
        state_table,
        pace,
        on_tick=refresh_on_date_change,
    )
    return state_table.read()


def api_health(calls_df: DataFrame) -> DataFrame:
    """Count API calls and failures per commerce system in sliding windows over `fetched_at`."""
    status = F.col("http_status")
    return (
        calls_df.groupBy(
            "crm_name", F.window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE)
        )
        .agg(
            F.col("window.start").alias("window_start"),
            F.count("*").alias("calls"),
            F.count_if(status.isNull()).alias("no_answer"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status >= 500).alias("server_errors"),
            (F.count_if(~status.eqNullSafe(200)) / F.count("*")).alias("failure_share"),
        )
        .drop("window")
    )


def keep_api_health(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain `api_health`, which helps diagnose ERROR verdicts as they occur."""
    health_df = api_health(tables.stream("api_pages", pace.files_per_batch))
    table = StoredTable(out / "api_health")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["crm_name", "window_start"])

    run_stream(health_df, "update", write_batch, table, pace)
    return table.read_or(create_empty_df(tables.spark, health_df.schema))
