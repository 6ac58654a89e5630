"""Streaming jobs that output one row per order.

The output table already holds the state, so it is not duplicated in Spark's state store. Each batch
is appended to a log, and periodic compaction rewrites the affected date partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import drops, replication
from tallyspark.operators.frames import salted_join
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.reports import write_concurrently
from tallyspark.sinks.table import StoredTable, create_empty_df
from tallyspark.sources.schemas import LINE_VERSION_KEY, ORDER_DAY_KEY
from tallyspark.sources.tables import Tables
from tallyspark.streaming.batch_log import BatchLog
from tallyspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_LOAD_KEY = [*LINE_VERSION_KEY, "loaded_at"]


def keep_drop_orders(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain deduplicated orders in `live_drop_orders`, and quarantine `undated_drops`."""
    drops_df = tables.stream("order_drops", pace.files_per_batch)
    table = StoredTable(out / "live_drop_orders", ["sale_date"])
    order_log = BatchLog(table, ORDER_DAY_KEY, drops.winners, pace.fold_after)
    quarantine = StoredTable(out / "undated_drops", ["batch_id"])

    def deduplicate_orders(df: DataFrame) -> DataFrame:
        return drops.winners(drops.filter_candidate_rows(df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        undated_df = (
            drops.with_sale_date(batch_df)
            .filter(F.col("sale_date").isNull())
            .drop("sale_date")
        )
        write_concurrently(
            batch_df.sparkSession,
            partial(order_log.add, deduplicate_orders(batch_df), batch_id),
            partial(
                quarantine.replace_partitions,
                undated_df.withColumn("batch_id", F.lit(batch_id)),
            ),
        )

    run_stream(drops_df, "append", write_batch, table, pace)
    return order_log.read_or(
        create_empty_df(tables.spark, deduplicate_orders(drops_df).schema)
    )


def keep_replication_pairs(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain `replication_pairs`: each warehouse load matched to its copy, if replicated in time.

    A load is recorded as not copied on arrival and is updated once its copy arrives. All loads and
    copies are retained in `replication_events`, since they can arrive in either order.
    """
    events_df = replication.build_load_and_copy_events(
        tables.stream("wh_orders", pace.files_per_batch),
        tables.stream("an_orders", pace.files_per_batch),
    )
    empty_events_df = create_empty_df(tables.spark, events_df.schema)
    event_table = StoredTable(out / "replication_events", ["start_date"])
    pair_table = StoredTable(out / "replication_pairs", ["start_date"])
    event_log = BatchLog(
        event_table, events_df.columns, lambda df: df.distinct(), pace.fold_after
    )
    pair_log = BatchLog(
        pair_table, _LOAD_KEY, _deduplicate_by_earliest_sync, pace.fold_after
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.add(batch_df.distinct(), batch_id)
        history_df = event_log.read_or(empty_events_df)
        if pair_table.exists():
            # Collect dates as epoch days, since a corrupt date may be outside Python's date range.
            epoch_days = batch_df.select(F.unix_date("start_date")).distinct().collect()
            dates = [
                F.date_from_unix_date(F.lit(epoch_day)) for (epoch_day,) in epoch_days
            ]
            history_df = history_df.filter(F.col("start_date").isin(dates))
            versions_df = batch_df.select(LINE_VERSION_KEY).distinct()
            history_df = salted_join(
                history_df, versions_df, LINE_VERSION_KEY, "happened_at", "semi"
            )
        pair_log.add(replication.match_loads_to_copies(history_df), batch_id)

    run_stream(events_df, "append", write_batch, pair_table, pace)
    return pair_log.read_or(replication.match_loads_to_copies(empty_events_df))


def _deduplicate_by_earliest_sync(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_LOAD_KEY).agg(
        F.min("synced_at").alias("synced_at"),
        F.bool_or("copied_in_time").alias("copied_in_time"),
    )
