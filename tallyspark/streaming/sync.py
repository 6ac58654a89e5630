"""Streaming sync check between the warehouse and its analytics replica.

Structured Streaming does not support distinct counts, so the state store tracks the orders seen in
each source and only first occurrences are added to the stored counts. A batch therefore never
rereads earlier orders. The state has one key per order, so it is always kept on disk in RocksDB,
regardless of the session's state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.sql_text import columns
from tallyspark.functions.tolerance import DEFAULT_TOLERANCE
from tallyspark.operators import stores
from tallyspark.operators.frames import union_by_name
from tallyspark.session import ROCKSDB_STATE_STORE_CONF
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable, create_empty_df
from tallyspark.sources.schemas import ORDER_DAY_KEY, TENANT_DAY_KEY
from tallyspark.sources.tables import Tables
from tallyspark.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def keep_sync_verdicts(
    tables: Tables, out: Folder, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain `sync_verdicts`: each source's count of distinct real orders per tenant and day."""
    warehouse_df = stores.real_warehouse_orders(
        tables.stream("wh_orders", pace.files_per_batch)
    )
    analytics_df = stores.real_analytics_orders(
        tables.stream("an_orders", pace.files_per_batch)
    )
    increments_df = _flag_first_occurrences(
        wh_count=warehouse_df, an_count=analytics_df
    )
    table = StoredTable(out / "sync_verdicts", ["sale_date"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The marker is committed atomically with the counts, so a replay is not double-counted.
        marker = f"batch {batch_id}"
        if table.progress() != marker:
            table.upsert(
                _compute_sync_verdicts(batch_df),
                TENANT_DAY_KEY,
                _compute_sync_verdicts,
                progress=marker,
            )

    run_stream(
        increments_df, "update", write_batch, table, pace, ROCKSDB_STATE_STORE_CONF
    )
    return table.read_or(
        _compute_sync_verdicts(create_empty_df(tables.spark, increments_df.schema))
    )


def _flag_first_occurrences(**sources: DataFrame) -> DataFrame:
    """Return one row per order in a batch, with a flag per source: 1 on first occurrence, else 0.

    In a stream, `current_timestamp()` is the batch timestamp, even on replay, so an order is new if
    it has no other timestamp. Unlike `dropDuplicates`, this combines duplicates before the shuffle.
    """
    occurrences_df = union_by_name(
        *[
            df.withColumn(source, F.current_timestamp())
            for source, df in sources.items()
        ]
    )
    is_new_template = (
        "if(min({0}) = max({0}) AND max({0}) = current_timestamp(), 1L, 0L)"
    )
    flags = columns(**{source: is_new_template.format(source) for source in sources})
    return occurrences_df.groupBy(ORDER_DAY_KEY).agg(*flags).drop("order_id")


def _compute_sync_verdicts(counts: DataFrame) -> DataFrame:
    sums = columns(wh_count="sum(wh_count)", an_count="sum(an_count)")
    within_tolerance = DEFAULT_TOLERANCE.agree(F.col("wh_count"), F.col("an_count"))
    return (
        counts.groupBy(TENANT_DAY_KEY)
        .agg(*sums)
        .withColumn("sync_pass", within_tolerance)
    )
