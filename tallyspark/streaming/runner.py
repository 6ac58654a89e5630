"""Runner for streaming queries that write to stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyspark.session import session_settings
from tallyspark.sinks.table import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a stream.

    Attributes:
        interval: Processing-time trigger interval, such as "5 minutes". If unset, the stream
            processes all available files and then stops.
        files_per_batch: Maximum number of files per table in each micro-batch.
        fold_after: Number of batches that an order-level or page-level output appends before
            compaction rewrites the affected date partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    fold_after: int = 100


AVAILABLE_NOW = TriggerConfig()

TICK_SECONDS = 5


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    table: StoredTable,
    trigger_config: TriggerConfig,
    settings: Mapping[str, str] | None = None,
    on_tick: Callable[[], object] = lambda: None,
) -> None:
    """Call `write_batch` on each micro-batch, resuming from a checkpoint in the table's folder.

    On restart, Spark replays the batch that was in progress, so `write_batch` must be idempotent.

    Args:
        settings: Spark settings for this query only. The query clones the session when it starts.
        on_tick: Called every few seconds while the stream runs, with or without new files, and once
            after it terminates. It never runs while a batch is being written.
    """
    write_lock = threading.Lock()

    def write_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with write_lock:
            write_batch(batch_df, batch_id)

    def persist_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a stateful batch updates the state store, so it must be evaluated exactly once.
        batch_df.persist().count()
        try:
            write_with_lock(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_lock if output_mode == "append" else persist_and_write)
        .option("checkpointLocation", (table.folder / "_checkpoint").path)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    try:
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(TICK_SECONDS)
            with write_lock:
                on_tick()
    finally:
        query.stop()
