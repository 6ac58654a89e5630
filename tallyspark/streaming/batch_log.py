"""Merge-on-read storage for keyed streaming results, so batches are appended without rewrites."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sinks.table import StoredTable


@dataclass(frozen=True)
class BatchLog:
    """A base table plus the batches awaiting compaction in its `recent` subfolder.

    Attributes:
        resolve: Deduplicates rows to one per key. The result must not depend on row order,
            batching or repeated rows, which makes it safe to stop the stream at any point.
        fold_after: Number of batches to accumulate before compaction rewrites the affected
            date partitions.
    """

    table: StoredTable
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    fold_after: int

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch that has one row per key. A replayed batch overwrites its earlier write."""
        if not self.table.exists():
            self.table.replace(batch_df)
            return
        recent_table = self._recent.replace_partitions(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        if len(recent_table.current_folders()) >= self.fold_after:
            pending_df = recent_table.read()
            self.table.upsert(
                self.resolve(pending_df.drop("batch_id")), self.keys, self.resolve
            )
            recent_table.replace(pending_df.limit(0))

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Return one row per key as of the latest batch. Filters on the keys are pushed down."""
        base_df = self.table.read_or(default_df)
        if not self._recent.current_folders():
            return base_df
        return self.resolve(base_df.unionByName(self._recent.read().drop("batch_id")))

    @property
    def _recent(self) -> StoredTable:
        return StoredTable(self.table.folder / "recent", ["batch_id"])
