"""Shared DataFrame helpers for corpus operators. None sends all rows for a key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.kernels.batches import releasing_memory, iter_text_chunks
from tallyspark.operators.frames import is_broadcast_enabled, salted_join
from tallyspark.session import session_settings
from tallyspark.sinks.folder import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

MAX_BROADCAST_BYTES = 16 << 20

_MATERIALIZE_CONF = {
    # Delete shuffle files as soon as the table is written to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each exist off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a table in the shared directory so it survives executor loss."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from `doc_id` and a text hash, since IDs may be null or non-unique.

    Duplicate rows share the same key.
    """
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def broadcast_or_salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Left join a lookup table that is usually small, such as one row per source or host.

    If broadcasting is enabled and the table's measured size is within the limit, broadcast it to
    avoid shuffling document text. Otherwise, fall back to `salted_join`.
    """
    lookup_df = stored(lookup_df)
    (size,) = lookup_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    if is_broadcast_enabled(df.sparkSession) and size <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, [key], salt_col)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Column, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of `value` over all preceding rows.

    Only the subtotals, one per range partition, are shuffled to a single task.
    """
    partitioned = stored(
        df.repartitionByRange(order_by).withColumn("range", F.spark_partition_id())
    )
    preceding = (Window.unboundedPreceding, -1)
    partition_offset = F.sum("total").over(
        Window.orderBy("range").rowsBetween(*preceding)
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(F.sum(value).alias("total"))
        .select("range", F.zeroifnull(partition_offset).alias(output_col))
    )
    local_sum = F.sum(value).over(
        Window.partitionBy("range").orderBy(order_by).rowsBetween(*preceding)
    )
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumn(output_col, F.col(output_col) + F.zeroifnull(local_sum))
        .drop("range")
    )


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a kernel to Arrow batches, chunked by the byte size of the `text` column."""

    @releasing_memory
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(kernel, iter_text_chunks(batches))

    return df.mapInArrow(process_partition, schema)
