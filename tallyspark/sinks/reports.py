"""Sinks for reports and downstream feeds. Like tables, they are overwritten atomically."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_report(folder: Folder, partition_by: Sequence[str] = ()) -> StoredTable:
    """Return a CSV sink with headers. Sort order is preserved across files in filename order."""
    return StoredTable(folder, partition_by, "csv", _CSV_OPTIONS, keep_order=True)


def text_report(folder: Folder, partition_by: Sequence[str] = ()) -> StoredTable:
    """Return a plain text sink for rows with one string column besides the partition columns."""
    return StoredTable(
        folder, partition_by, "text", {"wholetext": "true"}, keep_order=True
    )


def json_feed(folder: Folder) -> StoredTable:
    """Return a JSON Lines sink that omits null fields."""
    return StoredTable(folder, file_format="json", options={"ignoreNullFields": "true"})


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> None:
    """Run independent writes concurrently, since a single report rarely saturates a cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(write_fns))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    for future in futures:
        future.result()
