"""Idempotent ingestion of landed API calls and order file drops into tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import api_entries, drops
from tallyspark.operators.paging import validate_pages
from tallyspark.scope import FLAGGED, NESTED, SYSTEMS, TOTALS, DateRange, utc_today
from tallyspark.sinks.folder import Folder, materialize
from tallyspark.sinks.reports import write_concurrently
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.drop_files import read_file_rows
from tallyspark.sources.schemas import INITIAL, ORDER_DAY_KEY, UPDATED

# Maps each system to its target table name and entry parser.
ENTRY_TABLES = {
    TOTALS: ("totals_transactions", api_entries.totals_transactions),
    NESTED: ("nested_line_items", api_entries.nested_line_items),
    FLAGGED: ("flagged_transactions", api_entries.flagged_transactions),
}

# Catch-all partition value for unrecognized systems and feeds.
OTHER = "other"


def load_pages(calls: DataFrame, out: Folder) -> DataFrame:
    """Write valid pages to `pages` and the rest to `quarantined_pages`; return all pages.

    `calls` must include every landed call for its systems and sale dates, because those partitions
    are overwritten. A page whose validity changed since the last load moves to the other table.
    """
    partition_cols = ["crm_name", "sale_date"]
    pages = materialize(
        _encode_partition_column(validate_pages(calls), "crm_name", SYSTEMS)
    )
    is_valid = F.col("outcome") == "good"
    outputs = {
        "pages": pages.filter(is_valid),
        "quarantined_pages": pages.filter(~is_valid),
    }
    write_concurrently(
        out.spark,
        *[
            partial(
                StoredTable(out / name, partition_cols).replace_partitions,
                df,
                also=pages,
            )
            for name, df in outputs.items()
        ],
    )
    return _restore_partition_column(pages, "crm_name")


def load_entries(calls: DataFrame, system: str, out: Folder) -> DataFrame:
    """Parse a system's pages, overwrite their sale date partitions, and return the written rows."""
    table_name, parse_entries = ENTRY_TABLES[system]
    table = StoredTable(out / table_name, ["sale_date"])
    table.replace_partitions(
        parse_entries(calls), also=calls.filter(F.col("crm_name") == system)
    )
    return table.read_last_write()


def load_drops(df: DataFrame, out: Folder) -> DataFrame:
    """Write full snapshots to `drops`, partitioned by feed and day, and report on the written rows.

    Invalid rows are also written to `quarantined_drops` with their `row_class`.
    """
    partition_cols = ["feed", "snapshot_date"]
    table = StoredTable(out / "drops", partition_cols)
    written = table.replace_partitions(
        _encode_partition_column(df, "feed", (INITIAL, UPDATED))
    ).read_last_write()
    invalid = (
        drops.classify_rows(written).filter(F.col("row_class") != "good").distinct()
    )
    StoredTable(out / "quarantined_drops", partition_cols).replace_partitions(
        invalid, also=written
    )
    return drops.build_snapshot_report(_restore_partition_column(written, "feed"))


def ingest_drop_files(
    landing: Folder, as_of: date, out: Folder, snapshot_days: DateRange | None = None
) -> DataFrame:
    """Load files under `<feed>/<tenant>/<yyyy>/<MM>/<dd>` into `landed_drops`; return the rows.

    All source columns are cast to strings. Each row also gets its `subfolder` within the day's
    folder and its effective `sale_date`, based on updates up to `as_of`. If `snapshot_days` is
    given, only those partitions are read and overwritten.
    """
    if not landing.exists():
        raise FileNotFoundError(f"there is no folder {landing.path}")
    feed_paths = {feed: (landing / feed).path for feed in landing.subfolders()}
    raw_df = materialize(read_file_rows(landing.spark, feed_paths, snapshot_days))
    df = drops.with_effective_sale_date(raw_df, as_of).withColumns(
        {
            "file_name": F.substring_index("file_name", "/", -1),
            "subfolder": F.regexp_extract("file_name", "(?s)(.*)/", 1),
        }
    )
    table = StoredTable(out / "landed_drops", ["snapshot_date"])
    if snapshot_days:
        return table.replace_partitions(
            df, also=snapshot_days.dates()
        ).read_last_write()
    return table.replace(df).read()


def drop_orders_table(out: Folder) -> StoredTable:
    """Return the deduplicated `drop_orders` table, whose watermark is the last snapshot merged."""
    return StoredTable(out / "drop_orders", ["sale_date"])


def merge_drop_snapshots(
    df: DataFrame, as_of: date, out: Folder, is_open: bool = False
) -> DataFrame:
    """Incrementally upsert snapshots up to `as_of` into `drop_orders`; return the full table.

    Reads only snapshots after the watermark and rewrites only the affected sale date partitions.
    Days that may still receive files are merged but stay beyond the watermark, so the next run
    rereads them. This applies to any day that has not ended in UTC, and to `as_of` if `is_open`.
    """
    table = drop_orders_table(out)
    if watermark := table.progress():
        watermark_date = date.fromisoformat(watermark)
        if as_of <= watermark_date:
            return table.read()
        df = df.filter(F.col("snapshot_date") > watermark_date)
    updates = drops.winners(drops.filter_candidate_rows(df, as_of))
    yesterday = utc_today() - timedelta(days=1)
    new_watermark = min(as_of - timedelta(days=1) if is_open else as_of, yesterday)
    return table.upsert(
        updates, ORDER_DAY_KEY, drops.winners, progress=new_watermark.isoformat()
    ).read()


def list_days_to_recheck(out: Folder) -> DataFrame:
    """Write `drop_totals` and return the days whose totals changed since the previous write.

    This step is separate from the merge so the next run picks up days merged by an interrupted run.
    """
    table = StoredTable(out / "drop_totals")
    current = drops.compute_daily_totals(drop_orders_table(out).read())
    previous = table.read_or(current.limit(0))
    return (
        table.replace(drops.compare_daily_totals(previous, current))
        .read()
        .filter("needs_recheck")
    )


def _encode_partition_column(
    df: DataFrame, column: str, known_values: Sequence[str]
) -> DataFrame:
    """Make a column safe to partition by, moving unknown values to `other_<column>`.

    Raw values may be empty or too long for a path, and each malformed value would add partitions.
    """
    is_known = F.col(column).isin(*known_values)
    return df.withColumns(
        {
            column: F.when(is_known, F.col(column)).otherwise(OTHER),
            f"{OTHER}_{column}": F.when(~is_known, F.col(column)),
        }
    )


def _restore_partition_column(df: DataFrame, column: str) -> DataFrame:
    other_column = f"{OTHER}_{column}"
    return df.withColumn(column, F.coalesce(other_column, column)).drop(other_column)
