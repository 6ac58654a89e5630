"""Freshness checks for the alert and chargeback feeds. Notices are written but not sent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import freshness
from tallyspark.operators.freshness import FEEDS, LONG_WINDOW_DAYS, WINDOWS
from tallyspark.scope import DateRange
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.reports import csv_report, text_report, write_concurrently
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.tables import Tables


def run_feed_check(tables: Tables, feed: str, end: date, out: Folder) -> DataFrame:
    """Check a feed's freshness for the week ending on `end`; return a report by active tenant.

    Writes `report`, `report_3d` and `report_7d` to a subfolder named after the feed, and updates
    the feed's partitions of the `write_notices` outputs.
    """
    table = StoredTable(out / feed / "report")

    def write_window_report(window_days: int) -> None:
        window_report = _build_window_report(table.read(), feed, end, window_days)
        csv_report(out / feed / f"report_{window_days}d").replace(window_report)

    def write_reports() -> None:
        report = freshness.build_feed_report(
            tables["tenants"], tables["dispute_events"], feed, end
        )
        table.replace(report)
        write_concurrently(
            tables.spark, *[partial(write_window_report, days) for days in WINDOWS]
        )

    write_concurrently(
        tables.spark, write_reports, partial(write_notices, tables, end, out, [feed])
    )
    return table.read()


def write_notices(
    tables: Tables, end: date, out: Folder, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Write `feed_reach`, `silent_tenants` and `notice` for `feeds`; return their coverage."""
    df = freshness.feed_reach(tables["tenants"], tables["dispute_events"], end, feeds)
    table = StoredTable(out / "feed_reach", ["feed"]).replace_partitions(df, also=feeds)
    reach = table.read_last_write()
    tenant_report = csv_report(out / "silent_tenants", ["feed"])
    notices = text_report(out / "notice", ["feed"])
    write_concurrently(
        tables.spark,
        partial(
            tenant_report.replace_partitions,
            freshness.silent_tenants(reach),
            also=feeds,
        ),
        partial(
            notices.replace_partitions,
            freshness.notices(reach, end, feeds).drop("client_id"),
        ),
    )
    return freshness.compute_feed_coverage(reach, end, feeds)


def _build_window_report(
    report: DataFrame, feed: str, end: date, window_days: int
) -> DataFrame:
    """Format one report window with a column per date and a dash for days without events."""
    numbered_days = enumerate(DateRange.ending(end, LONG_WINDOW_DAYS).dates(), start=1)
    count_cols = [
        F.coalesce(F.col(f"day_{number}").cast("string"), F.lit("—")).alias(
            f"{day:%m/%d}"
        )
        for number, day in numbered_days
    ]
    summary = freshness.summary_column(feed, window_days)
    return report.orderBy("client_id").select(
        "client_id", "client_name", *count_cols[-window_days:], summary
    )
