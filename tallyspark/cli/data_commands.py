"""CLI commands for ingestion, table repair and streaming updates."""

from argparse import Namespace
from datetime import date, timedelta

from tallyspark.cli.arguments import (
    InvalidArgumentsError,
    add_command,
    add_date_range_args,
    int_at_least,
    get_date_range,
    iso_date,
)
from tallyspark.cli.inputs import get_drop_roots
from tallyspark.exit_codes import FINDINGS, OK
from tallyspark.jobs import ingest, maintenance
from tallyspark.scope import DateRange, utc_today
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.drop_files import find_misplaced_drop_files
from tallyspark.sources.tables import Tables
from tallyspark.streaming import orders, pages, sync, totals
from tallyspark.streaming.runner import AVAILABLE_NOW, TriggerConfig

FEED_STATES = "feed-states"
STREAMS = {
    "page-facts": pages.keep_page_facts,
    "drop-orders": orders.keep_drop_orders,
    "sync-verdicts": sync.keep_sync_verdicts,
    "replication-pairs": orders.keep_replication_pairs,
    "dispute-counts": totals.keep_dispute_counts,
    "daily-revenue": totals.keep_daily_revenue,
    "api-health": totals.keep_api_health,
}


def register(subparsers) -> None:
    add_date_range_args(add_command(subparsers, "load-pages", load_pages), iso_date)
    parser = add_command(subparsers, "load-drops", load_drops)
    parser.set_defaults(snapshot_days=lambda args, _out: get_date_range(args))
    add_date_range_args(parser, iso_date)
    add_command(subparsers, "merge-drops", merge_drops).set_defaults(
        snapshot_days=_get_unmerged_date_range
    )
    add_command(subparsers, "snapshot", snapshot)
    add_command(subparsers, "repair", repair)

    parser = add_command(subparsers, "gather-drops", gather_drops, other_inputs=False)
    parser.add_argument("landing", help="the folder that holds feed/tenant/yyyy/MM/dd")
    add_date_range_args(parser, iso_date)
    parser = add_command(subparsers, "gather-exports", gather_exports)
    parser.add_argument("exports", help="the folder that holds orders_<client_id>")

    parser = add_command(subparsers, "stream", stream, other_inputs=False)
    parser.add_argument("name", choices=[*STREAMS, FEED_STATES])
    parser.add_argument(
        "--interval", help="keep running, such as '5 minutes' (default: catch up)"
    )
    parser.add_argument(
        "--files-per-batch", type=int_at_least(1), help="per table (default: no limit)"
    )
    parser.add_argument(
        "--fold-after",
        type=int_at_least(1),
        default=AVAILABLE_NOW.fold_after,
        help="batches to append before their days are rewritten (default: %(default)s)",
    )

    parser = add_command(subparsers, "folders", folders, other_inputs=False)
    parser.add_argument("output", help="an output under --out, such as trailing/digest")
    parser.add_argument(
        "--unused", action="store_true", help="list what may be cleaned up instead"
    )


def load_pages(args: Namespace, tables: Tables, out: Folder) -> int:
    """Validate landed API calls and extract their transactions, optionally by sale date range."""
    api_calls_df = tables["api_pages"]
    if date_range := get_date_range(args):
        api_calls_df = api_calls_df.filter(date_range.covers("sale_date"))
    pages_df = ingest.load_pages(api_calls_df, out)
    for system in ingest.ENTRY_TABLES:
        ingest.load_entries(api_calls_df, system, out)
    pages_df.groupBy("outcome").count().orderBy("outcome").show()
    return OK


def load_drops(args: Namespace, tables: Tables, out: Folder) -> int:
    """Load drops by feed and day for some or all snapshot dates, and report invalid rows."""
    drops_df = tables["order_drops"]
    if date_range := get_date_range(args):
        drops_df = drops_df.filter(date_range.covers("snapshot_date"))
    print(
        *StoredTable(out / "drop_report")
        .replace(ingest.load_drops(drops_df, out))
        .current_folders()
    )
    if roots := get_drop_roots(args):
        quarantine = StoredTable(out / "quarantined_files")
        if (
            count := quarantine.replace(find_misplaced_drop_files(tables.spark, roots))
            .read()
            .count()
        ):
            print(
                f"{count} file(s) lie outside tenant/yyyy/MM/dd; see {quarantine.folder.path}"
            )
            return FINDINGS
    return OK


def gather_drops(args: Namespace, tables: Tables, out: Folder) -> int:
    """Ingest drop files of mixed types into one table, optionally by snapshot date range."""
    landing_dir = Folder(tables.spark, args.landing)
    drops_df = ingest.ingest_drop_files(
        landing_dir, args.report_day, out, get_date_range(args)
    )
    print(f"{drops_df.count()} row(s) gathered")
    return OK


def gather_exports(args: Namespace, tables: Tables, out: Folder) -> int:
    """Consolidate per-tenant order exports into one table and report tenants with no export."""
    exports_dir = Folder(tables.spark, args.exports)
    tenant_totals_df = maintenance.gather_exports(tables["tenants"], exports_dir, out)
    stored_df = StoredTable(out / "export_totals").replace(tenant_totals_df).read()
    missing_count = stored_df.filter("NOT available").count()
    print(f"{missing_count} tenant(s) without an export")
    return FINDINGS if missing_count else OK


def merge_drops(args: Namespace, tables: Tables, out: Folder) -> int:
    """Merge new snapshots into the orders table. Report-day snapshots are reprocessed next run."""
    ingest.merge_drop_snapshots(
        tables["order_drops"], args.report_day, out, is_open=True
    )
    print(f"snapshots are complete through {ingest.drop_orders_table(out).progress()}")
    print(
        f"{ingest.list_days_to_recheck(out).count()} tenant day(s) changed and need a new check"
    )
    return OK


def snapshot(_args: Namespace, tables: Tables, out: Folder) -> int:
    """Publish the current version of every warehouse order line."""
    print(f"{maintenance.publish_snapshot(tables, out).count()} current order line(s)")
    return OK


def repair(_args: Namespace, tables: Tables, out: Folder) -> int:
    """Repair the stored analytics replica from the warehouse."""
    maintenance.repair_analytics(tables, out).groupBy("action").count().orderBy(
        "action"
    ).show()
    return OK


def stream(args: Namespace, tables: Tables, out: Folder) -> int:
    """Update a table incrementally as files land, resuming from the last checkpoint."""
    trigger = TriggerConfig(args.interval, args.files_per_batch, args.fold_after)
    if args.name == FEED_STATES:
        # Treat the report day as today at startup, then advance it with the wall clock.
        date_offset = utc_today() - args.report_day + timedelta(days=1)
        totals.maintain_feed_states(
            tables, lambda: utc_today() - date_offset, out, trigger
        )
    else:
        STREAMS[args.name](tables, out, trigger)
    return OK


def folders(args: Namespace, _tables: Tables, out: Folder) -> int:
    """Print the folders containing an output table's current files, one per line."""
    table = StoredTable(out / args.output)
    if not table.exists():
        raise InvalidArgumentsError(f"nothing has been written to {table.folder.path}")
    for path in table.unused_folders() if args.unused else table.current_folders():
        print(path)
    return OK


def _get_unmerged_date_range(args: Namespace, out: Folder) -> DateRange | None:
    if watermark := ingest.drop_orders_table(out).progress():
        start_date = date.fromisoformat(watermark) + timedelta(days=1)
        return DateRange(min(start_date, args.report_day), args.report_day)
    return None
