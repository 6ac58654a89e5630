"""Jobs that publish and repair replicas of the warehouse orders."""

from functools import partial

from pyspark.sql import DataFrame

from tallyspark.operators import replication, stores
from tallyspark.sinks.folder import Folder
from tallyspark.sinks.reports import csv_report, write_concurrently
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.schemas import LINE_KEY
from tallyspark.sources.tables import Tables
from tallyspark.sources.tenant_tables import read_tenant_tables, with_availability

# Each tenant's order export folder is named with this prefix followed by the tenant ID.
EXPORT_PREFIX = "orders_"


def gather_exports(tenants: DataFrame, exports: Folder, out: Folder) -> DataFrame:
    """Overwrite `gathered_orders` with the union of all tenant exports; return per-tenant totals.

    Tenants without an export are listed in `missing_exports`, and their totals are null.
    """
    if not exports.exists():
        raise FileNotFoundError(f"there is no folder {exports.path}")
    spark = exports.spark
    prefix = (exports / EXPORT_PREFIX).path
    orders = read_tenant_tables(spark, "wh_orders", prefix, may_be_absent=True)
    export_status = with_availability(
        tenants.select("client_id", "client_name"), prefix
    )
    missing = (
        export_status.filter("NOT available").drop("available").orderBy("client_id")
    )
    table = StoredTable(out / "gathered_orders", ["date_of_sale"])
    write_concurrently(
        spark,
        partial(table.replace, orders),
        partial(csv_report(out / "missing_exports").replace, missing),
    )
    return stores.export_totals(export_status, table.read())


def publish_snapshot(tables: Tables, out: Folder) -> DataFrame:
    """Overwrite `current_orders` with one row per current order line; return the stored table.

    Current rows with a null line key are written to `unkeyed_rows`.
    """
    wh_orders = tables["wh_orders"]
    snapshot = StoredTable(out / "current_orders", ["date_of_sale"])
    write_concurrently(
        tables.spark,
        partial(snapshot.replace, stores.get_current_lines(wh_orders, "loaded_at")),
        partial(
            StoredTable(out / "unkeyed_rows").replace,
            stores.get_current_rows_with_null_keys(wh_orders),
        ),
    )
    return snapshot.read()


def repair_analytics(tables: Tables, out: Folder) -> DataFrame:
    """Sync `analytics_lines` with the warehouse's current lines and return the `repair_log`.

    The table is initialized from the analytics replica's current lines. The log is committed
    before it is applied, and the table is replaced atomically.
    """
    target = StoredTable(out / "analytics_lines")
    if not target.exists():
        replica_lines = stores.get_current_lines(tables["an_orders"], "synced_at")
        target.replace(replica_lines.select(*LINE_KEY, *stores.LINE_VALUE_COLUMNS))
    target_lines = target.read()
    source_lines = stores.get_current_lines(tables["wh_orders"], "loaded_at")
    repair_log = StoredTable(out / "repair_log")
    actions = repair_log.replace(
        replication.plan_repair_actions(source_lines, target_lines)
    ).read()
    target.replace(replication.apply_repair_actions(target_lines, actions))
    return actions
