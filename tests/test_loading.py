"""Tests for reading alternative file layouts, loading API pages and maintaining warehouse copies."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark import DateRange, Tables
from tallyspark.jobs import ingest, maintenance
from tallyspark.operators import drops
from tallyspark.session import session_settings
from tallyspark.sources.drop_files import find_misplaced_drop_files, read_drop_files
from tallyspark.sources.tenant_tables import mark_missing_tables, read_tenant_tables
from tests.compare import collect_column, collect_rows
from tests.made_up import (
    DAY,
    TODAY,
    make_api_responses,
    copied,
    drop,
    append_to_tables,
    stored,
    tenant,
)
from tests.outputs import Stopped, inject_commit_failure, read_output_table


def write_file(path: Path, **columns: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: pa.array(v, pa.string()) for name, v in columns.items()}), path
    )


def test_drop_files_derive_tenant_date_and_row_number_from_location(
    make_tables, spark, tmp_path
):
    write_file(
        tmp_path / "first/7/2025/03/31/a.parquet", ORDER_ID=["x", "y"], OTHER=["", ""]
    )
    write_file(
        tmp_path / "later/7/2025/04/01/b.parquet", ORDER_ID=["x"], IS_TEST=["True"]
    )
    write_file(tmp_path / "later/notes/c.parquet", ORDER_ID=["stray"])
    roots = {"initial": str(tmp_path / "first"), "updated": str(tmp_path / "later")}
    df = read_drop_files(spark, roots)
    assert df.dtypes == make_tables()["order_drops"].dtypes
    assert collect_rows(df.drop("transaction_id", "date_of_sale", "bill_email")) == [
        (7, "initial", DAY, "a.parquet", 0, "x", None),
        (7, "initial", DAY, "a.parquet", 1, "y", None),
        (7, "updated", TODAY, "b.parquet", 0, "x", "True"),
    ]


def test_only_initial_files_without_date_column_fall_back_to_folder_date(
    spark, tmp_path
):
    initial_dir = tmp_path / "first/7/2025/03/31"
    updated_dir = tmp_path / "later/7/2025/03/31"
    write_file(initial_dir / "a.parquet", ORDER_ID=["no column"])
    write_file(
        initial_dir / "b.parquet",
        ORDER_ID=["null", "own"],
        DATE_OF_SALE=[None, "2025-03-30"],
    )
    write_file(updated_dir / "c.parquet", ORDER_ID=["update"])
    roots = {"initial": str(tmp_path / "first"), "updated": str(tmp_path / "later")}
    df = read_drop_files(spark, roots)
    assert dict(collect_rows(df, "order_id", "date_of_sale")) == {
        "no column": "2025-03-31",
        "null": None,
        "own": "2025-03-30",
        "update": None,
    }
    assert collect_column(
        drops.filter_by_sale_date(df, DateRange(DAY, DAY)), "order_id"
    ) == ["no column"]


def test_drop_files_are_pruned_by_tenant_and_date(spark, tmp_path):
    write_file(tmp_path / "7/2025/03/31/a.parquet", ORDER_ID=["x"])
    for folder in (tmp_path / "7/2025/03/01", tmp_path / "8/2025/03/31"):
        folder.mkdir(parents=True)
        # Deliberately corrupt file that fails the job if it is read.
        (folder / "broken.parquet").write_text("not parquet")
    df = read_drop_files(spark, {"initial": str(tmp_path)}).filter("client_id = 7")
    assert collect_column(
        drops.filter_by_sale_date(df, DateRange(DAY, DAY)), "order_id"
    ) == ["x"]


def test_drop_files_are_read_recursively_and_misplaced_files_are_reported(
    spark, tmp_path
):
    root = tmp_path / "2024/01/my drops"
    valid_paths = ["a.parquet", "9/2025/03/01/a.parquet", "late + more/a.parquet"]
    misplaced_paths = [
        "7/2025/02/30/a.parquet",
        "7/2025/03/31.parquet",
        "x/2025/03/31/a.parquet",
    ]
    for name in [*(f"7/2025/03/31/{name}" for name in valid_paths), *misplaced_paths]:
        write_file(root / name, ORDER_ID=["x"])
    roots = {"initial": f"file://{root}/"}
    rows = collect_rows(
        read_drop_files(spark, roots), "client_id", "snapshot_date", "file_name"
    )
    assert rows == [(7, DAY, name) for name in sorted(valid_paths)]
    reported_paths = collect_column(find_misplaced_drop_files(spark, roots), "path")
    assert reported_paths == [f"file:{root}/{name}" for name in misplaced_paths]


def test_drop_files_with_mixed_schemas_are_read_as_strings(spark, tmp_path):
    folder = tmp_path / "7/2025/03/31"
    write_file(
        folder / "a.parquet",
        ORDER_ID=["1"],
        IS_TEST=["no"],
        DATE_OF_SALE=["2025-03-31"],
    )
    typed_data = {
        "ORDER_ID": [2],
        "IS_TEST": [True],
        "DATE_OF_SALE": [DAY],
        "BILL_EMAIL": [None],
    }
    pq.write_table(pa.table(typed_data), folder / "b.parquet")
    typed_data = {
        "order_id": [3.0],
        "IS_TEST": [0],
        "DATE_OF_SALE": [datetime(2025, 3, 31, 23)],
    }
    pq.write_table(pa.table(typed_data), folder / "c.parquet")
    write_file(folder / "d.parquet", ORDER_ID=[])
    df = read_drop_files(spark, {"updated": str(tmp_path)})
    assert collect_rows(df, "order_id", "is_test", "date_of_sale", "bill_email") == [
        ("1", "no", "2025-03-31", None),
        ("2", "True", "2025-03-31", None),
        ("3", "0", "2025-03-31", None),
    ]


def test_large_drop_file_is_split_across_tasks_and_preserves_row_numbers(
    spark, tmp_path
):
    folder = tmp_path / "7/2025/03/31"
    ids = range(20_000)
    folder.mkdir(parents=True)
    pq.write_table(
        pa.table({"ORDER_ID": ids}), folder / "a.parquet", row_group_size=2000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_drop_files(spark, {"updated": str(tmp_path)})
        rows = collect_rows(
            df.select("row_no", "order_id", F.spark_partition_id().alias("task"))
        )
    assert [row[:2] for row in rows] == [(n, str(n)) for n in ids]
    assert len({task for *_, task in rows}) > 1


@pytest.mark.parametrize("is_mounted", [False, True])
def test_drop_files_with_unusual_names_and_types_load_from_local_and_viewfs(
    spark, tmp_path, is_mounted
):
    folder = tmp_path / "7/2025/03/31"
    sale_time = datetime(2025, 3, 31, 23)
    write_file(folder / "other columns", OTHER=["x"])
    files = {
        "a[1]{2}*%41 é": ([12345678901.0], pa.timestamp("ns")),
        "b": ([float("nan")], pa.timestamp("ms", "Asia/Tokyo")),
        "c": (pa.array([2**64 - 1], pa.uint64()), pa.timestamp("us")),
        "int96": (pa.array(["x"]).dictionary_encode(), pa.timestamp("ns")),
    }
    for name, (ids, timestamp_type) in files.items():
        table = pa.table(
            {"ORDER_ID": ids, "DATE_OF_SALE": pa.array([sale_time], timestamp_type)}
        )
        pq.write_table(
            table, folder / name, use_deprecated_int96_timestamps=name == "int96"
        )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.landing.link./drops", tmp_path.as_uri())
    root = "viewfs://landing/drops" if is_mounted else str(tmp_path)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Dubai"}):
        df = read_drop_files(spark, {"updated": root})
        assert collect_rows(df, "file_name", "order_id", "date_of_sale") == [
            ("a[1]{2}*%41 é", "12345678901", "2025-03-31"),
            ("b", "nan", "2025-04-01"),
            ("c", str(2**64 - 1), "2025-03-31"),
            ("int96", "x", "2025-03-31"),
            ("other columns", None, None),
        ]


def test_drop_file_listing_is_limited_to_requested_dates_and_tenant(spark, tmp_path):
    for folder in ("7/2025/03/30", "7/2025/03/31", "7/2025/04/01", "8/2025/03/31"):
        write_file(tmp_path / folder / "a.parquet", ORDER_ID=["x"])
    roots = {"initial": str(tmp_path)}
    date_range = DateRange(DAY, TODAY)
    assert len(read_drop_files(spark, roots, date_range).inputFiles()) == 3
    assert len(read_drop_files(spark, roots, date_range, tenant=7).inputFiles()) == 2
    assert read_drop_files(spark, roots, date_range, tenant=9).isEmpty()


def test_late_arriving_file_for_open_day_is_included_in_next_merge(make_tables, out):
    tables = make_tables(order_drops=[drop("morning")])
    ingest.merge_drop_snapshots(tables["order_drops"], DAY, out, is_open=True)
    append_to_tables(tables.folder, order_drops=[drop("evening")])
    merged_df = ingest.merge_drop_snapshots(
        tables["order_drops"], TODAY, out, is_open=True
    )
    assert collect_column(merged_df, "order_id") == ["evening", "morning"]
    assert ingest.drop_orders_table(out).progress() == "2025-03-31"


def test_tenant_exports_can_be_partitioned_by_date(make_tables, spark, tmp_path):
    tables = make_tables(
        tenants=[tenant(1), tenant(2)],
        wh_orders=[stored("a"), stored("b", date_of_sale=None)],
    )
    orders_df = tables["wh_orders"]
    prefix = str(tmp_path / "orders_")
    orders_df.drop("client_id").write.parquet(
        f"{prefix}1", partitionBy=["date_of_sale", "loaded_at"]
    )
    assert collect_rows(read_tenant_tables(spark, "wh_orders", prefix)) == collect_rows(
        orders_df
    )
    tenants_df = mark_missing_tables(tables["tenants"], "wh_orders", prefix)
    assert collect_rows(tenants_df, "client_id", "offline_tables") == [
        (1, None),
        (2, ["wh_orders"]),
    ]

    orders_df.drop("client_id").write.parquet(f"{prefix}2")
    dated_df = read_tenant_tables(spark, "wh_orders", prefix).filter(
        "date_of_sale IS NOT NULL"
    )
    assert collect_rows(dated_df, "client_id", "order_id", "date_of_sale") == [
        (1, "a", DAY),
        (2, "a", DAY),
    ]


def test_tenant_tables_are_combined_and_missing_tables_are_marked_offline(
    make_tables, spark, tmp_path
):
    write_file(tmp_path / "orders_1/part-0.parquet", order_id=["a", "b"])
    write_file(tmp_path / "orders_2/part-0.parquet", order_id=[])
    write_file(tmp_path / "orders_3_backup_1/part-0.parquet", order_id=["stale"])
    write_file(tmp_path / "orders_enriched_3/part-0.parquet", order_id=["other table"])
    prefix = str(tmp_path / "orders_")
    tables = make_tables(tenants=[tenant(1), tenant(2), tenant(3)])

    orders_df = read_tenant_tables(spark, "wh_orders", prefix)
    assert orders_df.dtypes == tables["wh_orders"].dtypes
    tenant_tables = Tables(spark, tables.folder, {"wh_orders": orders_df}).of_tenant(1)
    assert collect_rows(tenant_tables["wh_orders"], "client_id", "order_id") == [
        (1, "a"),
        (1, "b"),
    ]
    tenants_df = mark_missing_tables(tables["tenants"], "wh_orders", prefix)
    assert collect_rows(tenants_df, "client_id", "offline_tables") == [
        (1, None),
        (2, None),
        (3, ["wh_orders"]),
    ]


def test_refetched_page_leaves_quarantine_and_reload_is_idempotent(make_tables, out):
    failed_pages = make_api_responses("flagged", 1, http_status=500)
    other_day_pages = make_api_responses("flagged", 1, sale_date=TODAY)
    ingest.load_pages(
        make_tables(api_pages=failed_pages + other_day_pages)["api_pages"], out
    )
    assert collect_rows(
        read_output_table(out / "quarantined_pages"), "outcome", "body"
    ) == [("http_error", failed_pages[0]["body"])]

    refetched_df = make_tables(
        api_pages=failed_pages + make_api_responses("flagged", 1)
    )["api_pages"]
    for _ in range(2):
        ingest.load_pages(refetched_df, out)
        assert collect_rows(
            read_output_table(out / "pages"), "sale_date", "fetches"
        ) == [(DAY, 2), (TODAY, 1)]
        assert read_output_table(out / "quarantined_pages").isEmpty()


def test_entries_from_superseded_fetch_are_deleted(make_tables, out):
    first_fetch = make_api_responses("flagged", 3)
    loaded_df = ingest.load_entries(
        make_tables(api_pages=first_fetch)["api_pages"], "flagged", out
    )
    assert loaded_df.count() == 3
    tables = make_tables(
        api_pages=first_fetch + make_api_responses("flagged", 3, http_status=500)
    )
    ingest.load_entries(tables["api_pages"], "flagged", out)
    assert read_output_table(out / "flagged_transactions").isEmpty()


def test_snapshot_overwrites_previous_and_quarantines_null_key_rows(make_tables, out):
    maintenance.publish_snapshot(
        make_tables(wh_orders=[stored("gone", date_of_sale=TODAY)]), out
    )
    rows = [stored("a", date_of_sale=None), stored(None), stored("b", line_no=None)]
    snapshot_df = maintenance.publish_snapshot(make_tables(wh_orders=rows), out)
    assert collect_rows(snapshot_df, "order_id", "date_of_sale") == [("a", None)]
    assert collect_column(read_output_table(out / "unkeyed_rows"), "order_id") == [
        None,
        "b",
    ]


@pytest.fixture
def out_of_step(make_tables):
    return make_tables(
        wh_orders=[stored("same", order_total=None), stored("new"), stored("repriced")],
        an_orders=[
            copied("same", order_total=None),
            copied("extra"),
            copied("repriced", order_total=Decimal(1)),
        ],
    )


def test_repair_is_idempotent(out_of_step, out):
    assert collect_rows(
        maintenance.repair_analytics(out_of_step, out), "order_id", "action"
    ) == [
        ("extra", "delete"),
        ("new", "insert"),
        ("repriced", "update"),
        ("same", "keep"),
    ]
    assert (
        collect_column(maintenance.repair_analytics(out_of_step, out), "action")
        == ["keep"] * 3
    )


def test_interrupted_repair_leaves_existing_table_intact(out_of_step, out, monkeypatch):
    inject_commit_failure(monkeypatch, 3)
    with pytest.raises(Stopped):
        maintenance.repair_analytics(out_of_step, out)
    assert collect_column(read_output_table(out / "analytics_lines"), "order_id") == [
        "extra",
        "repriced",
        "same",
    ]
    maintenance.repair_analytics(out_of_step, out)
    assert collect_column(read_output_table(out / "analytics_lines"), "order_id") == [
        "new",
        "repriced",
        "same",
    ]
