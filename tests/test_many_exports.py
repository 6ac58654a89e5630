"""Tests for listing and reading many tenant exports on executors instead of the driver."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import NULL_PARTITION
from tallyspark.sources import file_trees
from tallyspark.sources.tenant_tables import read_tenant_tables, with_availability
from tests.compare import collect_column, sort_rows, collect_rows
from tests.made_up import DAY, TODAY
from tests.test_gathering import write_parquet_files


def test_driver_tracks_only_large_files_among_many_exports(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_trees, "LARGE_FILE_BYTES", 10_000)
    total = Decimal("1.50")
    loaded_at = datetime(2025, 3, 31, 23)
    order = {
        "LINE_NO": [1],
        "order_total": [total],
        "date_of_sale": [TODAY],
        "loaded_at": [loaded_at],
    }
    files = {f"orders_{n}/a.parquet": order for n in range(40)}
    files |= {
        f"orders_40/date_of_sale={day}/x/a": order for day in (DAY, NULL_PARTITION)
    }
    files[f"orders_41/date_of_sale={DAY}/large"] = {
        "order_id": [str(n) for n in range(5000)]
    }
    files |= {"orders_42/a.parquet": {"order_id": []}, "orders_1_old/a.parquet": order}
    write_parquet_files(tmp_path, files)

    df = read_tenant_tables(spark, "wh_orders", f"{tmp_path}/orders_")
    input_files = [path for path in df.inputFiles() if str(tmp_path) in path]
    assert [path.rpartition("/")[2] for path in input_files] == ["large"]
    columns = (
        "client_id",
        "date_of_sale",
        "order_id",
        "line_no",
        "order_total",
        "loaded_at",
    )
    assert collect_rows(df, *columns) == sort_rows(
        [(n, TODAY, None, 1, total, loaded_at) for n in range(40)]
        + [(40, day, None, 1, total, loaded_at) for day in (DAY, None)]
        + [(41, DAY, str(n), None, None, None) for n in range(5000)]
    )


def test_availability_check_does_not_list_tenant_folders_on_driver(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "subfolders")
    (tmp_path / "orders_1").mkdir()
    (tmp_path / "orders_2").write_text("a file")
    tenants_df = with_availability(
        spark.range(3).toDF("client_id"), f"{tmp_path}/orders_"
    )
    assert collect_column(tenants_df.filter("available"), "client_id") == [1]


def test_exports_load_from_viewfs_and_unknown_prefix_raises(spark, tmp_path):
    write_parquet_files(
        tmp_path, {f"orders_1/date_of_sale={DAY}/a.parquet": {"order_id": ["a"]}}
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.warehouse.link./exports", tmp_path.as_uri())
    df = read_tenant_tables(spark, "wh_orders", "viewfs://warehouse/exports/orders_")
    assert collect_rows(df, "client_id", "order_id", "date_of_sale") == [(1, "a", DAY)]
    with pytest.raises(FileNotFoundError):
        read_tenant_tables(spark, "wh_orders", f"{tmp_path}/invoices_")
