"""Tests for ingesting landed drop files and tenant exports into tables."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tallyspark import DateRange
from tallyspark.jobs import ingest, maintenance
from tallyspark.sinks.folder import Folder
from tests.compare import collect_column, collect_rows
from tests.made_up import DAY, TODAY, days_ago, stored, tenant
from tests.outputs import read_output_csv, read_output_table


def write_parquet_files(root, files: dict[str, dict]) -> None:
    for name, columns in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), root / name)


def test_ingest_casts_values_to_strings_and_derives_sale_date(spark, tmp_path, out):
    files = {
        "initial/7/2025/03/31/a.parquet": {
            "ORDER_ID": [1, 2],
            "DATE_OF_SALE": [DAY, TODAY],
        },
        "initial/7/2025/03/31/x/y/a.parquet": {"ORDER_ID": ["3"], "IS_TEST": [False]},
        "initial/8/2025/03/31/no suffix": {"ORDER_ID": ["4"], "IS_TEST": ["yes"]},
        "updated/8/2025/03/31/a.parquet": {"ORDER_ID": [5]},
        "updated/8/2025/04/01/a.parquet": {
            "ORDER_ID": [6],
            "DATE_OF_SALE": ["2025-03-31"],
        },
        "updated/8/2025/04/02/a.parquet": {"ORDER_ID": [7], "DATE_OF_SALE": [DAY]},
    }
    write_parquet_files(tmp_path / "landing", files)
    (tmp_path / "landing/initial/7/2025/03/31/readme.txt").write_text("no drop")
    df = ingest.ingest_drop_files(Folder(spark, f"{tmp_path}/landing"), TODAY, out)
    location_cols = ("subfolder", "file_name", "row_no")
    assert collect_rows(
        df, "order_id", *location_cols, "is_test", "date_of_sale", "sale_date"
    ) == [
        ("1", "", "a.parquet", 0, None, "2025-03-31", DAY),
        ("2", "", "a.parquet", 1, None, "2025-04-01", None),
        ("3", "x/y", "a.parquet", 0, "False", None, None),
        ("4", "", "no suffix", 0, "yes", None, DAY),
        ("5", "", "a.parquet", 0, None, None, None),
        ("6", "", "a.parquet", 0, None, "2025-03-31", DAY),
        ("7", "", "a.parquet", 0, None, "2025-03-31", None),
    ]


def test_ingest_overwrites_only_requested_snapshot_dates(spark, tmp_path, out):
    root = tmp_path / "landing/initial/7/2025"
    landing = Folder(spark, f"{tmp_path}/landing")
    write_parquet_files(
        root,
        {"03/31/a.parquet": {"ORDER_ID": [1]}, "04/01/a.parquet": {"ORDER_ID": [2]}},
    )
    ingest.ingest_drop_files(landing, TODAY, out)
    write_parquet_files(
        root,
        {"03/31/b.parquet": {"ORDER_ID": [3]}, "04/01/b.parquet": {"ORDER_ID": [4]}},
    )
    today_df = ingest.ingest_drop_files(landing, TODAY, out, DateRange(TODAY, TODAY))
    assert collect_column(today_df, "order_id") == ["2", "4"]
    assert collect_column(read_output_table(out / "landed_drops"), "order_id") == [
        "1",
        "2",
        "4",
    ]


def test_exports_are_combined_and_empty_exports_are_not_reported_missing(
    make_tables, spark, tmp_path, out
):
    closed_row = stored("b", date_of_sale=days_ago(5), end_date=TODAY)
    tables = make_tables(
        tenants=[tenant(1), tenant(2, is_active=False), tenant(3), tenant(4)],
        wh_orders=[
            *[stored("a")] * 2,
            closed_row,
            stored("c", date_of_sale=None, order_total=None),
        ],
    )
    orders_df = tables["wh_orders"].drop("client_id")
    exports = Folder(spark, f"{tmp_path}/exports")
    orders_df.write.parquet(f"{exports.path}/orders_1")
    orders_df.write.parquet(f"{exports.path}/orders_2", partitionBy="date_of_sale")
    (tmp_path / "exports/orders_3").mkdir()

    for _ in range(2):
        totals_df = maintenance.gather_exports(tables["tenants"], exports, out)
    assert collect_rows(totals_df) == [
        (1, True, 4, 3, 1, 2, DAY, Decimal(30)),
        (2, True, 4, 3, 1, 2, DAY, Decimal(30)),
        (3, True, 0, 0, 0, 0, None, Decimal(0)),
        (4, False, None, None, None, None, None, None),
    ]
    assert dict(totals_df.dtypes)["amount"] == "decimal(28,2)"
    combined_df = read_output_table(out / "gathered_orders")
    assert combined_df.dtypes == tables["wh_orders"].dtypes and combined_df.count() == 8
    assert read_output_csv(out / "missing_exports") == [
        {"client_id": "4", "client_name": "Shop 4"}
    ]
