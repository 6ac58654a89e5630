"""Tests for listing and reading many small files on executors instead of the driver."""

from datetime import datetime, time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyspark import DateRange
from tallyspark.sources import file_trees
from tallyspark.sources.drop_files import read_drop_files, read_file_rows
from tests.compare import collect_rows
from tests.made_up import DAY, TODAY
from tests.test_gathering import write_parquet_files


def test_driver_tracks_only_large_files_among_many_drop_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_trees, "LARGE_FILE_BYTES", 10_000)
    monkeypatch.setattr(file_trees, "_FILES_PER_BATCH", 3)
    small_files = {
        f"{n}/2025/03/31/x/a.parquet": {"ORDER_ID": [n, n + 1]} for n in range(60)
    }
    ignored_paths = [
        "1/2025/03/30/a.parquet",
        "1/2025/03/31/_tmp/a.parquet",
        "1/2025/03/31/.a",
    ]
    write_parquet_files(
        tmp_path, small_files | dict.fromkeys(ignored_paths, {"ORDER_ID": [0]})
    )
    write_parquet_files(tmp_path, {"1/2025/04/01/large": {"ORDER_ID": range(5000)}})
    write_parquet_files(tmp_path, {"1/2025/04/01/long": {"ORDER_ID": ["x"] * 70_000}})
    (tmp_path / "1/2025/03/31/readme.txt").write_text("no drop")
    (tmp_path / "1/2025/03/31/empty.parquet").touch()

    df = read_drop_files(spark, {"updated": str(tmp_path)}, DateRange(DAY, TODAY))
    input_files = [path for path in df.inputFiles() if str(tmp_path) in path]
    assert [path.rpartition("/")[2] for path in input_files] == ["large"]
    rows = df.select(
        "client_id", "snapshot_date", "file_name", "row_no", "order_id"
    ).collect()
    assert sorted(rows) == sorted(
        [
            (n, DAY, "x/a.parquet", row_no, str(n + row_no))
            for n in range(60)
            for row_no in range(2)
        ]
        + [(1, TODAY, "large", row_no, str(row_no)) for row_no in range(5000)]
        + [(1, TODAY, "long", row_no, "x") for row_no in range(70_000)]
    )


def test_small_file_reader_matches_spark_scan(spark, tmp_path, monkeypatch):
    timestamps = [
        datetime(2025, 3, 31, 23, 0, 1, 250_000),
        datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    columns = [
        *(
            pa.array([3, 0.1, 1e30, 1e-9, float("nan"), None], dtype)
            for dtype in ("f4", "f8")
        ),
        *(
            pa.array(timestamps, pa.timestamp(*args))
            for args in (["ns"], ["ms", "Asia/Tokyo"])
        ),
        pa.array([Decimal("1.5"), Decimal("1e-9"), Decimal(0), None]),
        pa.array([2**64 - 1], pa.uint64()),
        pa.array(["x", None]).dictionary_encode(),
        *map(pa.array, ([True, False, None], [DAY], [time(1, 2, 3)], [b"x"], [None])),
    ]
    root = tmp_path / "my drops é"
    folder = root / "7/2025/03/31"
    roots = {"initial": str(root)}
    files = {
        f"[{n}]*%41 +é": {"ORDER_ID": v, "Date_of_Sale": v}
        for n, v in enumerate(columns)
    }
    write_parquet_files(
        folder, files | {"other": {"OTHER": [1, 2]}, "none": {"ORDER_ID": []}}
    )
    int96_table = pa.table({"ORDER_ID": timestamps, "DATE_OF_SALE": timestamps})
    pq.write_table(int96_table, folder / "int96", use_deprecated_int96_timestamps=True)

    expected_df = read_file_rows(spark, roots)
    monkeypatch.setattr(file_trees, "FEW_FILES", 0)
    actual_df = read_file_rows(spark, roots)
    assert actual_df.dtypes == expected_df.dtypes and collect_rows(
        actual_df
    ) == collect_rows(expected_df)


def test_corrupt_small_file_raises_error_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_trees, "FEW_FILES", 0)
    write_parquet_files(tmp_path, {"7/2025/03/31/a.parquet": {"ORDER_ID": [1]}})
    # Deliberately corrupt file that fails the job.
    (tmp_path / "7/2025/03/31/broken.parquet").write_text("not parquet")
    with pytest.raises(PythonException, match="cannot read .*broken.parquet"):
        read_drop_files(spark, {"updated": str(tmp_path)}).count()
