from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyspark.sinks.folder import materialize, new_run_folder
from tallyspark.sinks.reports import csv_report, write_concurrently
from tallyspark.sinks.table import StoredTable
from tests.compare import collect_rows
from tests.outputs import Stopped, read_output_csv, inject_commit_failure


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "part string, key int, value string"
    )


@pytest.fixture
def table(out, frame):
    return StoredTable(out, ["part"]).replace(
        frame(("a", 1, "old"), ("b", 2, "old")), "first"
    )


def test_replace_preserves_snapshot_for_existing_readers(table, frame):
    snapshot_df = table.read()
    table.replace(frame(("c", 3, "new")))
    assert collect_rows(table.read()) == [("c", 3, "new")]
    assert collect_rows(snapshot_df) == [("a", 1, "old"), ("b", 2, "old")]
    assert len(table.unused_folders()) == 1


def test_upsert_rewrites_only_affected_partitions(table, frame):
    _, partition_b_folder = table.current_folders()
    for _ in range(2):
        table.upsert(
            frame(("a", 1, "new"), ("a", None, "new"), (None, 1, "new")),
            ["part", "key"],
        )
    assert collect_rows(table.read()) == [
        (None, 1, "new"),
        ("a", None, "new"),
        ("a", 1, "new"),
        ("b", 2, "old"),
    ]
    assert partition_b_folder in table.current_folders()
    assert table.progress() == "first"


@pytest.mark.parametrize("part", ["a/b=c", "100%", "*", "é ü", "007", "{x,y}"])
def test_upsert_preserves_special_partition_values(out, frame, part):
    table = StoredTable(out, ["part"]).replace(
        frame((part, 1, "old"), (part, 2, "old"))
    )
    table.upsert(frame((part, 2, "new")), ["part", "key"])
    assert collect_rows(table.read()) == [(part, 1, "old"), (part, 2, "new")]


def test_upsert_rejects_keys_missing_partition_column(table, frame):
    with pytest.raises(ValueError):
        table.upsert(frame(("b", 1, "moved")), ["key"])


def test_replace_partitions_with_empty_input_clears_partitions(table, frame):
    assert collect_rows(table.replace_partitions(frame(), also=["a"]).read()) == [
        ("b", 2, "old")
    ]
    empty_df = table.replace_partitions(frame(), also=frame(("b", 0, ""))).read()
    assert empty_df.isEmpty() and empty_df.dtypes == frame().dtypes


def test_failure_before_commit_leaves_rows_and_progress_unchanged(
    table, frame, monkeypatch
):
    inject_commit_failure(monkeypatch, 1)
    with pytest.raises(Stopped):
        table.replace(frame(("a", 1, "lost")), "second")
    assert (collect_rows(table.read(), "value"), table.progress()) == (
        [("old",), ("old",)],
        "first",
    )
    assert table.unused_folders() == []

    table.replace(frame(("a", 1, "new")), "second")
    assert (collect_rows(table.read(), "value"), table.progress()) == (
        [("new",)],
        "second",
    )
    assert len(table.unused_folders()) == 2


def test_task_failure_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert table.read().count() == 2


def test_finds_latest_commit_as_commit_log_grows(spark, out):
    table = StoredTable(out)
    for version in range(1, 18):
        assert table.replace(spark.range(0), progress=str(version)).progress() == str(
            version
        )


def test_table_remains_usable_after_oldest_commit_is_deleted(table, frame):
    table.upsert(frame(("a", 1, "new")), ["part", "key"])
    min(Path(table.folder.path).glob("_commits/*.json")).unlink()
    assert table.exists()
    table.upsert(frame(("c", 3, "added")), ["part", "key"])
    assert collect_rows(table.read()) == [
        ("a", 1, "new"),
        ("b", 2, "old"),
        ("c", 3, "added"),
    ]


def test_existing_commit_cannot_be_overwritten(out):
    out.add_text("commit", "mine")
    with pytest.raises(FileExistsError):
        out.add_text("commit", "theirs")
    assert out.read_text("commit") == "mine"


def test_reading_missing_table_raises(out):
    with pytest.raises(FileNotFoundError):
        StoredTable(out).read()


def test_csv_round_trip_preserves_values(out, frame):
    values = ['say "hi", twice', " padded ", "two\nlines", "back\\slash", "商店 Café"]
    input_df = frame(*[("a", key, value) for key, value in enumerate(values)]).orderBy(
        "key"
    )
    report = csv_report(out).replace(input_df)
    assert [row["value"] for row in read_output_csv(out)] == values
    assert collect_rows(report.read()) == collect_rows(input_df)


def test_write_concurrently_propagates_write_failure(spark):
    def failing_write():
        raise Stopped

    with pytest.raises(Stopped):
        write_concurrently(spark, lambda: None, failing_write)


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
