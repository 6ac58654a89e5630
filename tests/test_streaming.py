"""Streaming results must match batch results regardless of arrival order or restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyspark import StoredTable, Tables
from tallyspark.operators.api_counts import select_first_successful_attempts
from tallyspark.streaming import orders, pages, sync, totals
from tallyspark.streaming.batch_log import BatchLog
from tallyspark.streaming.runner import TriggerConfig
from tests.compare import assert_matches_sql, collect_column, collect_rows
from tests.hostile import generate_adversarial_tables
from tests.made_up import (
    DAY,
    NOON,
    TODAY,
    call,
    copied,
    days_ago,
    drop,
    append_to_tables,
    notice,
    stored,
    tenant,
)
from tests.outputs import Stopped, inject_commit_failure, read_output_table

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1, fold_after=2)


def keep_drop_winners(tables, out, pace):
    return orders.keep_drop_orders(tables, out, pace).drop("bill_email", "is_test")


def keep_feed_states(tables, out, pace):
    return totals.maintain_feed_states(tables, DAY, out, pace)


def keep_api_counts(tables, out, pace):
    return select_first_successful_attempts(pages.keep_page_facts(tables, out, pace))


STREAMS = {
    "stream_api_counts": (keep_api_counts, ["api_pages"]),
    "stream_drop_dedup": (keep_drop_winners, ["order_drops"]),
    "stream_sync_monitor": (sync.keep_sync_verdicts, ["wh_orders", "an_orders"]),
    "stream_replication_match": (
        orders.keep_replication_pairs,
        ["wh_orders", "an_orders"],
    ),
    "stream_dispute_daily_counts": (totals.keep_dispute_counts, ["dispute_events"]),
    "stream_feed_silence": (keep_feed_states, ["dispute_events"]),
    "stream_daily_revenue": (totals.keep_daily_revenue, ["an_enriched"]),
    "stream_api_health": (totals.keep_api_health, ["api_pages"]),
}


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tmp_path, out, monkeypatch, name, after_commit
):
    run_stream, sources = STREAMS[name]
    rows_by_table = generate_adversarial_tables(seed=2)
    for source in sources:
        random.Random(after_commit).shuffle(rows_by_table[source])
    tables = Tables(spark, str(tmp_path / "landing"))

    def append_chunk(index: int) -> None:
        append_to_tables(
            tables.folder,
            **{source: rows_by_table[source][index::3] for source in sources},
        )

    append_to_tables(tables.folder, tenants=rows_by_table["tenants"])
    append_chunk(0)
    run_stream(tables, out, ONE_FILE_PER_BATCH)

    append_chunk(1)
    append_chunk(2)
    inject_commit_failure(monkeypatch, 1, after_commit)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream(tables, out, ONE_FILE_PER_BATCH)
    assert_matches_sql(run_stream(tables, out, ONE_FILE_PER_BATCH), name, tables.folder)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_input_returns_empty_result(spark, tmp_path, out, name):
    run_stream, sources = STREAMS[name]
    append_to_tables(tmp_path, tenants=[])
    for source in sources:
        (tmp_path / f"{source}.parquet").mkdir()
    assert run_stream(Tables(spark, str(tmp_path)), out, ONE_FILE_PER_BATCH).isEmpty()


def test_file_with_old_modification_time_is_processed(make_tables, out):
    tables = make_tables(dispute_events=[notice()])
    totals.keep_dispute_counts(tables, out)
    append_to_tables(tables.folder, dispute_events=[notice()])
    os.utime(
        max((Path(tables.folder) / "dispute_events.parquet").iterdir()), (1000, 1000)
    )
    assert collect_column(totals.keep_dispute_counts(tables, out), "event_count") == [2]


def test_undated_drop_rows_are_quarantined_exactly_once(make_tables, out, monkeypatch):
    tables = make_tables(
        order_drops=[drop("good"), drop("undated", date_of_sale="03/31/2025")]
    )
    inject_commit_failure(monkeypatch, 2, after=True)
    with pytest.raises(StreamingQueryException):
        orders.keep_drop_orders(tables, out)
    assert collect_column(orders.keep_drop_orders(tables, out), "order_id") == ["good"]
    assert collect_column(read_output_table(out / "undated_drops"), "order_id") == [
        "undated"
    ]


def test_sync_counts_deduplicate_orders_in_each_source(make_tables, out):
    tables = make_tables(wh_orders=[stored("a"), stored("a")])

    def refresh_counts():
        return collect_rows(
            sync.keep_sync_verdicts(tables, out), "wh_count", "an_count"
        )

    assert refresh_counts() == [(1, 0)]
    append_to_tables(tables.folder, an_orders=[copied("a")])
    assert refresh_counts() == [(1, 1)]
    append_to_tables(
        tables.folder, wh_orders=[stored("a"), stored("b")], an_orders=[copied("a")]
    )
    assert refresh_counts() == [(2, 1)]


def test_stateful_stream_does_not_write_one_file_per_task_and_day(sample, out):
    counts_df = totals.keep_dispute_counts(sample, out)
    shuffle_partitions = int(sample.spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(counts_df.inputFiles())
        < counts_df.select("event_date").distinct().count() + shuffle_partitions
    )


def test_batch_override_cannot_be_read_as_stream(sample):
    with pytest.raises(ValueError, match="not a stream"):
        sample.with_overrides(an_orders=sample["an_orders"]).stream("an_orders")


def test_replication_pair_is_updated_when_replica_arrives(make_tables, out):
    epsilon = timedelta(microseconds=1)
    deadline = NOON + timedelta(hours=24)
    out_of_window_rows = [
        copied("a", synced_at=ts) for ts in (NOON - epsilon, deadline + epsilon)
    ]
    tables = make_tables(wh_orders=[stored("a")], an_orders=out_of_window_rows)

    def refresh_pairs():
        return collect_rows(
            orders.keep_replication_pairs(tables, out), "synced_at", "copied_in_time"
        )

    assert refresh_pairs() == [(None, False)]
    for synced_at in (deadline, NOON):
        append_to_tables(tables.folder, an_orders=[copied("a", synced_at=synced_at)])
        assert refresh_pairs() == [(synced_at, True)]


def test_feed_states_update_as_date_advances_without_new_files(make_tables, out):
    dispute_events = [notice(event_date=days_ago(5)), notice(event_date=TODAY)]
    tables = make_tables(tenants=[tenant()], dispute_events=dispute_events)

    def refresh_alert_state(as_of_date):
        states_df = totals.maintain_feed_states(tables, as_of_date, out).filter(
            "feed = 'alert'"
        )
        return collect_rows(states_df, "silent_days", "freshness")

    assert refresh_alert_state(DAY) == [(4, "quiet")]
    assert refresh_alert_state(TODAY) == [(0, "fresh")]
    assert refresh_alert_state(TODAY + timedelta(days=7)) == [(7, "silent")]


def test_running_monitor_detects_stale_feed(make_tables, out):
    tables = make_tables(tenants=[tenant()], dispute_events=[notice()])
    state_table = StoredTable(out / "feed_states")
    observed_states = []

    def fake_clock():
        """Advance three days once the feed is "fresh"; stop on "quiet" or after over 20 readings."""
        if state_table.exists():
            observed_states.extend(
                collect_column(state_table.read().filter("feed = 'alert'"), "freshness")
            )
        if "quiet" in observed_states or len(observed_states) > 20:
            raise Stopped
        return DAY + timedelta(days=3 if "fresh" in observed_states else 0)

    with pytest.raises(Stopped):
        totals.maintain_feed_states(
            tables, fake_clock, out, TriggerConfig(interval="1 second")
        )
    assert observed_states[-2:] == ["fresh", "quiet"]


@pytest.mark.parametrize(
    "name, outputs",
    [
        ("stream_api_counts", ["page_facts"]),
        ("stream_drop_dedup", ["live_drop_orders"]),
        ("stream_replication_match", ["replication_events", "replication_pairs"]),
    ],
)
def test_single_row_batch_does_not_rewrite_date_partitions(
    make_tables, out, name, outputs
):
    def make_source_rows(*order_ids):
        api_pages = [call("idlist", request, {}) for request in order_ids]
        order_rows = {
            "order_drops": map(drop, order_ids),
            "wh_orders": map(stored, order_ids),
        }
        return {"api_pages": api_pages} | {
            table: list(rows) for table, rows in order_rows.items()
        }

    run_stream = STREAMS[name][0]
    tables = make_tables(**make_source_rows("a", "b", "c"))
    run_stream(tables, out, TriggerConfig())
    folders_before = [StoredTable(out / output).current_folders() for output in outputs]
    append_to_tables(tables.folder, **make_source_rows("late"))
    run_stream(tables, out, TriggerConfig())
    assert [
        StoredTable(out / output).current_folders() for output in outputs
    ] == folders_before
    assert all(
        read_output_table(out / output / "recent").count() == 1 for output in outputs
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, out, monkeypatch
):
    batch_log = BatchLog(
        StoredTable(out), ["id"], lambda df: df.distinct(), fold_after=2
    )
    batch_log.add(spark.range(2), 0)
    batch_log.add(spark.range(1, 3), 1)
    inject_commit_failure(monkeypatch, 2, after=True)
    with pytest.raises(Stopped):
        batch_log.add(spark.range(2, 4), 2)
    assert collect_column(batch_log.read_or(spark.range(0)), "id") == [0, 1, 2, 3]
    batch_log.add(spark.range(2, 4), 2)
    assert (
        collect_column(read_output_table(out), "id") == [0, 1, 2, 3]
        and read_output_table(out / "recent").isEmpty()
    )
