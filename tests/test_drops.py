from datetime import timedelta

import pytest

from tallyspark.jobs import ingest
from tallyspark.operators import drops
from tallyspark.sinks.table import StoredTable
from tests.compare import collect_rows
from tests.made_up import DAY, TODAY, days_ago, drop, stored
from tests.outputs import Stopped, inject_commit_failure, read_output_table


def update(order_id, **overrides):
    return drop(order_id, **{"feed": "updated", "snapshot_date": TODAY, **overrides})


@pytest.fixture
def dropped(make_tables):
    return lambda *rows: make_tables(order_drops=list(rows))["order_drops"]


def test_deduplication_prefers_valid_transaction_id_then_latest_row(dropped):
    drops_df = dropped(
        drop("placeholder", transaction_id="wins"),
        update("placeholder", transaction_id=" NaN\t"),
        update("same day", snapshot_date=DAY, transaction_id="wins"),
        drop("same day"),
        drop("file", file_name="orders_9", transaction_id="wins"),
        drop("file", file_name="orders_10"),
        drop(None),
        drop(None, transaction_id="wins"),
        drop("too late", transaction_id="wins"),
        update("too late", snapshot_date=TODAY + timedelta(days=1)),
        drop("wrong folder", snapshot_date=TODAY),
        update("before its sale", snapshot_date=days_ago(2)),
    )
    deduplicated_df = drops.winners(drops.filter_candidate_rows(drops_df, TODAY))
    assert collect_rows(deduplicated_df, "order_id", "transaction_id") == [
        (order_id, "wins")
        for order_id in (None, "file", "placeholder", "same day", "too late")
    ]


def test_deduplication_is_idempotent_and_independent_of_partitioning(hostile):
    candidates_df = drops.filter_candidate_rows(hostile["order_drops"])
    deduplicated_df = drops.winners(candidates_df)
    assert collect_rows(
        drops.winners(deduplicated_df.unionByName(candidates_df.repartition(5)))
    ) == collect_rows(deduplicated_df)


def test_warehouse_matching_ignores_sale_date_and_counts_all_current_rows(make_tables):
    tables = make_tables(
        order_drops=[
            drop("moved"),
            drop("lost"),
            drop(" nan"),
            drop("trial", is_test="TRUE"),
        ],
        wh_orders=[
            *[stored("moved", date_of_sale=TODAY)] * 2,
            stored("lost", end_date=TODAY),
            stored("lost", client_id=2),
            stored(" nan"),
            stored("trial"),
        ],
    )
    orders_df = drops.winners(drops.filter_candidate_rows(tables["order_drops"]))
    matches_df = drops.count_warehouse_matches(orders_df, tables["wh_orders"])
    assert collect_rows(
        matches_df, "drop_non_test", "usable_ids", "matched_ids", "matched_rows"
    ) == [(3, 2, 1, 2)]


def test_reloading_snapshot_overwrites_only_that_snapshot(dropped, out):
    ingest.load_drops(
        dropped(drop("a"), drop("b", date_of_sale="NaT"), update("None")), out
    )
    assert collect_rows(read_output_table(out / "quarantined_drops"), "row_class") == [
        ("bad_date",),
        ("bad_id",),
    ]

    ingest.load_drops(dropped(drop("c")), out)
    assert collect_rows(read_output_table(out / "drops"), "order_id") == [
        ("None",),
        ("c",),
    ]
    assert collect_rows(read_output_table(out / "quarantined_drops"), "row_class") == [
        ("bad_id",)
    ]


def test_unknown_feeds_share_a_partition_but_keep_their_names(dropped, out):
    feeds = ["", "__HIVE_DEFAULT_PARTITION__", "initial", "other", "x" * 300]
    report_df = ingest.load_drops(
        dropped(*[drop("a", feed=feed) for feed in feeds]), out
    )
    assert collect_rows(report_df, "feed", "row_count") == [(feed, 1) for feed in feeds]
    assert len(StoredTable(out / "drops").current_folders()) == 2


def test_merge_skips_already_merged_snapshots(dropped, out):
    ingest.merge_drop_snapshots(dropped(drop("a")), DAY, out)
    later_drops_df = dropped(
        drop("slipped in"), update("a", transaction_id="0"), update("b")
    )
    for _ in range(2):
        merged_df = ingest.merge_drop_snapshots(later_drops_df, TODAY, out)
        assert collect_rows(merged_df, "order_id", "feed") == [
            ("a", "initial"),
            ("b", "updated"),
        ]


def test_merge_resumes_after_commit_failure(hostile, out, monkeypatch):
    drops_df = hostile["order_drops"]
    ingest.merge_drop_snapshots(drops_df, days_ago(8), out)
    inject_commit_failure(monkeypatch, 1)
    with pytest.raises(Stopped):
        ingest.merge_drop_snapshots(drops_df, days_ago(2), out)
    assert ingest.drop_orders_table(out).progress() == days_ago(8).isoformat()

    merged_df = ingest.merge_drop_snapshots(drops_df, TODAY, out)
    assert collect_rows(merged_df) == collect_rows(
        drops.winners(drops.filter_candidate_rows(drops_df, TODAY))
    )
