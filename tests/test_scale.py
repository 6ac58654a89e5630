"""Tests for the physical plan properties required to run at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyspark import Scope, Tables
from tallyspark.operators import (
    api_counts,
    ratio_checks,
    replication,
    sampling,
    verdict_reports,
    verdict_summaries,
)
from tallyspark.operators.checks import compute_full_verdicts, sync_check
from tallyspark.operators.roster import filter_tables_by_systems
from tallyspark.plans.period import DEFAULT_PERIOD
from tallyspark.session import session_settings
from tallyspark.sinks.folder import materialize
from tallyspark.sources.schemas import ORDER
from tallyspark.sources.tables import read_catalog_table
from tests.compare import collect_rows
from tests.made_up import (
    DAY,
    TODAY,
    make_api_responses,
    call,
    days_ago,
    drop,
    append_to_tables,
    login,
    many,
    stored,
    tenant,
)

TRAILING_SCOPE = Scope.trailing(TODAY)

# Lower the thresholds so that Spark plans small tables as if they were large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.debug.maxToStringFields": "500",
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def stored_pages(monkeypatch):
    """Capture the page fact DataFrames that a run materializes before its main plan."""
    materialized_dfs = []
    monkeypatch.setattr(
        api_counts,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    return materialized_dfs


def get_pushed_filters(plan: str, table: str) -> list[str]:
    return re.findall(rf"/{table}\.parquet\].*PushedFilters: (.*)", plan)


def test_all_systems_share_one_scan_per_table(sample, plan_of):
    plan = plan_of(compute_full_verdicts(sample, TRAILING_SCOPE))
    for table in (
        "order_drops",
        "wh_transactions",
        "an_orders",
        "an_enriched",
        "tenants",
    ):
        assert len(get_pushed_filters(plan, table)) == 1
    # The second scan is column-pruned: it reads only the IDs, across all dates.
    assert len(get_pushed_filters(plan, "wh_orders")) == 2
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def get_executed_plan_nodes(df) -> list:
    """Execute a DataFrame and return its final plan nodes, listing reused exchanges only once."""

    def flatten_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return flatten_plan(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return flatten_plan(node.plan())
        children = node.children()
        return [
            node,
            *(
                descendant
                for i in range(children.size())
                for descendant in flatten_plan(children.apply(i))
            ),
        ]

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df) -> int:
    exchanges = [
        node for node in get_executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def test_response_bodies_are_parsed_in_a_single_scan(sample, plan_of, stored_pages):
    plan = plan_of(compute_full_verdicts(sample, TRAILING_SCOPE))
    (pages_df,) = stored_pages
    assert len(
        get_pushed_filters(plan_of(pages_df), "api_pages")
    ) == 1 and not get_pushed_filters(plan, "api_pages")


def test_old_orders_add_minimal_shuffle_to_daily_run(make_tables, spark):
    tables = make_tables(
        tenants=[tenant()],
        crm_credentials=[login("idlist")],
        api_pages=make_api_responses("idlist", 50),
        order_drops=many(drop, 50),
        wh_orders=many(stored, 50, date_of_sale=days_ago(9)),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        baseline_count = count_shuffled_rows(
            compute_full_verdicts(tables, Scope.daily(TODAY))
        )
        old_orders = [
            stored(f"old{i}", date_of_sale=days_ago(30)) for i in range(20_000)
        ]
        append_to_tables(tables.folder, wh_orders=old_orders)
        verdicts_df = compute_full_verdicts(tables, Scope.daily(TODAY))
        assert count_shuffled_rows(verdicts_df) < baseline_count + 100
    assert collect_rows(verdicts_df, "db_count") == [(50,)]


def test_daily_ratio_check_does_not_materialize_old_transaction_timestamps(
    make_tables, monkeypatch
):
    def make_sales_page(day, count):
        data = [{"dateCreated": f"{day} 12:00:00"}] * count
        return call(
            "totals",
            "SALE",
            {"message": {"totalResults": 0, "data": data}},
            sale_date=day,
        )

    materialized_dfs = []
    monkeypatch.setattr(
        ratio_checks, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    pages = [
        make_sales_page(DAY, 3),
        *(make_sales_page(days_ago(age), 200) for age in range(5, 40)),
    ]
    tables = make_tables(
        tenants=[tenant()], crm_credentials=[login("totals")], api_pages=pages
    )
    assert collect_rows(
        ratio_checks.local_day_ratio(tables, Scope.daily(TODAY)), "api_count"
    ) == [(3,)]
    assert materialized_dfs[0].select(F.explode("created")).count() == 3


def test_date_and_tenant_filters_are_pushed_down(sample, plan_of, stored_pages):
    plan = plan_of(
        compute_full_verdicts(sample, replace(TRAILING_SCOPE, tenant=7))
    ) + plan_of(*stored_pages)
    assert all(
        "EqualTo(client_id,7)" in filters
        for filters in get_pushed_filters(plan, r"\w+")
    )
    for table in (
        "api_pages",
        "order_drops",
        "wh_transactions",
        "an_orders",
        "an_enriched",
    ):
        assert all(
            ",2025-03-02" in filters for filters in get_pushed_filters(plan, table)
        )


def test_date_partitioned_table_uses_partition_pruning(hostile, plan_of, tmp_path):
    hostile["an_orders"].write.parquet(
        f"{tmp_path}/an_orders.parquet", partitionBy="date_of_sale"
    )
    partitioned_tables = hostile.with_overrides(
        an_orders=Tables(hostile.spark, str(tmp_path))["an_orders"]
    )
    result_df = sync_check(partitioned_tables, TRAILING_SCOPE.days)
    assert re.search(
        r"PartitionFilters: \[[^]]*date_of_sale#\d+ >= 2025-03-02", plan_of(result_df)
    )
    assert collect_rows(result_df) == collect_rows(
        sync_check(hostile, TRAILING_SCOPE.days)
    )


def test_tables_bucketed_by_order_are_verified_without_shuffle(hostile, plan_of):
    bucketed_tables = hostile
    for name in ("order_drops", "wh_orders", "an_orders", "an_enriched"):
        hostile[name].write.bucketBy(4, *ORDER).saveAsTable(name)
        bucketed_tables = bucketed_tables.with_overrides(
            **{name: read_catalog_table(hostile.spark, name, name)}
        )
    verdicts_df = compute_full_verdicts(bucketed_tables, TRAILING_SCOPE)
    order_id_shuffles = re.findall(
        r"hashpartitioning\(.*order_id", plan_of(verdicts_df)
    )
    # The only remaining shuffle by order is for the IDs that the API returns for half-day windows.
    assert len(order_id_shuffles) == 1 and "attempt" in order_id_shuffles[0]
    assert collect_rows(verdicts_df) == collect_rows(
        compute_full_verdicts(hostile, TRAILING_SCOPE)
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_api_counts_do_not_shuffle_response_bodies(
    spark, data_root, capsys, size, stored_pages
):
    compute_full_verdicts(Tables(spark, str(data_root / size)), TRAILING_SCOPE).explain(
        "formatted"
    )
    stored_pages[0].explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "body#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("limit, is_narrowed", [(1_000, True), (3, False)])
def test_tenant_ids_are_broadcast_only_within_row_limit(
    sample, plan_of, limit, is_narrowed
):
    with session_settings(sample.spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        orders_df = filter_tables_by_systems(sample, ["nested"], ["wh_orders"], limit)[
            "wh_orders"
        ]
        assert ("BroadcastHashJoin" in plan_of(orders_df)) == is_narrowed
        assert (orders_df.count() < sample["wh_orders"].count()) == is_narrowed
        assert "hashpartitioning" not in plan_of(orders_df)


def test_tenant_partitions_of_other_systems_are_pruned(make_tables, spark, tmp_path):
    tables = make_tables(crm_credentials=[login("nested")], wh_orders=[stored("a")])
    tables["wh_orders"].write.parquet(
        f"{tmp_path}/wh_orders.parquet", partitionBy="client_id"
    )
    # Deliberately corrupt file that fails the job if it is read.
    (tmp_path / "wh_orders.parquet/client_id=2").mkdir()
    (tmp_path / "wh_orders.parquet/client_id=2/broken.parquet").write_text(
        "not parquet"
    )
    partitioned_tables = tables.with_overrides(
        wh_orders=Tables(spark, str(tmp_path))["wh_orders"]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            filter_tables_by_systems(partitioned_tables, ["nested"], ["wh_orders"])[
                "wh_orders"
            ].count()
            == 1
        )


def test_rankings_apply_partial_window_group_limit_before_shuffle(sample, plan_of):
    rankings = [
        verdict_summaries.worst_sync_tenants(sync_check(sample, DEFAULT_PERIOD.days)),
        sampling.sample_weekly_orders(sample["wh_orders"]),
        verdict_reports.build_digests(
            compute_full_verdicts(sample, TRAILING_SCOPE), TRAILING_SCOPE.days
        ),
    ]
    assert all(re.search("WindowGroupLimit .* Partial", plan_of(df)) for df in rankings)


def test_matching_many_loads_and_copies_of_one_version_avoids_join_explosion(spark):
    seconds = F.col("id")
    events_df = spark.range(200_000).select(
        *[
            F.lit(1).alias(name)
            for name in ("client_id", "order_id", "line_no", "start_date")
        ],
        (F.lit(DAY).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).alias(
            "happened_at"
        ),
        (seconds % 2 == 1).alias("is_copy"),
    )
    lag = F.col("synced_at") - F.col("loaded_at")
    lag_counts_df = (
        replication.match_loads_to_copies(events_df).groupBy(lag.cast("int")).count()
    )
    assert [tuple(row) for row in lag_counts_df.collect()] == [(1, 100_000)]
