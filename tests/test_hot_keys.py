"""Tests that joins handle data skew (a third of rows on one key) without AQE or auto-broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.rules import OPEN_END_DATE
from tallyspark.models import chargeback_risk
from tallyspark.operators import disputes, graph, lineage
from tallyspark.operators.frames import salted_join
from tallyspark.session import session_settings
from tallyspark.sinks.folder import materialize
from tallyspark.sources.billing_objects import extract_subscription_facts
from tests.made_up import DAY

ROWS = 30_000

# Twice the share of each task when rows are evenly distributed across 16 partitions.
MAX_TASK_SHARE = 1 / 8


@pytest.fixture
def numbers(spark):
    no_skew_handling_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, no_skew_handling_conf):
        yield spark.range(ROWS, numPartitions=4)


def get_max_rows_per_task(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist(), default=0)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_when_joining_an_aggregate(numbers, hot_key):
    df = numbers.withColumn(
        "key", F.when(numbers.id % 3 == 0, hot_key).otherwise(numbers.id)
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], "id")
    assert (
        joined_df.count() == ROWS
        and get_max_rows_per_task(joined_df) < MAX_TASK_SHARE * ROWS
    )


def test_alert_matching_avoids_skew_and_join_explosion_on_hot_order(numbers):
    events_df = numbers.select(
        numbers.id.alias("dispute_id"),
        F.when(numbers.id % 2 == 0, "alert").otherwise("chargeback").alias("feed"),
        (numbers.id % 3).alias("client_id"),
        F.when(numbers.id % 3 == 0, "hot")
        .otherwise(F.hex(numbers.id))
        .alias("order_id"),
        F.lit(DAY).alias("event_date"),
        F.lit("provider").alias("source"),
    )
    matches_df = disputes.match_preceding_alerts(events_df)
    assert {row.alert_id for row in matches_df.collect()} == {None, ROWS - 6}
    assert get_max_rows_per_task(matches_df) < MAX_TASK_SHARE * ROWS / 2


def test_scoring_distributes_largest_tenant_across_tasks(numbers):
    orders_df = numbers.select(
        F.when(numbers.id % 3 == 0, 0).otherwise(numbers.id).alias("client_id"),
        F.hex(numbers.id).alias("order_id"),
    ).selectExpr(
        "*", "null sale_date", "false is_rebill", "1 price_step", "false charged_back"
    )
    tenants_df = numbers.selectExpr("id client_id", "1 usual_step", "0d tenant_effect")
    scored_df = chargeback_risk.score(
        orders_df, chargeback_risk.Coefficients(-3, 0, 0), tenants_df
    )
    assert get_max_rows_per_task(scored_df) < MAX_TASK_SHARE * ROWS


def test_subscriptions_without_an_invoice_do_not_cause_skew(numbers):
    subscriptions_df = numbers.selectExpr(
        "hex(id) object_id",
        "'subscription' object_type",
        "id client_id",
        "to_json(struct(id)) body",
    )
    invoice_df = numbers.selectExpr("hex(id)", "'invoice'", "id", "'{}'").filter(
        "id = 1"
    )
    assert (
        get_max_rows_per_task(
            extract_subscription_facts(subscriptions_df.union(invoice_df))
        )
        < MAX_TASK_SHARE * ROWS
    )


def test_hot_ancestor_does_not_cause_skew_in_any_iteration(numbers, monkeypatch):
    max_row_counts = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        max_row_counts.append(get_max_rows_per_task(df))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    ancestor = F.expr(
        "CASE WHEN id % 3 = 0 THEN '4' WHEN id = 4 THEN '2' WHEN id = 2 THEN '1' END"
    )
    orders_df = numbers.selectExpr(
        "1L client_id", "string(id) order_id", "false is_test", "id"
    )
    orders_df = orders_df.withColumns(
        {"ancestor_order_id": ancestor, "end_date": F.lit(OPEN_END_DATE)}
    )
    assert (
        lineage.find_root_ancestors(orders_df).filter("depth = 3").count() == ROWS / 3
    )
    assert len(max_row_counts) > 2 and max(max_row_counts) < MAX_TASK_SHARE * ROWS
