"""Validate sketches against exact results and models against holdout data."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark import DateRange
from tallyspark.jobs import estimates as jobs
from tallyspark.models import chargeback_risk
from tallyspark.operators import sketches
from tallyspark.plans import estimates, sql
from tests.compare import create_duckdb_connection, sort_rows, collect_rows
from tests.made_up import DAY, TODAY, many, stored
from tests.outputs import read_output_csv

# Model training windows for the default period.
VOLUME_TRAINING_DAYS = DateRange(date(2025, 2, 17), date(2025, 3, 24))
RISK_TRAINING_END = date(2025, 3, 12)


@pytest.fixture(params=["sample", "hostile"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_reference_query(tables, query: str) -> list[tuple]:
    """Run a DuckDB query, expanding each `{name}` placeholder to the named SQL statement."""
    statements = {
        name: f"({sql.build_statement(name)})" for name in sql.names() if name in query
    }
    return (
        create_duckdb_connection(tables.folder)
        .execute(query.format(**statements))
        .fetchall()
    )


def test_distinct_order_estimates_are_within_five_percent(spark, tables):
    exact_counts = run_reference_query(
        tables,
        """SELECT store, client_id, days, count(DISTINCT order_id)
           FROM (SELECT *, 'warehouse' AS store, unnest([7, 30, 60]) AS days
                 FROM {current_warehouse_rows}
                 UNION ALL BY NAME
                 SELECT *, 'analytics' AS store, unnest([7, 30, 60]) AS days
                 FROM {current_analytics_rows})
           WHERE is_real AND order_id IS NOT NULL
             AND DATE '2025-04-01' - sale_date BETWEEN 0 AND days - 1
           GROUP BY ALL""",
    )
    estimated = collect_rows(estimates.approx_distinct_orders(spark, tables.folder))
    for (*key, estimate), (*expected_key, count) in zip(
        estimated, sort_rows(exact_counts), strict=True
    ):
        assert key == expected_key and abs(estimate - count) <= max(2, 0.05 * count)


def test_sketch_stays_small_and_accurate_at_high_cardinality(make_tables):
    tables = make_tables(wh_orders=[stored("a"), stored("a", date_of_sale=TODAY)])
    order_ids = F.explode(F.sequence(F.lit(1), F.lit(300_000)).cast("array<string>"))
    orders_df = tables["wh_orders"].withColumn("order_id", order_ids)
    sketches_df = sketches.build_daily_order_sketches(orders_df, tables["an_orders"])
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    estimate = sketches.span_estimates(sketches_df, TODAY).first().order_estimate
    assert estimate == pytest.approx(300_000, 0.03)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, tables):
    lags_by_tenant = dict(
        run_reference_query(
            tables,
            """SELECT client_id, list(lag ORDER BY lag)
               FROM (SELECT client_id,
                            (epoch_us(min(synced_at)) - epoch_us(min(loaded_at))) / 1e6 AS lag
                     FROM wh_orders JOIN an_orders USING (client_id, order_id, line_no, start_date)
                     GROUP BY client_id, order_id, line_no, start_date)
               WHERE lag IS NOT NULL GROUP BY client_id""",
        )
    )
    estimated = collect_rows(estimates.approx_sync_lag_quantiles(spark, tables.folder))
    assert [row[:2] for row in estimated] == sorted(
        (t, len(lags)) for t, lags in lags_by_tenant.items()
    )
    for tenant, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            low = lags_by_tenant[tenant][
                max(1, math.floor((probability - 0.005) * count)) - 1
            ]
            high = lags_by_tenant[tenant][
                min(count, math.ceil((probability + 0.005) * count) + 1) - 1
            ]
            assert low - 1e-6 <= estimate <= high + 1e-6


def test_missing_order_screen_has_perfect_precision_and_high_recall(spark, tables):
    missing = set(
        run_reference_query(
            tables,
            """SELECT client_id, order_id, min(sale_date)
               FROM {current_warehouse_rows}
               ANTI JOIN {current_analytics_rows} USING (client_id, order_id)
               WHERE order_id IS NOT NULL GROUP BY ALL""",
        )
    )
    detected = set(
        collect_rows(estimates.approx_missing_order_screen(spark, tables.folder))
    )
    assert detected and detected <= missing
    assert len(missing - detected) <= max(3, 0.02 * len(missing))


@pytest.mark.parametrize("broadcast_blocks", [0, sketches.BLOOM_MAX_BROADCAST_BLOCKS])
def test_bloom_filter_has_low_false_positive_rate_at_capacity(spark, broadcast_blocks):
    def make_orders(tenant):
        columns = {
            "client_id": F.lit(tenant),
            "order_id": F.hex("id"),
            "date_of_sale": F.lit(DAY),
        }
        return spark.range(200_000).withColumns(columns)

    num_blocks = sketches.bloom_block_count(200_000)
    bloom = sketches.build_bloom_filter(make_orders(1), num_blocks)
    false_negatives_df, true_negatives_df = (
        sketches.find_orders_not_in_bloom(
            make_orders(tenant), bloom, num_blocks, broadcast_blocks
        )
        for tenant in (1, 2)
    )
    assert false_negatives_df.isEmpty()
    assert true_negatives_df.count() > 0.998 * 200_000


def test_frequent_emails_include_all_heavy_hitters_and_no_rare_emails(spark, tables):
    exact_counts = dict(
        run_reference_query(
            tables,
            "SELECT email, count(*) FROM {parsed_drops} WHERE email NOT NULL GROUP BY 1",
        )
    )
    row_count = sum(exact_counts.values())
    detected = collect_rows(estimates.approx_frequent_emails(spark, tables.folder))
    assert {email for email, n in exact_counts.items() if n >= 0.002 * row_count} <= {
        row[0] for row in detected
    }
    for email, estimate, looks_like_test in detected:
        assert (
            exact_counts[email] >= 0.001 * row_count
            and abs(estimate - exact_counts[email]) <= 0.001 * row_count
        )
        assert looks_like_test == ("test" in email)


def test_frequent_emails_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    email = (
        F.when(row_id % 500 == 0, "spread out")
        .when(row_id < 2_010, "in one task")
        .when(row_id % 1_100 == 1, "too rare")
        .otherwise(F.hex(row_id))
    )
    drops_df = spark.range(1_000_000, numPartitions=4).select(email.alias("bill_email"))
    detected = dict(
        collect_rows(sketches.find_frequent_emails(drops_df), "email", "row_estimate")
    )
    assert detected == pytest.approx(
        {"spread out": 2_000, "in one task": 2_005}, abs=500
    )


def test_forecast_beats_tenant_mean_baseline_on_holdout_week(sample, out):
    predictions_df = jobs.forecast_volumes(sample, VOLUME_TRAINING_DAYS, out)
    volumes = run_reference_query(
        sample,
        """SELECT client_id, day, count(DISTINCT order_id) FILTER (sale_date = day),
                  count(DISTINCT (order_id, sale_date)) FILTER (sale_date <= '2025-03-24') / 36
                      AS mean
           FROM (SELECT *, DATE '2025-03-25' + unnest(range(7))::int AS day
                 FROM {current_warehouse_rows})
           WHERE order_id IS NOT NULL AND sale_date >= '2025-02-17'
           GROUP BY ALL HAVING mean > 0""",
    )
    assert collect_rows(predictions_df.drop("predicted")) == sort_rows(volumes)
    model_error = sum(
        abs(row.actual - row.predicted) for row in predictions_df.collect()
    )
    assert model_error <= 0.95 * sum(
        abs(actual - mean) for _, _, actual, mean in volumes
    )
    assert float(
        read_output_csv(out / "forecast_errors")[0]["model_error"]
    ) == pytest.approx(model_error)


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, make_tables
):
    def expected_volume(day):
        return 10 if day.weekday() >= 5 else 20

    days = VOLUME_TRAINING_DAYS.dates()
    baseline_rows = [
        row
        for day in days
        for row in many(stored, expected_volume(day), date_of_sale=day)
    ]
    flash_sale_rows = many(stored, 2_000, date_of_sale=days[10])
    future_rows = many(stored, 500, date_of_sale=DAY)

    def predict_volumes(rows):
        forecast_df = estimates.daily_volume_forecast(
            spark, make_tables(wh_orders=rows).folder
        )
        return dict(collect_rows(forecast_df, "sale_date", "predicted"))

    predicted = predict_volumes(baseline_rows + flash_sale_rows)
    assert len(predicted) == 7
    assert predicted == pytest.approx(
        {day: expected_volume(day) for day in predicted}, rel=0.3
    )
    assert predict_volumes(future_rows + flash_sale_rows + baseline_rows) == predicted


def test_risk_model_meets_minimum_auc_on_holdout(sample, out):
    scored_df = jobs.score_chargeback_risk(sample, RISK_TRAINING_END, out)
    rows = scored_df.collect()
    positive_scores = np.array([row.risk for row in rows if row.charged_back])[:, None]
    negative_scores = np.array([row.risk for row in rows if not row.charged_back])
    auc = (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2
    assert len(positive_scores) >= 100 and auc >= 0.68
    assert float(
        read_output_csv(out / "risk_quality")[0]["area_under_roc"]
    ) == pytest.approx(auc)


def test_risk_model_scores_every_order_after_training_cutoff(spark, tables):
    expected = run_reference_query(
        tables,
        """SELECT client_id, order_id, min(sale_date) AS first_day,
                  EXISTS (FROM dispute_events AS d WHERE feed = 'chargeback'
                          AND d.client_id = w.client_id AND d.order_id = w.order_id)
           FROM {current_warehouse_rows} AS w
           WHERE is_approved AND order_id IS NOT NULL
           GROUP BY client_id, order_id HAVING first_day > '2025-03-12'""",
    )
    scored_rows = collect_rows(estimates.chargeback_risk_model(spark, tables.folder))
    assert [row[:-1] for row in scored_rows] == sort_rows(expected)
    assert all(0 <= row[-1] <= 1 for row in scored_rows)


def test_risk_scores_are_independent_of_holdout_disputes_and_row_order(sample, out):
    scored_df = jobs.score_chargeback_risk(sample, RISK_TRAINING_END, out)
    earlier_disputes_df = sample["dispute_events"].join(
        scored_df, ["client_id", "order_id"], "anti"
    )
    overrides = {
        "dispute_events": earlier_disputes_df,
        "wh_orders": sample["wh_orders"].repartition(5),
    }
    rescored_df = jobs.score_chargeback_risk(
        replace(sample, overrides=overrides), RISK_TRAINING_END, out
    )
    assert rescored_df.filter("charged_back").isEmpty()
    assert collect_rows(rescored_df.drop("charged_back")) == collect_rows(
        scored_df.drop("charged_back")
    )


def test_feed_is_flagged_only_if_volume_is_low_relative_to_other_tenants(spark):
    chargeback_counts = {1: 60, 2: 58, 3: 2}
    rows = [
        (tenant, i < chargeback_counts[tenant], 0.1)
        for tenant in chargeback_counts
        for i in range(1000)
    ]
    scored_df = spark.createDataFrame(
        rows, "client_id bigint, charged_back boolean, risk double"
    )
    assert collect_rows(chargeback_risk.compare_expected_chargebacks(scored_df)) == [
        (tenant, 1000, count, 100.0, 40.0, tenant == 3)
        for tenant, count in chargeback_counts.items()
    ]


def test_expected_chargebacks_equal_sum_of_risk_scores_per_tenant(spark, hostile):
    scored_rows = estimates.chargeback_risk_model(spark, hostile.folder).collect()
    expected = dict.fromkeys((row.client_id for row in scored_rows), 0.0)
    for row in scored_rows:
        expected[row.client_id] += row.risk
    result_df = estimates.expected_chargebacks(spark, hostile.folder)
    assert dict(collect_rows(result_df, "client_id", "expected")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("learning_orders", [0, 30])
def test_risk_model_fits_without_any_chargebacks(spark, make_tables, learning_orders):
    training_rows = many(
        stored, learning_orders, date_of_sale=RISK_TRAINING_END - timedelta(days=1)
    )
    tables = make_tables(
        wh_orders=[*training_rows, stored("unpriced", order_total=None, client_id=2)]
    )
    (scored_row,) = estimates.chargeback_risk_model(spark, tables.folder).collect()
    assert 0 < scored_row.risk <= 0.5


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_orders,
        estimates.approx_sync_lag_quantiles,
        estimates.approx_missing_order_screen,
        estimates.approx_frequent_emails,
        estimates.daily_volume_forecast,
        estimates.chargeback_risk_model,
        estimates.expected_chargebacks,
        estimates.tolerance_calibration,
    ],
)
def test_empty_tables_give_no_estimates(spark, make_tables, query):
    assert query(spark, make_tables().folder).isEmpty()
