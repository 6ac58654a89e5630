"""Queries based on probabilistic sketches or fitted models."""

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs import estimates as jobs
from tallyspark.models import chargeback_risk
from tallyspark.operators import replication, sketches
from tallyspark.plans.period import DEFAULT_PERIOD, Period
from tallyspark.scope import DateRange
from tallyspark.sinks.folder import Folder, new_run_folder
from tallyspark.sources.tables import Tables

# Number of days at the end of the period that each model holds out from training.
VOLUME_HOLDOUT_DAYS = 8
RISK_HOLDOUT_DAYS = 20
TOLERANCE_HOLDOUT_DAYS = 16


def approx_distinct_orders(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    kept: Folder | None = None,
) -> DataFrame:
    """Estimate each tenant's distinct orders over the last 7, 30 and 60 days from daily sketches.

    If `kept` points to a folder of persisted sketches, no input tables are read.
    """
    if kept is None:
        kept = new_run_folder(spark)
        date_range = DateRange.ending(period.report_day, sketches.MAX_SPAN_DAYS)
        jobs.write_order_sketches(Tables(spark, data_dir), date_range, kept)
    return jobs.estimate_distinct_orders(kept, period.report_day)


def approx_sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's typical and worst-case replication lag in seconds."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_lag_quantiles(
        replication.compute_sync_lags(tables["wh_orders"], tables["an_orders"])
    )


def approx_missing_order_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all orders missing from the analytics replica with a Bloom filter of its IDs."""
    return jobs.screen_missing_orders(Tables(spark, data_dir), new_run_folder(spark))


def approx_frequent_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency billing emails that indicate internal, placeholder or test accounts."""
    return sketches.find_frequent_emails(Tables(spark, data_dir)["order_drops"])


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return forecast and actual order volume per tenant for the week after the training window."""
    training_range = period.without_last(VOLUME_HOLDOUT_DAYS)
    predictions_df = jobs.forecast_volumes(
        Tables(spark, data_dir), training_range, new_run_folder(spark)
    )
    return predictions_df.drop("yardstick")


def chargeback_risk_model(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the chargeback probability and actual outcome for each approved holdout order."""
    training_end = period.days_ago(RISK_HOLDOUT_DAYS)
    return jobs.score_chargeback_risk(
        Tables(spark, data_dir), training_end, new_run_folder(spark)
    )


def expected_chargebacks(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each tenant's actual and expected chargebacks to detect incomplete feeds."""
    return chargeback_risk.compare_expected_chargebacks(
        chargeback_risk_model(spark, data_dir, period)
    )


def tolerance_calibration(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Fit a sync check tolerance per tenant on earlier days and apply it to the holdout days."""
    tables = Tables(spark, data_dir)
    training_end = period.days_ago(TOLERANCE_HOLDOUT_DAYS)
    return jobs.calibrate_tolerances(
        tables, period.days, training_end, new_run_folder(spark)
    )
