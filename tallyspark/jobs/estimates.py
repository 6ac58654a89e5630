"""Jobs that persist sketches or models and compute estimates from them."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.rules import is_current
from tallyspark.models import calibration, chargeback_risk, forecast
from tallyspark.operators import sketches
from tallyspark.operators.checks import sync_check
from tallyspark.operators.frames import build_placeholder_rows
from tallyspark.scope import DateRange
from tallyspark.sinks.folder import Folder, materialize
from tallyspark.sinks.reports import csv_report, write_concurrently
from tallyspark.sinks.table import StoredTable
from tallyspark.sources.tables import Tables

FORECAST_DAYS = 7


def write_order_sketches(tables: Tables, days: DateRange, out: Folder) -> None:
    """Overwrite the `order_sketches` partitions for `days`, reading only orders in that range."""
    in_range = days.covers("date_of_sale")
    daily = sketches.build_daily_order_sketches(
        tables["wh_orders"].filter(in_range), tables["an_orders"].filter(in_range)
    )
    StoredTable(out / "order_sketches", ["sale_date"]).replace_partitions(
        daily, also=days.dates()
    )


def estimate_distinct_orders(out: Folder, end: date) -> DataFrame:
    """Estimate distinct order counts for windows ending on `end`, using only `order_sketches`."""
    return sketches.span_estimates(StoredTable(out / "order_sketches").read(), end)


def screen_missing_orders(tables: Tables, out: Folder) -> DataFrame:
    """Return warehouse orders that are absent from a Bloom filter of analytics order IDs.

    The filter is written to `analytics_filter`. Every returned order is definitely missing, but
    the filter's false positives hide about 0.1% of missing orders.
    """
    is_valid = is_current() & F.col("order_id").isNotNull()
    analytics_orders = tables["an_orders"].filter(is_valid)
    num_blocks = sketches.bloom_block_count(analytics_orders.count())
    bloom = StoredTable(out / "analytics_filter")
    bloom.replace(
        sketches.build_bloom_filter(analytics_orders, num_blocks),
        progress=f"{num_blocks} blocks",
    )
    return sketches.find_orders_not_in_bloom(
        tables["wh_orders"].filter(is_valid), bloom.read(), num_blocks
    )


def forecast_volumes(tables: Tables, train_range: DateRange, out: Folder) -> DataFrame:
    """Fit and save `volume_model`, forecast the following week, and write `forecast_errors`."""
    horizon = DateRange.after(train_range.end, FORECAST_DAYS)
    volumes = materialize(
        forecast.compute_daily_volumes(
            tables["wh_orders"], DateRange(train_range.start, horizon.end)
        )
    )
    model = (
        StoredTable(out / "volume_model")
        .replace(forecast.fit(volumes, train_range))
        .read()
    )
    predictions = forecast.predict(model, volumes, horizon)
    csv_report(out / "forecast_errors").replace(forecast.errors(predictions))
    return predictions


def score_chargeback_risk(tables: Tables, train_end: date, out: Folder) -> DataFrame:
    """Fit and save `risk_model`, score orders after `train_end`, and write `risk_quality`."""
    orders = materialize(
        chargeback_risk.build_labelled_orders(
            tables["wh_orders"], tables["dispute_events"]
        )
    )
    coefficients, tenant_effects = chargeback_risk.fit(orders, train_end)
    coef_table = StoredTable(out / "risk_model" / "coefficients")
    effects_table = StoredTable(out / "risk_model" / "tenants")
    coef_values = {name: [value] for name, value in asdict(coefficients).items()}
    coef_df = build_placeholder_rows(orders, **coef_values)
    write_concurrently(
        tables.spark,
        partial(coef_table.replace, coef_df),
        partial(effects_table.replace, tenant_effects),
    )

    scored = chargeback_risk.score(
        orders.filter(F.col("sale_date") > train_end),
        chargeback_risk.Coefficients(**coef_table.read().first().asDict()),
        effects_table.read(),
    )
    csv_report(out / "risk_quality").replace(chargeback_risk.quality(scored))
    return scored


def calibrate_tolerances(
    tables: Tables, days: DateRange, train_end: date, out: Folder
) -> DataFrame:
    """Fit and save `mismatch_rates`, then evaluate the days after `train_end` against them."""
    checks = materialize(sync_check(tables, days))
    rates = StoredTable(out / "mismatch_rates").replace(
        calibration.fit(checks, train_end)
    )
    return calibration.evaluate_fitted_rates(
        checks.filter(F.col("sale_date") > train_end), rates.read()
    )
