"""Forecast daily order volume per tenant.

The forecast is the tenant's level multiplied by a weekday factor shared by all tenants. Spikes from
flash sales are clipped before either is estimated, and the level weights recent days more heavily.
All sums are over integers, so the fit does not depend on row order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.logic import case_when, zero_if_null
from tallyspark.functions.rules import is_current
from tallyspark.operators.frames import cross_join_days
from tallyspark.scope import DateRange
from tallyspark.sources.schemas import TENANT_DAY_KEY

# Daily volume is capped at this multiple of the tenant's median, plus a margin for small tenants.
CLIP_MEDIAN_MULTIPLIER = 2
CLIP_MARGIN = 5

HALF_LIFE_DAYS = 21

_SCALE = 1000


def compute_daily_volumes(wh_orders: DataFrame, days: DateRange) -> DataFrame:
    """Count distinct current orders per tenant and day, including tests. Empty days are omitted."""
    in_scope = (
        is_current() & days.covers("date_of_sale") & F.col("order_id").isNotNull()
    )
    return (
        wh_orders.filter(in_scope)
        .groupBy("client_id", F.col("date_of_sale").alias("sale_date"))
        .agg(F.count_distinct("order_id").alias("volume"))
    )


def fit(volumes: DataFrame, training_days: DateRange) -> DataFrame:
    """Fit `by_weekday` (Monday first) and `mean` for each tenant with sales in `training_days`."""
    training_volumes = volumes.filter(training_days.covers("sale_date"))
    median_volume = F.median("volume").over(Window.partitionBy("client_id"))
    history = (
        cross_join_days(training_volumes.select("client_id").distinct(), training_days)
        .join(training_volumes, TENANT_DAY_KEY, "left")
        .withColumns(
            {"volume": zero_if_null("volume"), "weekday": F.weekday("sale_date")}
        )
        .withColumn(
            "clipped",
            F.least(
                "volume", F.ceil(CLIP_MEDIAN_MULTIPLIER * median_volume) + CLIP_MARGIN
            ),
        )
    )
    factors = _compute_weekday_factors(history)

    age_days = F.datediff(F.lit(training_days.end), "sale_date")
    weight = F.ceil(_SCALE * F.pow(0.5, age_days / HALF_LIFE_DAYS))
    level = F.sum(weight * F.col("clipped")) / F.sum(
        weight * case_when("weekday", factors)
    )
    return history.groupBy("client_id").agg(
        F.array(*[level * factor for factor in factors.values()]).alias("by_weekday"),
        (F.sum("volume") / len(training_days)).alias("mean"),
    )


def predict(model: DataFrame, volumes: DataFrame, days: DateRange) -> DataFrame:
    """Return `actual`, `predicted` and the mean baseline `yardstick` per fitted tenant and day."""
    return (
        cross_join_days(model, days)
        .join(volumes.filter(days.covers("sale_date")), TENANT_DAY_KEY, "left")
        .select(
            *TENANT_DAY_KEY,
            zero_if_null("volume").alias("actual"),
            F.get("by_weekday", F.weekday("sale_date")).alias("predicted"),
            F.col("mean").alias("yardstick"),
        )
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the model and of the baseline."""
    actual = F.col("actual")
    return predictions.agg(
        F.sum(actual).alias("orders"),
        F.sum(F.abs(actual - F.col("predicted"))).alias("model_error"),
        F.sum(F.abs(actual - F.col("yardstick"))).alias("yardstick_error"),
    )


def _compute_weekday_factors(history: DataFrame) -> dict[int, int]:
    """Return each weekday's mean volume relative to an average day, scaled by `_SCALE`."""
    means = dict(
        history.groupBy("weekday").agg(F.sum("clipped") / F.count("*")).collect()
    )
    overall_mean = sum(means.values()) / len(means) if means else 1.0
    return {
        day: max(1, int(_SCALE * means.get(day, overall_mean) / overall_mean))
        for day in range(7)
    }
