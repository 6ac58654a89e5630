"""Estimate the probability that an approved order results in a chargeback.

A logistic regression shared by all tenants uses two features: whether the order is a rebill, and
its price relative to the tenant's typical price. Each tenant's odds are then scaled by its ratio
of actual to expected chargebacks, shrunk towards 1 when there are few chargebacks.

The features are discrete, so orders are aggregated into counts per feature combination. This loses
no information and lets the regression iterate over a few hundred rows instead of all orders.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.logic import all_not_null, is_true, zero_if_null
from tallyspark.functions.rules import is_current
from tallyspark.operators.frames import (
    build_placeholder_rows,
    salted_join,
    union_by_name,
)
from tallyspark.operators.freshness import CHARGEBACK
from tallyspark.sources.schemas import ORDER

# Prices are bucketed on a log2 scale and clipped to between 1/16 and 16 times the typical price.
STEPS_PER_DOUBLING = 4
MAX_PRICE_STEPS = 16

# Prior strength: at this many expected chargebacks, a tenant's own history has the same weight as
# the shared model.
PRIOR_CHARGEBACKS = 3.0

RISK_DECIMALS = 5

# Flag a feed as low volume if its chargeback count is this many standard deviations below expected.
LOW_VOLUME_Z_THRESHOLD = 3


@dataclass(frozen=True)
class Coefficients:
    """Regression coefficients shared by all tenants, in log odds."""

    intercept: float
    rebill: float
    price_step: float

    def log_odds(self) -> Column:
        rebill, price_steps = _feature_columns()
        return self.intercept + self.rebill * rebill + self.price_step * price_steps


def build_labelled_orders(wh_orders: DataFrame, dispute_events: DataFrame) -> DataFrame:
    """Return one row per approved current order, with its features and chargeback label."""
    approved = wh_orders.filter(
        is_current() & F.col("is_approved") & all_not_null("date_of_sale")
    )
    chargebacks = dispute_events.filter(F.col("feed") == CHARGEBACK).select(
        *ORDER, "feed"
    )
    # Use the order's highest line amount, because duplicate rows would inflate a sum.
    price_step = F.round(STEPS_PER_DOUBLING * F.log2(F.max("order_total"))).cast("int")
    return (
        union_by_name(approved, chargebacks)
        .filter(all_not_null(*ORDER))
        .groupBy(*ORDER)
        .agg(
            F.min("date_of_sale").alias("sale_date"),
            F.bool_or(is_true(F.col("ancestor_order_id") != "")).alias("is_rebill"),
            price_step.alias("price_step"),
            (F.count("feed") > 0).alias("charged_back"),
        )
        .filter(F.col("sale_date").isNotNull())
    )


def fit(orders: DataFrame, training_end: date) -> tuple[Coefficients, DataFrame]:
    """Fit the shared coefficients and each tenant's `usual_step` and `tenant_effect`.

    Orders sold after `training_end` contribute to the typical price, but their labels are ignored.
    """
    is_training = F.col("sale_date") <= training_end
    tenant_window = Window.partitionBy("client_id")
    priced_orders = F.col("priced_orders")
    feature_counts = (
        orders.groupBy("client_id", "is_rebill", "price_step")
        .agg(
            F.count("price_step").alias("priced_orders"),
            F.count_if(is_training).alias("orders"),
            F.count_if(is_training & F.col("charged_back")).alias("chargebacks"),
        )
        .withColumn(
            "usual_step",
            F.round(
                F.try_divide(
                    F.sum(priced_orders * F.col("price_step")).over(tenant_window),
                    F.sum(priced_orders).over(tenant_window),
                )
            ),
        )
    )
    coefficients = _fit_logistic_regression(feature_counts)
    # Cast to decimal so the sum does not depend on row order.
    expected = (F.col("orders") * _sigmoid(coefficients.log_odds())).cast(
        "decimal(28,9)"
    )
    smoothed_ratio = (F.sum("chargebacks") + PRIOR_CHARGEBACKS) / (
        F.sum(expected) + PRIOR_CHARGEBACKS
    )
    tenant_effects = feature_counts.groupBy("client_id", "usual_step").agg(
        F.ln(smoothed_ratio).alias("tenant_effect")
    )
    return coefficients, tenant_effects


def score(
    orders: DataFrame, coefficients: Coefficients, tenant_effects: DataFrame
) -> DataFrame:
    risk = _sigmoid(coefficients.log_odds() + zero_if_null("tenant_effect"))
    return salted_join(orders, tenant_effects, ["client_id"], "order_id").select(
        *ORDER, "sale_date", "charged_back", F.round(risk, RISK_DECIMALS).alias("risk")
    )


def compare_expected_chargebacks(scored: DataFrame) -> DataFrame:
    """Compare actual and expected chargebacks for each tenant's scored orders.

    Chargebacks lag sales, so counts for recent orders are incomplete. Each tenant is therefore
    compared with `expected_by_now`: its `expected` count scaled by the ratio of actual to expected
    chargebacks across all tenants.
    """
    tenant_totals = scored.groupBy("client_id").agg(
        F.count("*").alias("orders"),
        F.count_if("charged_back").alias("chargebacks"),
        F.sum(F.col("risk").cast(f"decimal(8,{RISK_DECIMALS})"))
        .cast("double")
        .alias("expected"),
    )
    observed_ratio = tenant_totals.select(
        F.try_divide(F.sum("chargebacks"), F.sum("expected"))
    ).scalar()
    lag_adjusted = tenant_totals.withColumn(
        "expected_by_now", zero_if_null(observed_ratio * F.col("expected"))
    )
    lower_bound = F.col("expected_by_now") - LOW_VOLUME_Z_THRESHOLD * F.sqrt(
        "expected_by_now"
    )
    return lag_adjusted.withColumn("is_thin", F.col("chargebacks") < lower_bound)


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the order count, actual and expected chargebacks, and ROC AUC."""
    positives = F.col("hits")
    negatives = F.col("misses")
    # Risk is rounded to five decimals, which bounds the row count of the unpartitioned window.
    histogram = scored.groupBy("risk").agg(
        F.count_if("charged_back").alias("hits"),
        F.count_if(~F.col("charged_back")).alias("misses"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("risk")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return histogram.withColumn("outranked", negatives_below).agg(
        F.sum(positives + negatives).alias("orders"),
        F.sum(positives).alias("chargebacks"),
        F.sum((positives + negatives) * F.col("risk")).alias("expected_chargebacks"),
        F.try_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
    )


def _feature_columns() -> tuple[Column, Column]:
    """Return the rebill and relative price features, imputing the typical price if missing."""
    relative_step = zero_if_null(F.col("price_step") - F.col("usual_step"))
    clipped = F.least(
        F.greatest(relative_step, F.lit(-MAX_PRICE_STEPS)), F.lit(MAX_PRICE_STEPS)
    )
    return F.col("is_rebill").cast("double"), clipped.cast("double")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic_regression(feature_counts: DataFrame) -> Coefficients:
    # A pseudo-count of one per label keeps the coefficients finite when a label never occurs.
    prior = build_placeholder_rows(
        feature_counts, is_rebill=[False, True], orders=[2], chargebacks=[1]
    )
    label_counts = F.array(F.sum("orders") - F.sum("chargebacks"), F.sum("chargebacks"))
    training_data = (
        union_by_name(feature_counts, prior)
        .groupBy(F.array(*_feature_columns()).alias("features"))
        .agg(label_counts.alias("outcomes"))
        .repartition(1)
        .sortWithinPartitions("features")
        .select(
            array_to_vector("features").alias("features"),
            F.posexplode("outcomes").alias("label", "weight"),
        )
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(training_data)
    return Coefficients(float(model.intercept), *map(float, model.coefficients))
