"""The `data_verified` flag that other services read from the tenant status table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.checks import PASS


def get_latest_flags(verdicts: DataFrame) -> DataFrame:
    """Flag each tenant as verified if every verdict on its latest checked day is a PASS.

    Using the latest day makes the result of a multi-day run independent of processing order.
    """
    latest = F.max(F.struct("sale_date", (F.col("status") != PASS).alias("went_wrong")))
    return verdicts.groupBy("client_id").agg(
        latest["sale_date"].alias("sale_date"),
        (~latest["went_wrong"]).alias("is_verified"),
    )


def with_previous_flags(
    tenant_status: DataFrame, previous_status: DataFrame
) -> DataFrame:
    """Return the current status rows with flags carried over from `previous_status`, where set."""
    previous_flags = previous_status.select(
        "client_id", F.col("data_verified").alias("is_verified")
    )
    return apply_flags(tenant_status, previous_flags).select(tenant_status.columns)


def apply_flags(tenant_status: DataFrame, flags: DataFrame) -> DataFrame:
    """Return each status row with its previous and updated flag. Unmatched flags are ignored."""
    return tenant_status.join(flags, "client_id", "left").select(
        "client_id",
        "timezone",
        F.col("data_verified").alias("previous_verified"),
        F.coalesce("is_verified", "data_verified").alias("data_verified"),
        F.col("is_verified").isNotNull().alias("updated"),
    )
