"""Select the tenants and commerce systems to check, and resolve tenant time zones."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.logic import is_true
from tallyspark.functions.rules import is_active
from tallyspark.functions.zones import (
    to_api_timezone,
    get_supported_timezones,
    zone_name,
)
from tallyspark.operators.frames import can_broadcast, cross_join_days
from tallyspark.scope import DEMO_TENANTS, SYSTEMS, DateRange, Scope
from tallyspark.sources.tables import Tables

# Maximum number of tenant IDs to broadcast. Keeps the broadcast hash table below 100 MB.
MAX_BROADCAST_TENANTS = 1_000_000


def active_tenants(tenants: DataFrame) -> DataFrame:
    return tenants.filter(is_active()).select(
        "client_id", "client_name", "offline_tables"
    )


def build_roster(tenants: DataFrame, credentials: DataFrame) -> DataFrame:
    """List each tenant's systems with their first credential and default-run selection status."""
    credential_summary = credentials.groupBy("client_id", "crm_name").agg(
        F.min("credential_id").alias("credential_id"),
        F.min_by("crm_id", "credential_id").alias("crm_id"),
        F.count("*").alias("credentials"),
    )
    selection = (
        F.when(~is_true(is_active()), "inactive")
        .when(F.col("client_id").isin(*DEMO_TENANTS), "demo")
        .when(~F.col("crm_name").isin(*SYSTEMS), "unsupported")
        .otherwise("checked")
    )
    return credential_summary.join(tenants, "client_id").select(
        "client_id",
        "crm_name",
        "client_name",
        "credential_id",
        "crm_id",
        "credentials",
        selection.alias("selection"),
    )


def get_enrolled_tenants(
    tenants: DataFrame, credentials: DataFrame, scope: Scope
) -> DataFrame:
    """Return one row per tenant and system in scope, before applying tenant exclusions."""
    tenant_filter = (
        is_active() if scope.tenant is None else F.col("client_id") == scope.tenant
    )
    if scope.systems is not None:
        credentials = credentials.filter(F.col("crm_name").isin(*scope.systems))
    if scope.crm_id is not None:
        credentials = credentials.filter(F.col("crm_id") == scope.crm_id)
    return (
        credentials.select("client_id", "crm_name")
        .distinct()
        .join(tenants.filter(tenant_filter), "client_id")
        .select("client_id", "crm_name", "client_name", "offline_tables")
    )


def get_tenants_to_check(
    tenants: DataFrame, credentials: DataFrame, scope: Scope
) -> DataFrame:
    """Return one row per tenant and system to check, after applying tenant exclusions."""
    enrolled = get_enrolled_tenants(tenants, credentials, scope)
    return (
        enrolled.filter(~F.col("client_id").isin(*scope.excluded))
        if scope.excluded
        else enrolled
    )


def find_first_inactive_tenant(
    tenants: DataFrame, credentials: DataFrame, systems: Sequence[str]
) -> int | None:
    """Return the lowest ID among inactive tenants with credentials for any of the given systems."""
    system_credentials = credentials.filter(F.col("crm_name").isin(*systems))
    inactive_tenants = tenants.filter(~is_active().eqNullSafe(True)).join(
        system_credentials, "client_id", "semi"
    )
    return inactive_tenants.agg(F.min("client_id")).first()[0]


def tenant_days(tenants: DataFrame, credentials: DataFrame, scope: Scope) -> DataFrame:
    """Build the run's date spine: one row per tenant, system and sale date to check."""
    return cross_join_days(
        get_tenants_to_check(tenants, credentials, scope), scope.days
    )


def filter_tables_by_systems(
    tables: Tables,
    systems: Sequence[str],
    table_names: Iterable[str],
    broadcast_limit: int = MAX_BROADCAST_TENANTS,
) -> Tables:
    """Filter the named tables to tenants that use any of the given systems, to reduce shuffle size.

    A broadcast semi join drops rows at scan time and prunes partitions in tables partitioned by
    tenant. If there are too many credentials to broadcast, the tables are returned unfiltered, and
    the other tenants' counts are dropped later by the join to the run's date spine.
    """
    tenant_ids = (
        tables["crm_credentials"]
        .filter(F.col("crm_name").isin(*systems))
        .select("client_id")
    )
    if not can_broadcast(tenant_ids, broadcast_limit):
        return tables
    filtered_tables = {
        name: tables[name].join(F.broadcast(tenant_ids), "client_id", "semi")
        for name in table_names
    }
    return tables.with_overrides(**filtered_tables)


def with_time_zone(df: DataFrame, tenant_status: DataFrame) -> DataFrame:
    """Add the `zone_name` of each row's tenant."""
    zone = zone_name(F.col("timezone"), get_supported_timezones(df.sparkSession))
    tenant_timezones = tenant_status.select("client_id", "timezone")
    return (
        df.join(tenant_timezones, "client_id", "left")
        .withColumn("zone_name", zone)
        .drop("timezone")
    )


def filter_local_yesterday(
    df: DataFrame, tenant_status: DataFrame, now: datetime
) -> DataFrame:
    """Keep rows whose `sale_date` is yesterday in the tenant's time zone, as of `now`."""
    now_utc = F.lit(f"{now.astimezone(timezone.utc):%Y-%m-%d %H:%M:%S}").cast(
        "timestamp_ntz"
    )
    local_today = F.convert_timezone(F.lit("UTC"), F.col("zone_name"), now_utc).cast(
        "date"
    )
    return (
        with_time_zone(df, tenant_status)
        .filter(F.col("sale_date") == local_today - 1)
        .drop("zone_name")
    )


def local_day_bounds(
    tenants: DataFrame, tenant_status: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the first and last second of each tenant's local days, in the API time zone."""
    midnight = F.col("sale_date").cast("timestamp_ntz")
    last_second = midnight + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    return cross_join_days(with_time_zone(tenants, tenant_status), date_range).select(
        "client_id",
        "sale_date",
        "zone_name",
        to_api_timezone(F.col("zone_name"), midnight).alias("start_at"),
        to_api_timezone(F.col("zone_name"), last_second).alias("end_at"),
    )
