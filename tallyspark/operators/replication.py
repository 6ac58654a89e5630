"""Row-level reconciliation of the warehouse and its analytics replica: diffs, repairs and lag."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.functions.dates import seconds_between
from tallyspark.functions.logic import all_not_null, is_true
from tallyspark.functions.sql_text import columns
from tallyspark.functions.tolerance import DEFAULT_TOLERANCE, Tolerance
from tallyspark.operators import stores
from tallyspark.operators.frames import salted_join, union_by_name
from tallyspark.operators.stores import LINE_VALUE_COLUMNS
from tallyspark.sources.schemas import LINE_KEY, LINE_VERSION_KEY, TENANT_DAY_KEY

COPY_DEADLINE_SECONDS = 24 * 3600

KEEP = "keep"
DELETE = "delete"


def diff_order_lines(wh_orders: DataFrame, an_orders: DataFrame) -> DataFrame:
    """Return order lines that are missing, extra or changed in the analytics replica.

    Lines are compared by their sets of distinct current values, so duplicates alone are not a
    difference. The sets are never collected: they differ if any value occurs on only one side.
    """

    def select_current_values(
        orders: DataFrame, normalize_flag: Callable[[str], Column], is_copy: bool
    ) -> DataFrame:
        return orders.filter(rules.is_current() & all_not_null(*LINE_KEY)).select(
            *LINE_KEY,
            *LINE_VALUE_COLUMNS,
            normalize_flag("is_test").alias("is_test"),
            normalize_flag("is_exclude").alias("is_exclude"),
            F.lit(is_copy).alias("is_copy"),
        )

    wh_rows = F.col("wh_rows")
    an_rows = F.col("an_rows")
    value_counts = (
        union_by_name(
            select_current_values(wh_orders, is_true, False),
            select_current_values(an_orders, rules.is_raised, True),
        )
        .groupBy(*LINE_KEY, *LINE_VALUE_COLUMNS, "is_test", "is_exclude")
        .agg(
            F.count_if(~F.col("is_copy")).alias("wh_rows"),
            F.count_if("is_copy").alias("an_rows"),
        )
    )
    line_counts = value_counts.groupBy(*LINE_KEY).agg(
        F.bool_or((wh_rows == 0) | (an_rows == 0)).alias("differs"),
        F.sum(wh_rows).alias("wh_rows"),
        F.sum(an_rows).alias("an_rows"),
    )
    difference = (
        F.when(an_rows == 0, "missing").when(wh_rows == 0, "extra").otherwise("changed")
    )
    return line_counts.filter("differs").select(
        *LINE_KEY, difference.alias("difference"), wh_rows, an_rows
    )


def find_offsetting_mismatches(
    wh_orders: DataFrame, an_orders: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return tenant days whose counts match within tolerance but whose sets of orders differ."""
    in_wh, in_an = F.col("in_wh"), F.col("in_an")
    order_presence = stores.compute_order_presence(
        in_wh=stores.real_warehouse_orders(wh_orders),
        in_an=stores.real_analytics_orders(an_orders),
    )
    daily_counts = order_presence.groupBy(*TENANT_DAY_KEY).agg(
        F.count_if(in_wh).alias("wh_count"),
        F.count_if(in_an).alias("an_count"),
        F.count_if(~in_an).alias("only_wh"),
        F.count_if(~in_wh).alias("only_an"),
    )
    sets_differ = F.col("only_wh") + F.col("only_an") > 0
    return daily_counts.filter(
        sets_differ & tolerance.agree(F.col("wh_count"), F.col("an_count"))
    )


def plan_repair_actions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each line's merge action to sync target to source. Both must have one row per line."""

    def pack_values(lines: DataFrame, struct_name: str) -> DataFrame:
        return lines.select(*LINE_KEY, F.struct(*LINE_VALUE_COLUMNS).alias(struct_name))

    source_values = F.col("wanted")
    target_values = F.col("stored")
    action = (
        F.when(target_values.isNull(), "insert")
        .when(source_values.isNull(), DELETE)
        .when(source_values == target_values, KEEP)
        .otherwise("update")
    )
    joined = pack_values(source, "wanted").join(
        pack_values(target, "stored"), LINE_KEY, "full"
    )
    return joined.select(*LINE_KEY, action.alias("action"), "wanted.*")


def apply_repair_actions(target: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the target with the planned inserts, updates and deletes applied."""
    changes = actions.filter(F.col("action") != KEEP)
    upserts = changes.filter(F.col("action") != DELETE).drop("action")
    return target.join(changes, LINE_KEY, "left_anti").unionByName(upserts)


def compute_sync_lags(wh_orders: DataFrame, an_orders: DataFrame) -> DataFrame:
    """Return each line version's replication lag in seconds, from first load to first copy."""
    timestamps = union_by_name(
        _select_version_timestamps(wh_orders, "loaded_at"),
        _select_version_timestamps(an_orders, "synced_at"),
    )
    lag = seconds_between(F.min("loaded_at"), F.min("synced_at")).cast("double")
    lags = timestamps.groupBy(*LINE_VERSION_KEY).agg(lag.alias("lag_seconds"))
    return lags.filter(F.col("lag_seconds").isNotNull())


def build_load_and_copy_events(wh_orders: DataFrame, an_orders: DataFrame) -> DataFrame:
    """Union the load and copy events of every line version. Supports streaming DataFrames."""

    def to_events(orders: DataFrame, timestamp_column: str, is_copy: bool) -> DataFrame:
        events = _select_version_timestamps(orders, timestamp_column).withColumnRenamed(
            timestamp_column, "happened_at"
        )
        return events.withColumn("is_copy", F.lit(is_copy))

    return union_by_name(
        to_events(wh_orders, "loaded_at", False),
        to_events(an_orders, "synced_at", True),
    )


def match_loads_to_copies(
    events: DataFrame, deadline_seconds: int = COPY_DEADLINE_SECONDS
) -> DataFrame:
    """Match each load to the first copy at or after it, if that copy meets the deadline.

    Expects deduplicated events. Nearly every version is loaded once and copied only afterwards, so
    an aggregation is sufficient. Only the remaining versions need their events sorted.
    """
    # Filter up front, or Spark infers this filter on only some branches, preventing shuffle reuse.
    events = events.filter(all_not_null(*LINE_VERSION_KEY, "happened_at"))
    versions = events.groupBy(LINE_VERSION_KEY).agg(
        *columns(
            loaded_at="min(happened_at) FILTER (WHERE NOT is_copy)",
            last_loaded_at="max(happened_at) FILTER (WHERE NOT is_copy)",
            next_copy="min(happened_at) FILTER (WHERE is_copy)",
        )
    )
    needs_asof_join = F.expr(
        "loaded_at != last_loaded_at OR (next_copy < loaded_at) IS TRUE"
    )
    asof_events = salted_join(
        events,
        versions.filter(needs_asof_join),
        LINE_VERSION_KEY,
        "happened_at",
        "semi",
    )
    loads = union_by_name(
        versions.filter(~needs_asof_join), _with_next_copy(asof_events)
    )

    next_copy = F.col("next_copy")
    meets_deadline = is_true(
        seconds_between(F.col("loaded_at"), next_copy) <= deadline_seconds
    )
    return loads.select(
        *LINE_VERSION_KEY,
        "loaded_at",
        F.when(meets_deadline, next_copy).alias("synced_at"),
        meets_deadline.alias("copied_in_time"),
    )


def _with_next_copy(events: DataFrame) -> DataFrame:
    """Add `next_copy` to each load using a forward as-of join that avoids pairwise expansion.

    Each version's events are bucketed by minute. A load matches the next copy in its own bucket,
    falling back to the earliest copy in a later bucket, so even a heavily skewed version is
    distributed across many tasks.
    """
    event_time = F.col("happened_at")
    minute_key = [*LINE_VERSION_KEY, "minute"]
    bucketed_events = events.withColumns(
        {
            "minute": _minute_number(event_time),
            "copied_at": F.when(F.col("is_copy"), event_time),
        }
    )

    later_minutes_window = Window.partitionBy(*LINE_VERSION_KEY).orderBy(
        F.desc("minute")
    )
    later_copies = (
        bucketed_events.groupBy(*minute_key)
        .agg(F.min("copied_at").alias("copied_at"))
        .select(
            *minute_key,
            _running_min_copy_time(later_minutes_window).alias("in_later_minute"),
        )
    )
    same_minute_window = Window.partitionBy(*minute_key).orderBy(
        event_time.desc(), F.desc("is_copy")
    )
    loads = bucketed_events.withColumn(
        "in_same_minute", _running_min_copy_time(same_minute_window)
    ).filter(~F.col("is_copy"))
    return loads.join(
        later_copies.filter(all_not_null("in_later_minute")), minute_key, "left"
    ).select(
        *LINE_VERSION_KEY,
        event_time.alias("loaded_at"),
        F.coalesce("in_same_minute", "in_later_minute").alias("next_copy"),
    )


def _select_version_timestamps(orders: DataFrame, timestamp_column: str) -> DataFrame:
    return orders.filter(all_not_null(*LINE_VERSION_KEY, timestamp_column)).select(
        *LINE_VERSION_KEY, timestamp_column
    )


def _minute_number(timestamp: Column) -> Column:
    epoch_days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (epoch_days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)


def _running_min_copy_time(descending_window: WindowSpec) -> Column:
    return F.min("copied_at").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
