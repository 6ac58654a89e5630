"""DataFrame helpers shared by the operators. All of them tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.scope import DateRange


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by on the key replaces a full outer join with a single shuffle,
    and partially aggregates duplicate keys before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_days(
    df: DataFrame, days: DateRange, date_col: str = "sale_date"
) -> DataFrame:
    """Repeat each row for every day in the range, so that days without data still appear."""
    return df.withColumn(
        date_col, F.explode(F.sequence(F.lit(days.start), F.lit(days.end)))
    )


def cross_join_values(df: DataFrame, **column_values: Iterable[object]) -> DataFrame:
    """Cross join with a small list of literal values for each new column."""
    for name, values in column_values.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def get_top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column | str],
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the given columns of the highest-ranked row per key. Nulls rank lowest.

    This uses an aggregate rather than a ranking window, so each task shuffles only its top row
    per key. `extra_aggs` are additional aggregates over all rows of the key.
    """
    ranked = df.withColumns({"best": F.struct(*columns), "rank": F.struct(*rank)})
    grouped = ranked.groupBy(*keys).agg(
        F.max_by("best", "rank").alias("best"), *extra_aggs
    )
    return grouped.select(
        *["best.*" if name == "best" else name for name in grouped.columns]
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df`, whose join keys may be skewed or null, to a lookup with one row per key.

    A key's rows are spread across partitions by a hash of `salt_by`, and its lookup row is
    replicated once for each salt that occurs with it. This costs a second scan of a few columns,
    but works with or without adaptive query execution and avoids over-replicating unskewed keys.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    salted = df.withColumn("salt", salt.cast("int"))
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def can_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Check that broadcasts are enabled and `df` has at most `max_rows` rows. May run a count."""
    return is_broadcast_enabled(df.sparkSession) and df.count() <= max_rows


def build_placeholder_rows(
    df: DataFrame, **column_values: Iterable[object]
) -> DataFrame:
    """Build one row per combination of values, to union in so that empty groups still appear."""
    return cross_join_values(
        df.sparkSession.range(1, numPartitions=1).drop("id"), **column_values
    )
