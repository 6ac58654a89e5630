"""Readers for the order drop files that the commerce system exports to object storage.

Each feed has its own root, with a day's files at any depth under `<tenant>/<yyyy>/<MM>/<dd>/`.
Executors list the files and read the small ones directly, unless there are only a few.

All other files use Spark's Parquet scan. The exporter infers column types per file, but a scan
requires one type per column, so footers are read first and files are grouped into one scan per
schema. Scans split large files across tasks and use file paths to evaluate filters on tenant and
snapshot date.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.functions.dates import strict_date
from tallyspark.functions.logic import all_not_null
from tallyspark.functions.text import percent_decode
from tallyspark.scope import DateRange
from tallyspark.sinks.folder import Folder, materialize
from tallyspark.sinks.table import create_empty_df
from tallyspark.sources import file_trees
from tallyspark.sources.parquet_text import (
    cast_to_string,
    group_paths_by_schema,
    get_scan_type,
    make_string_converter,
)
from tallyspark.sources.schemas import INITIAL, SCHEMAS

# The exporter writes these column names in uppercase. Columns missing from a file are read as null.
FILE_COLUMNS = ("order_id", "transaction_id", "date_of_sale", "is_test", "bill_email")

_FILE_ROW_SCHEMA = f"{SCHEMAS['order_drops']}, has_date_column boolean"


def read_drop_files(
    spark: SparkSession,
    feed_roots: Mapping[str, str],
    snapshot_range: DateRange | None = None,
    tenant: int | None = None,
) -> DataFrame:
    """Read all feeds into the `order_drops` schema, casting source columns to strings.

    Each row keeps its file name (relative to the date folder) and row number as tiebreakers. For
    initial-feed files without a date column, the sale date defaults to the snapshot date. Passing
    `snapshot_range` or `tenant` restricts file listing to the matching folders.
    """
    df = read_file_rows(spark, feed_roots, snapshot_range, tenant)
    use_snapshot_date = (F.col("feed") == INITIAL) & ~F.col("has_date_column")
    sale_date = F.when(
        use_snapshot_date, F.col("snapshot_date").cast("string")
    ).otherwise(F.col("date_of_sale"))
    return df.withColumn("date_of_sale", sale_date).drop("has_date_column")


def read_file_rows(
    spark: SparkSession,
    feed_roots: Mapping[str, str],
    snapshot_range: DateRange | None = None,
    tenant: int | None = None,
) -> DataFrame:
    """Like `read_drop_files`, but add a `has_date_column` flag instead of filling in sale dates."""
    tenant_globs = ["*" if tenant is None else str(tenant)]
    date_globs = (
        [f"{day:%Y/%m/%d}" for day in snapshot_range.dates()]
        if snapshot_range
        else ["*/*/*"]
    )
    feed_dfs = [
        _read_feed(Folder(spark, root), feed, tenant_globs, date_globs)
        for feed, root in feed_roots.items()
    ]
    return _union_all(spark, feed_dfs)


def find_misplaced_drop_files(
    spark: SparkSession, feed_roots: Mapping[str, str]
) -> DataFrame:
    """Return the `feed` and `path` of files skipped for an invalid tenant or date in their path."""
    misplaced_files = [
        (feed, re.sub("^file:///", "file:/", path))
        for feed, root in feed_roots.items()
        for path in _find_misplaced_paths(Folder(spark, root))
    ]
    return spark.createDataFrame(misplaced_files, "feed string, path string")


def _find_misplaced_paths(root: Folder) -> list[str]:
    files_df = _list_drop_files(root, ["*"]).filter(
        ~all_not_null("client_id", "snapshot_date")
    )
    return [
        path
        for _, paths in group_paths_by_schema(files_df, FILE_COLUMNS)
        for path in paths
    ]


def _read_feed(
    root: Folder, feed: str, tenant_globs: list[str], date_globs: list[str]
) -> DataFrame:
    files_df = _list_drop_files(root, tenant_globs, date_globs).filter(
        all_not_null("client_id", "snapshot_date")
    )
    scan_files_df, small_files_df = file_trees.split_files_by_size(root, files_df)
    dfs = [
        _scan_drop_files(root, feed, *group)
        for group in group_paths_by_schema(scan_files_df, FILE_COLUMNS)
    ]
    if small_files_df is not None:
        dfs.append(_read_small_drop_files(root, feed, small_files_df))
    return _union_all(root.spark, dfs)


def _union_all(spark: SparkSession, dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        dfs or [create_empty_df(spark, StructType.fromDDL(_FILE_ROW_SCHEMA))],
    )


def _list_drop_files(root: Folder, *glob_levels: Sequence[str]) -> DataFrame:
    """List files under the matching folders, parsing tenant and date from paths where possible."""
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {root.path}")
    return materialize(
        file_trees.list_files(root, *glob_levels).select("*", *_place(root, "uri"))
    )


def _read_small_drop_files(root: Folder, feed: str, files_df: DataFrame) -> DataFrame:
    """Read small drop files, whose schemas may differ."""
    schema, convert, string_cols = make_string_converter(
        FILE_COLUMNS, day="date_of_sale"
    )
    df = file_trees.read_small_files(
        root, files_df, schema, convert, skip_other_formats=True
    )
    return df.select(
        "client_id",
        F.lit(feed).alias("feed"),
        "snapshot_date",
        "file_name",
        "row_no",
        *string_cols,
        F.col("date_of_sale.is_given").alias("has_date_column"),
    )


def _scan_drop_files(
    root: Folder, feed: str, file_schema: pa.Schema, paths: list[str]
) -> DataFrame:
    """Read drop files that share a schema in a single Spark scan."""
    scan_schema = ", ".join(
        f"{field.name} {get_scan_type(field)}" for field in file_schema
    )
    df = file_trees.scan_files(root.spark, scan_schema or StructType(), paths)
    string_cols = dict.fromkeys(FILE_COLUMNS, F.lit(None).cast("string"))
    for field in file_schema:
        string_cols[field.name.lower()] = cast_to_string(
            field, is_day=field.name.lower() == "date_of_sale"
        )
    tenant, snapshot_date, file_name = _place(root, "_metadata.file_path")
    return df.select(
        tenant,
        F.lit(feed).alias("feed"),
        snapshot_date,
        file_name,
        F.col("_metadata.row_index").cast("int").alias("row_no"),
        *(column.alias(name) for name, column in string_cols.items()),
        F.lit("date_of_sale" in map(str.lower, file_schema.names)).alias(
            "has_date_column"
        ),
    )


def _place(root: Folder, uri_col: str) -> tuple[Column, Column, Column]:
    """Parse `client_id`, `snapshot_date` and `file_name` from a file URI, relative to `root`."""
    path = F.regexp_replace(uri_col, "^[^/]*(//[^/]*)?/", "")
    segments = F.slice(F.split(path, "/", root.depth() + 5), root.depth() + 1, 5)
    tenant, year, month, day, file_name = (F.get(segments, i) for i in range(5))
    return (
        F.when(file_name.isNotNull(), tenant.try_cast("bigint")).alias("client_id"),
        strict_date(F.concat_ws("-", year, month, day)).alias("snapshot_date"),
        percent_decode(file_name).alias("file_name"),
    )
