"""Readers for stores with one table per tenant, exported as folders such as `orders_10013/`."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyspark.functions.text import percent_decode
from tallyspark.sinks.folder import Folder, materialize
from tallyspark.sinks.table import NULL_PARTITION, create_empty_df
from tallyspark.sources import file_trees
from tallyspark.sources.schemas import SCHEMAS


def read_tenant_tables(
    spark: SparkSession, table: str, prefix: str, may_be_absent: bool = False
) -> DataFrame:
    """Read all `<prefix><client_id>` folders into a single input table.

    Files may be nested at any depth, and each tenant's export may use its own partition layout,
    such as `date_of_sale=2025-03-01/`. Spark tasks list the files and read the small ones directly,
    unless there are only a few. The rest are read in one scan, where a filter on a partition column
    common to all files prunes files. Raises `FileNotFoundError` if no folder matches the prefix,
    unless `may_be_absent` is set.
    """
    table_schema = StructType.fromDDL(SCHEMAS[table])
    data_schema = StructType(
        [column for column in table_schema if column.name != "client_id"]
    )
    root, stem = _split_prefix(spark, prefix)
    listing_df = file_trees.list_files(root, [f"{stem}[0-9]*"])
    files_df = materialize(
        listing_df.select(
            "*", *_extract_partition_columns(F.col("uri"), prefix, data_schema)
        )
    )
    files_df = files_df.where(F.col("client_id").isNotNull())
    file_count, *partitioned_counts = files_df.agg(
        F.count("*"), *(F.count(_in_path(column)) for column in data_schema)
    ).first()
    if not (file_count or may_be_absent or root.has_match(f"{stem}[0-9]*")):
        raise FileNotFoundError(f"there is no folder {prefix}<client_id>")
    partition_columns = [
        column for column, count in zip(data_schema, partitioned_counts) if count
    ]

    def resolve_column(column: StructField, partitioned_count: int) -> Column:
        if not partitioned_count:
            return F.col(column.name)
        value = F.col(_in_path(column))["value"]
        if partitioned_count < file_count:
            value = F.when(F.isnotnull(_in_path(column)), value).otherwise(
                F.col(column.name)
            )
        return value.alias(column.name)

    files_df = files_df.select(
        "uri", "size", "client_id", *map(_in_path, partition_columns)
    )
    scan_files_df, small_files_df = file_trees.split_files_by_size(root, files_df)
    dfs = (
        []
        if small_files_df is None
        else [_read_small_tenant_files(root, small_files_df, data_schema)]
    )
    if paths := [
        path for (path,) in scan_files_df.select(percent_decode(F.col("uri"))).collect()
    ]:
        path_columns = _extract_partition_columns(
            F.col("_metadata.file_path"), prefix, partition_columns
        )
        dfs.append(
            file_trees.scan_files(spark, data_schema, paths).select("*", *path_columns)
        )
    result_df = create_empty_df(
        spark, StructType([table_schema["client_id"], *data_schema])
    )
    for df in dfs:
        result_df = result_df.union(
            df.select(
                "client_id", *map(resolve_column, data_schema, partitioned_counts)
            )
        )
    return result_df


def with_availability(tenants_df: DataFrame, prefix: str) -> DataFrame:
    """Add an `available` column that is true if the tenant's folder exists, even when empty.

    Only the parent folder of the exports is listed.
    """
    root, stem = _split_prefix(tenants_df.sparkSession, prefix)
    tenant_id = F.regexp_extract("name", f"^{re.escape(stem)}([0-9]+)$", 1).try_cast(
        "bigint"
    )
    available_df = (
        file_trees.list_subfolders(root).select(tenant_id.alias("client_id")).distinct()
    )
    joined_df = tenants_df.join(
        available_df.withColumn("available", F.lit(True)), "client_id", "left"
    )
    return joined_df.fillna(False, "available")


def mark_missing_tables(tenants_df: DataFrame, table: str, prefix: str) -> DataFrame:
    """Add the table to `offline_tables` for every tenant that has no export of it.

    Those tenants' counts are reported as unavailable, whereas an empty export is reported as 0.
    """
    with_table = F.array_union(
        F.coalesce("offline_tables", F.array()), F.array(F.lit(table))
    )
    offline_tables = F.when(F.col("available"), F.col("offline_tables")).otherwise(
        with_table
    )
    return (
        with_availability(tenants_df, prefix)
        .withColumn("offline_tables", offline_tables)
        .drop("available")
    )


def _split_prefix(spark: SparkSession, prefix: str) -> tuple[Folder, str]:
    parent, separator, stem = prefix.rpartition("/")
    return Folder(spark, parent + separator or "."), stem


def _read_small_tenant_files(
    root: Folder, files_df: DataFrame, schema: StructType
) -> DataFrame:
    """Read small files as a scan would: ignore column name case and null-fill missing columns."""
    arrow_schema = to_arrow_schema(schema)

    def conform_to_schema(table: pa.Table) -> pa.Table:
        columns_by_name = dict(zip(map(str.lower, table.column_names), table.columns))
        arrays = [
            columns_by_name.get(field.name, pa.nulls(len(table))).cast(field.type)
            for field in arrow_schema
        ]
        return pa.table(arrays, schema=arrow_schema)

    return file_trees.read_small_files(root, files_df, schema, conform_to_schema)


def _extract_partition_columns(
    file_path: Column, prefix: str, columns: Sequence[StructField]
) -> list[Column]:
    """Extract the tenant ID and a struct with the `value` of each partition column in the path."""

    def extract_partition_value(column: StructField) -> Column:
        pattern = f"{_build_folder_pattern(prefix)}(?:.*/)?{column.name}=([^/]*)/"
        value = _decode_partition_value(F.regexp_extract(file_path, pattern, 2)).cast(
            column.dataType
        )
        is_partitioned = file_path.contains(f"/{column.name}=") & file_path.rlike(
            pattern
        )
        return F.when(is_partitioned, F.struct(value.alias("value"))).alias(
            _in_path(column)
        )

    return [
        _extract_tenant_id(file_path, prefix).alias("client_id"),
        *map(extract_partition_value, columns),
    ]


def _in_path(column: StructField) -> str:
    return f"{column.name}_in_path"


def _extract_tenant_id(file_path: Column, prefix: str) -> Column:
    """Extract the tenant ID from the path, or null if the folder name only partially matches."""
    return F.regexp_extract(
        file_path, f".*{_build_folder_pattern(prefix)}", 1
    ).try_cast("bigint")


def _build_folder_pattern(prefix: str) -> str:
    return f"/{re.escape(prefix.rsplit('/', 1)[-1])}([0-9]+)/"


def _decode_partition_value(encoded_value: Column) -> Column:
    """Decode a value that was percent-encoded twice: in the folder name, then in the file URI."""
    return F.nullif(
        percent_decode(percent_decode(encoded_value)), F.lit(NULL_PARTITION)
    )
