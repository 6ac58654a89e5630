"""Helpers for reading schemas from Parquet footers and casting columns to strings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallyspark.functions.text import percent_decode
from tallyspark.sinks.folder import Folder

PARQUET_MAGIC = b"PAR1"
_UNREACHABLE = "unreached"
_PRECISION_BY_TIME_UNIT = {"s": 0, "ms": 3, "us": 6, "ns": 9}
_UNSIGNED_SPARK_TYPES = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}
_ARROW_FLOAT_TYPES = {"single": pa.float32(), "double": pa.float64()}
_CONVERTED_STRUCT_TYPE = (
    "struct<text: string, single: float, double: double, is_given: boolean>"
)


def group_paths_by_schema(
    files_df: DataFrame, column_names: Sequence[str]
) -> list[tuple[pa.Schema, list[str]]]:
    """Group the Parquet files in the `uri` column by their schema for `column_names`.

    Parquet files are detected by extension or magic bytes. Footers are read on executors, falling
    back to the driver for storage that only Spark's filesystems can access. A file with a corrupt
    footer gets an all-string schema, so it fails only the scan that reads it.
    """
    read_schema = _make_schema_reader(column_names)

    def try_read_schema(uri: str) -> str | None:
        try:
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_file(path) as file:
                return read_schema(path, file.size(), file.read_at)
        except (pa.ArrowException, OSError):
            return _UNREACHABLE

    def read_footer_schemas(uris: pa.Array) -> pa.Array:
        return pa.array(map(try_read_schema, uris.to_pylist()), pa.string())

    paths_by_schema: dict[str, list[str]] = {}
    schemas_df = files_df.select(
        percent_decode(F.col("uri")), F.arrow_udf(read_footer_schemas, "string")("uri")
    )
    for path, schema_hex in schemas_df.collect():
        if schema_hex == _UNREACHABLE:
            parent, _, file_name = path.rpartition("/")
            with Folder(files_df.sparkSession, parent).opened(file_name) as (
                size,
                read_at,
            ):
                schema_hex = read_schema(path, size, read_at)
        if schema_hex:
            paths_by_schema.setdefault(schema_hex, []).append(path)
    return [
        (pa.ipc.read_schema(pa.py_buffer(bytes.fromhex(schema_hex))), paths)
        for schema_hex, paths in sorted(paths_by_schema.items())
    ]


def get_scan_type(field: pa.Field) -> str:
    """Return the Spark SQL type used to scan a field.

    Times and non-INT96 timestamps are read as integers because Spark lacks nanosecond precision.
    """
    dtype = field.type
    if _is_int96(field):
        return "timestamp"
    if pa.types.is_date(dtype):
        return "date"
    if pa.types.is_temporal(dtype):
        return "bigint" if dtype.bit_width == 64 else "int"
    if pa.types.is_unsigned_integer(dtype):
        return _UNSIGNED_SPARK_TYPES[dtype.bit_width]
    return "int" if pa.types.is_null(dtype) else from_arrow_type(dtype).simpleString()


def cast_to_string(field: pa.Field, is_day: bool = False) -> Column:
    """Cast a column from its `get_scan_type` to string. `is_day` truncates timestamps to dates."""
    dtype, column = field.type, F.col(field.name)
    if pa.types.is_boolean(dtype):
        return F.when(column, "True").when(~column, "False")
    if pa.types.is_floating(dtype):
        # Exporters upcast integer columns to float when they contain nulls.
        int_string = F.when(column % 1 == 0, column.try_cast("bigint")).cast("string")
        float_string = F.replace(
            F.lower(column.cast("string")), F.lit("infinity"), F.lit("inf")
        )
        return F.coalesce(int_string, float_string)
    if pa.types.is_timestamp(dtype) or pa.types.is_time(dtype):
        return _format_time(
            F.unix_micros(column) if _is_int96(field) else column, dtype, is_day
        )
    return column.cast("string")


def make_string_converter(
    column_names: Sequence[str], day: str
) -> tuple[StructType, Callable[[pa.Table], pa.Table], list[Column]]:
    """Build the equivalent of `cast_to_string` for files read directly with Arrow.

    Returns an intermediate schema, an Arrow table converter and the final string expressions. The
    converter wraps each column in a struct whose `is_given` flag marks whether the file has that
    column. Floats stay numeric so that Spark formats them consistently with scanned files.
    """

    def format_values(name: str, values: pa.Array) -> pa.Array:
        dtype = values.type
        if pa.types.is_boolean(dtype):
            return pc.if_else(values, "True", "False")
        if pa.types.is_decimal(dtype):
            decimal_strings = [
                None if value is None else f"{value:f}" for value in values.to_pylist()
            ]
            return pa.array(decimal_strings, pa.string())
        if pa.types.is_timestamp(dtype) and name == day:
            values = values.cast(pa.date32())
        elif pa.types.is_timestamp(dtype) and dtype.tz:
            values = values.cast(pa.timestamp(dtype.unit, "UTC"))
        return values.cast(pa.string(), safe=False)

    def convert_column(name: str, values: pa.Array, is_present: bool) -> pa.Array:
        if pa.types.is_dictionary(values.type):
            values = values.dictionary_decode()
        values, row_count = getattr(values, "storage", values), len(values)
        is_float = values.type in _ARROW_FLOAT_TYPES.values()
        fields = {
            "text": (
                pa.nulls(row_count, pa.string())
                if is_float
                else format_values(name, values)
            )
        }
        for field, dtype in _ARROW_FLOAT_TYPES.items():
            fields[field] = (
                values if values.type == dtype else pa.nulls(row_count, dtype)
            )
        return pa.record_batch(
            fields | {"is_given": pa.repeat(is_present, row_count)}
        ).to_struct_array()

    def convert_table(table: pa.Table) -> pa.Table:
        source_cols = {
            name.lower(): table[name].combine_chunks() for name in table.column_names
        }
        columns = dict.fromkeys(column_names, pa.nulls(len(table))) | source_cols
        return pa.table(
            {
                name: convert_column(name, columns[name], name in source_cols)
                for name in column_names
            }
        )

    def build_string_column(name: str) -> Column:
        float_strings = (
            cast_to_string(pa.field(f"{name}.{field}", dtype))
            for field, dtype in _ARROW_FLOAT_TYPES.items()
        )
        return F.coalesce(f"{name}.text", *float_strings).alias(name)

    schema = StructType.fromDDL(
        ", ".join(f"{name} {_CONVERTED_STRUCT_TYPE}" for name in column_names)
    )
    return schema, convert_table, [build_string_column(name) for name in column_names]


def _format_time(ticks: Column, dtype: pa.DataType, is_day: bool) -> Column:
    precision = _PRECISION_BY_TIME_UNIT[dtype.unit]
    tz = getattr(dtype, "tz", None)
    fraction = F.pmod(ticks, F.lit(10**precision))
    seconds = F.call_function("div", ticks - fraction, F.lit(10**precision))
    utc_ts = F.timestamp_add(
        "second", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    if is_day and pa.types.is_timestamp(dtype):
        return F.to_date(
            F.convert_timezone(F.lit("UTC"), F.lit(tz or "UTC"), utc_ts)
        ).cast("string")
    time_string = F.substring(
        utc_ts.cast("string"), 12 if pa.types.is_time(dtype) else 1, 19
    )
    fraction_string = F.lpad(fraction.cast("string"), precision, "0")
    return F.concat(
        time_string,
        F.lit("." if precision else ""),
        fraction_string,
        F.lit("Z" if tz else ""),
    )


def _is_int96(field: pa.Field) -> bool:
    return b"int96" in (field.metadata or {})


def _make_schema_reader(column_names: Sequence[str]) -> Callable[..., str | None]:
    """Build a function that returns a file's hex-encoded schema, or None if it is not Parquet.

    The helpers are closures, so executors do not need to import this module.
    """

    def normalize_field(field: pa.Field, physical_type: str | None) -> pa.Field:
        if physical_type == "INT96":
            return pa.field(field.name, pa.timestamp("us"), metadata={"int96": "true"})
        dtype = (
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type
        )
        is_string = physical_type == "BYTE_ARRAY" and not pa.types.is_decimal(dtype)
        return pa.field(
            field.name,
            pa.string() if is_string else getattr(dtype, "storage_type", dtype),
        )

    def read_schema(
        path: str, size: int, read_at: Callable[[int, int], bytes]
    ) -> str | None:
        if not path.endswith(".parquet") and read_at(min(size, 4), 0) != PARQUET_MAGIC:
            return None
        footer_length = (
            int.from_bytes(read_at(4, size - 8), "little") if size >= 8 else size
        )
        has_footer = footer_length + 8 <= size and read_at(4, size - 4) == PARQUET_MAGIC
        footer = (
            read_at(footer_length + 8, size - footer_length - 8) if has_footer else b""
        )
        try:
            parquet_file = pq.ParquetFile(pa.BufferReader(footer))
        except (pa.ArrowException, OSError):
            fields = [pa.field(name, pa.string()) for name in column_names]
        else:
            physical_types = {
                column.path: column.physical_type for column in parquet_file.schema
            }
            fields_by_name = {
                field.name.lower(): field for field in parquet_file.schema_arrow
            }
            selected_fields = [
                fields_by_name[name] for name in column_names if name in fields_by_name
            ]
            fields = [
                normalize_field(field, physical_types.get(field.name))
                for field in selected_fields
            ]
        return pa.schema(fields).serialize().to_pybytes().hex()

    return read_schema
