"""Parse JSON from external systems, with strict syntax validation and lenient field types."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyspark.functions.logic import is_true, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}

# Field name for the wrapper and sentinel. It is random so that input cannot spoof them.
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"


def is_json_object(text: Column | str) -> Column:
    """Return whether the entire string is a single valid JSON object; never null."""
    return is_true(
        _is_single_object(_parse_with_sentinel(text, StructType())[_SENTINEL_KEY])
    )


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse JSON with a DDL schema; return null unless the entire string is one valid object.

    Missing fields, type mismatches and non-object elements in arrays of objects become null.
    Spark flags both type mismatches and syntax errors as corrupt records, and discards a whole
    array over one non-object element. Only flagged records therefore fall back to a second pass,
    which validates the syntax and parses array elements individually.
    """
    struct_type = StructType.fromDDL(schema)

    def extract_or_reparse(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        fallback = F.when(is_json_object(text), _parse_per_element(text, struct_type))
        return F.nvl2(
            parsed["complaint"], fallback, _extract_single_object(values, struct_type)
        )

    return evaluate_once(_parse_with_sentinel(text, struct_type), extract_or_reparse)


def as_count(value: Column | str) -> Column:
    """Cast a variant holding an integer or a digit string to bigint; otherwise return null."""
    is_integer = F.schema_of_variant(value) == "BIGINT"
    is_digit_string = F.to_json(value).rlike(r'\A"[0-9]+"\z')
    return F.when(is_integer | is_digit_string, F.try_variant_get(value, "$", "bigint"))


def _parse_with_sentinel(text: Column | str, schema: StructType) -> Column:
    """Wrap the text in a JSON array with a trailing sentinel and parse it.

    The sentinel is the second element if the text is exactly one value. On its own, Spark's parser
    returns partial results for truncated input and ignores anything after the first value.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    element_schema = StructType(list(schema)).add(_SENTINEL_KEY, "boolean")
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("complaint", "string")
    )
    return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_single_object(values: Column) -> Column:
    return F.get(values, 0).isNotNull() & F.get(values, 1)[_SENTINEL_KEY]


def _extract_single_object(values: Column, schema: StructType) -> Column:
    fields = [values[0][name].alias(name) for name in schema.names]
    return F.when(_is_single_object(values), F.struct(fields))


def _parse_per_element(text: Column | str, schema: StructType) -> Column:
    """Parse an object by reading its struct arrays as string arrays, then parsing each element."""
    parsed = F.from_json(text, _stringify_array_schema(schema), _STRICT_JSON_OPTIONS)
    return evaluate_once(parsed, lambda value: _parse_nested_arrays(value, schema))


def _stringify_array_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _stringify_array_schema(field.dataType))
                for field in data_type
            ]
        )
    is_struct_array = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
    return ArrayType(StringType()) if is_struct_array else data_type


def _parse_nested_arrays(value: Column, data_type: DataType) -> Column:
    if _stringify_array_schema(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = [
            _parse_nested_arrays(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(fields))
    return F.transform(
        value,
        lambda text: F.when(
            text.startswith("{"), _parse_per_element(text, data_type.elementType)
        ),
    )
