"""Blocking values: canonical strings for any data type, equal if and only if the original values are equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    lit,
    map_entries,
    to_json,
    transform,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StructType,
    TimestampType,
)

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def value_to_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value independently of the session time zone. A struct is a single value; nulls are preserved."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return to_json(value, _LOSSLESS_JSON_OPTIONS)
    if isinstance(data_type, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(data_type, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + lit(0).cast(data_type)).cast("string")
    return value.cast("string")


def to_value_set(column: Column, data_type: DataType) -> Column:
    """Return each row's distinct non-null values as an array of strings. The array is never null.

    Arrays yield their elements, maps yield their entries formatted as ``key=value``, and any other type yields a
    single value. Empty strings are treated as regular values.
    """
    if isinstance(data_type, MapType):
        strings = transform(
            map_entries(column), lambda entry: _map_entry_to_string(entry, data_type)
        )
    elif isinstance(data_type, ArrayType):
        strings = transform(
            column, lambda element: value_to_string(element, data_type.elementType)
        )
    else:
        return array_compact(array(value_to_string(column, data_type)))
    return coalesce(array_distinct(array_compact(strings)), array())


def has_bigint_values(data_type: DataType) -> bool:
    """Return whether the type is bigint or an array of bigints, which are used directly as blocking keys."""
    return isinstance(
        data_type.elementType if isinstance(data_type, ArrayType) else data_type,
        LongType,
    )


def _map_entry_to_string(entry: Column, map_type: MapType) -> Column:
    key = value_to_string(entry["key"], map_type.keyType)
    return concat(key, lit("="), value_to_string(entry["value"], map_type.valueType))
