"""Strict parsing of JSON Lines feeds against a declared schema.

Spark's JSON reader is permissive: it coerces numbers to strings and ignores trailing content after an object. This
module first parses fields as variants, which preserve their JSON types, and casts them only after validation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    octet_length,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from linkframe.errors import JobError

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
    "maxStringLen": str(2**31 - 1),
}

# Spark's parser rejects numbers over 1,000 characters, nesting over 1,000 levels and very long field names.
_PARSER_LIMIT = 900
_JSON_TOKEN_PATTERN = re.compile(
    rb'"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[-+.\deE]++|".*|.', re.DOTALL
)
_PLACEHOLDERS = {b":": b'"":', b"]": b"[]", b"}": b"{}"}


def parse_lines(
    lines: DataFrame, schema: str, id_field: str, text_col: str = "raw_line"
) -> DataFrame:
    """Parse each line into the fields of ``schema`` and a ``fault`` error code. Invalid lines have all fields null.

    The error codes are ``malformed`` (not exactly one JSON object), ``bad_id`` (``id_field`` is missing or has the
    wrong type) and ``bad_type`` (another field or an array element has the wrong type). Undeclared fields are
    ignored, and missing fields are null. Supported types are bigint, string, boolean and arrays of these.
    """
    field_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    long_line = when(
        octet_length(text_col) > _PARSER_LIMIT, col(text_col).cast("binary")
    )
    sanitized_line = arrow_udf(_sanitize_lines, "binary")(long_line).cast("string")
    lines = lines.withColumn("_text", coalesce(sanitized_line, text_col))
    text_col = "_text"
    record = col("_line")
    # Variants reject objects with duplicate keys, so a line that fails is parsed again with fewer fields.
    is_json = record.isNotNull() | _parse_variant_fields(text_col, []).isNotNull()
    record_id = when(record.isNotNull(), record[id_field]).otherwise(
        _parse_variant_fields(text_col, [id_field])[id_field]
    )
    # Text that parses as one value inside both an object and an array must be exactly one JSON value.
    is_single_value = json_array_length(concat(lit("["), text_col, lit("]"))) == 1
    has_valid_id = _matches_type(record_id, field_types[id_field]) & (
        schema_of_variant(record_id) != "VOID"
    )
    type_checks = array(
        record.isNotNull(),
        *(
            _matches_type(record[name], data_type)
            for name, data_type in field_types.items()
        ),
    )
    error_code = (
        when(
            ~(col(text_col).rlike(r"\A\s*\{") & is_json & is_single_value).eqNullSafe(
                True
            ),
            "malformed",
        )
        .when(~has_valid_id.eqNullSafe(True), "bad_id")
        .when(array_contains(type_checks, False), "bad_type")
    )
    typed_cols = {
        name: when(isnull("fault"), record[name].cast(data_type))
        for name, data_type in field_types.items()
    }
    parsed_df = (
        lines.withColumn("_line", _parse_variant_fields(text_col, field_types))
        .withColumn("fault", error_code)
        .withColumns(typed_cols)
    )
    return parsed_df.drop("_line", "_text")


def _sanitize_lines(lines: pa.Array) -> pa.Array:
    return pa.array(
        [line and _sanitize_line(line) for line in lines.to_pylist()], pa.binary()
    )


def _sanitize_line(line: bytes) -> bytes:
    """Validate overlong numbers, overlong field names and deeply nested values, and replace them with placeholders.

    No declared field can hold any of these, so the line's parsed values and error code are unaffected.
    """
    tokens: list[bytes] = []
    bracket_stack: list[int] = []
    for token in _JSON_TOKEN_PATTERN.findall(line):
        start = len(tokens)
        tokens.append(token)
        exceeds_limit = len(token) > _PARSER_LIMIT and not token.endswith(b'"')
        if token in (b"[", b"{"):
            bracket_stack.append(start)
        elif token in (b"]", b"}") and bracket_stack:
            start = bracket_stack.pop()
            exceeds_limit = len(bracket_stack) > _PARSER_LIMIT // 10
        if exceeds_limit:
            fragment = (
                b"{%s0}" % token if token.endswith(b":") else b"".join(tokens[start:])
            )
            try:
                json.loads(
                    fragment.decode("latin-1"),
                    parse_int=len,
                    parse_float=len,
                    parse_constant=int,
                )
            except ValueError:
                return b""
            tokens[start:] = [_PLACEHOLDERS.get(token[-1:], b"0.5")]
    return b"".join(tokens)


def _parse_variant_fields(text_col: str, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a JSON object as variants. Return null if any part of the text fails to parse."""
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in field_names]
    )
    wrapper_schema = (
        StructType()
        .add("line", variant_schema)
        .add("end", "boolean")
        .add("_unreadable", "string")
    )
    wrapped = from_json(
        concat(lit('{"line":'), text_col, lit(',"end":true}')),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )
    fully_parsed = F.filter(
        array(wrapped), lambda parsed: parsed["end"] & parsed["_unreadable"].isNull()
    )
    return get(fully_parsed, 0)["line"]


def _matches_type(variant: Column, data_type: DataType) -> Column:
    return variant.isNull() | schema_of_variant(variant).isin(
        _compatible_variant_types(data_type)
    )


def _compatible_variant_types(data_type: DataType) -> list[str]:
    """Return the ``schema_of_variant`` results compatible with this type. A JSON null is reported as VOID."""
    if isinstance(data_type, ArrayType):
        return [
            "VOID",
            *(
                f"ARRAY<{element_type}>"
                for element_type in _compatible_variant_types(data_type.elementType)
            ),
        ]
    if isinstance(data_type, (LongType, StringType, BooleanType)):
        return ["VOID", data_type.simpleString().upper()]
    raise JobError(f"A feed cannot declare a field of type {data_type.simpleString()}.")
