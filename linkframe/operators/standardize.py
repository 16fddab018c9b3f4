"""Standardization: normalize variants of a value to a canonical form, so that they share a blocking key.

The built-in standardizers accept a string or string array column. An array produces a sorted, deduplicated, non-null
array of results. A string produces a single result or null, or an array if the standardizer can return several.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    col,
    flatten,
    split,
    transform,
)
from pyspark.sql.types import ArrayType

from linkframe.errors import JobError
from linkframe.functions import text
from linkframe.functions.phonetic import double_metaphone, soundex
from linkframe.operators.dictionary import replace_words
from linkframe.operators.rules import Rule
from linkframe.runtime.frames import column

# Maps each phonetic encoder to the functions that compute its codes for a name.
ENCODERS: dict[str, list[Callable[[Column], Column]]] = {
    "double_metaphone": [double_metaphone],
    "double_metaphone_both": [
        double_metaphone,
        lambda name: double_metaphone(name, alternate=True),
    ],
    "soundex": [soundex],
}

# Delimiter between the tokenized addresses of one record. It cannot occur within a token.
_ADDRESS_BREAK = ";"


def standardize(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``std_<attr_type>`` column for each rule. Each record is standardized independently."""
    check_rules(rules)
    check_columns(records, [rule.column for rule in rules])
    for rule in rules:
        standardizer = (
            _standardize_custom
            if callable(rule.standardizer)
            else STANDARDIZERS[rule.standardizer]
        )
        records = standardizer(records, rule)
    return records


def check_rules(rules: Sequence[Rule]) -> None:
    """Raise ``JobError`` if the rules are invalid regardless of the source."""
    if not rules:
        raise JobError("A job needs at least one rule.")
    for attr_type, count in Counter(rule.attr_type for rule in rules).items():
        if not isinstance(attr_type, int) or attr_type < 0:
            raise JobError(
                f"The type tag {attr_type!r} is not a whole number from 0 up."
            )
        if count > 1:
            raise JobError(f"The type tag {attr_type} is repeated.")
    for rule in rules:
        if not callable(rule.standardizer) and rule.standardizer not in STANDARDIZERS:
            raise JobError(
                f"Unknown standardizer {rule.standardizer!r}; built in are {', '.join(STANDARDIZERS)}."
            )
        if rule.standardizer == "phonetic" and rule.argument not in (None, *ENCODERS):
            raise JobError(
                f"Unknown phonetic encoder {rule.argument!r}; there are {', '.join(ENCODERS)}."
            )
        if rule.column in (other.output for other in rules):
            raise JobError(
                f"The column name {rule.column!r} is needed for standardized values."
            )


def check_columns(records: DataFrame, column_names: Sequence[str]) -> None:
    """Raise ``JobError`` if any of the columns is missing or ambiguous. Names must match exactly."""
    for name in column_names:
        if records.columns.count(name) != 1:
            raise JobError(
                f"Unknown or ambiguous column {name!r}; the source has {', '.join(records.columns)}."
            )


def _standardize_identity(records: DataFrame, rule: Rule) -> DataFrame:
    """Copy the input column unchanged, regardless of its type."""
    return records.withColumn(rule.output, column(rule.column))


def _standardize_given_name(records: DataFrame, rule: Rule) -> DataFrame:
    """Canonicalize given names. ``rule.argument`` is a lookup table of ``variant_name`` and ``canonical_name``."""
    records = records.withColumn(
        rule.output, text.clean_names(_as_string_array(records, rule))
    )
    if rule.argument is None:
        return records
    lookup_df = _table(records, rule).select(
        text.clean_name(col("variant_name")).alias("word"),
        text.clean_name(col("canonical_name")).alias("replacement"),
    )
    records = replace_words(
        records, rule.output, lookup_df.filter("word != '' AND replacement != ''")
    )
    return records.withColumn(rule.output, text.to_string_set(col(rule.output)))


def _standardize_phonetic(records: DataFrame, rule: Rule) -> DataFrame:
    """Compute phonetic codes. ``rule.argument`` is a key of ``ENCODERS`` (default: primary Double Metaphone)."""
    return _transform_texts(
        records, rule, *ENCODERS[rule.argument or "double_metaphone"]
    )


def _standardize_identifier(records: DataFrame, rule: Rule) -> DataFrame:
    """Strip separators from identification numbers and discard all-zero placeholders."""
    return _transform_texts(records, rule, text.identifier)


def _standardize_email(records: DataFrame, rule: Rule) -> DataFrame:
    """Normalize email addresses to lowercase."""
    return _transform_texts(records, rule, text.email_address)


def _standardize_address(records: DataFrame, rule: Rule) -> DataFrame:
    """Uppercase and abbreviate addresses. ``rule.argument`` is a lookup table of ``long_form`` and ``short_form``."""
    input_col = column(rule.column)
    is_array = _is_array_column(records, rule)
    if is_array:
        token_arrays = transform(
            array_compact(input_col),
            lambda address: array_append(text.tokenize_words(address), _ADDRESS_BREAK),
        )
        records = records.withColumn(rule.output, flatten(token_arrays))
    else:
        records = records.withColumn(rule.output, text.tokenize_words(input_col))
    if rule.argument is not None:
        lookup_df = (
            _table(records, rule)
            .selectExpr("long_form AS word", "short_form AS replacement")
            .dropna()
        )
        records = replace_words(
            records, rule.output, lookup_df.filter(col("word") != _ADDRESS_BREAK)
        )
    joined = array_join(rule.output, " ")
    result = (
        text.to_string_set(split(joined, f" ?{_ADDRESS_BREAK} ?"))
        if is_array
        else text.null_if_empty(joined)
    )
    return records.withColumn(rule.output, result)


def _standardize_custom(records: DataFrame, rule: Rule) -> DataFrame:
    arguments = () if rule.argument is None else (rule.argument,)
    return records.withColumn(
        rule.output, rule.standardizer(column(rule.column), *arguments)
    )


def _transform_texts(
    records: DataFrame, rule: Rule, *functions: Callable[[Column], Column]
) -> DataFrame:
    if len(functions) == 1 and not _is_array_column(records, rule):
        return records.withColumn(
            rule.output,
            text.null_if_empty(functions[0](column(rule.column).cast("string"))),
        )
    results = transform(
        _as_string_array(records, rule),
        lambda value: array(*(function(value) for function in functions)),
    )
    return records.withColumn(rule.output, text.to_string_set(flatten(results)))


def _is_array_column(records: DataFrame, rule: Rule) -> bool:
    return isinstance(records.schema[rule.column].dataType, ArrayType)


def _as_string_array(records: DataFrame, rule: Rule) -> Column:
    input_col = column(rule.column)
    return (input_col if _is_array_column(records, rule) else array(input_col)).cast(
        "array<string>"
    )


def _table(records: DataFrame, rule: Rule) -> DataFrame:
    return (
        records.sparkSession.table(rule.argument)
        if isinstance(rule.argument, str)
        else rule.argument
    )


TEXT_STANDARDIZERS: dict[str, Callable[[DataFrame, Rule], DataFrame]] = {
    "given_name": _standardize_given_name,
    "phonetic": _standardize_phonetic,
    "identifier": _standardize_identifier,
    "address": _standardize_address,
    "email": _standardize_email,
}
STANDARDIZERS = {"identity": _standardize_identity, **TEXT_STANDARDIZERS}
