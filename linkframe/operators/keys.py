"""Blocking keys: one row for each record, attribute type and distinct standardized value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.types import ArrayType, StructType

from linkframe.functions.values import has_bigint_values, to_value_set
from linkframe.operators.rules import Rule
from linkframe.operators.standardize import TEXT_STANDARDIZERS
from linkframe.runtime.frames import build_stack_sql


def build_value_sets(
    standardized: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ("pk",)
) -> DataFrame:
    """The ``keep`` columns, and every rule's output as a set of text values whatever type it had."""
    sets = {}
    for rule in rules:
        data_type = standardized.schema[rule.output].dataType
        is_set = rule.standardizer in TEXT_STANDARDIZERS and isinstance(
            data_type, ArrayType
        )
        sets[rule.output] = (
            col(rule.output) if is_set else to_value_set(col(rule.output), data_type)
        )
    return standardized.withColumns(sets).select(*keep, *sets)


def explode_values(
    values: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ("pk",)
) -> DataFrame:
    """Unpivot value sets to ``attr_type`` and ``std_value`` beside the ``keep`` columns, in one pass."""
    sets = build_stack_sql(
        ["attr_type", "_values"], ((rule.attr_type, rule.output) for rule in rules)
    )
    keys = values.selectExpr(*keep, sets).selectExpr(
        *keep, "attr_type", "explode(_values) AS std_value"
    )
    # Some joins infer this condition and others do not. Stating it lets all readers share their shuffles.
    return keys.filter("std_value IS NOT NULL")


def with_block_key(
    keys: DataFrame, rules: Sequence[Rule], standardized: StructType
) -> DataFrame:
    """Add a 64-bit ``block_key``: the value itself where the ``standardized`` schema has bigints, else its hash.

    The key suits consumers that need a fixed width. Buckets are formed on the values themselves, because among
    billions of hashes some collide.
    """
    numeric = [
        rule.attr_type
        for rule in rules
        if has_bigint_values(standardized[rule.output].dataType)
    ]
    own_key = when(col("attr_type").isin(numeric), col("std_value").cast("bigint"))
    return keys.withColumn("block_key", own_key.otherwise(xxhash64("std_value")))
