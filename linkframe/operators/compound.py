"""Compound keys: block on combinations of attributes that are not selective enough individually."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from linkframe.operators.blocking import (
    PAIR_COLUMNS,
    BUCKET_PAIR_COUNT_SQL,
    generate_bucket_pairs,
    bucket_sizes,
)
from linkframe.runtime.frames import build_stack_sql
from linkframe.runtime.layout import estimate_task_count
from linkframe.runtime.scratch import materialize_measured

# Approximate size of a pair in the hash tables used for deduplication.
_PAIR_BYTES = 200


def build_compound_keys(
    values: DataFrame, compounds: Sequence[Sequence[str]], keep: Sequence[str] = ("pk",)
) -> DataFrame:
    """Build blocking keys from the Cartesian product of the values in each compound's parts.

    A compound is a list of array columns, and its position in ``compounds`` becomes the ``attr_type``. A record
    missing a part gets no key for that compound. Each part is length-prefixed to keep the concatenation unambiguous.
    """
    parts = [f"_part_{position}" for position in range(max(map(len, compounds)))]
    padded = (
        [i, *compound, *["array('')"] * (len(parts) - len(compound))]
        for i, compound in enumerate(compounds)
    )
    df = values.selectExpr(*keep, build_stack_sql(["attr_type", *parts], padded))
    for part in parts:
        df = df.withColumn(part, explode(part))
    concat_args = ", ".join(f"octet_length({part}), ':', {part}" for part in parts)
    return df.selectExpr(
        *keep, "attr_type", f"concat_ws('', {concat_args}) AS std_value"
    )


def generate_compound_pairs(
    values: DataFrame, compounds: Mapping[str, Sequence[str]], cap: int
) -> DataFrame:
    """Return the distinct pairs that share a compound key within the cap, with a flag named after each compound."""
    flags = (
        expr(f"bool_or(attr_type = {attr_type})").alias(name)
        for attr_type, name in enumerate(compounds)
    )
    keys = build_compound_keys(values, list(compounds.values()))
    sizes, metrics = materialize_measured(
        bucket_sizes(keys).filter("bucket_size > 1"),
        pairs=expr(
            f"sum(IF(bucket_size <= {cap}, double({BUCKET_PAIR_COUNT_SQL}), 0))"
        ),
    )
    num_tasks = estimate_task_count(
        values.sparkSession, _PAIR_BYTES * (metrics["pairs"] or 0)
    )
    # Repartition first: a pair's buckets are in different tasks, so map-side aggregation would only buffer every pair.
    pairs = (
        generate_bucket_pairs(keys, cap, sizes)
        .select(*PAIR_COLUMNS, "attr_type")
        .repartition(num_tasks, *PAIR_COLUMNS)
    )
    return pairs.groupBy(*PAIR_COLUMNS).agg(*flags)
