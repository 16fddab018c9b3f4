"""Frequency-based match weights: a shared rare value is stronger evidence of a match than a shared common one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkframe.functions.comparisons import sets_overlap_sql
from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    pair_within_groups,
)
from linkframe.operators.index import RecordIndex, is_wide
from linkframe.operators.matching import generate_wide_pairs
from linkframe.operators.rules import Rule
from linkframe.runtime.frames import estimate_source_bytes, union_all
from linkframe.runtime.layout import (
    materialize_bucketed,
    estimate_task_count,
    scale_up_partitions,
)
from linkframe.runtime.skew import with_group_size

# Approximate ratios of in-memory to stored size for a record exploded into keys, and replicated to each of its buckets.
_KEY_EXPANSION_FACTOR = 8
_MEMBER_EXPANSION_FACTOR = 32


def compute_value_frequencies(index: RecordIndex) -> DataFrame:
    """Return every record with its value sets sorted rarest first, and their bucket sizes in ``sizes_<attr_type>``."""
    empty_records = index.values.filter("width = 0").select("pk")
    num_partitions = estimate_task_count(
        index.values.sparkSession,
        _KEY_EXPANSION_FACTOR * estimate_source_bytes(index.values),
    )
    keys_with_sizes = with_group_size(
        index.keys(), BUCKET_COLUMNS, "bucket_size", ["pk"], num_partitions
    )
    keys = union_all([keys_with_sizes, empty_records], fill_missing=True)
    sorted_keys = expr(
        "sort_array(collect_list(struct(attr_type, bucket_size, std_value))) AS ranked"
    )
    columns = ["size(ranked) AS width"]
    for rule in index.rules:
        rule_keys_sql = f"filter(ranked, key -> key.attr_type = {rule.attr_type})"
        columns += [
            f"{rule_keys_sql}.std_value AS {rule.output}",
            f"{rule_keys_sql}.bucket_size AS sizes_{rule.attr_type}",
        ]
    # A record's keys are spread across partitions, so partial aggregation before the shuffle would not help.
    records = keys.repartition(num_partitions, "pk").groupBy("pk").agg(sorted_keys)
    return materialize_bucketed(
        records.selectExpr("pk", *columns), ["pk"], num_partitions
    )


def with_rarest_shared(pairs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rarest_<attr_type>``, the size of the smallest shared bucket of each type, or null if there is none.

    ``pairs`` must have the columns of ``compute_value_frequencies`` for both records.
    """
    columns = []
    for rule in rules:
        left_column = rule.output
        right_column = f"other_{rule.output}"
        sizes_column = f"sizes_{rule.attr_type}"
        columns.append(
            f"""CASE WHEN array_contains({right_column}, get({left_column}, 0)) THEN get({sizes_column}, 0)
                     WHEN size({left_column}) > 1 THEN get(filter({sizes_column}, (n, i) -> array_contains({right_column}, {left_column}[i])), 0)
                END AS rarest_{rule.attr_type}"""
        )
    return pairs.selectExpr("*", *columns)


def generate_candidates_with_frequencies(
    frequencies: DataFrame, index: RecordIndex
) -> DataFrame:
    """Return the index's distinct candidate pairs, with the ``compute_value_frequencies`` columns of both records.

    A pair is kept only in the first bucket that generates it. Each row includes its record's earlier buckets,
    so pairs are deduplicated without a shuffle (Kolb, Thor and Rahm, "Don't Match Twice", 2013).
    """
    bucket_exprs = (
        f"""zip_with({rule.output}, sizes_{rule.attr_type},
                     (value, n) -> IF(n BETWEEN 2 AND {index.cap}, concat('{rule.attr_type} ', value), NULL))"""
        for rule in index.rules
    )
    members = (
        frequencies.filter(~is_wide("width"))
        .selectExpr(
            "*", f"array_compact(concat({', '.join(bucket_exprs)})) AS _buckets"
        )
        .selectExpr("*", "posexplode_outer(_buckets) AS (_position, bucket)")
        .filter("bucket IS NOT NULL")
        .selectExpr(
            *frequencies.columns, "bucket", "slice(_buckets, 1, _position) AS earlier"
        )
    )
    num_partitions = estimate_task_count(
        members.sparkSession,
        _MEMBER_EXPANSION_FACTOR * estimate_source_bytes(frequencies),
    )
    bucket_pairs = pair_within_groups(
        scale_up_partitions(members.repartition("bucket"), ["bucket"], num_partitions),
        ["bucket"],
    )
    shares_earlier_bucket = expr(sets_overlap_sql("earlier", "other_earlier"))
    pairs = bucket_pairs.filter(~shares_earlier_bucket).drop(
        "bucket", "earlier", "other_earlier"
    )
    return (
        pairs.union(generate_wide_pairs(index, frequencies).select(*pairs.columns))
        if index.has_wide_records
        else pairs
    )


def rarity_weights(index: RecordIndex) -> DataFrame:
    """Return every candidate pair with its number of ``agreeing_types`` and their total ``weight``.

    A type's weight is log2(N / n), where N is the total record count and n is the frequency of the rarest value of
    that type that the pair shares.
    """
    pairs = generate_candidates_with_frequencies(
        compute_value_frequencies(index), index
    )
    size_columns = [f"rarest_{rule.attr_type}" for rule in index.rules]
    agreement_count_sql = " + ".join(
        f"int({column} IS NOT NULL)" for column in size_columns
    )
    record_count = index.values.count()
    weight_sql = " + ".join(
        f"coalesce(log2({record_count} / {column}), 0)" for column in size_columns
    )
    compared = with_rarest_shared(pairs, index.rules)
    return compared.selectExpr(
        *PAIR_COLUMNS,
        f"{agreement_count_sql} AS agreeing_types",
        f"{weight_sql} AS weight",
    )
