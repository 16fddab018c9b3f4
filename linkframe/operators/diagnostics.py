"""Exact reports on blocking cost and coverage, for tuning the rules and the cap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    BUCKET_PAIR_COUNT_SQL,
    bucket_sizes,
    with_bucket_size,
)
from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import cross_match
from linkframe.runtime.frames import build_stack_sql, union_all


def explode_caps(caps: Sequence[int]) -> Column:
    """Explode a short list of caps into a ``cap`` column, repeating each row once per cap."""
    return F.expr(f"explode(array({', '.join(f'{cap}L' for cap in caps)})) AS cap")


def attribute_profile(index: RecordIndex) -> DataFrame:
    """Profile the completeness and selectivity of each attribute type, ignoring the cap."""
    flags = ((rule.attr_type, f"size({rule.output}) > 0") for rule in index.rules)
    records = index.values.selectExpr(
        build_stack_sql(["attr_type", "has_value"], flags)
    )
    completeness = records.groupBy("attr_type", "has_value").agg(
        count("*").alias("records")
    )
    return _aggregate_by_type(
        index,
        [completeness, bucket_sizes(index.keys())],
        "coalesce(sum(records) FILTER (WHERE has_value), 0) AS records_with",
        "coalesce(sum(records) FILTER (WHERE NOT has_value), 0) AS records_without",
        "coalesce(sum(bucket_size), 0) AS key_count",
        "count(bucket_size) AS buckets",
        "count_if(bucket_size = 1) AS singletons",
        "coalesce(max(bucket_size), 0) AS largest_size",
        "(min(struct(-bucket_size, std_value)) FILTER (WHERE bucket_size > 0)).std_value AS largest_value",
    )


def cap_sweep(index: RecordIndex, caps: Sequence[int]) -> DataFrame:
    """Count kept and oversized buckets, comparisons and compared records for each attribute type and cap."""
    bucket_counts = (
        bucket_sizes(index.keys())
        .groupBy("attr_type", "bucket_size")
        .agg(count("*").alias("buckets"))
    )
    coverage = (
        with_bucket_size(index.keys())
        .filter("bucket_size > 1")
        .groupBy("pk", "attr_type")
        .agg(F.min("bucket_size").alias("bucket_size"))
        .groupBy("attr_type", "bucket_size")
        .agg(count("*").alias("records"))
    )
    metrics = {
        "kept_buckets": "IF(bucket_size <= cap, buckets, 0)",
        "oversized_buckets": "IF(bucket_size > cap, buckets, 0)",
        "comparisons": f"IF(bucket_size <= cap, buckets * ({BUCKET_PAIR_COUNT_SQL}), 0)",
        "records_reached": "IF(bucket_size <= cap, records, 0)",
    }
    return (
        union_all([index.attr_types(), bucket_counts, coverage], fill_missing=True)
        .select("*", explode_caps(caps))
        .groupBy("attr_type", "cap")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in metrics.items()
            )
        )
    )


def summarize_oversized_buckets(index: RecordIndex) -> DataFrame:
    """For each oversized bucket, count the skipped pairs and the records left in no candidate pair (``stranded``)."""
    is_compared = F.expr(f"bool_or(bucket_size BETWEEN 2 AND {index.cap})").over(
        Window.partitionBy("pk")
    )
    return (
        with_bucket_size(index.keys())
        .withColumn("compared", is_compared)
        .filter(f"bucket_size > {index.cap}")
        .groupBy(*BUCKET_COLUMNS, "bucket_size")
        .agg(F.expr("count_if(NOT compared) AS stranded"))
        .selectExpr(
            "attr_type",
            "std_value",
            "bucket_size",
            f"{BUCKET_PAIR_COUNT_SQL} AS skipped_pairs",
            "stranded",
        )
    )


def uncompared_records(index: RecordIndex) -> DataFrame:
    """Return the records in no candidate pair, with a ``reason``: ``no_values``, ``oversized`` or ``unique``."""
    reason_sql = "CASE WHEN key_count = 0 THEN 'no_values' WHEN oversized_keys > 0 THEN 'oversized' ELSE 'unique' END"
    without_values = index.values.filter("width = 0").select("pk")
    return (
        union_all([with_bucket_size(index.keys()), without_values], fill_missing=True)
        .groupBy("pk")
        .agg(
            F.expr("count(bucket_size) AS key_count"),
            F.expr(f"count_if(bucket_size > {index.cap}) AS oversized_keys"),
            F.expr(f"count_if(bucket_size BETWEEN 2 AND {index.cap}) AS pairing_keys"),
        )
        .filter("pairing_keys = 0")
        .selectExpr("pk", "key_count", "oversized_keys", f"{reason_sql} AS reason")
    )


def compute_rule_contribution(index: RecordIndex, threshold: int) -> DataFrame:
    """Count the candidate pairs and matches generated by each attribute type, and those unique to that type."""
    attr_types = [rule.attr_type for rule in index.rules]
    source_flags = {
        f"proposed_by_{t}": F.expr(f"bool_or(attr_type = {t})") for t in attr_types
    }
    source_types_sql = ", ".join(f"IF(proposed_by_{t}, {t}, NULL)" for t in attr_types)
    pair_counts = (
        cross_match(index, **source_flags)
        .groupBy(*source_flags, F.expr(f"score >= {threshold} AS is_match"))
        .agg(count("*").alias("pairs"))
        .selectExpr(
            "pairs",
            "is_match",
            f"array_compact(array({source_types_sql})) AS proposers",
        )
        .selectExpr(
            "pairs",
            "is_match",
            "size(proposers) = 1 AS is_sole",
            "explode(proposers) AS attr_type",
        )
    )
    return _aggregate_by_type(
        index,
        [pair_counts],
        "coalesce(sum(pairs), 0) AS candidates",
        "coalesce(sum(pairs) FILTER (WHERE is_sole), 0) AS sole_candidates",
        "coalesce(sum(pairs) FILTER (WHERE is_match), 0) AS matches",
        "coalesce(sum(pairs) FILTER (WHERE is_match AND is_sole), 0) AS sole_matches",
    )


def _aggregate_by_type(
    index: RecordIndex, dfs: Sequence[DataFrame], *aggregates: str
) -> DataFrame:
    """Union the DataFrames and aggregate by attribute type, returning a row for every type in the index."""
    combined = union_all([index.attr_types(), *dfs], fill_missing=True)
    return combined.groupBy("attr_type").agg(*map(F.expr, aggregates))
