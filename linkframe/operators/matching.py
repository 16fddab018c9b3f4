"""Matching: score candidate pairs by the weights of the attribute types on which they agree.

Candidate pairs far outnumber records, so record values are denormalized onto the bucket rows and pairs are scored in
the stage that generates them. Only pairs that reach the threshold are shuffled. The few wide records are too large
to denormalize; their pairs are scored by joining keys instead, with the same result.

Scored pairs have ``pk``, ``other_pk``, ``score``, ``agreed_types`` in ascending order, and ``exact_score``, which
ignores the rules' custom comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, exists, expr, get, when

from linkframe.functions.comparisons import sets_overlap_sql
from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    with_other_prefix,
    generate_bucket_pairs,
    filter_keys_by_bucket_size,
)
from linkframe.operators.index import KeyIndex, RecordIndex, is_wide
from linkframe.operators.rules import Rule
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join


def cross_match(
    index: RecordIndex,
    threshold: int | None = None,
    sizes: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return scored candidate pairs, filtered by ``threshold`` if given, with the greater id as ``pk``.

    ``extra_aggs`` adds named aggregates over the buckets that generate a pair. Pass precomputed bucket ``sizes`` to
    avoid recounting them.
    """
    joined_pairs = generate_bucket_pairs(index.keys_with_values(), index.cap, sizes)
    return score_joined_pairs(joined_pairs, index, index, threshold, **extra_aggs)


def match_against(
    probes: RecordIndex, register: RecordIndex, threshold: int | None = None
) -> DataFrame:
    """Score each probe (``pk``) against the register records (``other_pk``) that share a bucket with it.

    Only the register counts towards the cap, and probes are not compared with each other.
    """
    return match_members(
        probes,
        filter_keys_by_bucket_size(register.keys_with_values(), register.cap),
        register,
        threshold,
    )


def match_members(
    probes: RecordIndex,
    members: DataFrame,
    register: RecordIndex,
    threshold: int | None,
) -> DataFrame:
    """Like ``match_against``, but restricted to ``members``, a subset of the register's ``keys_with_values``."""
    joined_pairs = salted_join(
        probes.keys_with_values(),
        with_other_prefix(members, keep=BUCKET_COLUMNS),
        BUCKET_COLUMNS,
        ["pk"],
    )
    return score_joined_pairs(joined_pairs, probes, register, threshold)


def score_pairs(
    pairs: DataFrame,
    index: RecordIndex | KeyIndex,
    threshold: int | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Score the given pairs regardless of blocking. A pair may have several rows, which ``extra_aggs`` aggregates."""
    return score_joined_pairs(
        join_pair_records(pairs, index.carried_values()),
        index,
        index,
        threshold,
        **extra_aggs,
    )


def join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Join each pair to both of its records, dropping pairs that reference an unknown record.

    Both sides of these joins read directly from a shuffle, so adaptive query execution can split skewed partitions.
    """
    return pairs.join(records.hint("merge"), "pk").join(
        with_other_prefix(records).hint("merge"), "other_pk"
    )


def generate_wide_pairs(index: RecordIndex, records: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs that include a wide record.

    Each pair has ``shared_buckets`` and the columns of ``records`` for both sides. Pairs are generated from keys only,
    and the wider record is joined last, so its arrays are not shuffled once per pair.
    """
    bucket_pairs = generate_bucket_pairs(index.keys("width"), index.cap).filter(
        is_wide("width") | is_wide("other_width")
    )
    is_narrower = expr("width <= other_width AS _narrower")
    pairs = materialize(
        bucket_pairs.groupBy(*PAIR_COLUMNS, is_narrower).agg(
            count("*").alias("shared_buckets")
        )
    )
    left_records = records.hint("merge")
    right_records = with_other_prefix(records).hint("merge")
    left_narrower = (
        pairs.filter("_narrower")
        .join(left_records, "pk")
        .join(right_records, "other_pk")
    )
    right_narrower = (
        pairs.filter("NOT _narrower")
        .join(right_records, "other_pk")
        .join(left_records, "pk")
    )
    return left_narrower.unionByName(right_narrower).drop("_narrower")


def compute_shared_values(
    pairs: DataFrame,
    rules: Sequence[Rule],
    keep_columns: Sequence[str] = tuple(PAIR_COLUMNS),
) -> DataFrame:
    """Intersect the value sets for each rule, given pairs already joined to both records' values."""
    intersect_exprs = (
        f"array_intersect({rule.output}, other_{rule.output}) AS {rule.output}"
        for rule in rules
    )
    return pairs.selectExpr(*keep_columns, *intersect_exprs)


def weighted_sum(rules: Sequence[Rule], condition: str) -> Column:
    """Sum the weights of the rules that satisfy a SQL condition, where ``{t}`` is the attribute type placeholder."""
    return expr(
        " + ".join(
            f"IF({condition.format(t=rule.attr_type)}, {rule.weight}, 0)"
            for rule in rules
        )
    )


def linkage(matches: DataFrame) -> DataFrame:
    """Collect the sorted matching ids per ``pk`` as ``linked``, with their ``scores``. Null scores are skipped."""
    links = expr(
        "sort_array(collect_list(struct(other_pk, score)) FILTER (WHERE score IS NOT NULL)) AS links"
    )
    return (
        matches.groupBy("pk")
        .agg(links)
        .selectExpr("pk", "links.other_pk AS linked", "links.score AS scores")
    )


def explode_linkage(linkage: DataFrame) -> DataFrame:
    """Explode the output of ``linkage`` into one row per ``pk``, ``other_pk`` and ``score``."""
    return linkage.selectExpr(
        "pk", "inline(arrays_zip(linked, scores)) AS (other_pk, score)"
    )


def score_joined_pairs(
    joined_pairs: DataFrame,
    index: RecordIndex,
    other_index: RecordIndex,
    threshold: int | None,
    **extra_aggs: Column,
) -> DataFrame:
    """Score pairs that already hold the denormalized values of their records from ``index`` and ``other_index``."""
    rules = index.rules
    if index.has_wide_records or other_index.has_wide_records:
        has_values = expr(
            f"{rules[0].output} IS NOT NULL AND other_{rules[0].output} IS NOT NULL"
        )
        wide_pairs = joined_pairs.filter(~has_values)
        compared_by_keys = wide_pairs.join(
            _compare_keys(wide_pairs, index, other_index), PAIR_COLUMNS, "left"
        )
        compared = _compare_sets(joined_pairs.filter(has_values), rules).unionByName(
            compared_by_keys
        )
    else:
        compared = _compare_sets(joined_pairs, rules)
    score = weighted_sum(rules, "agrees_{t}")
    if threshold is not None:
        compared = compared.filter(
            _may_reach_threshold(rules, threshold) & (score >= threshold)
        )
    attr_types = sorted(rule.attr_type for rule in rules)
    flags = [
        expr(f"bool_or({prefix}_{t}) AS {prefix}_{t}")
        for prefix in ("shares", "agrees")
        for t in attr_types
    ]
    agreed_types_sql = ", ".join(f"IF(agrees_{t}, {t}, NULL)" for t in attr_types)
    return (
        compared.groupBy(*PAIR_COLUMNS)
        .agg(*flags, *(aggregate.alias(name) for name, aggregate in extra_aggs.items()))
        .select(
            *PAIR_COLUMNS,
            score.alias("score"),
            expr(f"array_compact(array({agreed_types_sql})) AS agreed_types"),
            weighted_sum(rules, "shares_{t}").alias("exact_score"),
            *extra_aggs,
        )
    )


def any_values_match(rule: Rule) -> Column:
    """Check whether the rule's custom comparison holds for any combination of values from a joined pair."""
    left_column = rule.output
    right_column = f"other_{rule.output}"
    both_single_valued = expr(f"size({left_column}) = 1 AND size({right_column}) = 1")
    any_match = exists(
        left_column,
        lambda left: exists(right_column, lambda right: rule.comparison(left, right)),
    )
    return when(
        both_single_valued, rule.comparison(get(left_column, 0), get(right_column, 0))
    ).otherwise(any_match)


def _may_reach_threshold(rules: Sequence[Rule], threshold: int) -> Column:
    """Build a cheap prefilter that rejects most pairs.

    A pair must agree on at least one type beyond the lowest-weight ones that together fall short of the threshold.
    """
    rules_by_weight = sorted(rules, key=lambda rule: rule.weight)
    cumulative_weights = accumulate(max(rule.weight, 0) for rule in rules_by_weight)
    high_weight_flags = [
        f"agrees_{rule.attr_type}"
        for rule, total in zip(rules_by_weight, cumulative_weights)
        if total >= threshold
    ]
    return expr(" OR ".join([str(threshold <= 0), *high_weight_flags]))


def _compare_sets(joined_pairs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    flags = {}
    for rule in rules:
        has_overlap = expr(sets_overlap_sql(rule.output, f"other_{rule.output}"))
        flags[f"shares_{rule.attr_type}"] = has_overlap
        flags[f"agrees_{rule.attr_type}"] = (
            has_overlap | any_values_match(rule) if rule.comparison else has_overlap
        )
    return joined_pairs.withColumns(flags)


def _compare_keys(
    joined_pairs: DataFrame, index: RecordIndex, other_index: RecordIndex
) -> DataFrame:
    """Compute the same flags as ``_compare_sets`` by joining the narrower record's keys to the wider record's."""
    pairs = joined_pairs.select(
        *PAIR_COLUMNS, expr("width <= other_width AS _narrower")
    ).distinct()
    keys = index.keys()
    other_keys = with_other_prefix(other_index.keys(), keep=["attr_type"])
    is_equal = expr("std_value = other_std_value")
    left_narrower = (
        pairs.filter("_narrower")
        .join(keys, "pk")
        .join(other_keys, ["other_pk", "attr_type"])
    )
    right_narrower = (
        pairs.filter("NOT _narrower")
        .join(other_keys, "other_pk")
        .join(keys, ["pk", "attr_type"])
    )
    value_pairs = left_narrower.unionByName(right_narrower)
    # The equality filter is pushed into the join key. Only types with a custom comparison need a cross product of values.
    matching_values = value_pairs.filter(is_equal)
    for rule in index.rules:
        if rule.comparison:
            is_similar = rule.comparison(col("std_value"), col("other_std_value"))
            matching_values = matching_values.union(
                value_pairs.filter((col("attr_type") == rule.attr_type) & is_similar)
            )
    flags = []
    for rule in index.rules:
        is_rule_type = col("attr_type") == rule.attr_type
        flags.append(bool_or(is_rule_type & is_equal).alias(f"shares_{rule.attr_type}"))
        flags.append(bool_or(is_rule_type).alias(f"agrees_{rule.attr_type}"))
    return matching_values.groupBy(*PAIR_COLUMNS).agg(*flags)
