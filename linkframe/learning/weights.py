"""Agreement weights for the Fellegi-Sunter model ("A Theory for Record Linkage", 1969).

``m_prob`` is the probability that a match agrees on an attribute, and ``u_prob`` the probability that a non-match does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkframe.functions.comparisons import sets_overlap_sql
from linkframe.operators.blocking import PAIR_COLUMNS, generate_bucket_pairs
from linkframe.operators.index import RecordIndex, is_wide
from linkframe.operators.matching import join_pair_records, generate_wide_pairs
from linkframe.runtime.frames import small_table, build_stack_sql, union_all

_START_SHARE, _START_M, _START_U = 0.1, 0.9, 0.1
_PROBABILITY_BOUNDS = (0.000001, 0.999999)


def estimate_weights_from_labels(
    labelled_pairs: DataFrame, index: RecordIndex
) -> DataFrame:
    """Estimate m/u probabilities and log2 agreement and disagreement weights per attribute type from labelled pairs.

    A pair counts towards a type only if both records have a value for it. Add-one smoothing keeps all weights finite.
    """
    attr_columns = (
        (rule.attr_type, rule.output, f"other_{rule.output}") for rule in index.rules
    )
    outcomes = (
        join_pair_records(labelled_pairs, index.values)
        .selectExpr(
            "is_match", build_stack_sql(["attr_type", "own", "others"], attr_columns)
        )
        .filter("size(own) > 0 AND size(others) > 0")
        .selectExpr("attr_type", "is_match", "arrays_overlap(own, others) AS agrees")
    )
    return (
        union_all([index.attr_types(), outcomes], fill_missing=True)
        .groupBy("attr_type")
        .agg(
            expr("count_if(is_match) AS true_pairs"),
            expr("count_if(NOT is_match) AS false_pairs"),
            expr(
                "(count_if(is_match AND agrees) + 1) / (count_if(is_match) + 2) AS m_prob"
            ),
            expr(
                "(count_if(NOT is_match AND agrees) + 1) / (count_if(NOT is_match) + 2) AS u_prob"
            ),
        )
        .selectExpr("*", "log2(m_prob / u_prob) AS agree_weight")
        .selectExpr("*", "log2((1 - m_prob) / (1 - u_prob)) AS disagree_weight")
    )


def candidate_agreements(index: RecordIndex, *kept: str) -> DataFrame:
    """Return each candidate pair's agreement flags for all attribute types and the passthrough columns in ``kept``."""
    attr_exprs = (
        f"{sets_overlap_sql(name, f'other_{name}')} AS {name}"
        for name in index.value_columns
    )
    passthrough_exprs = (f"{name} = other_{name} AS {name}" for name in kept)
    agreement_exprs = [*attr_exprs, *passthrough_exprs]
    bucket_pairs = generate_bucket_pairs(
        index.keys_with_values(*kept), index.cap
    ).filter(~is_wide("width") & ~is_wide("other_width"))
    pairs = (
        bucket_pairs.selectExpr(*PAIR_COLUMNS, *agreement_exprs)
        .distinct()
        .drop(*PAIR_COLUMNS)
    )
    return (
        pairs.union(
            generate_wide_pairs(index, index.values).selectExpr(*agreement_exprs)
        )
        if index.has_wide_records
        else pairs
    )


def estimate_weights_em(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate m/u probabilities per boolean column and the overall ``match_share`` by expectation-maximization.

    Returns one row per ``feature``, the 0-based column index. Nulls are treated as false.
    """
    features = pairs.columns
    # Collects at most 2 ** len(features) rows to the driver.
    patterns = np.array(
        sorted(pairs.fillna(False).groupBy(*features).count().collect()), dtype=float
    )
    match_prior, m_prob, u_prob = (
        _START_SHARE,
        np.full(len(features), _START_M),
        np.full(len(features), _START_U),
    )
    for _ in range(iterations if len(patterns) else 0):
        agreements, counts = patterns[:, :-1], patterns[:, -1]
        match_joint = match_prior * np.where(agreements, m_prob, 1 - m_prob).prod(
            axis=1
        )
        non_match_joint = (1 - match_prior) * np.where(
            agreements, u_prob, 1 - u_prob
        ).prod(axis=1)
        matches, non_matches = (
            counts * joint / (match_joint + non_match_joint)
            for joint in (match_joint, non_match_joint)
        )
        match_prior = float(np.clip(matches.sum() / counts.sum(), *_PROBABILITY_BOUNDS))
        m_prob, u_prob = (
            np.clip(weights @ agreements / weights.sum(), *_PROBABILITY_BOUNDS)
            for weights in (matches, non_matches)
        )
    rows = [
        (feature_idx, *probabilities, match_prior)
        for feature_idx, probabilities in enumerate(
            zip(m_prob.tolist(), u_prob.tolist())
        )
    ]
    return small_table(
        pairs.sparkSession,
        rows,
        "feature int, m_prob double, u_prob double, match_share double",
    )
