"""Clerical review: resolve reviewer labels into verdicts, evaluate the rules against them, and select pairs to review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from linkframe.operators.blocking import BUCKET_COLUMNS, PAIR_COLUMNS, bucket_sizes
from linkframe.operators.diagnostics import explode_caps
from linkframe.operators.entities import cluster_connected_components
from linkframe.operators.index import RecordIndex
from linkframe.operators.keys import explode_values
from linkframe.operators.matching import (
    compute_shared_values,
    join_pair_records,
    weighted_sum,
)
from linkframe.runtime.frames import small_table, build_stack_sql, union_all
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join, top_per_group


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return one verdict per unordered pair: the ``review_id`` and ``is_match`` of its latest labelled review.

    A pair is ``disputed`` if it has conflicting labels. Does not check that the two records exist.
    """
    return (
        reviews.filter("is_match IS NOT NULL AND left_id != right_id")
        .groupBy(
            expr("greatest(left_id, right_id) AS pk"),
            expr("least(left_id, right_id) AS other_pk"),
        )
        .agg(
            expr("max(struct(reviewed_at, review_id, is_match)) AS latest"),
            expr("min(is_match) != max(is_match) AS disputed"),
        )
        .select(*PAIR_COLUMNS, "latest.review_id", "latest.is_match", "disputed")
    )


def join_verdict_evidence(verdicts: DataFrame, index: RecordIndex) -> DataFrame:
    """Add scoring and blocking evidence to the verdicts, dropping those that reference an unknown record.

    ``score`` is the pair's exact-match score, ``smallest_bucket`` is the size of its smallest shared bucket (null if
    none), and ``candidate`` indicates whether that size is within the cap.
    """
    shared_values = materialize(
        compute_shared_values(
            join_pair_records(verdicts, index.values), index.rules, verdicts.columns
        )
    )
    min_bucket_sizes = (
        salted_join(
            explode_values(shared_values, index.rules, PAIR_COLUMNS),
            bucket_sizes(index.keys()),
            BUCKET_COLUMNS,
            PAIR_COLUMNS,
        )
        .filter("bucket_size > 1")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("bucket_size").alias("smallest_bucket"))
    )
    scored = shared_values.select(
        *verdicts.columns, weighted_sum(index.rules, "size(std_{t}) > 0").alias("score")
    )
    is_candidate = expr(f"coalesce(smallest_bucket <= {index.cap}, false)")
    return scored.join(min_bucket_sizes, PAIR_COLUMNS, "left").withColumn(
        "candidate", is_candidate
    )


def compute_blocking_recall(evidence: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Compute blocking recall per cap from the output of ``join_verdict_evidence``, counting missed matches by cause."""
    return (
        _count_pairs(evidence.filter("is_match"), "smallest_bucket")
        .select("*", explode_caps(caps))
        .groupBy("cap")
        .agg(
            expr("sum(pairs) AS true_pairs"),
            expr("sum(IF(smallest_bucket <= cap, pairs, 0)) AS found"),
            expr("sum(IF(smallest_bucket > cap, pairs, 0)) AS lost_to_cap"),
            expr("sum(IF(smallest_bucket IS NULL, pairs, 0)) AS no_shared_value"),
        )
        .selectExpr("*", "try_divide(found, true_pairs) AS recall")
    )


def threshold_sweep(evidence: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Evaluate the matcher at each threshold against the output of ``join_verdict_evidence``.

    Pairs missed by blocking count as predicted non-matches.
    """
    return _count_errors_by_threshold(
        evidence.selectExpr("is_match", "IF(candidate, score, NULL) AS strength"),
        thresholds,
    )


def sweep_entity_thresholds(
    records: DataFrame,
    matches: DataFrame,
    verdicts: DataFrame,
    thresholds: Sequence[int],
) -> DataFrame:
    """Return the number of ``entities``, the ``largest`` entity size and metrics against the verdicts per threshold.

    A pair is a predicted match if both records belong to the same entity, so the metrics include correct and
    incorrect transitive matches. ``matches`` must include all pairs that reach the lowest threshold.
    """
    assignments = records.select("pk")
    edges = materialize(matches.select(*PAIR_COLUMNS, "score"))
    for threshold in thresholds:
        assignments = cluster_connected_components(
            assignments, edges.filter(f"score >= {threshold}")
        )
        assignments = assignments.withColumnRenamed(
            "entity_id", f"entity_at_{threshold}"
        )
    entities = materialize(assignments)
    entity_stats = (
        entities.selectExpr(
            build_stack_sql(
                ["threshold", "entity_id"], ((t, f"entity_at_{t}") for t in thresholds)
            )
        )
        .groupBy("threshold", "entity_id")
        .count()
        .groupBy("threshold")
        .agg(count("*").alias("entities"), F.max("count").alias("largest"))
    )
    matched_thresholds_sql = ", ".join(
        f"IF(entity_at_{t} = other_entity_at_{t}, {t}, NULL)" for t in thresholds
    )
    labelled_pairs = join_pair_records(verdicts, entities).selectExpr(
        "is_match", f"array_max(array({matched_thresholds_sql})) AS strength"
    )
    return entity_stats.join(
        _count_errors_by_threshold(labelled_pairs, thresholds), "threshold", "right"
    ).fillna(0, entity_stats.columns)


def build_review_queue(
    near_misses: DataFrame, entities: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return one row per pair of entities linked by unreviewed near misses.

    Each row has the number of near misses and, as an example to review, the record pair with the lowest ids.
    """
    unreviewed = near_misses.select(*PAIR_COLUMNS).join(
        verdicts, PAIR_COLUMNS, "left_anti"
    )
    return (
        join_pair_records(unreviewed, entities.select("pk", "entity_id"))
        .filter("entity_id != other_entity_id")
        .selectExpr(
            "greatest(entity_id, other_entity_id) AS entity_id",
            "least(entity_id, other_entity_id) AS other_entity_id",
            "struct(pk, other_pk) AS pair",
        )
        .groupBy("entity_id", "other_entity_id")
        .agg(count("*").alias("near_misses"), F.min("pair").alias("pair"))
        .select("entity_id", "other_entity_id", "near_misses", "pair.*")
    )


def sample_by_score(
    scored_pairs: DataFrame, per_score: int, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``per_score`` pairs from each score stratum, with its ``stratum_size``.

    The pairs with the lowest hashes are selected, so the sample is deterministic for a given input and seed.
    """
    pairs = scored_pairs.select(
        *PAIR_COLUMNS,
        "score",
        expr(f"shiftrightunsigned(xxhash64({seed}, pk, other_pk), 1) AS lot"),
    )
    # Small enough to broadcast: one row per possible score.
    stratum_sizes = broadcast(
        pairs.groupBy("score").agg(count("*").alias("stratum_size"))
    )
    # Prefilter so only the lowest hashes are sorted. The probability that too few pairs pass is below 1e-200.
    candidates = pairs.join(stratum_sizes, "score").filter(
        f"lot / power(2, 63) * stratum_size <= {2 * per_score + 2_000}"
    )
    return top_per_group(
        candidates, ["score"], ["lot", *PAIR_COLUMNS], per_score
    ).select(*PAIR_COLUMNS, "score", "stratum_size")


def _count_errors_by_threshold(
    labelled_pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each threshold.

    ``strength`` is the highest threshold at which a pair is a predicted match, or null if it never is.
    """
    return (
        _count_pairs(labelled_pairs, "is_match", "strength")
        .selectExpr(
            "*",
            build_stack_sql(["threshold"], ([threshold] for threshold in thresholds)),
        )
        .selectExpr("*", "coalesce(strength >= threshold, false) AS predicted")
        .groupBy("threshold")
        .agg(
            expr("sum(IF(predicted AND is_match, pairs, 0)) AS true_pos"),
            expr("sum(IF(predicted AND NOT is_match, pairs, 0)) AS false_pos"),
            expr("sum(IF(NOT predicted AND is_match, pairs, 0)) AS false_neg"),
            expr("sum(IF(NOT predicted AND NOT is_match, pairs, 0)) AS true_neg"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS match_precision",
            "try_divide(true_pos, true_pos + false_neg) AS match_recall",
            "try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg) AS f1",
        )
    )


def _count_pairs(df: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``pairs`` per group. An extra zero-count row ensures that reports are complete even for empty input."""
    counts = df.groupBy(*group_columns).agg(count("*").alias("pairs"))
    return union_all(
        [counts, small_table(df.sparkSession, [(0,)], "pairs bigint")],
        fill_missing=True,
    )
