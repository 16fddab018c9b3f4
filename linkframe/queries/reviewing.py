"""Queries that evaluate match rules against clerical review verdicts and select pairs for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkframe.operators import reviews
from linkframe.operators.entities import cluster_connected_components
from linkframe.operators.matching import cross_match
from linkframe.queries.inputs import (
    CAPS,
    load_clerk_verdicts,
    build_register_index,
    load_register_job,
    create_unchecked_run,
)
from linkframe.runtime.scratch import materialize


def review_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reviewed client pair's verdict, its score, and whether it is a blocking candidate."""
    evidence = reviews.join_verdict_evidence(
        load_clerk_verdicts(spark, folder), build_register_index(spark, folder)
    )
    return evidence.drop("smallest_bucket")


def blocking_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute blocking recall on confirmed duplicates for each bucket size cap."""
    confirmed_matches = load_clerk_verdicts(spark, folder).filter("is_match")
    return reviews.compute_blocking_recall(
        reviews.join_verdict_evidence(
            confirmed_matches, build_register_index(spark, folder)
        ),
        CAPS,
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall against the review verdicts at every possible match threshold."""
    index = build_register_index(spark, folder)
    thresholds = range(1, sum(rule.weight for rule in index.rules) + 1)
    return reviews.threshold_sweep(
        reviews.join_verdict_evidence(load_clerk_verdicts(spark, folder), index),
        thresholds,
    )


def entity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report entity counts, sizes and agreement with the verdicts at thresholds within one point of the job's."""
    job = load_register_job(spark, folder)
    index = create_unchecked_run(spark, job).index()
    thresholds = range(job.threshold - 1, job.threshold + 2)
    matches = cross_match(index, min(thresholds))
    return reviews.sweep_entity_thresholds(
        index.values, matches, load_clerk_verdicts(spark, folder), thresholds
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return unreviewed pairs one point below the threshold that would merge two entities, one per entity pair."""
    job = load_register_job(spark, folder)
    index = create_unchecked_run(spark, job).index()
    scored_pairs = materialize(
        cross_match(index, job.threshold - 1).select("pk", "other_pk", "score")
    )
    is_match = col("score") >= job.threshold
    entities = cluster_connected_components(index.values, scored_pairs.filter(is_match))
    return reviews.build_review_queue(
        scored_pairs.filter(~is_match), entities, load_clerk_verdicts(spark, folder)
    )


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible stratified sample of 200 candidate pairs per score for manual labelling."""
    return reviews.sample_by_score(
        cross_match(build_register_index(spark, folder)), per_score=200
    )
