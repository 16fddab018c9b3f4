"""Queries that learn match weights, classifiers and rules from the register and clerical review verdicts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkframe.functions.comparisons import WithinEdits
from linkframe.learning import weights
from linkframe.learning.active import ActiveLearningSession
from linkframe.learning.blocking_rules import choose_blocking_rules
from linkframe.learning.classifier import PairClassifier, ComparisonPatterns
from linkframe.learning.levels import ComparisonLevel, PairComparator
from linkframe.learning.name_variants import find_name_variants
from linkframe.operators.blocking import PAIR_COLUMNS
from linkframe.operators.entities import (
    cluster_with_max_size,
    cluster_connected_components,
)
from linkframe.operators.index import RecordIndex
from linkframe.operators.matching import weighted_sum
from linkframe.operators.rules import Rule
from linkframe.queries import inputs
from linkframe.queries.inputs import (
    load_clerk_verdicts,
    build_register_index,
    load_register_job,
    create_scratch_store,
    create_unchecked_run,
)
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import materialize

# Maximum edit distance per attribute type at which the classifier treats two values as similar.
_MAX_EDIT_DISTANCES = {
    inputs.GIVEN_NAME: 1,
    inputs.SURNAME: 1,
    inputs.IDENTIFIER: 2,
    inputs.ADDRESS: 2,
}

# Hold out every fifth review to evaluate the model on unseen pairs.
_HOLDOUT_FILTER = "review_id % 5 = 0"

# A single false positive merges two whole entities, so clustering uses a threshold above 0.5.
_LINK_PROBABILITY = 0.8

# Limit transitive chaining by capping entity size at this multiple of the largest rule-based entity.
_MAX_GROWTH = 3

_REVIEW_ROUNDS = 5


def learned_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each attribute's agreement and disagreement weights from the review verdicts."""
    return weights.estimate_weights_from_labels(
        load_clerk_verdicts(spark, folder), build_register_index(spark, folder)
    )


def learned_weights_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate m and u probabilities for the four attributes and birth date by EM on unlabelled candidate pairs."""
    index = build_register_index(spark, folder, "birth_date")
    return weights.estimate_weights_em(
        weights.candidate_agreements(index, "birth_date")
    )


def learned_blocking_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to four blocking rules, on one or two attributes each, that cover the most confirmed duplicates."""
    confirmed_matches = load_clerk_verdicts(spark, folder).filter("is_match")
    return choose_blocking_rules(
        _build_index_with_birth_date(spark, folder), confirmed_matches, max_rules=4
    )


def learned_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find given name variants among matched clients as candidates for the name dictionary."""
    resolution = inputs.resolve_register(
        spark, folder, "firstnames", write_matches=True
    )
    return find_name_variants(
        resolution.members, resolution.matches, resolution.job.rules[inputs.GIVEN_NAME]
    )


def learned_match_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a pair classifier, then classify the held-out pairs."""
    comparator, labelled_pairs = _build_labelled_pairs(spark, folder)
    store = create_scratch_store(spark)
    _train_classifier(comparator, labelled_pairs.filter(f"NOT {_HOLDOUT_FILTER}")).save(
        store
    )
    store.commit()
    probability = PairClassifier.load(store).probability().alias("probability")
    predictions = labelled_pairs.filter(_HOLDOUT_FILTER).select(
        *PAIR_COLUMNS, "is_match", probability
    )
    return predictions.selectExpr("*", "probability >= 0.5 AS predicted")


def learned_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every candidate pair with the trained model, and store the accepted links and the entities they form."""
    comparator, labelled_pairs = _build_labelled_pairs(spark, folder)
    model = _train_classifier(
        comparator, labelled_pairs.filter(f"NOT {_HOLDOUT_FILTER}")
    )
    job = load_register_job(spark, folder)
    is_rule_match = (
        weighted_sum(job.rules, f"level_{{t}} >= {ComparisonLevel.SAME_RARE}")
        >= job.threshold
    )
    prediction_columns = [
        model.probability().alias("probability"),
        is_rule_match.alias("by_rules"),
    ]
    is_model_match = col("probability") >= _LINK_PROBABILITY
    predictions = comparator.of_candidates(_MAX_EDIT_DISTANCES.keys()).select(
        *PAIR_COLUMNS, *prediction_columns
    )
    predictions = materialize(predictions.filter(is_model_match | col("by_rules")))
    records = create_unchecked_run(spark, job).records.select("pk")
    rule_entity_sizes = (
        cluster_connected_components(records, predictions.filter("by_rules"))
        .groupBy("entity_id")
        .count()
    )
    max_size = _MAX_GROWTH * (rule_entity_sizes.agg(F.max("count")).first()[0] or 1)

    store = create_scratch_store(spark)
    store.write(
        "links", predictions.filter(is_model_match).drop("by_rules"), PAIR_COLUMNS
    )
    store.write(
        "entities",
        cluster_with_max_size(records, store.read("links"), "probability", max_size),
        ["pk"],
    )
    store.commit()
    return store.read("entities")


def active_review_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Use active learning to select the most informative unreviewed candidate pairs, in five batches of 40.

    Verdicts are added over five rounds in review order, and the classifier is refitted in each round.
    """
    comparator, labelled_pairs = _build_labelled_pairs(spark, folder)
    learner = ActiveLearningSession(
        comparator.of_candidates(_MAX_EDIT_DISTANCES.keys()),
        comparator.columns,
        reviewed=labelled_pairs,
    )
    min_id, max_id = (
        bound or 0
        for bound in labelled_pairs.agg(F.min("review_id"), F.max("review_id")).first()
    )
    for round_number in range(1, _REVIEW_ROUNDS + 1):
        learner.ask(
            labelled_pairs.filter(
                col("review_id")
                <= min_id + (max_id - min_id) * round_number // _REVIEW_ROUNDS
            ),
            size=40,
        )
    return union_all(learner.asked)


def _build_index_with_birth_date(spark: SparkSession, folder: str) -> RecordIndex:
    job = load_register_job(spark, folder)
    rules = [
        replace(rule, comparison=WithinEdits(_MAX_EDIT_DISTANCES[rule.attr_type]))
        for rule in job.rules
    ]
    birth_date_rule = Rule(len(rules), "birth_date", comparison=WithinEdits(1))
    return create_unchecked_run(
        spark, replace(job, rules=[*rules, birth_date_rule])
    ).index()


def _build_labelled_pairs(
    spark: SparkSession, folder: str
) -> tuple[PairComparator, DataFrame]:
    comparator = PairComparator(_build_index_with_birth_date(spark, folder))
    return comparator, materialize(
        comparator.of_pairs(load_clerk_verdicts(spark, folder))
    )


def _train_classifier(
    levels: PairComparator, labelled_pairs: DataFrame
) -> PairClassifier:
    return PairClassifier.fit(
        ComparisonPatterns.count(labelled_pairs, levels.columns, "is_match"),
        levels.columns,
        levels.limits,
    )
