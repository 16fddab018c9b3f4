"""Tests for learned matchers, using synthetic pairs generated from a known model."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, when, xxhash64

from linkframe import Job, Rule, Store, run_blocking
from linkframe.functions.comparisons import WithinEdits
from linkframe.learning.active import ActiveLearningSession, select_for_review
from linkframe.learning.classifier import PairClassifier, ComparisonPatterns
from linkframe.learning.levels import ComparisonLevel, PairComparator
from linkframe.learning.weights import estimate_weights_em
from linkframe.queries.training import learned_match_classifier
from tests.support import laws
from tests.support.model import ReferenceTables, get_metaphone_encoder
from tests.support.rows import collect_sorted_rows

FEATURES = ["level_0", "level_1"]
LABELLED_PAIR_SCHEMA = (
    "pk bigint, other_pk bigint, level_0 int, level_1 int, is_match boolean"
)
TRUE_WEIGHTS = np.array([0, -4, 1, 3, 2, 0.5, -1])


def true_match_probability(levels):
    return 1 / (1 + np.exp(-TRUE_WEIGHTS[levels].sum(axis=-1)))


def generate_pairs(count, seed):
    """Generate labelled pairs whose attributes mostly disagree, like real candidate pairs."""
    rng = np.random.default_rng(seed)
    levels = rng.choice(
        len(ComparisonLevel), (count, 2), p=[0.04, 0.76, 0.04, 0.04, 0.04, 0.04, 0.04]
    )
    labels = rng.random(count) < true_match_probability(levels)
    return [(i, -1, *levels[i].tolist(), bool(labels[i])) for i in range(count)]


def test_classifier_is_accurate_deterministic_and_round_trips_through_store(
    spark, table, tmp_path
):
    rows = generate_pairs(8_000, seed=0)
    model = PairClassifier.fit(
        ComparisonPatterns.count(
            table(rows, LABELLED_PAIR_SCHEMA), FEATURES, "is_match"
        ),
        FEATURES,
    )
    refitted = PairClassifier.fit(
        ComparisonPatterns.count(
            table(rows[::-1], LABELLED_PAIR_SCHEMA).repartition(3), FEATURES, "is_match"
        ),
        FEATURES,
    )
    store = Store(spark, str(tmp_path))
    model.save(store)
    store.commit()
    loaded = PairClassifier.load(Store(spark, str(tmp_path)))
    assert (
        model.weights.tolist() == refitted.weights.tolist() == loaded.weights.tolist()
    )
    predictions = np.array(
        collect_sorted_rows(
            table(generate_pairs(500, seed=1), LABELLED_PAIR_SCHEMA).select(
                *FEATURES, loaded.probability()
            )
        )
    )
    assert (
        np.abs(
            predictions[:, 2] - true_match_probability(predictions[:, :2].astype(int))
        ).mean()
        < 0.01
    )


def test_classifier_stays_within_bounds_with_hot_record_and_long_chain(
    spark, data_folder, tmp_path
):
    sample_dir = data_folder / "sf0.01"
    for name in ("given_names", "address_terms", "pair_reviews"):
        pq.write_table(
            pq.read_table(sample_dir / f"{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    people = pq.read_table(sample_dir / "person.parquet")
    unused_ids = sorted(
        set(range(3 * len(people))) - set(people["clientid"].to_pylist())
    )
    # These records are synthetic. The duplicates and the chain each make up a third of the register.
    template = {
        "firstnames": ["Ann"],
        "lastnames": ["Roe"],
        "identifications": ["COPY77"],
        "address": "1 Elm St",
    }
    chain = [
        template | {"identifications": [f"LINK{n}", f"LINK{n + 1}"]}
        for n in range(len(people))
    ]
    new_rows = [
        row | {"clientid": pk}
        for pk, row in zip(unused_ids, [template] * len(people) + chain)
    ]
    pq.write_table(
        pa.concat_tables([people, pa.Table.from_pylist(new_rows, people.schema)]),
        tmp_path / "person.parquet",
    )
    rows = collect_sorted_rows(learned_match_classifier(spark, str(tmp_path)))
    assert len(rows) >= 200
    laws.learned_match_classifier(
        ReferenceTables(tmp_path, get_metaphone_encoder(spark)), rows
    )


def test_active_learning_outperforms_random_sampling(table):
    pool = generate_pairs(5_000, seed=2)
    labelled = generate_pairs(150, seed=3)
    train_patterns, pool_patterns = (
        ComparisonPatterns.count(
            table(rows, LABELLED_PAIR_SCHEMA), FEATURES, "is_match"
        )
        for rows in (labelled, pool)
    )
    selected = select_for_review(
        PairClassifier.fit(train_patterns, FEATURES),
        train_patterns,
        table(pool, LABELLED_PAIR_SCHEMA),
        4,
        50,
    ).collect()
    assert Counter(row.batch for row in selected) == dict.fromkeys([1, 2, 3, 4], 50)

    def compute_refit_error(newly_labelled):
        rows = np.array(labelled + newly_labelled)
        model = PairClassifier.fit(
            ComparisonPatterns(rows[:, 2:4], np.ones(len(rows)), rows[:, 4]), FEATURES
        )
        return (
            pool_patterns.pairs
            @ (
                pool_patterns.chances(model.weights)
                - true_match_probability(pool_patterns.levels)
            )
            ** 2
        )

    baseline_error = np.mean(
        [
            compute_refit_error(pool[start : start + 200])
            for start in range(0, 5_000, 200)
        ]
    )
    assert (
        compute_refit_error([pool[row.pk] for row in selected]) < 0.8 * baseline_error
    )


def test_em_recovers_weights_without_labels(spark):
    def hash_to_uniform(salt):
        return pmod(xxhash64("id", lit(salt)), lit(1_000)) / 1_000

    true_params = [(0.95, 0.02), (0.8, 0.1), (0.7, 0.05), (0.9, 0.2)]
    features = [
        hash_to_uniform(n) < when(hash_to_uniform(-1) < 0.2, m).otherwise(u)
        for n, (m, u) in enumerate(true_params)
    ]
    fitted = collect_sorted_rows(
        estimate_weights_em(spark.range(50_000).select(*features).toDF(*"abcd"))
    )
    assert np.array(fitted)[:, 1:] == pytest.approx(
        np.array([(m, u, 0.2) for m, u in true_params]), abs=0.02
    )


def test_new_labels_change_next_review_batch(table):
    pool = generate_pairs(1_000, seed=2)
    labelled = [(-1 - row[0], *row[1:]) for row in generate_pairs(100, seed=3)]
    second_batches = []
    for label in (True, False):
        learner = ActiveLearningSession(table(pool, LABELLED_PAIR_SCHEMA), FEATURES)
        first_batch = {
            row.pk
            for row in learner.ask(table(labelled, LABELLED_PAIR_SCHEMA), 30).collect()
        }
        newly_labelled = [(*pool[pk][:-1], label) for pk in sorted(first_batch)[:20]]
        second_batches.append(
            {
                row.pk
                for row in learner.ask(
                    table(labelled + newly_labelled, LABELLED_PAIR_SCHEMA), 30
                ).collect()
            }
        )
        assert len(first_batch | second_batches[-1]) == 60
    assert second_batches[0] != second_batches[1]


def test_small_table_covers_all_comparison_levels_and_limits_are_saved(
    spark, table, tmp_path
):
    names = [
        None,
        "rare",
        "other",
        "care",
        "rare",
        *["usual"] * 15,
        *["common"] * 50,
        *["default"] * 150,
    ]
    source_df = table(enumerate(names), "pk bigint, name string")
    job = Job(source_df, [Rule(0, "name", comparison=WithinEdits(1))], ["pk"], cap=20)
    comparator = PairComparator(run_blocking(spark, job).index())
    pairs_df = table(
        [(1, 0), (2, 1), (3, 1), (4, 1), (6, 5), (21, 20), (71, 70)],
        "pk bigint, other_pk bigint",
    )
    assert [
        row[-1] for row in collect_sorted_rows(comparator.of_pairs(pairs_df))
    ] == list(ComparisonLevel)
    PairClassifier(
        comparator.columns, np.zeros(1 + len(ComparisonLevel)), comparator.limits
    ).save(store := Store(spark, str(tmp_path)))
    store.commit()
    assert PairClassifier.load(Store(spark, str(tmp_path))).limits == comparator.limits
