"""Tests that operators return the same rows whether or not a record is classified as wide."""

from __future__ import annotations

import random

import pytest

from linkframe import Job, Rule, run_blocking
from linkframe.learning.levels import PairComparator
from linkframe.learning.weights import candidate_agreements
from linkframe.operators import index as index_module
from linkframe.operators.compound import generate_compound_pairs
from linkframe.operators.index import KeyIndex
from linkframe.operators.matching import cross_match, score_pairs
from linkframe.operators.rarity import rarity_weights
from linkframe.operators.similarity import token_pairs
from tests.support.rows import assert_same_rows, collect_sorted_rows

OPERATORS = {
    "values": lambda index: index.values,
    "compound pairs": lambda index: generate_compound_pairs(
        index.values, {"both": index.value_columns}, index.cap
    ),
    "rarity": rarity_weights,
    "agreements": candidate_agreements,
    "levels": lambda index: PairComparator(index).of_candidates([1]),
    "tokens": token_pairs,
    "keys": lambda index: score_pairs(
        cross_match(index).select("pk", "other_pk"), KeyIndex(index.keys(), index.rules)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_pooled_record_results_are_independent_of_wide_record_threshold(
    spark, table, monkeypatch, name
):
    rng = random.Random(5)
    tokens = list("abcdefghijklmnop")
    rows = [
        (rng.randrange(25), rng.sample(tokens, 1), rng.sample(tokens, rng.randrange(3)))
        for _ in range(50)
    ]
    source_df = table(
        [*rows, (99, None, [])], "pk bigint, a array<string>, b array<string>"
    )
    rules = [Rule(1, "b")] if name == "tokens" else [Rule(0, "a"), Rule(1, "b")]
    results = []
    for limit in (3, 1_000):
        monkeypatch.setattr(index_module, "MAX_CARRIED_VALUES", limit)
        index = run_blocking(
            spark,
            Job(source_df, rules, ["pk"], 4, repeated_keys="pool"),
            check_ids=False,
        ).index()
        assert index.has_wide_records == (limit == 3)
        results.append(collect_sorted_rows(OPERATORS[name](index)))
    assert results[0]
    assert_same_rows(*results)
