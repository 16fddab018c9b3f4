"""Tests for shuffle behaviour in active learning review rounds."""

from __future__ import annotations

from linkframe import Job, Rule, run_blocking
from linkframe.learning import active
from linkframe.learning.levels import PairComparator
from tests.support.plans import (
    record_first_arguments,
    get_shuffle_partition_counts,
    without_broadcasts,
)


def test_review_round_skips_reviewed_pairs_without_shuffling_candidates(
    spark, monkeypatch
):
    ranking_inputs = record_first_arguments(monkeypatch, active, "top_per_group")
    ids_df = without_broadcasts(spark).range(40)
    pairs_df = ids_df.selectExpr(
        "id AS pk",
        "-id AS other_pk",
        "int(id % 3) AS level_0",
        "id % 3 = 2 AS is_match",
    )
    learner = active.ActiveLearningSession(
        pairs_df, ["level_0"], reviewed=pairs_df.filter("pk < 20")
    )
    selected_ids = [
        row.pk
        for _ in range(2)
        for row in learner.ask(pairs_df.filter("pk < 10"), 15).collect()
    ]
    assert sorted(selected_ids) == list(range(20, 40))
    assert [get_shuffle_partition_counts(df, "level_0") for df in ranking_inputs] == [
        [],
        [],
    ]


def test_pair_comparison_shuffles_only_referenced_records(spark):
    session = without_broadcasts(spark)
    index = run_blocking(
        session, Job(session.range(20), [Rule(0, "id")], ["id"]), check_ids=False
    ).index()
    compared_df = PairComparator(index).of_pairs(
        session.range(3).selectExpr("id + 1 AS pk", "id AS other_pk")
    )
    assert compared_df.count() == 3
    assert (
        len(
            get_shuffle_partition_counts(compared_df, "std_0")
            + get_shuffle_partition_counts(compared_df, "other_std_0")
        )
        == 1
    )
