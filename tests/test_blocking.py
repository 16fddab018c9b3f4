"""Tests for blocking buckets, related records, candidate pairs and scoring."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkframe import Job, Rule, run_blocking
from linkframe.functions.comparisons import WithinEdits
from linkframe.jobs import load_bundled_job
from linkframe.operators import blocking, index, matching
from linkframe.runtime import skew
from tests.support import seven_people
from tests.support.model import ReferenceLinkage, within_edit_distance
from tests.support.rows import assert_same_rows, collect_sorted_rows

KEY_SCHEMA = "pk bigint, attr_type int, std_value string"
TWO_ARRAY_SCHEMA = "pk bigint, a array<string>, b array<string>"


def test_each_stage_produces_expected_output(spark):
    seven_people.register_views(spark)
    run = run_blocking(spark, replace(load_bundled_job("person_linkage"), cap=3))
    assert collect_sorted_rows(run.records) == [
        (row[0], *row[:5]) for row in seven_people.ROWS
    ]
    assert collect_sorted_rows(run.standardized)[2] == (
        3,
        ["ROBERT"],
        ["JNS", "SM0"],
        ["AB1001"],
        "12 N MAIN ST",
    )
    assert run.hashed_keys.count() == run.related.count() == 22
    assert collect_sorted_rows(run.buckets) == [
        (0, "MARIA", 1, False, [6]),
        (0, "ROBERT", 3, False, [1, 2, 3]),
        (0, "WILLIAM", 2, False, [4, 5]),
        (1, "JNS", 2, False, [3, 4]),
        (1, "KRS", 1, False, [6]),
        (1, "SM0", 4, True, None),
        (2, "123456789", 2, False, [1, 2]),
        (2, "AB1001", 2, False, [3, 4]),
        (3, "12 N MAIN ST", 3, False, [1, 2, 3]),
        (3, "7 OAK AVE", 2, False, [4, 5]),
    ]
    related_df = run.related.filter("pk = 3").select(
        "attr_type", "bucket_size", "related"
    )
    assert collect_sorted_rows(related_df) == [
        (0, 3, [1, 2]),
        (1, 2, []),
        (1, 4, []),
        (2, 2, []),
        (3, 3, [1, 2]),
    ]
    scored_df = matching.cross_match(run.index()).select("pk", "other_pk", "score")
    assert collect_sorted_rows(scored_df) == [
        (2, 1, 7),
        (3, 1, 4),
        (3, 2, 4),
        (4, 3, 4),
        (5, 4, 3),
    ]


@pytest.mark.parametrize("hot_keys", [0, 1, 100])
def test_cap_is_inclusive_regardless_of_hot_keys(table, monkeypatch, hot_keys):
    monkeypatch.setattr(skew, "HOT_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", hot_keys)
    members = {(0, "x"): [7, -5, 0], (1, "x"): [1, 2, 3, 4], (1, "y"): [1, 2, 3, 4, 5]}
    keys_df = table(
        [(pk, *key) for key, ids in members.items() for pk in ids], KEY_SCHEMA
    ).repartition(5)
    assert collect_sorted_rows(blocking.buckets(keys_df, 3)) == [
        (0, "x", 3, False, [-5, 0, 7]),
        (1, "x", 4, True, None),
        (1, "y", 5, True, None),
    ]
    related_rows = collect_sorted_rows(
        blocking.with_related_records(keys_df, 3).select("bucket_size", "related")
    )
    assert related_rows == [
        (3, []),
        (3, [-5]),
        (3, [-5, 0]),
        *[(4, [])] * 4,
        *[(5, [])] * 5,
    ]
    assert collect_sorted_rows(blocking.generate_candidate_pairs(keys_df, 3)) == [
        (0, -5, 1, 3),
        (7, -5, 1, 3),
        (7, 0, 1, 3),
    ]


def test_large_buckets_within_cap_are_split_across_tasks(table, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    monkeypatch.setattr(blocking, "MEMBERS_PER_TASK", 4)
    members = {
        value: sorted(random.Random(n).sample(range(-99, 99), n))
        for value, n in zip("abc", (3, 30, 31))
    }
    keys_df = table(
        [(pk, 0, value) for value, ids in members.items() for pk in ids], KEY_SCHEMA
    )
    expected_related = [
        (pk, 0, value, len(ids), ids[:i] if len(ids) <= 30 else [])
        for value, ids in members.items()
        for i, pk in enumerate(ids)
    ]
    assert_same_rows(
        collect_sorted_rows(blocking.with_related_records(keys_df, 30)),
        expected_related,
    )
    expected_summary = [
        (*key, len(ids), min(ids, default=None), max(ids, default=None))
        for *key, ids in expected_related
    ]
    assert_same_rows(
        collect_sorted_rows(blocking.related_summary(keys_df, 30)), expected_summary
    )
    expected_pairs = [
        (value, 0, size, pk, other_pk)
        for pk, _, value, size, ids in expected_related
        for other_pk in ids
    ]
    assert_same_rows(
        collect_sorted_rows(blocking.generate_bucket_pairs(keys_df, 30)), expected_pairs
    )


def test_generated_ids_and_ranks_are_stable_after_shuffle_output_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    # This source returns different values on every read, simulating a retried task that sees rows in another order.
    source_df = (
        spark.range(2_000)
        .selectExpr("left(reflect('java.util.UUID', 'randomUUID'), 1) AS digit")
        .repartition(3)
    )
    summary_df = run_blocking(spark, Job(source_df, [Rule(0, "digit")])).related_summary
    rows_before = collect_sorted_rows(summary_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(summary_df) == rows_before


def test_pair_count_does_not_overflow_for_huge_buckets(table):
    sizes = [1, 2, 3, 2**32 - 1, 2**32]
    counts_df = table(
        [(size,) for size in [*sizes, 2**33]], "bucket_size bigint"
    ).selectExpr(blocking.BUCKET_PAIR_COUNT_SQL)
    assert [row[0] for row in counts_df.collect()] == [
        *(size * (size - 1) // 2 for size in sizes),
        None,
    ]


cells = st.none() | st.lists(st.sampled_from(["x", "y", "z", "", None]), max_size=3)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.tuples(cells, cells), min_size=6
    ),
    st.integers(2, 6),
)
def test_scored_candidates_match_brute_force_comparison(spark, table, records, cap):
    source_df = table([(pk, *row) for pk, row in records.items()], TWO_ARRAY_SCHEMA)
    job = Job(source_df, [Rule(0, "a", weight=2), Rule(1, "b", weight=3)], ["pk"], cap)
    scored_df = matching.cross_match(
        run_blocking(spark, job, check_ids=False).index()
    ).select("pk", "other_pk", "score")
    reference = ReferenceLinkage(
        {pk: [set(cell or []) - {None} for cell in row] for pk, row in records.items()},
        (2, 3),
    )
    expected = (
        (*pair, reference.score(pair))
        for pair in product(records, repeat=2)
        if pair[0] > pair[1]
        and any(
            reference.size(key) <= cap
            for key in ReferenceLinkage.keys_of(reference.shared(pair))
        )
    )
    assert_same_rows(collect_sorted_rows(scored_df), expected)


@pytest.mark.parametrize("edits", [0, 1])
def test_wide_and_pooled_record_scores_match_reference(
    spark, table, monkeypatch, edits
):
    monkeypatch.setattr(index, "MAX_CARRIED_VALUES", 4)
    rng = random.Random(3)
    words = ["".join(letters) for letters in product("abc", repeat=3)]
    rows = [
        (rng.randrange(30), rng.sample(words, rng.randrange(3)), rng.sample(words, 1))
        for _ in range(60)
    ]
    rules = [
        Rule(0, "a", weight=2, comparison=WithinEdits(edits) if edits else None),
        Rule(1, "b", weight=3),
    ]
    pooled_index = run_blocking(
        spark,
        Job(table(rows, TWO_ARRAY_SCHEMA), rules, ["pk"], 4, repeated_keys="pool"),
    ).index()
    assert pooled_index.has_wide_records

    values = {
        pk: [
            {value for row in rows if row[0] == pk for value in row[n]} for n in (1, 2)
        ]
        for pk, *_ in rows
    }
    reference = ReferenceLinkage(values, (2, 3), cap=4)

    def get_expected_matches(pairs):
        for a, b in pairs:
            is_similar = any(
                within_edit_distance(*value_pair, edits)
                for value_pair in product(values[a][0], values[b][0])
            )
            if (score := 2 * is_similar + 3 * bool(values[a][1] & values[b][1])) >= 3:
                yield a, b, score, reference.score((a, b))

    assert_same_rows(
        collect_sorted_rows(matching.cross_match(pooled_index, 3).drop("agreed_types")),
        get_expected_matches(reference.candidates),
    )
    probe_pairs = (
        (pk, other_pk) for pk in values for other_pk, _ in reference.probe(values[pk])
    )
    assert_same_rows(
        collect_sorted_rows(
            matching.match_against(pooled_index, pooled_index, 3).drop("agreed_types")
        ),
        get_expected_matches(probe_pairs),
    )
