"""Tests that update cost scales with the changes: stored tables are not shuffled and pairs need a changed record."""

from __future__ import annotations

from itertools import combinations

import pytest

from linkframe import Store
from linkframe.operators import blocking
from linkframe.runtime import layout
from tests.support.plans import (
    get_shuffle_partition_counts,
    find_plan_nodes,
    without_broadcasts,
)
from tests.support.rows import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose table has fewer buckets than the session has shuffle partitions."""
    store = Store(without_broadcasts(spark), str(tmp_path), buckets=2)
    store.write("t", store.spark.range(100).selectExpr("id", "id AS value"), ["id"])
    return store


def test_base_table_is_not_shuffled_or_sorted_when_keys_have_more_partitions(store):
    keys_df = store.spark.range(20).selectExpr("id % 3 AS id").distinct()
    for result_df, column in (
        (store.fetch("t", keys_df), "value"),
        (store.with_stored("t", keys_df, "value"), "_stored"),
    ):
        assert not get_shuffle_partition_counts(result_df, column)
        assert not find_plan_nodes(result_df, "Sort")
        assert result_df.count() == 3


@pytest.mark.parametrize("fit_in_memory", [True, False])
def test_uses_shuffled_hash_join_only_for_small_key_and_change_sets(
    store, monkeypatch, fit_in_memory
):
    if not fit_in_memory:
        monkeypatch.setattr(layout, "MAX_HASHED_BYTES", 0)
    store.upsert("t", store.spark.range(97, 101).selectExpr("id", "0L AS value"))
    store.upsert(
        "t",
        store.spark.range(98, 100).selectExpr("id", "1L AS value"),
        removed="id = 99",
    )
    keys_df = store.spark.range(96, 102)
    fetched_df = store.fetch("t", keys_df)
    enriched_df = store.with_stored("t", keys_df, "value").select("id", "_stored.*")
    assert collect_sorted_rows(fetched_df) == [(96, 96), (97, 0), (98, 1), (100, 0)]
    assert collect_sorted_rows(enriched_df) == [
        (96, 96),
        (97, 0),
        (98, 1),
        (99, None),
        (100, 0),
        (101, None),
    ]
    assert (
        bool(find_plan_nodes(fetched_df, "ShuffledHashJoin"))
        == bool(find_plan_nodes(enriched_df, "ShuffledHashJoin"))
        == fit_in_memory
    )


@pytest.mark.parametrize("members_per_task", [5, 2], ids=["whole", "in tiles"])
def test_each_pair_with_a_flagged_member_is_generated_once(
    table, monkeypatch, members_per_task
):
    monkeypatch.setattr(blocking, "MEMBERS_PER_TASK", members_per_task)
    buckets = {"a": [1, 2, 3, 4, 5], "b": [1, 3, 5], "c": [2]}
    changed_flags = {2: True, 3: False, 4: True}
    rows = [
        (name, len(ids), pk, -pk, changed_flags.get(pk))
        for name, ids in buckets.items()
        for pk in ids
    ]
    members_df = table(
        rows,
        "name string, bucket_size bigint, pk bigint, value bigint, changed boolean",
    )
    pairs_df = blocking.generate_flagged_pairs(
        members_df, ["name", "bucket_size"], 5, "changed"
    )
    expected = [
        ("a", high, low, -high, -low)
        for low, high in combinations(buckets["a"], 2)
        if {low, high} & {2, 4}
    ]
    assert collect_sorted_rows(
        pairs_df.select("name", "pk", "other_pk", "value", "other_value")
    ) == sorted(expected)
