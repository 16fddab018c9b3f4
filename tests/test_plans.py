"""Tests for required and forbidden operators in physical plans."""

from __future__ import annotations

import re

import pytest

from linkframe.operators.blocking import bucket_sizes
from linkframe.operators.matching import cross_match
from linkframe.queries import candidates, inputs, matches, standardizing
from linkframe.runtime import layout
from linkframe.runtime.frames import estimate_source_bytes
from linkframe.runtime.scratch import materialize
from tests.support.plans import get_shuffle_partition_counts, without_broadcasts
from tests.support.rows import collect_sorted_rows


@pytest.fixture
def plan_of(spark, data_folder, capsys):
    def explain(query):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        query(session, str(data_folder / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def test_standardize_uses_no_python_udfs_joins_or_aggregates(plan_of):
    assert not re.search(
        "Python|Arrow|Join|Aggregate", plan_of(standardizing.standardize)
    )


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<clientid:bigint,address:string>" in plan_of(
        standardizing.std_address
    )


@pytest.mark.parametrize(
    "query",
    [candidates.bucket_members, candidates.related_records, matches.cross_match],
)
def test_only_bounded_hot_key_list_is_broadcast(plan_of, query):
    plan = plan_of(query)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)
    assert plan.count("BroadcastExchange") == plan.count("TakeOrderedAndProject") == 1


def test_pairs_are_filtered_before_single_shuffle(plan_of):
    _, before_shuffle = re.split(
        r"Exchange hashpartitioning\(pk#\w+, other_pk", plan_of(matches.cross_match)
    )
    assert "arrays_overlap" in before_shuffle


def test_rarity_weighting_does_not_shuffle_pairs(plan_of):
    assert not re.search("Exchange.*other_pk", plan_of(matches.cross_match_by_rarity))


def test_precomputed_bucket_sizes_are_reused(plan_of):
    def match_with_precomputed_sizes(spark, folder):
        index = inputs.build_register_index(spark, folder)
        return cross_match(index, 4, materialize(bucket_sizes(index.keys())))

    assert "count(" not in plan_of(match_with_precomputed_sizes)


def test_shuffle_partition_count_scales_with_input_size(
    spark, data_folder, monkeypatch
):
    index = inputs.build_register_index(
        without_broadcasts(spark), str(data_folder / "sf0.001")
    )
    expected = collect_sorted_rows(cross_match(index, 4))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        layout, "TASK_BYTES", 2 * estimate_source_bytes(index.values) / cores
    )
    matches_df = cross_match(index, 4)
    assert collect_sorted_rows(matches_df) == expected
    assert min(get_shuffle_partition_counts(matches_df, "std_0")) >= 8 * cores
