"""Tests for counting the keys of all candidate blocking rules."""

from __future__ import annotations

from linkframe import Job, Rule, run_blocking
from linkframe.learning import blocking_rules
from linkframe.runtime import layout
from linkframe.runtime.frames import estimate_source_bytes
from tests.support.plans import (
    record_first_arguments,
    get_shuffle_partition_counts,
    without_broadcasts,
)
from tests.support.rows import collect_sorted_rows


def test_key_counts_are_exact_and_task_size_is_bounded(spark, monkeypatch):
    session = without_broadcasts(spark)
    cores = spark.sparkContext.defaultParallelism
    source_df = session.range(2_000).selectExpr(
        "id", "id DIV 2 AS couple", "IF(id < 3, 'few', 'most') AS kind"
    )
    job = Job(source_df, [Rule(0, "couple"), Rule(1, "kind")], ["id"], cap=3)
    index = run_blocking(session, job, check_ids=False).index()
    monkeypatch.setattr(
        layout, "TASK_BYTES", estimate_source_bytes(index.values) / cores
    )
    materialized_dfs = record_first_arguments(
        monkeypatch, blocking_rules, "materialize_measured"
    )
    duplicates_df = session.range(9).selectExpr("id + 1 AS pk", "id AS other_pk")
    selected_rules_df = blocking_rules.choose_blocking_rules(index, duplicates_df, 4)
    assert collect_sorted_rows(selected_rules_df) == [
        (1, "0", 5, 5, 1_000),
        (2, "1", 1, 6, 3),
    ]
    assert (
        max(get_shuffle_partition_counts(materialized_dfs[0], "std_value")) >= 6 * cores
    )
