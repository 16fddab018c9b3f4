"""Tests for partitioning the candidate pairs generated from compound keys."""

from __future__ import annotations

from itertools import combinations

from linkframe.operators.compound import generate_compound_pairs
from linkframe.runtime import layout
from tests.support.plans import get_shuffle_partition_counts, without_broadcasts
from tests.support.rows import collect_sorted_rows


def test_shuffle_partitions_scale_linearly_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(layout, "TASK_BYTES", 2_000)
    session = without_broadcasts(spark)
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    for num_records in (5 * cores, 10 * cores):
        values_df = session.range(num_records).selectExpr(
            "id AS pk", "array(string(id DIV 5)) AS a", "array('x') AS b"
        )
        pairs_df = generate_compound_pairs(values_df, {"both": ["a", "b"]}, cap=5)
        assert collect_sorted_rows(pairs_df) == sorted(
            (b, a, True)
            for a, b in combinations(range(num_records), 2)
            if a // 5 == b // 5
        )
        partition_counts += get_shuffle_partition_counts(pairs_df, "other_pk")
    assert partition_counts == [cores, 2 * cores]
