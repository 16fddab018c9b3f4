"""Tests for sorted-neighbourhood matching within oversized buckets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from linkframe import Job, Rule, run_blocking
from linkframe.operators import index as index_module
from linkframe.operators import oversized
from linkframe.runtime import skew
from tests.support.plans import find_plan_nodes, without_broadcasts
from tests.support.rows import collect_sorted_rows


@pytest.mark.parametrize(("carried", "listed"), [(1_000, 10), (2, 1)])
def test_neighbours_are_paired_across_chunks_without_shuffling_pair_values(
    spark, monkeypatch, carried, listed
):
    monkeypatch.setattr(oversized, "MEMBERS_PER_STRETCH", 2)
    monkeypatch.setattr(index_module, "MAX_CARRIED_VALUES", carried)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed)
    session = without_broadcasts(spark)
    source_df = session.range(-9, 9).selectExpr(
        "id", "pmod(id, 2) AS a", "array(pmod(id, 3), IF(id = 0, 7, NULL)) AS b"
    )
    job = Job(source_df, [Rule(0, "a"), Rule(1, "b", weight=2)], ["id"], cap=5)
    scored_df = oversized.score_sorted_neighbours(
        run_blocking(session, job, check_ids=False).index(), [-col("pk")], 3
    )
    gap_and_score = {2: (1, 1), 3: (1, 2), 4: (2, 1), 6: (2, 3), 9: (3, 2)}
    expected = [
        (pk + offset, pk, *rest)
        for offset, rest in gap_and_score.items()
        for pk in range(-9, 9 - offset)
    ]
    assert collect_sorted_rows(scored_df) == sorted(expected)
    assert not any(
        {"other_pk", "std_0"} <= columns
        for columns, _ in find_plan_nodes(scored_df, "Exchange")
    )
