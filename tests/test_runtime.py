"""Tests for scratch storage and the skew helpers that keep hot keys from overloading a task."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from linkframe.runtime import skew
from linkframe.runtime.scratch import materialize, new_scratch_path, scratch_scope
from tests.support.rows import collect_sorted_rows

ROW_COUNT = 30_000


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled, to mimic large tables."""
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame where half the rows have the hot key -1 and the rest have five rows per key."""
    return cluster.range(ROW_COUNT).selectExpr(
        "id", "IF(id % 2 = 0, -1, id DIV 10) AS key"
    )


def max_partition_fraction(df, required_col):
    """Return the fraction of rows in the largest partition, aggregating ``required_col`` so it is not pruned."""
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(required_col)).collect()
    )
    return max(row[1] for row in partition_sizes) / ROW_COUNT


def test_group_size_keeps_hot_key_spread_across_partitions(skewed):
    sized_df = skew.with_group_size(skewed, ["key"], "size", ["id"])
    assert collect_sorted_rows(sized_df.groupBy(col("key") == -1, "size").count()) == [
        (False, 5, 15_000),
        (True, 15_000, 15_000),
    ]
    assert max_partition_fraction(sized_df, "size") < 0.2


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, -1) AS key"])
def test_salted_join_matches_plain_join_with_balanced_partitions(
    cluster, skewed, hot_key
):
    left_df = skewed.selectExpr("id", hot_key)
    right_df = cluster.range(-1, 1_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.salted_join(left_df, right_df, ["key"], ["id"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    assert max_partition_fraction(joined_df, "value") < 0.25


def test_oversized_keys_are_not_broadcast(table):
    sizes_df = table(
        [("short", 9), ("x" * (skew.MAX_KEY_BYTES + 1), 9)], "key string, size bigint"
    )
    assert collect_sorted_rows(skew.select_hot_keys(sizes_df, ["key"], "size", 1)) == [
        ("short", 9)
    ]


def test_global_row_numbers_are_contiguous_when_group_spans_partitions(skewed):
    numbered_df = skew.with_global_row_number(skewed, ["key", desc("id")], "position")
    sorted_rows = sorted(collect_sorted_rows(skewed), key=lambda row: (row[1], -row[0]))
    assert collect_sorted_rows(numbered_df.select("position", "id")) == [
        (position, row[0]) for position, row in enumerate(sorted_rows)
    ]
    assert max_partition_fraction(numbered_df, "position") < 0.3


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = skew.top_per_group(skewed, ["key"], ["id"], 2)
    assert collect_sorted_rows(top_df.filter("key = -1")) == [(0, -1, 1), (2, -1, 2)]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(
    spark, tmp_path
):
    session = spark.newSession()
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    vars(session)["conf"] = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    (tmp_path / "not ours").touch()
    unscoped_df = materialize(session.range(3))
    with scratch_scope(session) as retain:
        retained_df = retain(materialize(unscoped_df))
        assert all(
            str(tmp_path) in file for file in materialize(unscoped_df).inputFiles()
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2
    assert unscoped_df.count() == retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
