"""Tests for store upserts, atomic commits, and lookups that avoid shuffling the base table."""

from __future__ import annotations

import random

import pytest

from linkframe import Store
from linkframe.errors import StoreError
from linkframe.stores import store as store_module
from tests.support.rows import collect_sorted_rows

ROW_SCHEMA = "`odd value` int, id bigint"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "it's a store")


def test_only_committed_tables_are_visible(spark, table, folder):
    store = Store(spark, folder, buckets=2)
    store.write("t", table([(10, 1), (20, 2)], ROW_SCHEMA), ["id"])
    with pytest.raises(StoreError, match="no finished table"):
        Store(spark, folder).read("t")
    store.commit()
    store.upsert("t", table([(0, 1), (30, 3)], ROW_SCHEMA), removed="`odd value` = 0")
    snapshot_df = Store(spark, folder).read("t")
    store.commit()
    assert collect_sorted_rows(snapshot_df) == [(10, 1), (20, 2)]
    assert collect_sorted_rows(Store(spark, folder).read("t")) == [(20, 2), (30, 3)]
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("linkframe")
    ]


@pytest.mark.parametrize(
    "change_share", [0, 1_000], ids=["into the base", "among themselves"]
)
def test_change_tables_are_compacted(spark, table, folder, monkeypatch, change_share):
    monkeypatch.setattr(store_module, "MAX_CHANGE_TABLES", 2)
    monkeypatch.setattr(store_module, "MAX_CHANGE_SHARE", change_share)
    store, rng, expected = Store(spark, folder, buckets=2), random.Random(0), {}
    for _ in range(6):
        changes = {key: rng.randrange(3) for key in rng.sample(range(12), 6)}
        store.put(
            "t",
            table([(value, key) for key, value in changes.items()], ROW_SCHEMA),
            ["id"],
            "`odd value` = 0",
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
    store.commit()
    store = Store(spark, folder)
    keys_df = spark.range(12)
    assert collect_sorted_rows(
        store.fetch("t", keys_df).select("id", "`odd value`")
    ) == sorted(expected.items())
    assert collect_sorted_rows(store.unknown("t", keys_df)) == [
        (key,) for key in range(12) if key not in expected
    ]
    enriched_df = store.with_stored("t", keys_df, "`odd value`").select(
        "id", "_stored.*"
    )
    assert collect_sorted_rows(enriched_df) == [
        (key, expected.get(key)) for key in range(12)
    ]
    assert len(store.unused_folders()) >= 3


def test_second_concurrent_writer_fails_to_commit(spark, folder):
    first = Store(spark, folder)
    second = Store(spark, folder)
    first.commit()
    with pytest.raises(StoreError, match="in the meantime"):
        second.commit()


def test_hot_key_is_written_by_multiple_tasks(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    store = Store(session, folder, buckets=2)
    df = session.range(40_000, numPartitions=4).selectExpr(
        "7L AS id", "xxhash64(id) AS value"
    )
    store.write("t", df, ["id"], split_buckets=True)
    assert len(store.read("t").inputFiles()) == 4
    assert (
        store.fetch("t", session.range(9)).count()
        == store.read("t").filter("id = 7").count()
        == 40_000
    )


def test_lookups_do_not_shuffle_base_table(spark, folder, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, folder)
    store.write("t", session.range(100).selectExpr("id", "id AS value"), ["id"])
    store.upsert("t", session.range(3).selectExpr("id", "0L AS value"))
    for result_df in (
        store.fetch("t", session.range(9)),
        store.with_stored("t", session.range(9), "value"),
    ):
        result_df.explain()
        plan_lines = capsys.readouterr().out.splitlines()
        scan_index = next(
            i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
        )
        depth = len(plan_lines[scan_index]) - len(plan_lines[scan_index].lstrip(" :+-"))
        for line in reversed(plan_lines[:scan_index]):
            if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
                depth = indent
                assert "Exchange" not in line


def test_bucket_count_scales_with_table_size_and_survives_compaction(
    spark, folder, monkeypatch
):
    store = Store(spark, folder, buckets=2)
    with monkeypatch.context() as patch:
        patch.setattr(store_module, "BUCKET_BYTES", 256)
        store.write("t", spark.range(1_000), ["id"])
    store.commit()
    monkeypatch.setattr(store_module, "MAX_CHANGE_TABLES", 0)
    monkeypatch.setattr(store_module, "MAX_CHANGE_SHARE", 0)
    reopened = Store(spark, folder)
    reopened.upsert("t", spark.range(3))
    assert (
        len(store.read("t").inputFiles()) == len(reopened.read("t").inputFiles()) == 32
    )


def test_point_lookups_skip_unrelated_pages(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store = Store(session, folder, buckets=2)
    store.write(
        "t",
        session.range(200_000).selectExpr("concat('é', id) AS name", "0 AS kind"),
        ["name", "kind"],
    )
    result_df = store.fetch(
        "t",
        session.range(0, 200_000, 8_000).selectExpr(
            "concat('é', id) AS name", "0 AS kind"
        ),
    )
    assert len(result_df.collect()) == 25
    assert (
        0 < count_scanned_rows(result_df) <= 25 * 2 * 256
    ), "a page per key and bucket"


@pytest.mark.parametrize(
    "group", ["id DIV 1000", "date_from_unix_date(int(id DIV 1000) * 7)"]
)
def test_key_prefix_lookup_skips_other_groups(spark, folder, group):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(200_000).selectExpr(f"{group} AS owner", "id")
    store = Store(session, folder, buckets=2)
    store.write("t", df, ["owner", "id"])
    store.upsert("t", df.filter("id % 1000 < 2"), removed="id % 1000 = 0")
    result_df = store.read_near("t", df.filter("id = 77000"))
    assert sorted(row.id for row in result_df.collect()) == list(range(77_001, 78_000))
    assert (
        1_000 <= count_scanned_rows(result_df) <= 1_000 + 2 * 2 * 256
    ), "its own rows, and two part pages per bucket"


def count_scanned_rows(executed_df):
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
