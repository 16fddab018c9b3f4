"""Tests for record ID assignment and key validation."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from linkframe.errors import JobError, RecordIdError
from linkframe.operators.ids import audit_key, check_ids, split_null_keys, with_ids
from tests.support.rows import collect_sorted_rows

STRING_KEY_SCHEMA = "a string, b string"


def test_only_single_bigint_key_is_used_directly_as_id(table):
    assert with_ids(table([(5,)], "k bigint"), ["k"]).first().pk == 5
    assert with_ids(table([(5,)], "pk bigint"), ["pk"]).columns == ["pk"]
    assert with_ids(table([(5,)], "k int"), ["k"]).first().pk != 5


def test_hashed_ids_distinguish_similar_keys_regardless_of_partitioning(table):
    keys = [
        ("a", "b"),
        ("b", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("", "ab"),
        ("ab", ""),
        ("é", ""),
        ("è", ""),
    ]
    ids = collect_sorted_rows(with_ids(table(keys, STRING_KEY_SCHEMA), ["a", "b"]))
    assert len({row[0] for row in ids}) == len(keys)
    assert (
        collect_sorted_rows(
            with_ids(table(keys[::-1], STRING_KEY_SCHEMA).repartition(3), ["a", "b"])
        )
        == ids
    )


def test_generated_ids_are_stable_and_unique(spark):
    records_df = with_ids(
        spark.range(50).select(
            expr("reflect('java.util.UUID', 'randomUUID') AS never_twice")
        )
    )
    assert collect_sorted_rows(records_df) == collect_sorted_rows(
        records_df.repartition(3)
    )
    assert records_df.select("pk").distinct().count() == 50


def test_existing_id_column_is_not_overwritten(table):
    with pytest.raises(JobError, match="'pk'"):
        with_ids(table([(1, 2)], "k bigint, PK bigint"), ["k"])


def test_null_key_column_is_reported(table):
    source_df = table([("x", "y"), ("x", None), (None, None)], STRING_KEY_SCHEMA)
    valid_df, quarantined_df = split_null_keys(source_df, ["a", "b"])
    assert collect_sorted_rows(valid_df) == [("x", "y")]
    assert collect_sorted_rows(quarantined_df) == [(None, None, "a"), ("x", None, "b")]
    with pytest.raises(RecordIdError, match="column 'b'"):
        check_ids(
            with_ids(source_df.dropna(subset="a"), ["a", "b"]),
            ["a", "b"],
            allow_repeats=True,
        )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_duplicate_key_raises_unless_allowed(table, key_type):
    records_df = with_ids(table([(7,), (7,), (8,)], f"k {key_type}"), ["k"])
    check_ids(records_df, ["k"], allow_repeats=True)
    with pytest.raises(RecordIdError, match="7.* is repeated on 2 rows"):
        check_ids(records_df, ["k"])


def test_id_collision_raises(table):
    colliding_df = table(
        [(1, "x", "y"), (1, "y", "x")], f"pk bigint, {STRING_KEY_SCHEMA}"
    )
    with pytest.raises(RecordIdError, match="both get the id 1"):
        check_ids(colliding_df, ["a", "b"], allow_repeats=True)


def test_audit_compares_maps_by_their_entries(table):
    rows = [
        (1, [("a", 1), ("b", 2)]),
        (1, [("b", 2), ("a", 1)]),
        (2, [("a", 1)]),
        (2, None),
        (3, None),
        (None, None),
    ]
    assert collect_sorted_rows(
        audit_key(table(rows, "k int, m map<string, int>"), ["k"])
    ) == [
        (None, "null_k", 1, 1),
        (1, "repeated", 2, 1),
        (2, "conflicting", 2, 2),
    ]
