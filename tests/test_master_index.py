"""Tests for resolving entities from multiple sources into a master index."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from linkframe import MasterJob, Rule, Source, Store, run_master_index
from linkframe.errors import JobError, RecordIdError
from linkframe.plans import master_job
from tests.support.graphs import group_by_key
from tests.support.rows import collect_sorted_rows

RULES = [Rule(0, "code", "identifier"), Rule(1, "mail", "email")]


@pytest.fixture
def job(table):
    # The email addresses are synthetic. Both sources use IDs 1 and 2.
    clients = table([(1, ["a-1"]), (2, ["b-2"])], "id bigint, codes array<string>")
    cards = [
        (1, "B2", None),
        (1, None, "x@example.org"),
        (2, None, "X@example.org"),
        (None, "A1", None),
    ]
    cards = table(cards, "id bigint, code string, mail string")
    sources = {
        "clients": Source(clients, ["id"], {"code": "codes"}, lacks=["mail"]),
        "cards": Source(cards, ["id"], null_keys="quarantine", repeated_keys="pool"),
    }
    return MasterJob(sources, RULES, threshold=1)


def test_links_records_within_and_across_sources_with_overlapping_keys(
    spark, job, tmp_path
):
    run_master_index(job, Store(spark, str(tmp_path)))
    store = Store(spark, str(tmp_path))
    index = collect_sorted_rows(
        store.read("index").selectExpr(
            "entity_id", "source", "coalesce(cards_key.id, clients_key.id)"
        )
    )
    entities = group_by_key((entity, (source, key)) for entity, source, key in index)
    assert sorted(entities.values()) == [
        [("cards", 1), ("cards", 2), ("clients", 2)],
        [("clients", 1)],
    ]
    assert collect_sorted_rows(store.read("records_clients")) == [
        (1, 1, ["a-1"]),
        (2, 2, ["b-2"]),
    ]
    assert collect_sorted_rows(
        store.read("quarantine_cards").select("code", "null_column")
    ) == [("A1", "id")]


def test_cross_source_id_collision_raises_without_committing(
    spark, job, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        master_job, "_numbered", lambda df: df.withColumn("pk", col("source_pk"))
    )
    with pytest.raises(RecordIdError, match="cards.*clients.*both get the id 1"):
        run_master_index(job, Store(spark, str(tmp_path)))
    assert "records_cards" not in Store(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("sources", "message"),
    [
        ({}, "at least one source"),
        ({"My source": Source("SELECT 1")}, "lower-case word"),
        ({"cards": Source("SELECT 1", columns={"cod": "codes"})}, "no rule reads: cod"),
        ({"cards": Source("SELECT 1", lacks=["code", "mail"])}, "at least one rule"),
        ({"cards": Source("SELECT 1", null_keys="ignore")}, "null_keys"),
    ],
)
def test_invalid_source_config_is_rejected(job, sources, message):
    with pytest.raises(JobError, match=message):
        replace(job, sources=sources)
