"""The ``linkage`` and ``entities`` tables, both keyed by ``pk``: each record's matches with a lower ``pk``, and its entity.

The ``members`` table is a copy of ``entities`` sorted by entity. Without it, looking up an entity's records requires
a full scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from linkframe.graph.components import connected_components
from linkframe.operators.blocking import (
    BUCKET_COLUMNS,
    PAIR_COLUMNS,
    generate_flagged_pairs,
)
from linkframe.operators.index import RecordIndex
from linkframe.operators.keys import explode_values
from linkframe.operators.matching import linkage, explode_linkage, score_joined_pairs
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join
from linkframe.stores.buckets import fetch_members_with_values
from linkframe.stores.store import Store


def compare_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return every pair in either set of links with its ``status`` (kept, added or removed) and its old and new scores."""
    old = old_links.selectExpr(*PAIR_COLUMNS, "score AS old_score")
    new = new_links.selectExpr(*PAIR_COLUMNS, "score AS new_score")
    status = "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' ELSE 'kept' END AS status"
    return old.join(new, PAIR_COLUMNS, "full").selectExpr(
        *PAIR_COLUMNS, status, "old_score", "new_score"
    )


def merge_links(
    store: Store,
    index: RecordIndex,
    changed_records: DataFrame,
    neighbours: DataFrame,
    threshold: int,
) -> DataFrame:
    """Rematch records within the stored buckets, given the output of ``merge_buckets``, and return the changed links.

    Links can only change for changed records and for members of buckets whose size crossed the cap. Each such link
    came from a bucket that changed or that still contains the record, so it is stored under a member of one of those.
    """
    affected = changed_records.select("pk").union(
        neighbours.filter("crossed").select("pk")
    )
    affected = materialize(affected.selectExpr("pk", "true AS affected").distinct())
    blocking_keys = explode_values(
        store.fetch("values", affected, unique=True), index.rules
    )
    shared_buckets = _shared_buckets(store, blocking_keys, index.cap)
    bucket_columns = ["bucket_number", "bucket_size"]
    members = fetch_members_with_values(
        store, index, shared_buckets, bucket_columns
    ).join(store.beside("values", affected), "pk", "left")
    if index.has_wide_records:
        # Pairs with wide records are scored separately, which reads the members several times.
        members = materialize(members)
    new_links = score_joined_pairs(
        generate_flagged_pairs(members, bucket_columns, index.cap, "affected"),
        index,
        index,
        threshold,
    )
    lookup_keys = union_all(
        [
            affected.select("pk"),
            neighbours.select("pk"),
            shared_buckets.selectExpr("explode(members) AS pk"),
        ]
    )
    old_links = (
        explode_linkage(store.fetch("linkage", lookup_keys))
        .join(affected, "pk", "left")
        .join(affected.toDF("other_pk", "other_affected"), "other_pk", "left")
        .filter("affected OR other_affected")
    )
    link_changes = materialize(
        compare_links(old_links, new_links).filter(
            "old_score IS DISTINCT FROM new_score"
        )
    )
    unchanged = explode_linkage(store.fetch("linkage", link_changes)).join(
        link_changes, PAIR_COLUMNS, "left_anti"
    )
    links = unchanged.unionByName(
        link_changes.selectExpr(*PAIR_COLUMNS, "new_score AS score")
    )
    store.upsert("linkage", linkage(links), removed="size(linked) = 0")
    return link_changes


def merge_entities(
    store: Store, changed_records: DataFrame, link_changes: DataFrame
) -> None:
    """Recluster only the entities that gained or lost a link, and apply record inserts and deletes."""
    endpoints = link_changes.filter("status != 'kept'").selectExpr(
        "explode(array(pk, other_pk)) AS pk", "true AS relinked"
    )
    any_deleted = expr("count_if(_deleted) > 0 AS _deleted")
    affected = union_all(
        [endpoints, changed_records.select("pk", "_deleted")], fill_missing=True
    )
    affected = affected.groupBy("pk").agg(
        any_deleted, F.max("relinked").alias("relinked")
    )
    affected = materialize(
        store.with_stored("entities", affected, "entity_id").select(
            *affected.columns, "_stored.*"
        )
    )
    members = _fetch_entity_members(
        store, affected.filter("relinked AND entity_id IS NOT NULL")
    )
    subgraph_nodes = union_all(
        [members, affected.filter("_deleted OR entity_id IS NULL")], fill_missing=True
    )
    subgraph_nodes = materialize(
        subgraph_nodes.groupBy("pk", "entity_id").agg(any_deleted)
    )
    components = connected_components(
        explode_linkage(store.fetch("linkage", subgraph_nodes, unique=True))
    )
    entities = subgraph_nodes.join(components, "pk", "left").withColumn(
        "entity_id", coalesce("component", "pk")
    )
    old_assignments = subgraph_nodes.filter("entity_id IS NOT NULL").select(
        "pk", "entity_id"
    )
    new_assignments = store.upsert("entities", entities, removed="_deleted")
    if "members" in store:
        deltas = old_assignments.selectExpr("*", "-1 AS step").unionByName(
            new_assignments.selectExpr("*", "1 AS step")
        )
        membership_changes = (
            deltas.groupBy("entity_id", "pk")
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
        )
        store.upsert("members", membership_changes, removed="step < 0")


def fetch_related_records(store: Store, lookup_keys: DataFrame) -> DataFrame:
    """For each stored ``pk`` in ``lookup_keys``, return its entity, ``direct`` matches and other (``indirect``) members."""
    requested = materialize(store.fetch("entities", lookup_keys))
    entity_members = materialize(_fetch_entity_members(store, requested))
    # Every link of a record is stored under some member of its entity.
    direct_matches = (
        explode_linkage(store.read_near("linkage", entity_members))
        .selectExpr("stack(2, pk, other_pk, other_pk, pk) AS (pk, partner)")
        .join(requested, "pk", "left_semi")
        .groupBy("pk")
        .agg(expr("sort_array(collect_list(partner)) AS partners"))
    )
    members_by_entity = entity_members.groupBy("entity_id").agg(
        expr("sort_array(collect_list(pk)) AS members")
    )
    return (
        salted_join(
            requested.join(direct_matches, "pk", "left"),
            members_by_entity,
            ["entity_id"],
            ["pk"],
        )
        .selectExpr(
            "pk", "entity_id", "coalesce(partners, array()) AS direct", "members"
        )
        .selectExpr(
            "pk",
            "entity_id",
            "direct",
            "array_except(members, array_append(direct, pk)) AS indirect",
        )
    )


def _shared_buckets(store: Store, blocking_keys: DataFrame, cap: int) -> DataFrame:
    """Fetch the keys' buckets that have 2 to ``cap`` members, adding an ID that is cheaper to shuffle than the value."""
    buckets = store.fetch(
        "buckets",
        materialize(blocking_keys.select(*BUCKET_COLUMNS).distinct()),
        unique=True,
    )
    eligible = buckets.filter(f"bucket_size BETWEEN 2 AND {cap}")
    return materialize(
        eligible.selectExpr(
            "monotonically_increasing_id() AS bucket_number", "bucket_size", "members"
        )
    )


def _fetch_entity_members(store: Store, df: DataFrame) -> DataFrame:
    """Fetch the stored members of every ``entity_id`` in ``df``."""
    entity_ids = materialize(df.select("entity_id").distinct())
    stored = (
        store.read_near("members", entity_ids)
        if "members" in store
        else store.read("entities")
    )
    return salted_join(stored, entity_ids, ["entity_id"], ["pk"], "left_semi")
