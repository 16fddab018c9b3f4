"""Cluster records into entities: groups that describe one person or thing, identified by their minimum record id.

``records`` is any table with one row per ``pk``, and ``matches`` contains scored pairs. An unmatched record becomes a
singleton entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from linkframe.graph.bridges import find_bridges
from linkframe.graph.components import connected_components
from linkframe.graph.constrained import constrained_clusters
from linkframe.graph.greedy import assign_to_centres
from linkframe.graph.paths import shortest_paths
from linkframe.graph.pieces import halves
from linkframe.operators.blocking import PAIR_COLUMNS
from linkframe.operators.matching import join_pair_records
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import materialize, materialize_counted
from linkframe.runtime.skew import salted_join, with_group_size


def cluster_connected_components(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each record the ``entity_id`` of its connected component in the match graph."""
    labelled = records.join(
        connected_components(matches).toDF("pk", "entity_id"), "pk", "left"
    )
    return labelled.withColumn("entity_id", coalesce("entity_id", "pk"))


def with_entity_size(entities: DataFrame) -> DataFrame:
    """Add the number of records in each record's entity."""
    return with_group_size(entities, ["entity_id"], "entity_size", ["pk"])


def with_entity_totals(entities: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the given aggregates per entity and join them back to each record."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    entity_totals = materialize(
        entities.groupBy("entity_id").agg(count("*").alias("_size"), *agg_exprs)
    )
    return salted_join(
        entities,
        entity_totals.drop("_size"),
        ["entity_id"],
        ["pk"],
        sizes=entity_totals.select("entity_id", "_size"),
    )


def cluster_with_max_size(
    records: DataFrame, links: DataFrame, weight_column: str, max_size: int
) -> DataFrame:
    """Assign each ``pk`` the ``entity_id`` of a connected entity with at most ``max_size`` records.

    Repeatedly drops the weaker half of the links in oversized entities until no entity exceeds the limit.
    """
    rank_sql = f"struct(-{weight_column} AS loss, xxhash64(pk, other_pk) AS lot, pk, other_pk) AS rank"
    ranked_links = links.selectExpr(*PAIR_COLUMNS, rank_sql)
    pending_ids, results = records.select("pk"), []
    while True:
        clusters = materialize(
            with_entity_size(cluster_connected_components(pending_ids, ranked_links))
        )
        results.append(
            clusters.filter(f"entity_size <= {max(max_size, 1)}").select(
                "pk", "entity_id"
            )
        )
        pending_ids = clusters.filter(f"entity_size > {max(max_size, 1)}").select("pk")
        pending_links, link_count = materialize_counted(
            ranked_links.join(pending_ids, "pk", "left_semi")
        )
        if not link_count:
            return union_all(results)
        ranked_links = (
            halves(pending_links)[0] if link_count > 1 else pending_links.limit(0)
        )


def cluster_by_pivot(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Build clusters in which every record matches the centre, so long transitive chains cannot merge different people.

    A record is a centre unless it matches a centre with a smaller id, in which case it joins the smallest such centre.
    """
    assignments = records.select("pk").join(
        materialize(assign_to_centres(matches)), "pk", "left"
    )
    clusters = assignments.selectExpr("pk", "coalesce(other_pk, pk) AS centre_id")
    return with_group_size(clusters, ["centre_id"], "cluster_size", ["pk"])


def cluster_with_verdicts(
    records: DataFrame, matches: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Cluster records, adding confirmed pairs as links and treating rejected pairs as cannot-link constraints.

    A connected component (``component_id``) that contains a rejected pair is flagged as ``contested`` and split.
    Confirmed links are applied first and the rest by descending score, so the weakest links are the ones cut.
    """
    ids = records.select("pk")
    confirmed = join_pair_records(
        verdicts.filter("is_match").select(*PAIR_COLUMNS, "is_match"), ids
    )
    links = (
        union_all(
            [matches.select(*PAIR_COLUMNS, "score"), confirmed], fill_missing=True
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.expr("count(is_match) = 0 AS unconfirmed"),
            F.expr("coalesce(-max(score), 0) AS loss"),
        )
        .selectExpr(*PAIR_COLUMNS, "struct(unconfirmed, loss, pk, other_pk) AS rank")
    )
    return ids.join(
        constrained_clusters(links, verdicts.filter("NOT is_match")), "pk", "left"
    ).selectExpr(
        "pk",
        "coalesce(component, pk) AS component_id",
        "coalesce(contested, false) AS contested",
        "coalesce(cluster, pk) AS entity_id",
    )


def find_link_paths(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Explain entity membership with each record's first hop on a shortest path to the root record, ``entity_id``."""
    paths = records.select("pk").join(shortest_paths(matches), "pk", "left")
    return paths.selectExpr(
        "pk",
        "coalesce(root, pk) AS entity_id",
        "coalesce(hops, 0) AS hops",
        "via_pk",
        "via_score",
    )


def find_weak_links(matches: DataFrame, min_side_size: int = 2) -> DataFrame:
    """Find bridge edges with at least ``min_side_size`` records on each side. These are likely false merges."""
    bridges = find_bridges(matches).filter(
        f"least(pk_side, other_side) >= {min_side_size}"
    )
    return bridges.withColumnRenamed("component", "entity_id")
