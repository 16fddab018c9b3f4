"""Constrained clustering: merge along edges in rank order, never putting a cannot-link pair in the same cluster.

Only components that contain a cannot-link constraint need splitting. Small ones are clustered locally within a task.
Large ones are bisected at the median rank: the clusters of the first half become the nodes of the second.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from linkframe.graph.components import connected_components, relabel_endpoints
from linkframe.graph.pieces import halves, solve_components, split_by_size
from linkframe.runtime.scratch import materialize
from linkframe.runtime.skew import salted_join

_ENDPOINT_COLUMNS = ["pk", "other_pk"]


def constrained_clusters(links: DataFrame, cannot_links: DataFrame) -> DataFrame:
    """Return each linked ``pk`` with its ``component``, ``contested`` flag and ``cluster``.

    A component is ``contested`` if it contains a cannot-link pair. Edges are processed in order of their unique struct
    ``rank`` and skipped only if merging their clusters would violate a constraint. Components and clusters are labelled
    by their minimum id. Both inputs must have the greater endpoint in ``pk``; a pair in both is dropped from ``links``.
    """
    cannot_links = materialize(cannot_links.select(*_ENDPOINT_COLUMNS))
    links = materialize(
        links.select(*_ENDPOINT_COLUMNS, "rank").join(
            cannot_links, _ENDPOINT_COLUMNS, "left_anti"
        )
    )
    components = connected_components(links)
    internal_cannot_links = materialize(
        cannot_links.join(components, "pk").join(
            components.toDF("other_pk", "component"), ["other_pk", "component"]
        )
    )
    contested = internal_cannot_links.selectExpr(
        "component", "true AS contested"
    ).distinct()
    nodes = materialize(
        salted_join(components, contested, ["component"], ["pk"], "left")
    )
    contested_links = links.join(nodes.filter("contested").drop("contested"), "pk")
    small, large = split_by_size(
        contested_links.unionByName(internal_cannot_links, allowMissingColumns=True)
    )
    small = small.withColumn("is_veto", isnull("rank"))
    assignments = solve_components(
        small,
        [*_ENDPOINT_COLUMNS, "is_veto"],
        _cluster_locally,
        "pk bigint, cluster bigint",
        order=["rank"],
    )
    if large is not None:
        assignments = assignments.unionByName(
            _cluster_by_bisection(
                large.filter("rank IS NOT NULL"), large.filter("rank IS NULL")
            )
        )
    return nodes.join(assignments, "pk", "left").selectExpr(
        "pk",
        "component",
        "contested IS NOT NULL AS contested",
        "IF(contested, coalesce(cluster, pk), component) AS cluster",
    )


def _cluster_by_bisection(links: DataFrame, cannot_links: DataFrame) -> DataFrame:
    first_half, second_half = halves(links)
    first_clusters = materialize(
        constrained_clusters(first_half, cannot_links).select("pk", "cluster")
    )
    second_half = (
        relabel_endpoints(second_half, first_clusters)
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.min("rank").alias("rank"))
    )
    cannot_links = relabel_endpoints(
        cannot_links.select(*_ENDPOINT_COLUMNS), first_clusters
    ).distinct()
    second_clusters = materialize(
        constrained_clusters(second_half, cannot_links).selectExpr(
            "pk AS cluster", "cluster AS final"
        )
    )
    relabelled = first_clusters.join(second_clusters, "cluster", "left").selectExpr(
        "pk", "coalesce(final, cluster) AS cluster"
    )
    return relabelled.unionByName(second_clusters.toDF("pk", "cluster")).distinct()


def _cluster_locally(rows: list[tuple[int, int, bool]]) -> Iterator[tuple[int, int]]:
    """Cluster one component in memory. Cannot-link rows must come first; merges scan only the smaller cluster."""
    cluster_by_node = {node: [node] for row in rows for node in row[:2]}
    cannot_links = defaultdict(list)
    rejected_merges = set()
    for node, other, is_cannot_link in rows:
        if is_cannot_link:
            cannot_links[node].append(other)
            cannot_links[other].append(node)
            continue
        smaller, larger = sorted(
            [cluster_by_node[node], cluster_by_node[other]], key=len
        )
        if smaller is larger or (smaller[0], larger[0]) in rejected_merges:
            continue
        if any(
            cluster_by_node[conflicting_node] is larger
            for member in smaller
            for conflicting_node in cannot_links.get(member, ())
        ):
            rejected_merges.add((smaller[0], larger[0]))
        else:
            larger.extend(smaller)
            cluster_by_node.update(dict.fromkeys(smaller, larger))
    for node, cluster in cluster_by_node.items():
        if node == cluster[0]:
            cluster_id = min(cluster)
            yield from ((member, cluster_id) for member in cluster)
