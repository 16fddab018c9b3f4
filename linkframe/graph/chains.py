"""Shortest paths in components that are large mostly because of long chains.

Non-root nodes of degree two can be contracted; all other nodes are *junctions*. Each link is extended to the next
junction by pointer doubling, so a chain takes a logarithmic number of passes. If a component's junctions fit in one
task, their distances are computed there and used to derive the distances of all other nodes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from linkframe.graph.pieces import solve_components, split_by_size
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import salted_join, with_group_size

_ARC_COLUMNS = ["pk", "via_pk", "via_score", "component", "passes_on"]


def shortest_paths_by_chain_contraction(
    links: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``shortest_paths`` rows and the links of components still too large. Requires a ``component`` column."""
    arcs = _contract_chains(links)
    small, large = split_by_size(arcs.filter("NOT passes_on"), ["pk", "via_pk"])
    distances = solve_components(
        small, ["pk", "stop", "length"], _run_dijkstra, "stop bigint, distance int"
    )
    paths = (
        salted_join(arcs.filter("pk != component"), distances, ["stop"], ["pk"])
        .groupBy("pk", col("component").alias("root"))
        .agg(expr("min(struct(length + distance AS hops, via_pk, via_score)) AS best"))
        .select("pk", "root", "best.*")
    )
    if large is None:
        return paths, None
    return paths, materialize(
        salted_join(links, large.select("component").distinct(), ["component"], ["pk"])
    )


def _contract_chains(links: DataFrame) -> DataFrame:
    """Return each link in both directions, with the next junction (``stop``) and the distance to it (``length``)."""
    bidirectional = links.selectExpr(
        "stack(2, pk, other_pk, other_pk, pk) AS (pk, via_pk)", "score", "component"
    )
    arcs = with_group_size(
        bidirectional, ["pk"], "degree", ["via_pk"]
    ).withColumnRenamed("score", "via_score")
    is_chain_node = "degree = 2 AND pk != component AS passes_on"
    arcs = materialize(
        arcs.selectExpr(
            "*", is_chain_node, "pk AS previous", "via_pk AS stop", "1 AS length"
        )
    )
    while True:
        next_arcs = arcs.filter("passes_on").selectExpr(
            "struct(pk, via_pk, previous, stop, length) AS onward"
        )
        extended = arcs.join(
            next_arcs, expr("onward.pk = stop AND onward.via_pk != previous"), "left"
        ).selectExpr(
            *_ARC_COLUMNS,
            "coalesce(onward.previous, previous) AS previous",
            "coalesce(onward.stop, stop) AS stop",
            "length + coalesce(onward.length, 0) AS length",
            "onward IS NOT NULL AS moved",
        )
        arcs, metrics = materialize_measured(extended, moving=count_if("moved"))
        if not metrics["moving"]:
            return arcs


def _run_dijkstra(arcs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Run Dijkstra's algorithm from the junction with the smallest id."""
    unvisited = defaultdict(list)
    for junction, neighbor, length in arcs:
        unvisited[junction].append((neighbor, length))
    heap = [(0, min(unvisited))]
    while heap:
        distance, junction = heappop(heap)
        if junction in unvisited:
            yield junction, distance
            for neighbor, length in unvisited.pop(junction):
                heappush(heap, (distance + length, neighbor))
