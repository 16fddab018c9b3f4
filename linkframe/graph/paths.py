"""Shortest paths from each node to the minimum-id node of its connected component.

Small components, including those that become small after chain contraction, are searched locally within a task. The
rest use a join-based breadth-first search (BFS), a few levels at a time. The unvisited subgraph is then split into
components again, so its long tails are also finished locally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from linkframe.graph.chains import shortest_paths_by_chain_contraction
from linkframe.graph.pieces import solve_components, split_components
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import materialize, materialize_counted

# The number of BFS levels between component splits doubles from the minimum up to the maximum.
_FEWEST_LEVELS, _MOST_LEVELS = 4, 64

# Columns of untraversed edges. ``leads_out`` marks an edge from a frontier node (other_pk) to an unvisited node (pk).
_OPEN_LINK_COLUMNS = ["pk", "other_pk", "score", "root", "leads_out"]
_PATH_STEP_SCHEMA = "pk bigint, root bigint, hops int, via_pk bigint, via_score int"


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return each non-root node with its distance in ``hops`` from ``root``, the minimum id in its component.

    ``via_pk`` is the smallest neighbour one hop closer to the root, and ``via_score`` is that edge's ``score``. Edges
    must have the greater endpoint in ``pk``.
    """

    def init_frontier(component_links: DataFrame | None) -> DataFrame | None:
        if component_links is None:
            return None
        return component_links.selectExpr(
            "*", "component AS root", "other_pk = component AS leads_out"
        )

    small, large = split_components(links.select("pk", "other_pk", "score"))
    steps, depth = [], 0
    if large is not None:
        contraction_steps, large = shortest_paths_by_chain_contraction(large)
        steps.append(contraction_steps)
    small = init_frontier(small)
    large = init_frontier(large)
    while True:
        single_link_exprs = ["pk", "root", str(depth + 1), "other_pk", "score"]
        steps.append(
            solve_components(
                small,
                _OPEN_LINK_COLUMNS,
                partial(_bfs_local, depth=depth),
                _PATH_STEP_SCHEMA,
                if_alone=single_link_exprs,
            )
        )
        if large is None:
            return union_all(steps)
        num_levels = min(max(depth, _FEWEST_LEVELS), _MOST_LEVELS)
        visited = _bfs_distributed(large, range(depth + 1, depth + num_levels + 1))
        steps = [*steps, visited]
        depth = depth + num_levels
        small, large = split_components(_update_open_links(large, visited))


def _bfs_distributed(open_links: DataFrame, depths: range) -> DataFrame:
    """Return the path steps at the given BFS depths. Each level scans the edges once and writes only its own nodes."""
    unvisited_links = open_links.filter("NOT leads_out")
    bidirectional_links = unvisited_links.selectExpr(
        "stack(2, pk, other_pk, other_pk, pk) AS (pk, other_pk)", "score", "root"
    )
    frontier_links = open_links.filter("leads_out")
    levels = []
    for depth in depths:
        level, node_count = materialize_counted(
            frontier_links.groupBy("pk", "root")
            .agg(
                F.min("other_pk").alias("via_pk"),
                min_by("score", "other_pk").alias("via_score"),
            )
            .withColumn("hops", lit(depth))
        )
        levels.append(level)
        if not node_count:
            break
        # Any neighbour that was already visited must be in the current or previous level.
        neighbours = bidirectional_links.join(
            level.selectExpr("pk AS other_pk"), "other_pk", "left_semi"
        )
        frontier_links = neighbours.join(union_all(levels[-2:]), "pk", "left_anti")
    return materialize(union_all(levels))


def _update_open_links(open_links: DataFrame, visited: DataFrame) -> DataFrame:
    return (
        open_links.filter("NOT leads_out")
        .join(visited.selectExpr("pk", "true AS turn"), "pk", "left")
        .join(visited.selectExpr("pk AS other_pk", "true AS stay"), "other_pk", "left")
        .filter("turn IS NULL OR stay IS NULL")
        .selectExpr(
            "IF(turn, other_pk, pk) AS pk",
            "IF(turn, pk, other_pk) AS other_pk",
            "score",
            "root",
            "coalesce(turn, stay, false) AS leads_out",
        )
    )


def _bfs_local(open_links: list[tuple], depth: int) -> Iterator[tuple]:
    root = open_links[0][3]
    frontier_links, neighbours = [], defaultdict(list)
    for node, other, score, _, is_frontier_link in open_links:
        if is_frontier_link:
            frontier_links.append((node, other, score))
        else:
            neighbours[node].append((other, node, score))
            neighbours[other].append((node, other, score))
    visited = set()
    while frontier_links:
        depth += 1
        level, frontier_links = (
            sorted(link for link in frontier_links if link[0] not in visited),
            [],
        )
        for node, parent, score in level:
            if node not in visited:
                visited.add(node)
                frontier_links += neighbours[node]
                yield node, root, depth, parent, score
