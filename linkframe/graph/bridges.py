"""Bridge detection: find the links whose removal disconnects their component.

Small components use depth-first search within a task. In large components, each link outside a spanning tree labels
both endpoints with a 128-bit hash. A tree link is a bridge when its subtree's hashes XOR to zero, since no other link
then leaves that subtree (Pritchard and Thurimella, "Fast Computation of Small Cuts via Cycle Space Sampling", 2011).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count

from linkframe.graph.paths import shortest_paths
from linkframe.graph.pieces import solve_components, split_components
from linkframe.runtime.scratch import materialize, materialize_measured
from linkframe.runtime.skew import with_group_size

_BRIDGE_SCHEMA = "pk bigint, other_pk bigint, component bigint, score int, pk_side bigint, other_side bigint"
_SUBTREE_TOTAL_COLUMNS = ["nodes", "mark", "second_mark"]


def find_bridges(links: DataFrame) -> DataFrame:
    """Return the bridges with their ``component``, ``score`` and the node count on each endpoint's side.

    Links must be distinct and have their larger endpoint as ``pk``.
    """
    small, large = split_components(links.select("pk", "other_pk", "score"))
    single_link_exprs = ["pk", "other_pk", "component", "score", "1L", "1L"]
    bridges = solve_components(
        small,
        ["pk", "other_pk", "score"],
        _find_bridges_dfs,
        _BRIDGE_SCHEMA,
        if_alone=single_link_exprs,
    )
    return (
        bridges
        if large is None
        else bridges.unionByName(_find_bridges_distributed(large))
    )


def _find_bridges_distributed(links: DataFrame) -> DataFrame:
    tree = materialize(shortest_paths(links))
    tree_links = tree.selectExpr(
        "greatest(pk, via_pk) AS pk", "least(pk, via_pk) AS other_pk"
    )
    endpoint_hashes = links.join(
        tree_links, ["pk", "other_pk"], "left_anti"
    ).selectExpr(
        "explode(array(pk, other_pk)) AS node",
        "xxhash64(pk, other_pk) AS mark",
        "xxhash64(sha2(concat(pk, ' ', other_pk), 256)) AS second_mark",
    )
    nodes = tree.selectExpr(
        "pk AS node",
        "via_pk AS ancestor",
        "1L AS nodes",
        "0L AS mark",
        "0L AS second_mark",
    )
    subtree_totals = _aggregate_subtrees(
        nodes.unionByName(endpoint_hashes, allowMissingColumns=True)
    )
    bridge_subtrees = subtree_totals.filter("mark = 0 AND second_mark = 0").selectExpr(
        "node AS pk", "nodes"
    )
    tree_with_size = with_group_size(tree, ["root"], "tree_links", ["pk"])
    return tree_with_size.join(bridge_subtrees, "pk").selectExpr(
        "greatest(pk, via_pk) AS pk",
        "least(pk, via_pk) AS other_pk",
        "root AS component",
        "via_score AS score",
        "IF(pk > via_pk, nodes, tree_links + 1 - nodes) AS pk_side",
        "IF(pk > via_pk, tree_links + 1 - nodes, nodes) AS other_side",
    )


def _aggregate_subtrees(partials: DataFrame) -> DataFrame:
    """Aggregate ``_SUBTREE_TOTAL_COLUMNS`` over each node's subtree using pointer doubling."""
    agg_exprs = [
        F.sum("nodes").alias("nodes"),
        *(bit_xor(name).alias(name) for name in _SUBTREE_TOTAL_COLUMNS[1:]),
    ]
    while True:
        totals = partials.groupBy("node").agg(
            F.max("ancestor").alias("ancestor"), *agg_exprs
        )
        totals, metrics = materialize_measured(totals, climbing=count("ancestor"))
        if not metrics["climbing"]:
            return totals
        active = totals.filter("ancestor IS NOT NULL")
        next_ancestors = active.join(
            totals.selectExpr("node AS ancestor", "ancestor AS further"), "ancestor"
        )
        partials = (
            totals.drop("ancestor")
            .unionByName(active.selectExpr("ancestor AS node", *_SUBTREE_TOTAL_COLUMNS))
            .unionByName(
                next_ancestors.selectExpr("node", "further AS ancestor"),
                allowMissingColumns=True,
            )
        )


def _find_bridges_dfs(links: list[tuple[int, int, int]]) -> Iterator[tuple]:
    adjacency = defaultdict(list)
    for node, neighbor, score in links:
        adjacency[node].append((neighbor, score))
        adjacency[neighbor].append((node, score))
    root = min(adjacency)
    preorder, low_link = {root: 0}, {root: 0}
    stack = [(root, None, None, iter(adjacency[root]))]
    while stack:
        node, parent, parent_score, remaining_neighbors = stack[-1]
        for neighbor, score in remaining_neighbors:
            if neighbor not in preorder:
                preorder[neighbor] = low_link[neighbor] = len(preorder)
                stack.append((neighbor, node, score, iter(adjacency[neighbor])))
                break
            if neighbor != parent:
                low_link[node] = min(low_link[node], preorder[neighbor])
        else:
            stack.pop()
            if parent is None:
                return
            low_link[parent] = min(low_link[parent], low_link[node])
            if low_link[node] == preorder[node]:
                subtree_size = len(preorder) - preorder[node]
                sides = sorted(
                    [(node, subtree_size), (parent, len(adjacency) - subtree_size)],
                    reverse=True,
                )
                yield sides[0][0], sides[1][0], root, parent_score, sides[0][1], sides[
                    1
                ][1]
