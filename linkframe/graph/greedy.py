"""Greedy edge selection: process edges in rank order and accept each one that conflicts with no accepted edge.

The result is the same as a sequential pass over all edges. Small components are solved locally within a task. Large
ones are bisected at the median rank: solve the first half, drop the edges that conflict with its result, then solve
the rest. Each half usually splits into small components again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from linkframe.graph.pieces import halves, solve_components, split_components
from linkframe.runtime.frames import union_all
from linkframe.runtime.scratch import materialize

_ENDPOINT_COLUMNS = ["pk", "other_pk"]

# Index pairs into _ENDPOINT_COLUMNS: an accepted edge's endpoint and the later edge's endpoint that must differ from it.
_Conflicts = Sequence[tuple[int, int]]


def greedy_matching(links: DataFrame) -> DataFrame:
    """Select edges in order of their unique struct ``rank``, using each ``pk`` and each ``other_pk`` at most once.

    The two columns may hold ids from different sources.
    """
    return _select_links(links.select(*_ENDPOINT_COLUMNS, "rank"), [(0, 0), (1, 1)])


def assign_to_centres(links: DataFrame) -> DataFrame:
    """Assign each non-centre node (``pk``) to the adjacent centre with the smallest id (``other_pk``).

    A node is a centre unless it is adjacent to a smaller centre. Edges must have the greater endpoint in ``pk``.
    """
    return _select_links(
        links.selectExpr(*_ENDPOINT_COLUMNS, "struct(pk, other_pk) AS rank"),
        [(0, 0), (0, 1)],
    )


def _select_links(links: DataFrame, conflicts: _Conflicts) -> DataFrame:
    small, large = split_components(links)
    solver = partial(_select_links_locally, conflicts=conflicts)
    accepted = solve_components(
        small,
        _ENDPOINT_COLUMNS,
        solver,
        "pk bigint, other_pk bigint",
        order=["rank"],
        if_alone=_ENDPOINT_COLUMNS,
    )
    if large is None:
        return accepted
    first_half, second_half = halves(large.drop("component"))
    accepted_first_half = materialize(_select_links(first_half, conflicts))
    for used_idx, blocked_idx in conflicts:
        blocked_nodes = accepted_first_half.select(_ENDPOINT_COLUMNS[used_idx]).toDF(
            _ENDPOINT_COLUMNS[blocked_idx]
        )
        second_half = second_half.join(
            blocked_nodes, _ENDPOINT_COLUMNS[blocked_idx], "left_anti"
        )
    return materialize(
        union_all(
            [accepted, accepted_first_half, _select_links(second_half, conflicts)]
        )
    )


def _select_links_locally(
    links: list[tuple[int, int]], conflicts: _Conflicts
) -> Iterator[tuple[int, int]]:
    blocked_nodes: tuple[set[int], set[int]] = (set(), set())
    for link in links:
        if link[0] not in blocked_nodes[0] and link[1] not in blocked_nodes[1]:
            for used_idx, blocked_idx in conflicts:
                blocked_nodes[blocked_idx].add(link[used_idx])
            yield link
