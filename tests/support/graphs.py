"""Naive reference implementations of graph algorithms."""

from __future__ import annotations

from collections import defaultdict


def build_adjacency(links) -> dict:
    adjacency = defaultdict(set)
    for node, neighbour in links:
        adjacency[node].add(neighbour)
        adjacency[neighbour].add(node)
    return adjacency


def shortest_distances(adjacency, start, excluded_link=frozenset()) -> dict:
    """Return the BFS distance from ``start`` to each reachable node, skipping ``excluded_link`` (a two-node set)."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances and {node, neighbour} != excluded_link:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(nodes, links) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency, components = build_adjacency(links), {}
    for node in sorted(nodes):
        if node not in components:
            components.update(dict.fromkeys(shortest_distances(adjacency, node), node))
    return components


def shortest_paths_to_root(links) -> dict:
    """Map each linked non-root node to ``(root, distance, next hop)``. The root is its component's smallest node."""
    adjacency, paths = build_adjacency(links), {}
    for root in set(connected_components(adjacency, links).values()):
        distances = shortest_distances(adjacency, root)
        for node in distances.keys() - {root}:
            paths[node] = (
                root,
                distances[node],
                min(n for n in adjacency[node] if distances[n] < distances[node]),
            )
    return paths


def bridges(links) -> dict:
    """Map each bridge (larger endpoint first) to its component root and the node count on each side.

    Only spanning tree links are checked, since no other link can be a bridge.
    """
    adjacency, result = build_adjacency(links), {}
    for node, (root, _, parent) in shortest_paths_to_root(links).items():
        high, low = max(node, parent), min(node, parent)
        reachable = shortest_distances(adjacency, high, {node, parent})
        if low not in reachable:
            result[high, low] = (
                root,
                len(reachable),
                len(shortest_distances(adjacency, low, {node, parent})),
            )
    return result


def assign_centres(nodes, links) -> dict:
    adjacency, centres = build_adjacency(links), set()
    for node in sorted(nodes):
        if not adjacency[node] & centres:
            centres.add(node)
    return {node: min(adjacency[node] & centres, default=node) for node in nodes}


def greedy_matching(ordered_links) -> list:
    matched_left = set()
    matched_right = set()
    matching = []
    for left, right in ordered_links:
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            matching.append((left, right))
    return matching


def group_by_key(pairs) -> dict:
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)
