"""Brute-force reference implementations of graph computations, used to verify job output."""

from collections import defaultdict
from collections.abc import Iterable


def min_node_by_component(edges: Iterable[tuple]) -> dict:
    """Map each node of an undirected graph to the smallest node in its connected component."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    """Group key-value pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups
