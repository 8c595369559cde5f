"""Reference implementation of connected components."""

from collections.abc import Iterable


def find_min_reachable_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min(
            (ids[member] for member in members if ids[member] is not None), default=None
        )
        for members in components
    ]
