"""Graph traversal within a single batch: connected components, closed walks and ring assembly."""

from collections import defaultdict

import numpy as np


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the lowest ID in their connected component, given edges ``src``-``dst``."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parents := labels[labels]) != labels).any():
            labels = parents
    return labels


def build_closed_walks(
    group_ids: np.ndarray, start_nodes: np.ndarray, end_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join segments end to end into closed walks. Every node must have even degree within its group.

    Returns, per segment, its walk ID (the index of the walk's first segment), its position and whether it is reversed.
    """
    endpoints = np.lexsort(
        (np.stack([start_nodes, end_nodes], axis=1).ravel(), np.repeat(group_ids, 2))
    )
    pairing = np.empty_like(endpoints)
    pairing[endpoints[0::2]], pairing[endpoints[1::2]] = (
        endpoints[1::2],
        endpoints[0::2],
    )
    paired_endpoint = pairing.tolist()

    walk_ids = [-1] * len(group_ids)
    positions = [0] * len(group_ids)
    is_reversed = [False] * len(group_ids)
    for start in range(len(group_ids)):
        endpoint, position = 2 * start, 0
        while walk_ids[segment := endpoint // 2] < 0:
            walk_ids[segment], positions[segment], is_reversed[segment] = (
                start,
                position,
                endpoint % 2 == 1,
            )
            endpoint = paired_endpoint[endpoint ^ 1]
            position = position + 1
    return (
        np.array(walk_ids, np.int64),
        np.array(positions, np.int32),
        np.array(is_reversed, bool),
    )


def split_walk_into_rings(walk: list[complex]) -> list[list[complex]]:
    """Split a walk into closed rings at repeated vertices. The remainder of an open walk is returned last."""
    rings, path, vertex_index = [], [], {}
    for vertex in walk:
        if vertex in vertex_index:
            rings.append([*path[vertex_index[vertex] :], vertex])
            while path[-1] != vertex:
                del vertex_index[path.pop()]
        else:
            vertex_index[vertex] = len(path)
            path.append(vertex)
    return [*rings, path] if len(path) > 1 else rings


def assemble_rings(paths: list[list[complex]]) -> list[list[complex]]:
    """Join directed paths into simple rings. Each path must start where another ends."""
    paths_by_start, rings = defaultdict(list), []
    for path in sorted(paths, key=lambda path: (path[0].real, path[0].imag)):
        paths_by_start[path[0]].append(path)
    for start in list(paths_by_start):
        walk = [start]
        while paths_by_start[walk[-1]]:
            walk += paths_by_start[walk[-1]].pop()[1:]
        if walk[-1] != start:
            raise ArithmeticError(
                f"An outline breaks off at the side of a cell, at {walk[-1]}"
            )
        rings += split_walk_into_rings(walk)
    return rings


def order_paths_into_rings(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Return the indices of the paths in each ring built by ``assemble_rings``, using only the path endpoints."""
    stub_paths = [
        [start, complex(np.inf, i), end]
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist()))
    ]
    return [
        [int(marker.imag) for marker in ring[1::2]]
        for ring in assemble_rings(stub_paths)
    ]


def split_self_touching_ring(ring: np.ndarray) -> list[np.ndarray]:
    """Split a closed ring into simple rings at its repeated vertices."""
    _, vertex_ids, counts = np.unique(ring, return_inverse=True, return_counts=True)
    split_idx = np.flatnonzero(counts[vertex_ids] > 1)
    return [
        np.concatenate(
            [
                *(ring[split_idx[i] : split_idx[i + 1]] for i in path_ids),
                ring[split_idx[path_ids[:1]]],
            ]
        )
        for path_ids in order_paths_into_rings(
            ring[split_idx[:-1]], ring[split_idx[1:]]
        )
    ]
