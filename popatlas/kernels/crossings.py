"""Edge intersections, winding numbers and signed distances, computed per cell."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from popatlas.kernels.chains import label_components
from popatlas.kernels.ragged import (
    Rings,
    cross_product,
    expand_ranges_batched,
    argsort_by_group,
)

# Points closer than this many metres are treated as equal; doubles resolve about 4e-9 m at the map's edge.
TOLERANCE = 1e-7
EDGES_PER_RUN = 32


class Edges(NamedTuple):
    """Directed edges for a batch of independent cells.

    Edges of the first operand have weight 1 and edges of the second have weight 1j, so a single complex sum
    gives the winding numbers of both operands.
    """

    a: np.ndarray
    b: np.ndarray
    cell: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, *operands: Rings) -> "Edges":
        parts = [
            (
                rings.points,
                rings.following(),
                np.repeat(rings.shape, rings.sizes),
                np.full_like(rings.points, weight),
            )
            for rings, weight in zip(operands, (1, 1j))
        ]
        return cls(*map(np.concatenate, zip(*parts)))

    def only(self, mask: np.ndarray) -> "Edges":
        indices = np.flatnonzero(mask)
        return Edges(*(column[indices] for column in self))

    def eastward(self) -> "Edges":
        """Orient every edge eastward (northward if vertical), negating the weights of reversed edges."""
        a, b, cell, weight = self
        flip = a > b
        return Edges(
            np.where(flip, b, a),
            np.where(flip, a, b),
            cell,
            np.where(flip, -weight, weight),
        )


def close_pairs(
    a: np.ndarray, b: np.ndarray, cell: np.ndarray, tolerance: float = TOLERANCE
) -> Iterator[tuple]:
    """Yield index pairs of segments in the same cell whose bounding boxes overlap, using a west-to-east sweep."""
    xmin = np.minimum(a.real, b.real)
    xmax = np.maximum(a.real, b.real) + tolerance
    order = argsort_by_group(cell, xmin)
    stop = np.searchsorted(
        (cell + 1j * xmin)[order], (cell + 1j * xmax)[order], "right"
    )
    ymin = np.minimum(a.imag, b.imag)[order]
    ymax = np.maximum(a.imag, b.imag)[order] + tolerance
    for i, j in expand_ranges_batched(np.arange(1, len(a) + 1), stop):
        overlapping = np.flatnonzero((ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i]))
        yield order[i[overlapping]], order[j[overlapping]]


def find_crossing_points(
    edges: Edges, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edge pairs that properly intersect, beyond rounding error, and their intersection points."""
    a, b = edges.a, edges.b
    for _ in range(2):
        direction = b[j] - a[j]
        cross_a = cross_product(direction, a[i] - a[j])
        cross_b = cross_product(direction, b[i] - a[j])
        straddles = (cross_a * cross_b < 0) & (
            np.minimum(abs(cross_a), abs(cross_b)) > TOLERANCE / 8 * abs(direction)
        )
        t = cross_a[straddles] / (cross_a[straddles] - cross_b[straddles])
        i, j = j[straddles], i[straddles]
    intersection = a[j] + t * (b[j] - a[j])
    x = np.where(a[i].real == b[i].real, a[i].real, intersection.real)
    y = np.where(a[i].imag == b[i].imag, a[i].imag, intersection.imag)
    return i, j, x + 1j * y


def split_at_intersections(
    edges: Edges, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, ...]:
    """Split edges wherever another edge crosses or touches them.

    Returns the node coordinates and, for each resulting segment, its start node, end node and source edge.
    """
    a, b = edges.a, edges.b
    all_edge_ids = np.arange(len(a))
    edge_id_chunks = [all_edge_ids, all_edge_ids]
    point_chunks = [a, b]
    for i, j in close_pairs(a, b, edges.cell):
        touching = np.zeros(len(i), bool)
        for edge_ids, vertices in ((i, a[j]), (i, b[j]), (j, a[i]), (j, b[i])):
            on_edge = (
                point_to_segment_distance(vertices, a[edge_ids], b[edge_ids])
                <= tolerance
            )
            touching |= on_edge
            on_edge &= (vertices != a[edge_ids]) & (vertices != b[edge_ids])
            edge_id_chunks.append(edge_ids[on_edge])
            point_chunks.append(vertices[on_edge])
        i, j, points = find_crossing_points(edges, i[~touching], j[~touching])
        edge_id_chunks += [i, j]
        point_chunks += [points, points]
    edge_ids = np.concatenate(edge_id_chunks)
    points = np.concatenate(point_chunks)

    node_ids = _snap_points(
        points, edges.cell[edge_ids], np.arange(len(points)) < 2 * len(a), tolerance
    )
    projection = ((points[node_ids] - a[edge_ids]) * np.conj(b - a)[edge_ids]).real
    projection[: len(a)], projection[len(a) : 2 * len(a)] = -np.inf, np.inf
    order = argsort_by_group(edge_ids, projection)
    edge_ids = edge_ids[order]
    node_ids = node_ids[order]
    is_segment = (edge_ids[:-1] == edge_ids[1:]) & (node_ids[:-1] != node_ids[1:])
    return (
        points,
        node_ids[:-1][is_segment],
        node_ids[1:][is_segment],
        edge_ids[1:][is_segment],
    )


def right_winding_numbers(edges: Edges) -> np.ndarray:
    """Return each operand's winding number on the right side of each edge. Edges may meet only at endpoints."""
    a, b, cell, weight = edges.eastward()
    midpoint = (a + b) / 2
    x = np.where(midpoint.real < b.real, midpoint.real, a.real)
    ray_keys = cell + 1j * x
    order = argsort_by_group(cell, x)
    start, stop = (
        np.searchsorted(ray_keys[order], cell + 1j * endpoint.real)
        for endpoint in (a, b)
    )
    winding = np.zeros_like(weight)
    for other_ids, ray_ids in expand_ranges_batched(start, stop):
        edge_ids = order[ray_ids]
        is_below = (edge_ids != other_ids) & (
            cross_product(
                (b - a)[other_ids],
                x[edge_ids] + 1j * midpoint.imag[edge_ids] - a[other_ids],
            )
            > 0
        )
        np.add.at(winding, edge_ids[is_below], weight[other_ids[is_below]])
    return winding + np.where(edges.a > edges.b, weight, 0)


class DistanceField:
    """Signed distance queries against shape boundaries. Edges must be sorted by shape.

    Short runs of consecutive edges are indexed by bounding box. Each point is tested only against runs that may
    contain its nearest edge or intersect a ray cast eastward from it.
    """

    def __init__(self, edges: Edges):
        self._edges = edges
        index_in_shape = np.arange(len(edges.cell)) - np.searchsorted(
            edges.cell, edges.cell
        )
        run_starts = np.flatnonzero(index_in_shape % EDGES_PER_RUN == 0)
        self._bounds = np.append(run_starts, len(index_in_shape))
        self._shape = edges.cell[run_starts]
        self._west, self._south, self._east, self._north = (
            ufunc.reduceat(ufunc(get_coord(edges.a), get_coord(edges.b)), run_starts)
            for ufunc in (np.minimum, np.maximum)
            for get_coord in (np.real, np.imag)
        )

    def signed(self, points: np.ndarray, shape_ids: np.ndarray) -> np.ndarray:
        """Return each point's distance to the boundary of its shape, negative if the point is outside."""
        min_dist = np.full(len(points), np.inf)
        n_crossings = np.zeros(len(points), np.int64)
        for point_ids, run_ids in expand_ranges_batched(
            *(
                np.searchsorted(self._shape, shape_ids, side)
                for side in ("left", "right")
            )
        ):
            x = points[point_ids].real
            y = points[point_ids].imag
            np.minimum.at(
                min_dist,
                point_ids,
                np.abs(points[point_ids] - self._edges.a[self._bounds[run_ids]]),
            )
            dx = x - x.clip(self._west[run_ids], self._east[run_ids])
            dy = y - y.clip(self._south[run_ids], self._north[run_ids])
            is_candidate = (np.hypot(dx, dy) <= min_dist[point_ids]) | (dy == 0) & (
                dx <= 0
            )
            for pair_ids, edge_ids in expand_ranges_batched(
                self._bounds[run_ids[is_candidate]],
                self._bounds[run_ids[is_candidate] + 1],
            ):
                query_ids = point_ids[is_candidate][pair_ids]
                p = points[query_ids]
                a = self._edges.a[edge_ids]
                b = self._edges.b[edge_ids]
                np.minimum.at(min_dist, query_ids, point_to_segment_distance(p, a, b))
                spans_y = (a.imag > p.imag) != (b.imag > p.imag)
                np.add.at(
                    n_crossings,
                    query_ids[
                        spans_y
                        & ((cross_product(b - a, p - a) > 0) == (b.imag > a.imag))
                    ],
                    1,
                )
        return np.where(n_crossings % 2, min_dist, -min_dist)


def point_to_segment_distance(
    points: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the segment from ``a`` to ``b``."""
    direction, offset = b - a, points - a
    length_sq = direction.real**2 + direction.imag**2
    t = (offset.real * direction.real + offset.imag * direction.imag) / np.where(
        length_sq > 0, length_sq, 1
    )
    return np.abs(offset - np.clip(t, 0, 1) * direction)


def _snap_points(
    points: np.ndarray, cell: np.ndarray, is_vertex: np.ndarray, tolerance: float
) -> np.ndarray:
    """Cluster points within ``tolerance`` and return the index of each point's cluster representative.

    The westernmost vertex is preferred, so adjacent cells pick the same representative on their shared boundary.
    """
    order = np.lexsort((points.imag, points.real, ~is_vertex))
    empty = np.zeros(0, np.int64)
    pairs = [
        (empty, empty),
        *close_pairs(points[order], points[order], cell[order], tolerance),
    ]
    node_ids = np.empty_like(order)
    node_ids[order] = order[
        label_components(*map(np.concatenate, zip(*pairs)), len(points))
    ]
    return node_ids
