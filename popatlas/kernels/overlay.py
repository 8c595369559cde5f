"""Per-cell overlay of two sets of rings (area and outline), and geometry validation.

An overlay rule uses the winding number of each operand to decide which points belong to the result.
"""

from collections.abc import Callable, Iterator

import numpy as np

from popatlas.kernels.chains import label_components, split_walk_into_rings
from popatlas.kernels.crossings import (
    TOLERANCE,
    DistanceField,
    Edges,
    close_pairs,
    find_crossing_points,
    split_at_intersections,
    right_winding_numbers,
)
from popatlas.kernels.ragged import Rings, dense_ranks, expand_ranges, argsort_by_group

MAX_TOLERANCE = 1e-4

OverlayRule = Callable[[np.ndarray], np.ndarray]


def in_first_only(winding: np.ndarray) -> np.ndarray:
    """Difference rule: the union of the first operand minus the union of the second."""
    return (winding.real > 0) & (winding.imag <= 0)


def in_odd_number(winding: np.ndarray) -> np.ndarray:
    """Even-odd rule: points enclosed an odd number of times by the first operand, regardless of orientation."""
    return winding.real % 2 == 1


def intersection_areas(first: Rings, second: Rings, n_cells: int) -> np.ndarray:
    """Compute the intersection area of the two operands in each cell.

    Vertical lines through all vertices and crossings split a cell into trapezoids that are entirely inside or
    outside. Trapezoids thinner than the tolerance are ignored, so a shared border yields exactly zero.
    """
    edges = Edges.of(
        first.simplified_outside(*second.boxes(n_cells)),
        second.simplified_outside(*first.boxes(n_cells)),
    )
    a, b, cell, weight = edges = edges.only(edges.a.real != edges.b.real).eastward()
    events = [(cell, a.real), (cell, b.real)]
    for i, j in close_pairs(a, b, cell):
        i, _, point = find_crossing_points(edges, i, j)
        events.append((cell[i], point.real))
    event_cell, event_x = map(np.concatenate, zip(*events))
    line_idx = dense_ranks(event_cell, event_x)
    line_x = np.zeros(len(event_x))
    line_x[line_idx] = event_x
    edge, slab = expand_ranges(line_idx[: len(a)], line_idx[len(a) : 2 * len(a)])

    width = np.diff(line_x)
    slope = (b - a).imag / (b - a).real
    mid_y = a.imag[edge] + (line_x[slab] - a.real[edge] + width[slab] / 2) * slope[edge]
    order = argsort_by_group(slab, mid_y)
    winding = np.cumsum(weight[edge[order]])
    lower = np.flatnonzero((winding.real > 0) & (winding.imag > 0))
    lower, upper = order[lower], order[lower + 1]
    height = mid_y[upper] - mid_y[lower]
    slab = slab[lower]
    slope_factor = 1 + np.minimum(abs(slope[edge[lower]]), abs(slope[edge[upper]]))
    exceeds_tolerance = (height > TOLERANCE * slope_factor) & (width[slab] > TOLERANCE)
    return np.bincount(
        cell[edge[lower]], exceeds_tolerance * height * width[slab], n_cells
    ).astype(float)


def find_cells_with_interior_lines(lines: Rings, areas: Rings) -> np.ndarray:
    """Return the cells in which any point of ``lines`` (zero-area rings) lies strictly inside ``areas``."""
    edges = Edges.of(lines, areas)
    n_line_edges = len(lines.points)
    point, start, end, source = split_at_intersections(edges)
    is_line = source < n_line_edges
    test_points = np.concatenate(
        [lines.points, (point[start[is_line]] + point[end[is_line]]) / 2]
    )
    cell = np.concatenate([edges.cell[:n_line_edges], edges.cell[source[is_line]]])
    return cell[DistanceField(Edges.of(areas)).signed(test_points, cell) > TOLERANCE]


def outlines(
    edges: Edges,
    low: np.ndarray,
    high: np.ndarray,
    rule: OverlayRule,
    tolerance: float = TOLERANCE,
) -> Iterator[tuple[int, list[complex]]]:
    """Yield the boundary paths of the overlay result as (cell, vertices), with the interior on the left.

    ``low`` and ``high`` are the cell corners. Segments along a cell's border are omitted, so each path is
    either a closed simple ring or runs from border to border and continues in the neighbouring cell.
    """
    point, start, end, cell = _select_boundary_edges(edges, rule, tolerance)

    # Vertices roughly one tolerance apart can leave an outline open. Retry with a coarser tolerance to merge them.
    unbalanced = np.bincount(start, minlength=len(point)) != np.bincount(
        end, minlength=len(point)
    )
    if len(retry_cells := cell[unbalanced[start]]):
        if tolerance > MAX_TOLERANCE:
            raise ArithmeticError(
                f"An outline does not close at {point[unbalanced][0]}"
            )
        yield from outlines(
            edges.only(np.isin(edges.cell, retry_cells)),
            low,
            high,
            rule,
            10 * tolerance,
        )
        start, end, cell = [
            column[~np.isin(cell, retry_cells)] for column in (start, end, cell)
        ]

    a, b = point[start], point[end]
    on_border = np.zeros(len(a), bool)
    for corner in (low[cell], high[cell]):
        on_border |= (a.real == corner.real) & (b.real == corner.real) | (
            a.imag == corner.imag
        ) & (b.imag == corner.imag)
    successor = _find_successor_edges(start, end, b - a)

    # Trace open paths first: they start where a border segment ends. All remaining edges belong to closed rings.
    start_edges = [*successor[on_border].tolist(), *range(len(a))]
    successor = successor.tolist()
    visited = on_border.tolist()
    end_points = b.tolist()
    for start_edge in start_edges:
        if not visited[start_edge]:
            walk, edge = [complex(a[start_edge])], start_edge
            while not visited[edge]:
                visited[edge] = True
                walk.append(end_points[edge])
                edge = successor[edge]
            yield from (
                (cell[start_edge], path) for path in split_walk_into_rings(walk)
            )


def find_invalid_shapes(rings: Rings, shape_of_polygon: np.ndarray) -> np.ndarray:
    """Return the multipolygons that violate the Simple Features rules; ``rings`` holds their oriented polygons."""
    polygon_edges = Edges.of(rings)
    point, start, end, source = split_at_intersections(
        polygon_edges._replace(cell=shape_of_polygon[polygon_edges.cell])
    )
    ring = rings.ring_of_point()[source]
    polygon = polygon_edges.cell[source]
    n_rings = len(rings.sizes)

    is_invalid_edge = _is_duplicate(ring * len(point) + start) | _is_duplicate(
        _undirected_edge_keys(start, end, len(point))
    )
    for group in (polygon, shape_of_polygon[polygon]):
        is_invalid_edge |= (
            right_winding_numbers(
                Edges(point[start], point[end], group, polygon_edges.weight[source])
            )
            != 0
        )

    # A cycle of touching rings disconnects the polygon's interior.
    nodes, node_idx = np.unique(polygon * len(point) + start, return_inverse=True)
    component = label_components(ring, n_rings + node_idx, n_rings + len(nodes))
    has_cycle = np.bincount(component[ring], minlength=n_rings) >= np.bincount(
        component, minlength=n_rings
    )
    is_invalid_ring = has_cycle[component[:n_rings]] | (
        np.bincount(ring, minlength=n_rings) < 3
    )
    is_invalid_ring[ring[is_invalid_edge]] = True
    return shape_of_polygon[rings.shape[is_invalid_ring]]


def _select_boundary_edges(
    edges: Edges, rule: OverlayRule, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Return the node coordinates and (start, end, cell) of the segments with the result on their left side only."""
    point, start, end, source = split_at_intersections(edges, tolerance)

    # Merge coincident segments and sum their signed weights, so shared borders cancel out.
    _, first_idx, inverse = np.unique(
        _undirected_edge_keys(start, end, len(point)),
        return_index=True,
        return_inverse=True,
    )
    weight = np.zeros(len(first_idx), complex)
    np.add.at(
        weight,
        inverse,
        np.where(start == start[first_idx][inverse], 1, -1) * edges.weight[source],
    )
    first_idx = first_idx[weight != 0]
    weight = weight[weight != 0]
    start = start[first_idx]
    end = end[first_idx]
    cell = edges.cell[source[first_idx]]

    winding = right_winding_numbers(Edges(point[start], point[end], cell, weight))
    on_left = rule(winding + weight)
    is_boundary = on_left != rule(winding)
    return (
        point,
        np.where(on_left, start, end)[is_boundary],
        np.where(on_left, end, start)[is_boundary],
        cell[is_boundary],
    )


def _find_successor_edges(
    start: np.ndarray, end: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Choose each edge's successor so that areas touching at a point keep separate outlines."""
    out_angle = np.angle(direction)
    in_angle = np.angle(0 - direction)
    outgoing = np.lexsort((out_angle, start))
    incoming = np.lexsort((in_angle, end))
    node = start[outgoing]
    first = np.searchsorted(node, node)
    stop = np.searchsorted(node, node, "right")
    shift = in_angle[incoming[first]] < out_angle[outgoing[first]]
    successor = np.empty_like(outgoing)
    successor[incoming] = outgoing[
        first + (np.arange(len(node)) - first - shift) % (stop - first)
    ]
    return successor


def _undirected_edge_keys(
    start: np.ndarray, end: np.ndarray, n_nodes: int
) -> np.ndarray:
    return np.minimum(start, end) * n_nodes + np.maximum(start, end)


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
