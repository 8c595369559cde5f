"""Line simplification and pole-of-inaccessibility search for polygons."""

import numpy as np

from popatlas.kernels.crossings import DistanceField, Edges, point_to_segment_distance
from popatlas.kernels.ragged import Rings, expand_ranges, batch_slices

SQUARES_PER_BATCH = 1024
# A polygon is a sliver if perimeter**2 > SLIVER_RATIO * edge count * area.
SLIVER_RATIO = 100
RESOLUTION_M = 1e-8

_QUADRANTS = np.array([1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j])


def find_farthest_vertices(
    points: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the vertex farthest from the chord between consecutive kept vertices, and return each run's max distance.

    The result is independent of line direction, so adjacent polygons simplify a shared border identically.
    """
    starts = np.flatnonzero(keep_mask)
    run_idx = np.cumsum(keep_mask) - 1
    a = points[starts]
    b = points[np.append(starts[1:], starts[-1])]
    distance = np.where(
        keep_mask,
        0,
        point_to_segment_distance(
            points, np.minimum(a, b)[run_idx], np.maximum(a, b)[run_idx]
        ),
    )
    max_distance = np.maximum.reduceat(distance, starts)[run_idx]
    is_max = (distance == max_distance) & ~keep_mask
    return (
        is_max
        & (
            points
            == np.minimum.reduceat(np.where(is_max, points, np.inf), starts)[run_idx]
        ),
        max_distance,
    )


def douglas_peucker(
    points: np.ndarray, pinned: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the vertices to keep in concatenated lines. The endpoints of each line must be pinned."""
    keep_mask = pinned.copy()
    active = np.arange(len(points))
    while not keep_mask[active].all():
        is_farthest, max_distance = find_farthest_vertices(
            points[active], keep_mask[active]
        )
        exceeds_tolerance = max_distance > tolerance
        keep_mask[active[is_farthest & exceeds_tolerance]] = True
        active = active[exceeds_tolerance | np.roll(exceeds_tolerance, 1)]
    return keep_mask


def find_corners_to_pin(
    points: np.ndarray, ring_idx: np.ndarray, pinned: np.ndarray
) -> np.ndarray:
    """Return the additional points to pin so that each closed ring keeps at least three corners."""
    keep_mask = pinned.copy()
    starts = np.flatnonzero(np.diff(ring_idx, prepend=-1))
    for _ in range(2):
        is_farthest, max_distance = find_farthest_vertices(points, keep_mask)
        is_farthest &= (
            max_distance == np.maximum.reduceat(max_distance, starts)[ring_idx]
        )
        keep_mask |= is_farthest & (np.bincount(ring_idx[keep_mask]) < 4)[ring_idx]
    return points[keep_mask & ~pinned]


def find_poles_of_inaccessibility(
    rings: Rings, seeds: np.ndarray, accuracy: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find a point in each polygon whose clearance is at least ``accuracy`` times the maximum clearance.

    ``seeds`` must lie inside the polygons. A quadtree search subdivides each square while it could still contain
    a sufficiently better point. Slivers would need squares along their entire length, so they use a separate search.
    """
    edges = Edges.of(rings)
    shape_idx = np.arange(len(seeds))
    distance_field = DistanceField(edges)
    poles = seeds.copy()
    clearance = distance_field.signed(seeds, shape_idx)
    low, high = rings.boxes(len(seeds))
    is_outer = np.diff(rings.shape, prepend=-1) != 0
    area = np.bincount(
        rings.shape, np.abs(rings.signed_areas()) * np.where(is_outer, 1, -1)
    )
    is_sliver = (
        np.bincount(edges.cell, np.abs(edges.b - edges.a)) ** 2
        > SLIVER_RATIO * np.bincount(edges.cell) * area
    )
    for i in np.flatnonzero(is_sliver):
        sliver_edges = edges.only(edges.cell == i)
        offset, clearance[i] = _find_sliver_pole(
            sliver_edges.a - seeds[i], sliver_edges.b - seeds[i], clearance[i], accuracy
        )
        poles[i] += offset
    low = low[~is_sliver]
    high = high[~is_sliver]
    shape_idx = shape_idx[~is_sliver]
    pending = (
        [
            (
                (low + high) / 2,
                np.maximum((high - low).real, (high - low).imag) / 2,
                shape_idx,
            )
        ]
        if len(shape_idx)
        else []
    )
    while pending:
        centre, half_side, shape_idx = pending.pop()
        centre = (centre[:, None] + half_side[:, None] / 2 * _QUADRANTS).ravel()
        half_side = half_side.repeat(4) / 2
        shape_idx = shape_idx.repeat(4)
        distance = distance_field.signed(centre, shape_idx)
        np.maximum.at(clearance, shape_idx, distance)
        is_best = distance == clearance[shape_idx]
        poles[shape_idx[is_best]] = centre[is_best]

        candidates = np.flatnonzero(
            accuracy * (distance + half_side * np.sqrt(2)) > clearance[shape_idx]
        )
        # Batch squares by their rank within their polygon, so its result is independent of the other polygons.
        batch_ids = (
            np.arange(len(candidates))
            - np.searchsorted(shape_idx[candidates], shape_idx[candidates])
        ) // SQUARES_PER_BATCH
        for batch in (
            candidates[batch_ids == batch_id] for batch_id in np.unique(batch_ids)
        ):
            pending.append((centre[batch], half_side[batch], shape_idx[batch]))
    return poles, clearance


def _find_sliver_pole(
    a: np.ndarray, b: np.ndarray, clearance: float, accuracy: float
) -> tuple[complex, float]:
    """Search for a point with more clearance than the origin by bisecting trapezoids that tile the polygon.

    The mean distance to two edges is an upper bound on the clearance. It is convex, so its maximum is at a corner.
    Between opposite sides of a strip, the bound is tight regardless of the strip's length.
    """
    pole = 0j
    pending = [_decompose_into_trapezoids(a, b)]
    while pending:
        cells = pending.pop()
        for batch in batch_slices(np.full(len(cells), len(a)), 20 * SQUARES_PER_BATCH):
            corners = cells[batch]
            centre_dist = point_to_segment_distance(corners.mean(axis=1)[:, None], a, b)
            if (centre_clearance := centre_dist.min(axis=1)).max() > clearance:
                pole = corners[centre_clearance.argmax()].mean()
                clearance = centre_clearance.max()
            corner_dist = point_to_segment_distance(corners[:, :, None], a, b)
            nearest_edge_dist = np.take_along_axis(
                corner_dist, centre_dist.argmin(axis=1)[:, None, None], axis=2
            )
            upper_bound = (corner_dist + nearest_edge_dist).max(axis=1).min(axis=1) / 2
            if len(
                candidates := corners[accuracy * upper_bound > clearance + RESOLUTION_M]
            ):
                pending.append(_bisect_quadrilaterals(candidates))
    return pole, clearance


def _decompose_into_trapezoids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Split a polygon horizontally at every vertex and return the four corners of each trapezoid."""
    y_levels = np.unique(a.imag)
    edge, slab = expand_ranges(
        *(
            np.searchsorted(y_levels, ufunc(a.imag, b.imag))
            for ufunc in (np.minimum, np.maximum)
        )
    )
    start, direction = a[edge], (b - a)[edge]
    low, high = (
        start + (y_levels[slab + side] - start.imag) / direction.imag * direction
        for side in (0, 1)
    )
    west, east = np.lexsort(((low + high).real, slab)).reshape(-1, 2).T
    return np.stack([low[west], low[east], high[east], high[west]], axis=1)


def _bisect_quadrilaterals(corners: np.ndarray) -> np.ndarray:
    """Split each quadrilateral at the midpoints of its longest side and the opposite side."""
    longest_side = np.abs(np.roll(corners, -1, axis=1) - corners).argmax(axis=1)
    p, q, r, s = np.take_along_axis(
        corners, (longest_side[:, None] + np.arange(4)) % 4, axis=1
    ).T
    return np.hstack(
        [[p, (p + q) / 2, (r + s) / 2, s], [(p + q) / 2, q, r, (r + s) / 2]]
    ).T
