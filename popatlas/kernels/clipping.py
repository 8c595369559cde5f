"""Clip a batch of shapes to a square grid by repeated bisection."""

from collections.abc import Iterator

import numpy as np

from popatlas.kernels.ragged import Rings

MAX_BATCH_VERTICES = 200_000

# Added to cell indices to make them non-negative, so they can be compared bitwise.
_CELL_INDEX_BIAS = 2**40


def cut(
    rings: Rings, cell_size: np.ndarray, origin: complex, max_vertices: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray, Rings]]:
    """Bisect shapes until each piece lies in a single cell or has at most ``max_vertices`` vertices.

    ``cell_size`` has one value per shape. Yields batches of pieces as (source shape indices, cell indices, rings).
    Coarser grid lines are always used first, so an edge shared by two shapes is split at identical points.
    """
    min_cells = np.zeros((len(cell_size), 2), np.int64)
    stack = [
        (rings, np.arange(len(cell_size)), min_cells, min_cells + 2 * _CELL_INDEX_BIAS)
    ]
    while stack:
        rings, source_ids, low, high = stack.pop()
        if not len(rings.sizes):
            continue
        nonempty, shape_ids = np.unique(rings.shape, return_inverse=True)
        rings, source_ids, low, high = (
            rings._replace(shape=shape_ids),
            source_ids[nonempty],
            low[nonempty],
            high[nonempty],
        )

        corners = [
            (corner - origin).view(float).reshape(-1, 2)
            for corner in rings.boxes(len(source_ids))
        ]
        low, high = [
            np.clip(
                np.floor(c / cell_size[source_ids, None]).astype(np.int64)
                + _CELL_INDEX_BIAS,
                low,
                high,
            )
            for c in corners
        ]

        done = (low == high).all(axis=1) | (
            np.bincount(shape_ids, rings.sizes) <= max_vertices
        )
        if done.any():
            done_rings = rings.only(done[shape_ids])
            yield source_ids[done], low[done] - _CELL_INDEX_BIAS, done_rings._replace(
                shape=(np.cumsum(done) - 1)[done_rings.shape]
            )
        if not done.all():
            stack += _bisect_shapes(
                rings.only(~done[shape_ids]),
                source_ids,
                low,
                high,
                cell_size[source_ids],
                origin,
            )


def _bisect_shapes(
    rings: Rings, source_ids, low, high, cell_size, origin: complex
) -> list[tuple]:
    """Split each shape at the coarsest grid line within its cell range."""
    grid_level = np.frexp(low ^ high)[1].astype(np.int64)
    axis = grid_level.argmax(axis=1)
    axis_idx = np.arange(len(axis)), axis
    shift = np.maximum(grid_level[axis_idx] - 1, 0)
    split_cell = high[axis_idx] >> shift << shift
    split_coord = (
        np.where(axis, origin.imag, origin.real)
        + (split_cell - _CELL_INDEX_BIAS) * cell_size
    )
    lower, upper = (
        _clip_to_half_plane(rings, axis, split_coord, side) for side in (-1, 1)
    )
    lower_high, upper_low = high.copy(), low.copy()
    lower_high[axis_idx], upper_low[axis_idx] = split_cell - 1, split_cell
    if len(rings.points) > MAX_BATCH_VERTICES:
        return [
            (lower, source_ids, low, lower_high),
            (upper, source_ids, upper_low, high),
        ]
    combined = Rings(
        *map(
            np.concatenate,
            zip(lower, upper._replace(shape=upper.shape + len(source_ids))),
        )
    )
    return [
        (
            combined,
            np.tile(source_ids, 2),
            np.vstack([low, upper_low]),
            np.vstack([lower_high, high]),
        )
    ]


def _clip_to_half_plane(
    rings: Rings, axis: np.ndarray, split_coord: np.ndarray, side: int
) -> Rings:
    """Clip each shape to one side of its split line (Sutherland and Hodgman, 1974)."""
    ring_ids = rings.ring_of_point()
    is_horizontal = axis[rings.shape][ring_ids] == 1
    line_coord = split_coord[rings.shape][ring_ids]
    a, b = rings.points, rings.following()
    dist_a, dist_b = (
        side * (np.where(is_horizontal, p.imag, p.real) - line_coord) for p in (a, b)
    )

    crosses = dist_a * dist_b < 0
    idx = np.flatnonzero(crosses)
    ascending = side * dist_a[idx] < 0
    start = np.where(ascending, a[idx], b[idx])
    end = np.where(ascending, b[idx], a[idx])
    t = np.abs(np.where(ascending, dist_a[idx], dist_b[idx])) / np.abs(
        dist_a[idx] - dist_b[idx]
    )
    intersection = start + t * (end - start)
    candidates = np.stack([a, a], axis=1)
    candidates[idx, 1] = np.where(
        is_horizontal[idx],
        intersection.real + 1j * line_coord[idx],
        line_coord[idx] + 1j * intersection.imag,
    )

    has_inside_vertex = np.bincount(ring_ids, dist_a > 0, len(rings.sizes)) > 0
    keep_idx = np.flatnonzero(
        np.stack([(dist_a >= 0) & has_inside_vertex[ring_ids], crosses], axis=1)
    )
    points = candidates.ravel()[keep_idx]
    ring_ids = ring_ids[keep_idx // 2]
    is_distinct = (np.diff(ring_ids, prepend=-1) != 0) | (points != np.roll(points, 1))
    sizes = np.bincount(ring_ids[is_distinct], minlength=len(rings.sizes))
    return Rings(points[is_distinct], sizes, rings.shape).only(sizes >= 3)
