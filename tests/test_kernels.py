"""Property-based tests for the NumPy kernels, using a coarse grid so that edges often touch and overlap."""

import cmath
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from popatlas.kernels import clipping, overlay
from popatlas.kernels.chains import assemble_rings
from popatlas.kernels.crossings import TOLERANCE, Edges
from popatlas.kernels.ragged import Rings
from popatlas.operators.cells import CELL_BOUNDARY_OFFSET
from tests import brute_force, world

NAN_POINT = np.array([complex(np.nan, np.nan)])

vertex_strategy = st.tuples(st.integers(0, 6), st.integers(0, 6))
triangle_strategy = st.tuples(vertex_strategy, vertex_strategy, vertex_strategy).filter(
    lambda triangle: world.ring_area(world.ring(*triangle))
)
fast_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def as_rings(*shapes: list) -> Rings:
    return Rings.from_arrow(pa.array(shapes, world.SCHEMAS["map_polygons"]["way"]))


def signed_areas(paths: list[list[complex]]) -> list[float]:
    return sorted(
        as_rings(
            [[{"x": v.real, "y": v.imag} for v in path] for path in paths]
        ).signed_areas()
    )


def turned(triangle: tuple, angle: float) -> list[dict]:
    """Return the rotated triangle as an anticlockwise ring; rotation adds rounding error where shapes touch."""
    points = [complex(*vertex) * cmath.exp(1j * angle) for vertex in triangle]
    ring = world.ring(*((point.real, point.imag) for point in points))
    return ring if as_rings([ring]).signed_areas()[0] > 0 else ring[::-1]


@fast_settings
@given(
    st.lists(triangle_strategy, min_size=1, max_size=5),
    st.lists(triangle_strategy, max_size=3),
    st.sampled_from([0, 0.3]),
)
def test_overlay_matches_sweep_line_reference(first, second, angle):
    operands = [
        [turned(triangle, angle) for triangle in shapes] for shapes in (first, second)
    ]
    shapes = {
        (side, i): [ring]
        for side, rings in enumerate(operands)
        for i, ring in enumerate(rings)
    }
    areas = [
        ({side for side, _ in shape_keys}, area)
        for shape_keys, area in brute_force.compute_overlay_areas(shapes).items()
    ]
    edges = Edges.of(*map(as_rings, operands))

    intersection_area = sum(area for sides, area in areas if sides == {0, 1})
    assert overlay.intersection_areas(*map(as_rings, operands), 1)[0] == pytest.approx(
        intersection_area, abs=0.01
    )
    outline = [
        path
        for _, path in overlay.outlines(
            edges, NAN_POINT, NAN_POINT, overlay.in_first_only
        )
    ]
    assert all(
        path[0] == path[-1] and len(set(path)) == len(path) - 1 for path in outline
    )
    assert sum(signed_areas(outline)) == pytest.approx(
        sum(area for sides, area in areas if sides == {0}), abs=0.01
    )


@fast_settings
@given(
    st.lists(triangle_strategy, min_size=1, max_size=5),
    st.lists(triangle_strategy, max_size=3),
    st.sampled_from([0, 0.3, 1.1]),
)
@example(
    [((0, 0), (6, 0), (0, 6)), ((1, 0), (5, 0), (3, 1)), ((2, 0), (6, 0), (6, 6))],
    [],
    0.3,
)
def test_outlines_of_adjacent_cells_align_exactly(first, second, angle):
    operands = [
        [turned(triangle, angle) for triangle in shapes] for shapes in (first, second)
    ]
    cell_size = 2048.0
    origin = complex(CELL_BOUNDARY_OFFSET, CELL_BOUNDARY_OFFSET)
    pieces_by_cell = defaultdict(lambda: ([], []))
    for side, rings in enumerate(operands):
        for shape_indices, cells, pieces in clipping.cut(
            as_rings(rings), np.array([cell_size]), origin
        ):
            for cell, piece in zip(
                cells, pieces.to_arrow(len(shape_indices)).to_pylist()
            ):
                # Vary the order, since pieces can arrive at a cell in any order.
                pieces_by_cell[complex(*cell)][side].extend(
                    piece[:: 1 if cell.sum() % 2 else -1]
                )

    paths = []
    for cell, pieces in pieces_by_cell.items():
        cell_min, edges = np.array([origin + cell_size * cell]), Edges.of(
            *map(as_rings, pieces)
        )
        paths += [
            path
            for _, path in overlay.outlines(
                edges, cell_min, cell_min + cell_size * (1 + 1j), overlay.in_first_only
            )
        ]
    unclipped_outlines = overlay.outlines(
        Edges.of(*map(as_rings, operands)), NAN_POINT, NAN_POINT, overlay.in_first_only
    )
    assert signed_areas(assemble_rings(paths)) == pytest.approx(
        signed_areas([path for _, path in unclipped_outlines]), abs=0.01
    )


def test_outlines_close_with_vertex_jitter_near_tolerance():
    triangles = [
        ((0, 0), (4, 0), (4, 4)),
        ((0, 0), (4, 4), (0, 4)),
        ((1, 1), (3, 3), (0, 4)),
    ]
    rings = [turned(triangle, 0.3) for triangle in triangles * 2]
    rng = random.Random(0)
    for _ in range(60):
        jittered_rings = [
            [{axis: rng.gauss(v[axis], TOLERANCE) for axis in "xy"} for v in ring[:-1]]
            for ring in rings
        ]
        edges = Edges.of(as_rings([[*ring, ring[0]] for ring in jittered_rings]))
        outline = [
            path
            for _, path in overlay.outlines(
                edges, NAN_POINT, NAN_POINT, overlay.in_first_only
            )
        ]
        assert all(path[0] == path[-1] for path in outline)
        assert sum(signed_areas(outline)) == pytest.approx(16e6, abs=0.1)


@fast_settings
@given(
    st.lists(triangle_strategy, min_size=1, max_size=4),
    st.sampled_from([1000.0, 700.0, 1e6]),
)
def test_grid_subdivision_matches_per_cell_clipping(shapes, cell_size):
    polygons, actual = [[turned(triangle, 0)] for triangle in shapes], {}
    for shape_indices, cells, rings in clipping.cut(
        as_rings(*polygons), np.full(len(polygons), cell_size), 0j
    ):
        actual |= dict(
            zip(
                zip(shape_indices, *cells.T),
                np.bincount(rings.shape, rings.signed_areas()),
            )
        )
    expected = {
        (n, *cell): m2
        for n, polygon in enumerate(polygons)
        for cell, m2 in brute_force.compute_cell_areas(polygon, cell_size).items()
    }
    assert all(
        actual.get(key, 0) == pytest.approx(expected.get(key, 0), abs=1e-4)
        for key in actual | expected
    )
