"""Topology-preserving simplification and label placement for polygons."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popatlas.functions.geometry import interior_point
from popatlas.functions.sql import drop_first, drop_last, let, dedupe_consecutive
from popatlas.kernels.generalise import (
    find_corners_to_pin,
    douglas_peucker,
    find_poles_of_inaccessibility,
)
from popatlas.kernels.ragged import (
    Rings,
    expand_ranges,
    list_lengths,
    build_list_array,
    list_parent_indices,
    complex_to_points,
    points_to_complex,
    take_with_columns,
)
from popatlas.operators.batches import map_batches
from popatlas.operators.grouping import aggregate
from popatlas.runtime import repartition_if_small, stage

SIMPLIFY_TOLERANCE_M = 150.0
POLE_ACCURACY = 0.951

_RING_KEY = ["polygon_id", "ring_no"]


def simplify_rings(
    polygons: DataFrame, tolerance_m: float = SIMPLIFY_TOLERANCE_M
) -> DataFrame:
    """Return each polygon ``ring`` with ``kept``, the indices of the vertices retained by simplification.

    Vertices are grouped by coordinates to find the junctions where borders merge or split. Junctions and ring
    start points are pinned. Between pins, rings that share a border have the same vertices and are simplified
    identically, so no gaps appear. Rings with fewer than three pins get extra pins, which also apply to
    adjacent rings.
    """
    rings = polygons.selectExpr("polygon_id", "posexplode(way) AS (ring_no, ring)")
    pins = stage(_find_junctions(rings))
    underpinned_rings = _with_pinned_vertices(rings, pins).filter("size(pins) < 3")
    corners = stage(
        map_batches(
            underpinned_rings,
            _find_pinned_corners,
            underpinned_rings.columns,
            "x double, y double",
        ).distinct()
    )

    def simplify_batch(batch):
        points = points_to_complex(batch["ring"].flatten())
        ring_idx, vertex_idx = expand_ranges(
            np.zeros(batch.num_rows, int), list_lengths(batch["ring"])
        )
        retained = douglas_peucker(
            points,
            np.isin(points, points_to_complex(batch["pins"].flatten())),
            tolerance_m,
        )
        indices_per_ring = build_list_array(
            np.bincount(ring_idx[retained]), vertex_idx[retained].astype(np.int32)
        )
        yield batch.drop_columns(["pins"]).append_column("kept", indices_per_ring)

    return map_batches(
        _with_pinned_vertices(rings, pins.union(corners)),
        simplify_batch,
        ["pins"],
        "kept array<int>",
    )


def with_poles_of_inaccessibility(
    polygons: DataFrame, accuracy: float = POLE_ACCURACY
) -> DataFrame:
    """Replace ``way`` with the interior point ``x, y`` farthest from its rings, and that distance as ``clearance_m``.

    Zero-area polygons are dropped.
    """

    def compute_poles(batch):
        batch = batch.filter(batch["seed"].is_valid())
        if batch.num_rows:
            poles, clearances = find_poles_of_inaccessibility(
                Rings.from_arrow(batch["way"]),
                points_to_complex(batch["seed"]),
                accuracy,
            )
            columns = {
                "x": poles.real.copy(),
                "y": poles.imag.copy(),
                "clearance_m": clearances,
            }
            yield take_with_columns(
                batch, np.arange(batch.num_rows), ["way", "seed"], **columns
            )

    seeded = repartition_if_small(polygons).selectExpr(
        "*", f"{interior_point()} AS seed"
    )
    return map_batches(
        seeded, compute_poles, ["way", "seed"], "x double, y double, clearance_m double"
    )


def _find_junctions(rings: DataFrame) -> DataFrame:
    """Find the vertices where a ring starts or reverses, or whose two neighbours differ between occurrences."""
    triples = f"arrays_zip(path, concat(slice(path, 1, 1), {drop_last('path')}), {drop_first('path')})"
    vertices = rings.selectExpr(
        f"inline({let('path', dedupe_consecutive('ring'), triples)}) AS (v, before, after)"
    )
    neighbour_hash = "xxhash64(least(before, after), greatest(before, after))"
    pinned_expr = f"any(after IS NULL OR before = after) OR min({neighbour_hash}) != max({neighbour_hash}) AS pinned"
    return (
        aggregate(vertices, ["v.x AS x", "v.y AS y"], pinned_expr)
        .filter("pinned")
        .select("x", "y")
    )


def _find_pinned_corners(batch):
    points = points_to_complex(batch["ring"].flatten())
    corners = find_corners_to_pin(
        points,
        list_parent_indices(batch["ring"]),
        np.isin(points, points_to_complex(batch["pins"].flatten())),
    )
    yield pa.RecordBatch.from_struct_array(complex_to_points(corners))


def _with_pinned_vertices(rings: DataFrame, pins: DataFrame) -> DataFrame:
    pinned_vertices = rings.selectExpr(*_RING_KEY, "inline(ring)").join(
        pins, ["x", "y"], "semi"
    )
    return rings.join(
        aggregate(pinned_vertices, _RING_KEY, "collect_set(struct(x, y)) AS pins"),
        _RING_KEY,
    )
