"""Polygon overlap areas and containment joins.

Polygons are subdivided into small pieces, the pieces are joined on their bounding boxes, and the per-pair results
are aggregated. This avoids replicating a country's border to each municipality, and no task compares more than
two pieces at a time.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from popatlas.functions.geometry import (
    orient_polygon,
    polygon_area,
    polygon_box,
    bbox_ring,
)
from popatlas.kernels import overlay
from popatlas.kernels.ragged import Rings, list_parent_indices
from popatlas.operators.batches import map_batches
from popatlas.operators.cells import (
    OPERAND_COLUMNS,
    partition_into_cells,
    get_operand_rings,
)
from popatlas.operators.clipping import (
    polygons_to_pieces,
    subdivide_polygons,
    subdivide,
)
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import (
    BOTH_BOXES,
    BOXES_OVERLAP,
    GridLevels,
    join_intersecting_boxes,
)
from popatlas.runtime import checkpoint, repartition_if_small, stage

MAX_CELL_VERTICES = 4_000

# Comparing bounding boxes is cheaper than shuffling geometry, so use large cells to limit piece replication.
PIECE_GRIDS = GridLevels((2048, 16384, 131072), 1.5)

_EXTENT = f"struct({', '.join(polygon_box())})"


def find_candidate_piece_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join subdivided pieces whose bounding boxes overlap; the right geometry is returned as ``other_rings``."""
    renamed_right = right.withColumnRenamed("rings", "other_rings")
    return (
        join_intersecting_boxes(left, renamed_right, on, PIECE_GRIDS)
        .filter(BOXES_OVERLAP)
        .drop(*BOTH_BOXES)
    )


def compute_overlap_areas(pairs: DataFrame) -> DataFrame:
    """Replace the two geometries of each pair with their intersection area, ``area_m2``."""

    def process_batch(batch):
        areas = overlay.intersection_areas(*get_operand_rings(batch), batch.num_rows)
        yield batch.drop_columns(OPERAND_COLUMNS).append_column("area_m2", areas)

    return map_batches(pairs, process_batch, OPERAND_COLUMNS, "area_m2 double")


def subdivide_with_ids(polygons: DataFrame) -> DataFrame:
    """Subdivide polygons into pieces with a unique ``piece_id``, as required by ``compute_covered_areas``."""
    return checkpoint(
        subdivide_polygons(polygons).selectExpr(
            "*", "monotonically_increasing_id() AS piece_id"
        )
    )


def compute_covered_areas(
    pieces: DataFrame,
    pairs: DataFrame,
    key: str,
    cell_vertices: int = MAX_CELL_VERTICES,
) -> DataFrame:
    """Return ``covered_m2`` per ``key``: the total area of ``pieces`` covered by the union of their matches in ``pairs``."""
    keys = [key, "piece_id"]
    cells = partition_into_cells(
        pieces, pairs.selectExpr(*keys, "other_rings AS rings"), keys, cell_vertices
    )
    return aggregate(
        compute_overlap_areas(cells.rows), [key], "sum(area_m2) AS covered_m2"
    )


def join_polygons_within(
    inner: DataFrame,
    outer: DataFrame,
    condition: str = "true",
    *,
    flat_too: bool = False,
) -> DataFrame:
    """Join each inner polygon to the outer polygons that fully cover it.

    Shared edges and identical shapes match; polygons that cover a hole or span a concavity do not. An inner
    polygon must lie within the outer's bounding box and not overlap its complement in that box, which has pieces
    only along the border. Zero-area inner polygons are included only if ``flat_too`` is set. Returns the columns
    of both sides except ``way``; these must be non-null and uniquely identify the polygons, and ``condition`` may
    reference them.
    """
    inner_key, outer_key = (
        [column for column in df.columns if column != "way"] for df in (inner, outer)
    )
    pair_key = inner_key + outer_key
    complement = checkpoint(
        _build_complement_pieces(outer).selectExpr("*", "size(rings) > 0 AS at_border")
    )
    inner = inner.selectExpr(
        "*", f"{_EXTENT} AS guest", f"{polygon_area()} = 0 AS flat"
    )
    candidate_filter = f"""({condition}) AND guest.xmin >= host.xmin AND guest.xmax <= host.xmax
        AND guest.ymin >= host.ymin AND guest.ymax <= host.ymax"""
    inner_boxes = inner.filter(f"{flat_too} OR NOT flat").selectExpr(
        *inner_key, "guest", "guest.*"
    )
    box_matches = join_intersecting_boxes(
        inner_boxes, complement.drop("rings"), grids=PIECE_GRIDS
    ).filter(candidate_filter)
    candidates = stage(aggregate(box_matches, pair_key, "any(at_border) AS at_border"))

    # Only polygons whose bounding box intersects a complement piece need subdividing and an exact test.
    near_border = inner.join(
        candidates.filter("at_border").select(inner_key), inner_key, "semi"
    )
    inner_pieces = subdivide(polygons_to_pieces(near_border.drop("flat"))).selectExpr(
        "*", "false AS flat"
    )
    if flat_too:
        inner_pieces = inner_pieces.unionByName(
            near_border.filter("flat").selectExpr(
                "* EXCEPT (way)", "way AS rings", *polygon_box()
            )
        )
    pairs = (
        find_candidate_piece_pairs(inner_pieces, complement.filter("at_border"))
        .filter(candidate_filter)
        .select(*pair_key, "flat", *OPERAND_COLUMNS)
    )
    outside_flags = map_batches(
        pairs, _flag_outside_pieces, ["flat", *OPERAND_COLUMNS], "strays boolean"
    )
    outside_flags = outside_flags.unionByName(
        candidates.selectExpr(*pair_key, "false AS strays")
    )
    return (
        aggregate(outside_flags, pair_key, "any(strays) AS strays")
        .filter("NOT strays")
        .drop("strays")
    )


def with_validity(shapes: DataFrame) -> DataFrame:
    """Add ``valid``: whether a row's ``polygons`` form a valid Simple Features geometry. Rings must be closed."""

    def process_batch(batch):
        polygons = batch["directed"]
        is_valid = np.ones(batch.num_rows, bool)
        is_valid[
            overlay.find_invalid_shapes(
                Rings.from_arrow(polygons.flatten()), list_parent_indices(polygons)
            )
        ] = False
        yield batch.drop_columns(["directed"]).append_column("valid", is_valid)

    oriented = shapes.selectExpr(
        "*", f"transform(polygons, polygon -> {orient_polygon('polygon')}) AS directed"
    )
    return map_batches(oriented, process_batch, ["directed"], "valid boolean")


def _build_complement_pieces(polygons: DataFrame) -> DataFrame:
    """Return the pieces of each polygon's complement within its bounding box, plus an empty piece spanning the box.

    The empty piece provides a join match for interior polygons, which intersect no other piece.
    """
    frame_ring = bbox_ring(
        "host.xmin - 1", "host.ymin - 1", "host.xmax + 1", "host.ymax + 1"
    )
    framed = polygons.selectExpr("*", f"{_EXTENT} AS host").selectExpr(
        "*", f"array({frame_ring}) AS frame"
    )
    complement_expr = (
        f"concat(frame, transform({orient_polygon()}, ring -> reverse(ring))) AS rings"
    )
    return subdivide(
        repartition_if_small(framed).selectExpr(
            "* EXCEPT (way, frame)", complement_expr
        )
    ).unionByName(
        framed.selectExpr(
            "* EXCEPT (way, frame)",
            "slice(frame, 1, 0) AS rings",
            *polygon_box("frame"),
        )
    )


def _flag_outside_pieces(batch):
    is_outside = (
        overlay.intersection_areas(*get_operand_rings(batch), batch.num_rows) > 0
    )
    zero_area_indices = np.flatnonzero(batch["flat"].to_numpy(zero_copy_only=False))
    lines, complement_rings = get_operand_rings(batch.take(zero_area_indices))
    if len(lines.points):
        is_outside[
            zero_area_indices[
                overlay.find_cells_with_interior_lines(lines, complement_rings)
            ]
        ] = True
    yield batch.drop_columns(["flat", *OPERAND_COLUMNS]).append_column(
        "strays", is_outside
    )
