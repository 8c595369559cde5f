"""Adaptive spatial partitioning that limits the number of vertices each task handles per cell."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popatlas.functions.geometry import point, polygon_box
from popatlas.functions.sql import double, let
from popatlas.kernels.ragged import Rings
from popatlas.operators.clipping import cut
from popatlas.operators.grouping import aggregate, union_by_name
from popatlas.runtime import checkpoint, stage, stage_and_count, get_task_count

CELL_KEY = ["cell_size", "cell_x", "cell_y"]
OPERAND_COLUMNS = ["rings", "other_rings"]

# Cell boundaries are offset from whole metres so that vertices rarely lie on them; any that do are nudged off.
CELL_BOUNDARY_OFFSET = 41475559 / 2**26
CELL_BOUNDARY_NUDGE = 1e-5
MAX_DIVISIONS = 256


class CellPartitioning(NamedTuple):
    """One row per key and cell with its ``rings`` and ``other_rings``, and whether any key was subdivided."""

    rows: DataFrame
    divided: bool


def partition_into_cells(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], max_vertices: int
) -> CellPartitioning:
    """Group the pieces of two tables by key and cell.

    Each key starts with one cell covering the whole plane. Each pass subdivides the cells that exceed
    ``max_vertices``, more finely the more vertices they hold, down to one metre. Cells without a piece from
    ``left`` are dropped.
    """
    cell_keys = [*keys, *CELL_KEY]
    pieces = left.selectExpr(*keys, "false AS other", "rings")
    if right is not None:
        pieces = pieces.union(right.selectExpr(*keys, "true AS other", "rings"))
    pieces = checkpoint(
        pieces.selectExpr(
            "*", "double('NaN') AS cell_size", "0L AS cell_x", "0L AS cell_y"
        )
    )

    completed = []
    while True:
        # A cell that is still oversized after one pass has clustered vertices, so use a finer grid.
        oversized_cells, n_oversized = stage_and_count(
            _find_oversized_cells(
                pieces, cell_keys, max_vertices, 16 if completed else 4
            )
        )
        if not n_oversized:
            break
        to_subdivide = _reduce_duplicate_pieces(
            pieces.join(oversized_cells, cell_keys), keys
        )
        if not completed:
            to_subdivide = _nudge_off_cell_boundaries(to_subdivide)
        completed.append(pieces.join(oversized_cells, cell_keys, "anti"))
        pieces = stage(
            cut(to_subdivide, complex(CELL_BOUNDARY_OFFSET, CELL_BOUNDARY_OFFSET)).drop(
                "piece_m2"
            )
        )

    cells = aggregate(
        union_by_name([*completed, pieces]).repartition(
            get_task_count(pieces.sparkSession), *cell_keys
        ),
        cell_keys,
        "flatten(collect_list(if(other, NULL, rings))) AS rings",
        "flatten(collect_list(if(other, rings, NULL))) AS other_rings",
    )
    return CellPartitioning(cells.filter("size(rings) > 0"), divided=bool(completed))


def get_operand_rings(batch: pa.RecordBatch) -> list[Rings]:
    """Return the rings of both operands, with each row as one shape."""
    return [Rings.from_arrow(batch[name]) for name in OPERAND_COLUMNS]


def get_cell_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the south-west and north-east corner of each row's cell; NaN for the whole plane."""
    size, x, y = (batch[name].to_numpy() for name in CELL_KEY)
    south_west = (CELL_BOUNDARY_OFFSET + x * size) + 1j * (
        CELL_BOUNDARY_OFFSET + y * size
    )
    return south_west, south_west + size * (1 + 1j)


def remove_cut_vertices(vertices: str) -> str:
    """Return SQL that removes the vertices added to an open ring at cell boundaries and restores nudged ones."""
    prev_vertex = "path[pmod(i - 1, size(path))]"
    next_vertex = "path[(i + 1) % size(path)]"
    dx = f"({next_vertex}.x - {prev_vertex}.x)"
    dy = f"({next_vertex}.y - {prev_vertex}.y)"
    is_collinear = f"abs({dx} * (v.y - {prev_vertex}.y) - {dy} * (v.x - {prev_vertex}.x)) <= 1E-6D * hypot({dx}, {dy})"
    retained_vertices = f"filter(path, (v, i) -> NOT (({_is_on_cell_boundary('v.x')} OR {_is_on_cell_boundary('v.y')}) AND {is_collinear}))"
    boundaries = {
        v: f"floor({v}) + {double(CELL_BOUNDARY_OFFSET)}" for v in ("v.x", "v.y")
    }
    x, y = (
        f"if({v} = {boundary} + {double(CELL_BOUNDARY_NUDGE)}, {boundary}, {v})"
        for v, boundary in boundaries.items()
    )
    return let("path", vertices, f"transform({retained_vertices}, v -> {point(x, y)})")


def _is_on_cell_boundary(coordinate: str) -> str:
    return f"{coordinate} - floor({coordinate}) = {double(CELL_BOUNDARY_OFFSET)}"


def _find_oversized_cells(
    pieces: DataFrame, cell_keys: list[str], max_vertices: int, refinement_factor: int
) -> DataFrame:
    cell_stats = aggregate(
        pieces.selectExpr(
            *cell_keys, "size(flatten(rings)) AS vertices", *polygon_box("rings")
        ),
        cell_keys,
        "sum(vertices) AS vertices",
        "greatest(max(xmax) - min(xmin), max(ymax) - min(ymin), 1D) AS extent",
    )
    divisions = (
        f"least({refinement_factor} * sqrt(vertices / {max_vertices}), {MAX_DIVISIONS})"
    )
    finer_size = f"pow(2, greatest(ceil(log2(extent / {divisions})), 0)) AS finer_size"
    return cell_stats.filter(
        f"vertices > {max_vertices} AND cell_size != 1"
    ).selectExpr(*cell_keys, finer_size)


def _reduce_duplicate_pieces(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce duplicate pieces to one or two copies, preserving parity, since subdividing cannot separate them."""
    columns = [*keys, "other", "finer_size AS cell_size", "rings"]
    piece_counts = aggregate(pieces, columns, "count(*) AS copies")
    return piece_counts.selectExpr(
        "*", "explode(sequence(1, 2 - copies % 2)) AS copy"
    ).drop("copies", "copy")


def _nudge_off_cell_boundaries(pieces: DataFrame) -> DataFrame:
    x, y = (
        f"if({_is_on_cell_boundary(v)}, {v} + {double(CELL_BOUNDARY_NUDGE)}, {v})"
        for v in ("v.x", "v.y")
    )
    nudged_rings = (
        f"transform(rings, ring -> transform(ring, v -> {point(x, y)})) AS rings"
    )
    return pieces.selectExpr("* EXCEPT (rings)", nudged_rings)
