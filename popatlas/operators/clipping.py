"""Clipping polygons into pieces, by grid cell or by vertex count.

A piece is a ``rings`` column of closed rings with the interior on their left. When clipping splits a
shape into several parts, they stay connected by zero-width strips along the clip line.
"""

import numpy as np
from pyspark.sql import DataFrame

from popatlas.functions.geometry import ROUNDING_TOLERANCE, orient_polygon, polygon_box
from popatlas.kernels import clipping
from popatlas.kernels.ragged import Rings, take_with_columns
from popatlas.operators.batches import map_batches
from popatlas.runtime import repartition_if_small, get_task_count
from popatlas.schemas import POLYGON

MAX_PIECE_VERTICES = 64
BLOCK_CELLS = 128

# Offset the subdivision grid from whole metres so that no mapped point lies on a clip line.
_SUBDIVISION_ORIGIN = complex(np.pi, np.pi)


def polygons_to_pieces(polygons: DataFrame) -> DataFrame:
    """Convert each polygon ``way`` into a single piece."""
    return polygons.selectExpr("* EXCEPT (way)", f"{orient_polygon()} AS rings")


def cut(pieces: DataFrame, origin: complex = 0j, max_vertices: int = 0) -> DataFrame:
    """Clip pieces to a grid of each row's ``cell_size``, stopping early once a piece is within ``max_vertices``.

    Adds the cell indices ``cell_x`` and ``cell_y``, counted east and north from ``origin``, and the area ``piece_m2``.
    """
    dropped_columns = ["rings", "cell_x", "cell_y", "piece_m2"]

    def clip_batch(batch):
        input_rings = Rings.from_arrow(batch["rings"])
        for source_rows, cell, rings in clipping.cut(
            input_rings, batch["cell_size"].to_numpy(), origin, max_vertices
        ):
            yield take_with_columns(
                batch,
                source_rows,
                dropped_columns,
                rings=rings.to_arrow(len(source_rows)),
                cell_x=cell[:, 0].copy(),
                cell_y=cell[:, 1].copy(),
                piece_m2=np.bincount(rings.shape, rings.signed_areas()),
            )

    return map_batches(
        pieces,
        clip_batch,
        dropped_columns,
        f"rings {POLYGON}, cell_x bigint, cell_y bigint, piece_m2 double",
    )


def subdivide(pieces: DataFrame, max_vertices: int = MAX_PIECE_VERTICES) -> DataFrame:
    """Subdivide pieces by vertex count and add bounding boxes, so that joins shuffle only the geometry they need."""
    subdivided = cut(
        pieces.selectExpr("*", "1D AS cell_size"), _SUBDIVISION_ORIGIN, max_vertices
    ).filter(f"piece_m2 >= {ROUNDING_TOLERANCE}")
    return subdivided.selectExpr(
        "* EXCEPT (cell_size, cell_x, cell_y, piece_m2)", *polygon_box("rings")
    )


def subdivide_polygons(polygons: DataFrame) -> DataFrame:
    """Subdivide each polygon ``way`` into small pieces; zero-area polygons produce no rows."""
    return subdivide(polygons_to_pieces(repartition_if_small(polygons)))


def clip_to_grid(
    polygons: DataFrame, cell_size: str, origin: complex = 0j
) -> DataFrame:
    """Clip polygons into one piece per grid cell; see ``cut`` for the output columns.

    Polygons are first clipped to blocks of cells and repartitioned, which spreads a large polygon across many tasks.
    """
    blocks = cut(
        polygons_to_pieces(polygons).selectExpr(
            "*", f"{cell_size} * {BLOCK_CELLS}D AS cell_size"
        ),
        origin,
    )
    repartitioned = blocks.repartition(get_task_count(polygons.sparkSession))
    return cut(
        repartitioned.selectExpr(
            "* EXCEPT (cell_size)", f"cell_size / {BLOCK_CELLS} AS cell_size"
        ),
        origin,
    )
