"""Incremental rendering of the styled map as web tiles.

A tile's ``signature`` is the sum of the hashes of all features that may appear on it. It is computed from bounding
boxes alone, without clipping or rasterising any geometry. Tiles with an unchanged signature need no re-rendering.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from popatlas.functions import style
from popatlas.functions.geometry import BBOX_COLUMNS, polygon_box
from popatlas.functions.projection import MERCATOR_HALF_EXTENT
from popatlas.functions.sql import double
from popatlas.functions.tiles import (
    PIXEL_SIZE_M,
    TILE_PIXELS,
    explode_zooms,
    tile_size_metres,
)
from popatlas.kernels.ragged import take_with_columns
from popatlas.kernels.raster import png_file
from popatlas.operators import raster
from popatlas.operators.batches import map_batches
from popatlas.operators.density import select_top_rows
from popatlas.operators.grouping import aggregate, union_by_name
from popatlas.operators.images import line_stretches, placed_labels
from popatlas.operators.maps import area_pieces
from popatlas.operators.raster import PALETTE, canvas_of, palette_number
from popatlas.operators.windows import shapes_in_windows, tile_ranges, with_tile_window
from popatlas.runtime import stage

TILE_KEY = ["z", "x", "y"]
TILE_PATH_EXPR = "concat(z, '/', x, '/', y, '.png') AS path"

# ``pixels`` holds compressed palette indices. ``pixels`` and ``colours`` exclude labels; ``png`` includes them.
TILE_IMAGE_SCHEMA = "pixels binary, colours array<struct<colour:string,n_pixels:bigint,position_sum:bigint>>, png binary"

# Minimum zoom level at which outlines and regular labels are rendered.
DETAIL_ZOOM = int(
    2 * MERCATOR_HALF_EXTENT / (TILE_PIXELS * PIXEL_SIZE_M * style.DETAIL_MAX_SCALE)
).bit_length()

_IS_LINE_VISIBLE = f"max_scale IS NULL OR z >= {DETAIL_ZOOM}"
_ROUNDING_TOLERANCE_PX = 0.001
_BLANK_PIXELS = np.zeros((TILE_PIXELS, TILE_PIXELS), np.uint8)

BLANK_PNG = png_file(_BLANK_PIXELS, PALETTE)


class Scene(NamedTuple):
    """Rendering inputs for ascending zoom levels, with the ``signature`` of each potentially non-empty tile."""

    zooms: Sequence[int]
    breaks: Sequence[float]
    polygons: DataFrame
    lines: DataFrame
    labels: DataFrame
    signatures: DataFrame


def build_scene(
    density: DataFrame, lines: DataFrame, zooms: Sequence[int], breaks: Sequence[float]
) -> Scene:
    """Assign the areas, lines and labels of a staged density table to tiles. Labels are selected once per zoom."""
    polygons = select_top_rows(density)
    signature_expr = (
        f"xxhash64({style.density_fill(breaks)}, way_area, osm_id, way) AS signature"
    )
    areas = polygons.selectExpr(signature_expr, *polygon_box())
    segments = line_stretches(polygons, lines).selectExpr(
        "xxhash64(colour, way) AS signature", "max_scale", *BBOX_COLUMNS
    )
    base_signatures = stage(
        _sum_tile_signatures(
            _assign_to_tiles(areas, zooms), _assign_lines_to_tiles(segments, zooms)
        )
    )

    image_exprs = "struct(z, x, y) AS image", "false AS framed", "string(z) AS sheet"
    canvases = with_tile_window(base_signatures).selectExpr(
        *image_exprs, "scale_denominator", canvas_of(), *BBOX_COLUMNS
    )
    labels = placed_labels(
        canvases, density, detail=zooms[-1] >= DETAIL_ZOOM
    ).selectExpr("image.*", "stacking", "label", "marker", "way")
    signatures = _sum_tile_signatures(
        base_signatures,
        labels.selectExpr(*TILE_KEY, "xxhash64(label, marker, way) AS signature"),
    )
    return Scene(zooms, breaks, polygons, lines, labels, signatures)


def draw(scene: Scene, tiles: DataFrame) -> DataFrame:
    """Render the staged ``tiles``, adding the ``TILE_IMAGE_SCHEMA`` columns (null if all white apart from labels).

    Tiles are joined onto the geometries, so each geometry is shuffled once however many zoom levels show it.
    """
    padded_bbox = (
        f"{bound} {sign} pixel_m AS {bound}"
        for bound, sign in zip(BBOX_COLUMNS, "--++")
    )
    blank_marks = with_tile_window(tiles).selectExpr(
        *tiles.columns, canvas_of(), "0 AS colour", "0L AS strip"
    )
    canvases = with_tile_window(tiles).selectExpr(*TILE_KEY, canvas_of(), *padded_bbox)
    mark_columns = [*TILE_KEY, "canvas", "stacking", "colour"]

    pieces = shapes_in_windows(canvases, area_pieces(scene.polygons, scene.breaks))
    fills = raster.fill_marks(
        pieces.filter(raster.covers_a_pixel("other_", _ROUNDING_TOLERANCE_PX)).select(
            *mark_columns, "rings"
        )
    )
    segments = shapes_in_windows(
        canvases, line_stretches(scene.polygons, scene.lines)
    ).filter(_IS_LINE_VISIBLE)
    strokes = raster.stroke_marks(segments.select(*mark_columns, "way"), round_pen=True)
    labels = with_tile_window(scene.labels.join(tiles, TILE_KEY, "semi")).selectExpr(
        *scene.labels.columns, canvas_of()
    )

    # Labels use a separate layer below the tile's pixel rows, so one pass yields the tile with and without them.
    marks = union_by_name([blank_marks, fills, strokes, raster.text_marks(labels)])
    z_order = ["stacking", "colour"]
    passthrough_columns = tiles.drop(*TILE_KEY).columns
    return raster.paint(
        marks,
        TILE_KEY,
        z_order,
        _encode_tile,
        TILE_IMAGE_SCHEMA,
        carried=passthrough_columns,
        text_apart=True,
    ).drop("strip")


def diff_tile_pixels(tiles: DataFrame) -> DataFrame:
    """Return change statistics for tiles whose ``old_pixels`` and ``pixels`` differ, treating null as all white."""
    pixel_columns = ["old_pixels", "pixels"]

    def diff_batch(batch):
        pairs = zip(
            *(
                map(_decompress_pixels, batch[column].to_pylist())
                for column in pixel_columns
            )
        )
        changed_positions = (np.flatnonzero(old != new) for old, new in pairs)
        counts, sums = np.array(
            [(len(positions), positions.sum()) for positions in changed_positions]
        ).T.copy()
        yield take_with_columns(
            batch,
            np.arange(batch.num_rows),
            pixel_columns,
            n_changed=counts,
            position_sum=sums,
        )

    change_expr = "CASE WHEN old_pixels IS NULL THEN 'added' WHEN pixels IS NULL THEN 'removed' ELSE 'redrawn' END AS change"
    candidates = tiles.filter("NOT old_pixels <=> pixels").selectExpr(
        *TILE_KEY, TILE_PATH_EXPR, change_expr, *pixel_columns
    )
    return map_batches(
        candidates, diff_batch, pixel_columns, "n_changed bigint, position_sum bigint"
    ).filter("n_changed > 0")


def _assign_to_tiles(
    features: DataFrame,
    zooms: Sequence[int],
    buffer_px: float = 0,
    visibility_filter: str = "true",
) -> DataFrame:
    """Explode each buffered bounding box into the tiles it overlaps, at zooms where it covers a pixel centre."""
    pixel_size = f"({tile_size_metres()} / {TILE_PIXELS})"
    margin = f"{double(buffer_px + _ROUNDING_TOLERANCE_PX)} * {pixel_size}"
    padded_bbox = (
        f"{bound} {sign} {margin} AS {bound}"
        for bound, sign in zip(BBOX_COLUMNS, "--++")
    )
    covers_pixel_centre = " AND ".join(
        f"ceil({axis}min / {pixel_size} - 0.5D) <= {axis}max / {pixel_size} - 0.5D"
        for axis in "xy"
    )
    bboxes = (
        features.selectExpr("*", explode_zooms(zooms))
        .filter(visibility_filter)
        .selectExpr(f"* EXCEPT ({', '.join(BBOX_COLUMNS)})", *padded_bbox)
    )
    return tile_ranges(bboxes.filter(covers_pixel_centre), deepest_zoom=zooms[-1])


def _assign_lines_to_tiles(segments: DataFrame, zooms: Sequence[int]) -> DataFrame:
    return _assign_to_tiles(segments, zooms, 0.5, _IS_LINE_VISIBLE).drop("max_scale")


def _sum_tile_signatures(*dfs: DataFrame) -> DataFrame:
    signatures = union_by_name(
        df.selectExpr(*TILE_KEY, "CAST(signature AS DECIMAL(38, 0)) AS signature")
        for df in dfs
    )
    return aggregate(signatures, TILE_KEY, "sum(signature) AS signature")


def _encode_tile(sheets: np.ndarray, _: dict) -> dict:
    base_layer, label_layer = np.vsplit(sheets, 2)
    base_layer[base_layer == palette_number(style.BACKGROUND_FILL)] = 0
    if not base_layer.any():
        return {}
    counts, sums = _compute_colour_totals(base_layer.ravel())
    return {
        "pixels": zlib.compress(base_layer, 1),
        "colours": [
            (PALETTE[colour], int(counts[colour]), int(sums[colour]))
            for colour in np.flatnonzero(counts)
        ],
        "png": png_file(np.where(label_layer, label_layer, base_layer), PALETTE),
    }


def _compute_colour_totals(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pixel count and position sum of each colour, using run-length encoding."""
    run_start = np.concatenate([[0], np.flatnonzero(pixels[1:] != pixels[:-1]) + 1])
    run_length = np.diff(run_start, append=len(pixels))
    return np.bincount(pixels[run_start], run_length), np.bincount(
        pixels[run_start], run_length * (2 * run_start + run_length - 1) // 2
    )


def _decompress_pixels(pixels: bytes | None) -> np.ndarray:
    return (
        _BLANK_PIXELS.ravel()
        if pixels is None
        else np.frombuffer(zlib.decompress(pixels), np.uint8)
    )
