"""The Mercator tile pyramid: 2^z by 2^z tiles at zoom z, indexed east and south from the top left."""

from collections.abc import Iterable

from popatlas.functions.projection import MERCATOR_HALF_EXTENT
from popatlas.functions.sql import double

TILE_PIXELS = 256
MAX_ZOOM = 22
METATILE_SIZE = 2

# Viewports use half the equator's length truncated to centimetres, and the standard pixel size of 0.28 mm.
VIEWPORT_HALF_EXTENT = 20037508.34
PIXEL_SIZE_M = 0.00028


def validate_zooms(zooms: Iterable[int]) -> list[int]:
    """Return the distinct zoom levels in ascending order; raise if there are none or any is out of range."""
    distinct_zooms = sorted(set(zooms))
    if not distinct_zooms or any(
        zoom not in range(MAX_ZOOM + 1) for zoom in distinct_zooms
    ):
        raise ValueError(
            f"Give one or more zooms from 0 to {MAX_ZOOM}, not {distinct_zooms}"
        )
    return [int(zoom) for zoom in distinct_zooms]


def explode_zooms(zooms: Iterable[int]) -> str:
    """Generate one row per zoom level, in column ``z``."""
    return f"explode(array({', '.join(map(str, validate_zooms(zooms)))})) AS z"


def tile_x(x: str, zoom: str = "z") -> str:
    """Return the tile column for a Mercator x coordinate, clamped to the world bounds."""
    return _tile_index(f"{x} + {double(MERCATOR_HALF_EXTENT)}", zoom)


def tile_y(y: str, zoom: str = "z") -> str:
    """Return the tile row for a Mercator y coordinate, clamped to the world bounds."""
    return _tile_index(f"{double(MERCATOR_HALF_EXTENT)} - {y}", zoom)


def tile_size_metres(zoom: str = "z") -> str:
    """Return the side length of a tile in Mercator metres."""
    return f"({double(2 * MERCATOR_HALF_EXTENT)} / shiftleft(1, {zoom}))"


def metres_per_pixel(zoom: str = "zoom") -> str:
    """Return the viewport resolution at a zoom level."""
    return f"({double(2 * VIEWPORT_HALF_EXTENT)} / shiftleft({TILE_PIXELS}L, {zoom}))"


def _tile_index(offset: str, zoom: str) -> str:
    n_tiles = f"shiftleft(1, {zoom})"
    return f"CAST(greatest(0, least({n_tiles} - 1, floor(({offset}) / {double(2 * MERCATOR_HALF_EXTENT)} * {n_tiles}))) AS INT)"
