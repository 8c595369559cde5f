"""Jobs that publish and refresh static map tiles, which a web map can load without a tile server."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from popatlas.functions.style import CLASS_BREAKS
from popatlas.functions.tiles import validate_zooms
from popatlas.operators.density import (
    COUNTRY,
    filter_admin_features,
    stage_for_rendering,
)
from popatlas.operators.edits import FEATURE_KEY, apply_edits
from popatlas.operators.grouping import newest
from popatlas.operators.hierarchy import build_density_rows
from popatlas.operators.web_tiles import (
    DETAIL_ZOOM,
    TILE_PATH_EXPR,
    TILE_KEY,
    Scene,
    build_scene,
    diff_tile_pixels,
)
from popatlas.runtime import run_in_parallel, stage
from popatlas.sources.density import read_density, require_mergeable_rules
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features, read_table
from popatlas.sources.tile_set import TileSet

WEB_ZOOMS = tuple(range(DETAIL_ZOOM + 1))


def publish_web_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zooms: Sequence[int] = WEB_ZOOMS,
    breaks: Sequence[float] = CLASS_BREAKS,
) -> DataFrame:
    """Publish the styled map as web_tiles/<z>/<x>/<y>.png, described by the TileJSON file ``tiles.json``.

    Tiles show polygon fills, white outlines (from zoom 11) and red national borders; a line colours the pixels whose
    centre is within half a pixel of it. Blank tiles are not written. The remaining tiles also show the flagged
    extremes and, from zoom 11, labels. A rerun overwrites only the given zooms.
    Returns the pixel count and the sum of pixel positions per tile and colour, excluding labels.
    """
    tile_set = TileSet(Store(spark, output))
    scene = _load_imported_scene(spark, source, validate_zooms(zooms), breaks)
    tile_set.update(scene)
    tile_set.save()
    colour_stats = (
        tile_set.pictures()
        .filter(col("z").isin(scene.zooms))
        .selectExpr(*TILE_KEY, TILE_PATH_EXPR, "inline(colours)")
    )
    return colour_stats.select(*TILE_KEY, "colour", "path", "n_pixels", "position_sum")


def refresh_web_tiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all tag edits since the import to the published tiles, re-rendering only the affected ones.

    Reuses the zooms and class breaks of ``publish_web_tiles``; if no tiles exist, its default set is published first.
    Returns the tiles that were 'added', 'removed' or 'redrawn', with the number of recoloured pixels and the sum of
    their positions. Tiles on which only labels change are rewritten but not returned. Reapplying the same edits is a
    no-op.
    """
    tile_set = TileSet(Store(spark, output))
    rules = require_mergeable_rules(Store(spark, source))
    published_settings = tile_set.settings()
    zooms, breaks = published_settings or (WEB_ZOOMS, CLASS_BREAKS)

    def publish_if_missing() -> None:
        if published_settings is None:
            tile_set.update(_load_imported_scene(spark, source, zooms, breaks))

    def build_edited_scene() -> Scene:
        latest_edits = stage(
            newest(read_table(spark, source, "tag_edits"), FEATURE_KEY)
        )
        polygons, points = read_features(spark, source)
        boundaries = stage(
            filter_admin_features(
                apply_edits(polygons, "polygon", latest_edits), [COUNTRY, *rules.levels]
            )
        )
        density = build_density_rows(
            boundaries, apply_edits(points, "point", latest_edits), rules
        )
        return build_scene(
            stage_for_rendering(density),
            read_table(spark, source, "map_lines"),
            zooms,
            breaks,
        )

    _, scene = run_in_parallel(spark, publish_if_missing, build_edited_scene)
    redrawn_tiles = tile_set.update(scene)
    tile_set.save()
    return diff_tile_pixels(redrawn_tiles)


def _load_imported_scene(
    spark: SparkSession, source: str, zooms: Sequence[int], breaks: Sequence[float]
) -> Scene:
    density = stage_for_rendering(read_density(spark, source))
    return build_scene(density, read_table(spark, source, "map_lines"), zooms, breaks)
