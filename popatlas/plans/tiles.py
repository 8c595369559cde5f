"""Jobs that select the features a renderer needs for each tile or viewport request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import BBOX_COLUMNS, SLIVER_AREA_M2, polygon_box
from popatlas.functions.projection import MERCATOR_HALF_EXTENT
from popatlas.functions.sql import literal
from popatlas.functions.style import LAYERS
from popatlas.functions.tiles import (
    METATILE_SIZE,
    validate_zooms,
    explode_zooms,
    tile_size_metres,
)
from popatlas.operators import layers, windows
from popatlas.operators.clipping import clip_to_grid
from popatlas.operators.joins import CONTAINS_OTHER_BOX, join_lookup
from popatlas.runtime import run_in_parallel, repartition_if_small, stage
from popatlas.sources.density import read_density, read_top_rows
from popatlas.sources.store import Store
from popatlas.sources.tables import read_table


def build_tile_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zooms: Sequence[int] = tuple(range(13)),
    metatile: int = METATILE_SIZE,
) -> DataFrame:
    """Assign polygons and border lines to the tiles and metatiles that their bounding boxes intersect.

    The index is partitioned by zoom; a run overwrites only the given ``zooms`` and returns the whole index.
    """
    zooms = validate_zooms(zooms)
    polygons = read_top_rows(spark, source, layers.boxes)
    lines = layers.borders(read_table(spark, source, "map_lines"))
    features = polygons.selectExpr(
        "'polygon' AS kind", "polygon_id AS feature_id", *BBOX_COLUMNS
    ).union(lines.selectExpr("'line' AS kind", "line_id AS feature_id", *BBOX_COLUMNS))
    metatile_exprs = (
        f"int({axis} DIV {int(metatile)}) AS meta_{axis}" for axis in "xy"
    )
    index = windows.in_tiles(features, zooms).selectExpr("*", *metatile_exprs)
    return Store(spark, output).replace_zooms("tile_index", index, zooms)


def clip_to_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zooms: Sequence[int] = (7, 12),
) -> DataFrame:
    """Clip polygons to tile bounds, so that each tile stores only its own part of a large geometry."""
    zooms = validate_zooms(zooms)
    polygons = repartition_if_small(read_top_rows(spark, source)).selectExpr(
        "polygon_id", "way", explode_zooms(zooms)
    )
    pieces = clip_to_grid(
        polygons,
        tile_size_metres(),
        origin=complex(-MERCATOR_HALF_EXTENT, MERCATOR_HALF_EXTENT),
    )
    clipped = pieces.filter(f"piece_m2 > {SLIVER_AREA_M2}").selectExpr(
        "polygon_id",
        "z",
        "int(cell_x) AS x",
        "int(-1 - cell_y) AS y",
        "piece_m2 AS area_m2",
        "rings AS way",
    )
    return (
        Store(spark, output).replace_zooms("tile_polygons", clipped, zooms).drop("way")
    )


def viewport_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join each viewport request to the polygons whose bounding box intersects the viewport.

    ``whole`` is true if the viewport fully contains the bounding box. A request with no match yields one row with
    null feature columns; invalid requests are written to ``rejected_viewports``.
    """
    requests = read_table(spark, source, "viewports").distinct()
    polygons, _ = run_in_parallel(
        spark,
        lambda: read_top_rows(spark, source, layers.boxes),
        lambda: Store(spark, output).replace(
            "rejected_viewports", windows.invalid_requests(requests)
        ),
    )
    viewports = windows.with_window(windows.valid_requests(requests)).select(
        "viewport_id", *BBOX_COLUMNS
    )
    pairs = windows.features_in_windows(viewports, polygons)
    matched = stage(
        pairs.selectExpr(
            "viewport_id", "polygon_id", "osm_id", f"{CONTAINS_OTHER_BOX} AS whole"
        )
    )
    unmatched = viewports.select("viewport_id").join(
        matched.select("viewport_id").distinct(), "viewport_id", "anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def viewport_layers(spark: SparkSession, source: str) -> DataFrame:
    """Compute each viewport's bounding box, scale, visible layers and feature count per layer."""
    density = read_density(
        spark, source, lambda polygons: polygons.selectExpr("*", *polygon_box())
    )
    features = layers.count_features_by_box(
        density, read_table(spark, source, "map_lines")
    )
    viewports = windows.with_window(
        windows.valid_requests(read_table(spark, source, "viewports").distinct())
    )
    counts = windows.sum_in_windows(
        viewports.select(*BBOX_COLUMNS).distinct(), features
    )

    layer_exprs = [
        f"{layer.number}, int({literal(layer.max_scale)}), n_{layer.name}"
        for layer in LAYERS
        if layer.enabled
    ]
    return (
        join_lookup(viewports, counts, list(BBOX_COLUMNS), "left")
        .selectExpr(
            "*",
            f"stack({len(layer_exprs)}, {', '.join(layer_exprs)}) AS (layer_no, max_scale, n_features)",
        )
        .filter("max_scale IS NULL OR scale_denominator < max_scale")
        .selectExpr(
            "viewport_id",
            "layer_no",
            "scale_denominator",
            *BBOX_COLUMNS,
            "coalesce(n_features, 0) AS n_features",
        )
    )
