"""Jobs that export results as PNG and GeoJSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import orient_polygon
from popatlas.functions.projection import mercator_to_lat, mercator_to_lon
from popatlas.functions.style import ATTRIBUTION, CLASS_BREAKS, density_fill
from popatlas.operators import layers
from popatlas.operators.density import DENSITY_COLUMNS
from popatlas.operators.images import map_images, tile_windows
from popatlas.operators.windows import DEFAULT_VIEW, View, with_window
from popatlas.plans.rendering import PYRAMID_ZOOMS
from popatlas.runtime import repartition_if_small, stage
from popatlas.sources.density import read_density
from popatlas.sources.files import write_files
from popatlas.sources.store import Store
from popatlas.sources.tables import read_table


def export_map_png(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    view: View = DEFAULT_VIEW,
    breaks: Sequence[float] = CLASS_BREAKS,
    attribution: str = ATTRIBUTION,
    mask_country: str | None = None,
) -> DataFrame:
    """Render a map with borders, density extreme markers, legend and attribution, and save it as a PNG file.

    ``view`` is longitude, latitude, zoom, width, height and scale. Each run creates a new directory under
    ``map_png`` and writes the exact text and pixel position of each label to ``map_file_labels``.
    """
    image_exprs = "'map' AS image", "'map' AS sheet", "true AS framed"
    viewport = with_window(
        spark.range(1).selectExpr(*image_exprs, *View(*view).columns())
    )
    mask = (
        layers.mask(read_table(spark, source, "map_polygons"), mask_country)
        if mask_country
        else None
    )
    density = read_density(spark, source)
    lines = read_table(spark, source, "map_lines")
    image, labels = map_images(viewport, density, lines, mask, breaks, attribution)
    files = image.selectExpr(
        "concat(image, '.png') AS file_name", "width", "height", "png AS content"
    )
    store = Store(spark, output)
    written_files = write_files(files, store.new_artifact("map_png"))
    return store.replace_all({"map_files": written_files, "map_file_labels": labels})[
        "map_files"
    ]


def export_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zooms: Sequence[int] = PYRAMID_ZOOMS,
    breaks: Sequence[float] = CLASS_BREAKS,
    mask_country: str | None = None,
) -> DataFrame:
    """Save every tile that contains a boundary as <z>/<x>/<y>.png, the XYZ layout web maps load from static hosts.

    Each run creates a new directory under ``tiles`` and writes the exact text and pixel position of each label
    to ``tile_labels``.
    """
    mask = (
        layers.mask(read_table(spark, source, "map_polygons"), mask_country)
        if mask_country
        else None
    )
    density = stage(read_density(spark, source))
    lines = read_table(spark, source, "map_lines")
    images, labels = map_images(
        tile_windows(density, zooms), density, lines, mask, breaks, ATTRIBUTION
    )
    files = images.selectExpr(
        "concat(replace(image, 'tile/'), '.png') AS file_name", "png AS content"
    )
    store = Store(spark, output)
    written_files = write_files(files, store.new_artifact("tiles"))
    return store.replace_all({"tile_files": written_files, "tile_labels": labels})[
        "tile_files"
    ]


def export_geojson(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    breaks: Sequence[float] = CLASS_BREAKS,
) -> DataFrame:
    """Write the density table as newline-delimited GeoJSON for desktop GIS and web maps.

    Coordinates are longitude and latitude and outer rings are anticlockwise, as required by RFC 7946. Each run
    creates a new directory under ``density_geojson``. Returns the written lines, one per feature.
    """
    coordinates_expr = f"transform(ring, v -> array({mercator_to_lon('v.x')}, {mercator_to_lat('v.y')}))"
    geometry_expr = f"struct('Polygon' AS type, transform({orient_polygon()}, ring -> {coordinates_expr}) AS coordinates) AS geometry"
    density = read_density(
        spark,
        source,
        lambda polygons: repartition_if_small(polygons).selectExpr(
            "* EXCEPT (way)", geometry_expr
        ),
    )

    property_columns = ", ".join(
        column for column in DENSITY_COLUMNS if column != "way"
    )
    properties_expr = (
        f"struct({property_columns}, {density_fill(breaks)} AS fill) AS properties"
    )
    output_dir = Store(spark, output).new_artifact("density_geojson")
    feature_expr = f"to_json(struct('Feature' AS type, {properties_expr}, geometry), map('ignoreNullFields', 'false'))"
    density.selectExpr(feature_expr).write.text(output_dir)
    return spark.read.text(output_dir).toDF("feature")
