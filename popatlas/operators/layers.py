"""Map layers and the legend as DataFrames, with their geometry, style and draw order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions import style
from popatlas.functions.geometry import (
    BBOX_COLUMNS,
    interior_point,
    line_box,
    point_box,
    polygon_box,
    bbox_ring,
)
from popatlas.functions.projection import mercator_x, mercator_y
from popatlas.operators.clipping import polygons_to_pieces
from popatlas.operators.density import (
    COUNTRY,
    filter_admin_features,
    filter_country_polygons,
)
from popatlas.operators.grouping import aggregate, union_by_name, with_draw_rank
from popatlas.operators.overlay import combine
from popatlas.runtime import checkpoint, create_local_table, repartition_if_small

# The mask covers longitude and latitude up to these limits.
MASK_LONGITUDE, MASK_LATITUDE = 180, 80

_ROW_KEY = ("polygon_id", "population")


def filter_known_rows(density: DataFrame) -> DataFrame:
    """Keep the rows with a non-null density."""
    return density.filter("population_per_km2 IS NOT NULL")


def filter_flagged_rows(density: DataFrame) -> DataFrame:
    """Keep the rows of the boundaries flagged as having the minimum or maximum density."""
    return density.filter("flags IN ('min', 'max')")


def get_unknown_shapes(density: DataFrame) -> DataFrame:
    """Return the polygons with a null density, deduplicated by geometry, ``way_area`` and name."""
    unknown_rows = density.filter("population_per_km2 IS NULL")
    return aggregate(
        unknown_rows,
        ["name", "way_area", "way"],
        "min(polygon_id) AS polygon_id",
        "int(count(*)) AS n_merged",
    )


def filter_national_borders(lines: DataFrame) -> DataFrame:
    """Keep the ways that are national borders; the outlines of relations would draw them a second time."""
    return filter_admin_features(lines, [COUNTRY]).filter("osm_id > 0")


def unknown(density: DataFrame) -> DataFrame:
    """Build the orange layer of shapes with an unknown density."""
    fill = f"'{style.UNKNOWN_FILL}' AS fill"
    return with_draw_rank(get_unknown_shapes(density)).selectExpr(
        "polygon_id",
        "name",
        "way_area",
        "n_merged",
        fill,
        "draw_rank",
        "way",
        *polygon_box(),
    )


def choropleth(
    density: DataFrame, breaks: Sequence[float] = style.CLASS_BREAKS
) -> DataFrame:
    """Build the green choropleth layer of polygons with a known density."""
    class_id = f"{style.density_class(breaks)} AS class_id"
    fill = f"{style.density_fill(breaks)} AS fill"
    return with_draw_rank(filter_known_rows(density)).selectExpr(
        *_ROW_KEY,
        "name",
        "way_area",
        "population_per_km2",
        class_id,
        fill,
        "draw_rank",
        "way",
        *polygon_box(),
    )


def outlines(density: DataFrame) -> DataFrame:
    """Build the layer of white outlines around polygons with a known density."""
    stroke = f"'{style.OUTLINE_STROKE}' AS stroke"
    return with_draw_rank(filter_known_rows(density)).selectExpr(
        *_ROW_KEY, stroke, "draw_rank", "way", *polygon_box()
    )


def borders(lines: DataFrame) -> DataFrame:
    """Make the layer of red national borders."""
    stroke = f"'{style.BORDER_STROKE}' AS stroke"
    return filter_national_borders(lines).selectExpr(
        "line_id", "osm_id", stroke, "way", *line_box()
    )


def mask(polygons: DataFrame, country: str) -> DataFrame:
    """Build a mask covering everything outside ``country``; the result is empty if the country is not found."""
    country_polygons = filter_country_polygons(polygons, country).select("name", "way")
    west = mercator_x(f"-{MASK_LONGITUDE}")
    east = mercator_x(f"{MASK_LONGITUDE}")
    south = mercator_y(f"-{MASK_LATITUDE}")
    north = mercator_y(f"{MASK_LATITUDE}")
    world_extent = (
        country_polygons.select("name")
        .distinct()
        .selectExpr("name", f"array({bbox_ring(west, south, east, north)}) AS rings")
    )
    complement = combine(
        world_extent, ["name"], polygons_to_pieces(country_polygons), sliver_m2=0
    )
    return complement.selectExpr(
        f"'{style.BACKGROUND_FILL}' AS fill", "way", *polygon_box()
    )


def label_points(polygons: DataFrame) -> DataFrame:
    """Replace each polygon ``way`` with an interior point, or null if it has zero area."""
    return repartition_if_small(polygons).selectExpr(
        "* EXCEPT (way)", f"{interior_point()} AS way"
    )


def boxes(polygons: DataFrame) -> DataFrame:
    """Replace each polygon ``way`` with its bounding box columns."""
    return polygons.selectExpr("* EXCEPT (way)", *polygon_box())


def extreme_labels(density: DataFrame) -> DataFrame:
    """Build the layer of markers and labels for the boundaries with the minimum and maximum density."""
    label = f"{style.label_text(style.DENSITY_UNIT)} AS label"
    ranked = with_draw_rank(checkpoint(label_points(filter_flagged_rows(density))))
    return ranked.selectExpr(
        *_ROW_KEY,
        "flags",
        label,
        "true AS marker",
        "way.*",
        "draw_rank",
        "way",
        *point_box(),
    )


def labels(density_points: DataFrame) -> DataFrame:
    """Build the label layer from density rows already converted to points by ``label_points``."""
    label = f"{style.label_text()} AS label"
    return with_draw_rank(density_points).selectExpr(
        *_ROW_KEY, label, "way.*", "draw_rank", "way", *point_box()
    )


def legend(
    density: DataFrame, breaks: Sequence[float] = style.CLASS_BREAKS
) -> DataFrame:
    """Return every legend class, including empty ones, with its row and boundary counts."""
    return _with_class_counts(
        _build_legend_classes(density.sparkSession, breaks), density, [], breaks
    )


def build_legends(
    density: DataFrame, maps: DataFrame, breaks: Sequence[float] = style.CLASS_BREAKS
) -> DataFrame:
    """Return a ``legend`` for each row of ``maps``, whose columns are the join keys to ``density``."""
    classes = (
        _build_legend_classes(density.sparkSession, breaks)
        .selectExpr("collect_list(struct(*))")
        .scalar()
    )
    entries = maps.withColumn("classes", classes).selectExpr(
        *maps.columns, "inline(classes)"
    )
    return _with_class_counts(entries, density, maps.columns, breaks)


def count_features_by_box(density: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the rows of each enabled layer per distinct bounding box, as ``n_<layer>``.

    ``density`` must have both the polygon and its bounding box columns. Labels are counted under their polygon's box.
    """
    layer_flags = [
        get_unknown_shapes(density).selectExpr(*polygon_box(), "true AS `unknown`"),
        borders(lines).selectExpr(*BBOX_COLUMNS, "true AS borders"),
        density.selectExpr(
            *BBOX_COLUMNS,
            "population_per_km2 IS NOT NULL AS choropleth",
            "population_per_km2 IS NOT NULL AS outlines",
            "flags IS NOT NULL AS extreme_labels",
            "true AS labels",
        ),
    ]
    count_exprs = (
        f"count_if(`{layer.name}`) AS n_{layer.name}"
        for layer in style.LAYERS
        if layer.enabled
    )
    return aggregate(union_by_name(layer_flags), BBOX_COLUMNS, *count_exprs)


def _build_legend_classes(spark: SparkSession, breaks: Sequence[float]) -> DataFrame:
    schema = "class_id int, fill string, lo double, hi double, caption string"
    return create_local_table(spark, style.build_legend_entries(breaks), schema)


def _with_class_counts(
    classes: DataFrame, density: DataFrame, keys: Sequence[str], breaks: Sequence[float]
) -> DataFrame:
    class_counts = aggregate(
        density,
        [*keys, f"{style.density_fill(breaks)} AS fill"],
        "count(*) AS n_rows",
        "count(DISTINCT osm_id) AS n_boundaries",
    )
    count_columns = ["n_rows", "n_boundaries"]
    return (
        classes.join(class_counts, [*keys, "fill"], "left")
        .fillna(0, count_columns)
        .select(*classes.columns, *count_columns)
    )
