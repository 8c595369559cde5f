"""Jobs that transform the density table into styled, ordered layer tables for rendering."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import BBOX_COLUMNS, line_length, ring_area
from popatlas.functions.sql import drop_first, literal, total
from popatlas.functions.style import CLASS_BREAKS, LAYERS, Layer
from popatlas.operators import layers
from popatlas.operators.declutter import DECLUTTER_ZOOM, label_boxes, with_shown
from popatlas.operators.density import DEFAULT_COUNTRY, DensityRules
from popatlas.operators.grouping import aggregate
from popatlas.runtime import run_in_parallel
from popatlas.sources.density import read_density, read_stored_rules, write_density
from popatlas.sources.store import Store
from popatlas.sources.tables import read_table

_log = logging.getLogger(__name__)


def publish_map_layers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
    breaks: Sequence[float] = CLASS_BREAKS,
) -> DataFrame:
    """Overwrite the legend and the seven layer tables, with geometry and bounding boxes, in a single commit.

    The input density table is written to the same store. Returns the rows of all layers, each with its
    layer's ``enabled`` flag and the scale denominator at which the layer becomes hidden.
    """
    store = Store(spark, output)
    rules = read_stored_rules(Store(spark, source)) or DensityRules()
    mask_df, density_df = run_in_parallel(
        spark,
        lambda: layers.mask(read_table(spark, source, "map_polygons"), country),
        lambda: write_density(store, source, rules, read_density(spark, source)),
    )
    tables = store.replace_all(
        {
            "layer_unknown": layers.unknown(density_df),
            "layer_choropleth": layers.choropleth(density_df, breaks),
            "layer_outlines": layers.outlines(density_df),
            "layer_borders": layers.borders(read_table(spark, source, "map_lines")),
            "layer_mask": mask_df,
            "layer_extreme_labels": layers.extreme_labels(density_df),
            "layer_labels": layers.labels(layers.label_points(density_df)),
            "legend": layers.legend(density_df, breaks),
        }
    )
    if tables["layer_mask"].isEmpty():
        _log.warning(
            "The mask is empty, as there is no country named %r; pass its name as `country`",
            country,
        )
    return reduce(
        DataFrame.union,
        (
            _select_layer_columns(layer, tables[f"layer_{layer.name}"])
            for layer in LAYERS
        ),
    )


def layer_unknown(spark: SparkSession, source: str) -> DataFrame:
    """Build the orange layer of distinct geometries with no known population."""
    return layers.unknown(read_density(spark, source)).drop("way", *BBOX_COLUMNS)


def layer_choropleth(
    spark: SparkSession, source: str, *, breaks: Sequence[float] = CLASS_BREAKS
) -> DataFrame:
    """Build the green choropleth layer, binning each polygon with a density into a colour class by ``breaks``."""
    return layers.choropleth(read_density(spark, source), breaks).drop(
        "way", *BBOX_COLUMNS
    )


def layer_outlines(spark: SparkSession, source: str) -> DataFrame:
    """Build the white outlines drawn at high zoom levels around polygons with a density, one row per ring."""
    rings = layers.outlines(read_density(spark, source)).selectExpr(
        "* EXCEPT (way)", "posexplode(way) AS (ring_no, ring)"
    )
    return rings.selectExpr(
        "polygon_id",
        "population",
        "ring_no",
        "size(ring) AS n_vertices",
        f"{line_length('ring')} AS length_m",
        "stroke",
        "draw_rank",
    )


def layer_borders(spark: SparkSession, source: str) -> DataFrame:
    """Make the red layer of national borders."""
    return layers.borders(read_table(spark, source, "map_lines")).selectExpr(
        "line_id",
        "osm_id",
        "size(way) AS n_vertices",
        f"{line_length()} AS length_m",
        *BBOX_COLUMNS,
        "stroke",
    )


def border_levels(spark: SparkSession, source: str) -> DataFrame:
    """Summarise border ways by level in drawing order, for maps that show more than national borders.

    Levels sort as text, descending. The ranking sees only the summary, one row per level.
    """
    ways = read_table(spark, source, "map_lines").filter(
        "boundary = 'administrative' AND osm_id > 0"
    )
    level_stats = aggregate(
        ways,
        ["admin_level"],
        "count(*) AS n_lines",
        f"sum({line_length()}) AS length_m",
    )
    return level_stats.selectExpr(
        "*", "row_number() OVER (ORDER BY admin_level DESC NULLS FIRST) AS draw_rank"
    )


def layer_mask(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Build and write the white mask that covers everything outside ``country``, including enclaves within it."""
    mask_df = Store(spark, output).replace(
        "layer_mask", layers.mask(read_table(spark, source, "map_polygons"), country)
    )
    holes_area_expr = total(
        f"transform({drop_first('way')}, hole -> {ring_area('hole')})"
    )
    return mask_df.selectExpr(
        f"{ring_area('way[0]')} AS outer_m2",
        "size(way) - 1 AS n_holes",
        f"{holes_area_expr} AS holes_m2",
        *BBOX_COLUMNS,
        "fill",
    )


def layer_extreme_labels(spark: SparkSession, source: str) -> DataFrame:
    """Place a marker and a label inside every polygon of the boundaries with the highest and lowest density."""
    return layers.extreme_labels(read_density(spark, source)).drop("way", *BBOX_COLUMNS)


def layer_labels(spark: SparkSession, source: str) -> DataFrame:
    """Place a label with name and density inside every polygon of the density table."""
    return layers.labels(read_density(spark, source, layers.label_points)).drop(
        "way", *BBOX_COLUMNS
    )


def declutter_labels(
    spark: SparkSession, source: str, *, zoom: int = DECLUTTER_ZOOM
) -> DataFrame:
    """Resolve label collisions globally, so that visible labels never overlap and are consistent across tiles."""
    labels = with_shown(
        label_boxes(read_density(spark, source, layers.label_points), zoom)
    )
    return labels.select("polygon_id", "population", "label", "x", "y", "shown")


def legend_table(
    spark: SparkSession, source: str, *, breaks: Sequence[float] = CLASS_BREAKS
) -> DataFrame:
    """Build the legend from the map's colour classes, with the distribution of the data across them."""
    return layers.legend(read_density(spark, source), breaks)


def _select_layer_columns(layer: Layer, df: DataFrame) -> DataFrame:
    def resolve_column(*candidates: str, default: str = "NULL") -> str:
        return next((name for name in candidates if name in df.columns), default)

    return df.selectExpr(
        f"{layer.number} AS layer_no",
        f"bigint({resolve_column('polygon_id', 'line_id')}) AS feature_id",
        f"int({resolve_column('population')}) AS population",
        f"string({resolve_column('fill', 'stroke')}) AS colour",
        f"string({resolve_column('label')}) AS label",
        f"{literal(layer.enabled)} AS enabled",
        f"int({literal(layer.max_scale)}) AS max_scale",
        f"bigint({resolve_column('draw_rank', default='1')}) AS draw_rank",
    )
