"""Jobs that index, reproject and generalise the stored geometry."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import (
    BBOX_COLUMNS,
    line_box,
    line_length,
    point_box,
    polygon_box,
    ring_area,
)
from popatlas.functions.projection import (
    EUROPE_CENTRE,
    mercator_to_lat,
    mercator_to_lon,
)
from popatlas.functions.sql import double
from popatlas.operators.density import ALL_LEVELS, filter_admin_features
from popatlas.operators.generalise import (
    SIMPLIFY_TOLERANCE_M,
    simplify_rings,
    with_poles_of_inaccessibility,
)
from popatlas.operators.graph import with_component_id
from popatlas.operators.grouping import aggregate
from popatlas.operators.layers import filter_national_borders
from popatlas.operators.reprojection import to_equal_area
from popatlas.runtime import repartition_if_small, stage
from popatlas.schemas import TABLE_SCHEMAS
from popatlas.sources.store import Store
from popatlas.sources.tables import read_table

# Mercator bounding box of the north-east quadrant of the default map.
DEFAULT_WINDOW = (1168854.65, 6674532.80, 1719201.26, 7408328.27)

SORT_STRIP_HEIGHT_M = 131072

_FEATURE_SPECS = {
    "polygon": ("polygon_id", polygon_box),
    "line": ("line_id", line_box),
    "point": ("osm_id", point_box),
}


def window_scan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    window: Sequence[float] = DEFAULT_WINDOW,
) -> DataFrame:
    """Write all features with their bounding boxes, then read back those whose box intersects ``window``.

    Rows are sorted west to east within horizontal strips, so the min/max statistics of each Parquet row group
    cover a small area and predicate pushdown can skip the row groups outside the window.
    """
    store = Store(spark, output)
    store.replace_all(
        {
            f"boxed_{kind}s": read_table(spark, source, f"map_{kind}s")
            .selectExpr(
                "*", *bbox_fn(), f"floor(ymin / {SORT_STRIP_HEIGHT_M}) AS strip"
            )
            .orderBy("strip", "xmin", id_column)
            .drop("strip")
            for kind, (id_column, bbox_fn) in _FEATURE_SPECS.items()
        }
    )
    return features_in_window(store, window)


def features_in_window(store: Store, window: Sequence[float]) -> DataFrame:
    """Query the tables written by ``window_scan`` for features whose bounding box intersects ``window``."""
    west, south, east, north = map(double, window)
    bbox_schema = ", ".join(f"{column} double" for column in BBOX_COLUMNS)
    feature_dfs = (
        store.read(f"boxed_{kind}s", f"{TABLE_SCHEMAS[f'map_{kind}s']}, {bbox_schema}")
        .filter(
            f"xmin <= {east} AND xmax >= {west} AND ymin <= {north} AND ymax >= {south}"
        )
        .selectExpr(
            f"'{kind}' AS kind",
            f"{id_column} AS feature_id",
            "osm_id",
            "name",
            *BBOX_COLUMNS,
        )
        for kind, (id_column, _) in _FEATURE_SPECS.items()
    )
    return reduce(DataFrame.union, feature_dfs)


def reproject_lonlat(spark: SparkSession, source: str) -> DataFrame:
    """Reproject every polygon ring to longitude and latitude, for use in other tools."""
    lons_expr = f"transform(ring.x, x -> {mercator_to_lon()}) AS lons"
    lats_expr = f"transform(ring.y, y -> {mercator_to_lat()}) AS lats"
    return _explode_rings(
        repartition_if_small(read_table(spark, source, "map_polygons"))
    ).selectExpr("* EXCEPT (ring)", lons_expr, lats_expr)


def reproject_equal_area(
    spark: SparkSession, source: str, *, centre: tuple[float, float] = EUROPE_CENTRE
) -> DataFrame:
    """Convert every ring to the equal-area projection around ``centre`` (longitude, latitude) and compute its area."""
    polygons = read_table(spark, source, "map_polygons").select(
        "polygon_id", "osm_id", "way"
    )
    return _explode_rings(
        to_equal_area(repartition_if_small(polygons), centre)
    ).selectExpr(
        "* EXCEPT (ring)",
        "ring.x AS eastings",
        "ring.y AS northings",
        f"{ring_area('ring')} / 1E6D AS ring_km2",
    )


def simplify_boundaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tolerance_m: float = SIMPLIFY_TOLERANCE_M,
) -> DataFrame:
    """Simplify boundaries for low zoom levels without introducing gaps between adjacent polygons.

    Writes ``simplified_polygons`` and returns the indices of the vertices retained in each ring.
    """
    rings = simplify_rings(
        filter_admin_features(read_table(spark, source, "map_polygons"), ALL_LEVELS),
        tolerance_m,
    )
    ring_struct_expr = "struct(ring_no, size(ring) AS n_vertices, kept, transform(kept, i -> ring[i]) AS ring)"
    polygons = aggregate(
        rings, ["polygon_id"], f"sort_array(collect_list({ring_struct_expr})) AS rings"
    ).selectExpr(
        "polygon_id",
        "rings.ring AS way",
        "rings.n_vertices AS n_vertices",
        "rings.kept AS kept",
    )
    stored_df = Store(spark, output).replace("simplified_polygons", polygons)
    exploded_df = stored_df.selectExpr(
        "polygon_id", "posexplode(arrays_zip(n_vertices, kept)) AS (ring_no, ring)"
    )
    return exploded_df.select("polygon_id", "ring_no", "ring.*")


def label_poles(spark: SparkSession, source: str) -> DataFrame:
    """Find each boundary polygon's pole of inaccessibility, to within 5%, for label placement."""
    return with_poles_of_inaccessibility(
        filter_admin_features(read_table(spark, source, "map_polygons")).select(
            "polygon_id", "osm_id", "way"
        )
    )


def merge_border_lines(spark: SparkSession, source: str) -> DataFrame:
    """Chain national border lines that meet end to end, and count where each chain breaks off or branches."""
    borders = filter_national_borders(read_table(spark, source, "map_lines"))
    endpoints = borders.selectExpr(
        "line_id", "inline(array(way[0], element_at(way, -1)))"
    )
    endpoint_counts = stage(
        aggregate(
            endpoints, ["x", "y"], "count(*) AS n_ends", "min(line_id) AS first_line"
        )
    )
    edges = endpoints.join(endpoint_counts, ["x", "y"]).selectExpr(
        "line_id AS a", "first_line AS b"
    )
    metrics_df = borders.selectExpr(
        "line_id", f"{line_length()} AS length_m", "bigint(NULL) AS n_ends"
    ).union(endpoint_counts.selectExpr("first_line", "NULL", "n_ends"))
    return aggregate(
        with_component_id(metrics_df, "line_id", edges, "chain_id"),
        ["chain_id"],
        "count(length_m) AS n_lines",
        "sum(length_m) AS length_m",
        "count_if(n_ends = 1) AS n_loose_ends",
        "count_if(n_ends >= 3) AS n_junctions",
    )


def _explode_rings(polygons: DataFrame) -> DataFrame:
    rings = polygons.selectExpr(
        "polygon_id", "osm_id", "posexplode(way) AS (ring_no, ring)"
    )
    return rings.select("polygon_id", "ring_no", "osm_id", "ring")
