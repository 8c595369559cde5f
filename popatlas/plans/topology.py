"""Jobs that derive spatial relationships between points and boundaries from geometry alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import (
    SLIVER_AREA_M2,
    perimeter,
    polygon_area,
    polygon_box,
)
from popatlas.functions.style import CLASS_BREAKS, density_class
from popatlas.operators.clipping import polygons_to_pieces, subdivide_polygons
from popatlas.operators.density import (
    ALL_LEVELS,
    COUNTRY,
    DISTRICT,
    MUNICIPALITY,
    filter_admin_features,
    get_known_boundaries,
)
from popatlas.operators.grouping import aggregate
from popatlas.operators.hierarchy import find_shared_borders, compute_containment
from popatlas.operators.intersection import (
    compute_covered_areas,
    subdivide_with_ids,
    compute_overlap_areas,
    find_candidate_piece_pairs,
)
from popatlas.operators.joins import join_points_in_polygons
from popatlas.operators.overlay import combine
from popatlas.runtime import checkpoint, repartition_if_small, stage
from popatlas.sources.density import read_top_rows
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features, read_table


def locate_points(spark: SparkSession, source: str) -> DataFrame:
    """Find the country, state, district and municipality that strictly contain each point.

    Where boundaries of the same level overlap, the smallest polygon is chosen, with ties broken by highest id.
    """
    polygons, points = read_features(spark, source)
    positions = points.selectExpr("osm_id AS point_id", "way.*")
    admin_polygons = filter_admin_features(polygons, ALL_LEVELS).selectExpr(
        "polygon_id", "osm_id", "int(admin_level) AS level", "way_area", "way"
    )
    boundary_id_exprs = (
        f"max(if(level = {level}, struct(-way_area, osm_id), NULL)).osm_id AS {level_name}_id"
        for level, level_name in zip(
            ALL_LEVELS, ("country", "state", "district", "municipality")
        )
    )
    matches = join_points_in_polygons(positions, repartition_if_small(admin_polygons))
    located_points = aggregate(
        matches, ["point_id"], *boundary_id_exprs, "int(count(*)) AS n_polygons"
    )
    return (
        positions.select("point_id")
        .join(located_points, "point_id", "left")
        .fillna(0, "n_polygons")
    )


def boundary_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Find the higher-ranking boundaries that contain all or some of each boundary's polygons."""
    return compute_containment(read_table(spark, source, "map_polygons"))


def boundary_adjacency(spark: SparkSession, source: str) -> DataFrame:
    """Build the adjacency graph of each admin level's boundaries, with the length of every shared border."""
    return find_shared_borders(
        filter_admin_features(read_table(spark, source, "map_polygons"), ALL_LEVELS)
    )


def boundary_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find overlapping boundaries of the same admin level, which double-count population."""
    admin_polygons = filter_admin_features(
        read_table(spark, source, "map_polygons")
    ).select("osm_id", "admin_level", "way")
    pieces = checkpoint(subdivide_polygons(admin_polygons))
    left, right = (
        pieces.withColumnRenamed("osm_id", f"osm_id_{side}") for side in "ab"
    )
    pairs = find_candidate_piece_pairs(left, right, on=["admin_level"])
    overlaps = aggregate(
        compute_overlap_areas(pairs.filter("osm_id_a < osm_id_b")),
        ["osm_id_a", "osm_id_b"],
        "max(admin_level) AS admin_level",
        "sum(area_m2) AS overlap_m2",
    ).filter(f"overlap_m2 > {SLIVER_AREA_M2}")
    areas = stage(
        aggregate(admin_polygons, ["osm_id"], f"sum({polygon_area()}) AS own_m2")
    )
    for side in "ab":
        overlaps = overlaps.join(
            areas.toDF(f"osm_id_{side}", f"own_{side}"), f"osm_id_{side}"
        )
    share_exprs = (
        f"least(overlap_m2 / own_{side}, 1D) AS share_{side}" for side in "ab"
    )
    return overlaps.selectExpr(
        "osm_id_a", "osm_id_b", "admin_level", "overlap_m2", *share_exprs
    )


def coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the area of each district that no municipality covers, where the district shows through on the map."""
    polygons = read_table(spark, source, "map_polygons")
    districts = filter_admin_features(polygons, [DISTRICT])
    district_pieces = subdivide_with_ids(districts.select("osm_id", "way"))
    municipality_pieces = subdivide_polygons(
        filter_admin_features(polygons, [MUNICIPALITY]).select("way")
    )
    return (
        aggregate(
            districts,
            ["osm_id"],
            "max(name) AS name",
            f"sum({polygon_area()}) AS own_m2",
        )
        .join(
            compute_covered_areas(
                district_pieces,
                find_candidate_piece_pairs(district_pieces, municipality_pieces),
                "osm_id",
            ),
            "osm_id",
        )
        .selectExpr(
            "osm_id",
            "name",
            "own_m2 - covered_m2 AS gap_m2",
            "try_divide(gap_m2, own_m2) AS gap_share",
        )
        .filter(f"gap_m2 > {SLIVER_AREA_M2}")
    )


def hidden_unknown_areas(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of each polygon of unknown density that is covered by polygons of known density.

    Geometries are deduplicated by hash first, to avoid pairwise comparisons for every identical copy.
    """
    shape_id_expr = (
        "struct(xxhash64(1, way) AS high, xxhash64(2, way) AS low) AS shape_id"
    )
    density = read_top_rows(
        spark, source, lambda polygons: polygons.selectExpr("*", shape_id_expr)
    )
    density = density.selectExpr("*", "population IS NOT NULL AS known")
    distinct_shapes = checkpoint(
        aggregate(
            density, ["known", "shape_id"], "first(way) AS way", "count(*) AS copies"
        )
    )
    unknown_shapes = distinct_shapes.filter("NOT known").select("shape_id", "way")
    known_shapes = distinct_shapes.filter("known").selectExpr(
        "shape_id AS cover_id", "copies", "way"
    )

    pieces = subdivide_with_ids(unknown_shapes)
    pairs = checkpoint(
        find_candidate_piece_pairs(pieces, subdivide_polygons(known_shapes))
    )
    overlaps = aggregate(
        compute_overlap_areas(pairs),
        ["shape_id", "cover_id", "copies"],
        "sum(area_m2) AS overlap_m2",
    )
    significant_overlaps = stage(overlaps.filter(f"overlap_m2 > {SLIVER_AREA_M2}"))
    covered_areas = compute_covered_areas(
        pieces,
        pairs.join(significant_overlaps, ["shape_id", "cover_id"], "semi"),
        "shape_id",
    )
    coverage = covered_areas.join(
        aggregate(significant_overlaps, ["shape_id"], "sum(copies) AS n_covers"),
        "shape_id",
        "left",
    )
    unknown_polygons = density.filter("NOT known").selectExpr(
        "*", f"{polygon_area()} AS area_m2"
    )
    return unknown_polygons.join(coverage, "shape_id").selectExpr(
        "polygon_id",
        "osm_id",
        "name",
        "int(coalesce(n_covers, 0)) AS n_covers",
        "round(try_divide(covered_m2, area_m2), 4) AS hidden_share",
    )


def merge_countries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Dissolve all countries into land masses, used to mask the area outside a group of countries."""
    countries = filter_admin_features(
        read_table(spark, source, "map_polygons"), [COUNTRY]
    ).select("admin_level", "way")
    land_masses = combine(polygons_to_pieces(countries), ["admin_level"]).drop(
        "admin_level"
    )
    return _summarise_geometry(Store(spark, output).replace("land_masses", land_masses))


def dissolve_density_classes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    breaks: Sequence[float] = CLASS_BREAKS,
) -> DataFrame:
    """Dissolve adjacent municipalities of the same density class, to reduce the size of the overview map."""
    polygons, points = read_features(spark, source)
    known_boundaries = get_known_boundaries(polygons, points, [MUNICIPALITY])
    classes = stage(
        known_boundaries.selectExpr("osm_id", f"{density_class(breaks)} AS class_id")
    )
    classified = (
        filter_admin_features(polygons, [MUNICIPALITY])
        .join(classes, "osm_id")
        .select("class_id", "way")
    )
    return _summarise_geometry(
        Store(spark, output).replace(
            "class_areas", combine(polygons_to_pieces(classified), ["class_id"])
        )
    )


def _summarise_geometry(polygons: DataFrame) -> DataFrame:
    return polygons.selectExpr(
        "* EXCEPT (way)",
        f"{perimeter()} AS perimeter_m",
        "size(way) - 1 AS n_holes",
        *polygon_box(),
    )
