"""Data quality checks and diagnostics for the population data, mostly producing issue lists for mappers."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, levenshtein, pandas_udf

from popatlas.functions.geometry import (
    point_to_edge_distance,
    explode_edges,
    buffered_bbox,
)
from popatlas.functions.population import (
    is_ascii_digits,
    parse_population,
    classify_population_error,
    suggested_population,
)
from popatlas.functions.sql import double, is_in
from popatlas.operators import density
from popatlas.operators.density import MUNICIPALITY, PLACE_KINDS
from popatlas.operators.graph import symmetrise_edges
from popatlas.operators.grouping import aggregate, first_per_key
from popatlas.operators.hierarchy import build_adjacency_links
from popatlas.operators.joins import (
    join_lookup,
    join_points_in_boxes,
    join_points_in_polygons,
    join_points_within_distance,
)
from popatlas.runtime import run_in_parallel, stage
from popatlas.sources.tables import read_features, read_table

_POINT_POPULATION_EXPR = parse_population("point_population")


def unique_place_population(spark: SparkSession, source: str) -> DataFrame:
    """Compare two uniqueness rules for place matches on multi-polygon boundaries without a numeric population tag.

    ``unique_value`` is the current rule: a population string must be matched exactly once, so places with
    the same value are all rejected while places with different values all pass. ``unique_place`` is the
    stricter rule: the boundary must have exactly one matching place.
    """
    polygons, points = read_features(spark, source)
    parts = density.filter_admin_features(polygons)
    multi_part_boundaries = aggregate(
        parts, ["osm_id"], "count(*) AS n_polygons", "max(name) AS name"
    ).where("n_polygons > 1")
    matches = density.match_places(
        parts.where(f"NOT {is_ascii_digits()}"),
        density.filter_numeric_population_places(points),
    )
    value_counts = stage(
        aggregate(
            matches,
            ["osm_id", "point_population AS population"],
            "count(*) AS n_matches",
        )
    )
    boundary_totals = aggregate(
        value_counts, ["osm_id"], "sum(n_matches) AS n_boundary_matches"
    ).join(multi_part_boundaries, "osm_id")
    return join_lookup(value_counts, boundary_totals, "osm_id").selectExpr(
        "osm_id",
        "name",
        "population",
        "n_matches",
        "n_boundary_matches",
        "n_matches = 1 AS unique_value",
        "n_boundary_matches = 1 AS unique_place",
    )


def population_tag_audit(spark: SparkSession, source: str) -> DataFrame:
    """List population tags that fail to parse, with a suggested correction where one is unambiguous."""
    polygons, points = (
        df.where(f"population IS NOT NULL AND {parse_population()} IS NULL")
        for df in read_features(spark, source)
    )
    invalid_tags = points.selectExpr(
        "'point' AS feature_kind", "osm_id", "population"
    ).union(
        aggregate(polygons, ["osm_id"], "max(population) AS population").selectExpr(
            "'polygon'", "*"
        )
    )
    return invalid_tags.selectExpr(
        "*", f"{classify_population_error()} AS problem"
    ).selectExpr("*", f"{suggested_population()} AS suggestion")


def unresolved_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """Report why each boundary shown as unknown on the map has no population.

    Candidates are the points inside the boundary that have the same name. ``reason`` is the first check
    that no candidate passes.
    """
    polygons, points = read_features(spark, source)
    unknown_df, parts = _get_unknown_with_parts(polygons, points)
    name_matches = density.match_places(parts, density.select_place_columns(points))
    match_counts = aggregate(
        name_matches.selectExpr("*", f"{is_in('place', PLACE_KINDS)} AS settlement"),
        ["osm_id"],
        "count(*) AS n_namesakes",
        "count_if(settlement) AS n_settlements",
        f"count_if(settlement AND {_POINT_POPULATION_EXPR} IS NOT NULL) AS n_populated",
    )
    return unknown_df.join(match_counts, "osm_id", "left").selectExpr(
        "osm_id",
        "name",
        "admin_level",
        "area_km2",
        "own_tag",
        "coalesce(n_namesakes, 0) AS n_namesakes",
        """CASE WHEN area_km2 = 0 THEN 'zero_area'
            WHEN n_settlements IS NULL THEN 'no_namesake'
            WHEN n_settlements = 0 THEN 'wrong_kind'
            WHEN n_populated = 0 THEN 'no_value'
            ELSE 'cancelled' END AS reason""",
    )


def near_name_matches(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match unknown boundaries to the populated places inside them to find likely typos in names.

    Names are normalised for case, spacing and Unicode form, then matched with a Levenshtein distance of at
    most 1. Exact matches on the original names are excluded.
    """
    polygons, points = read_features(spark, source)
    _, parts = _get_unknown_with_parts(polygons, points)
    candidate_pairs = join_points_in_polygons(
        density.filter_populated_places(points).withColumnRenamed("name", "point_name"),
        parts.withColumnRenamed("name", "boundary_name"),
    )
    normalise_udf = pandas_udf(_normalise_names, "string")
    return (
        candidate_pairs.where("boundary_name != point_name")
        .withColumn(
            "distance",
            levenshtein(normalise_udf("boundary_name"), normalise_udf("point_name")),
        )
        .where("distance <= 1")
        .selectExpr(
            "osm_id",
            "point_id",
            "boundary_name",
            "point_name",
            "distance",
            f"{_POINT_POPULATION_EXPR} AS population",
        )
    )


def nearest_namesake_place(
    spark: SparkSession, source: str, *, max_distance_m: float = 10000
) -> DataFrame:
    """Find the nearest populated place with the same name on or just outside each unknown boundary."""
    polygons, points = read_features(spark, source)
    _, parts = _get_unknown_with_parts(polygons, points)
    places = density.filter_populated_places(points)
    boundary_edges = (
        parts.selectExpr("osm_id", "name", "explode(way) AS ring")
        .selectExpr("osm_id", "name", explode_edges("ring"))
        .selectExpr("*", *buffered_bbox(["a", "b"], max_distance_m))
    )
    nearby_places = aggregate(
        join_points_in_boxes(places, boundary_edges, on=["name"]),
        ["osm_id", "name", "point_id", f"{_POINT_POPULATION_EXPR} AS population"],
        f"min({point_to_edge_distance('x', 'y')}) AS distance_m",
    ).where(f"distance_m <= {double(max_distance_m)}")
    unmatched_places = nearby_places.join(
        density.match_places(parts, places), ["osm_id", "point_id"], "anti"
    )
    return first_per_key(
        unmatched_places, ["osm_id"], "distance_m, point_id"
    ).selectExpr(
        "osm_id", "name", "point_id", "population", "round(distance_m, 3) AS distance_m"
    )


def tag_place_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find boundaries whose population tag conflicts with, and silently overrides, that of a matched place."""
    polygons, points = read_features(spark, source)
    tagged_parts = density.filter_admin_features(polygons).where(
        f"{parse_population()} IS NOT NULL"
    )
    return (
        density.match_places(
            tagged_parts,
            density.filter_populated_places(points),
            "admin_level",
            "population",
        )
        .selectExpr(
            "osm_id",
            "point_id",
            "name",
            "admin_level",
            f"{parse_population()} AS own_population",
            f"{_POINT_POPULATION_EXPR} AS point_population",
        )
        .where("own_population != point_population")
        .selectExpr(
            "*",
            "bigint(own_population) - point_population AS difference",
            "try_divide(greatest(own_population, point_population), least(own_population, point_population)) AS ratio",
        )
    )


def duplicate_places(
    spark: SparkSession, source: str, *, max_distance_m: float = 5000
) -> DataFrame:
    """Find pairs of nearby settlements with the same name, which can duplicate or drop a boundary's population."""
    places = density.settlements(read_table(spark, source, "map_points"))
    left_df, right_df = (
        places.selectExpr(
            f"point_id AS point_{suffix}",
            f"{_POINT_POPULATION_EXPR} AS number_{suffix}",
            "name",
            "x",
            "y",
        )
        for suffix in "ab"
    )
    pairs = join_points_within_distance(
        left_df, right_df, max_distance_m, on=["name"]
    ).where("point_a < point_b")
    return pairs.selectExpr(
        "point_a", "point_b", "name", "distance_m", "number_a = number_b AS agree"
    )


def frequent_names(
    spark: SparkSession, source: str, *, min_share: float = 0.001
) -> DataFrame:
    """Count points per name for names used by at least ``min_share`` of named points, which make matching ambiguous."""
    named_points = read_table(spark, source, "map_points").where("name IS NOT NULL")
    threshold = named_points.selectExpr(
        f"count(*) * CAST({double(min_share)} AS DECIMAL(18, 17))"
    ).scalar()
    return aggregate(named_points, ["name"], "count(*) AS n_points").where(
        col("n_points") >= threshold
    )


def density_outliers(
    spark: SparkSession, source: str, *, factor: float = 10, min_neighbours: int = 3
) -> DataFrame:
    """Find municipalities at least ``factor`` times denser or sparser than the median of their neighbours.

    These outliers are likely to be tagging errors.
    """
    polygons, points = read_features(spark, source)
    known_df, edges = run_in_parallel(
        spark,
        lambda: stage(density.get_known_boundaries(polygons, points, [MUNICIPALITY])),
        lambda: stage(build_adjacency_links(polygons)),
    )
    neighbour_stats = aggregate(
        symmetrise_edges(edges).join(known_df.withColumnRenamed("osm_id", "b"), "b"),
        ["a AS osm_id"],
        "int(count(*)) AS n_neighbours",
        "median(population_per_km2) AS neighbour_median",
    )
    density_expr = "(population_per_km2 + 1)"
    median_expr = "(neighbour_median + 1)"
    return (
        known_df.join(neighbour_stats, "osm_id")
        .where(f"n_neighbours >= {int(min_neighbours)}")
        .where(
            f"greatest({density_expr}, {median_expr}) >= {double(factor)} * least({density_expr}, {median_expr})"
        )
        .selectExpr(
            "osm_id",
            "name",
            "population_per_km2",
            "n_neighbours",
            "neighbour_median",
            f"{density_expr} / {median_expr} AS ratio",
        )
    )


def _get_unknown_with_parts(
    polygons: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    unknown_df = stage(density.get_unknown_boundaries(polygons, points))
    parts = density.filter_admin_features(polygons).select(
        "polygon_id", "osm_id", "way"
    )
    return unknown_df, parts.join(unknown_df.select("osm_id", "name"), "osm_id")


def _normalise_names(names: pd.Series) -> pd.Series:
    casefolded = names.str.normalize("NFC").str.casefold().str.normalize("NFC")
    return casefolded.str.strip(" ").str.replace(" +", " ", regex=True)
