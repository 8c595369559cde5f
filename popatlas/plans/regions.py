"""Municipality statistics aggregated by region, grid cell and neighbourhood.

A municipality belongs to every region that fully contains it. It is "known" if it has exactly one population value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import SLIVER_AREA_M2
from popatlas.functions.population import parse_population
from popatlas.functions.sql import double
from popatlas.operators import density
from popatlas.operators.clipping import clip_to_grid
from popatlas.operators.clustering import cluster_points
from popatlas.operators.density import COUNTRY, DISTRICT, MUNICIPALITY, STATE
from popatlas.operators.diffusion import interpolate_harmonic
from popatlas.operators.graph import with_component_id
from popatlas.operators.grouping import aggregate, compute_cumulative_sums
from popatlas.operators.hierarchy import (
    build_connectivity_links,
    build_adjacency_links,
    find_municipality_parents,
)
from popatlas.operators.joins import join_lookup
from popatlas.operators.reprojection import to_equal_area
from popatlas.runtime import run_in_parallel, stage
from popatlas.sources.tables import read_features, read_table

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def population_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the municipalities in each country, state and district by population source: tag, place or none."""
    regions, members = _load_regions_and_members(
        spark, source, [COUNTRY, STATE, DISTRICT]
    )
    count_conditions = {
        "n_municipalities": "true",
        "n_tag": "n_values > 0 AND NOT from_place",
        "n_place": "from_place",
        "n_none": "n_values = 0",
    }
    coverage = aggregate(
        members,
        ["parent_id AS osm_id"],
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
        "try_divide(sum(if(n_values > 0, area_km2, 0D)), sum(area_km2)) AS known_share",
    )
    return (
        regions.drop("own_population")
        .join(coverage, "osm_id", "left")
        .fillna(0, list(count_conditions))
    )


def population_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up known municipality populations to districts and states, to validate their tags or use as a fallback."""
    regions, members = _load_regions_and_members(spark, source, [STATE, DISTRICT])
    child_totals = aggregate(
        members.filter("n_values = 1"),
        ["parent_id AS osm_id"],
        "count(*) AS n_children",
        "sum(population) AS child_population",
        "sum(population) / sum(area_km2) AS child_density",
    )
    rollup_df = (
        regions.drop("name")
        .join(child_totals, "osm_id", "left")
        .fillna(0, "n_children")
    )
    return rollup_df.selectExpr("*", "own_population - child_population AS difference")


def density_ranking(spark: SparkSession, source: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` densest and sparsest known municipalities of each country and state, including ties."""
    _, members = _load_regions_and_members(spark, source, [COUNTRY, STATE])
    stacked_df = members.filter("n_values = 1").selectExpr(
        "*",
        "stack(2, 'min', population_per_km2, 'max', -population_per_km2) AS (side, sort_key)",
    )
    rank_expr = (
        "rank() OVER (PARTITION BY parent_id, side ORDER BY sort_key) AS position"
    )
    ranked_df = stacked_df.selectExpr(
        "parent_id",
        "side",
        "osm_id",
        rank_expr,
        "name",
        "population",
        "population_per_km2",
    )
    return ranked_df.filter(f"position <= {int(top)}")


def weighted_density(spark: SparkSession, source: str) -> DataFrame:
    """Compare each region's overall density with its population-weighted mean and median density."""
    _, members = _load_regions_and_members(spark, source, [COUNTRY, STATE, DISTRICT])
    known_df = members.filter("n_values = 1").selectExpr(
        "*", "try_divide(population, area_km2) AS density"
    )
    # The weighted mean can only fall below the overall density through rounding error, so it is clamped.
    overall_expr = "sum(population) / sum(area_km2)"
    weighted_expr = "try_divide(sum(population * density), sum(population))"
    means = aggregate(
        known_df,
        ["parent_id"],
        "sum(population) AS population",
        f"{overall_expr} AS plain_density",
        f"greatest({weighted_expr}, {overall_expr}) AS weighted_density",
    )
    upper_half_df = compute_cumulative_sums(
        known_df, "density", "population", ["parent_id"]
    ).filter("total > 0 AND 2 * up_to >= total")
    return means.join(
        aggregate(upper_half_df, ["parent_id"], "min(density) AS median_density"),
        "parent_id",
    )


def density_quantiles(
    spark: SparkSession, source: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate density percentiles per admin level with a mergeable sketch, to assess or choose colour classes."""
    percentiles_expr = (
        f"array({', '.join(str(int(percentile)) for percentile in percentiles)})"
    )
    fractions_expr = (
        f"array({', '.join(double(percentile / 100) for percentile in percentiles)})"
    )
    quantiles_df = aggregate(
        density.get_known_boundaries(*read_features(spark, source)),
        ["admin_level"],
        "count(*) AS n",
        f"percentile_approx(population_per_km2, {fractions_expr}, 10000) AS densities",
    )
    exploded_df = quantiles_df.selectExpr(
        "*", f"inline(arrays_zip({percentiles_expr}, densities)) AS (pct, density)"
    )
    return exploded_df.select("admin_level", "pct", "n", "density")


def population_grid(
    spark: SparkSession, source: str, *, cell_m: float = 1000
) -> DataFrame:
    """Allocate known populations to the European equal-area grid by areal weighting, so densities are comparable."""
    polygons, points = read_features(spark, source)
    projected_df = to_equal_area(
        density.filter_admin_features(polygons, [MUNICIPALITY]).select("osm_id", "way")
    )
    clipped_df = clip_to_grid(projected_df, double(cell_m))
    overlaps = aggregate(
        clipped_df, ["osm_id", "cell_x", "cell_y"], "sum(piece_m2) AS overlap_m2"
    )
    known_df = density.get_known_boundaries(polygons, points, [MUNICIPALITY])
    return aggregate(
        join_lookup(
            overlaps.filter(f"overlap_m2 > {SLIVER_AREA_M2}"), known_df, "osm_id"
        ),
        ["int(cell_x) AS cell_x", "int(cell_y) AS cell_y"],
        "int(count(*)) AS n_municipalities",
        "sum(overlap_m2) / 1E6D AS covered_km2",
        "sum(population * overlap_m2 / area_km2) / 1E6D AS population",
    )


def urban_clusters(
    spark: SparkSession, source: str, *, min_density: float = 320
) -> DataFrame:
    """Find urban areas as connected components of dense municipalities, with the total population of each."""
    polygons, points = read_features(spark, source)
    known_df = density.get_known_boundaries(polygons, points, [MUNICIPALITY])
    dense_df = stage(known_df.filter(f"population_per_km2 >= {double(min_density)}"))
    edges = build_connectivity_links(polygons.join(dense_df, "osm_id", "semi"))
    members = stage(with_component_id(dense_df, "osm_id", edges, "cluster_id"))
    cluster_stats = aggregate(
        members,
        ["cluster_id"],
        "count(*) AS n_members",
        "sum(population) AS cluster_population",
        "sum(area_km2) AS cluster_km2",
        "sum(population) / sum(area_km2) AS cluster_density",
    )
    return join_lookup(members, cluster_stats, "cluster_id").select(
        "osm_id", *cluster_stats.columns
    )


def fill_density_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Impute ln(1 + density) for each unknown municipality as the mean of its neighbours (harmonic interpolation).

    The estimates are solved jointly, so values propagate across adjacent unknown municipalities. ``hops``
    is the graph distance to the nearest known municipality.
    """
    polygons, points = read_features(spark, source)
    municipalities = density.get_municipalities(polygons, points).filter("area_km2 > 0")
    nodes, edges = run_in_parallel(
        spark,
        lambda: stage(
            municipalities.selectExpr(
                "osm_id AS node", "log1p(population / area_km2) AS value"
            )
        ),
        lambda: stage(build_adjacency_links(polygons)),
    )
    known_range = nodes.selectExpr(
        "struct(min(value) AS lo, max(value) AS hi)"
    ).scalar()
    clamp_expr = "if(value IS NULL, NULL, least(greatest(value, known.lo), known.hi)) AS log_density"
    imputed_df = interpolate_harmonic(nodes, edges).withColumn("known", known_range)
    return imputed_df.selectExpr("node AS osm_id", "hops", clamp_expr)


def settlement_clusters(
    spark: SparkSession, source: str, *, reach_m: float = 200, min_neighbours: int = 4
) -> DataFrame:
    """Detect settlements by density-based clustering of map points, to show where people live within boundaries."""
    return cluster_points(
        read_table(spark, source, "map_points").select("osm_id", "way.*"),
        reach_m,
        min_neighbours,
    )


def _load_regions_and_members(
    spark: SparkSession, source: str, levels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the regions at the given admin levels and their municipalities, one row per municipality and parent."""
    polygons, points = read_features(spark, source)
    municipalities, parents = run_in_parallel(
        spark,
        lambda: stage(density.get_municipalities(polygons, points)),
        lambda: stage(find_municipality_parents(polygons, levels)),
    )
    regions = aggregate(
        density.filter_admin_features(polygons, levels),
        ["osm_id"],
        "max(name) AS name",
        "max(admin_level) AS admin_level",
        f"max({parse_population()}) AS own_population",
    )
    return regions, municipalities.join(parents, "osm_id")
