"""Jobs that build the density table and report on its intermediate results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.projection import EUROPE_CENTRE
from popatlas.operators import density
from popatlas.operators.density import (
    DEFAULT_COUNTRY,
    DENSITY_LEVELS,
    PLACE_KINDS,
    DensityRules,
)
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_lookup
from popatlas.runtime import stage
from popatlas.sources.density import write_density
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features, read_table


def density_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    levels: Sequence[str] = DENSITY_LEVELS,
    place_kinds: Sequence[str] = PLACE_KINDS,
    centre: tuple[float, float] = EUROPE_CENTRE,
    one_place: bool = False,
) -> DataFrame:
    """Compute population per square kilometre for every administrative boundary, and flag the highest and lowest.

    Population comes from the boundary's own tag, falling back to a place of the same name inside it. With
    ``one_place``, a multi-polygon boundary uses a place's population only if no other place matches.
    Areas are computed in the equal-area projection around ``centre``. Writes ``density``, one row per polygon
    and population, including the polygon's geometry. Named districts and municipalities without a population are
    kept with null values. The options are persisted with the table and reused by later merges.
    """
    return write_density(
        Store(spark, output),
        source,
        DensityRules(levels, place_kinds, centre, one_place),
    ).drop("way")


def density_table_country(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
    levels: Sequence[str] = DENSITY_LEVELS,
    place_kinds: Sequence[str] = PLACE_KINDS,
    centre: tuple[float, float] = EUROPE_CENTRE,
    one_place: bool = False,
) -> DataFrame:
    """Build the density table for one country, so that foreign areas in the extract are not flagged as extremes.

    Overwrites ``density`` with the polygons that are fully contained in one of the country's polygons.
    Nothing is clipped: populations and areas still refer to the whole boundaries. See ``density_table`` for
    the other options.
    """
    rules = DensityRules(levels, place_kinds, centre, one_place, country)
    return write_density(Store(spark, output), source, rules).drop("way")


def density_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest- and lowest-density boundaries marked on the map, deduplicated and including ties."""
    populations = stage(
        density.compute_boundary_populations(*read_features(spark, source))
    )
    flagged = density.flag_extremes(populations).filter("flags IS NOT NULL")
    return flagged.select(
        "flags",
        "osm_id",
        "name",
        "admin_level",
        "population",
        "area_km2",
        "population_per_km2",
    )


def boundary_areas(spark: SparkSession, source: str) -> DataFrame:
    """Compute each boundary's true area and the factor by which the Mercator projection inflates it."""
    admin_polygons = density.filter_admin_features(
        read_table(spark, source, "map_polygons")
    )
    return density.summarise_boundaries(admin_polygons).selectExpr(
        "osm_id",
        "name",
        "admin_level",
        "n_polygons",
        "n_holes",
        "area_km2",
        "mercator_km2",
        "try_divide(mercator_km2, area_km2) AS inflation",
    )


def place_matches(spark: SparkSession, source: str) -> DataFrame:
    """Left join each boundary polygon to the populated places inside it that have the same name."""
    polygons, points = read_features(spark, source)
    admin_polygons = density.filter_admin_features(polygons)
    return density.left_join_places(
        admin_polygons, density.filter_numeric_population_places(points)
    ).select("polygon_id", "osm_id", "name", "point_id", "point_population")


def boundary_population(spark: SparkSession, source: str) -> DataFrame:
    """List each boundary's population values and their source, deduplicated across its polygons."""
    populations = stage(
        density.compute_boundary_populations(*read_features(spark, source))
    )
    counts = aggregate(populations, ["osm_id"], "int(count(population)) AS n_values")
    source_expr = "concat(if(n_polygons = 1, 'single', 'multi'), if(point_id IS NULL, '_tag', '_place'))"
    return join_lookup(populations, counts, "osm_id").selectExpr(
        "osm_id",
        "name",
        "admin_level",
        "population",
        "area_km2",
        "population_per_km2",
        f"if(population IS NULL, 'none', {source_expr}) AS source",
        "point_id",
        "n_values",
    )
