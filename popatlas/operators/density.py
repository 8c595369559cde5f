"""Compute population density (inhabitants per square kilometre) from polygons and place points.

A boundary is the set of administrative polygons that share an ``osm_id``. Populations are resolved on narrow
rows, one per boundary and value; the geometry is joined back once, at the end.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from popatlas.functions.geometry import explode_edges
from popatlas.functions.population import (
    is_ascii_digits,
    parse_population,
    rounded_density,
)
from popatlas.functions.projection import EUROPE_CENTRE, EqualAreaProjection
from popatlas.functions.sql import is_in
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_lookup, join_points_in_polygons
from popatlas.runtime import stage

# Values of the admin_level tag.
COUNTRY = "2"
STATE = "4"
DISTRICT = "6"
MUNICIPALITY = "8"
ALL_LEVELS = (COUNTRY, STATE, DISTRICT, MUNICIPALITY)

# Levels for which density is computed, and levels that are shown even when no population is found.
DENSITY_LEVELS = (STATE, DISTRICT, MUNICIPALITY)
UNKNOWN_LEVELS = (DISTRICT, MUNICIPALITY)

# Values of the place tag whose points can supply a fallback population for a boundary.
PLACE_KINDS = ("municipality", "borough", "suburb", "city", "town", "village")

# The main country in the sample tables; jobs accept the name as ``country``.
DEFAULT_COUNTRY = "Testland"

DENSITY_COLUMNS = (
    "polygon_id",
    "osm_id",
    "name",
    "way_area",
    "population",
    "area_km2",
    "population_per_km2",
    "flags",
    "way",
)

# Boundary columns required by ``resolve_populations``, aggregated over the boundary's polygons and their areas.
BOUNDARY_AGGREGATES = (
    "max(name) AS name",
    "max(admin_level) AS admin_level",
    "max(population) AS own_tag",
    "int(count(way_area)) AS n_polygons",
    "greatest(double(sum(area_km2)), 0D) AS area_km2",
)

_EXTREMES_AGGREGATE = (
    "struct(min(population_per_km2) AS lo, max(population_per_km2) AS hi) AS extremes"
)


class DensityRules(NamedTuple):
    """Configuration for a density table; ``literal`` marks a table with the duplicate rows of the literal rules."""

    levels: Sequence[str] = DENSITY_LEVELS
    place_kinds: Sequence[str] = PLACE_KINDS
    centre: tuple[float, float] = EUROPE_CENTRE
    one_place: bool = False
    country: str | None = None
    literal: bool = False

    def populations(self, polygons: DataFrame, points: DataFrame) -> DataFrame:
        """Return one row per visible boundary and population value."""
        resolved = compute_boundary_populations(
            polygons, points, self.levels, self.place_kinds, self.centre, self.one_place
        )
        return filter_visible_boundaries(resolved)


def is_admin(levels: Sequence[str] = DENSITY_LEVELS) -> str:
    """Return a SQL predicate for administrative features at the given levels; missing tags propagate as null."""
    return f"boundary = 'administrative' AND {is_in('admin_level', levels)}"


def filter_admin_features(
    features: DataFrame, levels: Sequence[str] = DENSITY_LEVELS
) -> DataFrame:
    """Keep the administrative polygons or lines at the given levels, which are compared as strings."""
    return features.filter(is_admin(levels))


def filter_country_polygons(polygons: DataFrame, country: str) -> DataFrame:
    """Keep the country-level polygons whose name exactly matches ``country``."""
    return filter_admin_features(polygons, [COUNTRY]).filter(col("name") == country)


def select_place_columns(points: DataFrame) -> DataFrame:
    """Select and rename point columns for the join with polygons."""
    return points.selectExpr(
        "* EXCEPT (osm_id, admin_level, boundary, population, way)",
        "osm_id AS point_id",
        "population AS point_population",
        "way.*",
    )


def settlements(
    points: DataFrame, place_kinds: Sequence[str] = PLACE_KINDS
) -> DataFrame:
    """Keep the named points of the given place kinds."""
    return (
        select_place_columns(points)
        .filter(f"name IS NOT NULL AND {is_in('place', place_kinds)}")
        .drop("place")
    )


def filter_populated_places(
    points: DataFrame, place_kinds: Sequence[str] = PLACE_KINDS
) -> DataFrame:
    """Keep the settlements that have a valid population."""
    return settlements(points, place_kinds).filter(
        f"{parse_population('point_population')} IS NOT NULL"
    )


def filter_numeric_population_places(
    points: DataFrame, place_kinds: Sequence[str] = PLACE_KINDS
) -> DataFrame:
    """Keep the settlements whose population contains only ASCII digits, regardless of magnitude."""
    return settlements(points, place_kinds).filter(is_ascii_digits("point_population"))


def match_places(
    polygons: DataFrame, places: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join polygons to the places that have exactly the same name and lie strictly inside them.

    The join key combines the name with a grid cell, which avoids skew on very common names.
    """
    named_polygons = polygons.filter("name IS NOT NULL").select(
        "polygon_id", "osm_id", "name", "way", *extra_columns
    )
    return join_points_in_polygons(places, named_polygons, on=["name"])


def left_join_places(polygons: DataFrame, places: DataFrame) -> DataFrame:
    """Left join polygons to their matching places; unmatched polygons have a null ``point_id``."""
    return polygons.join(
        match_places(polygons, places).drop("osm_id", "name"), "polygon_id", "left"
    )


def compute_ring_areas(
    polygons: DataFrame, centre: tuple[float, float] = EUROPE_CENTRE
) -> DataFrame:
    """Return each ring's true ``area_km2``, negative for holes, with its polygon's ids.

    The shoelace formula is summed over exploded edges, so Spark can use code generation and partial
    aggregation before the shuffle; higher-order array functions would be interpreted and several times
    slower. Areas are cast to decimal so that their sums do not depend on row order.
    """
    ring_key = ["osm_id", "polygon_id", "ring_no"]
    projection = EqualAreaProjection(centre)
    trapezoid_area = "(a_east - b_east) * (a_north + b_north) / 2E6D AS strip"
    trapezoids = (
        polygons.selectExpr(
            "osm_id", "polygon_id", "posexplode(way) AS (ring_no, ring)"
        )
        .selectExpr(*ring_key, explode_edges("ring"))
        .selectExpr(
            "*", *projection.columns("a"), *projection.columns("b"), trapezoid_area
        )
    )
    # The signed areas of a ring that retraces itself cancel out, so treat the remaining rounding error as zero.
    enclosed_area = (
        "if(abs(sum(strip)) > 1E-14D * sum(abs(strip)), abs(sum(strip)), 0D)"
    )
    return aggregate(
        trapezoids,
        ring_key,
        f"CAST(if(ring_no = 0, 1, -1) * {enclosed_area} AS DECIMAL(28, 18)) AS area_km2",
    )


def polygon_areas(polygons: DataFrame) -> DataFrame:
    """Return the true ``area_km2`` of each ``polygon_id``, excluding holes."""
    return aggregate(
        compute_ring_areas(polygons), ["polygon_id"], "sum(area_km2) AS area_km2"
    )


def summarise_boundaries(
    polygons: DataFrame, centre: tuple[float, float] = EUROPE_CENTRE
) -> DataFrame:
    """Aggregate polygons to one row per boundary, with its tags, counts, true area and Mercator area."""
    # Union the ring areas with the polygon rows to avoid a join; the aggregates ignore the resulting nulls.
    return aggregate(
        polygons.unionByName(
            compute_ring_areas(polygons, centre), allowMissingColumns=True
        ),
        ["osm_id"],
        *BOUNDARY_AGGREGATES,
        "int(count_if(ring_no > 0)) AS n_holes",
        "sum(way_area) / 1E6D AS mercator_km2",
    )


def resolve_populations(
    boundaries: DataFrame,
    matches: DataFrame,
    keys: Sequence[str] = ("osm_id",),
    *,
    one_place: bool = False,
) -> DataFrame:
    """Return one row per boundary and resolved population, or a single row with null if there is none.

    The boundary's own tag takes precedence if valid. Otherwise, a single-polygon boundary takes the value of
    every matched place. A multi-polygon boundary takes only the raw tag values that matched exactly once or,
    with ``one_place``, a value only if there is exactly one match overall. Zero-area boundaries get a null
    population. ``point_id`` is the lowest id among the places that supplied the value.
    """
    match_counts = aggregate(
        matches,
        [*keys, "point_population"],
        "count(*) AS n_matches",
        "min(point_id) AS point_id",
    )
    if one_place:
        match_counts = join_lookup(
            match_counts.drop("n_matches"),
            aggregate(match_counts, keys, "sum(n_matches) AS n_matches"),
            list(keys),
        )
    candidates = aggregate(
        match_counts,
        [
            *(f"{key} AS offer_{key}" for key in keys),
            f"{parse_population('point_population')} AS offer",
        ],
        "min(point_id) AS any_point",
        "min(if(n_matches = 1, point_id, NULL)) AS sole_point",
    )
    key_condition = " AND ".join(f"{key} = offer_{key}" for key in keys)
    fallback_condition = "own_population IS NULL AND area_km2 > 0 AND (n_polygons = 1 OR sole_point IS NOT NULL)"
    return (
        boundaries.selectExpr("*", f"{parse_population('own_tag')} AS own_population")
        .join(candidates, expr(f"{key_condition} AND {fallback_condition}"), "left")
        .selectExpr(
            *keys,
            "name",
            "admin_level",
            "own_tag",
            "n_polygons",
            "area_km2",
            "if(area_km2 > 0, coalesce(own_population, offer), NULL) AS population",
            "if(n_polygons = 1, any_point, sole_point) AS point_id",
        )
        .selectExpr("*", f"{rounded_density()} AS population_per_km2")
    )


def compute_boundary_populations(
    polygons: DataFrame,
    points: DataFrame,
    levels: Sequence[str] = DENSITY_LEVELS,
    place_kinds: Sequence[str] = PLACE_KINDS,
    centre: tuple[float, float] = EUROPE_CENTRE,
    one_place: bool = False,
) -> DataFrame:
    """Compute the areas and populations of the boundaries at the given levels; see ``resolve_populations``."""
    admin_polygons = filter_admin_features(polygons, levels)
    matches = match_places(
        admin_polygons.filter(f"{parse_population()} IS NULL"),
        filter_populated_places(points, place_kinds),
    )
    return resolve_populations(
        summarise_boundaries(admin_polygons, centre), matches, one_place=one_place
    )


def collapse_to_boundaries(populations: DataFrame) -> DataFrame:
    """Aggregate to one row per boundary; population and density are null unless ``n_values`` is exactly 1."""
    return aggregate(
        populations,
        ["osm_id", "name", "admin_level", "area_km2"],
        "int(count(population)) AS n_values",
        "count(point_id) > 0 AS from_place",
        "if(count(population) = 1, max(population), NULL) AS population",
        "if(count(population) = 1, max(population_per_km2), NULL) AS population_per_km2",
    )


def get_municipalities(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per municipality, with its population if unambiguous."""
    return collapse_to_boundaries(
        compute_boundary_populations(polygons, points, [MUNICIPALITY])
    )


def get_known_boundaries(
    polygons: DataFrame, points: DataFrame, levels: Sequence[str] = DENSITY_LEVELS
) -> DataFrame:
    """Return the boundaries that have exactly one population value and are therefore usable in statistics."""
    return collapse_to_boundaries(
        compute_boundary_populations(polygons, points, levels)
    ).filter("n_values = 1")


def filter_visible_boundaries(populations: DataFrame) -> DataFrame:
    """Drop the boundaries without a population, unless they are named districts or municipalities."""
    return populations.filter(
        f"population IS NOT NULL OR name IS NOT NULL AND {is_in('admin_level', UNKNOWN_LEVELS)}"
    )


def get_unknown_boundaries(polygons: DataFrame, points: DataFrame) -> DataFrame:
    """Return the boundaries shown on the map with an unknown population."""
    return filter_visible_boundaries(
        compute_boundary_populations(polygons, points, UNKNOWN_LEVELS)
    ).filter("population IS NULL")


def flag_extremes(df: DataFrame) -> DataFrame:
    """Set ``flags`` to 'min' on all rows with the lowest density, otherwise to 'max' on those with the highest."""
    return _with_extreme_flags(
        df.withColumn("extremes", df.selectExpr(_EXTREMES_AGGREGATE).scalar())
    )


def flag_extremes_by_key(df: DataFrame, key: str) -> DataFrame:
    """Set ``flags`` as in ``flag_extremes``, separately for each value of ``key``."""
    return _with_extreme_flags(
        join_lookup(df, aggregate(df, [key], _EXTREMES_AGGREGATE), key)
    )


def select_density_polygons(
    polygons: DataFrame, levels: Sequence[str] = DENSITY_LEVELS
) -> DataFrame:
    """Select the administrative polygons and the columns they contribute to the density table."""
    return filter_admin_features(polygons, levels).selectExpr(
        "polygon_id", "osm_id", "name", "way_area", "way"
    )


def join_polygons(populations: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each boundary's population rows to its polygons on ``osm_id``."""
    return polygons.join(populations.drop("name"), "osm_id")


def stage_for_rendering(density: DataFrame) -> DataFrame:
    """Stage the table with an ``on_top`` flag so that ``select_top_rows`` can filter it without shuffling geometry."""
    return stage(
        density.selectExpr(
            "*", "population <=> max(population) OVER (PARTITION BY osm_id) AS on_top"
        )
    )


def select_top_rows(density: DataFrame) -> DataFrame:
    """Keep each polygon's row with the highest population, which is the one rendered on top."""
    if "on_top" in density.columns:
        return density.filter("on_top").drop("on_top")
    max_populations = stage(
        aggregate(density, ["osm_id"], "max(population) AS highest")
    )
    return (
        density.join(max_populations, "osm_id")
        .filter("population <=> highest")
        .drop("highest")
    )


def _with_extreme_flags(df: DataFrame) -> DataFrame:
    flags_expr = "CASE population_per_km2 WHEN extremes.lo THEN 'min' WHEN extremes.hi THEN 'max' END"
    return df.withColumn("flags", expr(flags_expr)).drop("extremes")
