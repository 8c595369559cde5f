"""A literal implementation of the density rules, matching a script of plain SQL joins.

It differs from ``operators.density`` in two ways. Join fan-out is not deduplicated, so polygons can repeat. And
a single-polygon boundary's own population tag takes precedence over a matched place, even if the tag is malformed.
Each branch returns its selected population string in the ``chosen`` column.
"""

from pyspark.sql import DataFrame

from popatlas.functions.population import (
    is_ascii_digits,
    parse_number_lenient,
    rounded_density,
)
from popatlas.operators.density import (
    UNKNOWN_LEVELS,
    filter_admin_features,
    left_join_places,
)
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_lookup

_POLYGON_COLUMNS = ("polygon_id", "osm_id", "name", "way_area")


def filter_multi_part(parts: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep the polygons of multi-polygon boundaries; ``areas`` has one row per boundary."""
    return parts.join(areas.filter("n_polygons > 1"), "osm_id", "semi")


def filter_single_part(parts: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep the polygons of single-polygon boundaries."""
    return parts.join(areas.filter("n_polygons = 1"), "osm_id", "semi")


def filter_tagged_multi_parts(parts: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep the polygons of multi-polygon boundaries whose population tag is all digits."""
    return (
        filter_multi_part(parts, areas)
        .filter(is_ascii_digits())
        .select(*_POLYGON_COLUMNS, "population")
    )


def match_multi_parts(
    parts: DataFrame, areas: DataFrame, places: DataFrame
) -> DataFrame:
    """Left join places to the polygons of multi-polygon boundaries that have no all-digit population tag."""
    untagged = filter_multi_part(parts, areas).filter(f"NOT {is_ascii_digits()}")
    return left_join_places(untagged, places).select(
        *_POLYGON_COLUMNS, "point_population"
    )


def find_unique_populations(matched: DataFrame) -> DataFrame:
    """Return the population strings that occur exactly once among a boundary's matched places."""
    with_population = matched.filter("point_population IS NOT NULL")
    return aggregate(
        with_population, ["osm_id", "point_population"], "count(*) AS n_matches"
    ).filter("n_matches = 1")


def build_multi_tag_branch(tagged: DataFrame, areas: DataFrame) -> DataFrame:
    """Select the boundary's own population tag, repeating each row once per polygon of its boundary."""
    repeated = tagged.join(areas, "osm_id").selectExpr(
        "*", "explode(sequence(1, n_polygons))"
    )
    return repeated.selectExpr(*_POLYGON_COLUMNS, "area_km2", "population AS chosen")


def build_multi_place_branch(
    matched: DataFrame, unique_populations: DataFrame, areas: DataFrame
) -> DataFrame:
    """Join every row of a boundary to each of its unique populations, including polygons that contain no place."""
    chosen_populations = unique_populations.join(areas, "osm_id").selectExpr(
        "osm_id", "area_km2", "point_population AS chosen"
    )
    return matched.join(chosen_populations, "osm_id").select(
        *_POLYGON_COLUMNS, "area_km2", "chosen"
    )


def build_single_part_branch(
    parts: DataFrame, areas: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one row per matched place, or a single row if none matches but the population tag is all digits."""
    return (
        left_join_places(filter_single_part(parts, areas), places)
        .filter(f"{is_ascii_digits()} OR point_id IS NOT NULL")
        .join(areas, "osm_id")
        .selectExpr(
            *_POLYGON_COLUMNS,
            "area_km2",
            "coalesce(population, point_population) AS chosen",
        )
    )


def find_failing_boundaries(branch_rows: DataFrame) -> DataFrame:
    """Return the boundaries that have zero area or a ``chosen`` value that does not parse as a 32-bit integer."""
    is_unparseable = f"{parse_number_lenient('chosen')} IS NULL"
    return aggregate(
        branch_rows.filter(f"{is_unparseable} OR area_km2 = 0"),
        ["osm_id"],
        "max(name) AS name",
        f"if(any({is_unparseable}), 'not_an_integer', 'zero_area') AS reason",
        "min(chosen) AS population",
    )


def with_densities(branch_rows: DataFrame, failing_boundaries: DataFrame) -> DataFrame:
    """Compute the population and density for a branch's rows, excluding failing boundaries."""
    population_expr = parse_number_lenient("chosen")
    return branch_rows.join(failing_boundaries, "osm_id", "anti").selectExpr(
        *_POLYGON_COLUMNS,
        f"{population_expr} AS population",
        "area_km2",
        f"{rounded_density(population_expr)} AS population_per_km2",
    )


def build_unknown_rows(
    parts: DataFrame, areas: DataFrame, resolved_ids: DataFrame
) -> DataFrame:
    """Return rows with a null population and density for named districts and municipalities not in ``resolved_ids``."""
    named_parts = filter_admin_features(parts, UNKNOWN_LEVELS).filter(
        "name IS NOT NULL"
    )
    return (
        join_lookup(named_parts, resolved_ids.distinct(), "osm_id", "anti")
        .join(areas, "osm_id")
        .selectExpr(
            *_POLYGON_COLUMNS,
            "int(NULL) AS population",
            "area_km2",
            "double(NULL) AS population_per_km2",
        )
    )
