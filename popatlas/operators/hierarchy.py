"""Spatial relationships between boundaries: containment, adjacency and overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from popatlas.functions.geometry import explode_edges, polygon_area
from popatlas.operators.density import (
    ALL_LEVELS,
    DENSITY_COLUMNS,
    MUNICIPALITY,
    DensityRules,
    filter_admin_features,
    join_polygons,
    filter_country_polygons,
    select_density_polygons,
    flag_extremes,
    flag_extremes_by_key,
)
from popatlas.operators.grouping import aggregate, union_by_name
from popatlas.operators.intersection import join_polygons_within
from popatlas.operators.joins import join_lookup
from popatlas.runtime import run_in_parallel, stage

_EDGE_KEY = ["level", "ax", "ay", "bx", "by"]
_PAIR_KEY = ["osm_id_a", "osm_id_b", "level"]
_SINGLE_EDGE_METRICS = ("1L AS n_edges", "hypot(bx - ax, by - ay) AS length_m")
_EDGE_AGGREGATES = ("sum(n_edges) AS n_edges", "sum(length_m) AS length_m")


def find_polygons_in_country(
    parts: DataFrame, polygons: DataFrame, country: str
) -> DataFrame:
    """Pair the ``polygon_id`` of each part with the ``border_id`` of every polygon of ``country`` that contains it."""
    borders = filter_country_polygons(polygons, country).selectExpr(
        "polygon_id AS border_id", "way"
    )
    return join_polygons_within(
        parts.select("polygon_id", "way"), borders, flat_too=True
    )


def build_density_rows(
    polygons: DataFrame, points: DataFrame, rules: DensityRules = DensityRules()
) -> DataFrame:
    """Build the density table, with one row per polygon and population.

    If ``rules`` specifies a country, only polygons contained in a single polygon of that country are included.
    """
    parts = select_density_polygons(polygons, rules.levels)
    if rules.country is None:
        populations = stage(rules.populations(polygons, points))
        return join_polygons(flag_extremes(populations), parts).select(*DENSITY_COLUMNS)
    populations, containment = run_in_parallel(
        polygons.sparkSession,
        lambda: stage(rules.populations(polygons, points)),
        lambda: stage(find_polygons_in_country(parts, polygons, rules.country)),
    )
    country_parts = parts.join(containment, "polygon_id", "semi")
    country_populations = populations.join(
        country_parts.select("osm_id").distinct(), "osm_id", "semi"
    )
    return join_polygons(flag_extremes(country_populations), country_parts).select(
        *DENSITY_COLUMNS
    )


def build_density_rows_by_country(
    polygons: DataFrame, points: DataFrame, borders: DataFrame, rules: DensityRules
) -> DataFrame:
    """Build the density table for every ``country`` with polygons in ``borders``, in a single pass."""
    parts = select_density_polygons(polygons, rules.levels)
    country_polygons = borders.selectExpr("polygon_id AS border_id", "country", "way")
    populations, containment = run_in_parallel(
        polygons.sparkSession,
        lambda: stage(rules.populations(polygons, points)),
        lambda: stage(
            join_polygons_within(
                parts.select("polygon_id", "osm_id", "way"),
                country_polygons,
                flat_too=True,
            )
        ),
    )
    country_populations = stage(
        join_polygons(populations, containment.drop("border_id").distinct())
    )
    flagged = flag_extremes_by_key(country_populations, "country")
    return parts.join(flagged, ["polygon_id", "osm_id"]).select(
        "country", *DENSITY_COLUMNS
    )


def compute_containment(
    polygons: DataFrame,
    child_levels: Sequence[str] = ALL_LEVELS[1:],
    parent_levels: Sequence[str] = ALL_LEVELS[:-1],
) -> DataFrame:
    """Pair each child boundary with the parents (lower ``admin_level``) that contain at least one of its polygons.

    ``n_within`` counts the contained polygons; ``whole`` is true if all polygons with non-zero area are contained.
    """
    children = filter_admin_features(polygons, child_levels).selectExpr(
        "polygon_id", "osm_id AS child_id", "admin_level AS child_level", "way"
    )
    parents = filter_admin_features(polygons, parent_levels).selectExpr(
        "polygon_id AS parent_polygon",
        "osm_id AS parent_id",
        "admin_level AS parent_level",
        "way",
    )
    pairs = aggregate(
        join_polygons_within(children, parents, "int(parent_level) < int(child_level)"),
        ["child_id", "parent_id"],
        "max(child_level) AS child_level",
        "max(parent_level) AS parent_level",
        "int(count(DISTINCT polygon_id)) AS n_within",
    )
    polygon_counts = aggregate(
        children, ["child_id"], f"count_if({polygon_area()} > 0) AS n_polygons"
    )
    return join_lookup(pairs, polygon_counts, "child_id").selectExpr(
        "* EXCEPT (n_polygons)", "n_within = n_polygons AS whole"
    )


def find_municipality_parents(
    polygons: DataFrame, parent_levels: Sequence[str]
) -> DataFrame:
    """Pair each municipality (``osm_id``) with every ``parent_id`` at the given levels that fully contains it."""
    return (
        compute_containment(polygons, [MUNICIPALITY], parent_levels)
        .filter("whole")
        .selectExpr("child_id AS osm_id", "parent_id")
    )


def find_shared_borders(parts: DataFrame) -> DataFrame:
    """Return pairs of same-level boundaries that share identical edges, with the edge count and total length."""
    simple_pairs, edge_owners = _find_shared_edges(parts)
    left, right = (
        edge_owners.selectExpr(*_EDGE_KEY, f"osm_id AS {alias}")
        for alias in ("osm_id_a", "osm_id_b")
    )
    multi_use_pairs = (
        left.join(right, _EDGE_KEY)
        .filter("osm_id_a < osm_id_b")
        .selectExpr("*", *_SINGLE_EDGE_METRICS)
    )
    borders = aggregate(
        union_by_name([simple_pairs, multi_use_pairs]), _PAIR_KEY, *_EDGE_AGGREGATES
    )
    return borders.selectExpr(
        "osm_id_a", "osm_id_b", "string(level) AS admin_level", "n_edges", "length_m"
    )


def build_adjacency_links(polygons: DataFrame) -> DataFrame:
    """Return one link ``a``-``b`` for each pair of adjacent municipalities."""
    return find_shared_borders(
        filter_admin_features(polygons, [MUNICIPALITY])
    ).selectExpr("osm_id_a AS a", "osm_id_b AS b")


def build_connectivity_links(polygons: DataFrame) -> DataFrame:
    """Return reduced adjacency links with the same connectivity: an edge's owners link only to their lowest ID."""
    simple_pairs, edge_owners = _find_shared_edges(
        filter_admin_features(polygons, [MUNICIPALITY])
    )
    return simple_pairs.selectExpr("osm_id_a AS a", "osm_id_b AS b").union(
        edge_owners.select("osm_id_a", "osm_id").distinct()
    )


def _find_shared_edges(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-pair totals for edges used exactly twice, and the owners of each edge used more than twice.

    Nearly all shared edges are used exactly twice. Their min and max owner IDs form the pair, avoiding a self-join.
    """
    edges = (
        parts.selectExpr(
            "osm_id", "try_cast(admin_level AS INT) AS level", "explode(way) AS ring"
        )
        .selectExpr("osm_id", "level", explode_edges("ring"))
        .filter("a != b")
        .selectExpr("osm_id", "level", "least(a, b) AS a", "greatest(a, b) AS b")
        .selectExpr(
            "osm_id", "level", "a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by"
        )
    )
    edge_usage = aggregate(
        edges,
        _EDGE_KEY,
        "min(osm_id) AS osm_id_a",
        "max(osm_id) AS osm_id_b",
        "count(*) AS n_uses",
    )
    shared_edges = edge_usage.filter("osm_id_a < osm_id_b").selectExpr(
        "*", *_SINGLE_EDGE_METRICS
    )
    multi_use_key = f"if(n_uses > 2, struct({', '.join(_EDGE_KEY)}), NULL) AS busy"
    pair_totals = stage(
        aggregate(shared_edges, [*_PAIR_KEY, multi_use_key], *_EDGE_AGGREGATES)
    )
    edge_owners = edges.join(
        pair_totals.filter("busy IS NOT NULL").select("busy.*", "osm_id_a"), _EDGE_KEY
    ).distinct()
    return pair_totals.filter("busy IS NULL"), edge_owners
