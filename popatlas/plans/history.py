"""Jobs that track population and density over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from popatlas.functions.population import parse_population
from popatlas.functions.sql import utc_date
from popatlas.operators import density
from popatlas.operators.edits import FEATURE_KEY, apply_edits, build_population_history
from popatlas.operators.grouping import aggregate, newest
from popatlas.operators.joins import join_points_in_polygons
from popatlas.runtime import run_in_parallel, stage
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features, read_table

DEFAULT_DATES = tuple(f"2024-{month:02d}-01" for month in range(1, 8))

_SNAPSHOT_KEY = ["as_of", "osm_id"]


def population_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each feature's population history from tag edits, with a validity interval per value (SCD Type 2)."""
    return Store(spark, output).replace(
        "population_history",
        build_population_history(read_table(spark, source, "tag_edits")),
    )


def density_by_month(
    spark: SparkSession, source: str, *, dates: Sequence[str] = DEFAULT_DATES
) -> DataFrame:
    """Summarise the density table per admin level as of the start (UTC) of each date.

    Edits change tags but not geometry, so areas and point-in-polygon matches by name are computed only once.
    Only narrow tag rows are replicated per date, and points are first filtered to candidate places.
    """
    polygons, points = read_features(spark, source)
    date_literals = ", ".join(
        f"DATE '{date.fromisoformat(day)}'" for day in sorted(set(dates))
    )
    as_of_expr = f"explode(array({date_literals})) AS as_of"
    edits = (
        read_table(spark, source, "tag_edits")
        .selectExpr("*", as_of_expr)
        .filter(f"{utc_date('edited_at')} < as_of")
    )
    latest_edits = stage(newest(edits, ["as_of", *FEATURE_KEY]))

    def build_snapshots(features: DataFrame, feature_kind: str) -> DataFrame:
        return apply_edits(
            features.selectExpr("*", as_of_expr),
            feature_kind,
            latest_edits,
            _SNAPSHOT_KEY,
        )

    edited_points = latest_edits.filter("feature_kind = 'point'").select("osm_id")
    candidate_place_ids = (
        density.filter_populated_places(points)
        .selectExpr("point_id AS osm_id")
        .union(edited_points)
        .distinct()
    )
    admin_polygons, places = run_in_parallel(
        spark,
        lambda: stage(
            density.filter_admin_features(
                build_snapshots(polygons.drop("way"), "polygon")
            )
        ),
        lambda: stage(
            density.filter_populated_places(
                build_snapshots(
                    points.join(candidate_place_ids, "osm_id", "semi"), "point"
                )
            )
        ),
    )

    # Polygons imported as boundaries have their area computed during the scan; only the others need a join.
    is_imported_boundary = coalesce(expr(density.is_admin()), lit(False))
    boundary_polygons = polygons.filter(is_imported_boundary).unionByName(
        polygons.filter(~is_imported_boundary).join(
            admin_polygons, "polygon_id", "semi"
        )
    )
    missing_population = admin_polygons.filter(f"{parse_population()} IS NULL")
    name_matches = (
        missing_population.select("polygon_id", "name")
        .distinct()
        .join(places.select("name").distinct(), "name")
    )
    areas, candidate_polygons = run_in_parallel(
        spark,
        lambda: stage(density.polygon_areas(boundary_polygons)),
        lambda: stage(
            polygons.select("polygon_id", "way").join(name_matches, "polygon_id")
        ),
    )
    boundaries = aggregate(
        admin_polygons.join(areas, "polygon_id"),
        _SNAPSHOT_KEY,
        *density.BOUNDARY_AGGREGATES,
    )

    place_locations = places.select("point_id", "name", "x", "y").distinct()
    spatial_matches = join_points_in_polygons(
        place_locations, candidate_polygons, on=["name"], key=["polygon_id", "name"]
    )
    matches = spatial_matches.join(places, ["point_id", "name"]).join(
        missing_population, ["as_of", "polygon_id", "name"]
    )
    return _summarise_by_date_and_level(
        density.filter_visible_boundaries(
            density.resolve_populations(boundaries, matches, _SNAPSHOT_KEY)
        )
    )


def _summarise_by_date_and_level(populations: DataFrame) -> DataFrame:
    per_boundary = aggregate(
        populations,
        [*_SNAPSHOT_KEY, "admin_level"],
        "count(population) AS n_values",
        "max(population) AS population",
        "min(population_per_km2) AS lowest",
        "max(population_per_km2) AS highest",
    )
    return aggregate(
        per_boundary,
        ["as_of", "admin_level"],
        "count_if(n_values > 0) AS n_known",
        "count_if(n_values = 0) AS n_unknown",
        "count_if(n_values > 1) AS n_ambiguous",
        "sum(if(n_values = 1, population, 0)) AS population",
        "min(lowest) AS min_density",
        "max(highest) AS max_density",
    )
