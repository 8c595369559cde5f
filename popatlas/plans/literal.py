"""Jobs that build and compare the density table for downstream consumers that depend on the literal rules."""

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.style import density_fill
from popatlas.operators import density, layers, literal, maps
from popatlas.operators.grouping import aggregate, first_per_key, union_by_name
from popatlas.operators.hierarchy import build_density_rows, find_polygons_in_country
from popatlas.operators.windows import DEFAULT_VIEW, View
from popatlas.runtime import run_in_parallel, stage
from popatlas.schemas import DENSITY_FIELDS
from popatlas.sources.density import write_density
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features

_LITERAL_ROWS_NAME = "density_literal_rows"


def density_table_literal(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    country: str | None = None,
    for_map: bool = False,
) -> DataFrame:
    """Build the density table using the literal rules, preserving their duplicate rows and tag precedence.

    Writes four intermediate tables, then appends each branch to ``density_literal_rows``. That table is reset
    on every run, so restarts are idempotent. The rows are then flagged for density extremes and overwrite
    ``density_literal``. Boundaries that would abort the whole statement in a database are quarantined in
    ``rejected_boundaries``. Geometry is joined last because n polygons can fan out to n^2 rows.

    If ``country`` is set, each row is emitted once per country polygon that contains it. If ``for_map`` is
    set, the rows also overwrite ``density``, the input table of the map jobs.
    """
    store = Store(spark, output)
    polygons, points = read_features(spark, source)
    parts = density.filter_admin_features(polygons)
    places = density.filter_numeric_population_places(points)

    boundaries = density.summarise_boundaries(parts)
    areas = store.replace(
        "boundary_areas", boundaries.select("osm_id", "n_polygons", "area_km2")
    )
    tagged_parts, matched_parts, single_part_df = run_in_parallel(
        spark,
        lambda: store.replace(
            "multi_polygon_tags", literal.filter_tagged_multi_parts(parts, areas)
        ),
        lambda: store.replace(
            "multi_polygon_matches", literal.match_multi_parts(parts, areas, places)
        ),
        lambda: stage(literal.build_single_part_branch(parts, areas, places)),
    )
    unique_populations = store.replace(
        "multi_polygon_unique_values", literal.find_unique_populations(matched_parts)
    )

    branches = {
        "multi_tag": literal.build_multi_tag_branch(tagged_parts, areas),
        "multi_place": literal.build_multi_place_branch(
            matched_parts, unique_populations, areas
        ),
        "single": single_part_df,
    }
    rejected_df = store.replace(
        "rejected_boundaries",
        literal.find_failing_boundaries(union_by_name(branches.values())),
    )
    for index, (branch_name, branch_df) in enumerate(branches.items()):
        store.append(
            _LITERAL_ROWS_NAME,
            literal.with_densities(branch_df, rejected_df),
            branch_name,
            first=index == 0,
        )
    processed_ids = (
        store.read(_LITERAL_ROWS_NAME, DENSITY_FIELDS)
        .select("osm_id")
        .union(rejected_df.select("osm_id"))
    )
    store.append(
        _LITERAL_ROWS_NAME,
        literal.build_unknown_rows(parts, areas, processed_ids),
        "unknown",
    )

    density_df = store.read(_LITERAL_ROWS_NAME, DENSITY_FIELDS)
    if country is not None:
        density_df = density_df.join(
            find_polygons_in_country(parts, polygons, country), "polygon_id"
        ).drop("border_id")
    with_geometry_df = density.flag_extremes(density_df).join(
        parts.select("polygon_id", "way"), "polygon_id"
    )
    stored_df = store.replace("density_literal", with_geometry_df)
    if for_map:
        write_density(
            store,
            source,
            density.DensityRules(country=country, literal=True),
            stored_df,
        )
    return stored_df.drop("way")


def compare_literal_map(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    view: View = DEFAULT_VIEW,
) -> DataFrame:
    """Render maps from the literal and clean density tables and report the differences.

    Writes ``density_literal``, builds its five ``literal_layer_*`` tables from the stored geometry, and
    rasterises ``literal_pixels`` and ``clean_pixels``. Returns one row per polygon in either table, with each
    side's row count, fill colour for the highest population, and pixel count. ``differs`` is true when the
    fill colours or pixel counts do not match.
    """
    store, view = Store(spark, output), View(*view)
    _, clean_df = run_in_parallel(
        spark,
        lambda: density_table_literal(spark, source, store.folder),
        lambda: stage(build_density_rows(*read_features(spark, source))),
    )
    literal_df = store.read("density_literal")
    tables = store.replace_all(
        {
            "literal_layer_unknown": layers.unknown(literal_df),
            "literal_layer_choropleth": layers.choropleth(literal_df),
            "literal_layer_outlines": layers.outlines(literal_df),
            "literal_layer_extreme_labels": layers.extreme_labels(literal_df),
            "literal_layer_labels": layers.labels(layers.label_points(literal_df)),
            "literal_pixels": _render_pixels(literal_df, view),
            "clean_pixels": _render_pixels(clean_df, view),
        }
    )
    comparison_df = _summarise_appearance(
        literal_df, tables["literal_pixels"], "literal"
    ).join(
        _summarise_appearance(clean_df, tables["clean_pixels"], "clean"),
        ["polygon_id", "osm_id"],
        "full",
    )
    return comparison_df.fillna(0).selectExpr(
        "polygon_id",
        "osm_id",
        "literal_rows",
        "clean_rows",
        "literal_fill",
        "clean_fill",
        "literal_pixels",
        "clean_pixels",
        "literal_vertices",
        "NOT literal_fill <=> clean_fill OR literal_pixels != clean_pixels AS differs",
    )


def _render_pixels(density_df: DataFrame, view: View) -> DataFrame:
    return maps.window_pixels(
        maps.in_view(first_per_key(density_df, ["polygon_id"], "population DESC"), view)
    )


def _summarise_appearance(
    density_df: DataFrame, pixels_df: DataFrame, prefix: str
) -> DataFrame:
    """Return each polygon's row, pixel and vertex counts and fill colour, in columns named with ``prefix``."""
    return aggregate(
        union_by_name(
            [density_df.selectExpr("*", "size(flatten(way)) AS n_vertices"), pixels_df]
        ),
        ["polygon_id", "osm_id"],
        f"count_if(px IS NULL) AS {prefix}_rows",
        f"count(px) AS {prefix}_pixels",
        f"sum(n_vertices) AS {prefix}_vertices",
        "max(population_per_km2) AS population_per_km2",
    ).selectExpr("* EXCEPT (population_per_km2)", f"{density_fill()} AS {prefix}_fill")
