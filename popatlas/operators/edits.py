"""Apply tag edits to imported features and incrementally update the density table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from popatlas.functions.geometry import BBOX_COLUMNS, polygon_box
from popatlas.functions.population import parse_population
from popatlas.operators import density
from popatlas.operators.grouping import aggregate, union_by_name
from popatlas.operators.hierarchy import find_polygons_in_country
from popatlas.operators.joins import (
    join_intersecting_boxes,
    push_down_keys,
    join_points_in_boxes,
)
from popatlas.runtime import stage
from popatlas.schemas import TAG_KEYS

FEATURE_KEY = ["feature_kind", "osm_id"]

# Number of versions per window partition when sorting a feature's edits.
VERSION_BLOCK_SIZE = 2**14


def apply_edits(
    features: DataFrame,
    feature_kind: str,
    latest_edits: DataFrame,
    keys: Sequence[str] = ("osm_id",),
) -> DataFrame:
    """Apply the single latest edit of each feature: a modification replaces all tags, a delete removes the feature."""
    edit_struct = f"struct(action, {', '.join(TAG_KEYS)}) AS edit"
    edits = latest_edits.filter(f"feature_kind = '{feature_kind}'").selectExpr(
        *keys, edit_struct
    )
    return (
        features.join(edits, list(keys), "left")
        .filter("NOT edit.action <=> 'delete'")
        .selectExpr(
            *(
                f"if(edit IS NULL, {c}, edit.{c}) AS {c}" if c in TAG_KEYS else c
                for c in features.columns
            )
        )
    )


class DensityUpdate(NamedTuple):
    """New rows for a density table, and the ``osm_id`` of the boundaries whose rows they replace."""

    rows: DataFrame
    boundaries: DataFrame


class Imported(NamedTuple):
    """The imported features before any edits, as the lookup tables used by an incremental update."""

    polygons_by_id: DataFrame
    polygon_boxes: DataFrame
    points_by_id: DataFrame
    points_by_name: DataFrame

    @classmethod
    def of(cls, polygons: DataFrame, points: DataFrame) -> "Imported":
        return cls(
            polygons,
            polygons.selectExpr("osm_id", *TAG_KEYS, *polygon_box()),
            points,
            points,
        )


def recompute_affected_rows(
    imported: Imported,
    latest_edits: DataFrame,
    changes: DataFrame,
    rules: density.DensityRules,
) -> DensityUpdate:
    """Recompute the density rows, without flags, for only the boundaries that ``changes`` can affect.

    ``latest_edits`` contains the latest edit of every edited feature. ``changes`` must be staged and contains
    both the new edits and the edits they supersede.
    """
    boxes = apply_edits(imported.polygon_boxes, "polygon", latest_edits)
    affected_ids = stage(_find_affected_boundaries(imported, boxes, changes, rules))
    polygons = apply_edits(
        _filter_by_ids(imported.polygons_by_id, affected_ids), "polygon", latest_edits
    )
    admin_polygons = stage(density.filter_admin_features(polygons, rules.levels))

    names = (
        admin_polygons.filter(f"{parse_population()} IS NULL").select("name").dropna()
    )
    edited_point_ids = stage(
        latest_edits.filter("feature_kind = 'point'")
        .join(names.distinct(), "name", "semi")
        .select("osm_id")
    )
    same_name_points = push_down_keys(imported.points_by_name, names, "name").join(
        edited_point_ids, "osm_id", "anti"
    )
    points = apply_edits(
        same_name_points.unionByName(
            _filter_by_ids(imported.points_by_id, edited_point_ids)
        ),
        "point",
        latest_edits,
    )

    density_polygons = density.select_density_polygons(admin_polygons, rules.levels)
    if rules.country is not None:
        country_ids = stage(
            density.filter_country_polygons(boxes, rules.country)
            .select("osm_id")
            .distinct()
        )
        country_polygons = apply_edits(
            _filter_by_ids(imported.polygons_by_id, country_ids),
            "polygon",
            latest_edits,
        )
        density_polygons = density_polygons.join(
            stage(
                find_polygons_in_country(
                    density_polygons, country_polygons, rules.country
                )
            ),
            "polygon_id",
            "semi",
        )
    return DensityUpdate(
        density.join_polygons(
            stage(rules.populations(admin_polygons, points)), density_polygons
        ),
        affected_ids,
    )


def refresh_extreme_flags(stored: DataFrame, update: DensityUpdate) -> DensityUpdate:
    """Set the min/max flags on an update and extend it to any stored boundaries whose flags change as a result."""
    unaffected = stored.join(update.boundaries, "osm_id", "anti").withColumnRenamed(
        "flags", "old_flags"
    )
    flagged = density.flag_extremes(union_by_name([unaffected, update.rows]))
    replaced_ids = stage(
        update.boundaries.union(
            flagged.filter("NOT flags <=> old_flags").select("osm_id")
        ).distinct()
    )
    return DensityUpdate(
        _filter_by_ids(flagged, replaced_ids).select(stored.columns), replaced_ids
    )


def diff_density_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that were inserted, deleted or updated (name or flags changed), with their latest values."""
    old, new = (
        df.selectExpr(
            "polygon_id",
            "coalesce(population, -1) AS number",
            f"struct(population, osm_id, name, population_per_km2, flags) AS {side}",
        )
        for df, side in ((before, "old"), (after, "new"))
    )
    change_type = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        WHEN NOT (old.name <=> new.name AND old.flags <=> new.flags) THEN 'update' END"""
    return (
        old.join(new, ["polygon_id", "number"], "full")
        .selectExpr(
            "polygon_id", f"{change_type} AS change", "coalesce(new, old) AS latest"
        )
        .filter("change IS NOT NULL")
        .selectExpr(
            "polygon_id", "latest.population", "change", "latest.* EXCEPT (population)"
        )
    )


def build_population_history(
    edits: DataFrame, version_block: int = VERSION_BLOCK_SIZE
) -> DataFrame:
    """Merge each feature's consecutive edits with the same population into runs with validity periods (SCD type 2).

    Runs are first built within blocks of versions to avoid skew from heavily edited features. Only the first
    and last run of a block can extend into another block, so only those are merged again per feature.
    """
    distinct_edits = edits.selectExpr(
        *FEATURE_KEY,
        "version AS first_version",
        f"if(action = 'delete', NULL, {parse_population()}) AS population",
        "edited_at AS valid_from",
    ).distinct()
    edits_with_block = distinct_edits.selectExpr(
        "*",
        "1L AS n_edits",
        "timestamp(NULL) AS valid_to",
        f"floor(first_version / {version_block}) AS block",
    )
    runs = _merge_runs(edits_with_block, [*FEATURE_KEY, "block"]).drop("block")
    is_first_or_last_run = "run_no = 1 OR valid_to IS NULL"
    cross_block_runs = _merge_runs(
        runs.filter(is_first_or_last_run).drop("run_no"), FEATURE_KEY
    )
    return (
        runs.filter(f"NOT ({is_first_or_last_run})")
        .unionByName(cross_block_runs)
        .drop("run_no")
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return push_down_keys(df, ids, "osm_id").join(ids, "osm_id", "semi")


def _find_affected_boundaries(
    imported: Imported,
    boxes: DataFrame,
    changes: DataFrame,
    rules: density.DensityRules,
) -> DataFrame:
    """Return the ids of the boundaries that may need recomputing.

    These are edited boundaries, boundaries without a valid population tag whose bounding box contains an edited
    point, and boundaries whose bounding box intersects that of an added or removed country polygon.
    """
    admin_boxes = density.filter_admin_features(boxes, rules.levels)
    polygon_edits = changes.filter("feature_kind = 'polygon'")
    edited_points = _filter_by_ids(
        imported.points_by_id, changes.filter("feature_kind = 'point'")
    ).select("way.*")
    affected_dfs = [
        polygon_edits,
        join_points_in_boxes(
            edited_points,
            admin_boxes.filter(f"{parse_population()} IS NULL").select(
                "osm_id", *BBOX_COLUMNS
            ),
        ),
    ]
    if rules.country is not None:
        versions = union_by_name(
            [
                polygon_edits,
                imported.polygon_boxes.join(polygon_edits, "osm_id", "semi"),
            ]
        )
        country_boxes = imported.polygon_boxes.join(
            density.filter_country_polygons(versions, rules.country), "osm_id", "semi"
        )
        affected_dfs.append(
            join_intersecting_boxes(
                admin_boxes.select("osm_id", *BBOX_COLUMNS),
                country_boxes.select(*BBOX_COLUMNS),
            )
        )
    return union_by_name(df.select("osm_id") for df in affected_dfs).distinct()


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY first_version)"
    is_run_start = f"NOT population <=> lag(population, 1, -1) {window} OR lag(valid_to) {window} IS NOT NULL"
    numbered = runs.selectExpr("*", f"{is_run_start} AS begins").selectExpr(
        "*", f"count_if(begins) {window} AS run_no"
    )
    merged = aggregate(
        numbered,
        [*keys, "run_no"],
        "min(first_version) AS first_version",
        "min(population) AS population",
        "sum(n_edits) AS n_edits",
        "min_by(valid_from, first_version) AS valid_from",
        "max_by(valid_to, first_version) AS valid_to",
    )
    return merged.selectExpr(
        "* EXCEPT (valid_to)",
        f"coalesce(valid_to, lead(valid_from) {window}) AS valid_to",
    )
