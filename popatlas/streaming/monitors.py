"""Streaming jobs that monitor edits and map requests: stale tiles, alerts, edit activity and tile demand.

Replaying a micro-batch after a failure never double-counts: totals are either absolute values from the streaming
state, or are committed together with their batch ID. Features are joined per micro-batch rather than in the
streaming query, where Spark would not split the skewed join key of a frequently edited feature.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from popatlas.functions.geometry import BBOX_COLUMNS, point_box, polygon_box
from popatlas.functions.population import parse_population
from popatlas.functions.sql import double, utc_date
from popatlas.functions.tiles import METATILE_SIZE
from popatlas.operators import windows
from popatlas.operators.density import DISTRICT, filter_admin_features
from popatlas.operators.edits import FEATURE_KEY
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import push_down_keys, join_points_in_polygons
from popatlas.runtime import run_in_parallel, stage
from popatlas.schemas import TABLE_SCHEMAS
from popatlas.sources.keyed import KeyedTable, get_or_build_lookup_table
from popatlas.sources.store import Store
from popatlas.sources.tables import (
    FEATURE_TABLES,
    fingerprint,
    read_features,
    stream_table,
)
from popatlas.streaming.runner import run_available_now

_EDIT_KEY = [*FEATURE_KEY, "version"]
_ALERTS_SCHEMA = (
    "feature_kind string, osm_id bigint, version int, alert string, edited_at timestamp, user_id bigint, "
    "old_population int, new_population string"
)
_ACTIVITY_SCHEMA = "edit_day date, district_id bigint, n_edits bigint, n_deletes bigint, n_with_population bigint"


def stream_expired_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    zoom: int = 11,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the tiles that streaming tag edits invalidate for the renderer, with edit counts and last edit times."""
    store = Store(spark, output)
    polygons_df, points_df = read_features(spark, source)
    bboxes_df = _union_features(
        polygons_df.selectExpr("osm_id", *polygon_box()),
        points_df.selectExpr("osm_id", *point_box()),
    )
    bboxes_df = get_or_build_lookup_table(
        store,
        "feature_boxes",
        fingerprint(spark, source, FEATURE_TABLES),
        "osm_id",
        lambda: bboxes_df,
    )
    table = KeyedTable(
        store,
        "stale_tiles",
        "x int, y int, n_edits bigint, last_edited_at timestamp",
        ["x", "y"],
    )
    agg_exprs = ("sum(n_edits) AS n_edits", "max(last_edited_at) AS last_edited_at")

    def expire_tiles(edits_df: DataFrame, batch_id: int) -> None:
        per_feature_df = stage(
            aggregate(
                edits_df,
                FEATURE_KEY,
                "count(*) AS n_edits",
                "max(edited_at) AS last_edited_at",
            )
        )
        tiles_df = windows.in_tiles(
            push_down_keys(bboxes_df, per_feature_df, "osm_id").join(
                per_feature_df, FEATURE_KEY
            ),
            [zoom],
        ).distinct()
        table.accumulate(
            stage(aggregate(tiles_df, ["x", "y"], *agg_exprs)),
            f"batch{batch_id}",
            *agg_exprs,
        )

    stream_df = stream_table(spark, source, "tag_edits", files_per_batch)
    run_available_now(
        stream_df.dropDuplicates(_EDIT_KEY),
        store,
        "stale_tiles",
        "append",
        expire_tiles,
    )
    return table.read()


def stream_population_jumps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    factor: float = 2,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on edits that remove or invalidate a feature's imported population, or change it by ``factor`` or more."""
    store = Store(spark, output)
    polygons_df, points_df = read_features(spark, source)
    tags_df = _union_features(
        polygons_df.select("osm_id", "population"),
        points_df.select("osm_id", "population"),
    )
    populations_df = aggregate(
        tags_df, FEATURE_KEY, f"max({parse_population()}) AS old_population"
    )
    input_fingerprint = fingerprint(spark, source, FEATURE_TABLES)
    baseline_df = get_or_build_lookup_table(
        store,
        "imported_populations",
        input_fingerprint,
        "osm_id",
        populations_df.dropna,
    )
    table = KeyedTable(store, "population_alerts", _ALERTS_SCHEMA, _EDIT_KEY)
    new_population = parse_population("new_population")
    alert_expr = f"""CASE WHEN {new_population} IS NULL THEN 'lost'
        WHEN {new_population} != old_population
            AND greatest({new_population}, old_population) >= {double(factor)} * least({new_population}, old_population) THEN 'jump' END"""

    def upsert_alerts(edits_df: DataFrame, _: int) -> None:
        joined_df = push_down_keys(baseline_df, edits_df, "osm_id").join(
            edits_df, FEATURE_KEY
        )
        joined_df = joined_df.withColumnRenamed("population", "new_population")
        alerts_df = joined_df.selectExpr("*", f"{alert_expr} AS alert").filter(
            "alert IS NOT NULL"
        )
        table.merge(alerts_df.select(StructType.fromDDL(_ALERTS_SCHEMA).names))

    modifications_df = stream_table(spark, source, "tag_edits", files_per_batch).filter(
        "action = 'modify'"
    )
    run_available_now(
        modifications_df.dropDuplicates(_EDIT_KEY),
        store,
        "population_alerts",
        "append",
        upsert_alerts,
    )
    return table.read()


def stream_edits_by_district(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate edits to the point features that supply population data, by day and district.

    Edits to unknown points, or to points outside every district, are grouped under a null district. Late edits
    update the day on which they were made. Distinct mapper counts are not additive, so per-mapper totals are stored
    in ``edits_by_mapper`` and rolled up for the days and districts affected by each micro-batch.
    """
    store = Store(spark, output)
    keys = ["edit_day", "district_id"]
    polygons_df, points_df = read_features(spark, source)
    districts_df = filter_admin_features(polygons_df, [DISTRICT]).selectExpr(
        "polygon_id", "osm_id AS district_id", "way"
    )
    matched_df = join_points_in_polygons(
        points_df.select("osm_id", "way.*"), districts_df
    ).select("osm_id", "district_id")
    input_fingerprint = fingerprint(spark, source, FEATURE_TABLES)
    point_districts_df = get_or_build_lookup_table(
        store, "point_districts", input_fingerprint, "osm_id", matched_df.distinct
    )
    mapper_table = KeyedTable(
        store,
        "edits_by_mapper",
        f"{_ACTIVITY_SCHEMA}, user_id bigint",
        [*keys, "user_id"],
    )
    district_table = KeyedTable(
        store, "edits_by_district", f"{_ACTIVITY_SCHEMA}, n_mappers bigint", keys
    )
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in ("n_edits", "n_deletes", "n_with_population")
    ]

    def update_edit_counts(edits_df: DataFrame, batch_id: int) -> None:
        per_point_df = aggregate(
            edits_df,
            ["osm_id", f"{utc_date('edited_at')} AS edit_day", "user_id"],
            "count(*) AS n_edits",
            "count_if(action = 'delete') AS n_deletes",
            f"count_if(action != 'delete' AND {parse_population()} IS NOT NULL) AS n_with_population",
        )
        enriched_df = per_point_df.join(
            push_down_keys(point_districts_df, edits_df, "osm_id"), "osm_id", "left"
        )
        increments_df = stage(aggregate(enriched_df, [*keys, "user_id"], *sum_exprs))
        mapper_table.accumulate(increments_df, f"batch{batch_id}", *sum_exprs)
        affected_df = mapper_table.rows_of(increments_df.select(keys))
        district_table.merge(
            aggregate(affected_df, keys, *sum_exprs, "count(user_id) AS n_mappers"),
            increments_df,
        )

    stream_df = stream_table(spark, source, "tag_edits", files_per_batch).filter(
        "feature_kind = 'point'"
    )
    run_available_now(
        stream_df.dropDuplicates(_EDIT_KEY),
        store,
        "edits_by_district",
        "append",
        update_edit_counts,
    )
    return district_table.read()


def stream_tile_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count streaming map requests per day and metatile, to decide which tiles to pre-render.

    Invalid requests are written to ``rejected_requests``.
    """
    store = Store(spark, output)
    keys = ["request_day", "z", "meta_x", "meta_y"]
    requests_df = stream_table(spark, source, "viewports", files_per_batch)
    valid_df = windows.valid_requests(requests_df).dropDuplicates(["viewport_id"])
    invalid_df = windows.invalid_requests(requests_df).dropDuplicates(["viewport_id"])
    viewports_df = windows.with_window(valid_df).selectExpr(
        f"{utc_date('requested_at')} AS request_day", "zoom AS z", *BBOX_COLUMNS
    )
    counts_df = aggregate(
        windows.tile_ranges(viewports_df, METATILE_SIZE).toDF(*keys),
        keys,
        "count(*) AS n_requests",
    )
    demand_table = KeyedTable(
        store,
        "tile_demand",
        "request_day date, z int, meta_x int, meta_y int, n_requests bigint",
        keys,
    )
    rejected_table = KeyedTable(
        store,
        "rejected_requests",
        f"{TABLE_SCHEMAS['viewports']}, reason string",
        ["viewport_id"],
    )
    run_in_parallel(
        spark,
        lambda: run_available_now(
            counts_df,
            store,
            "tile_demand",
            "update",
            lambda batch_df, _: demand_table.merge(batch_df),
        ),
        lambda: run_available_now(
            invalid_df,
            store,
            "rejected_requests",
            "append",
            lambda batch_df, _: rejected_table.merge(batch_df),
        ),
    )
    return demand_table.read()


def _union_features(polygons_df: DataFrame, points_df: DataFrame) -> DataFrame:
    return polygons_df.selectExpr("*", "'polygon' AS feature_kind").union(
        points_df.selectExpr("*", "'point'")
    )
