"""Streaming jobs that incrementally update the point and density tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from popatlas.operators import assembly
from popatlas.operators.edits import (
    FEATURE_KEY,
    Imported,
    recompute_affected_rows,
    refresh_extreme_flags,
)
from popatlas.operators.elements import has_any_tag
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import push_down_keys
from popatlas.plans.importing import describe_points
from popatlas.runtime import run_in_parallel, stage
from popatlas.schemas import POINT_TYPE, TABLE_SCHEMAS, TAG_KEYS, TAG_FIELDS
from popatlas.sources.density import open_density_table, require_mergeable_rules
from popatlas.sources.keyed import KeyedTable, get_or_build_lookup_table
from popatlas.sources.store import Store
from popatlas.sources.tables import (
    FEATURE_TABLES,
    fingerprint,
    read_features,
    read_table,
    stream_table,
)
from popatlas.streaming.runner import run_available_now


def stream_points_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert streaming node changes into the point table.

    The streaming state holds the latest version of each node, including deletes, so older changes that arrive late
    are ignored. A node is deleted from the table when it loses its last relevant tag, and inserted when it gains
    its first.
    """
    store = Store(spark, output)
    nodes_df = read_table(spark, source, "osm_nodes")
    table = KeyedTable(
        store,
        "map_points",
        f"osm_id bigint, version int, {TAG_FIELDS}, way {POINT_TYPE}",
        ["osm_id"],
    )
    if not table.exists():
        table.create(
            assembly.point_features(
                assembly.tagged_nodes(nodes_df), TAG_KEYS, "version"
            )
        )
    build_max_versions = partial(
        aggregate, nodes_df, ["id"], "max(version) AS imported"
    )
    versions_df = get_or_build_lookup_table(
        store,
        "node_versions",
        fingerprint(spark, source, ["osm_nodes"]),
        "id",
        build_max_versions,
    )

    def upsert_points(changes_df: DataFrame, _: int) -> None:
        stale_df = (
            push_down_keys(versions_df, changes_df, "id")
            .join(changes_df, "id")
            .filter("imported >= version")
        )
        newer_df = stage(changes_df.join(stale_df, "id", "anti"))
        tagged_df = newer_df.filter("action != 'delete'").filter(has_any_tag())
        table.merge(
            assembly.point_features(tagged_df, TAG_KEYS, "version"),
            newer_df.selectExpr("id AS osm_id"),
        )

    stream_df = stream_table(spark, source, "osm_changes", files_per_batch).filter(
        "element_type = 'node'"
    )
    latest_changes_df = _aggregate_latest_versions(
        stream_df.select("id", "version", "action", "lon", "lat", "tags"), ["id"]
    )
    run_available_now(latest_changes_df, store, "points", "update", upsert_points)
    return describe_points(table.read())


def stream_density_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally refresh the density table and its flags from streaming tag edits.

    ``winning_edits`` holds the highest-version edit of each feature. After each micro-batch, the boundaries it may
    affect are recomputed from those edits, using the rules the table was built with. Their features are read from
    sorted lookup tables that are built on the first run.
    """
    store = Store(spark, output)
    input_fingerprint = fingerprint(spark, source, FEATURE_TABLES)
    rules = require_mergeable_rules(store)

    def get_lookup_table(name: str, df: DataFrame) -> DataFrame:
        return get_or_build_lookup_table(
            store,
            name,
            input_fingerprint,
            "name" if name == "points_by_name" else "osm_id",
            lambda: df,
        )

    feature_dfs = Imported.of(*read_features(spark, source))._asdict()
    density_table = open_density_table(store, source, rules)
    imported = Imported(
        *run_in_parallel(
            spark, *(partial(get_lookup_table, *item) for item in feature_dfs.items())
        )
    )
    latest_edits_table = KeyedTable(
        store, "winning_edits", TABLE_SCHEMAS["tag_edits"], ["osm_id", "feature_kind"]
    )

    def merge_density(latest_edits_df: DataFrame, changed_edits_df: DataFrame) -> None:
        density_table.merge(
            *refresh_extreme_flags(
                density_table.read(),
                recompute_affected_rows(
                    imported, latest_edits_df, changed_edits_df, rules
                ),
            )
        )

    def process_batch(edits_df: DataFrame, _: int) -> None:
        latest_edits_df = (
            latest_edits_table.read()
            .join(edits_df, FEATURE_KEY, "anti")
            .unionByName(edits_df)
        )
        merge_density(
            latest_edits_df,
            stage(
                edits_df.unionByName(
                    latest_edits_table.rows_of(
                        edits_df.select("osm_id", "feature_kind")
                    )
                )
            ),
        )
        latest_edits_table.merge(edits_df)

    # A density table rebuilt since the last micro-batch is missing the edits processed so far, so reapply them.
    if latest_edits_table.exists() and store.snapshot("density") == store.snapshot(
        "density_rules"
    ):
        merge_density(latest_edits_table.read(), latest_edits_table.read())
    stream_df = stream_table(spark, source, "tag_edits", files_per_batch)
    run_available_now(
        _aggregate_latest_versions(stream_df, FEATURE_KEY),
        store,
        "density",
        "update",
        process_batch,
    )
    return density_table.read().drop("way")


def _aggregate_latest_versions(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    struct_expr = f"struct({', '.join(stream_df.columns)})"
    return aggregate(
        stream_df, keys, f"max_by({struct_expr}, version) AS highest"
    ).select("highest.*")
