"""Jobs that update stored tables incrementally from change feeds, instead of rebuilding them.

Each job runs an initial load from the source if its table is missing from ``output``, and then merges into it.
Merges are atomic and idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from popatlas.operators import assembly
from popatlas.operators.changes import (
    ELEMENT_KEY,
    apply_changes,
    filter_to_relation_members,
    find_stale_elements,
    select_latest_changes,
)
from popatlas.operators.edits import (
    FEATURE_KEY,
    Imported,
    diff_density_tables,
    recompute_affected_rows,
    refresh_extreme_flags,
)
from popatlas.operators.elements import format_elements, union_elements
from popatlas.operators.grouping import newest
from popatlas.plans.importing import describe_polygons
from popatlas.runtime import run_in_parallel, create_local_table, stage
from popatlas.schemas import ELEMENT_TABLES, TABLE_SCHEMAS
from popatlas.sources.density import open_density_table, require_mergeable_rules
from popatlas.sources.keyed import KeyedTable
from popatlas.sources.store import Store
from popatlas.sources.tables import read_elements, read_features, read_table

_APPLIED_CHANGES_SCHEMA = "element_type string, id bigint, version int, outcome string"


def apply_osm_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored nodes, ways and relations.

    ``applied_changes`` records the latest change to each element, including tombstones, so that an older,
    late-arriving change cannot restore a deleted element. Returns every remaining element and whether it was
    'kept', 'updated' or 'inserted'. Deletes do not cascade.
    """
    store = Store(spark, output)
    if store.snapshot("applied_changes") is None:
        initial_tables = dict(
            zip(ELEMENT_TABLES.values(), map(newest, read_elements(spark, source)))
        )
        store.replace_all(
            initial_tables
            | {
                "applied_changes": create_local_table(
                    spark, [], _APPLIED_CHANGES_SCHEMA
                )
            }
        )
    stored_tables = {
        element_type: store.read(name, TABLE_SCHEMAS[name])
        for element_type, name in ELEMENT_TABLES.items()
    }
    applied_changes = store.read("applied_changes", _APPLIED_CHANGES_SCHEMA)

    versions = (
        union_elements(*stored_tables.values())
        .select(*ELEMENT_KEY, "version")
        .union(applied_changes.drop("outcome"))
    )
    latest_changes = select_latest_changes(
        read_table(spark, source, "osm_changes"), versions
    )
    merged_tables = {
        ELEMENT_TABLES[element_type]: apply_changes(df, element_type, latest_changes)
        for element_type, df in stored_tables.items()
    }
    applied_changes = applied_changes.join(latest_changes, ELEMENT_KEY, "anti").union(
        latest_changes.select(applied_changes.columns)
    )
    tables = store.replace_all(merged_tables | {"applied_changes": applied_changes})

    elements = union_elements(*(tables[name] for name in merged_tables))
    outcomes = elements.join(
        tables["applied_changes"].drop("version"), ELEMENT_KEY, "left"
    )
    return format_elements(outcomes, "coalesce(outcome, 'kept') AS outcome")


def changed_features(spark: SparkSession, source: str) -> DataFrame:
    """Find the ways and relations that the change feed invalidates, directly or through their nodes and ways."""
    _, ways, relations = read_elements(spark, source)
    return find_stale_elements(ways, relations, _read_latest_changes(spark, source))


def update_boundary_polygons(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update boundary polygons from the change feed, reassembling only the stale relations.

    The feed must contain all changes since the source snapshot. All existing rows of stale relations are deleted;
    relations that fail to assemble are written to ``rejected_relations``. ``rebuilt`` flags the reassembled rows.
    """
    store = Store(spark, output)
    table = KeyedTable(
        store,
        "boundary_polygons",
        f"{TABLE_SCHEMAS['map_polygons']}, rebuilt boolean",
        ["osm_id"],
    )
    elements = read_elements(spark, source)

    def create_table_if_missing() -> None:
        if not table.exists():
            table.create(
                assembly.boundary_outlines(*elements)
                .polygons()
                .selectExpr("*", "false AS rebuilt")
            )

    def rebuild_stale_relations() -> tuple[DataFrame, DataFrame]:
        latest_changes = _read_latest_changes(spark, source)
        stale_relations = find_stale_elements(*elements[1:], latest_changes).filter(
            "element_type = 'relation'"
        )
        nodes, ways, relations = (
            apply_changes(df, element_type, latest_changes)
            for element_type, df in zip(ELEMENT_TABLES, elements)
        )
        outlines = assembly.boundary_outlines(
            *filter_to_relation_members(
                nodes, ways, relations.join(stale_relations, "id", "semi")
            )
        )
        store.replace("rejected_relations", outlines.rejected())
        return outlines.polygons().selectExpr(
            "*", "true AS rebuilt"
        ), stale_relations.selectExpr("-id AS osm_id")

    _, (rebuilt_polygons, stale_ids) = run_in_parallel(
        spark, create_table_if_missing, rebuild_stale_relations
    )
    table.merge(rebuilt_polygons, stale_ids)
    return describe_polygons(table.read().fillna({"rebuilt": False}), "rebuilt")


def upsert_density_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge all tag edits since the import into the stored density table, and return the changed rows.

    The result matches a full rebuild with the table's original rules: an edited point can change an unedited
    boundary, and a new extreme value changes the flags on other rows.
    """
    store = Store(spark, output)
    rules = require_mergeable_rules(store)
    latest_edits = stage(newest(read_table(spark, source, "tag_edits"), FEATURE_KEY))
    # An earlier merge may have applied any of the edits that make a polygon the country's border.
    relevant_edits = (
        latest_edits
        if rules.country is None
        else read_table(spark, source, "tag_edits")
    )
    table, update = run_in_parallel(
        spark,
        lambda: open_density_table(store, source, rules),
        lambda: recompute_affected_rows(
            Imported.of(*read_features(spark, source)),
            latest_edits,
            relevant_edits,
            rules,
        ),
    )
    before = table.read()
    table.merge(*refresh_extreme_flags(before, update))
    return diff_density_tables(before, table.read())


def _read_latest_changes(spark: SparkSession, source: str) -> DataFrame:
    return select_latest_changes(
        read_table(spark, source, "osm_changes"),
        union_elements(*read_elements(spark, source)),
    )
