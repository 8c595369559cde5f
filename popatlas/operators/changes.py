"""Change feed processing for raw elements. The highest version wins, so ordering and duplicates do not matter."""

from pyspark.sql import DataFrame

from popatlas.operators.elements import member_ids_sql
from popatlas.operators.grouping import aggregate, newest, union_by_name
from popatlas.runtime import stage

ELEMENT_KEY = ["element_type", "id"]


def select_latest_changes(changes: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return each element's latest change, if it is newer than all of its ``stored_versions``.

    Adds ``outcome``: 'deleted', 'updated' or 'inserted'. The feed is staged first, so that Spark knows its
    size and can broadcast a small feed instead of shuffling the much larger store.
    """
    latest_changes = stage(newest(changes, ELEMENT_KEY))
    max_stored_versions = aggregate(
        stored_versions.join(latest_changes, ELEMENT_KEY, "semi"),
        ELEMENT_KEY,
        "max(version) AS stored_version",
    )
    outcome = "if(action = 'delete', 'deleted', if(stored_version IS NULL, 'inserted', 'updated'))"
    return stage(
        latest_changes.join(max_stored_versions, ELEMENT_KEY, "left")
        .filter("stored_version IS NULL OR version > stored_version")
        .selectExpr("* EXCEPT (stored_version)", f"{outcome} AS outcome")
    )


def apply_changes(
    elements: DataFrame, element_type: str, latest_changes: DataFrame
) -> DataFrame:
    """Apply upserts and deletes to one element table, replacing null ``refs`` and ``members`` with empty arrays."""
    type_changes = latest_changes.filter(f"element_type = '{element_type}'")
    upserts = type_changes.filter("action != 'delete'").select(elements.columns)
    return (
        elements.join(type_changes, "id", "anti")
        .unionByName(upserts)
        .selectExpr(
            *(
                (
                    f"coalesce({name}, array()) AS {name}"
                    if name in ("refs", "members")
                    else name
                )
                for name in elements.columns
            )
        )
    )


def find_stale_elements(
    ways: DataFrame, relations: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the ways and relations whose features are affected by the changes, with the most direct ``cause``."""
    changed = latest_changes.selectExpr(
        *ELEMENT_KEY, "if(action = 'delete', 'deleted', 'edited') AS cause"
    )
    stale = changed.filter("element_type = 'node'")
    stale_by_type = []
    for element_type, elements, child_ids_expr in (
        ("way", ways, "refs"),
        ("relation", relations, member_ids_sql("way")),
    ):
        direct_changes = changed.filter(f"element_type = '{element_type}'")
        references = newest(elements).selectExpr(
            f"'{element_type}' AS element_type",
            "id",
            f"explode({child_ids_expr}) AS part",
        )
        dependants = (
            references.join(
                stale.selectExpr("id AS part", "element_type AS cause"), "part"
            )
            .drop("part")
            .distinct()
        )
        stale = stage(
            direct_changes.unionByName(dependants.join(direct_changes, "id", "anti"))
        )
        stale_by_type.append(stale)
    return union_by_name(stale_by_type)


def filter_to_relation_members(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter nodes and ways to those referenced by a small set of relations, to avoid shuffling the rest.

    All three outputs are staged, so no task holds buffers for both these joins and the downstream assembly.
    """
    nodes = nodes.select("id", "version", "lon", "lat")
    relations = stage(relations)
    ways = stage(
        ways.join(
            relations.selectExpr(f"explode({member_ids_sql('way')}) AS id").distinct(),
            "id",
            "semi",
        )
    )
    return (
        stage(
            nodes.join(ways.selectExpr("explode(refs) AS id").distinct(), "id", "semi")
        ),
        ways,
        relations,
    )
