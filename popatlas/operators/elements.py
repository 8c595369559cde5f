"""Helpers for raw OSM elements: extract tags, resolve references and union nodes, ways and relations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, map_keys

from popatlas.operators.grouping import union_by_name
from popatlas.runtime import stage
from popatlas.schemas import ELEMENT_TABLES, TAG_KEYS

# SQL predicate for relations whose member ways outline an area.
IS_AREA_RELATION = "tags['type'] IN ('boundary', 'multipolygon')"


def has_any_tag(keys: Sequence[str] = TAG_KEYS) -> Column:
    """Return whether ``tags`` contains any of the keys, regardless of value; false if ``tags`` is null."""
    key_array = lit(list(keys)).cast("array<string>")
    return coalesce(arrays_overlap(map_keys("tags"), key_array), lit(False))


def extract_tag_columns(keys: Sequence[str] = TAG_KEYS) -> list[Column]:
    """Return one string column per key from the ``tags`` map, null where the tag is absent."""
    tags = col("tags")
    return [tags[key].alias(key) for key in keys]


def member_ids_sql(member_type: str) -> str:
    """Return a SQL expression for the distinct ids of a relation's members of the given type."""
    return (
        f"array_distinct(filter(members, member -> member.type = '{member_type}').ref)"
    )


def union_elements(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> DataFrame:
    """Union nodes, ways and relations, adding an ``element_type`` discriminator column."""
    return union_by_name(
        df.selectExpr(f"'{element_type}' AS element_type", "*")
        for element_type, df in zip(ELEMENT_TABLES, (nodes, ways, relations))
    )


def format_elements(elements: DataFrame, *extra_columns: str) -> DataFrame:
    """Format unioned elements, with members as 'type:ref:role' and sorted tags as 'key=value'."""
    return elements.selectExpr(
        "element_type",
        "id",
        "version",
        *extra_columns,
        "lon",
        "lat",
        "refs",
        "transform(members, m -> concat(m.type, ':', string(m.ref), ':', m.role)) AS members",
        "coalesce(sort_array(transform(map_entries(tags), t -> concat(t.key, '=', t.value))), array()) AS tags",
    )


def filter_required_elements(
    nodes: DataFrame,
    ways: DataFrame,
    way_ids: DataFrame,
    node_ids: DataFrame | None,
    flag_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Keep the nodes and ways whose ``flag_col`` is true or whose id is listed, plus all nodes those ways reference."""
    required_ways = stage(_filter_flagged_or_listed(ways, way_ids, flag_col))
    referenced_ids = required_ways.selectExpr("explode(refs) AS id")
    return (
        _filter_flagged_or_listed(
            nodes,
            referenced_ids if node_ids is None else referenced_ids.union(node_ids),
            flag_col,
        ),
        required_ways,
    )


def with_membership_flag(
    elements: DataFrame, ids: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether an element's id is in ``ids``, which may contain duplicates."""
    distinct_ids = ids.toDF("id").distinct().selectExpr("id", "true AS listed")
    return elements.join(distinct_ids, "id", "left").selectExpr(
        "* EXCEPT (listed)", f"listed IS NOT NULL AS {output_col}"
    )


def _filter_flagged_or_listed(
    elements: DataFrame, ids: DataFrame, flag_col: str
) -> DataFrame:
    return (
        with_membership_flag(elements, ids, "needed")
        .filter(f"{flag_col} OR needed")
        .drop("needed")
    )
