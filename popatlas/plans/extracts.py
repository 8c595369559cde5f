"""Jobs that validate, filter and profile a raw OSM extract before it is imported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.projection import mercator_x, mercator_y, in_mercator_bounds
from popatlas.functions.sql import double
from popatlas.functions.tiles import validate_zooms, explode_zooms, tile_x, tile_y
from popatlas.operators.elements import (
    IS_AREA_RELATION,
    member_ids_sql,
    union_elements,
    with_membership_flag,
    filter_required_elements,
)
from popatlas.operators.graph import compute_shortest_paths
from popatlas.operators.grouping import aggregate, newest
from popatlas.operators.joins import join_lookup
from popatlas.runtime import stage
from popatlas.schemas import ELEMENT_TABLES, TAG_KEYS
from popatlas.sources.store import Store
from popatlas.sources.tables import read_elements, read_table

# Bounding box as (west, south, east, north) in degrees.
DEFAULT_REGION = (10.5, 47.0, 15.5, 55.2)

# Distinct counts use HyperLogLog sketches with 2^14 registers, giving a standard error of 0.8%.
SKETCH_BITS = 14


def dangling_references(spark: SparkSession, source: str) -> DataFrame:
    """Find every reference from a way or relation to an element that is missing from the extract."""
    nodes, ways, relations = read_elements(spark, source)
    node_refs = newest(ways).selectExpr("id AS from_id", "posexplode(refs)")
    members = newest(relations).selectExpr("id AS from_id", "posexplode(members)")
    references = node_refs.selectExpr(
        "'way' AS from_type", "from_id", "pos", "'node' AS to_type", "col AS to_id"
    ).union(
        members.selectExpr(
            "'relation' AS from_type",
            "from_id",
            "pos",
            "col.type AS to_type",
            "col.ref AS to_id",
        )
    )
    existing_keys = (
        union_elements(nodes, ways, relations)
        .selectExpr("element_type AS to_type", "id AS to_id")
        .distinct()
    )
    return aggregate(
        join_lookup(references, existing_keys, ["to_type", "to_id"], "anti"),
        ["from_type", "from_id", "to_type", "to_id"],
        "int(count(*)) AS n_refs",
        "min(pos) AS first_position",
    )


def filter_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Filter an extract to administrative boundaries, places, and the ways and nodes they reference.

    Writes the retained elements unchanged. In the report, ``wanted`` distinguishes elements that match the
    filter from those retained only as dependencies.
    """
    wanted_expr = "coalesce(tags['boundary'] = 'administrative' OR tags['place'] IS NOT NULL, false) AS wanted"
    nodes, ways, relations = (
        newest(df).selectExpr("*", wanted_expr) for df in read_elements(spark, source)
    )
    relations = relations.filter("wanted")
    way_ids, node_ids = (
        relations.selectExpr(f"explode({member_ids_sql(element_type)})")
        for element_type in ("way", "node")
    )
    nodes, ways = filter_required_elements(nodes, ways, way_ids, node_ids, "wanted")
    written_elements = _write_extract(
        Store(spark, output), [nodes, ways, relations], "wanted"
    )
    return written_elements.selectExpr("element_type", "id", "version", wanted_expr)


def clip_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    region: Sequence[float] = DEFAULT_REGION,
) -> DataFrame:
    """Clip an extract to a region, keeping ways and boundaries that extend into it complete.

    Writes the retained elements unchanged. An element is ``direct`` if it, or one of its nodes, is in the region.
    """
    west, south, east, north = map(double, region)
    in_region_expr = (
        f"lon BETWEEN {west} AND {east} AND lat BETWEEN {south} AND {north} AS direct"
    )
    nodes, ways, relations = map(newest, read_elements(spark, source))
    nodes = nodes.selectExpr("*", in_region_expr)

    direct_nodes = stage(
        nodes.filter("direct").selectExpr("'node' AS type", "id AS ref")
    )
    node_refs = ways.selectExpr("id", "explode(refs) AS ref")
    direct_ways = stage(
        node_refs.join(direct_nodes, "ref", "semi")
        .selectExpr("'way' AS type", "id AS ref")
        .distinct()
    )
    members = relations.selectExpr("id", "inline(members)")
    direct_relation_ids = (
        members.join(direct_nodes.union(direct_ways), ["type", "ref"], "semi")
        .select("id")
        .distinct()
    )
    relations = stage(relations.join(direct_relation_ids, "id", "semi"))

    way_ids = relations.filter(IS_AREA_RELATION).selectExpr(
        f"explode({member_ids_sql('way')})"
    )
    ways = with_membership_flag(ways, direct_ways.select("ref"), "direct")
    nodes, ways = filter_required_elements(nodes, ways, way_ids, None, "direct")
    written_elements = _write_extract(
        Store(spark, output), [nodes, ways, relations], "direct"
    )
    return union_elements(
        written_elements.filter("element_type = 'node'").selectExpr(
            "id", "version", in_region_expr
        ),
        ways.select("id", "version", "direct"),
        relations.selectExpr("id", "version", "true AS direct"),
    )


def boundary_contributors(spark: SparkSession, source: str) -> DataFrame:
    """Count each user's contributions to the relations, ways and nodes that make up administrative boundaries."""
    nodes, ways, relations = read_elements(spark, source)
    boundaries = (
        newest(relations)
        .filter("tags['boundary'] = 'administrative'")
        .selectExpr("*", "id AS boundary_id")
    )
    members = boundaries.selectExpr(
        "boundary_id", f"explode({member_ids_sql('way')}) AS id"
    )
    border_ways = stage(
        join_lookup(members, newest(ways), "id").select(
            "boundary_id", "id", "user_id", "refs"
        )
    )
    node_editors = aggregate(nodes, ["id"], "max_by(user_id, version) AS user_id")
    border_nodes = join_lookup(
        border_ways.selectExpr("boundary_id", "explode(array_distinct(refs)) AS id"),
        node_editors,
        "id",
    )

    elements = union_elements(border_nodes, border_ways, boundaries)
    contributions = elements.selectExpr(
        "user_id", "stack(2, element_type, id, 'boundary', boundary_id) AS (kind, id)"
    ).distinct()
    return aggregate(
        contributions,
        ["user_id"],
        *(
            f"count_if(kind = '{element_type}') AS n_{element_type}s"
            for element_type in ELEMENT_TABLES
        ),
        "count_if(kind = 'boundary') AS n_boundaries",
    )


def relation_closure(spark: SparkSession, source: str) -> DataFrame:
    """Compute the transitive closure of the relations' subarea memberships, including cycles."""
    relations = read_table(spark, source, "osm_relations")
    subareas = (
        newest(relations)
        .selectExpr("id", "inline(members)")
        .filter("type = 'relation' AND role = 'subarea'")
    )
    edges = join_lookup(
        subareas.selectExpr("id AS a", "ref AS b"),
        relations.selectExpr("id AS b").distinct(),
        "b",
        "semi",
    )
    return compute_shortest_paths(edges).selectExpr(
        "a AS ancestor_id", "b AS descendant_id", "depth"
    )


def tag_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences and approximate distinct values of each tag key, to help choose the keys to import."""
    elements = union_elements(
        *(newest(df).select("tags") for df in read_elements(spark, source))
    )
    usage = aggregate(
        elements.selectExpr("element_type", "explode(tags) AS (tag_key, value)"),
        ["element_type", "tag_key"],
        "count(*) AS n_elements",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {SKETCH_BITS})) AS n_values",
    )
    return usage.withColumn("imported", usage["tag_key"].isin(*TAG_KEYS))


def node_coverage_by_tile(
    spark: SparkSession, source: str, *, zooms: Sequence[int] = (4, 7, 10)
) -> DataFrame:
    """Return the node count, latest edit time and approximate number of distinct mappers for each tile.

    Nodes are aggregated once, at the highest zoom; lower zooms roll up those counts and sketches.
    """
    max_zoom = str(validate_zooms(zooms)[-1])
    latest_value_exprs = (
        f"max_by({column}, version) AS {column}"
        for column in ("lon", "lat", "edited_at", "user_id")
    )
    nodes = aggregate(
        read_table(spark, source, "osm_nodes"), ["id"], *latest_value_exprs
    )
    tiles = aggregate(
        nodes.filter(in_mercator_bounds()),
        [
            f"{tile_x(mercator_x(), max_zoom)} AS fine_x",
            f"{tile_y(mercator_y(), max_zoom)} AS fine_y",
        ],
        "count(*) AS n_nodes",
        "max(edited_at) AS edited_at",
        f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS mappers",
    )
    return aggregate(
        tiles.selectExpr("*", explode_zooms(zooms)),
        [
            "z",
            f"shiftright(fine_x, {max_zoom} - z) AS x",
            f"shiftright(fine_y, {max_zoom} - z) AS y",
        ],
        "sum(n_nodes) AS n_nodes",
        "max(edited_at) AS last_edited_at",
        "hll_sketch_estimate(hll_union_agg(mappers)) AS n_mappers",
    )


def _write_extract(
    store: Store, elements: list[DataFrame], flag_column: str
) -> DataFrame:
    """Write nodes, ways and relations without the temporary ``flag_column``, and return their union."""
    tables = store.replace_all(
        {
            name: df.drop(flag_column)
            for name, df in zip(ELEMENT_TABLES.values(), elements)
        }
    )
    return union_elements(*tables.values())
