"""Jobs that import an extract into the point, line and polygon tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import (
    BBOX_COLUMNS,
    line_box,
    line_length,
    point_box,
    polygon_box,
)
from popatlas.functions.projection import to_mercator
from popatlas.operators import assembly
from popatlas.operators.elements import has_any_tag, format_elements, union_elements
from popatlas.operators.grouping import aggregate, newest
from popatlas.operators.repair import (
    MAX_GAP_RATIO,
    find_invalid_relations,
    repair_outlines,
)
from popatlas.runtime import stage
from popatlas.schemas import ELEMENT_TABLES, POLYGON_KEYS, TAG_KEYS
from popatlas.sources.pbf import decode_blocks, read_blocks
from popatlas.sources.store import Store
from popatlas.sources.tables import read_elements, read_table


def import_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tag_keys: Sequence[str] = TAG_KEYS,
    polygon_keys: Sequence[str] = POLYGON_KEYS,
) -> DataFrame:
    """Import a PBF extract into the feature tables used for analysis and rendering.

    Elements with any of ``tag_keys`` become features, with those tags as columns; other nodes and ways
    only supply geometry. The feature and reject tables overwrite any previous import in a single commit.
    Returns each feature's tags, size and bounding box.
    """
    decoded = decode_blocks(read_blocks(spark, source))
    features = assembly.feature_tables(
        *(decoded[name] for name in ELEMENT_TABLES.values()), tag_keys, polygon_keys
    )
    tables = Store(spark, output).replace_all(
        features | {"damaged_blocks": decoded["damaged_blocks"]}
    )

    def describe_features(
        kind: str, n_vertices_expr: str, area_expr: str, bbox_exprs: list[str]
    ) -> DataFrame:
        tag_columns = (f"`{key}`" for key in tag_keys)
        return tables[f"map_{kind}s"].selectExpr(
            f"'{kind}' AS kind",
            "osm_id",
            *tag_columns,
            f"{n_vertices_expr} AS n_vertices",
            f"float({area_expr}) AS way_area",
            *bbox_exprs,
        )

    return (
        describe_features("point", "1", "NULL", point_box())
        .union(describe_features("line", "size(way)", "NULL", line_box()))
        .union(
            describe_features(
                "polygon", "size(flatten(way))", "way_area", polygon_box()
            )
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(BBOX_COLUMNS)})",
            *(f"round({bound}, 2) AS {bound}" for bound in BBOX_COLUMNS),
        )
    )


def decode_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a PBF extract into node, way and relation tables.

    Elements are deduplicated by id and version, so older versions are kept. Corrupt blocks yield no elements
    and are written to ``damaged_blocks``.
    """
    decoded = decode_blocks(read_blocks(spark, source))
    deduplicated = {
        name: newest(decoded[name], ["id", "version"])
        for name in ELEMENT_TABLES.values()
    }
    tables = Store(spark, output).replace_all(decoded | deduplicated)
    return format_elements(union_elements(*(tables[name] for name in deduplicated)))


def import_points(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the point table, with a Mercator point and tag columns for each tagged node.

    Nodes outside the Mercator latitude bounds are written to ``rejected_nodes``.
    """
    tagged_nodes = stage(assembly.tagged_nodes(read_table(spark, source, "osm_nodes")))
    tables = Store(spark, output).replace_all(
        {
            "map_points": assembly.point_features(tagged_nodes),
            "rejected_nodes": assembly.rejected_nodes(tagged_nodes),
        }
    )
    return describe_points(tables["map_points"])


def assemble_ways(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each way's node ids to a line geometry, and report which ways cannot be built."""
    ways = newest(read_table(spark, source, "osm_ways"))
    nodes = read_table(spark, source, "osm_nodes")
    return assembly.trace_ways(ways, nodes, assembly.DEGREES).selectExpr(
        "way_id",
        "status",
        "n_vertices",
        "n_missing",
        "closed",
        "if(status = 'ok', way.x, NULL) AS lons",
        "if(status = 'ok', way.y, NULL) AS lats",
        f"if(status = 'ok', {line_length(to_mercator('way'))}, NULL) AS length_m",
    )


def import_way_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split tagged ways into polygons (closed ways with a place tag) and lines.

    Ways that are too short or reference a missing node are written to ``rejected_ways``.
    """
    ways = newest(read_table(spark, source, "osm_ways")).filter(has_any_tag())
    features = assembly.way_features(
        ways, stage(assembly.trace_ways(ways, read_table(spark, source, "osm_nodes")))
    )
    tables = Store(spark, output).replace_all(
        {
            "way_lines": features.lines,
            "way_polygons": features.polygons,
            "rejected_ways": features.rejected,
        }
    )
    lines = tables["way_lines"].selectExpr(
        "osm_id", "'line' AS kind", *TAG_KEYS, "float(NULL) AS way_area", "way"
    )
    polygons = tables["way_polygons"].selectExpr(
        "osm_id", "'polygon'", *TAG_KEYS, "way_area", "way[0]"
    )
    return lines.union(polygons).selectExpr(
        "osm_id",
        "kind",
        *TAG_KEYS,
        "size(way) AS n_vertices",
        f"{line_length()} AS length_m",
        "way_area",
        *line_box(),
    )


def import_boundary_polygons(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assemble the ways of boundary and multipolygon relations into polygons, one per outer ring.

    A relation whose ways do not form closed rings yields no polygons and is written to ``rejected_relations``.
    """
    outlines = assembly.boundary_outlines(*read_elements(spark, source))
    tables = Store(spark, output).replace_all(
        {
            "boundary_polygons": outlines.polygons(),
            "rejected_relations": outlines.rejected(),
        }
    )
    return describe_polygons(tables["boundary_polygons"])


def import_boundary_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the outlines of boundary and multipolygon relations, one closed line per ring."""
    outlines = assembly.boundary_outlines(*read_elements(spark, source))
    lines = Store(spark, output).replace(
        "boundary_lines", outlines.lines(TAG_KEYS, "n_ways")
    )
    return lines.selectExpr(
        "osm_id",
        *TAG_KEYS,
        "n_ways",
        "size(way) AS n_vertices",
        f"{line_length()} AS length_m",
        *line_box(),
    )


def broken_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """List the relations that the import rejects, with the reason and the ways or nodes to fix."""
    nodes, ways, relations = read_elements(spark, source)
    area_relations = assembly.area_relations(newest(relations))
    members = assembly.member_ways(
        area_relations, assembly.trace_members(area_relations, ways, nodes)
    )
    return assembly.rejected_relations(
        area_relations.join(assembly.check_relations(members), "relation_id")
    )


def repair_boundaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_gap_share: float = MAX_GAP_RATIO,
) -> DataFrame:
    """Repair invalid boundaries by closing gaps, removing spurs and resolving ring intersections.

    Writes ``repaired_polygons`` with the schema of the polygon table. For review, returns each invalid
    relation with its failure reason, the repairs applied and whether they produced polygons.
    """
    outlines = assembly.boundary_outlines(*read_elements(spark, source))
    invalid_relations = stage(find_invalid_relations(outlines))
    repairs = repair_outlines(
        outlines.members.join(invalid_relations, "relation_id", "semi"), max_gap_share
    )
    geometries = repairs.polygons.join(invalid_relations, "relation_id").selectExpr(
        "-relation_id AS osm_id",
        "row_number() OVER (PARTITION BY relation_id ORDER BY array_min(way[0]), area_m2) - 1L AS ring_id",
        "tags",
        "way",
    )
    polygons = Store(spark, output).replace(
        "repaired_polygons", assembly.polygon_table(geometries)
    )
    polygon_stats = aggregate(
        polygons,
        ["-osm_id AS relation_id"],
        "int(count(*)) AS n_polygons",
        "sum(way_area) AS area_m2",
    )
    return (
        invalid_relations.join(repairs.actions, "relation_id", "left")
        .join(polygon_stats, "relation_id", "left")
        .fillna(0)
        .selectExpr(
            "relation_id",
            "tags['name'] AS name",
            "tags['admin_level'] AS admin_level",
            "reason",
            "n_polygons > 0 AS repaired",
            "n_nodes_skipped",
            "n_spurs",
            "n_gaps",
            "gap_m",
            "n_polygons",
            "area_m2",
        )
    )


def describe_points(points: DataFrame) -> DataFrame:
    """Replace point geometry with coordinates rounded to the centimetre."""
    return points.selectExpr(
        "* EXCEPT (way)", "round(way.x, 2) AS x", "round(way.y, 2) AS y"
    )


def describe_polygons(polygons: DataFrame, *extra_columns: str) -> DataFrame:
    """Replace polygon geometry with its hole count, vertex count and bounding box."""
    count_exprs = ("size(way) - 1 AS n_holes", "size(flatten(way)) AS n_vertices")
    return polygons.selectExpr(
        "osm_id", *TAG_KEYS, *count_exprs, "way_area", *polygon_box(), *extra_columns
    )
