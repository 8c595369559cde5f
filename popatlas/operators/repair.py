"""Geometry repair for relations with unclosed or intersecting rings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from popatlas.functions.geometry import SLIVER_AREA_M2, line_length
from popatlas.functions.sql import double, total
from popatlas.kernels.mending import Step, match_mutual_nearest, find_surplus_ways
from popatlas.kernels.overlay import in_odd_number
from popatlas.operators.assembly import Outlines
from popatlas.operators.batches import map_batches
from popatlas.operators.clipping import subdivide_polygons
from popatlas.operators.grouping import aggregate
from popatlas.operators.intersection import (
    compute_overlap_areas,
    find_candidate_piece_pairs,
    with_validity,
)
from popatlas.operators.overlay import combine
from popatlas.operators.rings import WAY_ENDS, stitch_rings
from popatlas.runtime import checkpoint, stage
from popatlas.schemas import LINE_TYPE

MAX_GAP_RATIO = 0.5

_BRIDGES_TYPE = (
    f"array<struct<way_id:bigint,first_node:bigint,last_node:bigint,way:{LINE_TYPE}>>"
)


class RepairResult(NamedTuple):
    """The planned repair actions for each relation, and the polygons of those successfully repaired."""

    actions: DataFrame
    polygons: DataFrame


def find_invalid_relations(outlines: Outlines) -> DataFrame:
    """Return the rejected relations, plus those with invalid or overlapping polygons (reason 'crossing')."""
    shapes = outlines.polygons().selectExpr(
        "-osm_id AS relation_id", "polygon_id", "array(way) AS polygons"
    )
    validated = checkpoint(with_validity(shapes))
    multi_ring_ids = (
        outlines.rings.where("n_rings > 1").select("relation_id").distinct()
    )
    valid_shapes = validated.where("valid").join(multi_ring_ids, "relation_id", "semi")
    pieces = checkpoint(
        subdivide_polygons(
            valid_shapes.selectExpr("relation_id", "polygon_id", "polygons[0] AS way")
        )
    )
    pairs = find_candidate_piece_pairs(
        pieces, pieces.withColumnRenamed("polygon_id", "other_id"), on=["relation_id"]
    )
    overlaps = compute_overlap_areas(pairs.where("polygon_id < other_id"))
    overlap_checks = aggregate(
        overlaps, ["relation_id"], f"sum(area_m2) <= {SLIVER_AREA_M2} AS valid"
    )
    all_checks = validated.select("relation_id", "valid").union(overlap_checks)
    crossing_relations = (
        all_checks.where("NOT valid")
        .selectExpr("relation_id", "'crossing' AS fault")
        .distinct()
    )
    return (
        outlines.relations.join(crossing_relations, "relation_id", "left")
        .selectExpr("relation_id", "tags", "coalesce(reason, fault) AS reason")
        .where("reason IS NOT NULL")
    )


def repair_outlines(
    members: DataFrame, max_gap_ratio: float = MAX_GAP_RATIO
) -> RepairResult:
    """Build valid polygons from the member ways of invalid relations.

    Missing nodes are skipped, spurs dropped and gaps bridged with straight lines. The resulting rings are
    combined with the even-odd rule, which resolves self-intersections. A relation is left unrepaired if its total
    gap length exceeds ``max_gap_ratio`` of its total way length, as the shape would be unreliable.
    """
    ways = members.where("size(way) > 0")
    plans = stage(_build_repair_plans(ways))
    accepted_plans = plans.where(f"gap_m <= {double(max_gap_ratio)} * length_m")

    # Duplicate the endpoints: stitching drops the junction vertex, which two ways no longer share if its node is missing.
    padded_way_expr = "concat(slice(way, 1, 1), way, slice(way, -1, 1)) AS way"
    retained_ways = (
        ways.join(accepted_plans, "relation_id", "semi")
        .join(
            accepted_plans.selectExpr("relation_id", "explode(spurs) AS way_id"),
            ["relation_id", "way_id"],
            "anti",
        )
        .selectExpr("relation_id", "way_id", "first_node", "last_node", padded_way_expr)
    )
    bridges = accepted_plans.selectExpr("relation_id", "inline(bridges)")
    repaired_ways = stage(retained_ways.unionByName(bridges))
    relations = aggregate(repaired_ways, ["relation_id"], WAY_ENDS)
    rings = stitch_rings(relations, repaired_ways, on=["relation_id", "way_id"]).where(
        "size(ring) >= 4"
    )
    return RepairResult(
        plans.selectExpr(
            "* EXCEPT (spurs, bridges)",
            "size(spurs) AS n_spurs",
            "size(bridges) AS n_gaps",
        ),
        combine(
            rings.selectExpr("relation_id", "array(ring) AS rings"),
            ["relation_id"],
            rule=in_odd_number,
        ),
    )


def _build_repair_plans(ways: DataFrame) -> DataFrame:
    """Determine the ``spurs`` to drop and the ``bridges`` to add for each relation, using only way endpoints."""
    endpoints_expr = "struct(way_id, first_node, last_node, way[0] AS head, element_at(way, -1) AS tail)"
    relations = aggregate(
        ways,
        ["relation_id"],
        f"sum({line_length()}) AS length_m",
        "sum(n_missing) AS n_nodes_skipped",
        f"sort_array(collect_list({endpoints_expr})) AS ends",
    )
    bridges_arrow_type = to_arrow_type(DataType.fromDDL(_BRIDGES_TYPE))

    def process_batch(batch):
        spurs, bridges = zip(*map(_plan_repair, batch["ends"].to_pylist()))
        with_spurs = batch.drop_columns(["ends"]).append_column(
            "spurs", pa.array(spurs, pa.list_(pa.int64()))
        )
        yield with_spurs.append_column("bridges", pa.array(bridges, bridges_arrow_type))

    gap_m = total(f"transform(bridges, bridge -> {line_length('bridge.way')})")
    plans = map_batches(
        relations,
        process_batch,
        ["ends"],
        f"spurs array<bigint>, bridges {_BRIDGES_TYPE}",
    )
    return plans.selectExpr("*", f"{gap_m} AS gap_m")


def _plan_repair(ways: list[dict]) -> tuple[list[int], list[tuple]]:
    spurs, dangling_nodes = find_surplus_ways(
        [Step(way["way_id"], way["first_node"], way["last_node"]) for way in ways]
    )
    node_coords = {way["first_node"]: way["head"] for way in ways} | {
        way["last_node"]: way["tail"] for way in ways
    }
    dangling_points = np.array(
        [
            complex(node_coords[node]["x"], node_coords[node]["y"])
            for node in dangling_nodes
        ]
    )
    gaps = [
        (dangling_nodes[i], dangling_nodes[j])
        for i, j in match_mutual_nearest(dangling_points)
    ]
    return spurs, [
        (-gap_id, a, b, [node_coords[a], node_coords[b]])
        for gap_id, (a, b) in enumerate(gaps, 1)
    ]
