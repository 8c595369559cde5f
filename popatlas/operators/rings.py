"""Assemble ways into closed rings, and rings into polygons with holes.

Geometry is only collected at the level of the ring or polygon it belongs to.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from popatlas.functions.geometry import interior_point, point, ring_area
from popatlas.functions.sql import drop_last, let
from popatlas.kernels.chains import build_closed_walks
from popatlas.kernels.ragged import list_parent_indices, take_with_columns
from popatlas.operators.batches import map_batches
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_points_in_polygons

# Aggregate expression that collects the endpoints of a relation's ways, as required by ``stitch_rings``.
WAY_ENDS = "sort_array(collect_list(struct(way_id, first_node, last_node))) AS way_ends"


def stitch_rings(
    relations: DataFrame, ways: DataFrame, on: Sequence[str] = ("way_id",)
) -> DataFrame:
    """Merge the ways of each relation into rings by matching their end nodes.

    Way order is computed from ``way_ends`` alone, in which every node must occur an even number of times.
    The ``way`` geometry is joined afterwards, using the join keys ``on``. Returns ``relation_id``, ``ring_id``
    (unique within the relation), the relation's ``n_rings``, and the ring's ``n_ways`` and vertices (``ring``).
    """
    ordered_ways = map_batches(
        relations.select("relation_id", "way_ends"),
        _order_ways,
        ["way_ends"],
        "way_id bigint, ring_id bigint, n_rings bigint, step int, backwards boolean",
    )
    segment_expr = (
        f"struct(step, {drop_last('if(backwards, reverse(way), way)')} AS vertices)"
    )
    ring_expr = let(
        "open",
        f"flatten(sort_array(collect_list({segment_expr})).vertices)",
        "concat(open, slice(open, 1, 1))",
    )
    return aggregate(
        ordered_ways.join(ways.select(*on, "way"), list(on)),
        ["relation_id", "ring_id", "n_rings"],
        "int(count(*)) AS n_ways",
        f"{ring_expr} AS ring",
    )


def nest_rings(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build polygons from the non-crossing rings of each key; return the keys, the outer ``ring_id`` and ``way``.

    A ring contained in an odd number of rings is a hole of the smallest one; all others are outer rings.
    A ring counts as contained if it is smaller than the other ring and its interior point lies inside it, which
    also handles touching rings. ``rings`` is read several times and should be checkpointed.
    """
    first_edge_midpoint = point(
        "(ring[0].x + ring[1].x) / 2", "(ring[0].y + ring[1].y) / 2"
    )
    test_point_expr = f"inline(array(coalesce({interior_point('array(ring)')}, {first_edge_midpoint})))"
    test_points = rings.selectExpr(*keys, "ring_id", "ring_m2", test_point_expr)
    candidate_parents = rings.selectExpr(
        *keys, "ring_id AS host_id", "ring_m2 AS host_m2", "array(ring) AS way"
    )
    contained = join_points_in_polygons(
        test_points, candidate_parents, on=keys, key=[*keys, "host_id"]
    ).filter("ring_m2 < host_m2")
    holes = aggregate(
        contained,
        [*keys, "ring_id"],
        "if(count(*) % 2 = 1, min_by(host_id, host_m2), NULL) AS host_id",
    )
    members = rings.join(holes, [*keys, "ring_id"], "left").selectExpr(
        *keys,
        "coalesce(host_id, ring_id) AS outer_id",
        "struct(host_id IS NOT NULL AS hole, ring_id, ring) AS member",
    )
    return aggregate(
        members,
        [*keys, "outer_id AS ring_id"],
        "sort_array(collect_list(member)).ring AS way",
    )


def with_ring_area(rings: DataFrame) -> DataFrame:
    """Add the ``ring_m2`` area column required by ``nest_rings``."""
    return rings.selectExpr("*", f"{ring_area('ring')} AS ring_m2")


def _order_ways(batch):
    relation_idx = list_parent_indices(batch["way_ends"])
    way_id, first_node, last_node = (
        column.to_numpy() for column in batch["way_ends"].flatten().flatten()
    )
    leader_idx, step, backwards = build_closed_walks(
        relation_idx, first_node, last_node
    )
    ring_id = leader_idx - np.searchsorted(relation_idx, relation_idx)
    n_rings = np.bincount(relation_idx[step == 0])[relation_idx]
    yield take_with_columns(
        batch,
        relation_idx,
        ["way_ends"],
        way_id=way_id,
        ring_id=ring_id,
        n_rings=n_rings,
        step=step,
        backwards=backwards,
    )
