"""Test the code paths for large or skewed input by lowering their size thresholds."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest

from popatlas.operators import intersection
from popatlas.operators.changes import filter_to_relation_members
from popatlas.operators.clipping import subdivide_polygons
from popatlas.operators.clustering import cluster_points
from popatlas.operators.density import compute_boundary_populations
from popatlas.operators.diffusion import interpolate_harmonic
from popatlas.operators.edits import build_population_history
from popatlas.operators.generalise import with_poles_of_inaccessibility
from popatlas.operators.graph import connected_components, compute_shortest_paths
from popatlas.operators.joins import (
    join_intersecting_boxes,
    push_down_keys,
    join_points_in_polygons,
)
from popatlas.plans.history import density_by_month
from popatlas.plans.shapes import window_scan
from popatlas.runtime import repartition_by_key, create_local_table
from popatlas.schemas import POLYGON
from popatlas.sources.tables import read_elements, read_features, read_table
from tests import world
from tests.compare import assert_same_rows, rows, get_shuffle_columns, get_expected_rows

pytestmark = pytest.mark.scenario


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(cells: set[tuple]) -> list[set[tuple]]:
    """Group grid cells that share a side into connected components."""
    cells, components = set(cells), []
    while cells:
        component = frontier = {cells.pop()}
        while frontier := cells & {
            (x + i, y + j)
            for x, y in frontier
            for i, j in ((0, 1), (0, -1), (1, 0), (-1, 0))
        }:
            component = component | frontier
            cells = cells - frontier
        components.append(component)
    return components


def test_connected_components_by_graph_contraction(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    path = nodes[:120]
    star = nodes[120:220]
    pairs = nodes[220:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    labels_df = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint"), task_links=10
    )
    components = [path, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(labels_df.collect()) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_shortest_paths_in_long_cycle(spark):
    cycle_df = create_local_table(
        spark, [(n, (n + 1) % 37) for n in range(37)], "a bigint, b bigint"
    )
    expected = [(a, b, (b - a - 1) % 37 + 1) for a in range(37) for b in range(37)]
    assert sorted(compute_shortest_paths(cycle_df).collect()) == expected


def test_covered_area_of_piece_with_many_overlaps(spark):
    target_df = create_local_table(
        spark, [(1, [world.box(0, 0, 10, 10)])], f"key int, way {POLYGON}"
    )
    covering_df = create_local_table(
        spark,
        [([world.box(n / 10, -1, n / 10 + 1, 5)],) for n in range(41)],
        f"way {POLYGON}",
    )
    pieces_df = intersection.subdivide_with_ids(target_df)
    pairs_df = intersection.find_candidate_piece_pairs(
        pieces_df, subdivide_polygons(covering_df)
    )
    assert intersection.compute_covered_areas(
        pieces_df, pairs_df, "key", cell_vertices=100
    ).first()[1] == pytest.approx(25e6)


def test_box_join_returns_each_pair_once_for_mixed_sizes(spark):
    rng = random.Random(4)

    def generate_boxes() -> list[tuple]:
        corners = [
            (512 * rng.randint(-9, 9), 512 * rng.randint(-9, 9)) for _ in range(80)
        ]
        sizes = [0, 1, 512, 2048, 30000, 10**6]
        return [
            (n, x, y, x + rng.choice(sizes), y + rng.choice(sizes))
            for n, (x, y) in enumerate(corners)
        ]

    left = generate_boxes()
    right = generate_boxes()
    bbox_schema = "xmin double, ymin double, xmax double, ymax double"
    pairs_df = join_intersecting_boxes(
        create_local_table(spark, left, f"a int, {bbox_schema}"),
        create_local_table(spark, right, f"b int, {bbox_schema}"),
    )
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if all(a[i] <= b[i + 2] and b[i] <= a[i + 2] for i in (1, 2))
    ]
    assert sorted(pairs_df.select("a", "b").collect()) == expected


def test_dense_cells_merge_only_through_points_within_radius(spark, tmp_path):
    rng = random.Random(5)
    builder = world.FeatureBuilder()
    for x, y in [(0, 0), (0.25, 0), (0.52, 0), (0.72, 0.2), (3, 3)]:
        for _ in range(40):
            builder.place(
                None,
                None,
                world.grid_to_mercator(
                    x + rng.uniform(0, 0.06), y + rng.uniform(0, 0.06)
                ),
            )
    source = world.write_tables(tmp_path, map_points=builder.points)
    points_df = read_table(spark, source, "map_points").select("osm_id", "way.*")
    actual = rows(
        cluster_points(points_df, reach_m=200, min_neighbours=4, crowded_cell=4)
    )
    assert_same_rows(actual, get_expected_rows(source, "settlement_clusters"))
    assert sorted(Counter(row["cluster_id"] for row in actual).values()) == [
        40,
        40,
        40,
        80,
    ]


def test_large_component_is_interpolated_with_joins(spark):
    known = {0: 0.0, 7: 7.0, 9: 9.0}
    values_df = create_local_table(
        spark,
        [(node, known.get(node)) for node in range(13)],
        "node bigint, value double",
    )
    edges_df = create_local_table(
        spark,
        [*((node, node + 1) for node in range(9)), (10, 11)],
        "a bigint, b bigint",
    )
    expected = [
        {"node": n, "hops": min(abs(n - k) for k in known), "value": float(n)}
        for n in range(9)
        if n not in known
    ]
    expected += [{"node": node, "hops": None, "value": None} for node in (10, 11, 12)]
    assert_same_rows(
        rows(interpolate_harmonic(values_df, edges_df, patch_links=5)), expected
    )


def test_pole_of_inaccessibility_converges_for_slivers(spark):
    mm = 1e-6
    l_shape = world.ring(
        (0, 0), (10, 0), (10, 10), (10 - 3 * mm, 10), (10 - 3 * mm, mm), (0, mm)
    )
    slanted = world.ring(
        (0, 0), (6, 8), (6 - 0.8 * mm, 8 + 0.6 * mm), (-0.8 * mm, 0.6 * mm)
    )
    wedge = world.ring((0, 0), (9, 0), (9, 2 * mm))
    slivers = [
        (0.5, world.box(0, 0, 10, mm)),
        (1.5, l_shape),
        (0.5, slanted),
        (1.0, wedge),
    ]
    slivers_df = create_local_table(
        spark,
        [(max_clearance_mm, [ring]) for max_clearance_mm, ring in slivers],
        f"widest_mm double, way {POLYGON}",
    )
    clearance_ratios = [
        1000 * row["clearance_m"] / row["widest_mm"]
        for row in rows(with_poles_of_inaccessibility(slivers_df))
    ]
    assert len(clearance_ratios) == 4 and all(
        0.95 <= ratio < 1.04 for ratio in clearance_ratios
    )


def test_spatial_join_does_not_broadcast_exploded_side(spark, given):
    polygons_df, points_df = read_features(spark, given)
    pairs_df = join_points_in_polygons(
        points_df.select("osm_id", "way.*"), polygons_df.select("polygon_id", "way")
    )
    assert "Broadcast" not in get_executed_plan(pairs_df)


def test_batch_keys_are_pushed_down_to_parquet_scan(spark, given):
    batch_df = spark.range(20).toDF("osm_id")
    assert "PushedFilters: [In(osm_id" in get_executed_plan(
        push_down_keys(read_table(spark, given, "map_points"), batch_df, "osm_id")
    )


def test_history_merges_unchanged_values_across_version_blocks(spark, tmp_path):
    rng = random.Random(6)
    population_tags = [
        text
        for _ in range(40)
        for text in [rng.choice(["1", "2", None])] * rng.choice([1, 1, 2, 11])
    ]
    edits = [
        {
            "osm_id": 1,
            "feature_kind": "point",
            "version": version,
            "action": "modify",
            "population": text,
        }
        | {"edited_at": world.BASE_TIMESTAMP + timedelta(days=rng.randrange(99))}
        for version, text in enumerate(population_tags)
    ]
    source = world.write_tables(tmp_path, tag_edits=edits * 2)
    actual = rows(
        build_population_history(
            read_table(spark, source, "tag_edits"), version_block=4
        )
    )
    assert_same_rows(actual, get_expected_rows(source, "population_history"))
    assert len(actual) == len(list(groupby(population_tags)))


def test_population_plan_uses_only_equi_joins_and_no_python_udfs(spark, given):
    plan = get_executed_plan(compute_boundary_populations(*read_features(spark, given)))
    assert not [
        operator
        for operator in (
            "NestedLoop",
            "Cartesian",
            "Python",
            "Arrow",
            "SinglePartition",
        )
        if operator in plan
    ]


def test_bbox_filter_is_pushed_down_to_parquet_scan(spark, given):
    assert (
        get_executed_plan(window_scan(spark, given)).count(
            "PushedFilters: [IsNotNull(xmin)"
        )
        == 3
    )


def test_nodes_are_prefiltered_without_join_and_partitions_are_bounded(spark, handmade):
    nodes_df, _, _ = filter_to_relation_members(*read_elements(spark, handmade))
    assert "Join" not in get_executed_plan(nodes_df)
    partition_ids = (
        repartition_by_key(spark.range(6000), "id", task_rows=100)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 6000 and max(Counter(partition_ids).values()) < 150


def test_monthly_density_aggregation_does_not_reshuffle_polygons(spark, handmade):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffles = get_shuffle_columns(density_by_month(session, handmade))
    assert shuffles and not any("way" in columns for columns in shuffles)
