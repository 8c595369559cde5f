"""Exact density-based clustering (DBSCAN) that avoids enumerating all point pairs in dense regions.

Points are assigned to grid cells small enough that all points in a cell are neighbours (Gan and Tao, "DBSCAN
revisited", 2015). Pairs are generated only when one point is in a sparse cell, so the pair count grows
linearly. The points in a dense cell are core points of the same cluster and collapse into a single node.
"""

from pyspark.sql import DataFrame

from popatlas.functions.sql import double
from popatlas.operators.graph import connected_components, with_component_id
from popatlas.operators.grouping import aggregate, union_by_name
from popatlas.operators.joins import join_lookup, join_points_within_distance
from popatlas.runtime import stage, stage_and_count

DENSE_CELL_THRESHOLD = 32


def cluster_points(
    points: DataFrame,
    reach_m: float,
    min_neighbours: int,
    crowded_cell: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Assign each point (``osm_id, x, y``) a ``role`` and a ``cluster_id``, the cluster's lowest core point id.

    A 'core' point has at least ``min_neighbours`` other points within ``reach_m``. An 'edge' point is within
    ``reach_m`` of a core point and takes the lowest such cluster id. All other points are 'noise'.
    """
    cell_size = reach_m / 1.5
    gridded = points.selectExpr(
        "*",
        f"floor(x / {double(cell_size)}) AS cell_x",
        f"floor(y / {double(cell_size)}) AS cell_y",
    )
    cells = aggregate(
        gridded, ["cell_x", "cell_y"], "count(*) AS n_points", "min(osm_id) AS crowd"
    )
    dense_cells = cells.filter(f"n_points > {max(crowded_cell, min_neighbours)}")
    point_nodes = join_lookup(
        gridded, dense_cells, ["cell_x", "cell_y"], "left"
    ).selectExpr("*", "coalesce(crowd, osm_id) AS node")
    point_nodes, n_dense = stage_and_count(point_nodes, "crowd IS NOT NULL")
    sparse_points = point_nodes.filter("crowd IS NULL")
    dense_points = point_nodes.filter("crowd IS NOT NULL")

    # For each sparse point a, count the points within the radius per node b, including a itself.
    pairs = join_points_within_distance(
        point_nodes.selectExpr("node AS b", "x", "y"),
        sparse_points.selectExpr("node AS a", "x", "y"),
        reach_m,
    )
    neighbours = stage(aggregate(pairs, ["a", "b"], "count(*) AS n_points"))

    sparse_cores = aggregate(
        neighbours, ["a AS node"], "sum(n_points) AS n_points"
    ).filter(f"n_points > {min_neighbours}")
    cores = stage(
        sparse_cores.select("node").union(
            dense_points.filter("osm_id = crowd").select("node")
        )
    )
    edges = (
        neighbours.select("a", "b")
        .join(cores.toDF("a"), "a", "semi")
        .join(cores.toDF("b"), "b", "semi")
    )
    if n_dense:
        edges = edges.unionByName(_link_dense_cells(dense_points, reach_m, cell_size))
    clusters = stage(with_component_id(cores, "node", edges, "cluster_id"))

    core_neighbours = neighbours.join(clusters.withColumnRenamed("node", "b"), "b")
    nearby_clusters = aggregate(
        core_neighbours, ["a AS osm_id"], "min(cluster_id) AS nearby_cluster"
    )
    return (
        point_nodes.join(clusters, "node", "left")
        .join(nearby_clusters, "osm_id", "left")
        .selectExpr(
            "osm_id",
            "if(cluster_id IS NOT NULL, 'core', if(nearby_cluster IS NOT NULL, 'edge', 'noise')) AS role",
            "coalesce(cluster_id, nearby_cluster) AS cluster_id",
        )
    )


def _link_dense_cells(
    dense_points: DataFrame, reach_m: float, cell_size: float
) -> DataFrame:
    """Return edges between dense cells that are connected through points within ``reach_m`` of each other.

    A pair of grid squares is resolved if their representative points are within the radius, their bounding
    boxes are not, or their dense cells are already connected. Only the squares of unresolved pairs are split
    into quadrants for the next iteration.
    """
    axis_gaps = (
        f"greatest(a_square.{axis}min - b_square.{axis}max, b_square.{axis}min - a_square.{axis}max, 0D)"
        for axis in "xy"
    )
    boxes_in_range = f"hypot({', '.join(axis_gaps)}) <= {double(reach_m)}"
    points_in_range = (
        f"hypot(a_square.x - b_square.x, a_square.y - b_square.y) <= {double(reach_m)}"
    )

    cells = _summarise_grid_cells(dense_points, cell_size)
    join_sides = (
        cells.selectExpr(
            f"crowd AS {side}", f"square AS {side}_square", "square.x", "square.y"
        )
        for side in "ab"
    )
    pairs = (
        join_points_within_distance(*join_sides, 3 * reach_m)
        .filter("a < b")
        .drop("distance_m")
    )
    edges = []
    while True:
        pairs = stage(pairs.filter(boxes_in_range))
        edges.append(pairs.filter(points_in_range).select("a", "b").distinct())
        components = stage(connected_components(union_by_name(edges)))
        for side in "ab":
            pairs = pairs.join(components.toDF(side, f"{side}_cluster"), side, "left")
        pairs, n_unresolved = stage_and_count(
            pairs.filter("(a_cluster = b_cluster) IS NOT TRUE").drop(
                "a_cluster", "b_cluster"
            )
        )
        if not n_unresolved:
            return components.toDF("a", "b")

        cell_size /= 2
        dense_points = stage(
            join_lookup(
                dense_points,
                pairs.selectExpr("explode(array(a, b)) AS crowd").distinct(),
                "crowd",
                "semi",
            )
        )
        quadrants = _summarise_grid_cells(dense_points, cell_size)
        for side in "ab":
            parents = pairs.selectExpr(
                f"* EXCEPT ({side}_square)", f"{side}_square.number AS parent"
            )
            children = quadrants.selectExpr(
                f"crowd AS {side}", "parent", f"square AS {side}_square"
            )
            pairs = parents.join(children, [side, "parent"]).drop("parent")


def _summarise_grid_cells(dense_points: DataFrame, cell_size: float) -> DataFrame:
    """Return the grid index, a representative point and the bounding box of the points in each non-empty square."""
    return aggregate(
        dense_points,
        [
            "crowd",
            f"floor(x / {double(cell_size)}) AS i",
            f"floor(y / {double(cell_size)}) AS j",
        ],
        "min_by(x, osm_id) AS x",
        "min_by(y, osm_id) AS y",
        "min(x) AS xmin",
        "min(y) AS ymin",
        "max(x) AS xmax",
        "max(y) AS ymax",
    ).selectExpr(
        "crowd",
        "array(shiftright(i, 1), shiftright(j, 1)) AS parent",
        "struct(array(i, j) AS number, x, y, xmin, ymin, xmax, ymax) AS square",
    )
