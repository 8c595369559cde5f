"""Spatial joins implemented as equi-joins on grid cells, and a skew-tolerant lookup join.

Each bounding box is indexed at the grid level whose cell size is closest to its own, so a box spans few cells and
a cell contains few boxes, regardless of feature size. Any remaining hot cells are split by Spark's adaptive skew
join handling. Spark's size estimates ignore the per-cell row replication, so these joins use a merge hint to
prevent a broadcast based on those estimates.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from popatlas.functions.geometry import BBOX_COLUMNS, polygon_box, buffered_bbox
from popatlas.functions.projection import MERCATOR_HALF_EXTENT
from popatlas.functions.sql import double, literal
from popatlas.operators.grouping import aggregate


class GridLevels(NamedTuple):
    """Ascending cell sizes in metres, and the maximum box extent in cells at every level except the coarsest."""

    sizes: tuple[int, ...]
    cells_across: float


FEATURE_GRIDS = GridLevels((512, 8192, 131072), 3)

EDGES_PER_CHUNK = 16
EDGES_PER_BAND = 32
# Even polygons with few vertices get one band per BAND_METRES of height, up to a cap, to spread their points.
BAND_METRES, MAX_PLAIN_BANDS = 4096, 256

MAX_PUSHDOWN_KEYS = 2000

# Columns and predicates for the pairs returned by ``join_intersecting_boxes``.
OTHER_BOX = tuple(f"other_{column}" for column in BBOX_COLUMNS)
BOTH_BOXES = (*BBOX_COLUMNS, *OTHER_BOX)
INTERSECTION_BOX = (
    "greatest(xmin, other_xmin) AS xmin",
    "greatest(ymin, other_ymin) AS ymin",
    "least(xmax, other_xmax) AS xmax",
    "least(ymax, other_ymax) AS ymax",
)
BOXES_INTERSECT = "xmin <= other_xmax AND other_xmin <= xmax AND ymin <= other_ymax AND other_ymin <= ymax"
BOXES_OVERLAP = BOXES_INTERSECT.replace("<=", "<")
CONTAINS_OTHER_BOX = "xmin <= other_xmin AND other_xmax <= xmax AND ymin <= other_ymin AND other_ymax <= ymax"

_PARTITION_COUNT_UPPER_BOUND = 2**30


def enable_skew_split(df: DataFrame) -> DataFrame:
    """Let Spark split skewed partitions when ``df`` is joined on the key it was just grouped by.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself. The
    coalesce moves no data, but discards the known output partitioning, which forces a new shuffle.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that was aggregated by the join key."""
    return df.join(enable_skew_split(lookup_df), on, how)


def null_safe_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys_df``, using null-safe equality."""
    join_condition = " AND ".join(
        f"{column} <=> wanted_{column}" for column in keys_df.columns
    )
    return df.join(
        keys_df.toDF(*(f"wanted_{column}" for column in keys_df.columns)),
        expr(join_condition),
        how,
    )


def push_down_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter ``df`` by the join keys of a staged batch, if it has few, so the scan can skip non-matching pages."""
    key_values = [
        value
        for (value,) in batch_df.selectExpr(f"string({key})")
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return df
    key_type = batch_df.schema[key].dataType.simpleString()
    in_list = ", ".join(
        f"CAST({literal(value)} AS {key_type})"
        for value in key_values
        if value is not None
    )
    return df.filter(
        f"{key} IN ({in_list or 'NULL'})"
        + (f" OR {key} IS NULL" if None in key_values else "")
    )


def join_intersecting_boxes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    grids: GridLevels = FEATURE_GRIDS,
) -> DataFrame:
    """Join rows whose bounding boxes overlap or touch and whose ``on`` columns are equal, returning each pair once.

    The right box is returned as ``other_xmin`` etc. A pair is matched at the grid level of its larger box: every
    box is also replicated to all coarser levels, and the sign of the grid key stops two such replicas from matching.
    """
    sizes = grids.sizes
    left_keys = [
        [own_size, *(-size for size in sizes if size > own_size)] for own_size in sizes
    ]
    right_keys = [
        [-own_size] * (own_size > sizes[0])
        + [size for size in sizes if size >= own_size]
        for own_size in sizes
    ]
    right_cells = _explode_to_cells(right, grids, right_keys).withColumnsRenamed(
        dict(zip(BBOX_COLUMNS, OTHER_BOX))
    )
    return (
        _explode_to_cells(left, grids, left_keys)
        .join(right_cells.hint("merge"), [*on, "grid", "grid_x", "grid_y"])
        .filter(
            f"""{BOXES_INTERSECT}
            AND grid_x = {_cell_index_sql("greatest(xmin, other_xmin)")} AND grid_y = {_cell_index_sql("greatest(ymin, other_ymin)")}"""
        )
        .drop("grid", "grid_x", "grid_y")
    )


def join_points_in_boxes(
    points: DataFrame, boxes: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point ``x, y`` to the boxes that contain it (edges inclusive) and have equal ``on`` columns."""
    sizes = FEATURE_GRIDS.sizes
    point_cells = points.selectExpr(
        "*", f"explode({_array_sql(sizes)}) AS grid"
    ).selectExpr(
        "*", f"{_cell_index_sql('x')} AS grid_x", f"{_cell_index_sql('y')} AS grid_y"
    )
    box_cells = _explode_to_cells(boxes, FEATURE_GRIDS, [[size] for size in sizes])
    return (
        point_cells.join(box_cells.hint("merge"), [*on, "grid", "grid_x", "grid_y"])
        .filter("x >= xmin AND x <= xmax AND y >= ymin AND y <= ymax")
        .drop("grid", "grid_x", "grid_y")
    )


def join_points_within_distance(
    left: DataFrame, right: DataFrame, distance: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join the points ``x, y`` of two DataFrames that are at most ``distance`` apart, and add ``distance_m``."""
    centres = right.selectExpr("* EXCEPT (x, y)", "struct(x, y) AS centre")
    boxes = centres.selectExpr("*", *buffered_bbox(["centre", "centre"], distance))
    return (
        join_points_in_boxes(left, boxes, on)
        .selectExpr(
            f"* EXCEPT (x, y, centre, {', '.join(BBOX_COLUMNS)})",
            "hypot(x - centre.x, y - centre.y) AS distance_m",
        )
        .filter(f"distance_m <= {double(distance)}")
    )


def join_points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    on: Sequence[str] = (),
    key: Sequence[str] = ("polygon_id",),
) -> DataFrame:
    """Join each point ``x, y`` to the polygons that strictly contain it, excluding points on a ring or in a hole.

    Returns the non-geometry columns of both sides; these must uniquely identify a point, and ``key`` a polygon.
    To avoid replicating polygons per point, rings are split into short chunks indexed by horizontal band. Each
    candidate joins only the chunks in its band, and ray casting counts the edge crossings to the east.
    """
    vertex_count = "size(flatten(way))"
    bands_by_vertices = (
        f"ceil(least({vertex_count} / {EDGES_PER_BAND}, 4 * sqrt({vertex_count})))"
    )
    bands_by_height = f"least(floor((ymax - ymin) / {BAND_METRES}), {MAX_PLAIN_BANDS})"
    banded_polygons = polygons.selectExpr("*", *polygon_box()).selectExpr(
        "*", f"greatest({bands_by_vertices}, {bands_by_height}, 1) AS bands"
    )
    candidates = (
        join_points_in_boxes(points, banded_polygons.drop("way"), on)
        .selectExpr("*", f"{_band_index_sql('y')} AS band")
        .drop("bands", *BBOX_COLUMNS)
    )
    ring_chunks = (
        banded_polygons.selectExpr(
            *key, "ymin", "ymax", "bands", "explode(way) AS ring"
        )
        .selectExpr(
            "*", f"explode(sequence(1, size(ring) - 1, {EDGES_PER_CHUNK})) AS start"
        )
        .selectExpr(
            "* EXCEPT (ring, start)",
            f"slice(ring, start, {EDGES_PER_CHUNK + 1}) AS stretch",
        )
        .selectExpr(
            *key,
            "stretch.x AS xs",
            "stretch.y AS ys",
            f"explode(sequence({_band_index_sql('array_min(stretch.y)')}, {_band_index_sql('array_max(stretch.y)')})) AS band",
        )
    )
    candidate_edges = (
        candidates.join(ring_chunks.hint("merge"), [*key, "band"])
        .selectExpr("*", "posexplode(ys) AS (i, by)")
        .selectExpr(
            "*", "get(xs, i - 1) AS ax", "get(ys, i - 1) AS ay", "get(xs, i) AS bx"
        )
        .filter("(ay <= y AND y <= by OR by <= y AND y <= ay) AND (x <= ax OR x <= bx)")
    )
    cross_product = "(bx - ax) * (y - ay) - (by - ay) * (x - ax)"
    group_columns = [
        column for column in candidates.columns if column not in ("x", "y", "band")
    ]
    crossing_counts = aggregate(
        candidate_edges,
        group_columns,
        f"count_if((ay > y) != (by > y) AND ({cross_product} > 0) = (by > ay)) AS crossings",
        f"any({cross_product} = 0 AND x >= least(ax, bx)) AS on_ring",
    )
    return crossing_counts.filter("crossings % 2 = 1 AND NOT on_ring").drop(
        "crossings", "on_ring"
    )


def _explode_to_cells(
    boxes: DataFrame, grids: GridLevels, keys_by_level: list[list[int]]
) -> DataFrame:
    """Emit one row per box and intersecting cell; a box sized for level i gets the grid keys ``keys_by_level[i]``."""
    extent = "greatest(xmax - xmin, ymax - ymin)"
    finer_levels = zip(grids.sizes[:-1], keys_by_level)
    when_clauses = " ".join(
        f"WHEN {extent} <= {double(size * grids.cells_across)} THEN {_array_sql(keys)}"
        for size, keys in finer_levels
    )
    grid_keys_expr = f"CASE {when_clauses} ELSE {_array_sql(keys_by_level[-1])} END"
    return (
        boxes.selectExpr("*", f"explode({grid_keys_expr}) AS grid")
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('xmin')}, {_cell_index_sql('xmax')})) AS grid_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('ymin')}, {_cell_index_sql('ymax')})) AS grid_y",
        )
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor(least(greatest({coordinate}, {double(-MERCATOR_HALF_EXTENT)}), {double(MERCATOR_HALF_EXTENT)}) / abs(grid))"


def _band_index_sql(y: str) -> str:
    return f"floor(({y} - ymin) / (ymax - ymin + 1D) * bands)"


def _array_sql(numbers: Sequence[int]) -> str:
    return f"array({', '.join(map(str, numbers))})"
