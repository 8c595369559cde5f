"""SQL expressions for planar geometry on points, lines and polygons."""

from collections.abc import Sequence

from popatlas.functions.sql import drop_first, drop_last, double, let, total

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
BBOX_AGGREGATES = (
    "min(xmin) AS xmin",
    "min(ymin) AS ymin",
    "max(xmax) AS xmax",
    "max(ymax) AS ymax",
)

# Widths (m) and areas (m²) below this are floating-point error, e.g. from a ring that retraces its own edges.
ROUNDING_TOLERANCE = "1E-6D"

# Polygon parts, holes and overlaps of at most this many m² are slivers caused by imprecise boundaries.
SLIVER_AREA_M2 = 1


def point(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def point_box(position: str = "way") -> list[str]:
    """Return the four bounding box columns of a point."""
    return [f"{position}.{bound[0]} AS {bound}" for bound in BBOX_COLUMNS]


def line_box(line: str = "way") -> list[str]:
    """Return the four bounding box columns of a vertex array.

    The columns are made non-nullable; otherwise every join on them would recompute them in a null check.
    """
    return [
        f"coalesce(array_{bound[1:]}({line}.{bound[0]}), double('NaN')) AS {bound}"
        for bound in BBOX_COLUMNS
    ]


def polygon_box(polygon: str = "way") -> list[str]:
    """Return the four bounding box columns of a polygon."""
    return line_box(f"flatten({polygon})")


def buffered_bbox(points: Sequence[str], distance: float) -> list[str]:
    """Return the bounding box columns of two or more points, buffered by ``distance`` plus a rounding margin."""
    margin = double(distance + 0.001)
    return [
        f"{sql_func}({', '.join(f'{pt}.{bound[0]}' for pt in points)}) {sign} {margin} AS {bound}"
        for bound, sql_func, sign in zip(
            BBOX_COLUMNS, ("least", "least", "greatest", "greatest"), "--++"
        )
    ]


def transform_edges(line: str, expr: str) -> str:
    """Map ``expr`` over the edges of a line; ``expr`` refers to the endpoints as ``a`` and ``b``."""
    return f"zip_with({drop_last(line)}, {drop_first(line)}, (a, b) -> {expr})"


def explode_edges(line: str) -> str:
    """Explode a line into one row per edge, with start point ``a`` and end point ``b``."""
    return f"inline(arrays_zip({drop_last(line)}, {drop_first(line)})) AS (a, b)"


def line_length(line: str = "way") -> str:
    """Return the sum of a line's edge lengths."""
    return let(
        "path", line, total(transform_edges("path", "hypot(b.x - a.x, b.y - a.y)"))
    )


def perimeter(polygon: str = "way") -> str:
    """Return the total length of a polygon's rings."""
    return total(f"transform({polygon}, ring -> {line_length('ring')})")


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring, positive if it is anticlockwise.

    The y coordinates are taken relative to the first vertex to keep the products small.
    """
    trapezoid_terms = transform_edges(
        "loop", "(a.x - b.x) * ((a.y - base) + (b.y - base))"
    )
    return let("loop", ring, let("base", "loop[0].y", f"{total(trapezoid_terms)} / 2"))


def ring_area(ring: str) -> str:
    """Return the area of a closed ring, regardless of winding order."""
    return let(
        "enclosed",
        f"abs({signed_area(ring)})",
        f"if(enclosed < {ROUNDING_TOLERANCE}, 0D, enclosed)",
    )


def polygon_area(polygon: str = "way") -> str:
    """Return the area of the exterior ring minus the holes, regardless of winding order."""
    ring_areas = f"transform({polygon}, (ring, ring_no) -> if(ring_no = 0, 1, -1) * {ring_area('ring')})"
    return let("net", total(ring_areas), f"if(net < {ROUNDING_TOLERANCE}, 0D, net)")


def orient_polygon(polygon: str = "way") -> str:
    """Orient each ring of a polygon so that the interior is on its left."""
    return f"transform({polygon}, (ring, i) -> if(({signed_area('ring')} > 0) = (i = 0), ring, reverse(ring)))"


def bbox_ring(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Convert a bounding box to a closed, anticlockwise ring."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    return f"array({', '.join(point(x, y) for x, y in corners)})"


def interior_point(polygon: str = "way") -> str:
    """Return a point strictly inside a polygon, or null if the polygon has no area.

    Uses a horizontal scanline through the middle of the polygon, placed between vertex y coordinates. The result
    is the midpoint of the widest interior interval on that line, so it never falls in a hole or a concavity.
    """
    y_below = "array_max(filter(heights, h -> h <= middle))"
    y_above = "array_min(filter(heights, h -> h > middle))"
    scanline_y = let(
        "middle",
        "(array_min(heights) + array_max(heights)) / 2",
        f"({y_below} + {y_above}) / 2",
    )
    crossing_x = "if((a.y > level) != (b.y > level), a.x + (level - a.y) / (b.y - a.y) * (b.x - a.x), NULL)"
    crossings = f"sort_array(array_compact(flatten(transform({polygon}, ring -> {transform_edges('ring', crossing_x)}))))"
    interval = "named_struct('width', x - xs[i - 1], 'x', (x + xs[i - 1]) / 2)"
    widest = let(
        "xs",
        crossings,
        f"array_max(transform(xs, (x, i) -> if(i % 2 = 1, {interval}, NULL)))",
    )
    midpoint = let(
        "widest",
        widest,
        f"if(widest.width > {ROUNDING_TOLERANCE}, {point('widest.x', 'level')}, NULL)",
    )
    return let("level", let("heights", f"flatten({polygon}).y", scanline_y), midpoint)


def point_to_edge_distance(x: str, y: str, a: str = "a", b: str = "b") -> str:
    """Return the distance from ``(x, y)`` to the edge between points ``a`` and ``b``."""
    dx = f"({b}.x - {a}.x)"
    dy = f"({b}.y - {a}.y)"
    px = f"({x} - {a}.x)"
    py = f"({y} - {a}.y)"
    return f"""CASE
        WHEN {px} * {dx} + {py} * {dy} <= 0 THEN hypot({px}, {py})
        WHEN ({x} - {b}.x) * {dx} + ({y} - {b}.y) * {dy} >= 0 THEN hypot({x} - {b}.x, {y} - {b}.y)
        ELSE abs({dx} * {py} - {dy} * {px}) / hypot({dx}, {dy}) END"""
