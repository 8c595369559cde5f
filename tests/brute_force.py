"""Brute-force reference implementations of the geometry operations and the import, used to validate the jobs."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np

from tests.world import RADIUS, area, ring_area

TAG_KEYS = ("admin_level", "boundary", "population", "name", "place")
HALF_WORLD = math.pi * RADIUS


def administrative(polygons: list[dict], levels: str) -> list[dict]:
    return [
        p
        for p in polygons
        if p["boundary"] == "administrative" and p["admin_level"] in set(levels)
    ]


def to_mercator(lon: float, lat: float) -> dict:
    return {
        "x": RADIUS * math.radians(lon),
        "y": RADIUS * math.asinh(math.tan(math.radians(lat))),
    }


def bounds(vertices: list[dict]) -> dict:
    xs = [v["x"] for v in vertices]
    ys = [v["y"] for v in vertices]
    return {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys)}


def length(vertices: list[dict]) -> float:
    return sum(
        math.hypot(a["x"] - b["x"], a["y"] - b["y"]) for a, b in pairwise(vertices)
    )


def get_edges(polygon: list[list[dict]]) -> list[tuple]:
    return [
        (a["x"], a["y"], b["x"], b["y"]) for ring in polygon for a, b in pairwise(ring)
    ]


def is_inside(polygon: list[list[dict]], x, y):
    """Run an even-odd point-in-polygon test by casting a ray east. ``x`` and ``y`` may be scalars or arrays."""
    inside = np.zeros(np.broadcast(x, y).shape, bool)
    for ax, ay, bx, by in get_edges(polygon):
        if ay != by:
            inside ^= ((ay > y) != (by > y)) & (
                x < ax + (y - ay) * (bx - ax) / (by - ay)
            )
    return inside


def distance(polygon: list[list[dict]], x, y):
    ax, ay, bx, by = np.array(get_edges(polygon)).T
    dx = np.asarray(x)[..., None] - ax
    dy = np.asarray(y)[..., None] - ay
    t = np.clip(
        (dx * (bx - ax) + dy * (by - ay))
        / np.maximum((bx - ax) ** 2 + (by - ay) ** 2, 1e-300),
        0,
        1,
    )
    return np.hypot(dx - t * (bx - ax), dy - t * (by - ay)).min(axis=-1)


def covers_line(polygon: list[list[dict]], line: list[dict]) -> bool:
    """Return whether evenly spaced sample points along a line all lie inside a polygon or on its boundary."""
    ax, ay, bx, by = np.array(get_edges([line])).T
    x = np.linspace(ax, bx, 201)
    y = np.linspace(ay, by, 201)
    return (is_inside(polygon, x, y) | (distance(polygon, x, y) < 1e-6)).all()


def decompose_into_strips(shapes: dict):
    """Split the plane into vertical strips at every vertex and edge intersection.

    Yields each strip's trapezoids from south to north, as tuples of
    (labels of the covering shapes, area, y range of the west side, y range of the east side).
    """
    edges_by_start_x = defaultdict(list)
    for label, polygon in shapes.items():
        for ax, ay, bx, by in get_edges(polygon):
            (ax, ay), (bx, by) = sorted([(ax, ay), (bx, by)])
            edges_by_start_x[ax] += [(ax, ay, bx, by, label)] * (ax < bx)
            edges_by_start_x[bx] += []

    def clip_and_sort_edges(
        active_edges: list[tuple], west: float, east: float
    ) -> list[tuple]:
        clipped_edges = [
            ([ay + (by - ay) * (x - ax) / (bx - ax) for x in (west, east)], label)
            for ax, ay, bx, by, label in active_edges
        ]
        return sorted(
            ((y0, y1, label) for (y0, y1), label in clipped_edges),
            key=lambda edge: edge[0] + edge[1],
        )

    active_edges = []
    for west, east in pairwise(sorted(edges_by_start_x)):
        active_edges = [
            edge for edge in active_edges if edge[2] > west
        ] + edges_by_start_x[west]
        sorted_edges, split_xs = clip_and_sort_edges(active_edges, west, east), {
            west,
            east,
        }
        if any(
            p[0] > q[0] + 1e-7 or p[1] > q[1] + 1e-7 for p, q in pairwise(sorted_edges)
        ):
            gaps = (
                (p[0] - q[0], p[1] - q[1]) for p, q in combinations(sorted_edges, 2)
            )
            split_xs |= {
                west + (east - west) * left / (left - right)
                for left, right in gaps
                if left * right < 0
            }
        for x0, x1 in pairwise(sorted(split_xs)):
            labels, trapezoids = frozenset(), []
            for p, q in pairwise(
                sorted_edges
                if len(split_xs) == 2
                else clip_and_sort_edges(active_edges, x0, x1)
            ):
                labels ^= {p[2]}
                if (height := (q[0] - p[0] + (q[1] - p[1])) / 2) > 1e-7:
                    trapezoids.append(
                        (labels, height * (x1 - x0), (p[0], q[0]), (p[1], q[1]))
                    )
            if x1 - x0 > 1e-7:
                yield trapezoids


def compute_overlay_areas(shapes: dict) -> Counter:
    """Map each set of labels to the area covered by exactly those shapes."""
    areas = Counter()
    for strip in decompose_into_strips(shapes):
        for labels, trapezoid_area, _, _ in strip:
            areas[labels] += trapezoid_area
    return areas


def compute_connected_areas(shapes: dict, predicate) -> list[float]:
    """Return the areas, above 1 m², of the connected regions whose label sets satisfy ``predicate``."""
    parent, areas, previous_strip = [], [], []

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for strip in decompose_into_strips(shapes):
        current_strip, below = [], []
        for labels, trapezoid_area, west, east in strip:
            if not predicate(labels):
                below = []
                continue
            node = len(parent)
            parent.append(node)
            areas.append(trapezoid_area)
            for neighbour in below + [
                p
                for p, side in previous_strip
                if min(side[1], west[1]) - max(side[0], west[0]) > 1e-5
            ]:
                parent[find_root(node)] = find_root(neighbour)
            current_strip.append((node, east))
            below = [node]
        previous_strip = current_strip
    component_areas = Counter()
    for node, trapezoid_area in enumerate(areas):
        component_areas[find_root(node)] += trapezoid_area
    return sorted(total for total in component_areas.values() if total > 1)


def find_containing_polygons(polygons: list[dict]) -> dict[int, set[int]]:
    """Map each polygon with a non-zero area to the other polygons that fully contain it."""
    containing_ids = {}
    for overlapping_ids in compute_overlay_areas(
        {p["polygon_id"]: p["way"] for p in polygons}
    ):
        for polygon_id in overlapping_ids:
            containing_ids[polygon_id] = containing_ids.get(
                polygon_id, overlapping_ids
            ) & (overlapping_ids - {polygon_id})
    return containing_ids


def compute_cell_areas(
    polygon: list[list[dict]], cell_size: float, x0: float = 0, y0: float = 0
) -> Counter:
    """Map each grid cell to the polygon's area within it, by clipping every ring to every cell."""

    def clip_to_half_plane(
        ring: list[dict], axis: str, limit: float, side: int
    ) -> list[dict]:
        clipped = []
        for a, b in pairwise(ring):
            clipped += [a] * (side * (a[axis] - limit) >= 0)
            if (a[axis] - limit) * (b[axis] - limit) < 0:
                clipped.append(
                    {
                        k: a[k]
                        + (limit - a[axis]) / (b[axis] - a[axis]) * (b[k] - a[k])
                        for k in "xy"
                    }
                )
        return clipped + clipped[:1]

    def split_into_bands(ring: list[dict], axis: str, origin: float):
        band_indices = [math.floor((v[axis] - origin) / cell_size) for v in ring]
        for n in range(min(band_indices), max(band_indices) + 1):
            if band := clip_to_half_plane(
                clip_to_half_plane(ring, axis, origin + n * cell_size, 1),
                axis,
                origin + (n + 1) * cell_size,
                -1,
            ):
                yield n, band

    areas = Counter()
    for ring_index, ring in enumerate(polygon):
        for i, column in split_into_bands(ring, "x", x0):
            for j, cell in split_into_bands(column, "y", y0):
                areas[i, j] += -ring_area(cell) if ring_index else ring_area(cell)
    return areas


def current(rows: list[dict]) -> dict[int, dict]:
    return {row["id"]: row for row in sorted(rows, key=lambda row: row["version"])}


def extract_imported_tags(element: dict) -> dict | None:
    tags = {key: (element["tags"] or {}).get(key) for key in TAG_KEYS}
    return tags if set(tags.values()) != {None} else None


class ReferenceExtract:
    """Row-by-row reference import of the latest version of each element in an OSM extract."""

    def __init__(self, nodes: list[dict], ways: list[dict], relations: list[dict]):
        self.nodes = current(nodes)
        self.ways = current(ways)
        self.relations = current(relations)
        self.position = {
            node_id: to_mercator(node["lon"], node["lat"])
            for node_id, node in self.nodes.items()
            if None not in (node["lon"], node["lat"])
            and abs(node["lat"]) <= 85.05112877980659
        }

    def path(self, way_id: int) -> list[int] | None:
        refs = self.ways.get(way_id, {}).get("refs") or []
        path = [
            ref for previous_ref, ref in zip([None, *refs], refs) if ref != previous_ref
        ]
        return (
            path
            if len(path) >= 2 and all(ref in self.position for ref in path)
            else None
        )

    def rings(self, relation: dict) -> list[tuple[int, list[dict]]]:
        """Return (number of ways, vertices) for each ring, or an empty list if the relation is not a valid area."""
        paths = [
            self.path(ref)
            for ref in {
                m["ref"] for m in relation["members"] or [] if m["type"] == "way"
            }
        ]
        if (
            not extract_imported_tags(relation)
            or relation["tags"].get("type") not in ("boundary", "multipolygon")
            or None in paths
        ):
            return []
        if set(
            Counter(end for path in paths for end in (path[0], path[-1])).values()
        ) != {2}:
            return []
        rings = []
        while paths:
            ring, n_ways = paths.pop(), 1
            while ring[0] != ring[-1]:
                paths.remove(
                    path := next(p for p in paths if ring[-1] in (p[0], p[-1]))
                )
                ring, n_ways = (
                    ring + (path if path[0] == ring[-1] else path[::-1])[1:],
                    n_ways + 1,
                )
            rings.append((n_ways, [self.position[ref] for ref in ring]))
        return rings if all(len(ring) >= 4 for _, ring in rings) else []

    def polygons(self, relation: dict) -> list[list[list[dict]]]:
        rings = sorted((ring for _, ring in self.rings(relation)), key=ring_area)
        enclosing_rings = []
        for ring_index, ring in enumerate(rings):
            ax, ay, bx, by = np.array(get_edges([ring])).T
            larger_indices = range(ring_index + 1, len(rings))
            enclosing_rings.append(
                [
                    n
                    for n in larger_indices
                    if is_inside([rings[n]], (ax + bx) / 2, (ay + by) / 2).mean() > 0.5
                ]
            )
        return [
            [
                ring,
                *(
                    hole
                    for hole, enclosing in zip(rings, enclosing_rings)
                    if len(enclosing) % 2 and enclosing[0] == ring_index
                ),
            ]
            for ring_index, ring in enumerate(rings)
            if len(enclosing_rings[ring_index]) % 2 == 0
        ]

    def polygon_rows(self) -> list[dict]:
        return [
            {
                "osm_id": -relation_id,
                **extract_imported_tags(relation),
                **bounds(polygon[0]),
            }
            | {
                "n_holes": len(polygon) - 1,
                "n_vertices": sum(map(len, polygon)),
                "way_area": area(polygon),
            }
            for relation_id, relation in self.relations.items()
            for polygon in self.polygons(relation)
        ]
