"""A small synthetic map dataset covering edge cases. All names, users and data errors are fictional.

Positions are given in kilometres from an origin near the centre of the default map.
"""

import itertools
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import pbf_writer

WEST = 1_150_000.0
SOUTH = 6_650_000.0
RADIUS = 6378137.0
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_POINT_TYPE = pa.struct({"x": _DOUBLE, "y": _DOUBLE})
_TAG_FIELDS = dict.fromkeys(
    ("admin_level", "boundary", "population", "name", "place"), _TEXT
)
_NODE = {"lon": _DOUBLE, "lat": _DOUBLE}
_WAY = {"refs": pa.list_(_LONG)}
_RELATION_FIELDS = {
    "members": pa.list_(pa.struct({"type": _TEXT, "ref": _LONG, "role": _TEXT}))
}
_STATE_FIELDS = {
    "tags": pa.map_(_TEXT, _TEXT),
    "version": _INT,
    "edited_at": _TIME,
    "user_id": _LONG,
}
_EDIT_FIELDS = {
    "version": _INT,
    "action": _TEXT,
    "edited_at": _TIME,
    "published_at": _TIME,
    "user_id": _LONG,
}
SCHEMAS = {
    "osm_nodes": {"id": _LONG} | _NODE | _STATE_FIELDS,
    "osm_ways": {"id": _LONG} | _WAY | _STATE_FIELDS,
    "osm_relations": {"id": _LONG} | _RELATION_FIELDS | _STATE_FIELDS,
    "osm_changes": {"id": _LONG, "element_type": _TEXT}
    | _EDIT_FIELDS
    | _NODE
    | _WAY
    | _RELATION_FIELDS
    | _STATE_FIELDS,
    "pbf_blocks": {
        "block_id": _LONG,
        "file_name": _TEXT,
        "block_no": _INT,
        "payload": pa.binary(),
    },
    "map_polygons": {
        "polygon_id": _LONG,
        "osm_id": _LONG,
        **_TAG_FIELDS,
        "way_area": pa.float32(),
        "way": pa.list_(pa.list_(_POINT_TYPE)),
    },
    "map_points": {"osm_id": _LONG, **_TAG_FIELDS, "way": _POINT_TYPE},
    "map_lines": {
        "line_id": _LONG,
        "osm_id": _LONG,
        **_TAG_FIELDS,
        "way": pa.list_(_POINT_TYPE),
    },
    "tag_edits": {"osm_id": _LONG, "feature_kind": _TEXT} | _EDIT_FIELDS | _TAG_FIELDS,
    "viewports": {"viewport_id": _LONG, "requested_at": _TIME}
    | _NODE
    | dict.fromkeys(("zoom", "width", "height", "scale"), _INT),
    "map_frames": {"frame_id": _LONG, "name": _TEXT, "srid": _INT, "wkt": _TEXT},
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet part file to each given table in the source folder."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            table_dir / f"part-{part_index}.parquet",
        )
    return str(folder)


def tables() -> dict[str, list[dict]]:
    elements = build_raw_elements()
    polygons, points = features()
    return elements | {
        "osm_changes": build_change_feed(elements),
        "pbf_blocks": blocks(elements),
        "map_polygons": polygons,
        "map_points": points,
        "map_lines": lines(),
        "tag_edits": tag_edits(polygons, points),
        "viewports": viewports(),
        "map_frames": frames(),
    }


def grid_to_mercator(x: float, y: float) -> dict:
    return {"x": WEST + 1000 * x, "y": SOUTH + 1000 * y}


def mercator_to_lon_lat(x: float, y: float) -> dict:
    x, y = grid_to_mercator(x, y).values()
    return {
        "lon": round(math.degrees(x / RADIUS), 6),
        "lat": round(math.degrees(math.atan(math.sinh(y / RADIUS))), 6),
    }


def ring(*corners: tuple) -> list[dict]:
    return [grid_to_mercator(*corner) for corner in (*corners, corners[0])]


def box(x0: float, y0: float, x1: float, y1: float) -> list[dict]:
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def ring_area(vertices: list[dict]) -> float:
    base_y = vertices[0]["y"]
    shoelace_terms = (
        (a["x"] - b["x"]) * (a["y"] - base_y + (b["y"] - base_y))
        for a, b in itertools.pairwise(vertices)
    )
    return abs(math.fsum(shoelace_terms)) / 2


def area(way: list[list[dict]]) -> float:
    return ring_area(way[0]) - sum(map(ring_area, way[1:]))


class FeatureBuilder:
    """Builds polygon and point rows with auto-assigned IDs."""

    def __init__(self):
        self.polygons, self.points = [], []

    def boundary(
        self, name, population, *parts, level="8", boundary="administrative"
    ) -> int:
        osm_id = -1 - len(self.polygons)
        tags = {
            "admin_level": level,
            "boundary": boundary,
            "population": population,
            "name": name,
        }
        for way in parts:
            self.polygons.append(
                {
                    "polygon_id": len(self.polygons),
                    "osm_id": osm_id,
                    **tags,
                    "way_area": area(way),
                    "way": way,
                }
            )
        return osm_id

    def place(self, name, population, position: dict, place_type="village") -> None:
        self.points.append(
            {
                "osm_id": len(self.points) + 1,
                "name": name,
                "population": population,
                "place": place_type,
                "way": position,
            }
        )


def features() -> tuple[list[dict], list[dict]]:
    builder = FeatureBuilder()
    add_boundary = builder.boundary

    def add_place(name, population, x, y, place_type="village"):
        builder.place(name, population, grid_to_mercator(x, y), place_type)

    concave_ring = ring(
        (0, 0), (60, 0), (60, 40), (36, 40), (36, 30), (34, 30), (34, 40), (0, 40)
    )
    add_boundary(
        "Testland",
        None,
        [concave_ring, box(42, 32, 48, 38)],
        [box(70, 0, 80, 10)],
        [box(44, 34, 46, 36)],
        level="2",
    )
    add_boundary(
        "Neighbouria",
        None,
        [box(-20, 5, 0, 35)],
        [box(42, 32, 48, 38), box(43, 33, 47, 37)],
        level="2",
    )
    add_boundary(
        None,
        None,
        [ring((55, -10), (75, -10), (58, 3))],
        [box(80, 10, 85, 15)],
        level="2",
    )
    add_boundary("Westmark", "500000", [box(0, 0, 30, 40)], level="4")
    add_boundary(
        "Eastmark", None, [box(30, 0, 60, 30)], [box(70, 0, 80, 10)], level="4"
    )
    add_boundary("Lowlands", "ca. 500", [box(0, 0, 30, 20)], level="6")
    add_boundary("Uplands", "90000", [box(30, 0, 60, 20)[::-1]], level="6")
    add_boundary("Wilds", None, [box(-20, 5, -10, 15)], level="6")
    add_boundary("Freetown", "640000", [box(0, 20, 10, 30)], level="6")

    population_tags = [
        "7800",
        None,
        "39000",
        None,
        None,
        "-5",
        "007",
        " 25000 ",
        "3000000000",
        "0",
        "ca. 500",
        "1,200",
    ]
    for index, tag in enumerate(population_tags):
        x, y = 10 * (index % 6), 10 * (index // 6)
        add_boundary(f"Town {index}", tag, [box(x, y, x + 10, y + 10)])
    for index, population in [
        (1, "15600"),
        (2, "10"),
        (2, "39000"),
        (3, "780"),
        (3, "2340"),
        (4, "31200"),
        (4, "31200"),
    ]:
        add_place(f"Town {index}", population, 10 * index + 2 + len(population), 5)
    for index in (5, 7, 8, 10):
        add_place(
            f"Town {index}",
            "15600",
            10 * (index % 6) + 5,
            10 * (index // 6) + 5,
            "town",
        )
    for name, population, x, place_type in [
        ("Town 11", "100", 55, "hamlet"),
        ("Town 11", "1,200", 55, "village"),
        ("Town 11", "100", 50, "village"),
        ("Town 11", "100", 63, "village"),
        (" TOWN  11", "200", 56, "city"),
        ("Tawn 11", "300", 57, "suburb"),
    ]:
        add_place(name, population, x, 15, place_type)

    add_boundary("Freetown", "640000", [box(0, 20, 10, 30)])
    add_boundary("Ringgrüß", None, [box(10, 20, 20, 30), box(13, 23, 17, 27)])
    add_place("Ringgrüß", "900", 15, 25)
    add_place("RINGGRÜSS", "901", 11, 25)
    add_boundary("Core", "12\n", [box(13, 23, 17, 27)])
    add_boundary(
        "Isles",
        "233000",
        [box(20, 20, 30, 30)],
        [box(71, 1, 73, 3)],
        [box(90, 0, 92, 2)],
    )
    add_boundary("Agreed", "١٢٣", [box(30, 20, 34, 30)], [box(36, 20, 40, 30)])
    add_place("Agreed", "5000", 32, 25)
    add_place("Agreed", "5000", 38, 25)
    add_boundary("Disputed", "", [box(40, 20, 44, 30)], [box(46, 20, 50, 30)])
    for population, y in [("4000", 22), ("8000", 24), ("04000", 26)]:
        add_place("Disputed", population, 42, y)
    for _ in range(2):
        add_boundary("Twice", None, [box(50, 20, 60, 30)])
    add_boundary(
        "Horseshoe",
        "+12",
        [
            ring(
                (0, 30), (10, 30), (10, 40), (9, 40), (9, 31), (1, 31), (1, 40), (0, 40)
            )
        ],
    )
    add_boundary("Bridge", "100", [box(32, 33, 38, 35)])
    add_boundary("Lid", "100", [box(41, 31, 49, 39)])
    add_boundary("Plug", "100", [box(42, 32, 48, 38)])
    add_boundary("Wedge", "30000", [ring((5, 5), (27, 8), (12, 17))])
    add_boundary("Hair", "1", [ring((20, 35), (25, 35), (22, 40.00001))])
    add_boundary("Dot", "100", [ring((5, 5), (5, 5), (5, 5))])
    for endpoints in [
        (1, 1, 2, 3),
        (60, 7, 60, 7),
        (65, 7, 65, 7),
        (33, 35, 37, 35),
        (2, 0, 9, 0),
        (30, 40, 40, 40),
    ]:
        add_boundary("Dash", None, [ring(endpoints[:2], endpoints[2:], endpoints[:2])])
    add_boundary(None, "40", [box(12, 32, 14, 34)])
    add_boundary(None, None, [box(14, 34, 16, 36)])
    star_vertices = [
        (
            25 + (3 + i % 2 / 5) * math.cos(i * math.pi / 100),
            50 + 3 * math.sin(i * math.pi / 100),
        )
        for i in range(200)
    ]
    add_boundary("N" * 255, "5", [ring(*star_vertices)])
    for level, boundary_type in [
        ("7", "administrative"),
        ("08", "administrative"),
        ("8", "postal_code"),
        (None, None),
    ]:
        add_boundary(
            "Other", "100", [box(0, 0, 5, 5)], level=level, boundary=boundary_type
        )

    rng = random.Random(1)
    for _ in range(60):
        add_place(
            rng.choice(["Shop", "Stop", None]),
            None,
            rng.gauss(5, 0.35),
            rng.gauss(25, 0.35),
            None,
        )
    for _ in range(40):
        add_place("Kiosk", None, 6, 25, None)
    add_place("Town 1", "99999999999", 12, 2, "locality")
    add_place(None, "7", 30, 20)
    return builder.polygons, builder.points


def lines() -> list[dict]:
    line_specs = [
        (1, "2", [(0, 0), (60, 0)]),
        (2, "2", [(60, 40), (60, 20), (60, 0)]),
        (3, "2", [(60, 0), (75, -10)]),
        (4, "2", [(70, 0), (80, 0), (80, 10), (70, 0)]),
        (5, "2", [(60, 20), (65, 20)]),
        (6, "2", [(9, 9), (9, 9)]),
        (-1, "2", [(0, 0), (60, 0)]),
        (7, "2;4", [(0, 0), (0, 40)]),
        (8, None, [(1, 1), (2, 2)]),
        (9, "10", [(1, 1), (2, 3)]),
    ]
    return [
        {
            "line_id": line_id,
            "osm_id": osm_id,
            "admin_level": level,
            "boundary": "administrative",
            "way": [grid_to_mercator(*p) for p in path],
        }
        for line_id, (osm_id, level, path) in enumerate(line_specs)
    ]


def tag_edits(polygons: list[dict], points: list[dict]) -> list[dict]:
    rng, edits = random.Random(2), {}
    targets = (
        [("polygon", p) for p in polygons[::3]]
        + [("point", p) for p in points[:24]]
        + [("point", {"osm_id": 9999})]
    )
    for kind, feature in rng.choices(targets, k=70):
        version = rng.randrange(2, 12)
        timestamp = BASE_TIMESTAMP + timedelta(hours=rng.randrange(180 * 24))
        edit = {
            "feature_kind": kind,
            "osm_id": feature["osm_id"],
            "version": version,
            "action": "delete",
        }
        if rng.random() < 0.85:
            key, values = rng.choice(
                [("population", ["0", "7", "007", "1560", "9000000", "many", None])] * 3
                + [
                    ("name", ["Town 1", "Town 11", None]),
                    ("admin_level", ["6", "8", "9"]),
                    ("place", ["town", "hamlet"]),
                ]
            )
            edit |= {tag: feature.get(tag) for tag in _TAG_FIELDS} | {
                "action": "modify",
                key: rng.choice(values),
            }
        edit |= {
            "edited_at": timestamp,
            "published_at": timestamp,
            "user_id": rng.choice([1, 2, None]),
        }
        edits[kind, feature["osm_id"], version] = edit
    return [*edits.values(), *list(edits.values())[:9]]


def viewports() -> list[dict]:
    defaults = {
        "requested_at": BASE_TIMESTAMP + timedelta(hours=20),
        **mercator_to_lon_lat(20, 20),
        "zoom": 11,
        "width": 400,
        "height": 300,
        "scale": 1,
    }
    variants = [
        {},
        {},
        {"scale": 2},
        {"zoom": 0},
        {"zoom": 7},
        {"zoom": 9},
        {"zoom": 22},
        {"width": 1, "height": 1},
        {"lon": 180.0},
        {"lat": 85.05},
        {"requested_at": BASE_TIMESTAMP + timedelta(days=1)},
        {"zoom": 23},
        {"zoom": None},
        {"height": 0},
        {"lat": 89.0},
        {"lon": None},
    ]
    requests = [
        {"viewport_id": viewport_id} | defaults | variant
        for viewport_id, variant in enumerate(variants)
    ]
    return [*requests, requests[0], requests[-1]]


def wkt(*rings: list[dict]) -> str:
    return (
        "("
        + ",".join(
            "(" + ",".join(f"{v['x']} {v['y']}" for v in vertices) + ")"
            for vertices in rings
        )
        + ")"
    )


def frames() -> list[dict]:
    """Build map frame rows, each named after its expected validation status."""
    square = box(0, 0, 10, 10)
    diamond = ring((0, 5), (5, 3), (8, 5), (5, 7))
    cases = [
        ("ok", 3857, f"POLYGON{wkt(box(-5, -5, 95, 45))}"),
        ("ok", 3857, f"POLYGON{wkt(box(2, 2, 18, 12), box(4, 4, 6, 6))}"),
        ("ok", 3857, f"POLYGON{wkt(box(100, 100, 110, 110), box(104, 104, 106, 106))}"),
        ("ok", 3857, f"POLYGON{wkt(ring((30, 31), (75, 5), (50, 45)))}"),
        ("ok", 3857, f"POLYGON{wkt(square, diamond)}"),
        (
            "ok",
            3857,
            f"POLYGON{wkt(ring((-5, 0), (-5, 0), (5, 0), (5, 10), (-5, 10)))}",
        ),
        (
            "ok",
            3857,
            f"MultiPolygon({wkt(box(-10, -10, -5, -5))},{wkt(box(-5, -5, 5, 5))})",
        ),
        (
            "ok",
            3857,
            f"MULTIPOLYGON({wkt(square, box(2, 2, 8, 8))},{wkt(box(3, 3, 7, 7))})",
        ),
        (
            "ok",
            4326,
            " polygon (\n( 1.03e1  +51.1 , 10.5 51.1,\t10.5 .513E2, 10.3 51.1 ) ) ",
        ),
        ("ok", 4326, "POLYGON((-180 -80,180 -80,180 80,-180 80,-180 -80))"),
        ("bad_text", 4326, None),
        ("bad_text", 4326, ""),
        ("bad_text", None, "POLYGON EMPTY"),
        ("bad_text", 4326, "POINT(1 2)"),
        ("bad_text", 4326, "POLYGON((0 0,1 0,1 1,0 0)"),
        ("bad_text", 4326, "POLYGON((0 0 0,1 0 0,1 1 0,0 0 0))"),
        ("bad_text", 4326, "MULTIPOLYGON((0 0,1 0,1 1,0 0))"),
        ("bad_srid", None, "POLYGON((0 0,1 0,1 1))"),
        ("bad_srid", 3035, "POLYGON((0 0,1 0,1 1,0 0))"),
        ("open_ring", 4326, "POLYGON((0 0,1 0,1 89,0 1))"),
        ("open_ring", 4326, "POLYGON((0 0,1 0,0 0))"),
        ("out_of_range", 4326, "POLYGON((0 0,1 0,1 86,0 0))"),
        ("out_of_range", 3857, "POLYGON((0 0,1e999 0,1 1,0 0))"),
        ("invalid", 4326, "POLYGON((0 0,1 1,1 0,0 1,0 0))"),
        ("invalid", 3857, "POLYGON((0 0,1 1,2 2,0 0))"),
        ("invalid", 3857, "POLYGON((1 1,1 1,1 1,1 1))"),
        (
            "invalid",
            3857,
            f"POLYGON{wkt(ring((0, 0), (10, 0), (10, 10), (5, 0), (0, 10)))}",
        ),
        ("invalid", 3857, f"POLYGON{wkt(square, box(20, 20, 22, 22))}"),
        ("invalid", 3857, f"POLYGON{wkt(square, box(0, 2, 4, 4))}"),
        ("invalid", 3857, f"POLYGON{wkt(square, box(2, 2, 8, 8), box(3, 3, 7, 7))}"),
        (
            "invalid",
            3857,
            f"POLYGON{wkt(square, ring((0, 5), (5, 3), (10, 5), (5, 7)))}",
        ),
        ("invalid", 3857, f"MULTIPOLYGON({wkt(square)},{wkt(box(2, 2, 8, 8))})"),
        ("invalid", 3857, f"MULTIPOLYGON({wkt(square)},{wkt(box(10, 0, 20, 10))})"),
    ]
    return [
        {"frame_id": i, "name": status, "srid": srid, "wkt": text}
        for i, (status, srid, text) in enumerate(cases)
    ]


def build_raw_elements() -> dict[str, list[dict]]:
    nodes, ways, relations = {}, [], []

    def make_element(element_id: int, tags: dict | None) -> dict:
        return {
            "id": element_id,
            "tags": tags,
            "version": 2,
            "edited_at": BASE_TIMESTAMP - timedelta(days=element_id),
            "user_id": element_id % 4 or None,
        }

    def add_node(position: tuple, **tags) -> int:
        return nodes.setdefault(
            position,
            make_element(len(nodes) + 1, tags or None) | mercator_to_lon_lat(*position),
        )["id"]

    def add_way(*vertices, **tags) -> int:
        ways.append(
            make_element(len(ways) + 1, tags)
            | {"refs": [v if isinstance(v, int) else add_node(v) for v in vertices]}
        )
        return len(ways)

    def add_box_way(x0, y0, x1, y1, **tags) -> int:
        return add_way((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0), **tags)

    def add_relation(name: str, *way_ids: int, subareas=(), **tags) -> None:
        members = [{"type": "way", "ref": ref, "role": ""} for ref in way_ids]
        members += [
            {"type": "relation", "ref": ref, "role": "subarea"} for ref in subareas
        ]
        members.append({"type": "node", "ref": len(relations) * 9 + 1, "role": "label"})
        tags = {
            "type": "boundary",
            "boundary": "administrative",
            "admin_level": "8",
            "name": name,
        } | tags
        relations.append(make_element(len(relations) + 1, tags) | {"members": members})

    shared_way_id = add_way((10, 0), (10, 5), (10, 5), (10, 10))
    add_relation(
        "Left",
        add_way((10, 0), (0, 0), (0, 10)),
        shared_way_id,
        add_way((10, 10), (0, 10)),
        shared_way_id,
        population="7800",
        subareas=[2, 2],
    )
    add_relation(
        "Right",
        shared_way_id,
        add_way((10, 0), (20, 0), (20, 10), (10, 10)),
        subareas=[3, 777],
    )
    add_relation(
        "Nested",
        add_box_way(34, 4, 36, 6),
        add_box_way(30, 0, 40, 10),
        add_box_way(32, 2, 38, 8),
        add_box_way(50, 0, 52, 2),
        subareas=[4],
    )
    add_relation(
        "Touching",
        add_box_way(0, 20, 10, 30),
        add_way((5, 25), (10, 30), (5, 28), (5, 25)),
        type="multipolygon",
        subareas=[5],
    )
    add_relation("No ways", subareas=[1, 6])
    add_relation(
        "Missing way",
        add_way((20, 20), (30, 20), (30, 30), (20, 30)),
        888,
        subareas=[6],
    )
    add_relation(
        "Bad way", add_way((40, 20), (50, 20), 9999, (50, 30), (40, 30), (40, 20))
    )
    add_relation(
        "Spur",
        add_box_way(0, 40, 10, 50),
        add_way((0, 40), (-2, 38)),
        add_way((-3, 37), (-2, 38)),
    )
    add_relation(
        "Gap",
        add_way((20, 40), (30, 40), (30, 50)),
        add_way((30, 50), (20, 50), (20, 41)),
    )
    add_relation("Tiny", add_way((40, 40), (41, 40)), add_way((41, 40), (40, 40)))
    add_relation(
        "Bow tie",
        add_way((50, 40), (60, 50), (60, 40), (50, 50), (50, 40)),
        admin_level="9",
    )
    add_relation("Stub", add_way((70, 40), (80, 41), (90, 40)))
    add_relation("Route", shared_way_id, type="route")
    add_box_way(1, 1, 2, 2, place="suburb", name="Old town")
    add_box_way(3, 3, 4, 4, boundary="administrative")
    add_way((5, 5), (6, 5), (5, 5), place="square")
    add_way((5, 5), (5, 5), name="Short")
    add_way(name="Empty")
    add_way((5, 5), 9998, 9998, (7, 7), 9998, name="Incomplete")
    add_node((15, 5), name="Right", place="village", population="1560")
    add_node((16, 6), name="", Name="Ignored")
    add_node((17, 7), amenity="bench")
    nodes["pole"] = make_element(len(nodes) + 1, {"name": "Pole"}) | {
        "lon": 0.0,
        "lat": 90.0,
    }

    elements = {
        "osm_nodes": list(nodes.values()),
        "osm_ways": ways,
        "osm_relations": relations,
    }
    stale_fields = {"version": 1, "tags": {"name": "Older", "place": "town"}}
    return {
        name: [*rows, *rows[:3], *(row | stale_fields for row in rows[:2])]
        for name, rows in elements.items()
    }


def build_change_feed(elements: dict[str, list[dict]]) -> list[dict]:
    def make_change(
        element_type: str,
        element_id: int,
        version: int,
        action: str = "modify",
        **overrides,
    ) -> dict:
        existing_row = next(
            (
                row
                for row in elements[f"osm_{element_type}s"]
                if row["id"] == element_id and action != "delete"
            ),
            {},
        )
        header = {
            "id": element_id,
            "element_type": element_type,
            "version": version,
            "action": action,
        }
        return (
            existing_row
            | header
            | {"edited_at": BASE_TIMESTAMP, "published_at": BASE_TIMESTAMP}
            | overrides
        )

    spur_relation = next(
        row for row in elements["osm_relations"] if row["tags"]["name"] == "Spur"
    )
    village_node = next(
        row
        for row in elements["osm_nodes"]
        if (row["tags"] or {}).get("name") == "Right"
    )
    changes = [
        make_change("node", 2, 3, **mercator_to_lon_lat(11, 5)),
        make_change("node", village_node["id"], 5, "delete"),
        make_change(
            "node",
            9999,
            1,
            "create",
            **mercator_to_lon_lat(52, 25),
            tags={"name": "New"},
        ),
        make_change(
            "node", 4, 2, **mercator_to_lon_lat(-9, -9), tags={"name": "Replay"}
        ),
        make_change(
            "relation", spur_relation["id"], 3, members=spur_relation["members"][:1]
        ),
        make_change("way", 8, 3, "delete"),
        make_change("way", 5555, 4, "delete"),
        make_change("way", 5556, 1, "create", refs=None),
        make_change(
            "node", 5557, 1, "create", lon=None, lat=5.0, tags={"name": "Nowhere"}
        ),
        make_change("relation", 5, 3, "delete"),
        make_change("node", village_node["id"], 4, tags={"name": "Late"}),
    ]
    return [*changes, changes[0]]


def blocks(elements: dict[str, list[dict]]) -> list[dict]:
    nodes = elements["osm_nodes"]
    payloads = [
        pbf_writer.frame_blob("OSMHeader", b""),
        pbf_writer.block("node", nodes[:20]),
        pbf_writer.block("node", nodes[20:], granularity=1000, offset=-5000),
        pbf_writer.block("node", nodes[-12:], dense=False, packed=False),
        pbf_writer.build_truncated_block(),
        pbf_writer.block("way", elements["osm_ways"]),
        pbf_writer.frame_blob("SomethingElse", b"\xff\xff"),
        pbf_writer.block("relation", elements["osm_relations"], packed=False),
    ]
    return [
        {
            "block_id": block_id,
            "file_name": f"region {block_id % 2}.osm.pbf",
            "block_no": block_id // 2,
            "payload": payload,
        }
        for block_id, payload in enumerate(payloads)
    ]
