"""Declared schemas of the tables that jobs read and write.

Geometry is stored in the ``way`` column as nested arrays of Web Mercator coordinates (EPSG:3857, metres). A polygon
is a list of closed rings, with the outer ring first.
"""

POINT_TYPE = "struct<x:double,y:double>"
LINE_TYPE = f"array<{POINT_TYPE}>"
POLYGON = f"array<{LINE_TYPE}>"

# The OpenStreetMap tags that become columns, and the subset that marks a closed way as an area.
TAG_KEYS = ("admin_level", "boundary", "population", "name", "place")
POLYGON_KEYS = ("place",)

TAG_FIELDS = ", ".join(f"{key} string" for key in TAG_KEYS)
MEMBERS_TYPE = "array<struct<type:string,ref:bigint,role:string>>"
DENSITY_FIELDS = (
    "polygon_id bigint, osm_id bigint, name string, way_area float, "
    "population int, area_km2 double, population_per_km2 double"
)
_METADATA_FIELDS = (
    "tags map<string,string>, version int, edited_at timestamp, user_id bigint"
)
_EDIT_FIELDS = "version int, action string, edited_at timestamp, published_at timestamp, user_id bigint"

ELEMENT_TABLES = {"node": "osm_nodes", "way": "osm_ways", "relation": "osm_relations"}

TABLE_SCHEMAS = {
    "pbf_blocks": "block_id bigint, file_name string, block_no int, payload binary",
    "osm_nodes": f"id bigint, lon double, lat double, {_METADATA_FIELDS}",
    "osm_ways": f"id bigint, refs array<bigint>, {_METADATA_FIELDS}",
    "osm_relations": f"id bigint, members {MEMBERS_TYPE}, {_METADATA_FIELDS}",
    "osm_changes": (
        f"id bigint, element_type string, {_EDIT_FIELDS}, lon double, lat double, refs array<bigint>, "
        f"members {MEMBERS_TYPE}, tags map<string,string>"
    ),
    "map_polygons": f"polygon_id bigint, osm_id bigint, {TAG_FIELDS}, way_area float, way {POLYGON}",
    "map_points": f"osm_id bigint, {TAG_FIELDS}, way {POINT_TYPE}",
    "map_lines": f"line_id bigint, osm_id bigint, {TAG_FIELDS}, way {LINE_TYPE}",
    "tag_edits": f"osm_id bigint, feature_kind string, {_EDIT_FIELDS}, {TAG_FIELDS}",
    "viewports": (
        "viewport_id bigint, requested_at timestamp, lon double, lat double, "
        "zoom int, width int, height int, scale int"
    ),
    "map_frames": "frame_id bigint, name string, srid int, wkt string",
    "density": f"{DENSITY_FIELDS}, flags string, way {POLYGON}",
    "map_pixels": "px int, py int, osm_id bigint, population int, fill string",
}
