"""Test OSM extract decoding and feature assembly."""

from collections import Counter

import pytest

from popatlas.operators.intersection import with_validity
from popatlas.plans import importing
from popatlas.plans.updates import update_boundary_polygons
from popatlas.sources.pbf import decode_blocks, read_blocks
from tests import pbf_reader, pbf_writer, world
from tests.brute_force import (
    ReferenceExtract,
    bounds,
    current,
    extract_imported_tags,
    length,
)
from tests.compare import assert_same_rows, job, rows, get_expected_rows, table

ELEMENT_TABLES = ("osm_nodes", "osm_ways", "osm_relations")


def read_stored_extract(source: str) -> ReferenceExtract:
    return ReferenceExtract(*(table(source, name) for name in ELEMENT_TABLES))


@job(importing.import_boundary_polygons)
def test_relations_become_polygons_with_holes(outcome):
    assert_same_rows(
        outcome.rows, read_stored_extract(outcome.source).polygon_rows(), absolute=1e-4
    )
    assert_same_rows(
        outcome.stored("rejected_relations"),
        get_expected_rows(outcome.source, "broken_boundaries"),
    )
    for polygon in outcome.stored("boundary_polygons"):
        assert all(ring[0] == ring[-1] for ring in polygon["way"])


@job(importing.import_boundary_lines)
def test_each_ring_is_one_closed_line(outcome):
    extract = read_stored_extract(outcome.source)
    expected = [
        {
            "osm_id": -relation_id,
            "n_ways": n_ways,
            "n_vertices": len(ring),
            "length_m": length(ring),
        }
        | extract_imported_tags(relation)
        | bounds(ring)
        for relation_id, relation in extract.relations.items()
        for n_ways, ring in extract.rings(relation)
    ]
    assert_same_rows(outcome.rows, expected)


@job(update_boundary_polygons)
def test_incremental_update_matches_full_import(outcome):
    change_feed = table(outcome.source, "osm_changes")
    live_elements = []
    for name in ELEMENT_TABLES:
        table_changes = [
            change for change in change_feed if name == f"osm_{change['element_type']}s"
        ]
        live_elements.append(
            [
                row
                for row in current(table_changes + table(outcome.source, name)).values()
                if row.get("action") != "delete"
            ]
        )
    stale_ids = {
        -row["id"]
        for row in get_expected_rows(outcome.source, "changed_features")
        if row["element_type"] == "relation"
    }
    expected = [
        row | {"rebuilt": row["osm_id"] in stale_ids}
        for row in ReferenceExtract(*live_elements).polygon_rows()
    ]
    assert_same_rows(outcome.rows, expected, absolute=1e-4)


@job(importing.import_extract)
def test_imports_each_feature_exactly_once(outcome):
    decoded = pbf_reader.elements(table(outcome.source, "pbf_blocks"))
    extract = ReferenceExtract(*(decoded[name] for name in ELEMENT_TABLES))
    expected = []

    def add_expected_row(
        kind: str, osm_id: int, element: dict, geometry: list[list[dict]]
    ) -> None:
        if tags := extract_imported_tags(element):
            metrics = {
                "n_vertices": sum(map(len, geometry)),
                "way_area": world.area(geometry) if kind == "polygon" else None,
            }
            bbox = {
                side: round(metres, 2) for side, metres in bounds(geometry[0]).items()
            }
            expected.append({"kind": kind, "osm_id": osm_id} | tags | metrics | bbox)

    for element_id, position in extract.position.items():
        add_expected_row("point", element_id, extract.nodes[element_id], [[position]])
    for element_id, way in extract.ways.items():
        if path := extract.path(element_id):
            is_area = len(path) >= 4 and path[0] == path[-1] and "place" in way["tags"]
            add_expected_row(
                "polygon" if is_area else "line",
                element_id,
                way,
                [[extract.position[ref] for ref in path]],
            )
    for element_id, relation in extract.relations.items():
        for _, ring in extract.rings(relation):
            add_expected_row("line", -element_id, relation, [ring])
        for polygon in extract.polygons(relation):
            add_expected_row("polygon", -element_id, relation, polygon)
    assert_same_rows(outcome.rows, expected, absolute=1e-4)
    for name, key in (("map_polygons", "polygon_id"), ("map_lines", "line_id")):
        assert max(Counter(row[key] for row in outcome.stored(name)).values()) == 1
    polar_node_ids = [
        node_id
        for node_id, node in extract.nodes.items()
        if extract_imported_tags(node) and node_id not in extract.position
    ]
    assert sorted(row["node_id"] for row in outcome.stored("rejected_nodes")) == sorted(
        polar_node_ids
    )
    invalid_way_ids = [
        way_id
        for way_id, way in extract.ways.items()
        if extract_imported_tags(way) and not extract.path(way_id)
    ]
    assert (
        sorted(row["way_id"] for row in outcome.stored("rejected_ways"))
        == sorted(invalid_way_ids)
        != []
    )


@job(importing.decode_extract)
def test_decoded_elements_match_reference_reader(outcome):
    expected = pbf_reader.elements(table(outcome.source, "pbf_blocks"))
    for name in ELEMENT_TABLES:
        by_version = {(row["id"], row["version"]): row for row in outcome.stored(name)}
        assert by_version == {
            (row["id"], row["version"]): row for row in expected[name]
        }
    corrupt_blocks = sorted(
        (row["file_name"], row["block_no"]) for row in outcome.stored("damaged_blocks")
    )
    assert corrupt_blocks == sorted(expected["damaged_blocks"])


@pytest.mark.scenario
@pytest.mark.parametrize(
    ("place", "value"), [(0, 0x7F), (4, 0xFF), (14, 0x01), (14, 0xFF)]
)
def test_skips_only_the_block_with_corrupt_header(spark, tmp_path, place, value):
    nodes = world.build_raw_elements()["osm_nodes"]
    blocks = [
        bytearray(pbf_writer.block("node", nodes[start : start + 5]))
        for start in range(0, 20, 5)
    ]
    # Deliberately corrupt the second block's header.
    blocks[1][place] = value
    (tmp_path / "a.osm.pbf").write_bytes(b"".join(blocks))
    block_rows = [
        {"file_name": "a.osm.pbf", "block_no": n, "payload": bytes(block)}
        for n, block in enumerate(blocks)
    ]
    from_table = decode_blocks(
        read_blocks(
            spark, world.write_tables(tmp_path / "table", pbf_blocks=block_rows)
        )
    )
    from_file = decode_blocks(
        read_blocks(spark, str(tmp_path / "a.osm.pbf"), range_bytes=37 + 100 * place)
    )
    assert from_file["osm_nodes"].count() == 15
    assert rows(from_file["osm_nodes"].sort("id")) == rows(
        from_table["osm_nodes"].sort("id")
    )
    skipped_range = (
        from_file["damaged_blocks"].selectExpr("min(start)", "sum(n_bytes)").first()
    )
    assert skipped_range == (len(blocks[0]), len(blocks[1]))


@pytest.mark.scenario
def test_reads_oversized_blocks(spark, tmp_path):
    nodes = world.build_raw_elements()["osm_nodes"][:3]
    oversized_nodes = [node | {"tags": {"note": "x" * 2**25}} for node in nodes]
    blocks = [
        pbf_writer.block("node", [oversized_nodes[n]], packed=bool(n)) for n in (0, 1)
    ]
    (tmp_path / "a.osm.pbf").write_bytes(
        b"".join([*blocks, pbf_writer.block("node", nodes[2:])])
    )
    decoded = decode_blocks(read_blocks(spark, str(tmp_path), range_bytes=2**24))
    assert (decoded["osm_nodes"].count(), decoded["damaged_blocks"].count()) == (3, 0)


@pytest.mark.scenario
def test_crossing_outer_rings_are_reported_and_repaired(spark, tmp_path):
    corners = [
        (x + offset, y + offset)
        for offset in (0, 8)
        for x, y in ((0, 0), (10, 0), (10, 10), (0, 10))
    ]
    nodes = [
        {"id": n + 1, "version": 1} | world.mercator_to_lon_lat(*corner)
        for n, corner in enumerate(corners)
    ]
    ways = [
        {"id": n + 1, "version": 1, "refs": [4 * n + step % 4 + 1 for step in range(5)]}
        for n in (0, 1)
    ]
    members = [{"type": "way", "ref": way["id"], "role": "outer"} for way in ways]
    relation = {
        "id": 1,
        "version": 1,
        "members": members,
        "tags": {"type": "boundary", "name": "Twice"},
    }
    source = world.write_tables(
        tmp_path, osm_nodes=nodes, osm_ways=ways, osm_relations=[relation]
    )
    (report,) = rows(importing.repair_boundaries(spark, source))
    assert (report["reason"], report["n_polygons"]) == ("crossing", 2)
    assert report["area_m2"] == pytest.approx(2 * (100 - 4) * 1e6, rel=1e-4)


@job(importing.decode_extract)
def test_decoded_elements_are_unchanged_after_reencoding(outcome, spark, tmp_path):
    payloads = [
        pbf_writer.block(name[4:-1], outcome.stored(name), granularity=1)
        for name in ELEMENT_TABLES
    ]
    (tmp_path / "again.osm.pbf").write_bytes(b"".join(payloads))
    round_trip_df = importing.decode_extract(spark, str(tmp_path / "again.osm.pbf"))
    assert_same_rows(rows(round_trip_df), outcome.rows, relative=0, absolute=0)
    assert (
        max(
            Counter(
                (row["element_type"], row["id"], row["version"]) for row in outcome.rows
            ).values()
        )
        == 1
    )


@pytest.mark.scenario
@pytest.mark.parametrize("as_files", [False, True])
def test_blocks_decode_to_original_elements(spark, handmade, tmp_path, as_files):
    for block in table(handmade, "pbf_blocks"):
        with open(tmp_path / block["file_name"], "ab") as file:
            file.write(block["payload"])
    decoded = decode_blocks(read_blocks(spark, str(tmp_path) if as_files else handmade))
    for name, elements in world.build_raw_elements().items():
        expected = {
            (row["id"], row["version"]): row | {"tags": row["tags"] or {}}
            for row in elements
        }
        assert {
            (row["id"], row["version"]): row for row in rows(decoded[name])
        } == expected
    assert [
        (row["file_name"], row["block_no"]) for row in rows(decoded["damaged_blocks"])
    ] == [("region 0.osm.pbf", 2)]


@pytest.mark.scenario
@pytest.mark.parametrize("kept_bytes", [2, 9, 60])
def test_reads_complete_blocks_from_truncated_file(spark, tmp_path, kept_bytes):
    nodes = world.build_raw_elements()["osm_nodes"]
    complete_block = pbf_writer.block("node", nodes[:5])
    truncated_block = pbf_writer.block("node", nodes)[:kept_bytes]
    (tmp_path / "cut.osm.pbf").write_bytes(complete_block + truncated_block)
    decoded = decode_blocks(read_blocks(spark, str(tmp_path)))
    assert (decoded["osm_nodes"].count(), decoded["damaged_blocks"].count()) == (5, 1)


@pytest.mark.scenario
def test_tag_keys_select_features_and_columns(spark, handmade):
    report_df = importing.import_extract(
        spark, handmade, tag_keys=["amenity", "name:de", "place"], polygon_keys=[]
    )
    assert report_df.columns[2:5] == ["amenity", "name:de", "place"]
    actual = {(row["kind"], row["amenity"], row["place"]) for row in rows(report_df)}
    assert actual == {
        ("point", "bench", None),
        ("point", None, "village"),
        ("line", None, "suburb"),
        ("line", None, "square"),
    }


@job(importing.repair_boundaries)
def test_repair_reports_all_rejected_relations_and_outputs_valid_polygons(outcome):
    reasons = {
        row["relation_id"]: row["reason"]
        for row in outcome.rows
        if row["reason"] != "crossing"
    }
    assert reasons == {
        row["relation_id"]: row["reason"]
        for row in get_expected_rows(outcome.source, "broken_boundaries")
    }
    polygons_df = outcome.store.read("repaired_polygons")
    validity_rows = rows(
        with_validity(polygons_df.selectExpr("osm_id", "array(way) AS polygons"))
    )
    assert all(row["valid"] for row in validity_rows)
    assert {-row["osm_id"] for row in validity_rows} == {
        row["relation_id"] for row in outcome.rows if row["repaired"]
    }


@pytest.mark.scenario
def test_repairs_restore_the_intended_shapes(spark, handmade):
    metric_exprs = (
        "n_nodes_skipped",
        "n_spurs",
        "n_gaps",
        "n_polygons",
        "round(area_m2 / 1E6D)",
    )
    report_df = importing.repair_boundaries(spark, handmade).selectExpr(
        "name", *metric_exprs
    )
    actual = {row[0]: row[1:] for row in report_df.collect()}
    assert actual == {
        "Missing way": (0, 0, 1, 1, 100),
        "Bad way": (1, 0, 0, 1, 100),
        "Spur": (0, 2, 0, 1, 100),
        "Gap": (0, 0, 1, 1, 100),
        "Bow tie": (0, 0, 0, 2, 50),
        "Stub": (0, 0, 1, 0, 0),
        "Tiny": (0, 0, 0, 0, 0),
        "No ways": (0, 0, 0, 0, 0),
    }
