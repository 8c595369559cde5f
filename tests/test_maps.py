"""Tests for label placement, map layers, tiles and image exports."""

import json
import struct
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from popatlas.operators.generalise import with_poles_of_inaccessibility
from popatlas.plans import exports, layers, shapes
from popatlas.plans.tiles import clip_to_tiles
from popatlas.runtime import checkpoint
from popatlas.sources.tables import read_table
from tests import world
from tests.brute_force import (
    HALF_WORLD,
    administrative,
    bounds,
    compute_cell_areas,
    distance,
    is_inside,
    to_mercator,
)
from tests.compare import (
    assert_same_rows,
    job,
    select_columns,
    rows,
    get_expected_rows,
    table,
)

WHITE, RED, BLACK = 0xFFFFFF, 0xFF0000, 0


def geometry(source: str) -> dict[int, list]:
    return {p["polygon_id"]: p["way"] for p in table(source, "map_polygons")}


def expected_label_rows(density_rows: list[dict], unit: str = "") -> list[dict]:
    label_rows = []
    for row in density_rows:
        density_text = (
            ""
            if row["population"] is None
            else f"{row['population_per_km2']:.0f}{unit}"
        )
        n_larger = sum(other["way_area"] > row["way_area"] for other in density_rows)
        label_rows.append(
            row
            | {
                "label": f"{row['name'] or ''}\n{density_text}",
                "draw_rank": 1 + n_larger,
            }
        )
    return label_rows


def assert_labels_inside_polygons(outcome) -> None:
    ways = geometry(outcome.source)
    for row in outcome.rows:
        way = ways[row["polygon_id"]]
        if world.area(way):
            assert (
                is_inside(way, row["x"], row["y"])
                and distance(way, row["x"], row["y"]) > 0
            )
        else:
            assert row["x"] is row["y"] is None


def get_pixel_fills(source: str, zoom: int) -> dict[tuple[int, int], str]:
    """Return the fill colour of each filled pixel at the given zoom, keyed by global (column, row)."""
    ways = geometry(source)
    pixel_size = 2 * HALF_WORLD / 2 ** (zoom + 8)
    fills = {}
    density_rows = get_expected_rows(source, "coloured_density")
    density_rows.sort(
        key=lambda row: (
            row["class_id"] is not None,
            -row["way_area"],
            row["osm_id"],
            row["population"] or 0,
        )
    )
    for row in density_rows:
        xmin, ymin, xmax, ymax = bounds(ways[row["polygon_id"]][0]).values()
        pixel_cols = np.arange(
            int((xmin + HALF_WORLD) / pixel_size),
            int((xmax + HALF_WORLD) / pixel_size) + 1,
        )
        pixel_rows = np.arange(
            int((HALF_WORLD - ymax) / pixel_size),
            int((HALF_WORLD - ymin) / pixel_size) + 1,
        )
        x = (pixel_cols + 0.5) * pixel_size - HALF_WORLD
        y = HALF_WORLD - (pixel_rows[:, None] + 0.5) * pixel_size
        covered = is_inside(ways[row["polygon_id"]], x, y)
        fills |= {
            (int(pixel_cols[i]), int(pixel_rows[j])): row["fill"]
            for j, i in zip(*np.nonzero(covered))
        }
    return fills


def decode_png(data: bytes) -> np.ndarray:
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = defaultdict(bytes), 8
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4])
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(data[end : end + 4])
        chunks[data[offset + 4 : offset + 8]] += data[offset + 8 : end]
        offset = end + 4
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    palette = np.array(
        [
            int.from_bytes(chunks[b"PLTE"][i : i + 3])
            for i in range(0, len(chunks[b"PLTE"]), 3)
        ]
    )
    return palette[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, width + 1
        )[:, 1:]
    ]


@job(layers.layer_labels)
def test_labels(outcome):
    columns = ("polygon_id", "population", "label", "draw_rank")
    expected = expected_label_rows(get_expected_rows(outcome.source, "density_table"))
    assert_same_rows(
        [select_columns(row, *columns) for row in outcome.rows],
        [select_columns(row, *columns) for row in expected],
    )
    assert_labels_inside_polygons(outcome)


@job(layers.layer_extreme_labels)
def test_extreme_labels(outcome):
    columns = ("polygon_id", "population", "flags", "label", "draw_rank")
    expected = expected_label_rows(
        [
            row
            for row in get_expected_rows(outcome.source, "density_table")
            if row["flags"]
        ],
        "/km²",
    )
    assert_same_rows(
        [select_columns(row, *columns) for row in outcome.rows],
        [select_columns(row, *columns) for row in expected],
    )
    assert all(row["marker"] for row in outcome.rows)
    assert_labels_inside_polygons(outcome)


@job(layers.declutter_labels)
def test_decluttering_matches_sequential_greedy_placement(outcome):
    ways = geometry(outcome.source)
    pixel_size = 2 * 20037508.34 / 2**19
    weights = {
        (r["polygon_id"], r["population"]): r["way_area"]
        for r in get_expected_rows(outcome.source, "density_table")
    }
    assert len(outcome.rows) == sum(
        world.area(ways[polygon_id]) > 0 for polygon_id, _ in weights
    )
    assert_labels_inside_polygons(outcome)

    def priority_key(row: dict) -> tuple:
        return (
            -weights[row["polygon_id"], row["population"]],
            row["polygon_id"],
            row["population"],
        )

    placed = []
    for row in sorted(outcome.rows, key=priority_key):
        half_width = 3.5 * pixel_size * max(map(len, row["label"].split("\n")))
        fits = not any(
            abs(row["x"] - x) < half_width + other_half_width
            and abs(row["y"] - y) < 24 * pixel_size
            for x, y, other_half_width in placed
        )
        assert row["shown"] == fits
        placed += [(row["x"], row["y"], half_width)] * fits


@job(layers.publish_map_layers)
def test_published_layers(outcome):
    density_rows = get_expected_rows(outcome.source, "density_table")
    choropleth_rows = get_expected_rows(outcome.source, "layer_choropleth")
    layer_stack = [
        get_expected_rows(outcome.source, "layer_unknown"),
        choropleth_rows,
        [row | {"fill": "#ffffff"} for row in choropleth_rows],
        [
            {"polygon_id": row["line_id"], "fill": "#ff0000"}
            for row in get_expected_rows(outcome.source, "layer_borders")
        ],
        [{"fill": "#ffffff"} for _ in outcome.stored("layer_mask")],
        expected_label_rows([row for row in density_rows if row["flags"]], "/km²"),
        expected_label_rows(density_rows),
    ]
    expected = [
        {
            "layer_no": layer_no,
            "feature_id": row.get("polygon_id"),
            "population": row.get("population"),
        }
        | {
            "colour": row.get("fill"),
            "label": row.get("label"),
            "draw_rank": row.get("draw_rank", 1),
        }
        | {
            "enabled": layer_no != 5,
            "max_scale": 400000 if layer_no in (3, 7) else None,
        }
        for layer_no, layer in enumerate(layer_stack, 1)
        for row in layer
    ]
    assert_same_rows(outcome.rows, expected)
    assert_same_rows(
        outcome.stored("legend"), get_expected_rows(outcome.source, "legend_table")
    )


@job(exports.export_tiles)
def test_tiles_are_saved_by_zoom_column_and_row(outcome):
    (folder,) = Path(outcome.store.folder).glob("tiles/*")
    file_sizes = {
        str(file.relative_to(folder)): file.stat().st_size
        for file in folder.rglob("*.png")
    }
    assert file_sizes == {row["file_name"]: row["n_bytes"] for row in outcome.rows}
    tiles = {
        name: decode_png((folder / name).read_bytes())
        for name in file_sizes
        if name.startswith("8/")
    }
    for (pixel_col, pixel_row), fill in get_pixel_fills(outcome.source, 8).items():
        colour = tiles[f"8/{pixel_col // 256}/{pixel_row // 256}.png"][
            pixel_row % 256, pixel_col % 256
        ]
        assert colour in (int(fill[1:], 16), WHITE, RED, BLACK)


@pytest.mark.scenario
@pytest.mark.parametrize(
    ("centre", "zoom", "mask_country", "colours"),
    [
        ((40, 2), 10, None, {"green"}),
        ((40, 2), 11, None, {"green", "white"}),
        ((45, 10), 11, None, {"green", "white", "black"}),
        ((40, 0), 10, None, {"green", "white", "red"}),
        ((-15, 7), 10, None, {"orange"}),
        ((-15, 7), 10, "Testland", {"white"}),
    ],
    ids=["overview", "outlines", "label", "national border", "abroad", "masked"],
)
def test_layer_visibility_by_location_zoom_and_mask(
    spark, handmade, tmp_path, centre, zoom, mask_country, colours
):
    view = (*world.mercator_to_lon_lat(*centre).values(), zoom, 20, 400, 1)
    exports.export_map_png(
        spark, handmade, str(tmp_path), view=view, mask_country=mask_country
    )
    centre_pixels = decode_png(next(tmp_path.glob("map_png/*/map.png")).read_bytes())[
        190:210
    ]
    colour_names = {WHITE: "white", BLACK: "black", RED: "red", 0xFF8C00: "orange"}
    assert {
        colour_names.get(colour, "green") for colour in centre_pixels.ravel().tolist()
    } == colours


@job(exports.export_geojson)
def test_geojson_round_trip_matches_density_table(outcome):
    ways, actual = geometry(outcome.source), []
    for feature in (json.loads(row["feature"]) for row in outcome.rows):
        actual.append(feature["properties"])
        ring_pairs = zip(
            feature["geometry"]["coordinates"],
            ways[actual[-1]["polygon_id"]],
            strict=True,
        )
        for ring_no, (lon_lat_ring, stored_ring) in enumerate(ring_pairs):
            ring = np.array(
                [complex(*to_mercator(*position).values()) for position in lon_lat_ring]
            )
            original = np.array([complex(*vertex.values()) for vertex in stored_ring])
            assert (
                min(abs(ring - original).max(), abs(ring[::-1] - original).max()) < 1e-3
            )
            winding = (np.conj(ring - ring[0])[:-1] * np.diff(ring)).imag.sum()
            assert winding < 0 if ring_no else winding > -1e-3
    expected = get_expected_rows(outcome.source, "coloured_density")
    assert all(
        {"name", "population", "population_per_km2", "flags"} <= set(properties)
        for properties in actual
    )
    assert_same_rows(actual, [select_columns(row, *actual[0]) for row in expected])


@job(clip_to_tiles)
def test_clip_to_tiles(outcome):
    ways = geometry(outcome.source)
    expected = [
        {"polygon_id": polygon_id, "z": z, "x": i, "y": -1 - j, "area_m2": area}
        for polygon_id in {
            row["polygon_id"]
            for row in get_expected_rows(outcome.source, "density_table")
        }
        for z in (7, 12)
        for (i, j), area in compute_cell_areas(
            ways[polygon_id], 2 * HALF_WORLD / 2**z, -HALF_WORLD, HALF_WORLD
        ).items()
        if area > 1
    ]
    assert_same_rows(outcome.rows, expected, absolute=1e-4)
    assert all(
        world.area(piece["way"]) == pytest.approx(piece["area_m2"])
        for piece in outcome.stored("tile_polygons")
    )


@job(shapes.label_poles)
def test_poles_have_near_maximum_clearance(outcome):
    ways = {
        p["polygon_id"]: p["way"]
        for p in administrative(table(outcome.source, "map_polygons"), "468")
    }
    assert sorted(row["polygon_id"] for row in outcome.rows) == sorted(
        polygon_id for polygon_id, way in ways.items() if world.area(way)
    )
    for row in outcome.rows:
        way = ways[row["polygon_id"]]
        assert is_inside(way, row["x"], row["y"])
        assert row["clearance_m"] == pytest.approx(
            distance(way, row["x"], row["y"]), abs=1e-3
        )
        xmin, ymin, xmax, ymax = bounds(way[0]).values()
        x, y = np.meshgrid(np.linspace(xmin, xmax, 41), np.linspace(ymin, ymax, 41))
        assert (
            row["clearance_m"]
            >= 0.95 * (distance(way, x, y) * is_inside(way, x, y)).max()
        )


@pytest.mark.scenario
def test_poles_do_not_depend_on_the_partitioning(spark, given):
    polygons_df = read_table(spark, given, "map_polygons").select("polygon_id", "way")
    single_partition_rows, multi_partition_rows = (
        rows(with_poles_of_inaccessibility(checkpoint(polygons_df.repartition(n))))
        for n in (1, 5)
    )
    assert_same_rows(
        multi_partition_rows, single_partition_rows, relative=0, absolute=0
    )


@job(shapes.simplify_boundaries)
def test_simplification_respects_tolerance_and_preserves_shared_borders(outcome):
    polygons = administrative(table(outcome.source, "map_polygons"), "2468")
    rings = {
        (p["polygon_id"], n): [(v["x"], v["y"]) for v in ring]
        for p in polygons
        for n, ring in enumerate(p["way"])
    }
    assert sorted(
        (row["polygon_id"], row["ring_no"]) for row in outcome.rows
    ) == sorted(rings)

    def compute_chord_distances(line: list[tuple]) -> np.ndarray:
        return distance(
            [[dict(zip("xy", line[end])) for end in (0, -1)]], *np.array(line).T
        )

    def simplify_douglas_peucker(line: list[tuple]) -> set:
        distances = compute_chord_distances(line)
        farthest = int(distances.argmax())
        return (
            simplify_douglas_peucker(line[: farthest + 1])
            | simplify_douglas_peucker(line[farthest:])
            if distances[farthest] > 150
            else {line[0], line[-1]}
        )

    retained_vertices = set()
    dropped_vertices = set()
    neighbours = defaultdict(set)
    for row in outcome.rows:
        ring, retained_indices = rings[row["polygon_id"], row["ring_no"]], row["kept"]
        assert (
            row["n_vertices"] == len(ring)
            and len(retained_indices) >= 4
            and (retained_indices[0], retained_indices[-1]) == (0, len(ring) - 1)
        )
        assert all(
            i < j and compute_chord_distances(ring[i : j + 1]).max() <= 150
            for i, j in pairwise(retained_indices)
        )
        retained_vertices |= {ring[i] for i in retained_indices}
        dropped_vertices |= {
            ring[i] for i in set(range(len(ring))) - set(retained_indices)
        }
        for a, b in pairwise(ring):
            neighbours[a] |= {b} - {a}
            neighbours[b] |= {a} - {b}
    assert not retained_vertices & dropped_vertices

    fixed_vertices = {ring[0] for ring in rings.values()} | {
        vertex for vertex, adjacent in neighbours.items() if len(adjacent) >= 3
    }
    arcs = (
        ring[i : j + 1]
        for ring in rings.values()
        for i, j in pairwise(n for n, v in enumerate(ring) if v in fixed_vertices)
    )
    assert len(retained_vertices) <= 1.5 * len(
        set().union(*map(simplify_douglas_peucker, arcs))
    )
