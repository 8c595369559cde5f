"""Tests for web tile publishing and incremental refresh, checked against a brute-force reference render."""

import json
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from popatlas.functions.style import CLASS_BREAKS
from popatlas.operators.web_tiles import (
    BLANK_PNG,
    _compute_colour_totals,
    build_scene,
    draw,
)
from popatlas.plans.web_map import publish_web_tiles, refresh_web_tiles
from popatlas.runtime import stage
from popatlas.sources.density import read_density
from popatlas.sources.store import Store
from popatlas.sources.tables import read_table
from popatlas.sources.tile_set import TileSet
from tests import world
from tests.brute_force import HALF_WORLD, TAG_KEYS, bounds, distance, is_inside
from tests.compare import (
    assert_same_rows,
    job,
    select_columns,
    rows,
    get_shuffle_columns,
    get_expected_rows,
    table,
)
from tests.test_maps import BLACK, WHITE, decode_png, geometry

PIXEL_INDICES = np.arange(256 * 256).reshape(256, 256)


@cache
def pyramid(source: str) -> dict[tuple[int, int, int], np.ndarray]:
    """Render reference tiles for zoom levels 0 to 11 without labels, omitting all-white tiles."""
    ways = geometry(source)
    density = get_expected_rows(source, "coloured_density")
    density.sort(
        key=lambda row: (
            row["class_id"] is not None,
            -row["way_area"],
            row["osm_id"],
            row["population"] or 0,
        )
    )
    border_ids = {row["line_id"] for row in get_expected_rows(source, "layer_borders")}
    borders = [
        (line["way"], 0xFF0000)
        for line in table(source, "map_lines")
        if line["line_id"] in border_ids
    ]
    outlines = [
        (ring, WHITE)
        for row in density
        if row["class_id"] is not None
        for ring in ways[row["polygon_id"]]
    ]
    tiles = defaultdict(lambda: np.full((256, 256), WHITE, np.int32))

    def iter_pixel_windows(vertices: list[dict], z: int, pixel_size: float):
        xmin, ymin, xmax, ymax = bounds(vertices).values()
        pixel_cols = np.arange(
            int((xmin + HALF_WORLD) / pixel_size) - 1,
            int((xmax + HALF_WORLD) / pixel_size) + 2,
        )
        pixel_rows = np.arange(
            int((HALF_WORLD - ymax) / pixel_size) - 1,
            int((HALF_WORLD - ymin) / pixel_size) + 2,
        )
        for x, y in product(
            *(
                range(pixels[0] // 256, pixels[-1] // 256 + 1)
                for pixels in (pixel_cols, pixel_rows)
            )
        ):
            i = pixel_cols[pixel_cols // 256 == x]
            j = pixel_rows[pixel_rows // 256 == y]
            window = tiles[z, x, y][j[0] % 256 :, i[0] % 256 :][: len(j), : len(i)]
            yield window, (i + 0.5) * pixel_size - HALF_WORLD, HALF_WORLD - (
                j[:, None] + 0.5
            ) * pixel_size

    for z in range(12):
        pixel_size = 2 * HALF_WORLD / 2 ** (z + 8)
        for row in density:
            for window, x, y in iter_pixel_windows(
                ways[row["polygon_id"]][0], z, pixel_size
            ):
                window[is_inside(ways[row["polygon_id"]], x, y)] = int(
                    row["fill"][1:], 16
                )
        for line, colour in outlines * (z == 11) + borders:
            for chunk in (
                line[start : start + 17] for start in range(0, len(line) - 1, 16)
            ):
                for window, x, y in iter_pixel_windows(chunk, z, pixel_size):
                    window[distance([chunk], x, y) <= pixel_size / 2] = colour
    return {tile: image for tile, image in tiles.items() if (image != WHITE).any()}


def named(tile: tuple[int, int, int]) -> dict:
    return dict(zip("zxy", tile)) | {"path": "{}/{}/{}.png".format(*tile)}


def list_tile_files(output) -> dict[str, Path]:
    tiles_dir = Path(output) / "web_tiles"
    return {str(file.relative_to(tiles_dir)): file for file in tiles_dir.rglob("*.png")}


def shown(output) -> dict[str, bytes]:
    return {
        path: content
        for path, file in list_tile_files(output).items()
        if (content := file.read_bytes()) != BLANK_PNG
    }


def get_modification_times(output) -> dict[str, int]:
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(output).rglob("*")
        if file.is_file()
    }


def assert_files_match_tiles(output: str, expected_tiles: dict) -> None:
    tile_files = list_tile_files(output)
    text_pixel_count = 0
    assert set(tile_files) == {named(tile)["path"] for tile in expected_tiles}
    for tile, expected in expected_tiles.items():
        actual = decode_png(tile_files[named(tile)["path"]].read_bytes())
        # Pad with True because a halo pixel's glyph may be on the adjacent tile.
        text_mask = np.pad(actual == BLACK, 1, constant_values=True)
        label_mask = np.any(
            [
                text_mask[j : j + 256, i : i + 256]
                for j, i in product(range(3), repeat=2)
            ],
            axis=0,
        )
        assert (
            (actual == expected) | label_mask & np.isin(actual, (WHITE, BLACK))
        ).all()
        text_pixel_count += (actual == BLACK).sum()
    assert text_pixel_count


def edited(source: str, folder: Path) -> str:
    """Copy the source's feature tables to `folder`, applying the latest tag edit to each feature."""
    edits = sorted(table(source, "tag_edits"), key=lambda edit: edit["version"])
    latest_edits = {(edit["feature_kind"], edit["osm_id"]): edit for edit in edits}
    tables = {}
    for kind in ("polygon", "point"):
        pairs = [
            (row, latest_edits.get((kind, row["osm_id"]), row))
            for row in table(source, f"map_{kind}s")
        ]
        tables[f"map_{kind}s"] = [
            row | select_columns(edit, *TAG_KEYS)
            for row, edit in pairs
            if edit.get("action") != "delete"
        ]
    return world.write_tables(folder, map_lines=table(source, "map_lines"), **tables)


def write_isolated_towns_source(folder: Path) -> str:
    """Write five widely spaced towns, four with an edit: delete, population increase, rename, promotion to municipality."""
    builder = world.FeatureBuilder()
    for index, population in enumerate(["10", "5000", "600", "700", "800"]):
        rings = [world.box(100 * index, 0, 100 * index + 6, 6)]
        builder.boundary(
            f"Isle {index}", population, rings, level="10" if index == 3 else "8"
        )
    changes = [
        {"action": "delete"},
        {"population": "900000"},
        {"name": "Renamed"},
        {"admin_level": "8"},
    ]
    edit_defaults = {"feature_kind": "polygon", "version": 2, "action": "modify"}
    edits = [
        polygon | edit_defaults | change
        for polygon, change in zip(builder.polygons, changes)
    ]
    return world.write_tables(
        folder,
        map_polygons=builder.polygons,
        map_points=[],
        map_lines=[],
        tag_edits=edits,
    )


@job(publish_web_tiles)
def test_published_tiles_match_reference(outcome):
    tiles = pyramid(outcome.source)
    expected = [
        named(tile)
        | {
            "colour": f"#{colour:06x}",
            "n_pixels": len(positions),
            "position_sum": int(positions.sum()),
        }
        for tile, image in tiles.items()
        for colour in np.unique(image)
        for positions in [PIXEL_INDICES[image == colour]]
    ]
    assert_same_rows(outcome.rows, expected)
    assert_files_match_tiles(outcome.store.folder, tiles)

    metadata = json.loads(
        (Path(outcome.store.folder) / "web_tiles/tiles.json").read_text()
    )
    assert select_columns(metadata, "format", "minzoom", "maxzoom") == {
        "format": "png",
        "minzoom": 0,
        "maxzoom": 11,
    }
    (west, south, east, north), (lon, lat, _) = metadata["bounds"], metadata["center"]
    assert west < lon < east and south < lat < north
    assert west == pytest.approx(
        min(x for z, x, _ in tiles if z == 11) * 360 / 2**11 - 180
    )


@job(refresh_web_tiles)
def test_refreshed_tiles_match_reference(outcome, tmp_path):
    before = pyramid(outcome.source)
    after = pyramid(edited(outcome.source, tmp_path))
    expected = [
        named(tile)
        | {
            "change": (
                "added"
                if tile not in before
                else "removed" if tile not in after else "redrawn"
            )
        }
        | {"n_changed": len(positions), "position_sum": int(positions.sum())}
        for tile in before | after
        if len(
            positions := PIXEL_INDICES[
                before.get(tile, WHITE) != after.get(tile, WHITE)
            ]
        )
    ]
    assert_same_rows(outcome.rows, expected)
    assert_files_match_tiles(outcome.store.folder, after)


@pytest.mark.scenario
def test_refresh_rewrites_only_changed_tiles_and_is_idempotent(spark, tmp_path):
    source = write_isolated_towns_source(tmp_path / "source")
    output = str(tmp_path / "output")
    expected_output = str(tmp_path / "fresh")
    publish_web_tiles(spark, source, output, zooms=[9, 11])
    publish_web_tiles(
        spark, edited(source, tmp_path / "edited"), expected_output, zooms=[9, 11]
    )
    before = shown(output)
    mtimes_before = get_modification_times(output)

    report = rows(refresh_web_tiles(spark, source, output))
    after = shown(output)
    mtimes_after = get_modification_times(output)
    assert after == shown(expected_output)
    assert {row["change"] for row in report} == {"added", "removed", "redrawn"}
    modified_paths = {
        path
        for path, file in list_tile_files(output).items()
        if mtimes_before.get(str(file)) != mtimes_after[str(file)]
    }
    assert modified_paths == {
        path for path in before | after if before.get(path) != after.get(path)
    }
    assert (
        {row["path"] for row in report} < modified_paths < set(list_tile_files(output))
    )
    blank_paths = {
        row["path"] for row in rows(Store(spark, output).read("web_tiles_blank"))
    }
    assert (
        blank_paths
        == {row["path"] for row in report if row["change"] == "removed"}
        == set(list_tile_files(output)) - set(after)
    )

    assert rows(refresh_web_tiles(spark, source, output)) == []
    assert get_modification_times(output) == mtimes_after


@pytest.mark.scenario
def test_publish_resumes_interrupted_run_and_preserves_other_zooms(spark, tmp_path):
    source = write_isolated_towns_source(tmp_path / "source")
    output = str(tmp_path / "output")
    expected_output = str(tmp_path / "fresh")
    edited_source = edited(source, tmp_path / "edited")
    publish_web_tiles(spark, source, output, zooms=[8, 9])
    publish_web_tiles(spark, edited_source, expected_output, zooms=[9])
    zoom_8_tiles = {
        path: content
        for path, content in shown(output).items()
        if path.startswith("8/")
    }

    # Simulate a run interrupted after storing its tiles but before writing any tile files.
    tile_set = TileSet(Store(spark, output))
    density_df = stage(read_density(spark, edited_source))
    lines_df = read_table(spark, edited_source, "map_lines")
    redrawn_df = tile_set.update(
        build_scene(density_df, lines_df, [9], tile_set.settings().breaks)
    )
    assert (
        0
        < redrawn_df.filter("pixels IS NOT NULL").count()
        < len(shown(expected_output))
    )

    assert {
        row["z"]
        for row in rows(publish_web_tiles(spark, edited_source, output, zooms=[9]))
    } == {9}
    assert shown(output) == zoom_8_tiles | shown(expected_output)
    assert tile_set.settings().zooms == [8, 9]


@pytest.mark.scenario
def test_geometries_are_not_shuffled_per_zoom(spark, tmp_path):
    source = write_isolated_towns_source(tmp_path)
    scene = build_scene(
        stage(read_density(spark, source)),
        read_table(spark, source, "map_lines"),
        [9, 10],
        CLASS_BREAKS,
    )
    shuffles = get_shuffle_columns(draw(scene, stage(scene.signatures)))
    assert ["z" in columns for columns in shuffles if "rings" in columns] == [False]


@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
def test_run_length_colour_totals_match_per_pixel_totals(colours):
    expected = np.bincount(colours), np.bincount(colours, np.arange(len(colours)))
    assert np.array_equal(_compute_colour_totals(np.array(colours, np.uint8)), expected)
