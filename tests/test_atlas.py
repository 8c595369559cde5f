"""Test multi-map outputs: per-country maps and the comparison of the literal and clean density maps."""

from collections import Counter

import numpy as np
import pytest

from popatlas.functions.style import CLASS_BREAKS, CLASS_FILLS
from popatlas.plans.density import density_table_country
from popatlas.plans.literal import compare_literal_map
from tests.brute_force import bounds, is_inside, to_mercator
from tests.compare import assert_same_rows, job, rows, get_expected_rows, table
from tests.test_maps import geometry

RULES = {
    "levels": ["6", "8", "9"],
    "place_kinds": ["city", "town", "village", "hamlet"],
    "centre": (15, 48),
}


def metres_per_pixel(zoom: int) -> float:
    return 2 * 20037508.34 / 2 ** (zoom + 8)


def fill(row: dict) -> str:
    density = row["population_per_km2"]
    return (
        "#ff8c00"
        if density is None
        else CLASS_FILLS[sum(threshold <= density for threshold in CLASS_BREAKS)]
    )


def count_painted_pixels(
    density_rows: list[dict], geometries: dict, centre: dict, zoom: int
) -> Counter:
    """Rasterize density rows onto a 900x1200 image and count the visible pixels per (polygon_id, population)."""
    x = centre["x"] + (np.arange(900) - 449.5) * metres_per_pixel(zoom)
    y = centre["y"] - (np.arange(1200) - 599.5) * metres_per_pixel(zoom)
    sorted_rows = sorted(
        density_rows,
        key=lambda r: (
            r["population"] is not None,
            -r["way_area"],
            r["osm_id"],
            r["population"],
        ),
    )
    image = np.full((1200, 900), -1)
    for row_index, row in enumerate(sorted_rows):
        xmin, ymin, xmax, ymax = bounds(geometries[row["polygon_id"]][0]).values()
        j, i = np.ix_((ymin <= y) & (y <= ymax), (xmin <= x) & (x <= xmax))
        image[j, i] = np.where(
            is_inside(geometries[row["polygon_id"]], x[i], y[j]), row_index, image[j, i]
        )
    pixel_counts = zip(*np.unique(image[image >= 0], return_counts=True))
    return Counter(
        {
            (sorted_rows[n]["polygon_id"], sorted_rows[n]["population"]): int(count)
            for n, count in pixel_counts
        }
    )


@job(compare_literal_map)
def test_literal_and_clean_map_comparison_matches_reference(outcome):
    literal_rows = get_expected_rows(outcome.source, "density_table_literal")
    clean_rows = get_expected_rows(outcome.source, "density_table")
    geometries = geometry(outcome.source)
    osm_ids = {row["polygon_id"]: row["osm_id"] for row in literal_rows + clean_rows}
    expected = [
        {"polygon_id": polygon_id, "osm_id": osm_id}
        for polygon_id, osm_id in osm_ids.items()
    ]
    for variant, density_rows in (("literal", literal_rows), ("clean", clean_rows)):
        pixel_counts = count_painted_pixels(
            density_rows, geometries, to_mercator(10.5, 51.3), 7
        )
        for row in expected:
            polygon_rows = [
                r for r in density_rows if r["polygon_id"] == row["polygon_id"]
            ]
            top_row = max(
                polygon_rows, key=lambda r: r["population"] or 0, default=None
            )
            row[f"{variant}_rows"], row[f"{variant}_fill"] = len(
                polygon_rows
            ), top_row and fill(top_row)
            row[f"{variant}_pixels"] = (
                pixel_counts[row["polygon_id"], top_row["population"]] if top_row else 0
            )
    for row in expected:
        row["literal_vertices"] = row["literal_rows"] * sum(
            map(len, geometries[row["polygon_id"]])
        )
        row["differs"] = any(
            row[f"literal_{attribute}"] != row[f"clean_{attribute}"]
            for attribute in ("fill", "pixels")
        )
    assert_same_rows(outcome.rows, expected)

    n_with_population, n_flagged = (
        sum(row[column] is not None for row in literal_rows)
        for column in ("population", "flags")
    )
    expected_counts = {
        "choropleth": n_with_population,
        "outlines": n_with_population,
        "extreme_labels": n_flagged,
        "labels": len(literal_rows),
    }
    assert {
        name: outcome.store.read(f"literal_layer_{name}").count()
        for name in expected_counts
    } == expected_counts
    assert (
        sum(row["n_merged"] for row in outcome.stored("literal_layer_unknown"))
        == len(literal_rows) - n_with_population
    )
