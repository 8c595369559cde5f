"""Tests for non-default job options and the rules persisted with density tables."""

import math

import pytest
from popatlas.plans.density import density_table, density_table_country
from popatlas.plans.extracts import clip_extract
from popatlas.plans.layers import layer_choropleth, layer_labels
from popatlas.plans.literal import density_table_literal
from popatlas.plans.shapes import window_scan
from popatlas.plans.updates import apply_osm_changes, upsert_density_table
from popatlas.sources.store import Store
from popatlas.sources.tables import read_table
from popatlas.streaming.monitors import stream_tile_demand
from popatlas.streaming.tables import stream_density_refresh
from tests import world
from tests.compare import assert_same_rows, rows

pytestmark = pytest.mark.scenario

RULES = {"country": "Homeland", "levels": ["6", "9"], "place_kinds": ["hamlet"]}


def build_two_countries(
    east_name: str = "Abroad", hamlet: str = "100"
) -> world.FeatureBuilder:
    builder = world.FeatureBuilder()
    builder.boundary("Homeland", None, [world.box(0, 0, 10, 10)], level="2")
    builder.boundary(east_name, None, [world.box(10, 0, 20, 10)], level="2")
    builder.boundary("Ward", None, [world.box(0, 0, 5, 5)], level="9")
    builder.boundary("Shire", "5000", [world.box(0, 0, 10, 10)], level="6")
    builder.boundary("Town", "70", [world.box(5, 5, 9, 9)])
    builder.boundary("Yonder", "900000", [world.box(12, 2, 18, 8)], level="6")
    builder.place("Ward", hamlet, world.grid_to_mercator(1, 1), "hamlet")
    return builder


def write_features_source(folder, builder: world.FeatureBuilder, **extra_tables) -> str:
    return world.write_tables(
        folder, map_polygons=builder.polygons, map_points=builder.points, **extra_tables
    )


def build_feature_edits(builder: world.FeatureBuilder, version: int) -> list[dict]:
    edit = {"version": version, "action": "modify"}
    return [
        builder.polygons[1] | edit | {"feature_kind": "polygon"},
        builder.points[0] | edit | {"feature_kind": "point"},
    ]


@pytest.mark.parametrize("merge", [upsert_density_table, stream_density_refresh])
def test_merges_reuse_persisted_density_rules(spark, tmp_path, merge):
    source = write_features_source(tmp_path / "source", build_two_countries())
    output = str(tmp_path / "output")
    initial_rows = rows(density_table_country(spark, source, output, **RULES))
    assert {row["name"]: row["population"] for row in initial_rows} == {
        "Ward": 100,
        "Shire": 5000,
    }
    updated_builder = build_two_countries("Homeland", "4000")
    rebuilt_rows = rows(
        density_table_country(
            spark, write_features_source(tmp_path / "annexed", updated_builder), **RULES
        )
    )
    for version, (builder, expected) in enumerate(
        [(updated_builder, rebuilt_rows), (build_two_countries(), initial_rows)]
    ):
        world.write_tables(source, tag_edits=build_feature_edits(builder, version))
        merge(spark, source, output)
        assert_same_rows(
            rows(Store(spark, output).read("density").drop("way")), expected
        )
    assert len(list(tmp_path.glob("output/density_rules/*"))) == 1


def test_map_jobs_use_latest_import(spark, tmp_path):
    store = Store(spark, str(tmp_path / "atlas"))
    for hamlet_population in ("100", "200"):
        source = write_features_source(
            tmp_path / hamlet_population, build_two_countries(hamlet=hamlet_population)
        )
        store.replace_all(
            {
                name: read_table(spark, source, name)
                for name in ("map_polygons", "map_points")
            }
        )
        if hamlet_population == "100":
            density_table(
                spark, store.folder, store.folder, levels=["9"], place_kinds=["hamlet"]
            )
        assert [
            row["population"] for row in rows(layer_labels(spark, store.folder))
        ] == [int(hamlet_population)]


def test_literal_table_supports_rendering_but_rejects_upserts(
    spark, handmade, tmp_path
):
    literal_rows = rows(
        density_table_literal(spark, handmade, str(tmp_path), for_map=True)
    )
    choropleth_rows = rows(layer_choropleth(spark, str(tmp_path)))
    ids_with_population = [
        row["polygon_id"] for row in literal_rows if row["population"] is not None
    ]
    assert sorted(row["polygon_id"] for row in choropleth_rows) == sorted(
        ids_with_population
    )
    rejection_reasons = {
        row["name"]: row["reason"]
        for row in rows(Store(spark, str(tmp_path)).read("rejected_boundaries"))
    }
    assert (
        rejection_reasons["Town 8"] == rejection_reasons["Town 10"] == "not_an_integer"
        and "zero_area" in rejection_reasons.values()
    )
    assert not {row["name"] for row in literal_rows} & {"Town 8", "Town 10"}
    with pytest.raises(ValueError, match="run density_table first"):
        upsert_density_table(spark, handmade, str(tmp_path))


def test_invalid_requests_are_quarantined_once_with_rejection_reason(
    spark, handmade, tmp_path
):
    stream_tile_demand(spark, handmade, str(tmp_path))
    rejected_df = (
        Store(spark, str(tmp_path))
        .read("rejected_requests")
        .select("viewport_id", "reason")
    )
    expected_reasons = [
        "bad_zoom",
        "missing_field",
        "bad_size",
        "beyond_map",
        "missing_field",
    ]
    assert sorted(rejected_df.collect()) == list(enumerate(expected_reasons, 11))


def test_custom_projection_centre_gives_accurate_areas_far_from_europe(spark, tmp_path):
    # A one-degree square on the equator; the expected area is measured on the GRS 80 ellipsoid.
    west, east, north = (
        world.RADIUS * math.radians(degrees) for degrees in (-171, -170, 1.00005077)
    )
    builder = world.FeatureBuilder()
    corners = [(west, 0), (east, 0), (east, north), (west, north), (west, 0)]
    builder.boundary("Atoll", "1", [[{"x": x, "y": y} for x, y in corners]])
    source = write_features_source(tmp_path, builder)
    local_km2, european_km2 = (
        density_table(spark, source, centre=centre).first()["area_km2"]
        for centre in ((-170, 0), (10, 52))
    )
    assert local_km2 == pytest.approx(
        12308.46, rel=1e-4
    ) and european_km2 != pytest.approx(local_km2, rel=1e-5)


def test_null_arrays_become_empty_for_existing_and_changed_rows(spark, tmp_path):
    element_types = ("node", "way", "relation")
    minimal_row = {"id": 1, "version": 1}
    changes = [
        minimal_row | {"id": 2, "element_type": element_type, "action": "create"}
        for element_type in element_types
    ]
    source = world.write_tables(
        tmp_path,
        osm_changes=changes,
        **{f"osm_{element_type}s": [minimal_row] for element_type in element_types},
    )
    merged_df = (
        apply_osm_changes(spark, source)
        .sort("id", "element_type")
        .select("lon", "refs", "members", "tags")
    )
    assert (
        merged_df.collect()
        == [(None, None, None, []), (None, None, [], []), (None, [], None, [])] * 2
    )
