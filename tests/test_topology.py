"""Tests for containment, overlaps, unions and differences against a brute-force sweep of the whole map."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, product

from popatlas.operators.frames import parse_frames
from popatlas.operators.intersection import with_validity
from popatlas.plans import frames, regions, topology
from popatlas.plans.density import density_table_country
from popatlas.plans.layers import layer_mask
from popatlas.sources.tables import read_table
from tests import brute_force, world
from tests.brute_force import (
    administrative,
    bounds,
    compute_connected_areas,
    compute_overlay_areas,
    to_mercator,
)
from tests.compare import (
    assert_same_rows,
    job,
    get_known_municipalities,
    select_columns,
    rows,
    get_expected_rows,
    table,
)


@cache
def boundaries(source: str) -> dict[int, dict]:
    return {
        p["polygon_id"]: p
        for p in administrative(table(source, "map_polygons"), "2468")
    }


def get_boundary_geometries(source: str, **tags) -> dict[int, list]:
    return {
        polygon_id: p["way"]
        for polygon_id, p in boundaries(source).items()
        if select_columns(p, *tags) == tags
    }


@cache
def land(source: str) -> list[tuple[list[dict], float]]:
    return [
        ([boundaries(source)[polygon_id] for polygon_id in covering_ids], area)
        for covering_ids, area in compute_overlay_areas(
            get_boundary_geometries(source)
        ).items()
    ]


@cache
def containers(source: str) -> dict[int, set[int]]:
    return brute_force.find_containing_polygons(list(boundaries(source).values()))


def get_boundary_areas_m2(source: str) -> Counter:
    areas = Counter()
    for polygon in boundaries(source).values():
        areas[polygon["osm_id"]] += world.area(polygon["way"])
    return areas


def expected_hierarchy(source: str) -> list[dict]:
    boundary_keys = {
        polygon_id: (p["osm_id"], p["admin_level"])
        for polygon_id, p in boundaries(source).items()
    }
    polygon_counts = Counter(boundary_keys[child] for child in containers(source))
    pair_counts = Counter(
        (boundary_keys[child], parent)
        for child, container_ids in containers(source).items()
        for parent in {boundary_keys[container_id] for container_id in container_ids}
    )
    return [
        {
            "child_id": child[0],
            "parent_id": parent[0],
            "child_level": child[1],
            "parent_level": parent[1],
        }
        | {"n_within": n, "whole": n == polygon_counts[child]}
        for (child, parent), n in pair_counts.items()
        if parent[1] < child[1]
    ]


def get_members_by_region(
    source: str, levels: str, known_only: bool = True
) -> list[tuple[dict, list[dict]]]:
    population_by_id = {
        row["osm_id"]: row for row in get_expected_rows(source, "boundary_population")
    }
    members = defaultdict(list)
    tags = defaultdict(lambda: dict.fromkeys(["name", "population"]))
    for pair in expected_hierarchy(source):
        child = population_by_id[pair["child_id"]]
        if (
            pair["whole"]
            and pair["child_level"] == "8"
            and (child["n_values"] == 1 or not known_only)
        ):
            members[pair["parent_id"]].append(child)
    for polygon in administrative(boundaries(source).values(), levels):
        tags[polygon["osm_id"]] |= {
            key: value for key, value in polygon.items() if value is not None
        }
    return [(region, members[osm_id]) for osm_id, region in tags.items()]


def get_valid_frames(spark, source: str) -> dict[int, list]:
    valid_df = parse_frames(read_table(spark, source, "map_frames")).filter(
        "status = 'ok'"
    )
    return {row["frame_id"]: row["polygons"] for row in rows(valid_df)}


def bounding_boxes_intersect(way: list, vertices: list[dict]) -> bool:
    a, b = bounds(way[0]), bounds(vertices)
    return all(
        a[f"{axis}min"] <= b[f"{axis}max"] and b[f"{axis}min"] <= a[f"{axis}max"]
        for axis in "xy"
    )


def assert_valid_pieces(outcome, table_name: str, expected: list[dict]) -> None:
    """Assert that the stored polygons are valid, have the expected areas and match the job's output rows.

    Valid polygons have connected interiors, so matching areas also imply the correct rings.
    """
    stored_rows = rows(
        with_validity(
            outcome.store.read(table_name).selectExpr("*", "array(way) AS polygons")
        )
    )
    assert all(row["valid"] for row in stored_rows)
    keys = [key for key in ("frame_id", "class_id") if key in outcome.columns]
    assert_same_rows(
        [
            select_columns(row, *keys) | {"m2": world.area(row["way"])}
            for row in stored_rows
        ],
        expected,
        absolute=0.01,
    )
    rows_with_metrics = [
        row
        | bounds(row["way"][0])
        | {
            "n_holes": len(row["way"]) - 1,
            "perimeter_m": sum(map(brute_force.length, row["way"])),
            "outer_m2": world.ring_area(row["way"][0]),
            "holes_m2": float(sum(map(world.ring_area, row["way"][1:]))),
        }
        for row in stored_rows
    ]
    assert_same_rows(
        outcome.rows,
        [select_columns(row, *outcome.columns) for row in rows_with_metrics],
    )


@job(topology.boundary_hierarchy)
def test_hierarchy(outcome):
    assert_same_rows(outcome.rows, expected_hierarchy(outcome.source))


@job(density_table_country)
def test_country_filter_keeps_only_contained_polygons(outcome):
    borders = get_boundary_geometries(outcome.source, admin_level="2", name="Testland")
    contained_rows = []
    for row in get_expected_rows(outcome.source, "density_table"):
        way = boundaries(outcome.source)[row["polygon_id"]]["way"]
        if world.area(way):
            within = containers(outcome.source)[row["polygon_id"]] & set(borders)
        else:
            within = any(
                brute_force.covers_line(border, way[0]) for border in borders.values()
            )
        if within:
            contained_rows.append(row)
    densities = {row["population_per_km2"] for row in contained_rows} - {None}
    flags = {max(densities, default=0): "max", min(densities, default=0): "min"}
    assert_same_rows(
        outcome.rows,
        [
            row | {"flags": flags.get(row["population_per_km2"])}
            for row in contained_rows
        ],
    )


@job(topology.boundary_overlaps)
def test_overlaps(outcome):
    overlap_areas = Counter()
    boundary_areas = get_boundary_areas_m2(outcome.source)
    for covering_polygons, area in land(outcome.source):
        for (a, level), (b, other_level) in combinations(
            sorted({(p["osm_id"], p["admin_level"]) for p in covering_polygons}), 2
        ):
            overlap_areas[a, b, level] += area * (level == other_level != "2")
    expected = [
        {
            "osm_id_a": a,
            "osm_id_b": b,
            "admin_level": level,
            "overlap_m2": m2,
            "share_a": m2 / boundary_areas[a],
            "share_b": m2 / boundary_areas[b],
        }
        for (a, b, level), m2 in overlap_areas.items()
        if m2 > 1
    ]
    assert_same_rows(outcome.rows, expected)


@job(topology.coverage_gaps)
def test_gaps(outcome):
    gap_areas = Counter()
    boundary_areas = get_boundary_areas_m2(outcome.source)
    for covering_polygons, area in land(outcome.source):
        for district in (
            []
            if administrative(covering_polygons, "8")
            else administrative(covering_polygons, "6")
        ):
            gap_areas[district["osm_id"]] += area
    expected = [
        select_columns(district, "osm_id", "name")
        | {"gap_m2": gap, "gap_share": gap / boundary_areas[district["osm_id"]]}
        for district, _ in get_members_by_region(outcome.source, "6")
        if (gap := gap_areas[district["osm_id"]]) > 1
    ]
    assert_same_rows(outcome.rows, expected)


@job(topology.hidden_unknown_areas)
def test_hidden_areas(outcome):
    density_by_id = {
        row["polygon_id"]: row
        for row in get_expected_rows(outcome.source, "density_table")
    }
    ids_with_population = {
        polygon_id
        for polygon_id, row in density_by_id.items()
        if row["population"] is not None
    }
    parts_by_unknown_id = defaultdict(list)
    for covering_polygons, area in land(outcome.source):
        polygon_ids = {p["polygon_id"] for p in covering_polygons} & set(density_by_id)
        for polygon_id in polygon_ids - ids_with_population:
            parts_by_unknown_id[polygon_id].append(
                (polygon_ids & ids_with_population, area)
            )
    expected = []
    for polygon_id, parts in parts_by_unknown_id.items():
        covering_ids = {
            covering_id
            for ids, _ in parts
            for covering_id in ids
            if sum(area for other_ids, area in parts if covering_id in other_ids) > 1
        }
        hidden_share = sum(area for ids, area in parts if ids & covering_ids) / sum(
            area for _, area in parts
        )
        expected.append(
            select_columns(density_by_id[polygon_id], "polygon_id", "osm_id", "name")
            | {"n_covers": len(covering_ids), "hidden_share": round(hidden_share, 4)}
        )
    assert_same_rows(outcome.rows, expected)


@job(topology.merge_countries)
def test_land_masses(outcome):
    component_areas = compute_connected_areas(
        get_boundary_geometries(outcome.source, admin_level="2"), bool
    )
    assert_valid_pieces(
        outcome, "land_masses", [{"m2": area} for area in component_areas]
    )


@job(topology.dissolve_density_classes)
def test_class_areas(outcome):
    known_municipalities = get_known_municipalities(outcome.source)
    ways_by_class = defaultdict(dict)
    for row in get_expected_rows(outcome.source, "coloured_density"):
        if row["osm_id"] in known_municipalities:
            ways_by_class[row["class_id"]][row["polygon_id"]] = boundaries(
                outcome.source
            )[row["polygon_id"]]["way"]
    expected = [
        {"class_id": class_id, "m2": area}
        for class_id, ways in ways_by_class.items()
        for area in compute_connected_areas(ways, bool)
    ]
    assert_valid_pieces(outcome, "class_areas", expected)


@job(layer_mask)
def test_mask(outcome):
    frame = [
        to_mercator(*corner)
        for corner in [(-180, -80), (180, -80), (180, 80), (-180, 80), (-180, -80)]
    ]
    geometries = get_boundary_geometries(
        outcome.source, admin_level="2", name="Testland"
    ) | {"frame": [frame]}
    assert_valid_pieces(
        outcome,
        "layer_mask",
        [
            {"m2": area}
            for area in compute_connected_areas(geometries, {"frame"}.__eq__)
        ],
    )


@job(frames.frame_masks)
def test_frame_masks(outcome, spark):
    country_geometries = get_boundary_geometries(
        outcome.source, admin_level="2", name="Testland"
    )
    expected = []
    for frame_id, frame_polygons in get_valid_frames(spark, outcome.source).items():
        frame_geometry = {"frame": [ring for way in frame_polygons for ring in way]}
        expected += [
            {"frame_id": frame_id, "m2": area}
            for area in compute_connected_areas(
                country_geometries | frame_geometry, {"frame"}.__eq__
            )
        ]
    assert_valid_pieces(outcome, "frame_masks", expected)


@job(frames.frame_population)
def test_frame_population(outcome, spark):
    known_municipalities = get_known_municipalities(outcome.source)
    expected = []
    true_km2 = {
        row["polygon_id"]: row["km2"]
        for row in get_expected_rows(outcome.source, "polygon_areas")
    }
    polygons = {
        polygon_id: p
        for polygon_id, p in boundaries(outcome.source).items()
        if p["osm_id"] in known_municipalities
    }
    for frame_id, frame_polygons in get_valid_frames(spark, outcome.source).items():
        rings, overlap_areas = [
            ring for way in frame_polygons for ring in way
        ], Counter()
        candidates = {
            polygon_id: p["way"]
            for polygon_id, p in polygons.items()
            if bounding_boxes_intersect(p["way"], sum(rings, []))
        }
        for covering_ids, area in compute_overlay_areas(
            candidates | {"frame": rings}
        ).items():
            overlap_areas.update(
                dict.fromkeys(
                    covering_ids - {"frame"}, area * ("frame" in covering_ids)
                )
            )
        population_by_id = Counter()
        for polygon_id in (
            polygon_id for polygon_id, area in overlap_areas.items() if area > 1
        ):
            municipality = known_municipalities[polygons[polygon_id]["osm_id"]]
            share = (
                true_km2[polygon_id]
                / municipality["area_km2"]
                * overlap_areas[polygon_id]
                / world.area(polygons[polygon_id]["way"])
            )
            population_by_id[municipality["osm_id"]] += (
                municipality["population"] * share
            )
        expected.append(
            {
                "frame_id": frame_id,
                "n_municipalities": len(population_by_id),
                "population": float(population_by_id.total()),
            }
        )
    assert_same_rows(outcome.rows, expected)


@job(frames.load_frames)
def test_frames_are_stored_or_quarantined(outcome):
    input_frames = {row["frame_id"]: row for row in table(outcome.source, "map_frames")}
    expected = [
        dict.fromkeys(outcome.columns) | select_columns(row, "frame_id", "status")
        for row in outcome.stored("rejected_frames")
    ]
    for frame in outcome.stored("frames"):
        wkt, srid = select_columns(
            input_frames[frame["frame_id"]], "wkt", "srid"
        ).values()
        coordinates = [
            map(float, pair.replace("(", "").replace(")", "").split())
            for pair in wkt[wkt.index("(") :].split(",")
        ]
        vertices = [
            to_mercator(x, y) if srid == 4326 else {"x": x, "y": y}
            for x, y in coordinates
        ]
        n_polygons = "".join(wkt.split()).count("))")
        expected.append(
            {
                "frame_id": frame["frame_id"],
                "status": "ok",
                "n_polygons": n_polygons,
                "n_vertices": len(vertices),
            }
            | {
                "n_holes": sum(map(len, frame["polygons"])) - n_polygons,
                "area_m2": sum(map(world.area, frame["polygons"])),
            }
            | bounds(vertices)
        )
    assert len(expected) == len(input_frames)
    assert_same_rows(outcome.rows, expected)


def test_parse_frames_reports_each_validation_error(spark, handmade):
    parsed_rows = rows(parse_frames(read_table(spark, handmade, "map_frames")))
    assert [
        (row["wkt"], row["status"])
        for row in parsed_rows
        if row["status"] != row["name"]
    ] == []


@job(regions.population_coverage)
def test_coverage(outcome):
    expected = []
    for region, members in get_members_by_region(
        outcome.source, "246", known_only=False
    ):
        source_counts = Counter(member["source"].split("_")[-1] for member in members)
        known_km2 = sum(member["area_km2"] for member in members if member["n_values"])
        expected.append(
            select_columns(region, "osm_id", "name", "admin_level")
            | {
                "n_municipalities": len(members),
                **{
                    f"n_{source}": source_counts[source]
                    for source in ("tag", "place", "none")
                },
            }
            | {
                "known_share": (
                    known_km2 / sum(member["area_km2"] for member in members)
                    if members
                    else None
                )
            }
        )
    assert_same_rows(outcome.rows, expected)


@job(regions.population_rollup)
def test_rollup(outcome):
    expected = []
    for region, members in get_members_by_region(outcome.source, "46"):
        tag = region["population"] or ""
        own_population = (
            int(tag) if tag.isascii() and tag.isdigit() and int(tag) < 2**31 else None
        )
        child_population = (
            sum(member["population"] for member in members) if members else None
        )
        expected.append(
            select_columns(region, "osm_id", "admin_level")
            | {
                "own_population": own_population,
                "n_children": len(members),
                "child_population": child_population,
                "child_density": (
                    child_population / sum(member["area_km2"] for member in members)
                    if members
                    else None
                ),
                "difference": (
                    None
                    if None in (own_population, child_population)
                    else own_population - child_population
                ),
            }
        )
    assert_same_rows(outcome.rows, expected)


@job(regions.density_ranking)
def test_ranking(outcome):
    expected = []
    for region, members in get_members_by_region(outcome.source, "24"):
        densities = sorted(member["population_per_km2"] for member in members)
        for member, (side, sorted_densities) in product(
            members, [("min", densities), ("max", densities[::-1])]
        ):
            if (rank := 1 + sorted_densities.index(member["population_per_km2"])) <= 10:
                attributes = select_columns(
                    member, "osm_id", "name", "population", "population_per_km2"
                )
                expected.append(
                    {"parent_id": region["osm_id"], "side": side, "position": rank}
                    | attributes
                )
    assert_same_rows(outcome.rows, expected)


@job(regions.weighted_density)
def test_weighted_density(outcome):
    expected = []
    for region, members in get_members_by_region(outcome.source, "246"):
        density_weights = [
            (member["population"] / member["area_km2"], member["population"])
            for member in members
        ]
        if total := sum(population for _, population in density_weights):
            expected.append(
                {
                    "parent_id": region["osm_id"],
                    "population": total,
                    "plain_density": total
                    / sum(member["area_km2"] for member in members),
                    "weighted_density": sum(
                        density * population for density, population in density_weights
                    )
                    / total,
                    "median_density": min(
                        density
                        for density, _ in density_weights
                        if 2
                        * sum(
                            population
                            for other_density, population in density_weights
                            if other_density <= density
                        )
                        >= total
                    ),
                }
            )
    assert_same_rows(outcome.rows, expected)
