"""Test approximate, ML and fuzzy-matching jobs against exact results and held-out rows."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from popatlas.plans import extracts, learning, regions
from popatlas.plans.quality import near_name_matches
from tests import world
from tests.brute_force import (
    HALF_WORLD,
    TAG_KEYS,
    compute_cell_areas,
    current,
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

MIN_TRAINING_ROWS = 200


def get_known_densities(source: str) -> list[dict]:
    return [
        row
        for row in get_expected_rows(source, "boundary_population")
        if row["n_values"] == 1
    ]


def get_municipality_ids_with_area(source: str) -> list[int]:
    areas = get_expected_rows(source, "boundary_areas")
    return sorted(
        row["osm_id"]
        for row in areas
        if row["admin_level"] == "8" and row["area_km2"] > 0
    )


def write_municipalities_source(directory, populations: list[int | None]) -> str:
    """Write one municipality and one matching place per population; places of 1,000 or more are towns."""
    builder = world.FeatureBuilder()
    for i, population in enumerate(populations):
        tag_value = population and str(population)
        builder.boundary(
            "Village", tag_value, [world.box(10 * i, 0, 10 * i + 5, 1 + i % 7)]
        )
        builder.place(
            "Place",
            tag_value,
            world.grid_to_mercator(10 * i + 1, 0.5),
            "town" if (population or 0) > 999 else "village",
        )
    return world.write_tables(
        directory, map_polygons=builder.polygons, map_points=builder.points
    )


def assert_balanced_folds(labelled: list[dict], unlabelled: list[dict]) -> None:
    fold_sizes = [sum(row["fold"] == fold for row in labelled) for fold in range(5)]
    assert sum(fold_sizes) == len(labelled) and max(fold_sizes) - min(fold_sizes) <= 1
    assert all(row["fold"] is None for row in unlabelled)


@job(near_name_matches)
def test_near_name_matches_are_within_one_edit(outcome):
    def normalize_name(name: str) -> str:
        return re.sub(
            " +",
            " ",
            unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold()),
        ).strip(" ")

    def is_within_one_edit(a: str, b: str) -> bool:
        return any(
            a[:i] == b[:i]
            and (a[i + 1 :] in (b[i:], b[i + 1 :]) or a[i:] == b[i + 1 :])
            for i in range(len(a) + 1)
        )

    names = {
        row["osm_id"]: row["name"]
        for row in get_expected_rows(outcome.source, "unresolved_boundaries")
    }
    osm_id_by_polygon = {
        row["polygon_id"]: row["osm_id"]
        for row in get_expected_rows(outcome.source, "density_table")
        if row["osm_id"] in names
    }
    places = {
        row["point_id"]: row
        for row in get_expected_rows(outcome.source, "settlements")
        if None not in (row["name"], row["number"])
    }
    expected = []
    for pair in get_expected_rows(outcome.source, "points_inside"):
        osm_id = osm_id_by_polygon.get(pair["polygon_id"])
        place = places.get(pair["point_id"])
        if not osm_id or not place or names[osm_id] == place["name"]:
            continue
        a, b = normalize_name(names[osm_id]), normalize_name(place["name"])
        if is_within_one_edit(a, b):
            values = (
                osm_id,
                place["point_id"],
                names[osm_id],
                place["name"],
                int(a != b),
                place["number"],
            )
            expected.append(dict(zip(outcome.columns, values)))
    assert_same_rows(outcome.rows, expected)


@job(extracts.tag_usage)
def test_tag_usage(outcome):
    values_by_key = defaultdict(list)
    for element_type in ("node", "way", "relation"):
        for element in current(table(outcome.source, f"osm_{element_type}s")).values():
            for key, value in (element["tags"] or {}).items():
                values_by_key[element_type, key].append(value)
    assert len(outcome.rows) == len(values_by_key)
    for row in outcome.rows:
        tag_values = values_by_key[row["element_type"], row["tag_key"]]
        assert (row["n_elements"], row["imported"]) == (
            len(tag_values),
            row["tag_key"] in TAG_KEYS,
        )
        assert row["n_values"] == pytest.approx(len(set(tag_values)), rel=0.05, abs=2)


@job(extracts.node_coverage_by_tile)
def test_node_coverage(outcome):
    nodes_by_tile = defaultdict(list)
    for node in current(table(outcome.source, "osm_nodes")).values():
        for z in (4, 7, 10) if abs(node["lat"]) <= 85.05112877980659 else ():
            x, y = to_mercator(node["lon"], node["lat"]).values()
            nodes_by_tile[
                z,
                *(
                    min(int((HALF_WORLD + v) / (2 * HALF_WORLD) * 2**z), 2**z - 1)
                    for v in (x, -y)
                ),
            ].append(node)
    assert len(outcome.rows) == len(nodes_by_tile)
    for row in outcome.rows:
        nodes = nodes_by_tile[row["z"], row["x"], row["y"]]
        assert row["n_nodes"] == len(nodes)
        assert (
            row["last_edited_at"].timestamp()
            == max(node["edited_at"] for node in nodes).timestamp()
        )
        assert row["n_mappers"] == pytest.approx(
            len({node["user_id"] for node in nodes} - {None}), rel=0.05, abs=2
        )


@job(regions.density_quantiles)
def test_quantiles(outcome):
    densities_by_level = defaultdict(list)
    for row in get_known_densities(outcome.source):
        densities_by_level[row["admin_level"]].append(row["population_per_km2"])
    assert len(outcome.rows) == 9 * len(densities_by_level)
    for row in outcome.rows:
        values = np.array(densities_by_level[row["admin_level"]])
        rank = row["pct"] / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row["n"] == len(values) and row["density"] in values
        assert (values < row["density"]).sum() <= rank + tolerance and (
            values <= row["density"]
        ).sum() >= rank - tolerance


@job(regions.population_grid)
def test_population_grid(outcome):
    known = get_known_municipalities(outcome.source)
    overlaps = defaultdict(Counter)
    polygon_ids = {
        row["polygon_id"]
        for row in get_expected_rows(outcome.source, "density_table")
        if row["osm_id"] in known
    }
    for ring in get_expected_rows(outcome.source, "reproject_equal_area"):
        if ring["polygon_id"] in polygon_ids:
            cell_areas = compute_cell_areas(
                [
                    [
                        {"x": x, "y": y}
                        for x, y in zip(ring["eastings"], ring["northings"])
                    ]
                ],
                1000,
            )
            for cell, area in cell_areas.items():
                overlaps[cell][ring["osm_id"]] += -area if ring["ring_no"] else area
    expected = []
    for cell, area_by_osm_id in overlaps.items():
        if shares := [
            (known[osm_id], area / 1e6)
            for osm_id, area in area_by_osm_id.items()
            if area > 1
        ]:
            population = sum(
                row["population"] * km2 / row["area_km2"] for row, km2 in shares
            )
            expected.append(
                dict(
                    zip(
                        outcome.columns,
                        (*cell, len(shares), sum(km2 for _, km2 in shares), population),
                    )
                )
            )
    assert_same_rows(outcome.rows, expected)


@job(regions.fill_density_gaps)
def test_interpolated_densities_solve_laplacian_system(outcome):
    known = {
        n: math.log1p(row["population"] / row["area_km2"])
        for n, row in get_known_municipalities(outcome.source).items()
    }
    neighbours = {
        osm_id: set() for osm_id in get_municipality_ids_with_area(outcome.source)
    }
    for a, b in (
        select_columns(row, "osm_id_a", "osm_id_b").values()
        for row in get_expected_rows(outcome.source, "boundary_adjacency")
    ):
        if a in neighbours and b in neighbours:
            neighbours[a].add(b)
            neighbours[b].add(a)
    hops = dict.fromkeys(known, 0)
    while frontier := {
        neighbour for node in hops for neighbour in neighbours[node]
    } - set(hops):
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    solvable = [node for node in hops if node not in known]
    laplacian = [
        [len(neighbours[a]) * (a == b) - (b in neighbours[a]) for b in solvable]
        for a in solvable
    ]
    rhs = [sum(known.get(b, 0) for b in neighbours[a]) for a in solvable]
    solution = dict(zip(solvable, np.linalg.solve(laplacian, rhs)))
    expected = [
        {"osm_id": n, "hops": hops.get(n), "log_density": solution.get(n)}
        for n in neighbours
        if n not in known
    ]
    assert_same_rows(outcome.rows, expected)


@job(learning.learn_population)
def test_population_model_beats_median_density_baseline(outcome):
    known = get_known_municipalities(outcome.source)
    assert sorted(
        row["osm_id"] for row in outcome.rows
    ) == get_municipality_ids_with_area(outcome.source)
    assert all(0 <= row["predicted"] < math.inf for row in outcome.rows)
    labelled = [row for row in outcome.rows if row["population"] is not None]
    assert {row["osm_id"]: row["population"] for row in labelled} == {
        n: row["population"] for n, row in known.items()
    }
    assert_balanced_folds(
        labelled, [row for row in outcome.rows if row["population"] is None]
    )

    def median_log_error(predict) -> float:
        return statistics.median_low(
            abs(math.log1p(predict(row)) - math.log1p(row["population"]))
            for row in labelled
        )

    median_density = statistics.median_low(
        row["population"] / row["area_km2"] for row in known.values()
    )
    model_error = median_log_error(lambda row: row["predicted"])
    baseline_error = median_log_error(
        lambda row: median_density * known[row["osm_id"]]["area_km2"]
    )
    expected_metrics = {
        "n_held_out": len(labelled),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert_same_rows(
        outcome.stored("population_model_errors"), [expected_metrics], relative=0.01
    )
    assert len(labelled) < MIN_TRAINING_ROWS or model_error <= 0.75 * baseline_error


@job(learning.learn_place_kind)
def test_place_kind_model_halves_majority_class_errors(outcome):
    kinds = ("city", "town", "village", "hamlet")
    population_tags = {
        point["osm_id"]: point["population"] or ""
        for point in table(outcome.source, "map_points")
    }
    populated_ids = [
        osm_id
        for osm_id, text in population_tags.items()
        if re.fullmatch("[0-9]+", text) and int(text) < 2**31
    ]
    assert sorted(row["osm_id"] for row in outcome.rows) == sorted(populated_ids)
    assert all(
        row["predicted"] in kinds and 0 <= row["confidence"] <= 1
        for row in outcome.rows
    )
    labelled = [row for row in outcome.rows if row["place"] in kinds]
    assert_balanced_folds(
        labelled, [row for row in outcome.rows if row["place"] not in kinds]
    )
    expected_confusion = Counter((row["place"], row["predicted"]) for row in labelled)
    actual_confusion = outcome.stored("place_kind_confusion")
    assert {
        (row["place"], row["predicted"]): row["n_points"] for row in actual_confusion
    } == expected_confusion
    model_errors = sum(row["place"] != row["predicted"] for row in labelled)
    baseline_errors = len(labelled) - max(
        Counter(row["place"] for row in labelled).values()
    )
    assert len(labelled) < MIN_TRAINING_ROWS or model_errors <= baseline_errors / 2


@pytest.mark.scenario
@pytest.mark.parametrize(
    ("learn", "result"),
    [
        (learning.learn_population, "predicted"),
        (learning.learn_place_kind, "confidence"),
    ],
)
def test_training_row_affects_only_other_folds(spark, tmp_path, learn, result):
    populations = [100 * i for i in range(1, 21)]
    before, after = (
        rows(
            learn(
                spark,
                write_municipalities_source(
                    tmp_path / str(first), [first, *populations]
                ),
            ).orderBy(F.abs("osm_id"))
        )
        for first in (100, 900000)
    )
    for old, new in zip(before[1:], after[1:], strict=True):
        assert (new[result] == pytest.approx(old[result], rel=1e-9)) == (
            old["fold"] == before[0]["fold"]
        )


@pytest.mark.scenario
@pytest.mark.parametrize(
    "populations",
    [[None], [500, None], [500, 500, None]],
    ids=["none", "one", "two alike"],
)
def test_models_handle_tiny_training_sets(spark, tmp_path, populations):
    source = write_municipalities_source(tmp_path, populations)
    estimates = [
        row["predicted"] for row in rows(learning.learn_population(spark, source))
    ]
    assert len(estimates) == len(populations) and all(
        0 <= estimate < math.inf for estimate in estimates
    )
    kinds = [row["predicted"] for row in rows(learning.learn_place_kind(spark, source))]
    assert kinds == [[], [None], ["village", "village"]][len(populations) - 1]


@job(learning.learn_density_breaks)
def test_density_breaks_are_near_optimal(outcome):
    densities = {
        row["osm_id"]: row["population_per_km2"]
        for row in get_known_densities(outcome.source)
    }
    assert len(outcome.rows) == len(densities)
    classes = [[] for _ in range(min(14, len(set(densities.values()))))]
    for row in outcome.rows:
        classes[row["class_id"]].append(densities[row["osm_id"]])
    assert all(
        (row["class_lo"], row["class_hi"])
        == (min(c := classes[row["class_id"]]), max(c))
        for row in outcome.rows
    )
    assert all(max(lower) < min(upper) for lower, upper in zip(classes, classes[1:]))

    log_densities = np.log1p(sorted(densities.values()))
    prefix_sums = np.cumsum([0, *log_densities])
    prefix_squares = np.cumsum([0, *log_densities**2])
    min_sse = np.array([0] + [np.inf] * len(log_densities))
    for _ in classes:
        segment_sses = (
            prefix_squares[j]
            - prefix_squares[:j]
            - (prefix_sums[j] - prefix_sums[:j]) ** 2 / (j - np.arange(j))
            for j in range(1, len(log_densities) + 1)
        )
        min_sse = np.array(
            [0] + [(min_sse[: len(sse)] + sse).min() for sse in segment_sses]
        )
    assert (
        sum(np.log1p(members).var() * len(members) for members in classes)
        <= 1.01 * min_sse[-1] + 1e-9
    )
