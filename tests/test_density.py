"""Test the population rules against hand-computed expected values."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from popatlas.functions import population, style
from popatlas.functions.projection import EqualAreaProjection
from popatlas.plans.density import density_table, density_table_country
from popatlas.plans.frames import frame_masks
from popatlas.plans.layers import layer_mask
from popatlas.plans.literal import density_table_literal
from tests import world
from tests.brute_force import to_mercator
from tests.compare import rows

pytestmark = pytest.mark.scenario

# Case name -> (number of 0.1° by 0.1° polygons (78.0, 155.7 and 233.0 km² for one to three), boundary population tag,
# populations of the places in the first polygon, expected densities, expected densities under the literal rules).
CASES = {
    "own tag": (1, "7800", [], [100], [100]),
    "place": (1, None, ["1560"], [20], [20]),
    "own tag wins": (1, "3900", ["10", "20"], [50], [50, 50]),
    "places differ": (1, None, ["780", "2340"], [10, 30], [10, 30]),
    "places agree": (1, None, ["3120", "3120"], [40], [40, 40]),
    "three parts": (3, "233000", [], [1000] * 3, [1000] * 9),
    "two parts, one place": (2, None, ["31000"], [199] * 2, [199] * 2),
    "two parts, places agree": (2, "ca. 500", ["5000", "5000"], [None] * 2, [None] * 2),
    "two parts, places differ": (
        2,
        None,
        ["4000", "8000"],
        [26, 26, 51, 51],
        [26] * 3 + [51] * 3,
    ),
    "unusable place": (1, None, ["1,200"], [None], [None]),
    "nobody": (1, "0", [], [0], [0]),
    "malformed tag": (1, "ca. 500", ["1560"], [20], []),
    "negative tag": (1, "-500", ["1560"], [20], [-6]),
    "overflow": (1, "3000000000", [], [None], []),
}


def write_cases_source(output_dir) -> str:
    builder = world.FeatureBuilder()
    for case_index, (
        name,
        (n_parts, population_tag, place_populations, _, _),
    ) in enumerate(CASES.items()):
        west = 10 + 0.2 * case_index
        corners = [(0, 0), (0.1, 0), (0.1, 0.1), (0, 0.1), (0, 0)]
        parts = (
            [[to_mercator(west + x, 51 + 0.2 * part + y) for x, y in corners]]
            for part in range(n_parts)
        )
        builder.boundary(name, population_tag, *parts)
        for place_population in place_populations:
            builder.place(name, place_population, to_mercator(west + 0.05, 51.05))
    return world.write_tables(
        output_dir, map_polygons=builder.polygons, map_points=builder.points
    )


@pytest.mark.parametrize(
    ("job", "column", "sparsest"),
    [(density_table, 3, "nobody"), (density_table_literal, 4, "negative tag")],
)
def test_densities_match_hand_computed_cases(spark, tmp_path, job, column, sparsest):
    actual = rows(job(spark, write_cases_source(tmp_path)).orderBy("population"))
    densities = defaultdict(list)
    for row in actual:
        densities[row["name"]].append(row["population_per_km2"])
    assert {name: densities[name] for name in CASES} == {
        name: case[column] for name, case in CASES.items()
    }
    assert {(row["name"], row["flags"]) for row in actual if row["flags"]} == {
        (sparsest, "min"),
        ("three parts", "max"),
    }
    assert next(
        row["area_km2"] for row in actual if row["name"] == "own tag"
    ) == pytest.approx(78.010367, abs=1e-6)


def test_levels_and_place_kinds_are_configurable(spark, handmade):
    actual = rows(
        density_table(spark, handmade, levels=["7", "8"], place_kinds=["hamlet"])
    )
    populations = {row["name"]: row["population"] for row in actual}
    assert (populations["Other"], populations["Town 11"], populations["Town 1"]) == (
        100,
        100,
        None,
    )
    assert "Uplands" not in populations


def test_one_place_rule_rejects_conflicting_populations_for_multipart_boundaries(
    spark, tmp_path
):
    density_df = density_table(spark, write_cases_source(tmp_path), one_place=True)
    actual = {(row["name"], row["population"]) for row in rows(density_df)}
    assert {
        ("two parts, places differ", None),
        ("two parts, one place", 31000),
        ("places differ", 780),
    } <= actual


def test_literal_table_filters_by_country(spark, handmade):
    name_counts = Counter(
        row["name"]
        for row in rows(density_table_literal(spark, handmade, country="Testland"))
    )
    assert (
        name_counts["Isles"],
        name_counts["Wilds"],
        name_counts["Bridge"],
        name_counts["Lid"],
        name_counts["Plug"],
    ) == (2 * 3, 0, 0, 0, 0)


def test_single_density_is_flagged_as_minimum(spark, handmade):
    assert [
        row["flags"] for row in rows(density_table(spark, handmade, levels=["7"]))
    ] == ["min"]


@pytest.mark.parametrize("job", [density_table_country, layer_mask, frame_masks])
def test_unknown_country_returns_no_rows(spark, handmade, job):
    assert job(spark, handmade, country="O'Nowhere").isEmpty()


def test_equal_area_projection_matches_published_example():
    positions = np.array(
        [complex(*to_mercator(5, 50).values()), complex(*to_mercator(10, 52).values())]
    )
    assert EqualAreaProjection().project(positions) == pytest.approx(
        [3962799.45 + 2999718.85j, 4321000 + 3210000j], abs=0.01
    )
    assert EqualAreaProjection((5, 50)).project(positions)[0] == pytest.approx(
        4321000 + 3210000j, abs=0.01
    )


@pytest.mark.parametrize(
    ("formula", "kind", "results"),
    [
        (
            population.parse_population("value"),
            "string",
            {"0": 0, "007": 7, "0" * 30 + "2147483647": 2**31 - 1}
            | dict.fromkeys(
                [None, "", "-5", "+5", "1.5", "1,200", " 1", "1\n", "١٢", "2147483648"]
            ),
        ),
        (
            population.parse_number_lenient("value"),
            "string",
            {"\t+5\n": 5, "-2147483648": -(2**31), "1.0": None, "5 5": None},
        ),
        (
            population.rounded_density("value", "2D"),
            "int",
            {5: 2, 7: 4, 19: 10, None: None},
        ),
        (
            style.density_class(),
            "int",
            {9: 0, 10: 1, 1199: 7, 1200: 8, 38399: 12, 38400: 13, None: None},
        ),
        (
            style.density_fill(),
            "int",
            {0: "#00ff00", 640: "#007700", 10**6: "#001100", None: "#ff8c00"},
        ),
    ],
    ids=["number", "lenient number", "rounding", "class", "fill"],
)
def test_sql_expressions_return_expected_values(spark, formula, kind, results):
    df = spark.createDataFrame([(value,) for value in results], f"value {kind}")
    df = df.selectExpr("*", "value AS population_per_km2")
    assert dict(df.selectExpr("value", formula).collect()) == results
