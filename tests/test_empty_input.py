"""Test that every job runs on empty input tables."""

import pytest

from popatlas.jobs import discover_jobs
from tests import world

# The legend always lists all classes, and the PNG export still produces a blank image.
EMPTY_INPUT_ROW_COUNTS = {"legend_table": 15, "export_map_png": 1}


@pytest.mark.scenario
@pytest.mark.parametrize("job", discover_jobs().values())
def test_empty_input_returns_expected_row_count(spark, tmp_path, job):
    source = world.write_tables(tmp_path, **dict.fromkeys(world.SCHEMAS, []))
    assert len(job(spark, source).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        job.__name__, 0
    )
