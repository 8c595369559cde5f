"""Helpers for order-independent table comparison, with a tolerance for floating-point columns."""

import math
import re
from collections import defaultdict
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from popatlas.statements import load_statement

job = pytest.mark.job.with_args


def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist(maps_as_pydicts="strict")


@cache
def stated_table(source: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the Parquet tables in ``source``."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(load_statement(name)).to_arrow_table()


def get_expected_rows(source: str, name: str) -> list[dict]:
    return stated_table(source, name).to_pylist()


def get_known_municipalities(source: str) -> dict[int, dict]:
    boundaries = get_expected_rows(source, "boundary_population")
    return {
        row["osm_id"]: row
        for row in boundaries
        if row["admin_level"] == "8" and row["n_values"] == 1
    }


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def rows(df) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def assert_same_rows(
    actual: list[dict],
    expected: list[dict],
    relative: float = 1e-7,
    absolute: float = 1e-6,
) -> None:
    """Assert that the rows match one-to-one, ignoring order and comparing floats within the given tolerances."""
    __tracebackhide__ = True
    is_close = partial(math.isclose, rel_tol=relative, abs_tol=absolute)
    unmatched_by_key = defaultdict(list)
    unexpected = []
    for row in sorted(expected, key=_extract_floats):
        unmatched_by_key[_mask_floats(row)].append(row)
    for row in sorted(actual, key=_extract_floats):
        candidates = unmatched_by_key[_mask_floats(row)]
        for index, candidate in enumerate(candidates):
            if all(map(is_close, _extract_floats(row), _extract_floats(candidate))):
                del candidates[index]
                break
        else:
            unexpected.append(row)
    missing = [row for candidates in unmatched_by_key.values() for row in candidates]
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} of {len(actual)} rows are unexpected: {sorted(unexpected, key=str)[:3]}\n"
            f"{len(missing)} of {len(expected)} rows are missing: {sorted(missing, key=str)[:3]}"
        )


def _mask_floats(value):
    if isinstance(value, dict):
        return tuple((key, _mask_floats(value[key])) for key in sorted(value))
    if isinstance(value, list):
        return tuple(map(_mask_floats, value))
    return float if isinstance(value, float) else value


def _extract_floats(value) -> list[float]:
    if isinstance(value, dict):
        return _extract_floats([value[key] for key in sorted(value)])
    if isinstance(value, list):
        return [number for item in value for number in _extract_floats(item)]
    return [value] if isinstance(value, float) else []


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in a DataFrame's physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]
