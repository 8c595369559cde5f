"""Helpers for adding result columns to a DataFrame without name collisions with its existing columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, inline

ArrowTransform = Callable[[pa.Array], pa.Array]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_or_empty(column: str) -> str:
    """Return a SQL expression that casts a column to string and replaces null with the empty string."""
    return f"coalesce(CAST({column} AS STRING), '')"


def text_as_bytes(column: str) -> str:
    return f"CAST({text_or_empty(column)} AS BINARY)"


def document_key(id_column: str, text_column: str) -> tuple[str, str]:
    """Return expressions that identify and order documents: ``doc`` (id, nulls last), then ``tie`` (text hash)."""
    id_expr = f"CAST({quoted(id_column)} AS BIGINT)"
    return (
        f"coalesce({id_expr}, {2**63 - 1}) AS doc",
        f"xxhash64({text_or_empty(quoted(text_column))}) AS tie",
    )


def wrap_columns(df: DataFrame, *temp_exprs: str) -> DataFrame:
    """Nest all input columns in the struct ``given`` so they cannot collide with the ``temp_exprs`` columns."""
    return df.selectExpr("struct(*) AS given", *temp_exprs)


def unwrap_columns(df: DataFrame, *result_exprs: str) -> DataFrame:
    """Restore the input columns from ``given`` and add ``result_exprs``, replacing columns of the same name."""
    result_names = {name.lower() for name in df.selectExpr(*result_exprs).columns}
    passthrough_names = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in result_names
    ]
    return df.selectExpr(
        *(f"given.{quoted(name)} AS {quoted(name)}" for name in passthrough_names),
        *result_exprs,
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. Unlike a projection, a generator is never inlined into downstream filters."""
    return df.select("*", inline(array(struct)))


def map_values(
    input_expr: str,
    make_transform: Callable[[], ArrowTransform],
    result_type: str,
    max_bytes: int = 2**20,
) -> Column:
    """Compute a column with an Arrow UDF.

    Each task calls ``make_transform`` once. The transform receives batches of at most ``max_bytes``, or a single value.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            yield from map(transform, _split_by_bytes(batch, max_bytes))

    return arrow_udf(transform_batches, result_type)(expr(input_expr))


def _split_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from _split_by_bytes(values[: len(values) // 2], max_bytes)
        yield from _split_by_bytes(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values
