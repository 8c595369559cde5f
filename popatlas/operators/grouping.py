"""Aggregation and ranking helpers that avoid shuffling an entire group or table into a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BUCKETS_PER_LOG_UNIT = 256


def aggregate(rows: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with keys and measures given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key, sorted by the SQL expression ``order_by``.

    Spark also applies the window group limit before the shuffle, so a skewed key sends only one row per task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number} AS turn").filter("turn = 1").drop("turn")


def newest(rows: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate by key, keeping one row with the highest version."""
    return first_per_key(rows, keys, "version DESC")


def compute_cumulative_sums(
    rows: DataFrame, value_col: str, weight_expr: str = "1", keys: Sequence[str] = ()
) -> DataFrame:
    """For each key and distinct ``value_col``, return the cumulative weight ``up_to`` it and the key's ``total``.

    Values are bucketed on a logarithmic scale and sorted within each bucket. Only the bucket sums, a few
    thousand per key regardless of table size, are accumulated in a single partition.
    """
    bucket_expr = f"floor(signum({value_col}) * log1p(abs({value_col})) * {BUCKETS_PER_LOG_UNIT}) AS bucket"
    value_weights = aggregate(
        rows, [*keys, value_col], f"sum({weight_expr}) AS weight"
    ).selectExpr("*", bucket_expr)
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = aggregate(
        value_weights, [*keys, "bucket"], "sum(weight) AS weight"
    ).selectExpr(
        *keys,
        "bucket",
        f"sum(weight) OVER ({partition_clause} ORDER BY bucket) - weight AS lower_buckets",
        f"sum(weight) OVER ({partition_clause}) AS total",
    )
    bucket_running_sum = f"sum(weight) OVER (PARTITION BY {', '.join([*keys, 'bucket'])} ORDER BY {value_col}) AS in_bucket"
    return (
        value_weights.selectExpr("*", bucket_running_sum)
        .join(offsets, [*keys, "bucket"])
        .selectExpr(*keys, value_col, "lower_buckets + in_bucket AS up_to", "total")
    )


def with_draw_rank(rows: DataFrame) -> DataFrame:
    """Add ``draw_rank``, the rank by descending ``way_area`` (one plus the number of rows with a larger area).

    Large areas are drawn first so that small ones stay visible.
    """
    ranks = compute_cumulative_sums(rows, "way_area").selectExpr(
        "way_area", "1 + total - up_to AS draw_rank"
    )
    return rows.join(ranks, "way_area")
