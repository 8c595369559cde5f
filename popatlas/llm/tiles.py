"""Tiling of the pairwise comparisons within a bucket into tasks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from popatlas.llm.scratch import materialise
from popatlas.operators.grouping import aggregate


def in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    hash_column: str,
    block_rows: int,
    clique: str = "CAST(NULL AS INT)",
) -> GroupedData:
    """Group rows into tiles so that any two rows with equal ``keys`` share a tile.

    A tile has at most two blocks of about ``block_rows`` rows each. Oversized buckets are hash-partitioned into
    blocks by ``hash_column``. Each row's ``block`` equals its tile's ``low`` or ``high``; a bucket that fits in
    one block is the single tile (0, 0).

    Rows with the same ``clique`` need not be compared. The largest clique of an oversized bucket gets dedicated
    blocks, paired only with the other blocks, so its tile count grows linearly rather than quadratically.
    """
    counts = aggregate(df, [*keys, f"{clique} AS clique"], "count(*) AS n")
    largest_clique_expr = (
        "max(struct(n, clique)) FILTER (WHERE clique IS NOT NULL) AS largest"
    )
    oversized_buckets = (
        aggregate(counts, keys, "sum(n) AS n", largest_clique_expr)
        .filter(f"n > {block_rows}")
        .selectExpr(
            *keys,
            "largest.clique AS apart",
            f"ceil(coalesce(largest.n, 0) / {block_rows}) AS n_apart",
            f"ceil((n - coalesce(largest.n, 0)) / {block_rows}) AS n_mixed",
        )
    )
    hash_expr = f"xxhash64({hash_column})"
    block_expr = f"if({clique} = apart, n_mixed + pmod({hash_expr}, n_apart), pmod({hash_expr}, n_mixed)) AS block"
    other_block_expr = (
        f"explode(sequence(0, n_mixed + if({clique} = apart, 0, n_apart) - 1)) AS other"
    )
    return (
        df.join(materialise(oversized_buckets), list(keys), "left")
        .fillna({"n_mixed": 1, "n_apart": 0})
        .filter("n_mixed > 0")
        .selectExpr("* EXCEPT (apart, n_apart, n_mixed)", block_expr, other_block_expr)
        .selectExpr(
            "* EXCEPT (other)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy(*keys, "low", "high")
    )
