"""Pack document pieces into training sequences by solving a cutting-stock problem.

Only the length histogram is collected to the driver. A linear program turns it into *patterns* (multisets of
lengths that fill a sequence) and a usage count for each. Pieces are then ranked within their size bucket, and
the rank alone determines which sequence a piece is assigned to.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from popatlas.llm.cutting_stock import whole_patterns
from popatlas.llm.scratch import materialise
from popatlas.llm.tokenizing import tokenize_into_pieces
from popatlas.operators.grouping import aggregate
from popatlas.runtime import create_local_table

# Lengths are rounded up into this many size buckets, which form the rows of the linear program.
N_SIZE_BUCKETS = 512
# To avoid skew when ranking, each length is salted into partitions (lanes) of about this many pieces.
PIECES_PER_LANE = 100
MAX_LANES = 10_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_padding: float = 0.005,
) -> DataFrame:
    """Pack all documents, each terminated by ``eos_token_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece with its ``length``, ``sequence_id`` and ``offset`` within the sequence. See
    ``tokenize_into_pieces`` for the other columns and the handling of edge cases. Sequence ids and the tokens
    within each sequence are contiguous from 0.

    Documents are split only at multiples of ``capacity``, unless the padding ratio would exceed ``max_padding``.
    In that case the pieces of the least full patterns are concatenated and split again at sequence boundaries.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, eos_token_id, capacity, id_column, text_column
    )
    pieces = materialise(
        pieces.selectExpr(
            "*",
            "length(token_bytes) DIV 4 AS length",
            "monotonically_increasing_id() AS piece",
        )
    )
    assignments = assign_pieces_to_sequences(
        pieces.selectExpr("piece", "length", "struct(doc_id, start) AS turn"),
        capacity,
        max_padding,
    )
    return (
        pieces.drop("length")
        .join(assignments, "piece")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            "substring(token_bytes, 4 * skip + 1, 4 * length) AS token_bytes",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the output of ``pack_documents`` into one row per sequence, with ``token_bytes`` and ``offsets``."""
    sequence_parts = aggregate(
        packed,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, token_bytes))) AS parts",
    )
    concat_expr = (
        "aggregate(parts.token_bytes, X'', (so_far, part) -> concat(so_far, part))"
    )
    return sequence_parts.selectExpr(
        "sequence_id", f"{concat_expr} AS token_bytes", "parts.offset AS offsets"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, max_padding: float
) -> DataFrame:
    """Assign each ``piece`` to a sequence by its ``length`` (1 to ``capacity``), using ``turn`` as the tie-breaker.

    Returns one row per piece, or two if it crosses a sequence boundary. ``skip`` and ``length`` locate the part
    within the piece, and ``sequence_id`` and ``offset`` locate it in the output.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    bucket_width = -(-capacity // N_SIZE_BUCKETS)
    schema = "size long, first_rank long, stop_rank long, origin long, stride long, together long"
    # Safe to broadcast: the plan has only a few rows per size bucket, regardless of the number of pieces.
    slots = broadcast(
        create_local_table(
            pieces.sparkSession,
            plan_slots(histogram, bucket_width, max_padding),
            schema,
        )
    )
    positioned_pieces = (
        _rank_within_size(pieces, bucket_width, histogram)
        .join(slots, "size")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "piece",
            "length",
            "origin + (rank - first_rank) DIV together * stride AS position",
        )
        .selectExpr("*", f"position DIV {capacity} AS home")
        .selectExpr("*", f"least(length, (home + 1) * {capacity} - position) AS head")
    )
    parts_expr = "stack(2, 0L, head, home, head, length - head, home + 1) AS (skip, length, sequence_id)"
    offset_expr = "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, piece) - length AS offset"
    return (
        positioned_pieces.selectExpr("piece", parts_expr)
        .filter("length > 0")
        .selectExpr("*", offset_expr)
    )


def plan_slots(
    histogram: np.ndarray, bucket_width: int, max_padding: float
) -> list[tuple[int, ...]]:
    """Allocate the rank ranges of each size bucket to patterns, then append the remaining pieces contiguously.

    A slot assigns its pieces, in groups of ``together``, to the positions ``origin``, ``origin`` + ``stride`` and
    so on in the concatenation of all sequences. A piece of the largest size takes a whole sequence, even if
    ``bucket_width`` does not divide the capacity evenly.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    sizes, size_indices = np.unique(-(-lengths // bucket_width), return_inverse=True)
    demand = np.bincount(size_indices, histogram[lengths]).astype(np.int64)
    mean_lengths = np.bincount(size_indices, histogram[lengths] * lengths) / demand
    scaled_capacity = capacity // bucket_width
    plan = whole_patterns(np.minimum(sizes, scaled_capacity), demand, scaled_capacity)

    slots = []
    n_assigned = np.zeros_like(demand)
    origin = 0
    padding_budget = max_padding * (demand @ mean_lengths)
    for pattern, n_uses in sorted(plan, key=lambda entry: -(entry[0] @ mean_lengths)):
        if (padding := capacity - pattern @ mean_lengths) * n_uses > padding_budget:
            n_uses = int(padding_budget / padding)
        padding_budget -= padding * n_uses
        for size_idx in np.flatnonzero(pattern):
            stop_rank = n_assigned[size_idx] + n_uses * pattern[size_idx]
            slots.append(
                (
                    sizes[size_idx],
                    n_assigned[size_idx],
                    stop_rank,
                    origin,
                    capacity,
                    pattern[size_idx],
                )
            )
        n_assigned = n_assigned + n_uses * pattern
        origin = origin + n_uses * capacity
    n_ranked = np.zeros_like(demand)
    for length, size_idx in zip(lengths[::-1], size_indices[::-1]):
        n_ranked[size_idx] += histogram[length]
        if (n_remaining := n_ranked[size_idx] - n_assigned[size_idx]) > 0:
            slots.append(
                (
                    sizes[size_idx],
                    n_assigned[size_idx],
                    n_ranked[size_idx],
                    origin,
                    length,
                    1,
                )
            )
            n_assigned[size_idx], origin = (
                n_ranked[size_idx],
                origin + n_remaining * length,
            )
    return [tuple(map(int, slot)) for slot in slots if slot[1] < slot[2]]


def _rank_within_size(
    pieces: DataFrame, bucket_width: int, histogram: np.ndarray
) -> DataFrame:
    """Rank the pieces of each ``size`` from 0, longest first, salting common lengths to avoid skew."""
    salted_key = ["length", "lane"]
    salt_counts = enumerate(
        np.minimum(histogram // PIECES_PER_LANE + 1, MAX_LANES).tolist()
    )
    salted = pieces.join(
        broadcast(
            create_local_table(
                pieces.sparkSession, salt_counts, "length long, n_lanes long"
            )
        ),
        "length",
    )
    salted = salted.selectExpr(
        "* EXCEPT (n_lanes)", "pmod(xxhash64(turn), n_lanes) AS lane"
    )
    rank_offsets = (
        aggregate(salted, salted_key, "count(*) AS n")
        .selectExpr("*", f"(length + {bucket_width - 1}) DIV {bucket_width} AS size")
        .selectExpr(
            *salted_key,
            "size",
            "sum(n) OVER (PARTITION BY size ORDER BY length DESC, lane) - n AS n_before",
        )
    )
    rank_expr = "n_before + row_number() OVER (PARTITION BY length, lane ORDER BY turn, piece) - 1 AS rank"
    return salted.join(rank_offsets, salted_key).selectExpr(
        "piece", "length", "size", rank_expr
    )
