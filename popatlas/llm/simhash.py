"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from popatlas.llm.columns import (
    text_as_bytes,
    document_key,
    map_values,
    quoted,
    unwrap_columns,
    wrap_columns,
)
from popatlas.llm.gray_index import GrayIndex
from popatlas.llm.scratch import materialise
from popatlas.llm.tiles import in_tiles
from popatlas.operators.graph import connected_components
from popatlas.operators.grouping import aggregate, first_per_key
from popatlas.operators.joins import join_lookup
from popatlas.runtime import repartition_if_small

CODES_PER_SHARD = 8192
CODES_PER_BLOCK = 500_000
CHUNK_BYTES = 2**18

_WHITESPACE_RE = re.compile(rb"\s")


def group_by_simhash(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    block_codes: int = CODES_PER_BLOCK,
) -> DataFrame:
    """Return each row's integer id, hex ``fingerprint`` and ``component_id``, the lowest id in its component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; the search is exact. Null texts
    and texts without words have fingerprint zero. Duplicate rows and ids are preserved. Null ids are assigned to
    a component, but ``component_id`` is null only if all of its ids are null. Other columns are ignored.
    """
    members = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance, block_codes
    )
    component_ids = aggregate(members, ["component"], "min(id) AS component_id")
    return join_lookup(members, component_ids, "component").selectExpr(
        f"id AS {quoted(id_column)}",
        "lower(lpad(hex(code), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``group_by_simhash`` component, with all its columns."""
    members = _assign_components(
        docs, id_column, text_column, shingle_words, max_distance, CODES_PER_BLOCK
    )
    retained_keys = first_per_key(members, ["component"], "doc, tie").select(
        "doc", "tie"
    )
    unique_docs = first_per_key(
        wrap_columns(docs, *document_key(id_column, text_column)),
        ["doc", "tie"],
        "xxhash64(to_json(given))",
    )
    return unwrap_columns(unique_docs.join(retained_keys, ["doc", "tie"], "left_semi"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bitwise majority of its shingles' XXH64 hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()


def find_hamming_links(
    codes: DataFrame, max_distance: int, block_codes: int = CODES_PER_BLOCK
) -> DataFrame:
    """Return edges ``a``-``b`` between distinct ``code`` values, with the same connectivity as all matching pairs.

    The 64 bits form a ring of ``max_distance`` + 1 segments. Every pair within that distance has a starting
    segment from which the first n segments differ in fewer than n bits (Qin and Xiao, "Pigeonring", 2018). Each
    rotation of the ring is therefore indexed, with a distance threshold that grows with the prefix length. The
    leading bits must match exactly, so ranges of the Gray order can be searched independently. Each range
    returns a spanning forest rather than all of its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    widths = [
        (64 + segment) // (max_distance + 1) for segment in range(max_distance + 1)
    ]
    shard_bits = min(
        widths[0], max(2, math.ceil(math.log2(codes.count() / CODES_PER_SHARD + 1)))
    )
    shifts = [0, *accumulate(widths[:-1])]
    rotations = ", ".join(
        f"shiftleft(code, {shift}) | shiftrightunsigned(code, {-shift % 64})"
        for shift in shifts
    )
    entries = codes.selectExpr(
        "code", f"posexplode(array({rotations})) AS (rotation, turned)"
    ).selectExpr("*", f"shiftrightunsigned(turned, {64 - shard_bits}) AS shard")

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        segment_ends = accumulate(
            np.roll(widths, -tile["rotation"][0].as_py()).tolist()
        )
        prefix_thresholds = [
            (2**64 - 2 ** (64 - end), threshold)
            for threshold, end in enumerate(segment_ends)
        ]
        code = tile["code"].to_numpy()
        root = GrayIndex(
            tile["turned"].to_numpy().view(np.uint64), prefix_thresholds
        ).roots()
        is_linked = code != code[root]
        return pa.table({"a": code[is_linked], "b": code[root][is_linked]})

    return in_tiles(entries, ["rotation", "shard"], "code", block_codes).applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )


def _assign_components(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    block_codes: int,
) -> DataFrame:
    """Label rows by connected component. Exact duplicates share a fingerprint, so they form one index and graph node."""
    code = map_values(
        "text",
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )
    texts = docs.selectExpr(
        f"{quoted(id_column)} AS id",
        *document_key(id_column, text_column),
        f"{text_as_bytes(quoted(text_column))} AS text",
    )
    members = materialise(
        repartition_if_small(texts).select("id", "doc", "tie", code.alias("code"))
    )
    links = find_hamming_links(
        materialise(members.select("code").distinct()), max_distance, block_codes
    )
    labels = connected_components(links).withColumnRenamed("node", "code")
    return members.join(labels, "code", "left").selectExpr(
        "* EXCEPT (component)", "coalesce(component, code) AS component"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk at a time to avoid holding all words of a long text in memory."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        whitespace = _WHITESPACE_RE.search(text, start + CHUNK_BYTES)
        stop = whitespace.end() if whitespace else len(text)
        chunk_words = text[start:stop].lower().split()
        words, start, n_words = (
            words[max(0, len(words) - size + 1) :] + chunk_words,
            stop,
            n_words + len(chunk_words),
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])
