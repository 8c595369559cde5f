"""Find near-duplicate vectors by cosine similarity, prefiltering with one-bit codes of randomly rotated vectors.

The codes and their error bound follow Gao and Long, "RaBitQ: Quantizing high-dimensional vectors with a
theoretical error bound for approximate nearest neighbor search", 2024.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popatlas.kernels.chains import label_components
from popatlas.kernels.ragged import (
    list_lengths,
    build_list_array,
    batch_slices,
    take_with_columns,
)
from popatlas.llm.cliques import (
    SAMPLE_VECTORS,
    assign_cliques,
    find_cluster_centres,
    normalise_vectors,
)
from popatlas.llm.columns import quoted, unwrap_columns, wrap_columns
from popatlas.llm.scratch import materialise
from popatlas.llm.tiles import in_tiles
from popatlas.operators.batches import map_batches
from popatlas.operators.graph import with_component_id
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_lookup

ROWS_PER_CELL = 1024
MAX_BATCH_ELEMENTS = 2**19

_GROUP_KEY = ["label", "dims"]
_IS_VALID_VECTOR = "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
_DIGEST_EXPR = "struct(xxhash64(1, label, vector) AS high, xxhash64(2, label, vector) AS low) AS digest"


def group_similar_embeddings(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = 0.98,
    *,
    confidence: float = 6.0,
    miss_rate: float = 1e-6,
    cell_rows: int = ROWS_PER_CELL,
    sample_vectors: int = SAMPLE_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least ``threshold`` into connected components.

    Adds or replaces ``n_links`` (the number of other rows linked directly), ``component_id`` (the lowest id in the
    component) and ``kept`` (whether the row has that id).

    Random-hyperplane LSH partitions a large label into cells of about ``cell_rows`` rows, using enough hash tables
    to miss a pair at the threshold with probability at most ``miss_rate``. Within a cell, similarities are estimated
    from the codes. Only pairs estimated at no more than ``confidence`` standard errors below the threshold are
    verified, in double precision, so there are no false positives. Candidate pairs are never shuffled, and
    identical vectors are deduplicated before comparison.

    Near-duplicate clusters large enough to fill half a cell are detected in a sample of ``sample_vectors`` vectors.
    Vectors close enough to a cluster centre form a clique, whose links are counted without pairwise comparison.
    The sample affects only performance.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite element, are never
    linked; nor are vectors of different lengths. Repeated rows are treated like any other duplicates. A row with a
    null id can be linked, but never supplies the component id and is not kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_float32 = (
        vectors.selectExpr(quoted(vector_column)).dtypes[0][1] == "array<float>"
    )
    rows = wrap_columns(
        vectors,
        f"{quoted(id_column)} AS id",
        f"{quoted(label_column) if label_column else 0} AS label",
        f"CAST({quoted(vector_column)} AS ARRAY<{'FLOAT' if is_float32 else 'DOUBLE'}>) AS vector",
    )
    distinct = aggregate(
        rows.filter(_IS_VALID_VECTOR),
        ["label", "vector"],
        "count(*) AS copies",
        "min(id) AS lowest",
    )
    nodes = materialise(
        distinct.selectExpr(
            "*",
            _DIGEST_EXPR,
            "size(vector) AS dims",
            "monotonically_increasing_id() AS node",
        )
    )
    centres = find_cluster_centres(nodes, threshold, cell_rows // 2, sample_vectors)
    search = _Search(threshold, confidence, miss_rate, seed, centres)
    encoded = materialise(_add_quantised_codes(nodes, search, cell_rows))
    links = materialise(
        _link_within_cells(encoded, search, cell_rows).unionByName(
            _link_within_cliques(encoded)
        )
    )

    members = nodes.select("node", "digest", "copies", "lowest")
    members = members.join(
        aggregate(links, ["node"], "sum(n_links) AS n_links"), "node", "left"
    )
    members = materialise(
        with_component_id(
            members, "node", links.selectExpr("node AS a", "root AS b"), "component"
        )
    )
    with_ids = join_lookup(
        members,
        aggregate(members, ["component"], "min(lowest) AS component_id"),
        "component",
    )
    results = with_ids.selectExpr(
        "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    keyed = rows.selectExpr("*", _DIGEST_EXPR).selectExpr(
        "given", "id", f"if({_IS_VALID_VECTOR}, digest, NULL) AS digest"
    )
    return unwrap_columns(
        keyed.join(results, "digest", "left"),
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "coalesce(id = coalesce(component_id, id), false) AS kept",
    )


def random_rotation(dims: int, seed: int) -> np.ndarray:
    """Return a uniformly random isometry from ``dims`` to the code length, ``dims`` rounded up to a multiple of 64."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dims]).normal(size=(-(-dims // 64) * 64, dims))
    )
    return (q * np.sign(np.diag(r))).T


def quantise(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each rotated unit vector's packed sign bits and correction factor (its cosine with its sign vector)."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine similarity estimates between each quantised vector and each rotated unit vector."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return (
        signs
        / (factors[:, None] * math.sqrt(signs.shape[1])).astype(np.float32)
        @ rotated.T
    )


def _add_quantised_codes(
    nodes: DataFrame, search: "_Search", cell_rows: int
) -> DataFrame:
    """Add each vector's ``code``, correction ``factor``, ``clique`` and ``cells`` (one LSH bucket per hash table)."""
    plane_counts = aggregate(
        nodes, _GROUP_KEY, f"floor(log2(count(*) / {cell_rows})) + 1 AS n_planes"
    ).filter("n_planes > 0")
    with_planes = nodes.select(*_GROUP_KEY, "node", "copies", "vector").join(
        materialise(plane_counts), _GROUP_KEY, "left"
    )
    added_schema = "code binary, factor double, clique int, cells array<bigint>"
    return map_batches(
        with_planes.fillna({"n_planes": 0}), search.encode, ["n_planes"], added_schema
    )


def _link_within_cliques(encoded: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, the clique's ``root``, and its ``n_links`` to the other members."""
    clique_key = [*_GROUP_KEY, "clique"]
    members = encoded.filter("clique IS NOT NULL").select(*clique_key, "node", "copies")
    totals = aggregate(
        members, clique_key, "min(node) AS root", "sum(copies) AS n_rows"
    )
    return join_lookup(members, totals, clique_key).selectExpr(
        "node", "root", "n_rows - copies AS n_links"
    )


def _link_within_cells(
    encoded: DataFrame, search: "_Search", cell_rows: int
) -> DataFrame:
    """Return a row per tile and linked ``node``, with its local component ``root`` and non-clique ``n_links``."""
    entries = encoded.selectExpr(
        "*", "posexplode(cells) AS (division, cell)"
    ).selectExpr("* EXCEPT (cells)", "slice(cells, 1, division) AS earlier")
    tiles = in_tiles(
        entries, [*_GROUP_KEY, "division", "cell"], "node", 2 * cell_rows, "clique"
    )
    return tiles.applyInArrow(
        lambda tile: search.link(tile), "node bigint, root bigint, n_links bigint"
    )


@dataclass
class _Search:
    threshold: float
    confidence: float
    miss_rate: float
    seed: int
    centres: dict[int, np.ndarray]
    rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def encode(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shapes = np.stack(
            [list_lengths(batch["vector"]), batch["n_planes"].to_numpy()], axis=1
        )
        for dims, n_planes in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dims, n_planes)).all(axis=1))
            unit_vectors = normalise_vectors(batch["vector"].take(rows))
            codes, factors = quantise(self._rotate(unit_vectors))
            collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
            n_tables = (
                math.ceil(math.log(self.miss_rate, 1 - collision_prob))
                if collision_prob < 1
                else 1
            )
            planes = np.random.default_rng([self.seed, dims, n_planes]).normal(
                size=(dims, n_tables * n_planes)
            )
            cells = (unit_vectors @ planes > 0).reshape(
                len(rows), n_tables, n_planes
            ) @ (1 << np.arange(n_planes))
            yield take_with_columns(
                batch,
                rows,
                ["n_planes"],
                code=pa.array(map(bytes, codes), pa.binary()),
                factor=factors,
                clique=assign_cliques(
                    unit_vectors, self.centres.get(dims), self.threshold
                ),
                cells=build_list_array(np.full(len(rows), n_tables), cells.ravel()),
            )

    def link(self, tile: pa.Table) -> pa.Table:
        unit_vectors = normalise_vectors(tile["vector"].combine_chunks())
        node = tile["node"]
        copies = tile["copies"].to_numpy()
        root = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for a, b in self._undecided(
            tile, self._rotate(unit_vectors).astype(np.float32)
        ):
            chunks = batch_slices(
                np.full(len(a), unit_vectors.shape[1]), MAX_BATCH_ELEMENTS
            )
            cosines = np.concatenate(
                [
                    np.einsum(
                        "ij,ij->i", unit_vectors[a[chunk]], unit_vectors[b[chunk]]
                    )
                    for chunk in chunks
                ]
            )
            a, b = a[cosines >= self.threshold], b[cosines >= self.threshold]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            root = label_components(root[a], root[b], len(root))[root]
        return pa.table(
            {"node": node, "root": node.take(root), "n_links": n_links}
        ).filter(n_links > 0)

    def _undecided(
        self, tile: pa.Table, rotated: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs that pass the prefilter, except those sharing a clique or an earlier table's cell."""
        clique = tile["clique"].fill_null(-1).to_numpy()
        block = tile["block"].to_numpy()
        factors = tile["factor"].to_numpy()
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
            len(tile), -1
        )
        earlier_cells = (
            tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
        )
        # The error scales with the sine of the angle, so among true matches it is largest at the threshold.
        variance = (
            (1 - self.threshold**2)
            * np.maximum(factors**-2 - 1, 0)
            / (rotated.shape[1] - 1)
        )
        cutoff = self.threshold - self.confidence * np.sqrt(variance) - 1e-4
        for chunk in batch_slices(np.full(len(left), len(right)), MAX_BATCH_ELEMENTS):
            rows = left[chunk]
            a, b = np.nonzero(
                estimate_cosines(codes[rows], factors[rows], rotated[right])
                >= cutoff[rows, None]
            )
            a, b = rows[a], right[b]
            is_new = ((a < b) | (block[a] != block[b])) & (
                (clique[a] != clique[b]) | (clique[a] < 0)
            )
            for cells in earlier_cells.T:
                a, b = a[is_new], b[is_new]
                is_new = cells[a] != cells[b]
            if is_new.any():
                yield a[is_new], b[is_new]

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        if (dims := unit_vectors.shape[1]) not in self.rotations:
            self.rotations[dims] = random_rotation(dims, self.seed)
        return unit_vectors @ self.rotations[dims]
