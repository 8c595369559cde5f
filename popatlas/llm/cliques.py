"""Detect very large cliques of similar vectors, so their pairs can be counted without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centre are similar. Centres come
from a bounded sample. They only affect the number of comparisons: any choice of centres yields the same pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

SAMPLE_VECTORS = 4096
# A centre is the mean of at least this many sampled vectors, which also bounds the number of centres.
MIN_CLUSTER_SAMPLES = 8

_BATCH_ROWS = 256
_ROUNDING_TOLERANCE = 1e-9


def normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension. Scaling by the largest component first avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_cluster_centres(
    nodes: DataFrame, threshold: float, min_rows: int, sample_size: int
) -> dict[int, np.ndarray]:
    """Return, per dimension ``dims``, the centres of clusters estimated to have ``min_rows`` or more, largest first."""
    sample_fraction = min(1.0, sample_size / max(nodes.count(), 1))
    min_samples = max(MIN_CLUSTER_SAMPLES, sample_fraction * min_rows)

    def cluster_sample(sample: pa.Table) -> pa.Table:
        unit_vectors = normalise_vectors(
            sample.sort_by("draw")["vector"].combine_chunks()
        )
        clusters = [
            {"n": n, "centre": centre}
            for n, centre in _iter_dense_clusters(unit_vectors, threshold, min_samples)
        ]
        return pa.Table.from_pylist(
            clusters, pa.schema({"n": pa.int64(), "centre": pa.list_(pa.float64())})
        )

    sample_df = (
        nodes.select("dims", "vector", xxhash64("vector").alias("draw"))
        .orderBy("draw")
        .limit(sample_size)
    )
    cluster_rows = (
        sample_df.groupBy("dims")
        .applyInArrow(cluster_sample, "n bigint, centre array<double>")
        .collect()
    )
    centres = [row["centre"] for row in sorted(cluster_rows, reverse=True)]
    return {
        dims: np.array([centre for centre in centres if len(centre) == dims])
        for dims in set(map(len, centres))
    }


def assign_cliques(
    unit_vectors: np.ndarray, centres: np.ndarray | None, threshold: float
) -> pa.Array:
    """Return the index of the first centre within half the threshold angle of each unit vector, or null if none."""
    if centres is None:
        return pa.nulls(len(unit_vectors), pa.int32())
    is_near = (
        unit_vectors @ centres.T
        >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    return pa.array(is_near.argmax(axis=1), pa.int32(), mask=~is_near.any(axis=1))


def _iter_dense_clusters(
    unit_vectors: np.ndarray, threshold: float, min_samples: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily remove the highest-degree vector and its neighbours, yielding each cluster's size and centre."""
    batches = (
        unit_vectors[start : start + _BATCH_ROWS]
        for start in range(0, len(unit_vectors), _BATCH_ROWS)
    )
    adjacency = np.concatenate(
        [batch @ unit_vectors.T >= threshold for batch in batches]
    )
    degree = adjacency.sum(axis=0)
    is_unassigned = np.ones(len(unit_vectors), bool)
    while (
        degree[hub := np.argmax(degree * is_unassigned)] >= min_samples
        and is_unassigned[hub]
    ):
        members = adjacency[:, hub] & is_unassigned
        vector_sum = unit_vectors[members].sum(axis=0)
        yield int(members.sum()), vector_sum / np.linalg.norm(vector_sum)
        degree -= adjacency[members].sum(axis=0)
        is_unassigned &= ~members
