"""Graph algorithms on edge-list DataFrames. Every iteration is staged to shared scratch storage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popatlas.kernels.chains import label_components
from popatlas.operators.grouping import aggregate
from popatlas.runtime import stage, stage_and_count

# Graphs with at most this many edges (about 3 MB) are processed in a single task.
MAX_EDGES_PER_TASK = 200_000


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with ``component``, the lowest node id in its component.

    While the graph has more than ``task_links`` edges, each node is contracted into the neighbour with the
    lowest hash. This shrinks the graph by a constant factor per iteration regardless of topology (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The contracted graph is labelled in a
    single task, and the labels are propagated back to the original nodes.
    """
    edges, n_edges = stage_and_count(edges.select("a", "b").filter("a != b"))
    contractions = []
    while n_edges > task_links:
        candidates = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, choice)"
        )
        representatives = stage(
            aggregate(
                candidates,
                ["node"],
                f"min_by(choice, xxhash64({len(contractions)}, choice)) AS leader",
            )
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(
                    representatives.withColumnRenamed("node", endpoint), endpoint
                )
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, n_edges = stage_and_count(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        contractions.append(representatives)

    labels = edges.repartition(1).mapInArrow(
        _label_components_in_task, "node bigint, component bigint"
    )
    if not contractions:
        return labels
    for representatives in reversed(contractions):
        propagated = representatives.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = stage(
            propagated.selectExpr("node", "coalesce(component, leader) AS component")
        )
    min_node_ids = stage(aggregate(labels, ["component"], "min(node) AS lowest"))
    return labels.join(min_node_ids, "component").selectExpr(
        "node", "lowest AS component"
    )


def with_component_id(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the lowest id in the component of ``node_col``; isolated nodes get their own id."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").selectExpr(
        "* EXCEPT (component)", f"coalesce(component, {node_col}) AS {output_col}"
    )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair ``a``, ``b`` connected by a directed path, with the shortest path length as ``depth``.

    Each iteration doubles the maximum depth. Any shortest path longer than the current maximum starts with a
    shortest path of exactly that length, so only those paths need to be extended.
    """
    max_depth = 1
    paths, n_frontier = stage_and_count(
        edges.selectExpr("a", "b", "1 AS depth").distinct()
    )
    while n_frontier:
        frontier = paths.filter(f"depth = {max_depth}").selectExpr("a", "b AS via")
        extended = frontier.join(paths.withColumnRenamed("a", "via"), "via").selectExpr(
            "a", "b", f"depth + {max_depth}"
        )
        max_depth *= 2
        paths, n_frontier = stage_and_count(
            aggregate(paths.union(extended), ["a", "b"], "min(depth) AS depth"),
            f"depth = {max_depth}",
        )
    return paths


def _label_components_in_task(batches):
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoint_idx = np.unique(
            np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    label_components(*endpoint_idx.reshape(2, -1), len(nodes))
                ],
            }
        )
