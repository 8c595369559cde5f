"""Harmonic interpolation on a graph: impute missing values so that each is the mean of its neighbours' values.

Each connected component (patch) of unknown nodes forms an independent linear system, solved with the conjugate
gradient method: within a single task for components of bounded size, and with iterative joins for larger ones.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popatlas.functions.sql import double
from popatlas.operators.batches import map_batches
from popatlas.operators.graph import (
    MAX_EDGES_PER_TASK,
    symmetrise_edges,
    with_component_id,
)
from popatlas.operators.grouping import aggregate
from popatlas.runtime import stage, stage_and_count

# The solver stops when the squared residual norm falls to this fraction of its initial value.
CONVERGENCE_TOLERANCE = 1e-22


def interpolate_harmonic(
    values: DataFrame, edges: DataFrame, patch_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """For each ``node`` with a null value, return the interpolated ``value`` and ``hops`` to the nearest known node.

    ``edges`` lists each undirected edge ``a``-``b`` once. Both results are null if no known node is reachable.
    """
    unknown_nodes = values.filter("value IS NULL").select("node")
    # One row per unknown node a and neighbour b, with the value of b.
    terms = stage(
        symmetrise_edges(edges)
        .join(unknown_nodes.toDF("a"), "a", "semi")
        .join(values.toDF("b", "value"), "b")
    )
    terms = stage(
        with_component_id(terms, "a", terms.filter("value IS NULL AND a < b"), "patch")
    )
    component_stats = aggregate(
        terms,
        ["patch"],
        f"count(*) > {patch_links} AS large",
        "count(value) AS n_known",
    )
    components, n_large = stage_and_count(
        component_stats.filter("n_known > 0"), "large"
    )

    small_component_terms = terms.join(components.filter("NOT large"), "patch", "semi")
    grouped_terms = aggregate(
        small_component_terms, ["patch"], "collect_list(struct(a, b, value)) AS terms"
    )
    solved = map_batches(
        grouped_terms,
        _solve_in_task,
        grouped_terms.columns,
        "node bigint, hops int, value double",
    )
    if n_large:
        large_component_terms = stage(
            terms.join(components.filter("large"), "patch", "semi")
        )
        solved = solved.unionByName(
            _compute_hops_distributed(large_component_terms).join(
                _solve_distributed(large_component_terms), "node"
            )
        )
    return unknown_nodes.join(solved, "node", "left")


def _solve_in_task(batch):
    a, b, neighbour_values = (
        column.to_numpy(zero_copy_only=False)
        for column in batch["terms"].flatten().flatten()
    )
    nodes, equation_idx, degree = np.unique(a, return_inverse=True, return_counts=True)
    is_known = ~np.isnan(neighbour_values)
    src = equation_idx[~is_known]
    dst = np.searchsorted(nodes, b[~is_known])

    hops = np.zeros(len(nodes), np.int32)
    hops[equation_idx[is_known]] = 1
    while not hops.all():
        hops[src[(hops[src] == 0) & (hops[dst] > 0)]] = hops.max() + 1

    solution = np.zeros(len(nodes))
    residual = np.bincount(
        equation_idx[is_known], neighbour_values[is_known], len(nodes)
    )
    direction = residual / degree
    error = initial_error = residual @ direction
    while error > CONVERGENCE_TOLERANCE * initial_error:
        matvec = degree * direction - np.bincount(src, direction[dst], len(nodes))
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / degree), error
        direction = residual / degree + error / previous_error * direction
    yield pa.record_batch({"node": nodes, "hops": hops, "value": solution})


def _solve_distributed(terms: DataFrame) -> DataFrame:
    """Run the conjugate gradient solver on DataFrames. Each iteration stages the state once and collects four sums."""
    edges = terms.filter("value IS NULL").selectExpr("a", "b AS node")
    state = aggregate(
        terms,
        ["a AS node"],
        "count(*) AS degree",
        "coalesce(sum(value), 0D) AS residual",
    )
    state = state.selectExpr("*", "0D AS value", "residual / degree AS direction")
    initial_error = None
    while True:
        neighbour_sums = aggregate(
            edges.join(state, "node"), ["a AS node"], "sum(direction) AS inflow"
        )
        matvec_expr = "degree * direction - coalesce(inflow, 0D) AS effect"
        state = stage(
            state.join(neighbour_sums, "node", "left").selectExpr("*", matvec_expr)
        )
        error, curvature, cross_term, matvec_norm_sq = state.selectExpr(
            "sum(residual * residual / degree)",
            "sum(direction * effect)",
            "sum(residual * effect / degree)",
            "sum(effect * effect / degree)",
        ).first()
        initial_error = initial_error or error
        if error <= CONVERGENCE_TOLERANCE * initial_error:
            return state.select("node", "value")

        step_size = error / curvature
        next_error = max(
            error - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq, 0
        )
        residual_expr = f"(residual - {double(step_size)} * effect)"
        state = state.selectExpr(
            "node",
            "degree",
            f"value + {double(step_size)} * direction AS value",
            f"{residual_expr} AS residual",
            f"{residual_expr} / degree + {double(next_error / error)} * direction AS direction",
        )


def _compute_hops_distributed(terms: DataFrame) -> DataFrame:
    edges = terms.filter("value IS NULL").selectExpr("a", "b AS node")
    state = aggregate(terms, ["a AS node"], "if(count(value) > 0, 1, NULL) AS hops")
    for distance in count(1):
        state, n_unvisited = stage_and_count(state, "hops IS NULL")
        if not n_unvisited:
            return state
        frontier_edges = edges.join(state.filter(f"hops = {distance}"), "node")
        neighbour_hops = aggregate(
            frontier_edges, ["a AS node"], "min(hops) + 1 AS further"
        )
        state = state.join(neighbour_hops, "node", "left").selectExpr(
            "node", "coalesce(hops, further) AS hops"
        )
