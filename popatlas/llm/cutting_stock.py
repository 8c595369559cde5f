"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961)."""

import numpy as np

PRICING_ROUNDS_PER_SIZE = 20

_EPSILON = 1e-9


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, via unbounded knapsack. Sizes must be ascending."""
    value = np.zeros(capacity + 1)
    pattern = np.zeros((capacity + 1, len(sizes)))
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidates = value[space - sizes[:n_fitting]] + prices[:n_fitting]
            if candidates[best := candidates.argmax()] > 0:
                value[space], pattern[space] = (
                    candidates[best],
                    pattern[space - sizes[best]],
                )
                pattern[space, best] += 1
    return pattern[capacity - sizes] + np.eye(len(sizes))


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 1e-4,
    slack: float = 0.25,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, minimising total pattern usage. Return patterns, one per row, and fractional counts.

    Uses the revised simplex method with a knapsack pricing subproblem. Stops when no column improves the objective,
    or when it is within a relative ``gap`` or an absolute ``slack`` (in patterns) of a proven lower bound.
    """
    # Perturb the demand to break ties in the ratio test, which prevents cycling.
    demand = demand + 1e-5 * (1 + np.random.default_rng(0).random(len(sizes)))
    patterns, basis_inv, counts = _build_initial_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    # Every basis is feasible, so the last one is still valid if rounding errors stall convergence.
    for _ in range(PRICING_ROUNDS_PER_SIZE * len(sizes)):
        if counts.sum() - lower_bound <= max(gap * lower_bound, slack):
            break
        prices = basis_inv.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity)
        if (max_value := (columns @ prices).max()) <= 1 + _EPSILON:
            break
        lower_bound = max(lower_bound, counts.sum() / max_value)
        for _ in sizes:
            gains = columns @ prices - 1
            if gains[entering := gains.argmax()] <= (max_value - 1) / 4:
                break
            nonzero = np.flatnonzero(columns[entering])
            direction = basis_inv[:, nonzero] @ columns[entering, nonzero]
            leaving = np.divide(
                counts,
                direction,
                out=np.full(len(counts), np.inf),
                where=direction > _EPSILON,
            ).argmin()
            _pivot(basis_inv, direction, leaving)
            step = counts[leaving] / direction[leaving]
            counts = np.maximum(counts - step * direction, 0)
            prices = prices - gains[entering] * basis_inv[leaving]
            counts[leaving], patterns[leaving] = step, columns[entering]
    return patterns.astype(np.int64), counts


def whole_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, integer count) pairs that meet the demand exactly.

    Rounds the LP solution down, then rounds up the patterns with the largest fractional counts, largest item first,
    substituting other sizes for exhausted ones. Repeats on the residual demand.
    """
    remaining, plan = demand.copy(), []
    while len(active := np.flatnonzero(remaining)):
        patterns = np.zeros((len(active), len(sizes)), np.int64)
        patterns[:, active], counts = solve_relaxation(
            sizes[active], remaining[active], capacity
        )
        for index in np.flatnonzero(counts >= 1):
            nonzero = np.flatnonzero(patterns[index])
            if int_count := int(
                min(
                    counts[index],
                    (remaining[nonzero] // patterns[index, nonzero]).min(),
                )
            ):
                plan.append((patterns[index], int_count))
                remaining, counts[index] = (
                    remaining - int_count * patterns[index],
                    counts[index] - int_count,
                )
        for pattern in sorted(
            patterns[counts >= min(0.7, counts.max())],
            key=lambda pattern: -np.flatnonzero(pattern)[-1],
        ):
            if (
                pattern := _fill_pattern(
                    np.minimum(pattern, remaining), sizes, remaining, capacity
                )
            ).any():
                plan.append((pattern, 1))
                remaining = remaining - pattern
    return plan


def _fill_pattern(
    pattern: np.ndarray, sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    while len(
        fitting := np.flatnonzero(
            (pattern < remaining) & (sizes <= capacity - pattern @ sizes)
        )
    ):
        pattern[fitting[-1]] += 1
    return pattern


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a feasible basis greedily. Each pattern exhausts one size, so the patterns are linearly independent.

    The inverse is built by pivoting because OpenBLAS's inversion can deadlock after a fork, e.g. to start Spark.
    """
    patterns = np.eye(len(sizes))
    basis_inv = np.eye(len(sizes))
    counts = np.zeros(len(sizes))
    remaining = demand.copy()
    for _ in sizes:
        pattern, space = np.zeros(len(sizes)), capacity
        while len(
            fitting := np.flatnonzero(
                (remaining >= 0) & (pattern == 0) & (sizes <= space)
            )
        ):
            largest = fitting[-1]
            pattern[largest] = min(
                space // sizes[largest], max(1, int(demand[largest]))
            )
            space -= pattern[largest] * sizes[largest]
        nonzero = np.flatnonzero(pattern)
        limiting = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        patterns[limiting], counts[limiting] = (
            pattern,
            remaining[limiting] / pattern[limiting],
        )
        _pivot(basis_inv, basis_inv[:, nonzero] @ pattern[nonzero], limiting)
        remaining[nonzero] = np.maximum(
            remaining[nonzero] - counts[limiting] * pattern[nonzero], 0
        )
        remaining[limiting] = -1
    return patterns, basis_inv, counts


def _pivot(basis_inv: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    pivot_row = basis_inv[leaving] / direction[leaving]
    nonzero = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
    basis_inv[nonzero] -= np.outer(direction[nonzero], pivot_row)
    basis_inv[leaving] = pivot_row
