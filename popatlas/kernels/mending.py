"""Topology repair for the ways of a single relation, using only their end nodes."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np


class Step(NamedTuple):
    """A way as a directed edge from node ``start`` to node ``end``."""

    way_id: int
    start: int
    end: int

    def back(self) -> "Step":
        return Step(self.way_id, self.end, self.start)


def find_surplus_ways(ways: list[Step]) -> tuple[list[int], list[int]]:
    """Return the ids of the ways to drop and the nodes that still have odd degree afterwards.

    At each junction of odd degree (three or more), drop the shortest path to a dangling end or, if there
    is none, the shortest path to another such junction.
    """
    adjacency, dropped_ids = defaultdict(list), []
    for way in ways:
        adjacency[way.start].append(way)
        adjacency[way.end].append(way.back())

    def trace_path(step: Step) -> list[Step]:
        path = [step]
        while len(next_steps := adjacency[path[-1].end]) == 2:
            path.append(
                next(other for other in next_steps if other.way_id != path[-1].way_id)
            )
        return path

    for junction, outgoing in adjacency.items():
        if len(outgoing) < 3 or len(outgoing) % 2 == 0:
            continue
        paths = [
            p
            for p in map(trace_path, outgoing)
            if p[-1].end != junction and len(adjacency[p[-1].end]) % 2
        ]
        for step in min(
            paths,
            key=lambda path: (len(adjacency[path[-1].end]), len(path)),
            default=[],
        ):
            adjacency[step.start].remove(step)
            adjacency[step.end].remove(step.back())
            dropped_ids.append(step.way_id)
    return dropped_ids, [
        node for node, outgoing in adjacency.items() if len(outgoing) % 2
    ]


def match_mutual_nearest(points: np.ndarray) -> list[tuple[int, int]]:
    """Pair an even number of points by repeatedly matching mutual nearest neighbours."""
    unmatched = np.ones(len(points), bool)
    chain = []
    pairs = []
    while unmatched.any():
        chain = chain or [int(unmatched.argmax())]
        distance = np.where(unmatched, np.abs(points - points[chain[-1]]), np.inf)
        distance[chain[-1]] = np.inf
        if len(chain) > 1 and distance[chain[-2]] <= distance.min():
            pairs.append((chain.pop(), chain.pop()))
            unmatched[list(pairs[-1])] = False
        else:
            chain.append(int(distance.argmin()))
    return pairs
