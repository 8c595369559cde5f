"""Binary labelling by a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total ``gains`` minus the capacity of the cut edges.

    A positive gain is the capacity from the source, and a negative gain is the capacity to the sink. Flow is
    pushed along shortest augmenting paths. A node with no residual path to the sink can never regain one, so it
    is assigned to the source side and skipped in later searches.
    """
    excess = list(gains)
    on_source_side = [False] * len(gains)
    residual = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(gains)):
        while excess[start] > 0 and not on_source_side[start]:
            parent, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_path(start, node, parent, excess, residual)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parent
                        and not on_source_side[neighbour]
                    ):
                        parent[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment_path(
    start: int,
    end: int,
    parent: dict[int, int],
    excess: list[int],
    residual: list[dict],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parent[node], node))
        node = parent[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
