"""Minimum s-t cut for a small graph in which each node is connected to the source or the sink."""

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest set of nodes on the source side of a minimum cut.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink. Edges
    `(u, v, capacity)` are undirected. Each breadth-first search pushes flow along all the shortest augmenting paths
    it finds. When none remain, the flow is maximal and the reachable nodes form the source side.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        reachable = [
            node for node, capacity in enumerate(terminal_residual) if capacity > 0
        ]
        parents: dict[int, int | None] = dict.fromkeys(reachable)
        sink_nodes = []
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (
                        sink_nodes if terminal_residual[neighbour] < 0 else reachable
                    ).append(neighbour)
        if not sink_nodes:
            return set(reachable)
        for end in sink_nodes:
            path, start = [], end
            while (parent := parents[start]) is not None:
                path.append((parent, start))
                start = parent
            flow = min(
                terminal_residual[start],
                -terminal_residual[end],
                *(residual[u][v] for u, v in path),
            )
            terminal_residual[start] -= flow
            terminal_residual[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
