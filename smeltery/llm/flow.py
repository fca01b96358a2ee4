"""Plan shard rebalancing transfers with a minimum-cost flow solver."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from shard ``source`` to shard ``target``."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    sites: Mapping[int, Hashable] | None = None,
    remote_cost: int = 4,
) -> list[Transfer]:
    """Return the minimum-cost transfers that bring every shard within its capacity.

    ``sizes`` holds the current shard sizes. Shards with no entry in ``capacities`` are drained. The
    cost per byte is 0 if it is not moved, 1 within a site, and ``remote_cost`` across sites.
    Without ``sites``, the plan minimizes the bytes moved. Flow is routed through hub nodes, so the
    network grows linearly rather than quadratically with the number of shards.
    """
    total_bytes = sum(sizes.values())
    sites = sites or {}
    network = FlowNetwork()
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit into a capacity of {sum(capacities)}"
        )
    for shard, size in sorted(sizes.items()):
        network.connect("source", ("old", shard), size, 0)
        network.connect(("old", shard), ("new", shard), size, 0)
        network.connect(("old", shard), ("hub", sites.get(shard)), size, 1)
    for shard, capacity in enumerate(capacities):
        network.connect(("hub", sites.get(shard)), ("new", shard), capacity, 0)
        network.connect(("new", shard), "sink", capacity, 0)
    for site in dict.fromkeys([None, *sites.values()]):
        network.connect(("hub", site), "backbone", total_bytes, remote_cost - 1)
        network.connect("backbone", ("hub", site), total_bytes, 0)
    network.saturate("source", "sink")
    routes = (
        (path[1][1], path[-2][1], size)
        for path, size in network.paths("source", "sink")
    )
    return [Transfer(*route) for route in routes if route[0] != route[1]]


@dataclass(eq=False)
class _Edge:
    head: Hashable
    capacity: int
    cost: int
    flow: int = 0
    twin: _Edge = field(init=False, repr=False)


class FlowNetwork:
    """A directed graph whose edges have capacities and non-negative costs."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Edge]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        """Add an edge and its reverse residual edge, which allows flow to be cancelled."""
        edge = _Edge(head, capacity, cost)
        reverse_edge = _Edge(tail, 0, -cost)
        edge.twin, reverse_edge.twin = reverse_edge, edge
        self._arcs[tail].append(edge)
        self._arcs[head].append(reverse_edge)

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow using successive shortest paths.

        Each iteration saturates all minimum-cost paths that have the fewest hops.
        """
        while sink in (distances := self._distances(source)):
            admissible_edges = {
                node: deque(
                    edge
                    for edge in self._arcs[node]
                    if distances.get(edge.head) == (cost + edge.cost, hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            for path, amount in _find_augmenting_paths(
                admissible_edges, source, sink, lambda edge: edge.capacity - edge.flow
            ):
                for edge in path:
                    edge.flow += amount
                    edge.twin.flow -= amount

    def paths(
        self, source: Hashable, sink: Hashable
    ) -> Iterator[tuple[list[Hashable], int]]:
        """Decompose the flow into paths, yielding the nodes and flow amount of each."""
        remaining_flow = {
            edge: edge.flow for edges in self._arcs.values() for edge in edges
        }
        adjacency = {node: deque(edges) for node, edges in self._arcs.items()}
        for path, amount in _find_augmenting_paths(
            adjacency, source, sink, remaining_flow.get
        ):
            for edge in path:
                remaining_flow[edge] -= amount
            yield [source, *(edge.head for edge in path)], amount

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) to each node in the residual graph, by Bellman-Ford."""
        distances = {source: (0, 0)}
        changed = {source: None}
        while changed:
            frontier, changed = changed, {}
            for node in frontier:
                cost, hops = distances[node]
                for edge in self._arcs[node]:
                    new_distance = (cost + edge.cost, hops + 1)
                    if edge.flow < edge.capacity and new_distance < distances.get(
                        edge.head, (math.inf, 0)
                    ):
                        distances[edge.head], changed[edge.head] = new_distance, None
        return distances


def _find_augmenting_paths(
    adjacency: Mapping[Hashable, deque[_Edge]],
    source: Hashable,
    sink: Hashable,
    residual_capacity: Callable[[_Edge], int],
) -> Iterator[tuple[list[_Edge], int]]:
    """Yield source-to-sink paths in an acyclic graph, each with its bottleneck capacity.

    The caller must consume that capacity before requesting the next path.
    """
    path: list[_Edge] = []
    while adjacency.get(source):
        node = path[-1].head if path else source
        if node == sink:
            yield path, min(map(residual_capacity, path))
            path = []
        elif not adjacency[node]:
            adjacency[path.pop().twin.head].popleft()
        elif residual_capacity(adjacency[node][0]) > 0:
            path.append(adjacency[node][0])
        else:
            adjacency[node].popleft()
