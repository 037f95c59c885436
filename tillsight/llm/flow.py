"""Minimum-cost flow on a small network, such as one with a node per shard."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge that carries up to ``capacity`` units of flow at ``cost`` per unit."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def find_min_cost_paths(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> Iterator[tuple[list[Hashable], int]]:
    """Decompose a min-cost max flow into (path, amount) pairs. Cycles must have positive cost."""
    flows = _min_cost_flow(arcs, source, sink)
    active_arcs = defaultdict(list)
    for arc_id, arc in enumerate(arcs):
        if flows[arc_id]:
            active_arcs[arc.tail].append(arc_id)
    while active_arcs[source]:
        path = [active_arcs[source][-1]]
        while arcs[path[-1]].head != sink:
            path.append(active_arcs[arcs[path[-1]].head][-1])
        amount = min(flows[arc_id] for arc_id in path)
        for arc_id in path:
            flows[arc_id] -= amount
            if not flows[arc_id]:
                active_arcs[arcs[arc_id].tail].pop()
        yield [source, *(arcs[arc_id].head for arc_id in path)], amount


def _min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc. Each phase saturates all shortest augmenting paths."""
    # In the residual graph, edge 2n is the forward edge of arc n and edge 2n + 1 is its reverse.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    out_edges = defaultdict(list)
    for edge in range(len(heads)):
        out_edges[heads[edge ^ 1]].append(edge)

    def distance_via(edge: int) -> tuple[int, int]:
        cost, hops = distances[heads[edge ^ 1]]
        return cost + costs[edge], hops + 1

    def augment(node: Hashable, limit: float) -> int:
        if node == sink:
            return limit
        while admissible_edges[node]:
            edge = admissible_edges[node][-1]
            if residual[edge] and (
                pushed := augment(heads[edge], min(limit, residual[edge]))
            ):
                residual[edge] -= pushed
                residual[edge ^ 1] += pushed
                return pushed
            admissible_edges[node].pop()
        return 0

    while True:
        distances, queue = {source: (0, 0)}, deque([source])
        while queue:
            for edge in out_edges[queue.popleft()]:
                if residual[edge] and distance_via(edge) < distances.get(
                    heads[edge], (math.inf, 0)
                ):
                    distances[heads[edge]] = distance_via(edge)
                    queue.append(heads[edge])
        if sink not in distances:
            return residual[1::2]
        admissible_edges = {
            node: [
                edge
                for edge in out_edges[node]
                if distances.get(heads[edge]) == distance_via(edge)
            ]
            for node in distances
        }
        while augment(source, math.inf):
            pass
