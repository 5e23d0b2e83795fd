"""Plan shard rebalancing as a minimum-cost flow from old shard sizes to new shard capacities."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# One cross-zone move costs less than two same-zone moves, so a minimum-cost flow never moves
# more bytes than necessary.
_MOVE_COST = 2
_CROSS_ZONE_COST = 1


class Transfer(NamedTuple):
    """An assignment of `size` bytes from the old shard `source` to the new shard `target`."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Assign each old shard's bytes to the new shards 0, 1, ..., minimizing the bytes moved.

    Ties are broken by the fewest cross-zone bytes. Bytes that do not move are represented as a
    transfer from a shard to itself. Moves are routed through one hub node per zone, so the network
    has a few arcs per shard instead of one per pair of shards.
    """
    total = sum(sizes.values())
    if total > sum(capacities) or min(capacities, default=0) < 0:
        raise ValueError(f"the capacities can't hold {total} bytes")
    zones = zones or {}
    network = _FlowNetwork()
    for zone in dict.fromkeys(map(zones.get, [*sizes, *range(len(capacities))])):
        network.connect(("zone", zone), "backbone", total, _CROSS_ZONE_COST)
        network.connect("backbone", ("zone", zone), total, 0)
    for shard, capacity in enumerate(capacities):
        network.connect(("old", shard), ("new", shard), capacity, 0)
        network.connect(("zone", zones.get(shard)), ("new", shard), capacity, 0)
        network.connect(("new", shard), "sink", capacity, 0)
    for shard, size in sizes.items():
        network.connect("source", ("old", shard), size, 0)
        network.connect(("old", shard), ("zone", zones.get(shard)), size, _MOVE_COST)
    return [
        Transfer(path[0].head[1], path[-2].head[1], size)
        for path, size in network.cheapest_flow("source", "sink")
    ]


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    is_forward: bool
    reverse: "_Arc" = field(init=False, repr=False)


class _FlowNetwork:
    def __init__(self) -> None:
        self.arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        forward = _Arc(head, capacity, cost, True)
        backward = _Arc(tail, 0, -cost, False)
        forward.reverse, backward.reverse = backward, forward
        self.arcs[tail].append(forward)
        self.arcs[head].append(backward)

    def cheapest_flow(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[_Arc], int]]:
        """Return a min-cost max-flow as (path, amount) pairs. The network cannot be reused after.

        Each phase pushes a blocking flow along all shortest paths, so the number of phases is
        roughly the number of distinct path costs.
        """
        while sink in (distance := self._distances(source)):
            admissible_arcs = {
                node: [
                    a
                    for a in self.arcs[node]
                    if distance.get(a.head) == (cost + a.cost, hops + 1)
                ]
                for node, (cost, hops) in distance.items()
            }
            _push_blocking_flow(admissible_arcs, source, sink)
        forward_arcs = {
            node: [arc for arc in arcs if arc.is_forward]
            for node, arcs in self.arcs.items()
        }
        for arcs in forward_arcs.values():
            for arc in arcs:
                arc.room = arc.reverse.room
        return _push_blocking_flow(forward_arcs, source, sink)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) to each node in the residual graph, using Bellman-Ford."""
        distance = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distance[node := queue.popleft()]
            for arc in self.arcs[node]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distance or new_distance < distance[arc.head]
                ):
                    distance[arc.head] = new_distance
                    queue.append(arc.head)
        return distance


def _push_blocking_flow(
    dag: Mapping[Hashable, list[_Arc]], source: Hashable, sink: Hashable
) -> list[tuple[list[_Arc], int]]:
    """Push flow through `dag` until every source-to-sink path contains a saturated arc."""
    remaining_arcs = defaultdict(
        deque, {node: deque(arcs) for node, arcs in dag.items()}
    )
    path_flows, path = [], []
    while remaining_arcs[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
                arc.reverse.room += bottleneck
            path_flows.append((path, bottleneck))
            path = []
        elif not remaining_arcs[node]:
            remaining_arcs[path.pop().reverse.head].popleft()
        elif remaining_arcs[node][0].room:
            path.append(remaining_arcs[node][0])
        else:
            remaining_arcs[node].popleft()
    return path_flows
