"""Two-label choices with the least total cost, by maximum flow."""

from __future__ import annotations

from collections import defaultdict, deque

Edges = list[tuple[int, int, float]]


def best_labels(gains: list[float], edges: Edges) -> list[bool]:
    """For each node whether it is chosen.

    ``gains[i]`` is what choosing node i is worth (less than 0: what it costs),
    and each edge ``(i, j, weight)`` costs its weight if just one end is chosen.
    """
    around: list[dict[int, float]] = [defaultdict(float) for _ in gains]
    for i, j, weight in edges:
        if i != j:
            around[i][j] += weight
            around[j][i] += weight
    gains, labels = list(gains), [None] * len(gains)
    # A node that outweighs all its edges is decided, and so counts for its neighbours.
    waiting = deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if labels[i] is None and abs(gains[i]) >= sum(around[i].values()):
            labels[i] = gains[i] > 0
            for j, weight in around[i].items():
                gains[j] += weight if labels[i] else -weight
                del around[j][i]
                waiting.append(j)
            around[i] = {}
    open_nodes = [i for i, label in enumerate(labels) if label is None]
    if open_nodes:
        chosen = source_side(gains, around, open_nodes)
        for i in open_nodes:
            labels[i] = i in chosen
    return labels


def source_side(gains: list[float], around: list[dict[int, float]], nodes: list[int]) -> set[int]:
    """Nodes that the source still reaches once no more can flow from it to the sink."""
    source, sink, least = -1, -2, 1e-9
    capacity: dict[int, dict[int, float]] = {i: dict(around[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        capacity[source][i], capacity[i][source] = max(gains[i], 0.0), 0.0
        capacity[i][sink], capacity[sink][i] = max(-gains[i], 0.0), 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in capacity[i].items():
                if free > least and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return level.keys() - {source}
        # Fill the shortest paths; a neighbour that leads nowhere is not tried again.
        untried = {i: list(capacity[i]) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path, path[1:]))
                flow = min(capacity[i][j] for i, j in steps)
                for i, j in steps:
                    capacity[i][j] -= flow
                    capacity[j][i] += flow
                path = [source]
            elif untried[i]:
                j = untried[i][-1]
                if capacity[i][j] > least and level.get(j) == level[i] + 1:
                    path.append(j)
                else:
                    untried[i].pop()
            else:
                path.pop()
                if path:
                    untried[path[-1]].pop()
