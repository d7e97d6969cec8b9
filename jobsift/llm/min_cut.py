"""Minimum cut of a graph of items that belong to one of two sides."""

from __future__ import annotations


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Sides with the least total cost.

    An item on the wrong side of the sign of its gain costs the gain's size; an
    edge (i, j, weight) costs its weight if its ends are on different sides.
    True is the side that positive gains prefer; of equal cuts the one with the
    fewest items on that side is taken.

    Maximum flow by shortest paths in phases: breadth-first levels, then
    augmenting paths along them until none is left.
    """
    n = len(gains)
    if all(g > 0 for g in gains) or all(g <= 0 for g in gains):
        return [g > 0 for g in gains]
    supply, demand = [max(g, 0.0) for g in gains], [max(-g, 0.0) for g in gains]
    ends: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n)]  # edge k and k ^ 1 are the two directions
    for i, j, weight in edges:
        out[i].append(len(ends))
        out[j].append(len(ends) + 1)
        ends += [j, i]
        room += [weight, weight]
    tiny = 1e-9
    while True:
        level = [0 if s > tiny else -1 for s in supply]
        queue = [i for i in range(n) if not level[i]]
        for i in queue:
            for k in out[i]:
                if room[k] > tiny and level[ends[k]] < 0:
                    level[ends[k]] = level[i] + 1
                    queue.append(ends[k])
        if not any(demand[i] > tiny for i in queue):
            return [x >= 0 for x in level]
        tried = [0] * n
        for source in range(n):
            path: list[int] = []
            at = source
            while supply[source] > tiny:
                if demand[at] > tiny:
                    flow = min([supply[source], demand[at], *(room[k] for k in path)])
                    supply[source] -= flow
                    demand[at] -= flow
                    for k in path:
                        room[k] -= flow
                        room[k ^ 1] += flow
                    path, at = [], source
                    continue
                while tried[at] < len(out[at]):
                    k = out[at][tried[at]]
                    if room[k] > tiny and level[ends[k]] == level[at] + 1:
                        path.append(k)
                        at = ends[k]
                        break
                    tried[at] += 1
                else:
                    if not path:
                        break
                    at = ends[path.pop() ^ 1]
                    tried[at] += 1
