"""Two-way labelling of a small graph by minimum cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

#: Capacities are whole numbers in these units, so that every augmentation makes progress.
UNIT = 1000


def labels(costs: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """The labelling of least cost: a node pays ``abs(cost)`` for a label against its sign, an edge its weight if its ends differ.

    A node whose own cost outweighs all its edges is labelled at once and passes its edges
    on as costs of its neighbours, which is exact and settles most graphs. Maximum flow
    decides the rest. Of labellings that cost the same, the one with more true labels wins.
    """
    own = [round(c * UNIT) for c in costs]
    near: list[dict[int, int]] = [{} for _ in own]
    for a, b, weight in edges:
        if a != b and (w := round(weight * UNIT)) > 0:
            near[a][b] = near[b][a] = near[a].get(b, 0) + w
    out: list[bool | None] = [None] * len(own)
    queue = deque(range(len(own)))
    while queue:
        i = queue.popleft()
        bound = sum(near[i].values())
        if out[i] is None and (own[i] >= bound or -own[i] > bound):
            out[i] = own[i] >= bound
            for j, w in near[i].items():
                del near[j][i]
                own[j] += w if out[i] else -w
                queue.append(j)
            near[i] = {}
    if None in out:
        reached = _sink_side(own, near, [i for i, label in enumerate(out) if label is None])
        out = [i not in reached if label is None else label for i, label in enumerate(out)]
    return out


def _sink_side(own: list[int], near: list[dict[int, int]], nodes: list[int]) -> set[int]:
    """Nodes that can still reach the sink after a maximum flow, found by shortest augmenting paths.

    A positive ``own`` is capacity from the source, a negative one capacity to the sink.
    """
    while True:
        level = {i: 0 for i in nodes if own[i] < 0}
        queue = deque(level)
        while queue:  # distances to the sink along residual edges
            j = queue.popleft()
            for i in near[j]:
                if i not in level and near[i][j] > 0:
                    level[i] = level[j] + 1
                    queue.append(i)
        sources = [i for i in nodes if own[i] > 0 and i in level]
        if not sources:
            return set(level)
        following = {i: iter(list(near[i])) for i in level}
        for source in sources:
            path = [source]
            while path and own[source] > 0:
                i = path[-1]
                if own[i] < 0:
                    flow = min(own[source], -own[i], *[near[a][b] for a, b in zip(path, path[1:], strict=False)])
                    own[source] -= flow
                    own[i] += flow
                    for a, b in zip(path, path[1:], strict=False):
                        near[a][b] -= flow
                        near[b][a] += flow
                    path = [source]
                    following.update({k: iter(list(near[k])) for k in path})
                    continue
                for j in following[i]:
                    if near[i][j] > 0 and level.get(j, -1) == level[i] - 1:
                        path.append(j)
                        break
                else:
                    path.pop()
