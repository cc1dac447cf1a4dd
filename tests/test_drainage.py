"""Drainage basins against a spanning tree over one raster, link by link."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.grid import Grid
from tessera.operators.drainage import drainage_basins

SMALL = Grid(n=9, s=8, t=4)


def by_hand(world: np.ndarray) -> list[tuple]:
    """Take links from the lowest up unless they close a circle, then follow the tree from the sea."""
    world = np.pad(world, 1).clip(0)
    links = []
    for y in range(len(world)):
        for x in range(len(world[0])):
            for j, i in ((y, x + 1), (y + 1, x - 1), (y + 1, x), (y + 1, x + 1)):
                if j < len(world) and 0 <= i < len(world[0]) and max(world[y, x], world[j, i]) > 0:
                    high, low = max(world[y, x], world[j, i]), min(world[y, x], world[j, i])
                    links.append((high, low, y, x, j, i))
    group, tree = {}, {}

    def top(node):
        while group.get(node, node) != node:
            node = group[node]
        return node

    for _, _, y, x, j, i in sorted(links):
        a, b = ((y, x) if world[y, x] else "sea"), ((j, i) if world[j, i] else "sea")
        if top(a) != top(b):
            group[top(a)] = top(b)
            tree.setdefault(a, []).append(b)
            tree.setdefault(b, []).append(a)
    found = []
    for mouth in tree.get("sea", []):
        todo, seen = [mouth], {"sea", mouth}
        while todo:
            near = [n for n in tree[todo.pop()] if n not in seen]
            seen.update(near)
            todo += near
        land = seen - {"sea"}
        found.append((mouth[1] - 1, mouth[0] - 1, len(land), int(max(world[p] for p in land))))
    return sorted(found)


@pytest.mark.parametrize("kind", ["noise", "bowl", "flat", "islands", "sea"])
def test_basins_equal_a_spanning_tree(spark, kind):
    rng = np.random.default_rng(9)
    y, x = np.mgrid[:24, :32]
    world = {
        "noise": rng.integers(1, 3000, (24, 32)),
        "bowl": 50 + (x - 16) ** 2 + (y - 12) ** 2 + rng.integers(0, 9, (24, 32)),  # drains over its rim, across all tiles
        "flat": np.full((24, 32), 7),
        "islands": np.where(rng.random((24, 32)) < 0.4, 0, rng.integers(1, 6, (24, 32))),
        "sea": np.zeros((24, 32), int),
    }[kind]
    tiles = [(i, j, world[j * 8 : j * 8 + 8, i * 8 : i * 8 + 8].astype("<i2").tobytes()) for i in range(4) for j in range(3)]
    found = sorted(tuple(r) for r in drainage_basins(spark.createDataFrame(tiles, "x int, y int, heights binary"), SMALL).collect())
    want = by_hand(world)
    assert Counter(found) == Counter(want)
    assert sum(r[2] for r in found) == (world > 0).sum()
