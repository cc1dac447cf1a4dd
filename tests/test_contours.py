"""Contour lines against walking along the sides of one raster."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.grid import Grid, Palette
from tessera.operators.contours import contour_lines

SMALL = Grid(n=9, s=8, t=4)
STEPS = [(1, 0), (0, 1), (-1, 0), (0, -1)]


def walk(world: np.ndarray, levels) -> list[tuple]:
    """Follow every line side by side: at each corner try a right turn, then straight on, then left."""
    found = []
    for level in levels:
        above = np.pad(world > level, 1)
        sides = set()
        for y, x in np.argwhere(above):
            for d, (near, start) in enumerate([((y - 1, x), (x, y)), ((y, x + 1), (x + 1, y)), ((y + 1, x), (x + 1, y + 1)), ((y, x - 1), (x, y + 1))]):
                if not above[near]:
                    sides.add((start[0] - 1, start[1] - 1, d))
        while sides:
            x, y, d = min(sides, key=lambda s: (s[1], s[0], s[2]))
            corners = []
            while (x, y, d) in sides:
                sides.discard((x, y, d))
                x, y = x + STEPS[d][0], y + STEPS[d][1]
                for turn in (1, 0, 3):
                    ahead = (d + turn) % 4
                    if (x, y, ahead) in sides:
                        break
                else:
                    ahead = None  # back at the start
                if ahead != d:
                    corners.append((int(x), int(y)))
                d = d if ahead is None else ahead
            corners = corners[-1:] + corners[:-1]
            found += [(level, *corners[0], k, *c) for k, c in enumerate(corners)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["noise", "steps", "hill", "sea"])
def test_lines_equal_a_walk_along_the_sides(spark, kind):
    rng = np.random.default_rng(8)
    y, x = np.mgrid[:24, :32]
    world = {
        "noise": np.where(rng.random((24, 32)) < 0.5, 0, 300),
        "steps": rng.choice([-5, 0, 1, 200, 201, 700, 9000], (24, 32)),
        "hill": (4000 - 25 * (x - 15) ** 2 - 40 * (y - 9) ** 2).clip(-9),
        "sea": np.zeros((24, 32), int),
    }[kind]
    tiles = [(i, j, world[j * 8 : j * 8 + 8, i * 8 : i * 8 + 8].astype("<i2").tobytes()) for i in range(4) for j in range(3)]
    found = contour_lines(spark.createDataFrame(tiles, "x int, y int, heights binary"), SMALL)
    assert sorted(tuple(r) for r in found.collect()) == walk(world, [0, *Palette().bounds])
