"""Land masses against a flood fill over one raster."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.functions.regions import label_regions
from tessera.grid import Grid
from tessera.operators.landmasses import land_masses

SMALL = Grid(n=9, s=8, t=4)


def flood(world: np.ndarray) -> list[tuple]:
    """Every land mass by walking from pixel to pixel."""
    left, found = {tuple(p) for p in np.argwhere(world > 0)}, []
    while left:
        todo, seen = [min(left)], set()
        left.discard(todo[0])
        while todo:
            y, x = todo.pop()
            seen.add((y, x))
            for p in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                if p in left:
                    left.discard(p)
                    todo.append(p)
        (gy, gx), high = min(seen), max(world[p] for p in seen)
        py, px = min(p for p in seen if world[p] == high)
        found.append((gx, gy, len(seen), int(high), px, py))
    return sorted(found)


def cut(world: np.ndarray, s: int) -> list[tuple]:
    rows, cols = world.shape[0] // s, world.shape[1] // s
    return [(x, y, world[y * s : y * s + s, x * s : x * s + s].astype("<i2").tobytes()) for y in range(rows) for x in range(cols)]


def worlds():
    rng = np.random.default_rng(4)
    for share in (0.3, 0.6, 0.9):
        yield np.where(rng.random((32, 40)) < share, rng.integers(1, 6, (32, 40)), -rng.integers(0, 2, (32, 40)))
    spiral = np.zeros((32, 40), int)  # one thin land mass that winds through all tiles
    for k in range(0, 16, 4):
        spiral[k, k : 40 - k] = spiral[31 - k, k : 40 - k] = spiral[k : 32 - k, 39 - k] = 7
        spiral[k + 2 if k else 0 : 32 - k, k] = 7
    yield spiral
    yield np.zeros((8, 8), int)


@pytest.mark.parametrize("world", list(worlds()))
def test_land_masses_equal_a_flood_fill(spark, world):
    tiles = spark.createDataFrame(cut(world, SMALL.s), "x int, y int, heights binary").repartition(3)
    assert sorted(tuple(r) for r in land_masses(tiles, SMALL).collect()) == flood(world)


def test_missing_tiles_are_sea(spark):
    world = np.full((24, 24), 5)
    tiles = [t for t in cut(world, SMALL.s) if t[:2] in {(0, 0), (1, 1), (2, 1)}]
    found = land_masses(spark.createDataFrame(tiles, "x int, y int, heights binary"), SMALL).collect()
    assert sorted((r.gx, r.gy, r.n_pixels) for r in found) == [(0, 0, 64), (8, 8, 128)]


def test_regions_are_numbered_in_reading_order():
    land = np.array([[0, 1, 0, 1], [1, 0, 0, 1], [1, 1, 1, 1], [0, 0, 0, 0]], bool)
    labels, first = label_regions(land)
    assert labels.tolist() == [[-1, 0, -1, 1], [1, -1, -1, 1], [1, 1, 1, 1], [-1, -1, -1, -1]]
    assert first.tolist() == [1, 3]
