"""Void filling against the same rule on one raster."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.functions.raster import pack_mask
from tessera.grid import Grid
from tessera.operators.voids import fill_voids

SMALL = Grid(n=9, s=8, t=4)


def by_hand(world: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Round by round over all pixels; -1 marks voids that stay."""
    now = np.where(world == -32768, -1, np.maximum(world, 0))
    while True:
        after = now.copy()
        for y, x in np.argwhere((now == -1) & covered):
            near = [
                now[j, i] for j in range(max(y - 1, 0), y + 2) for i in range(max(x - 1, 0), x + 2)
                if j < len(now) and i < len(now[0]) and covered[j, i] and now[j, i] >= 0
            ]
            if near:
                after[y, x] = (2 * sum(near) + len(near)) // (2 * len(near))
        if (after == now).all():
            return now
        now = after


@pytest.mark.parametrize("reach", [1, 3, 8])
def test_filled_map_has_no_seams(spark, reach):
    rng = np.random.default_rng(reach)
    world = rng.integers(-50, 3000, (40, 48))
    covered = np.ones(world.shape, bool)
    covered[:, 40:] = covered[16:24, 8:16] = False
    world[3:29, 5:30] = -32768  # a large void across many tiles
    world[rng.random(world.shape) < 0.2] = -32768
    world[32:, 32:] = -32768
    covered[24:32, 32:40] = covered[32:, 24:32] = False  # the last void touches nothing known but at one corner
    world[31, 31] = covered[31, 31] = 1
    tiles = []
    for y in range(5):
        for x in range(6):
            at = np.s_[y * 8 : y * 8 + 8, x * 8 : x * 8 + 8]
            if covered[at].any():
                mask = None if covered[at].all() else pack_mask(covered[at])
                tiles.append((x, y, np.where(covered[at], world[at], 0).astype("<i2").tobytes(), mask))
    frame = spark.createDataFrame(tiles, "x int, y int, heights binary, mask binary")
    want = by_hand(world, covered)
    found = fill_voids(frame, SMALL, reach).collect()
    assert len(found) == len(tiles)
    for r in found:
        at = np.s_[r.y * 8 : r.y * 8 + 8, r.x * 8 : r.x * 8 + 8]
        assert np.array_equal(np.frombuffer(r.heights, "<i2").reshape(8, 8), np.where(covered[at], want[at].clip(0), 0)), (r.x, r.y)
        void = (world[at] == -32768) & covered[at]
        assert (r.z, r.n_filled, r.n_unfilled) == (8, (void & (want[at] >= 0)).sum(), (void & (want[at] < 0)).sum())


def test_voids_without_known_ground_stay(spark):
    tile = (0, 0, np.full(64, -32768, "<i2").tobytes(), None)
    found = fill_voids(spark.createDataFrame([tile], "x int, y int, heights binary, mask binary"), SMALL).first()
    assert (found.heights, found.n_filled, found.n_unfilled) == (bytes(128), 0, 64)
