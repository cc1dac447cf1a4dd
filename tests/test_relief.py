"""Shaded tiles against one raster shaded pixel by pixel."""

from __future__ import annotations

import math

import numpy as np

from slow_map import shrink
from tessera.grid import DEFAULT_PALETTE, Grid
from tessera.operators.relief import shaded_tiles

SMALL = Grid(n=1201, s=8, t=4)


def test_shaded_tiles_have_no_seams(spark):
    rng = np.random.default_rng(3)
    world = rng.integers(-40, 400, (24, 24))
    first = 5000  # the tile row at the top, so that the latitude counts
    tiles = [(i, first + j, world[j * 8 : j * 8 + 8, i * 8 : i * 8 + 8].clip(0).astype("<i2").tobytes()) for i in range(3) for j in range(3)]
    high = np.pad(world.clip(0), 1)
    image = np.zeros((24, 24, 3), int)
    metres = 111_320 / 1201
    for y in range(24):
        for x in range(24):
            h = int(high[y + 1, x + 1])
            colour = DEFAULT_PALETTE.colour_of(h)
            latitude = math.radians(90 - (first * 8 + y + 0.5) / 1201)
            a = float(high[y + 1, x + 2] - high[y + 1, x]) / (2 * metres * math.cos(latitude))
            b = float(high[y + 2, x + 1] - high[y, x + 1]) / (2 * metres)
            s = max(0.0, (a / 2 + b / 2 + math.sqrt(0.5)) / math.sqrt(1 + a * a + b * b))
            image[y, x] = [math.floor(c * s + 0.5) if h > 0 else c for c in colour]
    found = {(r.x, r.y): bytes(r.rgb) for r in shaded_tiles(spark.createDataFrame(tiles, "x int, y int, heights binary"), SMALL).collect()}
    want = {(i, first + j): shrink(image[j * 8 : j * 8 + 8, i * 8 : i * 8 + 8], 4) for i in range(3) for j in range(3)}
    assert found == want
