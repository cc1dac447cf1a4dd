"""Web map tiles against a pixel-by-pixel projection."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from slow_map import colours, height_map
from tessera.grid import DEFAULT_PALETTE, Grid
from tessera.operators.webmap import web_map_tiles

SMALL = Grid(n=9, s=8, t=16)


@pytest.mark.parametrize("zoom", [6, 8])  # the web map is coarser than the cells, then finer
def test_web_tiles_equal_a_plain_projection(spark, zoom):
    rng = np.random.default_rng(zoom)
    where = [(0, 0), (0, 1), (-1, 0), (84, 20), (85, 20), (86, 20), (-84, 179), (-89, 3), (45, -180)]
    cells = [(lat, lng, rng.integers(-300, 5000, (9, 9))) for lat, lng in where]
    heights = height_map(cells, SMALL)
    image = {key: colours(h) for key, h in heights.items()}
    size = 16 << zoom

    def colour(gx, gy):
        tile = image.get((gx // 8, gy // 8))
        return DEFAULT_PALETTE.sea if tile is None else tile[gy % 8, gx % 8]

    columns, rows = defaultdict(list), defaultdict(list)
    for gx in range(360 * 9):
        columns[(2 * gx + 1) * size // (720 * 9)].append(gx)
    for gy in range(180 * 9):
        latitude = 90 - (gy + 0.5) / 9
        rows[math.floor(size / 2 * (1 - math.log(math.tan(math.radians(45 + latitude / 2))) / math.pi))].append(gy)
    column_of = {gx: x for x, many in columns.items() for gx in many}
    row_of = {gy: y for y, many in rows.items() for gy in many}
    want = {
        (column_of[(180 + lng) * 9 + c] // 16, row_of[(90 - lat) * 9 + r] // 16)
        for lat, lng, _ in cells for r in range(9) for c in range(9) if 0 <= row_of[(90 - lat) * 9 + r] < size
    }
    tiles = [(x, y, h.astype("<i2").tobytes()) for (x, y), h in heights.items()]
    found = web_map_tiles(
        spark.createDataFrame(tiles, "x int, y int, heights binary"), spark.createDataFrame(where, "lat int, lng int"), SMALL, zoom=zoom
    ).collect()
    assert {(r.x, r.y) for r in found} == want
    for r in found:
        rgb = np.frombuffer(r.rgb, np.uint8).reshape(16, 16, 3)
        for py, px in np.ndindex(16, 16):
            x, y = r.x * 16 + px, r.y * 16 + py
            inside = [colour(gx, gy) for gy in rows.get(y, []) for gx in columns.get(x, [])]
            if not inside:
                latitude = math.degrees(2 * math.atan(math.exp(math.pi * (1 - 2 * (y + 0.5) / size)))) - 90
                inside = [colour(math.floor((x + 0.5) * 360 * 9 / size), math.floor((90 - latitude) * 9))]
            n = len(inside)
            assert tuple(rgb[py, px]) == tuple((2 * sum(int(c[k]) for c in inside) + n) // (2 * n) for k in range(3))
