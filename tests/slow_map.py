"""The map worked out plainly: one array per tile, every rule written down once more."""

from __future__ import annotations

import numpy as np

from tessera.grid import DEFAULT_PALETTE, Grid


def colours(heights: np.ndarray) -> np.ndarray:
    """Every pixel in its map colour."""
    table = {int(h): DEFAULT_PALETTE.colour_of(int(h)) for h in np.unique(heights)}
    return np.array([table[int(h)] for h in heights.ravel()]).reshape(*heights.shape, 3)


def shrink(image: np.ndarray, t: int) -> bytes:
    """Area average to t x t, halves up: enlarge to a common multiple, then average whole blocks."""
    s = len(image)
    step = np.gcd(s, t)
    big = image.repeat(t // step, axis=0).repeat(t // step, axis=1)
    side = s // step
    sums = big.reshape(t, side, t, side, 3).sum(axis=(1, 3))
    return ((2 * sums + side * side) // (2 * side * side)).astype(np.uint8).tobytes()


def parent(tiles: dict, key: tuple, t: int) -> bytes:
    """A tile from its four children, sea where one is absent."""
    z, x, y = key
    sea = np.tile(np.array(DEFAULT_PALETTE.sea, np.uint8), t * t).tobytes()
    four = [[np.frombuffer(tiles.get((z + 1, 2 * x + i, 2 * y + j), sea), np.uint8).reshape(t, t, 3) for i in (0, 1)] for j in (0, 1)]
    whole = np.concatenate([np.concatenate(row, axis=1) for row in four]).astype(int)
    return ((whole.reshape(t, 2, t, 2, 3).sum(axis=(1, 3)) + 2) // 4).astype(np.uint8).tobytes()


def height_map(cells, grid: Grid) -> dict:
    """Base tiles (x, y) of cells (lat, lng, heights): the largest value wins, below zero is sea."""
    tiles: dict = {}
    for lat, lng, heights in cells:
        for r, c in np.ndindex(grid.n, grid.n):
            gx, gy = (180 + lng) * grid.n + c, (90 - lat) * grid.n + r
            tile = tiles.setdefault((gx // grid.s, gy // grid.s), np.zeros((grid.s, grid.s), int))
            tile[gy % grid.s, gx % grid.s] = max(tile[gy % grid.s, gx % grid.s], heights[r, c])
    return tiles


def pyramid(cells, grid: Grid) -> dict:
    """Every tile (z, x, y) of the map of these cells."""
    tiles = {(grid.zoom, *key): shrink(colours(h), grid.t) for key, h in height_map(cells, grid).items()}
    level = set(tiles)
    for zoom in range(grid.zoom - 1, -1, -1):
        level = {(zoom, x // 2, y // 2) for _, x, y in level}
        tiles |= {key: parent(tiles, key, grid.t) for key in level}
    return tiles
