"""Filling voids in the height map from the terrain around them.

Voids are filled from their edges inwards, one ring of pixels a round, across tile borders.  A
pixel depends on its direct neighbours only, so a tile that knows a margin of REACH pixels of
its neighbours can go through REACH rounds on its own.  Only then are margins exchanged again, and only
tiles that still have voids take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import apply_in_arrow, map_in_arrow
from tessera.functions.raster import VOID, unpack_mask
from tessera.grid import DEFAULT_GRID, Grid
from tessera.operators.margins import enlarged, tile_parts
from tessera.session import stage

REACH = 128
# Codes below every height of the map.
LEFT, UNCOVERED = -1, -2
_STATE = "x int, y int, heights binary, n_void int, n_left int"


def _begin_batches(grid: Grid):
    """Raw merged tiles -> map heights with codes for voids and uncovered pixels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles, voids = [], []
            for data, mask in zip(batch.column("heights").to_pylist(), batch.column("mask").to_pylist(), strict=True):
                raw = np.frombuffer(data, "<i2").reshape(grid.s, grid.s)
                heights = np.where(raw == VOID, LEFT, np.maximum(raw, 0))
                if mask is not None:
                    heights[~unpack_mask(mask, heights.shape)] = UNCOVERED
                voids.append(int((heights == LEFT).sum()))
                tiles.append(heights.astype("<i2").tobytes())
            count = pa.array(voids, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("y"), pa.array(tiles, pa.binary()), count, count], ["x", "y", "heights", "n_void", "n_left"]
            )

    return run


def fill_rounds(heights: np.ndarray, rounds: int) -> None:
    """Fill voids in place for some rounds; the outermost pixels must be uncovered."""
    flat, width = heights.reshape(-1), heights.shape[1]
    around = np.array([dy * width + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dx or dy])
    left = np.flatnonzero(flat == LEFT)
    for _ in range(rounds):
        near = flat[left[:, None] + around]
        known = near >= 0
        n = known.sum(axis=1)
        hit = n > 0
        if not hit.any():
            return
        total = np.where(known, near, 0).sum(axis=1, dtype=np.int64)[hit]
        flat[left[hit]] = (2 * total + n[hit]) // (2 * n[hit])
        left = left[~hit]


def _fill_group(grid: Grid, reach: int):
    """A tile with its margins -> the tile after `reach` rounds."""

    def fill(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.pad(enlarged(batches, grid, reach, UNCOVERED), 1, constant_values=UNCOVERED)
        fill_rounds(whole, reach)
        own = whole[reach + 1 : reach + 1 + grid.s, reach + 1 : reach + 1 + grid.s]
        x, y = (k.as_py() for k in key)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], pa.int32()), pa.array([y], pa.int32()), pa.array([own.astype("<i2").tobytes()], pa.binary()),
             pa.array([int((own == LEFT).sum())], pa.int32())],
            ["x", "y", "heights", "n_left"],
        )

    return fill


def _finish_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heights = [np.maximum(np.frombuffer(h, "<i2"), 0).astype("<i2").tobytes() for h in batch.column("heights").to_pylist()]
        left = batch.column("n_left")
        filled = pa.array(batch.column("n_void").to_numpy() - left.to_numpy(), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("x"), batch.column("y"), pa.array(heights, pa.binary()), filled, left], ["x", "y", "heights", "n_filled", "n_unfilled"]
        )


def fill_voids(raw_tiles: DataFrame, grid: Grid = DEFAULT_GRID, reach: int | None = None) -> DataFrame:
    """Raw merged tiles (x, y, heights, mask) -> z, x, y, heights, n_filled and n_unfilled.

    A pixel is void if every value placed on it is.  In each round all void pixels with a known or filled
    one among their eight neighbours take the rounded mean of those, at once.  Uncovered
    pixels never count.  They and voids that no round reaches are 0.
    """
    reach = min(reach or REACH, grid.s)
    begun = map_in_arrow(raw_tiles.select("x", "y", "heights", "mask"), _begin_batches(grid), _STATE)
    now = stage(begun, "void-tiles")
    settled, active = [now.where("n_left = 0")], now.where("n_left > 0")
    left = active.agg(F.sum("n_left")).first()[0]
    while left:
        parts = tile_parts(reduce(DataFrame.unionByName, settled, active), active, grid, reach)
        filled = apply_in_arrow(parts, ["x", "y"], _fill_group(grid, reach), "x int, y int, heights binary, n_left int")
        now = stage(filled.join(active.select("x", "y", "n_void"), ["x", "y"]), "void-tiles")
        before, left = left, now.agg(F.sum("n_left")).first()[0]
        settled.append(now.where("n_left = 0"))
        active = now.where("n_left > 0")
        if left == before:  # the rest lies where nothing is known
            break
    done = reduce(DataFrame.unionByName, settled, active)
    final = map_in_arrow(done, _finish_batches, "x int, y int, heights binary, n_filled int, n_unfilled int")
    return final.select(F.lit(grid.zoom).alias("z"), "x", "y", "heights", "n_filled", "n_unfilled")
