"""Tiles together with a margin of their neighbours' pixels, for work that looks beyond a tile's edge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import map_in_arrow
from tessera.grid import Grid

_PARTS = "x int, y int, dx int, dy int, part binary"


def _window(step: int, s: int, reach: int) -> tuple[slice, slice]:
    """What a neighbour `step` tiles away shows of itself, and where that lies in the enlarged tile."""
    return {
        -1: (slice(s - reach, s), slice(0, reach)),
        0: (slice(0, s), slice(reach, reach + s)),
        1: (slice(0, reach), slice(reach + s, s + 2 * reach)),
    }[step]


def _send_batches(grid: Grid, reach: int):
    """Each tile's pixels for every tile that asked for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, data, wanted in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "heights", "wanted")), strict=True):
                heights = np.frombuffer(data, "<i2").reshape(grid.s, grid.s)
                steps = [(x - w["x"], y - w["y"]) for w in wanted]
                parts = [heights[_window(dy, grid.s, reach)[0], _window(dx, grid.s, reach)[0]].tobytes() for dx, dy in steps]
                columns = [[w["x"] for w in wanted], [w["y"] for w in wanted], *zip(*steps, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, pa.int32()) for c in columns], pa.array(parts, pa.binary())], ["x", "y", "dx", "dy", "part"]
                )

    return run


def tile_parts(tiles: DataFrame, targets: DataFrame, grid: Grid, reach: int) -> DataFrame:
    """What each target tile (x, y) needs of itself and its eight neighbours, as up to nine rows of (x, y, dx, dy, part)."""
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    asked = targets.select(F.struct("x", "y").alias("w")).select(F.explode(F.transform(steps, lambda d: F.col("w.x") + d)).alias("x"), "w")
    asked = asked.select("x", F.explode(F.transform(steps, lambda d: F.col("w.y") + d)).alias("y"), "w")
    wanted = asked.groupBy("x", "y").agg(F.collect_list("w").alias("wanted"))  # nine at most
    return map_in_arrow(tiles.select("x", "y", "heights").join(wanted, ["x", "y"]), _send_batches(grid, reach), _PARTS)


def enlarged(batches: Iterator[pa.RecordBatch], grid: Grid, reach: int, absent: int = 0) -> np.ndarray:
    """A tile with its margins, from its rows of :func:`tile_parts`; pixels of missing tiles are `absent`."""
    side = grid.s + 2 * reach
    whole = np.full((side, side), absent, np.int32)
    for batch in batches:
        for dx, dy, part in zip(*(batch.column(c).to_pylist() for c in ("dx", "dy", "part")), strict=True):
            at = _window(dy, grid.s, reach)[1], _window(dx, grid.s, reach)[1]
            whole[at] = np.frombuffer(part, "<i2").reshape(whole[at].shape)
    return whole
