"""Shaded relief: map colours lit from the north-west, so that slopes can be seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import apply_in_arrow
from tessera.functions.raster import colour_lut, resample_rgb
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette
from tessera.operators.margins import enlarged, tile_parts

# Metres per degree of latitude.
DEGREE = 111_320


def shading(heights: np.ndarray, top_row: int, grid: Grid) -> np.ndarray:
    """Brightness (0 to 1) of the inner pixels of a raster whose first inner row is `top_row` of the map.

    The light stands 45 degrees high in the north-west.
    """
    step = DEGREE / grid.n
    latitude = np.radians(90 - (top_row + np.arange(len(heights) - 2) + 0.5) / grid.n)[:, None]
    east = (heights[1:-1, 2:] - heights[1:-1, :-2]) / (2 * step * np.cos(latitude))
    south = (heights[2:, 1:-1] - heights[:-2, 1:-1]) / (2 * step)
    return np.maximum(0, (east / 2 + south / 2 + np.sqrt(0.5)) / np.sqrt(1 + east * east + south * south))


def _shade_group(grid: Grid, palette: Palette):
    def shade(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = (k.as_py() for k in key)
        heights = enlarged(batches, grid, 1)
        own = heights[1:-1, 1:-1]
        image = colour_lut(palette)[own + 32768]
        light = shading(heights, y * grid.s, grid)[:, :, None]
        lit = np.where(own[:, :, None] > palette.sea_level, np.floor(image * light + 0.5), image).astype(np.uint8)
        rgb = resample_rgb(lit, grid.t).tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], pa.int32()), pa.array([y], pa.int32()), pa.array([rgb], pa.binary())], ["x", "y", "rgb"]
        )

    return shade


def shaded_tiles(tiles: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Height tiles (x, y, heights) -> coloured tiles (z, x, y, rgb) with shaded slopes.

    Slopes at a tile's edge use the neighbour's pixels, so no seam shows.  Missing tiles are sea.
    """
    tiles = tiles.select("x", "y", "heights")
    parts = tile_parts(tiles, tiles.select("x", "y"), grid, 1)
    shaded = apply_in_arrow(parts, ["x", "y"], _shade_group(grid, palette), "x int, y int, rgb binary")
    return shaded.select(F.lit(grid.zoom).alias("z"), "x", "y", "rgb")
