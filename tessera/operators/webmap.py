"""The map in the projection that ordinary web maps use.

Columns of both maps are in proportion, rows are stretched towards the poles.  A pixel of the web map shows
the mean of the map pixels whose centres fall in it.  Near the poles it may hold none; then it shows the one
at its own centre.  Tiles send sums of differences from the sea's colour, so only land is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import apply_in_arrow, map_in_arrow
from tessera.functions.raster import colour_lut
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette

WEB_ZOOM = 9
_PARTS = "x int, y int, place binary, sums binary"


@cache
def web_columns(grid: Grid, zoom: int) -> np.ndarray:
    """The web column of every map column."""
    gx = np.arange(360 * grid.n, dtype=np.int64)
    return (2 * gx + 1) * (grid.t << zoom) // (720 * grid.n)


@cache
def web_rows(grid: Grid, zoom: int) -> np.ndarray:
    """The web row of every map row, -1 for those beyond its northern or southern end."""
    size = grid.t << zoom
    latitude = 90 - (np.arange(180 * grid.n) + 0.5) / grid.n
    rows = np.floor(size / 2 * (1 - np.log(np.tan(np.radians(45 + latitude / 2))) / np.pi))
    return np.where((rows >= 0) & (rows < size), rows, -1).astype(np.int64)


@cache
def _centres(grid: Grid, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """The map column and row at the centre of every web column and row."""
    size = grid.t << zoom
    middle = np.arange(size) + 0.5
    latitude = 2 * np.degrees(np.arctan(np.exp(np.pi * (1 - 2 * middle / size)))) - 90
    return np.floor(middle * 360 * grid.n / size).astype(np.int64), np.floor((90 - latitude) * grid.n).astype(np.int64)


@cache
def _counts(grid: Grid, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """How many map columns and rows fall in every web column and row."""
    size, rows = grid.t << zoom, web_rows(grid, zoom)
    return np.bincount(web_columns(grid, zoom), minlength=size), np.bincount(rows[rows >= 0], minlength=size)


def _grouped(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the first axis per group; `groups` is sorted, and -1 leaves a row out."""
    values, groups = values[groups >= 0], groups[groups >= 0]
    if not len(groups):
        return values, groups
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.add.reduceat(values, starts, axis=0), groups[starts]


def _project_batches(grid: Grid, palette: Palette, zoom: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, rows = web_columns(grid, zoom), web_rows(grid, zoom)
        (mid_x, mid_y), (n_x, n_y) = _centres(grid, zoom), _counts(grid, zoom)
        colours = colour_lut(palette).astype(np.int64) - np.array(palette.sea)
        for batch in batches:
            for x, y, data in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "heights")), strict=True):
                heights = np.frombuffer(data, "<i2").reshape(grid.s, grid.s)
                left, top = x * grid.s, y * grid.s
                image = colours[heights.astype(np.int64) + 32768][: max(len(rows) - top, 0), : max(len(columns) - left, 0)]
                if not image.any():
                    continue
                sums, ys = _grouped(image, rows[top : top + grid.s])
                sums, xs = _grouped(sums.swapaxes(0, 1), columns[left : left + grid.s])
                found = [(np.repeat(xs, len(ys)), np.tile(ys, len(xs)), sums.reshape(-1, 3))]
                # Web pixels without a map pixel whose own centre lies in this tile.
                near_x = np.flatnonzero((mid_x >= left) & (mid_x < left + image.shape[1]))
                near_y = np.flatnonzero((mid_y >= top) & (mid_y < top + image.shape[0]))
                wx, wy = np.repeat(near_x, len(near_y)), np.tile(near_y, len(near_x))
                bare = (n_x[wx] == 0) | (n_y[wy] == 0)
                wx, wy = wx[bare], wy[bare]
                found.append((wx, wy, image[mid_y[wy] - top, mid_x[wx] - left]))
                yield from _by_tile(*(np.concatenate(c) for c in zip(*found, strict=True)), grid.t)

    return run


def _by_tile(wx: np.ndarray, wy: np.ndarray, sums: np.ndarray, t: int) -> Iterator[pa.RecordBatch]:
    """Web pixels with their sums, one row per web tile; pixels of plain sea are left out."""
    land = sums.any(axis=1)
    wx, wy, sums = wx[land], wy[land], sums[land]
    tile = (wy // t << 32) + wx // t
    for name in np.unique(tile):
        at = tile == name
        place = (wy[at] % t * t + wx[at] % t).astype("<i4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([name & 0xFFFFFFFF], pa.int32()), pa.array([name >> 32], pa.int32()),
             pa.array([place], pa.binary()), pa.array([sums[at].astype("<i8").tobytes()], pa.binary())],
            ["x", "y", "place", "sums"],
        )


def _merge_group(grid: Grid, palette: Palette, zoom: int):
    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = (k.as_py() for k in key)
        total = np.zeros((grid.t * grid.t, 3), np.int64)
        for batch in batches:
            for place, sums in zip(batch.column("place").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[np.frombuffer(place, "<i4")] += np.frombuffer(sums, "<i8").reshape(-1, 3)
        n_x, n_y = _counts(grid, zoom)
        n = np.maximum(np.outer(n_y[y * grid.t : (y + 1) * grid.t], n_x[x * grid.t : (x + 1) * grid.t]), 1).reshape(-1, 1)
        rgb = (2 * (n * np.array(palette.sea) + total) + n) // (2 * n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], pa.int32()), pa.array([y], pa.int32()), pa.array([rgb.astype(np.uint8).tobytes()], pa.binary())], ["x", "y", "rgb"]
        )

    return merge


def _tiles_of_cells(cells: DataFrame, grid: Grid, zoom: int) -> DataFrame:
    """Web tiles (x, y) that hold a pixel of a cell (lat, lng); the table of rows is bounded by the naming scheme."""
    columns, rows = web_columns(grid, zoom) // grid.t, web_rows(grid, zoom)
    across = [(lng, int(t)) for lng in range(-180, 180) for t in np.unique(columns[(180 + lng) * grid.n : (181 + lng) * grid.n])]
    down = []
    for lat in range(grid.top, grid.top - 180, -1):
        own = rows[(grid.top - lat) * grid.n : (grid.top - lat + 1) * grid.n]
        down += [(lat, int(t)) for t in np.unique(own[own >= 0] // grid.t)]
    spark = cells.sparkSession
    across, down = spark.createDataFrame(across, "lng int, x int"), spark.createDataFrame(down, "lat int, y int")
    return cells.select("lat", "lng").distinct().join(F.broadcast(across), "lng").join(F.broadcast(down), "lat").select("x", "y").distinct()


def web_map_tiles(
    tiles: DataFrame, cells: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE, zoom: int = WEB_ZOOM
) -> DataFrame:
    """Height tiles (x, y, heights) of these cells (lat, lng) -> coloured web map tiles (z, x, y, rgb) of one zoom.

    A tile exists if a pixel of a cell falls in it.  Pixels without a cell are sea.
    """
    parts = map_in_arrow(tiles.select("x", "y", "heights"), _project_batches(grid, palette, zoom), _PARTS)
    present = _tiles_of_cells(cells, grid, zoom)
    nothing = F.lit(b"")
    rows = parts.join(present, ["x", "y"], "left_semi").unionByName(present.select("x", "y", nothing.alias("place"), nothing.alias("sums")))
    merged = apply_in_arrow(rows, ["x", "y"], _merge_group(grid, palette, zoom), "x int, y int, rgb binary")
    return merged.select(F.lit(zoom).alias("z"), "x", "y", "rgb")
