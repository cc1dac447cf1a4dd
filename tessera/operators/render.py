"""Rendering height tiles into coloured map tiles.

Each height is coloured first and the colours are then area-averaged from
s x s to t x t, as a map renderer does: colours are averaged, not heights.
Rendering is a narrow map over tiles; it never shuffles.
"""

from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import apply_in_arrow, arrow_schema, map_in_arrow
from tessera.functions.raster import UNCOVERED, pack_mask, render_heights
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette
from tessera.operators.cells import cover_tiles
from tessera.operators.mosaic import RAW_TILE_SCHEMA
from tessera.session import heavy_partitions

RGB_TILE_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("rgb", T.BinaryType(), False),
    ]
)
_RGB_ARROW = arrow_schema(RGB_TILE_SCHEMA)
_RAW_ARROW = arrow_schema(RAW_TILE_SCHEMA)


def _render_batches(grid: Grid, palette: Palette):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rgb = []
            for h in batch.column("heights").to_pylist():
                heights = None if h is None else np.frombuffer(h, dtype="<i2").reshape(grid.s, grid.s)
                rgb.append(render_heights(heights, grid, palette))
            yield pa.RecordBatch.from_arrays(
                [batch.column("z"), batch.column("x"), batch.column("y"), pa.array(rgb, pa.binary())],
                schema=_RGB_ARROW,
            )

    return run


def render_tiles(tiles: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """(z, x, y, heights) -> (z, x, y, rgb).

    Heights at or below sea level (voids too) are drawn as sea, so raw merged
    tiles can be rendered directly; a null ``heights`` is an all-sea tile.
    """
    return map_in_arrow(tiles.select("z", "x", "y", "heights"), _render_batches(grid, palette), RGB_TILE_SCHEMA)


def _pack_group(grid: Grid):
    """Pixels of one tile (px, py, h; px null for a bare tile marker) -> one raw tile."""

    def pack(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.full(grid.s * grid.s, UNCOVERED, dtype=np.int32)
        for batch in batches:
            px = batch.column("px")
            if px.null_count == len(px):
                continue
            valid = px.is_valid()
            sel = batch.filter(valid)
            idx = sel.column("py").to_numpy().astype(np.int64) * grid.s + sel.column("px").to_numpy()
            np.maximum.at(acc, idx, sel.column("h").to_numpy().astype(np.int32))
        cov = acc > UNCOVERED
        heights = np.where(cov, acc, 0).astype("<i2").tobytes()
        mask = None if cov.all() else pack_mask(cov)
        z, x, y = (k.as_py() for k in key)
        yield pa.RecordBatch.from_pydict(
            {"z": [z], "x": [x], "y": [y], "heights": [heights], "mask": [mask]}, schema=_RAW_ARROW
        )

    return pack


def pack_pixels(pixels: DataFrame, tiles: DataFrame | None = None, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Long-form pixels (z, x, y, px, py, h) -> one raw tile per (z, x, y).

    ``tiles`` (z, x, y) adds tiles that must exist even without pixels.  A
    tile's group holds at most s*s distinct pixels (the input is one row per
    pixel), and it is streamed into the kernel in Arrow batches.
    """
    rows = pixels.select("z", "x", "y", "px", "py", "h")
    if tiles is not None:
        markers = tiles.select(
            "z", "x", "y", F.lit(None).cast("int").alias("px"), F.lit(None).cast("int").alias("py"),
            F.lit(None).cast("int").alias("h"),
        )
        rows = rows.unionByName(markers)
    # Pixel rows are small but each tile's render is heavy: fix the partition
    # count so that adaptive execution does not merge all tiles into one task.
    rows = rows.repartition(heavy_partitions(rows.sparkSession), "z", "x", "y")
    return apply_in_arrow(rows, ["z", "x", "y"], _pack_group(grid), RAW_TILE_SCHEMA)


def present_cell_tiles(cells_latlng: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Distinct base tiles that the squares of the given cells overlap."""
    return cover_tiles(cells_latlng.select("lat", "lng").distinct(), grid).select("z", "x", "y").distinct()
