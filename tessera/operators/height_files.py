"""Height files and feed readings merged, and written back in the layout that staging reads.

A cell is a tile of a grid whose tiles are as large as cells, so the mosaic's merging does the
work: the largest value over all copies and readings wins at every position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import map_in_arrow
from tessera.functions.placement import with_sample_placement
from tessera.functions.raster import VOID, unpack_mask
from tessera.grid import DEFAULT_GRID, Grid
from tessera.operators.cells import cut_files
from tessera.operators.mosaic import fragments_as_patches, merge_patches, raw_file_mosaic, tile_salts, tiles_as_patches
from tessera.operators.render import pack_pixels
from tessera.operators.samples import PIXEL, POSITION, is_valid
from tessera.sources.hgt import staged_index


def _content_batches(grid: Grid):
    """Raw merged cells -> file contents; positions without a value become voids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            voids, contents = [], []
            for data, mask in zip(batch.column("heights").to_pylist(), batch.column("mask").to_pylist(), strict=True):
                heights = np.frombuffer(data, "<i2")
                if mask is not None:
                    heights = np.where(unpack_mask(mask, (grid.n, grid.n)).ravel(), heights, VOID)
                voids.append(int((heights == VOID).sum()))
                contents.append(heights.astype(">i2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("y"), pa.array(voids, pa.int32()), pa.array(contents, pa.binary())],
                ["x", "y", "n_void", "content"],
            )

    return run


def cell_maxima(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per staged cell (lat, lng): the element-wise maximum over all copies, as ``heights``."""
    merged = raw_file_mosaic(files, replace(grid, s=grid.n))
    return merged.select((F.lit(grid.top) - F.col("y")).alias("lat"), (F.col("x") - 180).alias("lng"), "heights")


def combined_mosaic(
    files: DataFrame, samples: DataFrame, grid: Grid = DEFAULT_GRID, tiles: DataFrame | None = None
) -> DataFrame:
    """Raw merged tiles of height files and feed readings together, the highest value winning.

    Void readings are values like others: a pixel is void only if nothing else is known there.
    ``tiles`` (z, x, y) adds tiles that must exist even without a value.
    """
    placed = with_sample_placement(samples.where(is_valid(grid)).select(*POSITION, "h"), grid)
    pixels = placed.groupBy(*PIXEL).agg(F.greatest(F.lit(VOID), F.least(F.lit(-VOID - 1), F.max("h"))).alias("h"))
    patches = fragments_as_patches(cut_files(files, grid)).unionByName(tiles_as_patches(pack_pixels(pixels, tiles, grid), grid))
    return merge_patches(patches, tile_salts(staged_index(files), grid), grid)


def merged_height_files(files: DataFrame, samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One height file per cell that has a staged copy or a valid reading: name, lat, lng, n_void, content.

    Every position holds the largest value of all copies and readings there, negative ones
    included, and the void mark where there is none.  Cells that the naming scheme cannot
    express are left out.
    """
    merged = combined_mosaic(files, samples, replace(grid, s=grid.n))
    lat, lng = F.lit(grid.top) - F.col("y"), F.col("x") - 180
    name = F.format_string(
        "%s%02d%s%03d.hgt", F.when(lat < 0, "S").otherwise("N"), F.abs(lat), F.when(lng < 0, "W").otherwise("E"), F.abs(lng)
    )
    contents = map_in_arrow(merged, _content_batches(grid), "x int, y int, n_void int, content binary")
    named = contents.select(name.alias("name"), lat.alias("lat"), lng.alias("lng"), "n_void", "content")
    return named.where((F.abs("lat") <= 99) & (F.abs("lng") <= 999))
