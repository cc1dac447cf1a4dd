"""Connected land masses of the whole map.

Land is labelled inside each tile first, so only regions, not pixels, enter the graph.
Regions of neighbouring tiles that touch across their border are linked, and connected
components join them, however far a land mass winds.  A region is named by its first pixel in
reading order, which also names the land mass: its topmost pixel, the leftmost of several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import map_in_arrow
from tessera.functions.regions import label_regions
from tessera.grid import DEFAULT_GRID, Grid
from tessera.operators.graph import connected_components
from tessera.session import stage

# A pixel's number is gy * WIDE + gx; numbers are in reading order.
WIDE = 1 << 20
SIDES = ("top", "bottom", "left", "right")
_REGIONS = "x int, y int, id array<bigint>, n_pixels array<bigint>, max_h array<int>, peak array<bigint>, " + ", ".join(
    f"{side} array<bigint>" for side in SIDES
)


def _label_batches(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, data in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "heights")), strict=True):
                heights = np.frombuffer(data, "<i2").reshape(grid.s, grid.s)
                pixel = (y * grid.s + np.arange(grid.s))[:, None] * WIDE + x * grid.s + np.arange(grid.s)
                labels, first = label_regions(heights > 0)
                land = labels >= 0
                region, h, at = labels[land], heights[land], pixel[land]
                highest = np.zeros(len(first), np.int32)
                np.maximum.at(highest, region, h)
                top = h == highest[region]
                _, where = np.unique(region[top], return_index=True)  # the first pixel of each region at its height
                names = np.append(pixel.ravel()[first], -1)  # label -1, the sea, finds the last entry
                columns = [names[:-1], np.bincount(region, minlength=len(first)), highest, at[top][where]]
                edges = [names[line] for line in (labels[0], labels[-1], labels[:, 0], labels[:, -1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.int32()), pa.array([y], pa.int32()), *[pa.array([c]) for c in columns + edges]],
                    ["x", "y", "id", "n_pixels", "max_h", "peak", *SIDES],
                )

    return run


def _touching(regions: DataFrame, near: str, far: str, x: Column, y: Column) -> DataFrame:
    """Pairs of regions that touch where a tile's `near` side meets the `far` side of the tile at (x, y)."""
    here = regions.select("x", "y", F.col(near).alias("a"))
    there = regions.select(x.alias("x"), y.alias("y"), F.col(far).alias("b"))
    pairs = here.join(there, ["x", "y"]).select(F.explode(F.array_distinct(F.arrays_zip("a", "b"))).alias("p"))
    return pairs.where("p.a >= 0 and p.b >= 0").select(F.col("p.a").alias("u"), F.col("p.b").alias("v"))


def land_masses(tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Height tiles (x, y, heights) -> one row per land mass.

    Land is height above 0, and pixels connect by their sides, also across tiles.  Columns: gx
    and gy of the first pixel in reading order, n_pixels, max_h, and peak_gx and peak_gy of the
    first pixel of that height.  Each tile must appear once.
    """
    labelled = map_in_arrow(tiles.select("x", "y", "heights"), _label_batches(grid), _REGIONS)
    regions = stage(labelled.where(F.size("id") > 0), "land-regions")
    links = _touching(regions, "bottom", "top", F.col("x"), F.col("y") - 1).union(
        _touching(regions, "right", "left", F.col("x") - 1, F.col("y"))
    )
    masses = connected_components(links)
    parts = regions.select(F.explode(F.arrays_zip("id", "n_pixels", "max_h", "peak")).alias("r")).select("r.*")
    named = parts.join(masses, F.col("id") == F.col("node"), "left").withColumn("mass", F.coalesce("component", "id"))
    whole = named.groupBy("mass").agg(
        F.sum("n_pixels").alias("n_pixels"), F.min(F.struct((-F.col("max_h")).alias("down"), "peak")).alias("top")
    )

    def gx(pixel: Column) -> Column:
        return F.pmod(pixel, F.lit(WIDE)).cast("int")

    def gy(pixel: Column) -> Column:
        return F.shiftright(pixel, WIDE.bit_length() - 1).cast("int")

    return whole.select(
        gx(F.col("mass")).alias("gx"), gy(F.col("mass")).alias("gy"), "n_pixels", (-F.col("top.down")).cast("int").alias("max_h"),
        gx(F.col("top.peak")).alias("peak_gx"), gy(F.col("top.peak")).alias("peak_gy"),
    )
