"""Drainage basins: where the water of every land pixel reaches the sea.

Neighbouring pixels are linked, and links are ranked by their higher, then their lower height.  Water
follows the minimum spanning tree of all links to the sea: downhill, and out of a hollow over
its lowest rim.  All land that leaves by the same last pixel, its mouth, is a basin.

The tree grows by Boruvka's rule: every basin takes its lowest link to another and joins it.  A tile
that knows one pixel of its neighbours can do so on its own until the lowest link of a basin leaves
the tile.  Only those basins and the links between them enter the rounds over the whole map.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrow import apply_in_arrow
from tessera.functions.regions import join_groups
from tessera.grid import DEFAULT_GRID, Grid
from tessera.operators.graph import connected_components
from tessera.operators.margins import enlarged, tile_parts
from tessera.session import stage

# A pixel's number is gy * WIDE + gx, in reading order.
WIDE = 1 << 20
SEA = -1
_NONE = np.iinfo(np.int64).max
# The later pixel of a link, as seen from the earlier one; in reading order.
_LATER = ((0, 1), (1, -1), (1, 0), (1, 1))
_LINK = "struct<basin: bigint, other: bigint, high: int, place: bigint, leaves: bigint>"
_TILE = (
    "basins array<struct<basin: bigint, n_pixels: bigint, max_h: int, mouth: bigint>>, "
    f"links array<{_LINK}>, edge array<struct<pixel: bigint, basin: bigint>>"
)


def _links(heights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links of the inner land pixels of an enlarged tile: flat pixel indexes and ranks.

    A rank holds both heights, the place of the earlier pixel and the direction of the later one.
    """
    side = len(heights)
    index = np.arange(side * side).reshape(side, side)
    own = heights > 0
    own[[0, -1]] = own[:, [0, -1]] = False
    found = []
    for way, (dy, dx) in enumerate(_LATER):
        a = np.s_[: side - dy, max(0, -dx) : side - max(0, dx)]
        b = np.s_[dy:, max(0, dx) : side + min(0, dx)]
        used = own[a] | own[b]
        p, q, hp, hq = index[a][used], index[b][used], heights[a][used].astype(np.int64), heights[b][used].astype(np.int64)
        found.append((p, q, np.maximum(hp, hq) << 37 | np.minimum(hp, hq) << 22 | p << 2 | way))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def join_basins(heights: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Basins of an enlarged tile, as far as the tile can tell.

    Returns the basin of every pixel (the flat index of one of its pixels; the sea has the index after the last
    pixel), the mouth of every basin (-1 while unknown) and the links that are left between basins.
    """
    flat = heights.reshape(-1)
    side, sea = len(heights), flat.size
    basin = np.where(flat > 0, np.arange(sea), sea)
    grows = np.append(np.pad(heights[1:-1, 1:-1] > 0, 1), False)  # neither pixels of other tiles nor the sea
    mouth = np.full(sea + 1, -1)
    p, q, rank = _links(heights)
    while True:
        a, b = basin[p], basin[q]
        apart = (a != b) & (grows[a] | grows[b])
        p, q, rank, a, b = p[apart], q[apart], rank[apart], a[apart], b[apart]
        lowest = np.full(sea + 1, _NONE)
        for ends in (a, b):
            np.minimum.at(lowest, ends[grows[ends]], rank[grows[ends]])
        taken = (grows[a] & (lowest[a] == rank)) | (grows[b] & (lowest[b] == rank))
        wet = taken & ((a == sea) | (b == sea))
        land = np.where(a[wet] == sea, q[wet], p[wet])
        mouth[basin[land]] = land
        grows[basin[land]] = False
        inner = _is_inner(a, side) & _is_inner(b, side)
        joins = taken & ~wet & inner
        if not wet.any() and not joins.any():
            return basin, mouth, (p, q, rank)
        root = join_groups(sea + 1, a[joins], b[joins])
        np.maximum.at(mouth, root, mouth.copy())  # at most one of those joined has a mouth
        basin = root[basin]
        grows &= root == np.arange(sea + 1)
        grows[mouth >= 0] = False


def _is_inner(index: np.ndarray, side: int) -> np.ndarray:
    row, col = index // side, index % side
    return (row > 0) & (row < side - 1) & (col > 0) & (col < side - 1)


def _basin_group(grid: Grid):
    side = grid.s + 2

    def find(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = (k.as_py() for k in key)
        heights = enlarged(batches, grid, 1)
        basin, mouth, (p, q, rank) = join_basins(heights)

        def number(index: np.ndarray) -> np.ndarray:
            """Numbers of pixels on the whole map."""
            return np.where(index == side * side, SEA, (y * grid.s + index // side - 1) * WIDE + x * grid.s + index % side - 1)

        own = np.flatnonzero(np.pad(heights[1:-1, 1:-1] > 0, 1))
        names, part, count = np.unique(basin[own], return_inverse=True, return_counts=True)
        highest = np.zeros(len(names), np.int32)
        np.maximum.at(highest, part, heights.reshape(-1)[own])
        basins = [number(names), count, highest, np.where(mouth[names] < 0, SEA, number(mouth[names]))]
        # Every basin without a mouth keeps its lowest link to each other one.
        ends = []
        for near, far in ((p, q), (q, p)):
            mine = _is_inner(near, side) & (basin[near] < side * side) & (mouth[basin[near]] < 0)
            ends.append((basin[near][mine], basin[far][mine], rank[mine], near[mine]))
        a, b, r, leaves = (np.concatenate(c) for c in zip(*ends, strict=True))
        order = np.lexsort((r, b, a))
        a, b, r, leaves = a[order], b[order], r[order], leaves[order]
        first = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)]
        a, b, r, leaves = a[first], b[first], r[first], leaves[first]
        place = number(r >> 2 & (1 << 20) - 1) * 4 + (r & 3)
        links = [number(a), number(b), (r >> 22).astype(np.int32), place, number(leaves)]
        rim = own[~_is_inner(own, side) | ~np.pad(np.ones((grid.s - 2, grid.s - 2), bool), 2).reshape(-1)[own]]
        edge = [number(rim), number(basin[rim])]

        def rows(columns: list[np.ndarray], names: list[str]) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(columns[0])], pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], names))

        yield pa.RecordBatch.from_arrays(
            [rows(basins, ["basin", "n_pixels", "max_h", "mouth"]), rows(links, ["basin", "other", "high", "place", "leaves"]),
             rows(edge, ["pixel", "basin"])],
            ["basins", "links", "edge"],
        )

    return find


def _lowest(links: DataFrame, *keys: str) -> DataFrame:
    """The lowest link per key."""
    rank = F.struct("high", "place")
    others = [c for c in ("basin", "other", "high", "place", "leaves") if c not in keys]
    return links.groupBy(*keys).agg(F.min_by(F.struct(*others), rank).alias("l")).select(*keys, "l.*")


def drainage_basins(tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Height tiles (x, y, heights) -> one row per mouth: gx, gy, n_pixels and max_h of the land that drains there.

    Land is height above 0; all else, also outside the tiles, is one sea.  Links of equal heights rank by the
    place of their first pixel in reading order, then of the other.
    """
    tiles = tiles.select("x", "y", "heights")
    parts = tile_parts(tiles, tiles.select("x", "y"), grid, 1)
    found = stage(apply_in_arrow(parts, ["x", "y"], _basin_group(grid), _TILE), "tile-basins")
    basins = stage(found.select(F.explode("basins").alias("b")).select("b.*", F.col("b.basin").alias("now")), "basins")
    edge = found.select(F.explode("edge").alias("e")).select(F.col("e.pixel").alias("pixel"), F.col("e.basin").alias("holder"))
    links = found.select(F.explode("links").alias("l")).select("l.*").join(edge, F.col("other") == F.col("pixel"), "left")
    links = stage(_lowest(links.withColumn("other", F.coalesce("holder", "other")), "basin", "other"), "basin-links")
    while not links.isEmpty():
        taken = stage(_lowest(links, "basin"), "taken-links")
        groups = connected_components(taken.where(F.col("other") != SEA).select(F.col("basin").alias("u"), F.col("other").alias("v")))
        reached = taken.where(F.col("other") == SEA).select(F.col("basin").alias("wet"), "leaves")
        moved = basins.join(groups, F.col("now") == F.col("node"), "left").join(reached, F.col("now") == F.col("wet"), "left")
        moved = moved.select(
            "basin", "n_pixels", "max_h", F.greatest("mouth", F.coalesce("leaves", F.lit(SEA))).alias("mouth"), F.coalesce("component", "now").alias("now"), F.col("now").alias("was")
        )
        moved = stage(moved, "basins")
        mouths = stage(moved.groupBy("now").agg(F.max("mouth").alias("mouth")), "mouths")  # one of those joined, at most
        names = moved.select("was", "now").distinct()
        basins = moved.select("basin", "n_pixels", "max_h", "now").join(mouths, "now")
        open_now = names.join(mouths.where(F.col("mouth") == SEA), "now").select(F.col("was").alias("basin"), F.col("now").alias("new_basin"))
        after = names.select(F.col("was").alias("other"), F.col("now").alias("new_other"))
        left = links.join(open_now, "basin").join(after, "other", "left").select(
            F.col("new_basin").alias("basin"), F.coalesce("new_other", "other").alias("other"), "high", "place", "leaves"
        )
        links = stage(_lowest(left.where(F.col("basin") != F.col("other")), "basin", "other"), "basin-links")

    def coordinate(name: str, value: Column) -> Column:
        return value.cast("int").alias(name)

    whole = basins.groupBy("mouth").agg(F.sum("n_pixels").alias("n_pixels"), F.max("max_h").alias("max_h"))
    return whole.select(
        coordinate("gx", F.pmod("mouth", F.lit(WIDE))), coordinate("gy", F.shiftright("mouth", WIDE.bit_length() - 1)), "n_pixels", "max_h"
    )
