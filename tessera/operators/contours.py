"""Contour lines of the whole map, as closed lines across all tiles.

A line follows the sides between pixels above a level and pixels that are not, with the higher
ones on its right.  Each tile finds the corners where lines turn, knowing one row and one column
of pixels beyond its own.  Between two turns a line is straight, so the next turn is the next one
on the same row or column of the map.  Pointer doubling then numbers the turns: in every round
each turn learns what twice as many turns ahead of it know, so a line of a million turns takes twenty rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.arrow import apply_in_arrow, map_in_arrow
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette
from tessera.session import stage

# Directions in clockwise order: a right turn adds one.
EAST, SOUTH, WEST, NORTH = range(4)
# A corner's number is gy * WIDE + gx, in reading order.
WIDE = 1 << 20


def _share_batches(grid: Grid):
    """Every tile with land, and its last column, row and pixel for the tiles to the right and below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, data in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "heights")), strict=True):
                heights = np.frombuffer(data, "<i2").reshape(grid.s, grid.s)
                parts = [(0, 0, heights), (1, 0, heights[:, -1]), (0, 1, heights[-1]), (1, 1, heights[-1:, -1])]
                parts = [(dx, dy, part.tobytes()) for dx, dy, part in parts if part.max() > 0]
                if parts:
                    dx, dy, bodies = zip(*parts, strict=True)
                    columns = [[x + d for d in dx], [y + d for d in dy], dx, dy]
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array(c, pa.int32()) for c in columns], pa.array(bodies, pa.binary())], ["x", "y", "dx", "dy", "part"]
                    )

    return run


def turns_of(heights: np.ndarray, level: int) -> list[tuple[np.ndarray, int, int]]:
    """Where lines turn at the corners inside a raster: (flat corner indexes, direction before, after)."""
    above = heights > level
    nw, ne, sw, se = above[:-1, :-1], above[:-1, 1:], above[1:, :-1], above[1:, 1:]
    into = {EAST: sw & ~nw, SOUTH: nw & ~ne, WEST: ne & ~se, NORTH: se & ~sw}
    out = {EAST: se & ~ne, SOUTH: sw & ~se, WEST: nw & ~sw, NORTH: ne & ~nw}
    cross = (nw == se) & (ne == sw) & (nw != ne)  # four sides meet: both lines turn right
    found = []
    for before in range(4):
        right, left = (before + 1) % 4, (before + 3) % 4
        found += [(np.flatnonzero(into[before] & out[right]), before, right), (np.flatnonzero(into[before] & out[left] & ~cross), before, left)]
    return found


def _turn_group(grid: Grid, levels: list[int]):
    side = grid.s + 1

    def find(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = (k.as_py() for k in key)
        heights = np.zeros((side, side), np.int16)
        for batch in batches:
            for dx, dy, part in zip(*(batch.column(c).to_pylist() for c in ("dx", "dy", "part")), strict=True):
                rows, cols = slice(0, 1) if dy else slice(1, side), slice(0, 1) if dx else slice(1, side)
                heights[rows, cols] = np.frombuffer(part, "<i2").reshape(heights[rows, cols].shape)
        for level in levels:
            for at, before, after in turns_of(heights, level):
                corner = (y * grid.s + at // grid.s) * WIDE + x * grid.s + at % grid.s
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), v, np.int32)) for v in (level, before, after)] + [pa.array(corner)],
                    ["level", "before", "after", "corner"],
                )

    return find


def _gx(corner: Column) -> Column:
    return F.pmod(corner, F.lit(WIDE)).cast("int")


def _gy(corner: Column) -> Column:
    return F.shiftright(corner, WIDE.bit_length() - 1).cast("int")


def _next_turns(turns: DataFrame) -> DataFrame:
    """Every turn (level, id, corner) with the id of the turn that its line reaches next.

    A stretch that leaves one turn ends at the first turn ahead that a line enters in the same direction.
    """

    def ends(direction: str, leaves: bool) -> DataFrame:
        d, gx, gy = F.col(direction), _gx(F.col("corner")), _gy(F.col("corner"))
        along = F.when(d == EAST, gx).when(d == WEST, -gx).when(d == SOUTH, gy).otherwise(-gy)
        across = F.when(d.isin(EAST, WEST), gy).otherwise(gx)
        return turns.select("level", "id", "corner", d.alias("d"), across.alias("across"), along.alias("along"), F.lit(leaves).alias("leaves"))

    ahead = Window.partitionBy("level", "d", "across").orderBy("along", "leaves")  # at most one row or column of the map
    both = ends("after", True).unionByName(ends("before", False)).withColumn("next", F.lead("id").over(ahead))
    return both.where("leaves").select("level", "id", "corner", "next")


def contour_lines(tiles: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Height tiles (x, y, heights) -> the corners of the lines between the map's elevation bands.

    One row per corner where a line turns: level, line_gx and line_gy (the line's topmost corner, the
    leftmost of several), seq (0 there, then counting along the line), gx and gy.  Corners have the
    coordinates of the pixel to their lower right.  Where pixels touch only diagonally, lines keep them apart.
    Outside the tiles everything is sea, so every line closes.
    """
    levels = [palette.sea_level, *palette.bounds]
    parts = map_in_arrow(tiles.select("x", "y", "heights"), _share_batches(grid), "x int, y int, dx int, dy int, part binary")
    found = apply_in_arrow(parts, ["x", "y"], _turn_group(grid, levels), "level int, before int, after int, corner bigint")
    place = F.array_position(F.array(*map(F.lit, levels)), F.col("level"))
    number = (place * (4 * WIDE * WIDE) + F.col("corner") * 4 + F.col("after")).alias("id")  # a corner may see two lines
    turns = stage(found.select("*", number), "contour-turns")
    # Per turn: the first corner in reading order among the turns seen so far, how far ahead it is, and what comes after these.
    now = stage(_next_turns(turns).select("level", "id", "corner", F.col("corner").alias("head"), F.lit(0).cast("bigint").alias("far"), "next"), "contour-links")
    seen, moved = 1, not now.isEmpty()
    while moved:
        later = now.select(F.col("id").alias("later"), F.col("head").alias("later_head"), F.col("far").alias("later_far"), F.col("next").alias("later_next"))
        better = F.col("later_head") < F.col("head")
        now = stage(
            now.join(later, F.col("next") == F.col("later")).select(
                "level", "id", "corner", F.least("head", "later_head").alias("head"),
                F.when(better, F.col("later_far") + seen).otherwise(F.col("far")).alias("far"), F.col("later_next").alias("next"), better.alias("moved"),
            ),
            "contour-links",
        )
        seen, moved = 2 * seen, not now.where("moved").isEmpty()
    sizes = now.groupBy(F.col("level").alias("of_level"), F.col("head").alias("of_head")).agg(F.count("*").alias("n"))
    lines = now.join(sizes, (F.col("level") == F.col("of_level")) & (F.col("head") == F.col("of_head")))
    return lines.select(
        "level", _gx(F.col("head")).alias("line_gx"), _gy(F.col("head")).alias("line_gy"),
        F.pmod(F.col("n") - F.col("far"), F.col("n")).alias("seq"), _gx(F.col("corner")).alias("gx"), _gy(F.col("corner")).alias("gy"),
    )
