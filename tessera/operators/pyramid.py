"""The zoom pyramid: each level made from the rounded level below.

A parent tile (z-1, x div 2, y div 2) lays out up to four children 2 x 2 by
quadrant x mod 2 + 2 (y mod 2), fills missing children with sea and averages
2 x 2 blocks, (a + b + c + d + 2) div 4 per channel.  Since the tile side is
even, no block straddles two children: each child is halved on its own side
of the shuffle, so only a quarter of the pixels cross it, and the parent is a
plain placement of four quarter images.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import arrow_schema, map_in_arrow
from tessera.functions.placement import parent_xy, quadrant
from tessera.functions.raster import halve_rgb, place_quadrants
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette
from tessera.operators.render import RGB_TILE_SCHEMA
from tessera.session import materialize

HALF_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("half", T.BinaryType(), False),
    ]
)
QUADS_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("present", T.IntegerType(), False),
        T.StructField("rgb", T.BinaryType(), False),
    ]
)


def _halve_batches(grid: Grid):
    schema = arrow_schema(HALF_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [halve_rgb(v, grid.t) for v in batch.column("rgb").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("z"), batch.column("x"), batch.column("y"), pa.array(halves, pa.binary())],
                schema=schema,
            )

    return run


def _group_children(children: DataFrame, image: str) -> DataFrame:
    """Children (z, x, y, <image>) -> one row per parent with columns q0..q3 (null if absent)."""
    keyed = children.select(
        (F.col("z") - 1).alias("pz"),
        parent_xy(F.col("x")).alias("px"),
        parent_xy(F.col("y")).alias("py"),
        quadrant(F.col("x"), F.col("y")).alias("q"),
        F.col(image).alias("img"),
    )
    return (
        keyed.groupBy("pz", "px", "py")
        .agg(*[F.max(F.when(F.col("q") == q, F.col("img"))).alias(f"q{q}") for q in range(4)])
        .withColumnRenamed("pz", "z")
        .withColumnRenamed("px", "x")
        .withColumnRenamed("py", "y")
    )


def _place_batches(side: int, palette: Palette, schema: T.StructType, with_present: bool):
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quads = [batch.column(f"q{q}").to_pylist() for q in range(4)]
            images, present = [], []
            for row in zip(*quads):
                images.append(place_quadrants(list(row), side, palette))
                present.append(sum(1 << q for q, v in enumerate(row) if v is not None))
            arrays = [batch.column("z"), batch.column("x"), batch.column("y")]
            if with_present:
                arrays.append(pa.array(present, pa.int32()))
            arrays.append(pa.array(images, pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    return run


def zoom_out(level: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """One pyramid step: tiles (z, x, y, rgb) -> their parents at z - 1."""
    halves = map_in_arrow(level.select("z", "x", "y", "rgb"), _halve_batches(grid), HALF_SCHEMA)
    grouped = _group_children(halves, "half")
    return map_in_arrow(grouped, _place_batches(grid.t // 2, palette, RGB_TILE_SCHEMA, False), RGB_TILE_SCHEMA)


def compose_quads(level: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Children -> one 2t x 2t image per parent (z-1, x, y, present, rgb), sea where absent.

    ``present`` is the sum of 2^quadrant over the children found.
    """
    grouped = _group_children(level.select("z", "x", "y", "rgb"), "rgb")
    return map_in_arrow(grouped, _place_batches(grid.t, palette, QUADS_SCHEMA, True), QUADS_SCHEMA)


def build_pyramid(
    base: DataFrame,
    grid: Grid = DEFAULT_GRID,
    palette: Palette = DEFAULT_PALETTE,
    min_zoom: int = 0,
    keep_base: bool = True,
) -> DataFrame:
    """All levels from the base zoom down to ``min_zoom``.

    Each level is computed once and checkpointed in the shared folder before
    the next is made from it, so no level is recomputed from the base and a
    lost executor costs at most one level.  Levels shrink about four-fold per
    step; adaptive execution coalesces their shuffle partitions.
    """
    current = materialize(base.select("z", "x", "y", "rgb"))
    levels = [current] if keep_base else []
    for _ in range(grid.zoom, min_zoom, -1):
        current = materialize(zoom_out(current, grid, palette))
        levels.append(current)
    return reduce(DataFrame.unionByName, levels)


def refresh_pyramid(
    changed: DataFrame, siblings: Callable[[DataFrame, int], DataFrame], grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE
) -> DataFrame:
    """Changed base tiles (z, x, y, rgb) with all their ancestors, made anew.

    A null ``rgb`` marks a tile that is gone; a parent without any child is gone as well.
    ``siblings(tiles, zoom)`` gives the readable tiles (z, x, y, rgb) that share a parent with the given
    ones, from an earlier render.  Nothing else is read or rendered, so the work follows the change.
    """
    current = materialize(changed.select("z", "x", "y", "rgb"))
    levels = [current]
    for zoom in range(grid.zoom, 0, -1):
        children = current.where(F.col("rgb").isNotNull()).unionByName(siblings(current, zoom))
        parents = current.select(
            F.lit(zoom - 1).alias("z"), parent_xy(F.col("x")).alias("x"), parent_xy(F.col("y")).alias("y")
        ).distinct()
        current = materialize(parents.join(zoom_out(children, grid, palette), ["z", "x", "y"], "left"))
        levels.append(current)
    return reduce(DataFrame.unionByName, levels)
