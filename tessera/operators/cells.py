"""Operators on located cells: placement, coverage, fragments and cell statistics.

Coverage is pure column arithmetic (``sequence`` + ``explode``), so Catalyst
keeps it in generated code.  Cutting and per-cell statistics touch 1.4 million
samples per cell and run as narrow Arrow kernels, one cell at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import arrow_schema, map_in_arrow
from tessera.functions.placement import floor_div
from tessera.functions.raster import VOID, cell_array, cell_windows, decode_cell
from tessera.grid import DEFAULT_GRID, Grid

FRAGMENT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("row_off", T.IntegerType(), False),
        T.StructField("col_off", T.IntegerType(), False),
        T.StructField("n_rows", T.IntegerType(), False),
        T.StructField("n_cols", T.IntegerType(), False),
        T.StructField("heights", T.BinaryType(), False),
    ]
)


def index_cells(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """lat, lng -> global pixel origin, first base tile and offset in it."""
    gx0 = ((F.lit(180) + F.col("lng")) * F.lit(grid.n)).cast("int")
    gy0 = ((F.lit(grid.top) - F.col("lat")) * F.lit(grid.n)).cast("int")
    return cells.select(
        "lat",
        "lng",
        gx0.alias("gx0"),
        gy0.alias("gy0"),
    ).select(
        "lat",
        "lng",
        "gx0",
        "gy0",
        floor_div(F.col("gx0"), grid.s).alias("x0"),
        floor_div(F.col("gy0"), grid.s).alias("y0"),
        F.pmod(F.col("gx0"), F.lit(grid.s)).cast("int").alias("x_off"),
        F.pmod(F.col("gy0"), F.lit(grid.s)).cast("int").alias("y_off"),
    )


def _axis_windows(origin: str, grid: Grid, tile: str, first: str, count: str, off: str) -> list[F.Column]:
    lo = F.greatest(F.col(tile) * F.lit(grid.s), F.col(origin))
    hi = F.least((F.col(tile) + 1) * F.lit(grid.s), F.col(origin) + F.lit(grid.n))
    return [
        (lo - F.col(origin)).cast("int").alias(first),
        (hi - lo).cast("int").alias(count),
        (lo - F.col(tile) * F.lit(grid.s)).cast("int").alias(off),
    ]


def cover_tiles(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per (cell, base tile) with the window of the cell inside the tile.

    A cell spans two or three tiles per axis: 4, 6 or 9 rows.  The window is
    col0/row0 (first cell column/row in the tile), n_cols/n_rows and
    col_off/row_off (their pixel position in the tile).
    """
    idx = index_cells(cells.select("lat", "lng"), grid)
    last_x = floor_div(F.col("gx0") + F.lit(grid.n - 1), grid.s)
    last_y = floor_div(F.col("gy0") + F.lit(grid.n - 1), grid.s)
    spread = idx.withColumn("x", F.explode(F.sequence(F.col("x0"), last_x))).withColumn(
        "y", F.explode(F.sequence(F.col("y0"), last_y))
    )
    col0, n_cols, col_off = _axis_windows("gx0", grid, "x", "col0", "n_cols", "col_off")
    row0, n_rows, row_off = _axis_windows("gy0", grid, "y", "row0", "n_rows", "row_off")
    return spread.select(
        "lat", "lng", F.lit(grid.zoom).alias("z"), "x", "y", col0, row0, n_cols, n_rows, col_off, row_off
    )


def _cut_batches(grid: Grid, column: str = "heights", decode: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: [] for name in FRAGMENT_SCHEMA.fieldNames()}
            paths = batch.column("path").to_pylist()
            lats = batch.column("lat").to_pylist()
            lngs = batch.column("lng").to_pylist()
            heights = batch.column(column).to_pylist()
            for path, lat, lng, data in zip(paths, lats, lngs, heights):
                cell = decode_cell(data, grid).reshape(grid.n, grid.n) if decode else cell_array(data, grid)
                for x, y, row0, col0, n_rows, n_cols, row_off, col_off in cell_windows(lat, lng, grid):
                    cols["path"].append(path)
                    cols["z"].append(grid.zoom)
                    cols["x"].append(x)
                    cols["y"].append(y)
                    cols["row_off"].append(row_off)
                    cols["col_off"].append(col_off)
                    cols["n_rows"].append(n_rows)
                    cols["n_cols"].append(n_cols)
                    window = cell[row0 : row0 + n_rows, col0 : col0 + n_cols]
                    cols["heights"].append(np.ascontiguousarray(window).tobytes())
                # Emit per cell so that output batches stay a few megabytes.
                yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema(FRAGMENT_SCHEMA))
                cols = {name: [] for name in FRAGMENT_SCHEMA.fieldNames()}

    return run


def cut_fragments(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cut every cell along base-tile boundaries: one fragment per (path, tile).

    Each fragment holds its n_rows x n_cols samples, unpadded, positioned in its
    tile by row_off/col_off.  Samples never wrap past a tile edge, so each
    sample lands in exactly one fragment.  A narrow map: no shuffle.
    """
    return map_in_arrow(cells.select("path", "lat", "lng", "heights"), _cut_batches(grid), FRAGMENT_SCHEMA)


def cut_files(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Decode stageable height files and cut them into fragments in one pass.

    The same result as ``cut_fragments(decode_cells(files))``, but each file
    crosses into Python once, which halves the data moved for a render that
    starts from raw files.
    """
    from tessera.session import spread
    from tessera.sources.hgt import located_content

    return map_in_arrow(spread(located_content(files)), _cut_batches(grid, "content", True), FRAGMENT_SCHEMA)


CELL_STATS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("n_void", T.LongType(), False),
        T.StructField("n_zero", T.LongType(), False),
        T.StructField("min_h", T.IntegerType(), True),
        T.StructField("max_h", T.IntegerType(), True),
        T.StructField("sum_h", T.LongType(), False),
        T.StructField("max_all", T.IntegerType(), False),
    ]
)


def _stats_batches(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in CELL_STATS_SCHEMA.fieldNames()}
            for path, lat, lng, data in zip(
                batch.column("path").to_pylist(),
                batch.column("lat").to_pylist(),
                batch.column("lng").to_pylist(),
                batch.column("heights").to_pylist(),
            ):
                h = np.frombuffer(data, dtype="<i2")
                void = h == VOID
                real = h[~void]
                out["path"].append(path)
                out["lat"].append(lat)
                out["lng"].append(lng)
                out["n_void"].append(int(void.sum()))
                out["n_zero"].append(int((h == 0).sum()))
                out["min_h"].append(int(real.min()) if real.size else None)
                out["max_h"].append(int(real.max()) if real.size else None)
                out["sum_h"].append(int(real.sum(dtype=np.int64)))
                out["max_all"].append(int(h.max()))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema(CELL_STATS_SCHEMA))

    return run


def cell_stats(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per staged path: voids, zeros, min/max/sum of real heights, max over all values."""
    return map_in_arrow(cells.select("path", "lat", "lng", "heights"), _stats_batches(grid), CELL_STATS_SCHEMA)


def max_elevation_per_cell(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Highest decoded value of each (lat, lng) over all its staged copies.

    The per-copy maximum is computed next to the data; only one small row per
    copy reaches the (partially aggregated) shuffle by cell.
    """
    return (
        cell_stats(cells, grid)
        .groupBy("lat", "lng")
        .agg(F.count("*").alias("n_copies"), F.max("max_all").cast("int").alias("max_h"))
    )


LONG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("r", T.IntegerType(), False),
        T.StructField("c", T.IntegerType(), False),
        T.StructField("h", T.IntegerType(), False),
    ]
)


def _long_batches(grid: Grid, rows_per_batch: int):
    n = grid.n
    out_schema = arrow_schema(LONG_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, lat, lng, data in zip(
                batch.column("path").to_pylist(),
                batch.column("lat").to_pylist(),
                batch.column("lng").to_pylist(),
                batch.column("heights").to_pylist(),
            ):
                cell = cell_array(data, grid)
                for r0 in range(0, n, rows_per_batch):
                    block = cell[r0 : r0 + rows_per_batch]
                    k = block.size
                    rr = np.repeat(np.arange(r0, r0 + block.shape[0], dtype=np.int32), n)
                    cc = np.tile(np.arange(n, dtype=np.int32), block.shape[0])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * k, pa.string()),
                            pa.array(np.full(k, lat, dtype=np.int32)),
                            pa.array(np.full(k, lng, dtype=np.int32)),
                            pa.array(rr),
                            pa.array(cc),
                            pa.array(block.ravel().astype(np.int32)),
                        ],
                        schema=out_schema,
                    )

    return run


def cell_samples_long(cells: DataFrame, grid: Grid = DEFAULT_GRID, rows_per_batch: int = 64) -> DataFrame:
    """Unpack each cell into one row per sample (path, lat, lng, r, c, h).

    The long form joins with point data; it is n*n rows per cell, emitted in
    blocks of cell rows so that memory stays bounded.
    """
    return map_in_arrow(cells.select("path", "lat", "lng", "heights"), _long_batches(grid, rows_per_batch), LONG_SCHEMA)


EDGE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("edge", T.StringType(), False),
        T.StructField("values", T.ArrayType(T.IntegerType(), False), False),
    ]
)


def _edge_batches(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"lat": [], "lng": [], "edge": [], "values": []}
            for lat, lng, data in zip(
                batch.column("lat").to_pylist(), batch.column("lng").to_pylist(), batch.column("heights").to_pylist()
            ):
                cell = cell_array(data, grid)
                for edge, values in (
                    ("top", cell[0]),
                    ("bottom", cell[-1]),
                    ("left", cell[:, 0]),
                    ("right", cell[:, -1]),
                ):
                    out["lat"].append(lat)
                    out["lng"].append(lng)
                    out["edge"].append(edge)
                    out["values"].append(values.astype(np.int32).tolist())
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [
                        pa.field("lat", pa.int32(), False),
                        pa.field("lng", pa.int32(), False),
                        pa.field("edge", pa.string(), False),
                        pa.field("values", pa.list_(pa.field("element", pa.int32(), False)), False),
                    ]
                ),
            )

    return run


def cell_edges(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The four border lines of every staged copy: lat, lng, edge, values."""
    return map_in_arrow(cells.select("lat", "lng", "heights"), _edge_batches(grid), EDGE_SCHEMA)


def cell_edge_mismatch(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Positions where neighbouring cells disagree on their shared edge.

    Each cell's edge is the element-wise maximum over its copies.  Row n-1 of
    (lat, lng) meets row 0 of (lat-1, lng) (south) and column n-1 meets column 0
    of (lat, lng+1) (east).  Both lines of a shared edge get the same key, so one
    pass over the cells and one partially aggregated maximum put them side by side.
    """
    edge = F.col("edge")
    lines = cell_edges(cells, grid).select(
        F.when(edge == "top", F.col("lat") + 1).otherwise(F.col("lat")).alias("lat"),
        F.when(edge == "left", F.col("lng") - 1).otherwise(F.col("lng")).alias("lng"),
        F.when(edge.isin("top", "bottom"), "south").otherwise("east").alias("side"),
        edge.isin("bottom", "right").alias("own"),
        F.posexplode("values").alias("i", "v"),
    )
    return (
        lines.groupBy("lat", "lng", "side", "i")
        .agg(F.max(F.when(F.col("own"), F.col("v"))).alias("a"), F.max(F.when(~F.col("own"), F.col("v"))).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("lat", "lng", "side")
        .agg(F.sum((F.col("a") != F.col("b")).cast("long")).alias("n_mismatch"))
    )
