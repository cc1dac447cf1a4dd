"""Merging fragments into base-zoom height tiles.

A *patch* is a rectangle of int16 heights placed in a tile, with an optional
coverage mask (null means every sample of the rectangle is present):

    z, x, y, row_off, col_off, n_rows, n_cols, heights, mask

Merging takes the element-wise maximum of everything placed on a pixel.  The
maximum is associative and commutative, so it is done in two phases:

1. map side: each partition is sorted by tile and consecutive patches of a tile
   are merged, so a tile leaves a partition as one cropped patch however many
   copies of a cell that partition held;
2. one shuffle by tile, then a streaming merge that sees the (few) partial
   patches of a tile one Arrow batch at a time.

Memory per task is one tile accumulator, whatever the size of a group, so a
cell delivered thousands of times does not overload a task.
"""

from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.raster import UNCOVERED, VOID, band_counts, pack_mask, unpack_mask
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette
from tessera.functions.arrow import arrow_schema, map_in_arrow
from tessera.operators.cells import cover_tiles, cut_files, cut_fragments
from tessera.operators.folding import ROWS_PER_SALT, fold_by_key, salts_by_key
from tessera.sources.hgt import staged_index

PATCH_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("row_off", T.IntegerType(), False),
        T.StructField("col_off", T.IntegerType(), False),
        T.StructField("n_rows", T.IntegerType(), False),
        T.StructField("n_cols", T.IntegerType(), False),
        T.StructField("heights", T.BinaryType(), False),
        T.StructField("mask", T.BinaryType(), True),
    ]
)

# A merged tile: raw maximum (voids kept, 0 where uncovered) and its coverage.
RAW_TILE_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("heights", T.BinaryType(), False),
        T.StructField("mask", T.BinaryType(), True),
    ]
)

HEIGHT_TILE_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("heights", T.BinaryType(), False),
    ]
)

_PATCH_ARROW = arrow_schema(PATCH_SCHEMA)
_RAW_ARROW = arrow_schema(RAW_TILE_SCHEMA)


class _Accumulator:
    """Element-wise maximum over patches of one tile, in int32 with a sentinel."""

    def __init__(self, s: int):
        self.s = s
        self.acc = np.full((s, s), UNCOVERED, dtype=np.int32)

    def add(self, row_off, col_off, n_rows, n_cols, heights, mask) -> None:
        vals = np.frombuffer(heights, dtype="<i2").reshape(n_rows, n_cols)
        region = self.acc[row_off : row_off + n_rows, col_off : col_off + n_cols]
        if mask is None:
            np.maximum(region, vals, out=region)
        else:
            m = unpack_mask(mask, (n_rows, n_cols))
            region[m] = np.maximum(region[m], vals[m])

    def covered(self) -> np.ndarray:
        return self.acc > UNCOVERED

    def cropped_patch(self):
        """(row_off, col_off, n_rows, n_cols, heights, mask) of the covered bounding box.

        Without any covered pixel it is one uncovered pixel, so the tile itself is not lost.
        """
        cov = self.covered()
        rows = np.flatnonzero(cov.any(axis=1))
        cols = np.flatnonzero(cov.any(axis=0))
        if rows.size == 0:
            return 0, 0, 1, 1, bytes(2), pack_mask(np.zeros((1, 1), dtype=bool))
        r0, r1, c0, c1 = rows[0], rows[-1] + 1, cols[0], cols[-1] + 1
        box = self.acc[r0:r1, c0:c1]
        box_cov = cov[r0:r1, c0:c1]
        heights = np.where(box_cov, box, 0).astype("<i2").tobytes()
        mask = None if box_cov.all() else pack_mask(box_cov)
        return int(r0), int(c0), int(r1 - r0), int(c1 - c0), heights, mask

    def raw_tile(self):
        """(heights, mask) of the whole tile: raw maximum, 0 where uncovered."""
        cov = self.covered()
        heights = np.where(cov, self.acc, 0).astype("<i2").tobytes()
        mask = None if cov.all() else pack_mask(cov)
        return heights, mask


def _rows(batch: pa.RecordBatch):
    names = ("z", "x", "y", "row_off", "col_off", "n_rows", "n_cols", "heights", "mask")
    cols = [batch.column(n).to_pylist() for n in names]
    return zip(*cols)


def _combine_runs(grid: Grid):
    """Map side: merge consecutive patches of the same tile (input sorted by tile)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        acc = None
        for batch in batches:
            out = {n: [] for n in PATCH_SCHEMA.fieldNames()}
            for z, x, y, ro, co, nr, nc, h, m in _rows(batch):
                if (z, x, y) != key:
                    if acc is not None:
                        _emit_patch(out, key, acc)
                    key, acc = (z, x, y), _Accumulator(grid.s)
                acc.add(ro, co, nr, nc, h, m)
            if out["z"]:
                yield pa.RecordBatch.from_pydict(out, schema=_PATCH_ARROW)
        if acc is not None:
            out = {n: [] for n in PATCH_SCHEMA.fieldNames()}
            _emit_patch(out, key, acc)
            yield pa.RecordBatch.from_pydict(out, schema=_PATCH_ARROW)

    return run


def _emit_patch(out, key, acc: _Accumulator) -> None:
    z, x, y = key
    ro, co, nr, nc, h, m = acc.cropped_patch()
    for name, v in zip(PATCH_SCHEMA.fieldNames(), (z, x, y, ro, co, nr, nc, h, m)):
        out[name].append(v)


def _final_merge(grid: Grid):
    def merge(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = _Accumulator(grid.s)
        for batch in batches:
            for _, _, _, ro, co, nr, nc, h, m in _rows(batch):
                acc.add(ro, co, nr, nc, h, m)
        heights, mask = acc.raw_tile()
        z, x, y = (k.as_py() for k in key)
        yield pa.RecordBatch.from_pydict(
            {"z": [z], "x": [x], "y": [y], "heights": [heights], "mask": [mask]}, schema=_RAW_ARROW
        )

    return merge


def fragments_as_patches(fragments: DataFrame) -> DataFrame:
    return fragments.select(
        "z", "x", "y", "row_off", "col_off", "n_rows", "n_cols", "heights", F.lit(None).cast("binary").alias("mask")
    )


def tiles_as_patches(raw_tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Raw merged tiles as patches that cover their whole tile, to be merged with others."""
    whole = [F.lit(0).alias("row_off"), F.lit(0).alias("col_off"), F.lit(grid.s).alias("n_rows"), F.lit(grid.s).alias("n_cols")]
    return raw_tiles.select("z", "x", "y", *whole, "heights", "mask")


def merge_patches(patches: DataFrame, salts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Patches -> one raw tile per (z, x, y): element-wise maximum and coverage.

    ``salts`` (see :func:`tile_salts`) splits tiles that very many inputs touch.
    """
    tile = ["z", "x", "y"]
    return fold_by_key(
        patches.select(*PATCH_SCHEMA.fieldNames()),
        tile,
        _combine_runs(grid),
        PATCH_SCHEMA,
        _combine_runs(grid),
        _final_merge(grid),
        RAW_TILE_SCHEMA,
        salts,
    )


def tile_salts(cell_keys: DataFrame, grid: Grid = DEFAULT_GRID, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Into how many parts to split the base tiles that many input cells overlap, from (lat, lng) rows only."""
    tiles = cover_tiles(cell_keys.select("lat", "lng"), grid).select("z", "x", "y")
    return salts_by_key(tiles, ["z", "x", "y"], rows_per_salt)


def raw_cell_mosaic(cells: DataFrame, grid: Grid = DEFAULT_GRID, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Staged cells -> raw merged base tiles (every tile a cell overlaps)."""
    return merge_patches(fragments_as_patches(cut_fragments(cells, grid)), tile_salts(cells, grid, rows_per_salt), grid)


def mosaic_of_tiles(cells: DataFrame, tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Staged cells -> raw merged tiles for the given base tiles (z, x, y) only.

    Which cells overlap them follows from names, so the rasters of all others are never read.
    Tiles without a cell are absent.  The broadcasts are bounded by the grid.
    """
    tiles = F.broadcast(tiles.select("z", "x", "y").distinct())
    keys = cells.select("lat", "lng").distinct()
    needed = cover_tiles(keys, grid).join(tiles, ["z", "x", "y"], "left_semi").select("lat", "lng").distinct()
    subset = cells.join(F.broadcast(needed), ["lat", "lng"], "left_semi")
    patches = fragments_as_patches(cut_fragments(subset, grid)).join(tiles, ["z", "x", "y"], "left_semi")
    return merge_patches(patches, tile_salts(subset, grid), grid)


def raw_file_mosaic(files: DataFrame, grid: Grid = DEFAULT_GRID, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Raw height files -> raw merged base tiles, decoding and cutting in one pass."""
    salts = tile_salts(staged_index(files), grid, rows_per_salt)
    return merge_patches(fragments_as_patches(cut_files(files, grid)), salts, grid)


def _clamp_batches(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = [
                np.maximum(np.frombuffer(h, dtype="<i2"), 0).astype("<i2").tobytes()
                for h in batch.column("heights").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("z"), batch.column("x"), batch.column("y"), pa.array(heights, pa.binary())],
                names=HEIGHT_TILE_SCHEMA.fieldNames(),
            )

    return run


def height_tiles(raw_tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Raw tiles -> map heights: below 0 (voids too) and uncovered become 0."""
    return map_in_arrow(raw_tiles.select("z", "x", "y", "heights"), _clamp_batches(grid), HEIGHT_TILE_SCHEMA)


def mosaic_tiles(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Staged cells -> s x s height tiles (z, x, y, heights), all sea tiles included."""
    return height_tiles(raw_cell_mosaic(cells, grid), grid)


def mosaic_files(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Raw height files -> s x s height tiles, as ``mosaic_tiles`` over their decoded cells."""
    return height_tiles(raw_file_mosaic(files, grid), grid)


VOID_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("n_covered", T.LongType(), False),
        T.StructField("n_void", T.LongType(), False),
    ]
)


def _void_batches(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {n: [] for n in VOID_SCHEMA.fieldNames()}
            for z, x, y, h, m in zip(*(batch.column(n).to_pylist() for n in ("z", "x", "y", "heights", "mask"))):
                vals = np.frombuffer(h, dtype="<i2")
                cov = np.ones(vals.size, dtype=bool) if m is None else unpack_mask(m, (grid.s, grid.s)).ravel()
                out["z"].append(z)
                out["x"].append(x)
                out["y"].append(y)
                out["n_covered"].append(int(cov.sum()))
                out["n_void"].append(int(((vals == VOID) & cov).sum()))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema(VOID_SCHEMA))

    return run


def void_share_per_tile(raw_tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Raw merged tiles -> covered pixels and those where every placed value is a void."""
    return map_in_arrow(raw_tiles, _void_batches(grid), VOID_SCHEMA)


BAND_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("band", T.IntegerType(), False),
        T.StructField("n_pixels", T.LongType(), False),
    ]
)


def _band_batches(palette: Palette):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {n: [] for n in BAND_SCHEMA.fieldNames()}
            for z, x, y, h in zip(*(batch.column(n).to_pylist() for n in ("z", "x", "y", "heights"))):
                counts = band_counts(np.frombuffer(h, dtype="<i2"), palette)
                for band, n in enumerate(counts):
                    if n:
                        for name, v in zip(BAND_SCHEMA.fieldNames(), (z, x, y, band, int(n))):
                            out[name].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema(BAND_SCHEMA))

    return run


def tile_band_counts(tiles: DataFrame, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Height tiles -> (z, x, y, band, n_pixels) for every band present."""
    return map_in_arrow(tiles.select("z", "x", "y", "heights"), _band_batches(palette), BAND_SCHEMA)
