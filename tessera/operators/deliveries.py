"""Cells delivered more than once and how much their copies disagree.

Copies of a cell are compared position by position through the element-wise
minimum and maximum over all copies: a position differs when they are not
equal.  Both reductions are associative, so, as for the mosaic, each
partition first folds the copies it holds (sorted by cell) and a single
shuffle by cell brings one partial pair per partition to a streaming merge.
A cell re-sent thousands of times therefore costs one n x n accumulator per
task, never the whole group in memory.
"""

from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import arrow_schema
from tessera.operators.folding import ROWS_PER_SALT, fold_by_key, salts_by_key
from tessera.functions.cellname import cell_lat, cell_lng
from tessera.grid import DEFAULT_GRID, Grid
from tessera.sources.hgt import decode_cells, staged_index

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("lo", T.BinaryType(), False),
        T.StructField("hi", T.BinaryType(), False),
    ]
)
DIFF_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("n_differing", T.LongType(), False),
    ]
)
_RANGE_ARROW = arrow_schema(RANGE_SCHEMA)


class _Range:
    def __init__(self):
        self.lo = None
        self.hi = None

    def add(self, lo: bytes, hi: bytes) -> None:
        a = np.frombuffer(lo, dtype="<i2")
        b = np.frombuffer(hi, dtype="<i2")
        if self.lo is None:
            self.lo, self.hi = a.copy(), b.copy()
        else:
            np.minimum(self.lo, a, out=self.lo)
            np.maximum(self.hi, b, out=self.hi)


def _fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, acc = None, None
    for batch in batches:
        out = {n: [] for n in RANGE_SCHEMA.fieldNames()}
        for lat, lng, h in zip(*(batch.column(n).to_pylist() for n in ("lat", "lng", "heights"))):
            if (lat, lng) != key:
                if acc is not None:
                    _emit(out, key, acc)
                key, acc = (lat, lng), _Range()
            acc.add(h, h)
        if out["lat"]:
            yield pa.RecordBatch.from_pydict(out, schema=_RANGE_ARROW)
    if acc is not None:
        out = {n: [] for n in RANGE_SCHEMA.fieldNames()}
        _emit(out, key, acc)
        yield pa.RecordBatch.from_pydict(out, schema=_RANGE_ARROW)


def _refold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold consecutive partial ranges of the same cell (input sorted by cell)."""
    key, acc = None, None
    for batch in batches:
        out = {n: [] for n in RANGE_SCHEMA.fieldNames()}
        for lat, lng, lo, hi in zip(*(batch.column(n).to_pylist() for n in ("lat", "lng", "lo", "hi"))):
            if (lat, lng) != key:
                if acc is not None:
                    _emit(out, key, acc)
                key, acc = (lat, lng), _Range()
            acc.add(lo, hi)
        if out["lat"]:
            yield pa.RecordBatch.from_pydict(out, schema=_RANGE_ARROW)
    if acc is not None:
        out = {n: [] for n in RANGE_SCHEMA.fieldNames()}
        _emit(out, key, acc)
        yield pa.RecordBatch.from_pydict(out, schema=_RANGE_ARROW)


def _emit(out, key, acc: _Range) -> None:
    out["lat"].append(key[0])
    out["lng"].append(key[1])
    out["lo"].append(acc.lo.tobytes())
    out["hi"].append(acc.hi.tobytes())


def _final(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc = _Range()
    for batch in batches:
        for lo, hi in zip(batch.column("lo").to_pylist(), batch.column("hi").to_pylist()):
            acc.add(lo, hi)
    lat, lng = (k.as_py() for k in key)
    yield pa.RecordBatch.from_pydict(
        {"lat": [lat], "lng": [lng], "n_differing": [int((acc.lo != acc.hi).sum())]},
        schema=arrow_schema(DIFF_SCHEMA),
    )


def differing_positions(cells: DataFrame, rows_per_salt: int = ROWS_PER_SALT, key_rows: DataFrame | None = None) -> DataFrame:
    """Per (lat, lng): positions where the staged copies do not all agree.

    A cell delivered many times is split across salted partial folds first.
    ``key_rows`` (one (lat, lng) row per copy, from names) finds such cells
    without reading rasters; by default the cells' own lat and lng are used.
    """
    keys = ["lat", "lng"]
    salts = salts_by_key((cells if key_rows is None else key_rows).select(*keys), keys, rows_per_salt)
    return fold_by_key(cells.select(*keys, "heights"), keys, _fold_runs, RANGE_SCHEMA, _refold_runs, _final, DIFF_SCHEMA, salts)


def duplicate_cell_deliveries(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cells staged from two or more paths: copies, first and last delivery, disagreement.

    ``files`` is a height-file listing (path, modification_time, length,
    content).  Grouping reads names and lengths only; just the files of
    duplicated cells are decoded.  The set of duplicated cells is broadcast: it
    holds at most one row per cell name, which the naming scheme bounds (two
    signed latitude digits and three signed longitude digits).
    """
    index = staged_index(files)
    groups = (
        index.groupBy("lat", "lng")
        .agg(
            F.count("*").alias("n_files"),
            F.min(F.struct("modification_time", "path")).alias("first"),
            F.max(F.struct("modification_time", "path")).alias("last"),
        )
        .where(F.col("n_files") >= 2)
        .select("lat", "lng", "n_files", F.col("first.path").alias("first_path"), F.col("last.path").alias("last_path"))
    )
    dup_keys = F.broadcast(groups.select("lat", "lng"))
    located = files.withColumn("lat", cell_lat(F.col("path"))).withColumn("lng", cell_lng(F.col("path")))
    dup_files = located.join(dup_keys, ["lat", "lng"], "left_semi").drop("lat", "lng")
    dup_index = index.join(dup_keys, ["lat", "lng"], "left_semi")
    diffs = differing_positions(decode_cells(dup_files, grid), key_rows=dup_index)
    return groups.join(diffs, ["lat", "lng"], "left").select(
        "lat", "lng", "n_files", "first_path", "last_path", F.coalesce("n_differing", F.lit(0)).cast("long").alias("n_differing")
    )
