"""Data-quality checks that compare delivered cells with each other or with the feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import arrow_schema, map_in_arrow
from tessera.functions.raster import VOID, cell_array, decode_cell
from tessera.grid import DEFAULT_GRID, Grid
from tessera.sources.hgt import stageable
from tessera.functions.cellname import cell_lat, cell_lng

FEED_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("n_compared", T.LongType(), False),
        T.StructField("n_differ", T.LongType(), False),
        T.StructField("max_abs_diff", T.IntegerType(), True),
        T.StructField("sum_abs_diff", T.LongType(), False),
    ]
)


def _compare_group(grid: Grid):
    schema = arrow_schema(FEED_DIFF_SCHEMA)

    def compare(key, cell: pa.Table, feed: pa.Table) -> pa.Table:
        if cell.num_rows == 0 or feed.num_rows == 0:
            return schema.empty_table()
        grid_values = cell_array(cell.column("heights")[0].as_py(), grid).astype(np.int32)
        r = feed.column("r").to_numpy()
        c = feed.column("c").to_numpy()
        h = feed.column("h").to_numpy().astype(np.int32)
        v = grid_values[r, c]
        keep = (h != VOID) & (v != VOID)
        diff = np.abs(h[keep] - v[keep])
        if diff.size == 0:
            return schema.empty_table()
        lat, lng = (k.as_py() for k in key)
        return pa.Table.from_pydict(
            {
                "lat": [lat],
                "lng": [lng],
                "n_compared": [int(diff.size)],
                "n_differ": [int((diff != 0).sum())],
                "max_abs_diff": [int(diff.max())],
                "sum_abs_diff": [int(diff.sum(dtype=np.int64))],
            },
            schema=schema,
        )

    return compare


def feed_vs_cell_difference(latest: DataFrame, maxima: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Compare the current feed height at each position with the delivered cell value.

    ``latest`` is one row per position (lat, lng, r, c, h) and ``maxima`` one raster per
    cell (lat, lng, heights).  Both meet in a cogroup by cell: a group holds one raster and
    at most n*n positions, a bound set by the cell size rather than by the data volume.
    """
    feed = latest.select("lat", "lng", "r", "c", "h")
    from tessera.session import ship_package

    ship_package(latest.sparkSession)
    per_cell = (
        maxima.groupBy("lat", "lng")
        .cogroup(feed.groupBy("lat", "lng"))
        .applyInArrow(_compare_group(grid), FEED_DIFF_SCHEMA)
    )
    return per_cell.select(
        "lat",
        "lng",
        "n_compared",
        "n_differ",
        "max_abs_diff",
        (F.col("sum_abs_diff") / F.col("n_compared")).alias("mean_abs_diff"),
    )


# Heights a real terrain file can hold, in metres: below the Dead Sea shore to above Everest.
PLAUSIBLE_MIN = -500
PLAUSIBLE_MAX = 9000

BYTE_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("n_values", T.LongType(), False),
        T.StructField("implausible_be", T.DoubleType(), True),
        T.StructField("implausible_le", T.DoubleType(), True),
        T.StructField("roughness_be", T.DoubleType(), True),
        T.StructField("roughness_le", T.DoubleType(), True),
        T.StructField("byte_swapped", T.BooleanType(), False),
    ]
)


def _order_scores(values: np.ndarray, n: int) -> tuple[float | None, float | None]:
    """Share of implausible non-void heights and mean absolute step between row neighbours."""
    real = values[values != VOID]
    if real.size == 0:
        return None, None
    implausible = float(((real < PLAUSIBLE_MIN) | (real > PLAUSIBLE_MAX)).mean())
    grid = values.reshape(n, n).astype(np.int32)
    both = (grid[:, 1:] != VOID) & (grid[:, :-1] != VOID)
    steps = np.abs(np.diff(grid, axis=1))[both]
    rough = float(steps.mean()) if steps.size else None
    return implausible, rough


def _byte_order_batches(grid: Grid):
    schema = arrow_schema(BYTE_ORDER_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f: [] for f in BYTE_ORDER_SCHEMA.fieldNames()}
            for path, lat, lng, content in zip(
                *(batch.column(k).to_pylist() for k in ("path", "lat", "lng", "content"))
            ):
                count = min(len(content), grid.cell_bytes) // 2
                be = decode_cell(content, grid)
                le = be.byteswap()
                # Only delivered samples count; padding is zero either way.
                mask_n = count
                imp_be, rough_be = _order_scores(np.where(np.arange(be.size) < mask_n, be, VOID), grid.n)
                imp_le, rough_le = _order_scores(np.where(np.arange(le.size) < mask_n, le, VOID), grid.n)
                swapped = (
                    imp_be is not None
                    and imp_le is not None
                    and rough_be is not None
                    and rough_le is not None
                    and imp_le < imp_be
                    and rough_le < rough_be
                    and imp_be > 0.01
                )
                for k, v in zip(
                    BYTE_ORDER_SCHEMA.fieldNames(),
                    (path, lat, lng, count, imp_be, imp_le, rough_be, rough_le, bool(swapped)),
                ):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def detect_byte_swapped_files(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Score every decodable file under both byte orders and flag the swapped ones.

    A file written little-endian by mistake decodes (big-endian) into heights
    that jump across the whole int16 range.  The same bytes read the other way
    round give plausible, smooth terrain.  A file is flagged when the swapped
    reading has both fewer implausible heights and a smaller mean step between
    neighbours, and more than 1% of its normal reading is implausible.
    """
    located = files.where(stageable(files)).select(
        "path", cell_lat(F.col("path")).alias("lat"), cell_lng(F.col("path")).alias("lng"), "content"
    )
    return map_in_arrow(located, _byte_order_batches(grid), BYTE_ORDER_SCHEMA)
