"""Height files: validation, location and decoding into packed cells.

A delivered file is staged when its name carries cell coordinates and its
length is even; short files are padded with zeros and long ones truncated to
n*n samples, exactly as a reader of the raw layout would.  Everything else is
quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import map_in_arrow, small_parts
from tessera.functions.cellname import cell_lat, cell_lng, name_is_valid
from tessera.functions.raster import decode_cell
from tessera.grid import DEFAULT_GRID, Grid
from tessera.session import spread

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("heights", T.BinaryType(), False),
    ]
)

# Reasons a file is not staged, in the order they are checked.
STATUS_BAD_NAME = "bad_name"
STATUS_ODD_LENGTH = "odd_length"


def locate(files: DataFrame, path: str = "path") -> DataFrame:
    """Add lat, lng (null for an invalid name) and valid."""
    p = F.col(path)
    return files.withColumn("lat", cell_lat(p)).withColumn("lng", cell_lng(p)).withColumn("valid", name_is_valid(p))


def file_status(grid: Grid = DEFAULT_GRID) -> F.Column:
    """First applicable of bad_name, empty, odd_length, short, long, ok."""
    length = F.col("length")
    return (
        F.when(~name_is_valid(F.col("path")), F.lit(STATUS_BAD_NAME))
        .when(length == 0, F.lit("empty"))
        .when(F.pmod(length, F.lit(2)) == 1, F.lit(STATUS_ODD_LENGTH))
        .when(length < grid.cell_bytes, F.lit("short"))
        .when(length > grid.cell_bytes, F.lit("long"))
        .otherwise(F.lit("ok"))
    )


def validate(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """path, lat, lng, length, status for every file; content is not read."""
    return locate(files.select("path", "length")).select(
        "path", "lat", "lng", "length", file_status(grid).alias("status")
    )


def stageable(files: DataFrame) -> F.Column:
    """Rows that can be decoded: valid name and even length."""
    return name_is_valid(F.col("path")) & (F.pmod(F.col("length"), F.lit(2)) == 0)


def rejected(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Quarantine rows: path, modification_time, length, reason."""
    return files.select("path", "modification_time", "length").withColumn("reason", file_status(grid)).where(
        F.col("reason").isin(STATUS_BAD_NAME, STATUS_ODD_LENGTH)
    )


def _decode_batches(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches, made=grid.cell_bytes):
            contents = batch.column("content").to_pylist()
            heights = [decode_cell(c, grid).tobytes() for c in contents]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("path"),
                    batch.column("lat"),
                    batch.column("lng"),
                    pa.array([len(c) for c in contents], pa.int64()),
                    pa.array(heights, pa.binary()),
                ],
                names=CELLS_SCHEMA.fieldNames(),
            )

    return run


def decode_cells(files: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Stageable files -> cells(path, lat, lng, size, heights), one row per path.

    ``heights`` holds n*n little-endian int16 samples, row-major, voids kept.
    The decode is a narrow map: no shuffle, one file at a time in each task.
    """
    return map_in_arrow(spread(located_content(files)), _decode_batches(grid), CELLS_SCHEMA)


def located_content(files: DataFrame) -> DataFrame:
    """Stageable files as (path, lat, lng, content); names are parsed in Catalyst."""
    return files.where(stageable(files)).select(
        "path", cell_lat(F.col("path")).alias("lat"), cell_lng(F.col("path")).alias("lng"), "content"
    )


def staged_index(files: DataFrame) -> DataFrame:
    """Stageable files without their content: path, lat, lng, size, modification_time.

    Anything that needs only names and lengths reads this and never decodes.
    """
    return files.where(stageable(files)).select(
        "path",
        cell_lat(F.col("path")).alias("lat"),
        cell_lng(F.col("path")).alias("lng"),
        F.col("length").alias("size"),
        "modification_time",
    )
