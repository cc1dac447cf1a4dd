"""Running kernels on record batches, and the Arrow schemas of what they emit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import types as T

_ARROW_TYPES = {
    T.StringType: pa.string(),
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.BinaryType: pa.binary(),
    T.DoubleType: pa.float64(),
    T.BooleanType: pa.bool_(),
    T.TimestampType: pa.timestamp("us", tz="UTC"),
    T.ShortType: pa.int16(),
}


def arrow_schema(schema: T.StructType) -> pa.Schema:
    """The Arrow schema of a flat Spark schema of simple types."""
    return pa.schema([pa.field(f.name, _ARROW_TYPES[type(f.dataType)], f.nullable) for f in schema.fields])


# Bytes that a kernel gets at once, or a single row: it holds several copies of them.
PART_BYTES = 4 << 20
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_parts(batches: Iterator[pa.RecordBatch], made: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in order, a few megabytes at a time.

    Where a session asks for large batches, Spark fills them with dozens of rasters.  ``made`` is for
    kernels that unpack small rows: the bytes each row becomes, which are then a few megabytes as well.
    """
    for batch in batches:
        rows = max(1, PART_BYTES * len(batch) // max(1, batch.nbytes, made * len(batch)))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        del batch  # before Spark reads the next one


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package and get rasters a few megabytes at a time.

    A worker holds the last batch while it reads the next one, and a task has a worker for each kernel in
    a row, so Spark's usual 64 MB add up.  A size that the session sets itself stays.
    """
    from tessera.session import ship_package

    ship_package(spark)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(PART_BYTES))


def map_in_arrow(df, func, schema: T.StructType):
    """``df.mapInArrow`` in small parts, on prepared workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(small_parts(batches)), schema)


def apply_in_arrow(df, keys: list[str], func, schema: T.StructType):
    """``df.groupBy(*keys).applyInArrow`` in small parts, on prepared workers."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(key, small_parts(batches))

    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(run, schema)
