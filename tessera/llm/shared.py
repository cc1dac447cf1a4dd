"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# For bytes.translate: A-Z become a-z, and ASCII other than letters and digits becomes a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text, nulls as empty texts, a few at a time."""
    for start in range(0, len(texts), 256):
        for value in texts.slice(start, 256).cast(pa.binary()).to_pylist():
            yield value or b""


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Gather row tuples into Arrow batches of bounded length."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table does not use yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def word_hashes(words: Column) -> Column:
    """A 64-bit hash of every word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def run_hashes(hashed: Column, width: int) -> Column:
    """64-bit hashes of every run of `width` hashed words, repeats included.

    A text of fewer words gives one hash of its whole word sequence, and a text
    without words an empty array.  Pass a plain column: it is used several times.
    """
    starts = F.sequence(F.lit(0), F.size(hashed) - F.lit(width))
    return (
        F.when(F.size(hashed) >= width, F.transform(starts, lambda i: F.xxhash64(*[hashed[i + F.lit(k)] for k in range(width)])))
        .when(F.size(hashed) > 0, F.array(F.xxhash64(hashed)))
        .otherwise(F.array().cast("array<bigint>"))
    )
