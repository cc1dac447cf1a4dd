"""Associative raster reductions by key, split so that no key needs a single task.

A reduction (element-wise maximum for the mosaic, minimum and maximum for copies
of a cell) runs in three steps:

1. each partition is sorted by key and consecutive rows of a key are folded,
   so a key leaves a partition as one partial row;
2. partials are shuffled by (key, salt) and folded again.  A key has one salt per
   ``ROWS_PER_SALT`` input rows, so only keys with very many rows have several;
3. the one partial left per (key, salt) is shuffled by key and merged.

The number of salts comes from names alone, before any raster is read.  The table of
keys with several salts is broadcast: the grid and the naming scheme bound it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import apply_in_arrow, map_in_arrow
from tessera.session import heavy_partitions

# Input rows of a key per salt.
ROWS_PER_SALT = 256


def salts_by_key(key_rows: DataFrame, keys: list[str], rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys that need several salts, as (keys, _salts).

    ``key_rows`` has one row per input row (file and tile, or file and cell),
    computed from names only.
    """
    counts = key_rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(rows_per_salt)).alias("_salts"))
    return counts.where(F.col("_salts") > 1)


def fold_by_key(
    rows: DataFrame,
    keys: list[str],
    first_fold,
    partial_schema: T.StructType,
    refold,
    final,
    final_schema: T.StructType,
    salts: DataFrame,
) -> DataFrame:
    """Reduce ``rows`` by ``keys``: local fold, salted fold, final merge.

    ``first_fold`` maps sorted input rows to partial rows, ``refold`` maps
    sorted partial rows to partial rows, and ``final`` (grouped-iterator form)
    merges one key's partials into the result.  ``salts`` comes from
    :func:`salts_by_key`; keys it does not list have one salt.
    """
    partial = map_in_arrow(rows.sortWithinPartitions(*keys), first_fold, partial_schema)
    salt = F.pmod(F.spark_partition_id(), F.coalesce(F.col("_salts"), F.lit(1)))
    salted = (
        partial.join(F.broadcast(salts), keys, "left")
        .withColumn("_salt", salt)
        .repartition(heavy_partitions(rows.sparkSession), *keys, "_salt")
        .select(*partial_schema.fieldNames(), "_salt")
        .sortWithinPartitions(*keys)
        .drop("_salt")
    )
    return apply_in_arrow(map_in_arrow(salted, refold, partial_schema), keys, final, final_schema)
