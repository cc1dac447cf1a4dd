"""Append-only Parquet tables with versioned partitions.

A table lives under ``root``:

    data/version=<v>/<partition columns>/part-*.parquet   rows written by version v
    log/version=<v>/part-*.parquet                         the partitions version v holds

A write never deletes or rewrites a file.  It adds a new version holding
complete partitions, then a log entry naming them; a partition whose rows were all
deleted is named as well.  A reader takes, for every
partition, the newest logged version.  A version whose log entry is missing
(a write that stopped) is never read, and a replacement of the whole table
hides every older version at once.

A semi-join with the live (partition, version) pairs picks the rows to read.  There
are as many pairs as partitions: a fixed number for tile-column bands, tile blocks or
cells, but a growing one for batches of a stream.  Up to MOST_BROADCAST log entries they are
broadcast, so directories of older versions are pruned; beyond that Spark chooses the join.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize, path_exists


MOST_BROADCAST = 500_000


def new_version() -> str:
    """Version ids sort in time order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_cols: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def _part_fields(self) -> list[T.StructField]:
        return [self.schema[c] for c in self.partition_cols]

    def _data_schema(self) -> T.StructType:
        values = [f for f in self.schema.fields if f.name not in self.partition_cols]
        return T.StructType(values + [T.StructField("version", T.StringType(), False)] + self._part_fields())

    def _log_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("replace_all", T.BooleanType(), False)]
            + [T.StructField(f.name, f.dataType, True) for f in self._part_fields()]
            + [T.StructField("version", T.StringType(), False)]
        )

    # ---- reading ----------------------------------------------------------------------------

    def live_partitions(self) -> DataFrame:
        """(version, partition columns) of the newest logged version of every partition, broadcast if they are few."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], T.StructType([T.StructField("version", T.StringType())] + self._part_fields()))
        log = self.spark.read.schema(self._log_schema()).parquet(self.log_path)
        cut, size = log.agg(F.max(F.when(F.col("replace_all"), F.col("version"))), F.count("*")).first()
        if cut is not None:
            log = log.where(F.col("version") >= F.lit(cut))
        parts = log
        for c in self.partition_cols:
            parts = parts.where(F.col(c).isNotNull())
        live = parts.groupBy(*self.partition_cols).agg(F.max("version").alias("version"))
        return F.broadcast(live) if size <= MOST_BROADCAST else live

    def read(self) -> DataFrame:
        live = self.live_partitions()
        if not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.schema(self._data_schema()).option("basePath", self.data_path).parquet(self.data_path)
        keys = ["version", *self.partition_cols]
        return data.join(live, keys, "left_semi").select(*self.schema.fieldNames())

    # ---- writing ----------------------------------------------------------------------------

    def _write(self, rows: DataFrame, replace_all: bool, sort_cols: list[str] | None = None, emptied: tuple = ()) -> str:
        """Add a version with these rows; partitions in ``emptied`` belong to it even if they hold none."""
        version = new_version()
        ordered = rows.select(*self.schema.fieldNames()).withColumn("version", F.lit(version))
        order = [*self.partition_cols, *(sort_cols or [])]
        (
            ordered.hint("rebalance", *self.partition_cols)  # as many tasks per partition as its size needs
            .sortWithinPartitions(*order)
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy("version", *self.partition_cols)
            .parquet(self.data_path)
        )
        folder = f"{self.data_path}/version={version}"
        if path_exists(self.spark, folder):
            part_schema = T.StructType(self._part_fields())
            written = self.spark.read.schema(part_schema).option("basePath", folder).parquet(folder).distinct().collect()
        else:
            written = []
        entries = [(replace_all, *part, version) for part in {tuple(r) for r in (*written, *emptied)}]
        if replace_all:
            entries.append((True, *[None] * len(self.partition_cols), version))
        if entries:
            log = self.spark.createDataFrame(entries, self._log_schema())
            log.coalesce(1).write.mode("append").partitionBy("version").parquet(self.log_path)
        return version

    def replace(self, rows: DataFrame, sort_cols: list[str] | None = None) -> str:
        """Make ``rows`` the whole table; older versions stop being read."""
        return self._write(rows, True, sort_cols)

    def replace_partitions(self, rows: DataFrame, sort_cols: list[str] | None = None) -> str:
        """Make ``rows`` the whole content of every partition they touch."""
        return self._write(rows, False, sort_cols)

    def upsert(self, updates: DataFrame, keys: list[str], sort_cols: list[str] | None = None) -> str:
        """Replace the rows of ``keys`` present in ``updates`` as a set; keep all other rows.

        Only partitions that receive updates are read and written again, as a
        new version; applying the same updates twice gives the same table.
        ``updates`` is computed once, into the shared folder, then used for its
        partitions, its keys and its rows.
        """
        updates = materialize(updates.select(*self.schema.fieldNames()))
        touched = updates.select(*self.partition_cols).distinct()
        old = self.read().join(F.broadcast(touched), self.partition_cols, "left_semi")
        kept = old.join(updates.select(*keys).distinct(), keys, "left_anti")
        return self._write(kept.unionByName(updates), False, sort_cols)

    def delete(self, gone: DataFrame, keys: list[str], sort_cols: list[str] | None = None) -> str | None:
        """Remove the rows of these ``keys``; ``gone`` also names the partition each key lies in.

        Partitions that hold such rows get a new version without them, even if nothing is
        left.  If no key is in the table, nothing is written.
        """
        gone = materialize(gone.select(*{*keys, *self.partition_cols}).distinct())
        touched = F.broadcast(gone.select(*self.partition_cols).distinct())
        old = self.read().join(touched, self.partition_cols, "left_semi")
        hit = old.join(gone.select(*keys), keys, "left_semi").select(*self.partition_cols).distinct().collect()
        if not hit:
            return None
        hits = self.spark.createDataFrame(hit, T.StructType(self._part_fields()))
        kept = old.join(F.broadcast(hits), self.partition_cols, "left_semi").join(gone.select(*keys), keys, "left_anti")
        return self._write(kept, False, sort_cols, tuple(hit))
