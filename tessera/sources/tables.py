"""Readers for the input tables and raw height-file folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HGT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

HEIGHT_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType(), False),
        T.StructField("lat", T.IntegerType(), False),
        T.StructField("lng", T.IntegerType(), False),
        T.StructField("r", T.IntegerType(), False),
        T.StructField("c", T.IntegerType(), False),
        T.StructField("h", T.IntegerType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("observed_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

TILE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("png", T.BinaryType(), True),
        T.StructField("stored_at", T.TimestampType(), False),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(root, name))


def read_hgt_listing(spark: SparkSession, root: str) -> DataFrame:
    """The height-file listing table: path, modification_time, length, content."""
    return read_table(spark, root, "hgt_files").select(*HGT_FILES_SCHEMA.fieldNames())


def read_height_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Raw height files from a folder tree, one row per whole file, at any depth.

    Spark's binary file source leaves out empty files, so these are added from
    the folder listing.  Names that begin with a dot or an underscore are skipped.
    """
    full = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )
    empty = spark.createDataFrame(_empty_files(spark, path, glob), "path string, millis bigint").select(
        "path", F.timestamp_millis("millis").alias("modification_time"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("content"),
    )
    return full.unionByName(empty)


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its scheme, as Spark writes it in the paths of files below it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop_path).toString()


def _empty_files(spark: SparkSession, path: str, glob: str) -> list[tuple[str, int]]:
    """Path and modification time of the empty files under a folder; only these are kept in memory."""
    root = qualified(spark, path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobFilter(glob)  # the rule that Spark goes by for other files
    listing = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop_path, True)
    found = []
    while listing.hasNext():
        status = listing.next()
        if status.getLen() == 0:
            name = status.getPath().toString()
            parts = name.removeprefix(root).strip("/").split("/")
            if named.accept(status.getPath()) and not any(p.startswith((".", "_")) for p in parts):
                found.append((name, status.getModificationTime()))
    return found


def read_height_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "height_samples")


def read_tile_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_store")
