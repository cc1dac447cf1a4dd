"""Spark session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting (tests, a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings that suit raster work: rows of a few megabytes each.
RASTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches for the Python kernels: a few packed rasters at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    # A packed cell is ~2.9 MB; keep scan splits to a few dozen of them.
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming dedupe keeps every reading id seen: keep that state in RocksDB on
    # local disk (checkpointed to the shared folder), not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the raster settings; the web UI is off for batch runs."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for k, v in RASTER_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # One BLAS thread per Python worker: Spark already runs one worker per core.
    builder = builder.config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up on the context as well.

    A local session without ``spark.checkpoint.dir`` gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one job's tables.

    The folder is not created here; the first write creates it.
    """
    return f"{shared_dir(spark)}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cores before a heavy per-row kernel when a scan gives too few splits.

    A small file of large rows (a few height files, a tile store in one
    file) yields one task.  Only then are the rows dealt round-robin over
    the default parallelism; a large input is already split by the scan and
    is passed through untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if len(df._jdf.inputFiles()) >= target:  # known from the file listing; starts no job
        return df
    return df.repartition(target)


def heavy_partitions(spark: SparkSession) -> int:
    """Partitions for shuffles that feed heavy per-row kernels (never coalesced below this)."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage in the shared folder.

    A reliable checkpoint survives the loss of executors, unlike a cache or a
    local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    The table survives lost executors, and Spark plans later joins with its
    real size: a small table is broadcast, a large one is shuffled.  `options` go to the writer.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """`df` with a column of row numbers 0, 1, 2 ... in the order of its partitions and their rows.

    The rows are computed once, into the shared folder, with their partition and their place in
    it.  The numbers follow from the sizes of the partitions, so they are exact
    however the written table is read, and no task sees more than its share.
    """
    path = work_dir(df.sparkSession, "numbered")
    mark = F.monotonically_increasing_id()  # the partition in the upper 31 bits, the place in the lower 33
    df.withColumn(name, mark).write.parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.LongType())])
    rows = df.sparkSession.read.schema(schema).parquet(path)
    part = F.shiftrightunsigned(F.col(name), 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))  # one row per partition
    numbered = rows.join(F.broadcast(starts), part == F.col("_part"))
    place = F.col("_start") + F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.select(*df.columns, place.alias(name))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Equivalent to ``--py-files``: the package is zipped on the driver and Spark
    distributes the zip to every executor.  Jobs that run on a cluster where the
    package is installed on the executors pay only one small upload.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="tessera-pyfiles-"), "tessera.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("tessera", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
