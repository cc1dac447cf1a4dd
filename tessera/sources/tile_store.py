"""The tile store: PNG tiles keyed by ``z/x/y``.

On disk a store is a Parquet table partitioned by zoom and by a band of tile
columns (``xb = x div 64``), so that rewriting a few keys touches only the
partitions that hold them:

    <root>/data/version=<v>/z=<z>/xb=<xb>/part-*.parquet   key, x, y, png, stored_at

``upsert`` replaces same-key rows whole and keeps every other row byte for
byte; ``replace`` makes a new render the whole store.  Both add a version of
the touched partitions (see :mod:`tessera.sources.versioned`), so a stopped
write is never visible and upserting the same tiles again gives the same
store.  ``remove`` takes tiles out of the store in the same way.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import arrow_schema, map_in_arrow, small_parts
from tessera.functions.placement import parent_xy, tile_key
from tessera.functions.png import decode_rgb, encode_rgb
from tessera.grid import DEFAULT_GRID, Grid
from tessera.session import path_exists, spread, stage
from tessera.sources.files import write_files
from tessera.sources.tables import qualified
from tessera.sources.versioned import VersionedTable

STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("png", T.BinaryType(), True),
        T.StructField("stored_at", T.TimestampType(), False),
    ]
)
PNG_TILE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("png", T.BinaryType(), False),
    ]
)
COLUMN_BAND = 64


def _encode_batches(grid: Grid):
    schema = arrow_schema(PNG_TILE_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pngs = [encode_rgb(v, grid.t, grid.t) for v in batch.column("rgb").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("z"), batch.column("x"), batch.column("y"), pa.array(pngs, pa.binary())],
                schema=schema,
            )

    return run


def encode_tiles(tiles: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """(z, x, y, rgb) -> (key, z, x, y, png) with an 8-bit RGB PNG per tile."""
    keyed = tiles.select(tile_key(F.col("z"), F.col("x"), F.col("y")).alias("key"), "z", "x", "y", "rgb")
    return map_in_arrow(keyed, _encode_batches(grid), PNG_TILE_SCHEMA)


def _decode_batches(grid: Grid, schema: T.StructType, keep: list[str]):
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches, made=3 * grid.t * grid.t):
            pngs = batch.column("png").to_pylist()
            rgb, state = [], []
            for p in pngs:
                v = decode_rgb(p, grid.t, grid.t)
                rgb.append(v)
                state.append("missing" if p is None else ("ok" if v is not None else "unreadable"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keep] + [pa.array(state, pa.string()), pa.array(rgb, pa.binary())],
                schema=out_schema,
            )

    return run


def decode_tiles(store: DataFrame, grid: Grid = DEFAULT_GRID, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``png_state`` (ok, missing, unreadable) and ``rgb`` (null unless ok).

    ``keep`` names the columns carried through; by default all but ``png``.
    """
    keep = list(keep) if keep is not None else [c for c in store.columns if c != "png"]
    fields = [store.schema[c] for c in keep] + [
        T.StructField("png_state", T.StringType(), False),
        T.StructField("rgb", T.BinaryType(), True),
    ]
    schema = T.StructType(fields)
    return map_in_arrow(spread(store.select(*keep, "png")), _decode_batches(grid, schema, keep), schema)


def readable_tiles(store: DataFrame, grid: Grid = DEFAULT_GRID, zoom: int | None = None) -> DataFrame:
    """Stored tiles that decode as complete t x t RGB images: (z, x, y, rgb)."""
    rows = store if zoom is None else store.where(F.col("z") == zoom)
    return decode_tiles(rows.select("z", "x", "y", "png"), grid, ("z", "x", "y")).where(
        F.col("png_state") == "ok"
    ).select("z", "x", "y", "rgb")


STORE_LAYOUT_SCHEMA = T.StructType(STORE_SCHEMA.fields + [T.StructField("xb", T.IntegerType(), False)])


class TileStore:
    """A tile store folder: an append-only table partitioned by zoom and column band.

    No file is ever deleted: every change adds a version, and readers see each
    partition's newest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, self.root, STORE_LAYOUT_SCHEMA, ["z", "xb"])

    def read(self) -> DataFrame:
        return self.table.read().select(*STORE_SCHEMA.fieldNames())

    @staticmethod
    def _layout(rows: DataFrame) -> DataFrame:
        return rows.select(*STORE_SCHEMA.fieldNames()).withColumn(
            "xb", F.floor(F.col("x") / F.lit(COLUMN_BAND)).cast("int")
        )

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` (key, z, x, y, png, stored_at) the whole store; old tiles stop being read."""
        self.table.replace(self._layout(rows), ["x", "y"])

    def upsert(self, tiles: DataFrame) -> None:
        """Store (key, z, x, y, png) rows: same keys replaced whole, all other rows kept.

        Only the (z, xb) partitions that receive a new key are read and written
        again, as a new version.
        """
        new = self._layout(tiles.select("key", "z", "x", "y", "png").withColumn("stored_at", F.current_timestamp()))
        self.table.upsert(new, ["key"], ["x", "y"])

    def remove(self, tiles: DataFrame) -> None:
        """Delete the rows of these (key, z, x, y); keys that are not stored change nothing."""
        band = F.floor(F.col("x") / F.lit(COLUMN_BAND)).cast("int")
        self.table.delete(tiles.select("key", "z", band.alias("xb")), ["key"], ["x", "y"])

    def siblings(self, tiles: DataFrame, zoom: int) -> DataFrame:
        """Stored tiles of one zoom that share a parent with a given (x, y) but are none of them.

        Only the column bands that hold given tiles are read; siblings never leave their band.
        """
        bands = [r[0] for r in tiles.select(F.floor(F.col("x") / COLUMN_BAND)).distinct().collect()]  # a handful
        parents = tiles.select(parent_xy(F.col("x")).alias("px"), parent_xy(F.col("y")).alias("py")).distinct()
        near = self.table.read().where((F.col("z") == zoom) & F.col("xb").isin(bands))
        same = (parent_xy(F.col("x")) == F.col("px")) & (parent_xy(F.col("y")) == F.col("py"))
        given = F.broadcast(tiles.select("x", "y"))  # bounded by the grid, as the parents are
        return near.join(F.broadcast(parents), same, "left_semi").join(given, ["x", "y"], "left_anti").select(*STORE_SCHEMA.fieldNames())


def _as_files(store: DataFrame) -> DataFrame:
    """Stored pictures as (rel_path, key, content), without null ones."""
    rel_path = F.concat(F.concat_ws("/", "z", "x", "y"), F.lit(".png"))
    return store.where(F.col("png").isNotNull()).select(rel_path.alias("rel_path"), "key", F.col("png").alias("content"))


def export_tiles(store: DataFrame, root: str) -> DataFrame:
    """Write every non-null png to ``root/z/x/y.png``; see :func:`tessera.sources.files.write_files`.

    The result lists the files written: rel_path, key and n_bytes.
    """
    return write_files(_as_files(store), root)


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("rel_path", T.StringType(), False),
        T.StructField("digest", T.StringType(), True),
        T.StructField("zoom", T.IntegerType(), True),
    ]
)


def _digests(files: DataFrame, grid: Grid) -> DataFrame:
    """(rel_path, content) -> rel_path, the digest of the decoded picture (null if unreadable) and zoom."""
    rows = decode_tiles(files.select("rel_path", F.col("content").alias("png")), grid, ("rel_path",))
    return rows.select("rel_path", F.sha2("rgb", 256).alias("digest"), _zoom_of("rel_path").alias("zoom"), "rgb")


def _zoom_of(rel_path: str) -> Column:
    """The zoom in a path like z/x/y.png; null for other files of the tree."""
    return F.expr(f"try_cast(split_part({rel_path}, '/', 1) as int)")


def publish_tiles(spark: SparkSession, store: DataFrame, root: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Bring a tree of tile files up to date, writing only pictures that changed.

    ``<root>.manifest`` remembers a digest of each published picture; pictures are compared by their
    pixels, never by the bytes of the PNG.  Without a manifest the files of the tree
    are read once.  Returns one row per file: rel_path, action and rgb, its pixels (null if
    unreadable).  Actions: added, replaced, kept (not written) and stale, for files without a stored
    tile.  Stale files are reported once, not deleted: remove them when nothing links to them.
    A stopped run is finished by the next one; publishing again writes nothing.
    """
    manifest = VersionedTable(spark, f"{root}.manifest", MANIFEST_SCHEMA, ["zoom"])
    if path_exists(spark, manifest.log_path):
        before = manifest.read()
    elif path_exists(spark, root):
        below = len(qualified(spark, root).rstrip("/")) + 2
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.png").load(root)
        before = _digests(files.select(F.expr(f"substring(path, {below})").alias("rel_path"), "content"), grid)
    else:
        before = spark.createDataFrame([], MANIFEST_SCHEMA)
    files = _as_files(store)
    pictures = stage(_digests(files, grid), "pictures")
    old = stage(before.select(F.col("rel_path").alias("old_path"), F.col("digest").alias("old_digest")), "published")
    action = (
        F.when(F.col("old_path").isNull(), "added")
        .when(F.col("rel_path").isNull(), "stale")
        .when(F.col("digest").eqNullSafe(F.col("old_digest")), "kept")
        .otherwise("replaced")
    )
    both = pictures.join(old, F.col("rel_path") == F.col("old_path"), "full").withColumn("action", action)
    plan = stage(both.select(F.coalesce("rel_path", "old_path").alias("rel_path"), "action", "digest", "zoom", "rgb"), "publishing")
    changed = plan.where(F.col("action").isin("added", "replaced")).select("rel_path")
    stage(write_files(files.join(changed, "rel_path", "left_semi").select("rel_path", "content"), root), "published-files")
    if not path_exists(spark, manifest.log_path):
        manifest.replace(plan.where("action <> 'stale'"))
    elif not changed.isEmpty():
        manifest.upsert(plan.join(changed, "rel_path", "left_semi"), ["rel_path"])
    manifest.delete(plan.where("action = 'stale'").withColumn("zoom", _zoom_of("rel_path")), ["rel_path"])
    return plan.select("rel_path", "action", "rgb")
