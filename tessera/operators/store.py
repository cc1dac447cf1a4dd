"""Checks and summaries over a tile store (key, z, x, y, png, stored_at).

Key relations (parent, children) are equi-joins on computed keys, never
lookups on the driver; the store can hold millions of tiles.  Image checks
decode each PNG once, in a narrow Arrow kernel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrow import arrow_schema, map_in_arrow
from tessera.functions.placement import parent_xy, quadrant, tile_key
from tessera.functions.png import decode_rgb
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette
from tessera.session import materialize
from tessera.sources.tile_store import decode_tiles

_KEY_PATTERN = r"^([0-9]+)/([0-9]+)/([0-9]+)$"


def parse_tile_keys(store: DataFrame) -> DataFrame:
    """Parse ``z/x/y`` keys and compare them with the row's own z, x, y."""
    parses = F.col("key").rlike(_KEY_PATTERN)

    def part(i: int) -> F.Column:
        return F.when(parses, F.regexp_extract("key", _KEY_PATTERN, i).try_cast("int"))

    parsed = store.select("key", "z", "x", "y", part(1).alias("kz"), part(2).alias("kx"), part(3).alias("ky"))
    ok = F.col("kz").isNotNull() & F.col("kx").isNotNull() & F.col("ky").isNotNull()
    # A part too large for int makes the key unparseable as a whole.
    parsed = parsed.select(
        "key",
        "z",
        "x",
        "y",
        *[F.when(ok, F.col(c)).alias(c) for c in ("kz", "kx", "ky")],
    )
    matches = F.coalesce(
        (F.col("kz") == F.col("z")) & (F.col("kx") == F.col("x")) & (F.col("ky") == F.col("y")), F.lit(False)
    )
    return parsed.select(
        "key", "kz", "kx", "ky", matches.alias("matches"), tile_key(F.col("z"), F.col("x"), F.col("y")).alias("canonical")
    )


def _store_keys(store: DataFrame) -> DataFrame:
    """Keys rebuilt from (z, x, y), which all relations use."""
    return store.select("z", "x", "y").distinct()


def tile_parents(store: DataFrame) -> DataFrame:
    """Each stored tile above zoom 0 with its parent, quadrant and whether the parent key is stored."""
    rows = store.where(F.col("z") > 0).select(
        "key",
        (F.col("z") - 1).alias("parent_z"),
        parent_xy(F.col("x")).alias("parent_x"),
        parent_xy(F.col("y")).alias("parent_y"),
        quadrant(F.col("x"), F.col("y")).alias("quadrant"),
    ).withColumn("parent_key", tile_key(F.col("parent_z"), F.col("parent_x"), F.col("parent_y")))
    stored = store.select(F.col("key").alias("parent_key"), F.lit(True).alias("parent_stored"))
    return rows.join(stored, "parent_key", "left").select(
        "key",
        "parent_z",
        "parent_x",
        "parent_y",
        "parent_key",
        "quadrant",
        F.coalesce("parent_stored", F.lit(False)).alias("parent_stored"),
    )


def with_png_state(store: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Store rows plus png_state (ok, missing, unreadable); the pixels are dropped."""
    cols = [c for c in store.columns if c != "png"]
    return decode_tiles(store, grid, tuple(cols)).drop("rgb")


def tile_store_integrity(store: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Readable image, stored parent and stored (readable) children of every key."""
    # Decoded once and checkpointed: both the rows and their parents' child counts use it.
    states = materialize(with_png_state(store.select("key", "z", "x", "y", "png"), grid))
    children = states.where(F.col("z") > 0).select(
        (F.col("z") - 1).alias("z"),
        parent_xy(F.col("x")).alias("x"),
        parent_xy(F.col("y")).alias("y"),
        (F.col("png_state") == "ok").cast("int").alias("ok"),
    )
    child_counts = children.groupBy("z", "x", "y").agg(
        F.count("*").cast("int").alias("n_children"), F.sum("ok").cast("int").alias("n_children_ok")
    )
    parents = _store_keys(store).select(
        F.col("z").alias("pz"), F.col("x").alias("ppx"), F.col("y").alias("ppy"), F.lit(True).alias("has_parent")
    )
    out = (
        states.withColumn("pz", F.col("z") - 1)
        .withColumn("ppx", parent_xy(F.col("x")))
        .withColumn("ppy", parent_xy(F.col("y")))
        .join(parents, ["pz", "ppx", "ppy"], "left")
        .join(child_counts, ["z", "x", "y"], "left")
    )
    top = grid.zoom
    return out.select(
        "key",
        "z",
        "png_state",
        F.when(F.col("z") > 0, F.coalesce("has_parent", F.lit(False))).alias("has_parent"),
        F.when(F.col("z") < top, F.coalesce("n_children", F.lit(0))).cast("int").alias("n_children"),
        F.when(F.col("z") < top, F.coalesce("n_children_ok", F.lit(0))).cast("int").alias("n_children_ok"),
    )


def tile_store_level_summary(store: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per zoom: tile counts by image state, tile extent and write times."""
    states = with_png_state(store.select("z", "x", "y", "png", "stored_at"), grid)
    return states.groupBy("z").agg(
        F.count("*").alias("n_tiles"),
        F.sum((F.col("png_state") == "ok").cast("long")).alias("n_ok"),
        F.sum((F.col("png_state") == "missing").cast("long")).alias("n_missing"),
        F.sum((F.col("png_state") == "unreadable").cast("long")).alias("n_unreadable"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"),
    )


def stale_parent_tiles(store: DataFrame) -> DataFrame:
    """Stored tiles with a stored child written later than themselves."""
    parents = store.select("key", "z", "x", "y", "stored_at")
    children = store.where(F.col("z") > 0).select(
        (F.col("z") - 1).alias("z"),
        parent_xy(F.col("x")).alias("x"),
        parent_xy(F.col("y")).alias("y"),
        F.col("stored_at").alias("child_at"),
    )
    joined = parents.join(children, ["z", "x", "y"])
    return (
        joined.groupBy("key", "z", "stored_at")
        .agg(
            F.max("child_at").alias("newest_child"),
            F.sum((F.col("child_at") > F.col("stored_at")).cast("int")).cast("int").alias("n_newer"),
        )
        .where(F.col("n_newer") > 0)
    )


COLOUR_COUNT_NAMES = ["n_sea", "n_grass", "n_swamp", "n_rock", "n_cappuccino", "n_snow", "n_other"]
COLOUR_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        *[T.StructField(n, T.IntegerType(), False) for n in COLOUR_COUNT_NAMES],
    ]
)


def _colour_count_batches(grid: Grid, palette: Palette):
    colours = np.array(list(palette.named_colours().values()), dtype=np.int64)
    codes = colours[:, 0] << 16 | colours[:, 1] << 8 | colours[:, 2]
    schema = arrow_schema(COLOUR_COUNTS_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for rgb in batch.column("rgb").to_pylist():
                px = np.frombuffer(rgb, dtype=np.uint8).reshape(-1, 3).astype(np.int64)
                code = px[:, 0] << 16 | px[:, 1] << 8 | px[:, 2]
                named = [int((code == c).sum()) for c in codes]
                counts.append(named + [grid.t * grid.t - sum(named)])
            cols = list(zip(*counts)) if counts else [[] for _ in COLOUR_COUNT_NAMES]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in ("key", "z", "x", "y")] + [pa.array(list(c), pa.int32()) for c in cols],
                schema=schema,
            )

    return run


def stored_tile_colour_counts(store: DataFrame, grid: Grid = DEFAULT_GRID, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Pixels of each map colour in every readable stored tile."""
    decoded = decode_tiles(store.select("key", "z", "x", "y", "png"), grid, ("key", "z", "x", "y"))
    readable = decoded.where(F.col("png_state") == "ok").select("key", "z", "x", "y", "rgb")
    return map_in_arrow(readable, _colour_count_batches(grid, palette), COLOUR_COUNTS_SCHEMA)


CHANNEL_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("z", T.IntegerType(), False),
        T.StructField("x", T.IntegerType(), False),
        T.StructField("y", T.IntegerType(), False),
        T.StructField("red_sum", T.LongType(), False),
        T.StructField("green_sum", T.LongType(), False),
        T.StructField("blue_sum", T.LongType(), False),
    ]
)


def _channel_sum_batches():
    schema = arrow_schema(CHANNEL_SUMS_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [
                np.frombuffer(v, dtype=np.uint8).reshape(-1, 3).sum(axis=0, dtype=np.int64)
                for v in batch.column("rgb").to_pylist()
            ]
            cols = list(zip(*sums)) if sums else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("z"), batch.column("x"), batch.column("y")]
                + [pa.array([int(v) for v in c], pa.int64()) for c in cols],
                schema=schema,
            )

    return run


def pyramid_level_summary(tiles: DataFrame) -> DataFrame:
    """Per zoom: tile count and each channel summed over all pixels of all tiles."""
    sums = map_in_arrow(tiles.select("z", "x", "y", "rgb"), _channel_sum_batches(), CHANNEL_SUMS_SCHEMA)
    return sums.groupBy("z").agg(
        F.count("*").alias("n_tiles"),
        F.sum("red_sum").cast("long").alias("red_sum"),
        F.sum("green_sum").cast("long").alias("green_sum"),
        F.sum("blue_sum").cast("long").alias("blue_sum"),
    )


def _changed_pixel_batches(grid: Grid):
    """(key, z, png, rgb) -> state and changed pixels of every rebuilt tile."""
    schema = arrow_schema(REPAIR_DIFF_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states, counts = [], []
            for png, rgb in zip(batch.column("png").to_pylist(), batch.column("rgb").to_pylist(), strict=True):
                former = decode_rgb(png, grid.t, grid.t)
                if former is None:
                    states.append("restored")
                    counts.append(None)
                    continue
                old, new = (np.frombuffer(v, np.uint8).reshape(-1, 3) for v in (former, rgb))
                counts.append(int((old != new).any(axis=1).sum()))
                states.append("changed" if counts[-1] else "same")
            columns = [batch.column("key"), batch.column("z"), pa.array(states, pa.string()), pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


REPAIR_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("z", T.IntegerType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("n_pixels", T.IntegerType(), True),
    ]
)


def repaired_store_diff(before: DataFrame, rebuilt: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """What a repair did to every key of a store: (key, z, state, n_pixels).

    ``before`` is the store as it was, ``rebuilt`` the tiles (z, x, y, rgb) that the repair
    stored.  A tile is kept (not rebuilt), added (no such key before), restored (its image
    was missing or unreadable), changed or same; n_pixels counts the pixels whose colour
    differs, for the last two.  Of rows that repeat a key, the one stored last counts.
    """
    new = rebuilt.select(tile_key(F.col("z"), F.col("x"), F.col("y")).alias("key"), F.col("z").alias("new_z"), "rgb")
    keys = before.select("key", "z").distinct()
    untouched = keys.join(new, "key", "left_anti").select("key", "z", F.lit("kept").alias("state"))
    added = new.join(keys, "key", "left_anti").select("key", F.col("new_z").alias("z"), F.lit("added").alias("state"))
    former = before.join(new.select("key"), "key", "left_semi").groupBy("key").agg(F.max_by("png", "stored_at").alias("png"))
    both = former.join(new, "key").select("key", F.col("new_z").alias("z"), "png", "rgb")
    listed = untouched.unionByName(added).withColumn("n_pixels", F.lit(None).cast("int"))
    return listed.unionByName(map_in_arrow(both, _changed_pixel_batches(grid), REPAIR_DIFF_SCHEMA))
