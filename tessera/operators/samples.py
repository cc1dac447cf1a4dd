"""Operators on the height sample feed (long form, one row per reading).

Everything here is built-in DataFrame work: Catalyst prunes the feed to the
columns used, aggregates partially before every shuffle and keeps the
arithmetic in generated code.  A reading is one distinct ``sample_id`` (a
re-sent reading repeats its whole row); it is *valid* when ``h`` is not null
and ``r`` and ``c`` lie inside the cell.

Skew: one cell (or one position) may hold a large share of the feed.  Every
group-by below is an algebraic aggregate (count, max, min, sum), so the map
side reduces a hot key to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.colour import band, rgb_columns
from tessera.functions.placement import with_sample_placement
from tessera.functions.raster import VOID
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid, Palette

POSITION = ["lat", "lng", "r", "c"]
PIXEL = ["z", "x", "y", "px", "py"]
LATE_AFTER_SECONDS = 24 * 3600


def in_cell(grid: Grid = DEFAULT_GRID) -> Column:
    return F.col("r").between(0, grid.n - 1) & F.col("c").between(0, grid.n - 1)


def is_valid(grid: Grid = DEFAULT_GRID) -> Column:
    return F.col("h").isNotNull() & in_cell(grid)


def readings(samples: DataFrame) -> DataFrame:
    """One row per distinct sample_id, all columns as given."""
    return samples.dropDuplicates(["sample_id"])


def valid_readings(samples: DataFrame, grid: Grid = DEFAULT_GRID, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid readings; filter and projection run before the dedupe shuffle."""
    cols = columns or samples.columns
    return samples.where(is_valid(grid)).select(*cols).dropDuplicates(["sample_id"])


def normalise_source(col: Column) -> Column:
    """Trim surrounding white space of any kind and lower-case; null stays null."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+\z", ""))


def delay_seconds() -> Column:
    """received_at - observed_at in whole seconds, rounded down."""
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("observed_at"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def is_late() -> Column:
    return (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("observed_at"))) > F.lit(
        LATE_AFTER_SECONDS * 1_000_000
    )


def utc_day(col: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def dedupe(samples: DataFrame) -> DataFrame:
    return readings(samples)


def quarantine_reason(grid: Grid = DEFAULT_GRID) -> Column:
    """position if r or c is outside the cell, else no_height if h is null, else null (clean)."""
    return F.when(~in_cell(grid), F.lit("position")).when(F.col("h").isNull(), F.lit("no_height"))


def with_reason(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Each reading once, with the ``reason`` to quarantine it; null for clean readings."""
    return readings(samples).withColumn("reason", quarantine_reason(grid))


def latest_height_per_position(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Current height of every measured position: newest observed_at wins.

    Ties go to the later received_at, then the larger sample_id, so arrival
    order never matters.  ``max`` over a struct orders by its fields in turn.
    """
    rd = valid_readings(samples, grid, [*POSITION, "sample_id", "h", "observed_at", "received_at"])
    winner = F.max(F.struct("observed_at", "received_at", "sample_id", "h")).alias("w")
    return (
        rd.groupBy(*POSITION)
        .agg(winner, F.count("*").alias("n_readings"))
        .select(*POSITION, F.col("w.h").alias("h"), F.col("w.observed_at").alias("observed_at"), "n_readings")
    )


def height_spread_per_position(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Positions with two or more valid non-void readings and how far they disagree."""
    rd = valid_readings(samples, grid, [*POSITION, "sample_id", "h"]).where(F.col("h") != VOID)
    return (
        rd.groupBy(*POSITION)
        .agg(F.count("*").alias("n_readings"), F.min("h").alias("min_h"), F.max("h").alias("max_h"))
        .where(F.col("n_readings") >= 2)
        .withColumn("spread", (F.col("max_h") - F.col("min_h")).cast("int"))
    )


def cell_sample_summary(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per cell: raw volume, distinct valid readings and positions, voids, max height, time range.

    One scan of the feed and three partially aggregated group-bys: by reading
    (repeats collapse, raw rows are counted), by position (valid readings
    there), and by cell.  No join is needed.
    """
    valid = is_valid(grid)
    by_reading = samples.groupBy("lat", "lng", "sample_id").agg(
        F.count("*").alias("rows"),
        F.first("r").alias("r"),
        F.first("c").alias("c"),
        F.first(F.when(valid, F.col("h"))).alias("h"),
        F.first(F.when(valid, F.col("observed_at"))).alias("observed_at"),
        F.max(valid.cast("int")).alias("valid"),
    )
    by_position = by_reading.groupBy("lat", "lng", "r", "c").agg(
        F.sum("rows").alias("rows"),
        F.sum("valid").alias("n_valid"),
        F.sum(((F.col("valid") == 1) & (F.col("h") == VOID)).cast("long")).alias("n_void"),
        F.max("h").alias("max_h"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    return by_position.groupBy("lat", "lng").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("n_valid").cast("long").alias("n_samples"),
        F.count(F.when(F.col("n_valid") > 0, F.lit(1))).alias("n_positions"),
        F.sum("n_void").cast("long").alias("n_void"),
        F.max("max_h").alias("max_h"),
        F.min("first_observed").alias("first_observed"),
        F.max("last_observed").alias("last_observed"),
    )


def source_summary(samples: DataFrame) -> DataFrame:
    """Per normalised source: readings, voids, missing heights and late arrivals."""
    rd = readings(samples.select("sample_id", "h", "source", "observed_at", "received_at"))
    return rd.groupBy(normalise_source(F.col("source")).alias("source")).agg(
        F.count("*").alias("n_samples"),
        F.sum((F.col("h") == VOID).cast("long")).alias("n_void"),
        F.sum(F.col("h").isNull().cast("long")).alias("n_null_h"),
        F.sum(is_late().cast("long")).alias("n_late"),
    )


def late_arrival_daily(samples: DataFrame) -> DataFrame:
    """Per UTC arrival day: readings, late readings and the worst delay in seconds."""
    rd = readings(samples.select("sample_id", "observed_at", "received_at"))
    return rd.groupBy(utc_day("received_at").alias("day")).agg(
        F.count("*").alias("n_samples"),
        F.sum(is_late().cast("long")).alias("n_late"),
        F.max(delay_seconds()).alias("max_delay_s"),
    )


def sample_tile_index(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every valid reading on the global pixel grid and in its base tile."""
    rd = valid_readings(samples, grid, [*POSITION, "sample_id", "h"])
    return with_sample_placement(rd, grid).select("sample_id", "gx", "gy", "z", "x", "y", "px", "py", "h")


def tiles_touched_per_day(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per UTC arrival day: valid readings and the distinct base tiles they fall in."""
    rd = valid_readings(samples, grid, [*POSITION, "sample_id", "received_at"])
    placed = with_sample_placement(rd, grid).select(utc_day("received_at").alias("day"), "x", "y")
    per_tile = placed.groupBy("day", "x", "y").agg(F.count("*").alias("n"))
    return per_tile.groupBy("day").agg(F.sum("n").cast("long").alias("n_samples"), F.count("*").alias("n_tiles"))


def height_colour_table(samples: DataFrame, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Band and map colour of every distinct height in the feed."""
    hs = samples.select("h").where(F.col("h").isNotNull()).distinct()
    return hs.select("h", band(F.col("h"), palette).alias("band"), *rgb_columns(F.col("h"), palette))


def sample_mosaic(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Long-form base mosaic of the feed: one row per covered pixel.

    Height is the largest valid reading there, then 0 if below 0.
    """
    rd = valid_readings(samples, grid, [*POSITION, "sample_id", "h"])
    placed = with_sample_placement(rd, grid)
    return placed.groupBy(*PIXEL).agg(
        F.greatest(F.max("h"), F.lit(0)).cast("int").alias("h"), F.count("*").alias("n_readings")
    )


def pixel_maxima(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Covered pixels of the base mosaic with their height, as in :func:`sample_mosaic` without counts.

    Re-sent readings cannot change a maximum, so they are not removed first.
    """
    placed = with_sample_placement(samples.where(is_valid(grid)).select(*POSITION, "h"), grid)
    return placed.groupBy(*PIXEL).agg(F.greatest(F.max("h"), F.lit(0)).cast("int").alias("h"))


def band_counts_per_tile(pixels: DataFrame, palette: Palette = DEFAULT_PALETTE) -> DataFrame:
    """Covered pixels (z, x, y, h) -> (z, x, y, band, n_pixels)."""
    return pixels.groupBy("z", "x", "y", band(F.col("h"), palette).alias("band")).agg(
        F.count("*").alias("n_pixels")
    )


def max_elevation_per_tile(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Highest valid reading (voids and spikes are values) and reading count per base tile."""
    rd = valid_readings(samples, grid, [*POSITION, "sample_id", "h"])
    return with_sample_placement(rd, grid).groupBy("z", "x", "y").agg(
        F.max("h").alias("max_h"), F.count("*").alias("n_samples")
    )


def approx_distinct_positions_per_tile(samples: DataFrame, grid: Grid = DEFAULT_GRID, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct covered pixels per base tile.

    Repeats need no dedupe: they fall on the same pixel.  The sketch is built
    per task and merged, so the shuffle carries one small sketch per tile and task.
    """
    placed = with_sample_placement(samples.where(is_valid(grid)).select(*POSITION), grid)
    return placed.groupBy("z", "x", "y").agg(
        F.approx_count_distinct(F.col("py") * F.lit(grid.s) + F.col("px"), rsd).cast("double").alias("n_pixels_est")
    )


def approx_height_quantiles_per_cell(samples: DataFrame, grid: Grid = DEFAULT_GRID, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each cell's valid non-void readings."""
    rd = valid_readings(samples, grid, ["lat", "lng", "r", "c", "sample_id", "h"]).where(F.col("h") != VOID)
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return (
        rd.groupBy("lat", "lng")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "lat",
            "lng",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def present_cells(samples: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cells holding at least one valid reading."""
    return samples.where(is_valid(grid)).select("lat", "lng").distinct()
