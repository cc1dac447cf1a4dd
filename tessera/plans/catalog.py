"""The catalogue of queries: each function takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``
(hgt_files, height_samples, tile_store).  Jobs that write (staging, stores,
exported files) write under a fresh folder in the session's shared folder and
return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE
from tessera.operators import cells as cell_ops
from tessera.operators import samples as sample_ops
from tessera.operators import store as store_ops
from tessera.operators.contours import contour_lines as _contour_lines
from tessera.operators.deliveries import duplicate_cell_deliveries as _duplicates
from tessera.operators.mosaic import (
    mosaic_files,
    raw_file_mosaic,
    tile_band_counts,
    void_share_per_tile as _void_share,
)
from tessera.operators.drainage import drainage_basins as _drainage_basins
from tessera.operators.height_files import cell_maxima, combined_mosaic, merged_height_files
from tessera.operators.landmasses import land_masses as _land_masses
from tessera.operators.longform import pack_long_tiles, render_long
from tessera.operators.pyramid import build_pyramid, compose_quads as _compose_quads, zoom_out
from tessera.operators.quality import detect_byte_swapped_files as _byte_swapped
from tessera.operators.quality import feed_vs_cell_difference as _feed_vs_cell
from tessera.operators.relief import shaded_tiles
from tessera.operators.render import present_cell_tiles, render_tiles
from tessera.operators.voids import fill_voids as _fill_voids
from tessera.operators.webmap import WEB_ZOOM, web_map_tiles
from tessera.plans import jobs
from tessera.session import stage, work_dir
from tessera.sources import hgt
from tessera.sources.files import write_files
from tessera.sources.staging import StagingTable
from tessera.sources.tables import read_hgt_listing, read_height_samples, read_tile_store
from tessera.sources.tile_store import TileStore, decode_tiles, encode_tiles, export_tiles as _export, readable_tiles

G = DEFAULT_GRID
P = DEFAULT_PALETTE


def _cells(spark: SparkSession, root: str) -> DataFrame:
    """Staged cells decoded straight from the listing (no staging table needed)."""
    return hgt.decode_cells(read_hgt_listing(spark, root), G)


def _cell_keys(spark: SparkSession, root: str) -> DataFrame:
    return hgt.staged_index(read_hgt_listing(spark, root)).select("lat", "lng").distinct()


# ---- height files and staging -------------------------------------------------------------


def locate_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cell coordinates of every delivered file from its name."""
    return hgt.locate(read_hgt_listing(spark, root).select("path")).select("path", "lat", "lng", "valid")


def validate_height_files(spark: SparkSession, root: str) -> DataFrame:
    """Decodability of every delivered file: bad_name, empty, odd_length, short, long or ok."""
    return hgt.validate(read_hgt_listing(spark, root), G)


def count_cells(spark: SparkSession, root: str) -> DataFrame:
    """Staged paths, distinct located cells and rejected files, from names and lengths only."""
    files = read_hgt_listing(spark, root).select("path", "length")
    located = hgt.locate(files).withColumn("ok", hgt.stageable(files))
    return located.agg(
        F.coalesce(F.sum(F.col("ok").cast("long")), F.lit(0)).alias("n_staged"),
        F.count_distinct(F.when(F.col("ok"), F.struct("lat", "lng"))).alias("n_cells"),
        F.coalesce(F.sum((~F.col("ok")).cast("long")), F.lit(0)).alias("n_rejected"),
    )


def ingest_height_files(spark: SparkSession, root: str) -> DataFrame:
    """Stage all files into a new staging table and return the staged cells."""
    staging = work_dir(spark, "staging")
    jobs.ingest(spark, read_hgt_listing(spark, root), staging, G)
    return StagingTable(spark, staging).cells().select("path", "lat", "lng", "size", "heights")


def decode_cell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Voids, zeros and height range of every decodable file."""
    return cell_ops.cell_stats(_cells(spark, root), G).drop("max_all")


def duplicate_cell_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Cells delivered more than once, first and last copy, and positions where copies differ."""
    return _duplicates(read_hgt_listing(spark, root), G)


def cell_edge_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Disagreement of neighbouring cells along their shared edges."""
    return cell_ops.cell_edge_mismatch(_cells(spark, root), G)


def detect_byte_swapped_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose bytes look written in the wrong byte order."""
    return _byte_swapped(read_hgt_listing(spark, root), G)


def max_elevation_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Highest decoded value of every cell over all its staged copies."""
    return cell_ops.max_elevation_per_cell(_cells(spark, root), G)


def rebalance_staged_cells(spark: SparkSession, root: str, n: int = 434) -> DataFrame:
    """Stage the files, rewrite the staged cells into n even partitions, read them back."""
    staging = work_dir(spark, "staging")
    jobs.ingest(spark, read_hgt_listing(spark, root), staging, G)
    cells = StagingTable(spark, staging).cells().select("path", "lat", "lng", "size", "heights")
    out = work_dir(spark, "rebalanced")
    jobs.rebalance(cells, n).write.parquet(out)
    return spark.read.parquet(out).select("path", "lat", "lng", "size")


def read_staged_cells_in_box(
    spark: SparkSession, root: str, lat_min: int = 40, lat_max: int = 49, lng_min: int = 0, lng_max: int = 9
) -> DataFrame:
    """Stage the files, then load only the staged cells inside a lat/lng box."""
    staging = work_dir(spark, "staging")
    jobs.ingest(spark, read_hgt_listing(spark, root), staging, G)
    cells = StagingTable(spark, staging).cells()
    return cells.where(F.col("lat").between(lat_min, lat_max) & F.col("lng").between(lng_min, lng_max)).select(
        "path", "lat", "lng", "size", "heights"
    )


def cell_samples_long(spark: SparkSession, root: str) -> DataFrame:
    """Every staged cell unpacked into one row per sample."""
    return cell_ops.cell_samples_long(_cells(spark, root), G)


# ---- placement, mosaic and rendering of cells ---------------------------------------------


def index_cells(spark: SparkSession, root: str) -> DataFrame:
    """Global pixel origin, first base tile and offset of every located cell."""
    return cell_ops.index_cells(_cell_keys(spark, root), G)


def cover_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Every base tile each located cell overlaps, with the cell's window in it."""
    return cell_ops.cover_tiles(_cell_keys(spark, root), G)


def cut_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Every staged cell cut along base-tile boundaries."""
    return cell_ops.cut_files(read_hgt_listing(spark, root), G)


def mosaic_tiles(spark: SparkSession, root: str) -> DataFrame:
    """All staged cells merged into base height tiles."""
    return mosaic_files(read_hgt_listing(spark, root), G)


def void_share_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Covered and all-void pixels of every base tile."""
    return _void_share(raw_file_mosaic(read_hgt_listing(spark, root), G), G)


def base_tile_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pixels per elevation band of every base height tile."""
    return tile_band_counts(mosaic_files(read_hgt_listing(spark, root), G), P)


def render_base_tiles(spark: SparkSession, root: str) -> DataFrame:
    """All staged cells rendered into coloured base tiles."""
    return render_tiles(raw_file_mosaic(read_hgt_listing(spark, root), G), G, P)


def build_tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """All zoom levels from the rendered base tiles."""
    base = render_tiles(raw_file_mosaic(read_hgt_listing(spark, root), G), G, P)
    return build_pyramid(base, G, P)


def land_masses(spark: SparkSession, root: str) -> DataFrame:
    """Every connected land mass of the delivered cells, with its size and highest pixel."""
    return _land_masses(mosaic_files(read_hgt_listing(spark, root), G), G)


def contour_lines(spark: SparkSession, root: str) -> DataFrame:
    """The borders between elevation bands of the delivered cells, as closed lines."""
    return _contour_lines(mosaic_files(read_hgt_listing(spark, root), G), G, P)


def drainage_basins(spark: SparkSession, root: str) -> DataFrame:
    """Where the water of every land pixel of the delivered cells reaches the sea, voids filled first."""
    return _drainage_basins(_fill_voids(raw_file_mosaic(read_hgt_listing(spark, root), G), G), G)


def shaded_relief_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """All zoom levels of the delivered cells with shaded slopes."""
    return build_pyramid(shaded_tiles(mosaic_files(read_hgt_listing(spark, root), G), G, P), G, P)


def web_map_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Render the delivered cells for ordinary web maps, zoom 9 to 0, store the tiles and return them."""
    web = replace(G, zoom=WEB_ZOOM)
    base = web_map_tiles(mosaic_files(read_hgt_listing(spark, root), G), _cell_keys(spark, root), G, P)
    pyramid = build_pyramid(base, web, P)
    TileStore(spark, work_dir(spark, "web-store")).upsert(encode_tiles(pyramid, web))
    return pyramid


def affected_tile_keys(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Tiles at every zoom touched by files delivered at or after ``since``."""
    files = read_hgt_listing(spark, root).select("path", "length", "modification_time")
    since = since if since is not None else jobs.default_since(files)
    new_index = hgt.staged_index(files.where(F.col("modification_time") >= F.lit(since)))
    return jobs.affected_tiles(new_index, G)


# ---- feed (height_samples) ---------------------------------------------------------------


def dedupe_height_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading of the feed."""
    return sample_ops.dedupe(read_height_samples(spark, root))


def quarantine_invalid_samples(spark: SparkSession, root: str) -> DataFrame:
    """Write clean readings and the quarantine; return the quarantine (sample_id, reason)."""
    out = work_dir(spark, "samples")
    sample_ops.with_reason(read_height_samples(spark, root), G).write.partitionBy("reason").parquet(out)
    written = spark.read.schema("sample_id bigint, reason string").parquet(out)
    return written.where("reason is not null")


def latest_height_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Newest measurement of every position."""
    return sample_ops.latest_height_per_position(read_height_samples(spark, root), G)


def height_spread_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Positions measured more than once and the spread of their heights."""
    return sample_ops.height_spread_per_position(read_height_samples(spark, root), G)


def cell_sample_summary(spark: SparkSession, root: str) -> DataFrame:
    """Feed volume, readings, positions, voids, maximum and time range per cell."""
    return sample_ops.cell_sample_summary(read_height_samples(spark, root), G)


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Feed profile per normalised source."""
    return sample_ops.source_summary(read_height_samples(spark, root))


def late_arrival_daily(spark: SparkSession, root: str) -> DataFrame:
    """Late readings and worst delay per arrival day."""
    return sample_ops.late_arrival_daily(read_height_samples(spark, root))


def tiles_touched_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Base tiles changed by each arrival day's valid readings."""
    return sample_ops.tiles_touched_per_day(read_height_samples(spark, root), G)


def sample_tile_index(spark: SparkSession, root: str) -> DataFrame:
    """Every valid reading placed on the global grid."""
    return sample_ops.sample_tile_index(read_height_samples(spark, root), G)


def height_colour_table(spark: SparkSession, root: str) -> DataFrame:
    """Band and colour of every distinct height in the feed."""
    return sample_ops.height_colour_table(read_height_samples(spark, root), P)


def sample_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """Long-form base mosaic of the feed."""
    return sample_ops.sample_mosaic(read_height_samples(spark, root), G)


def sample_band_counts_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Covered feed pixels per elevation band of every base tile."""
    return sample_ops.band_counts_per_tile(sample_ops.pixel_maxima(read_height_samples(spark, root), G), P)


def max_elevation_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Highest reading and reading count of every base tile the feed covers."""
    return sample_ops.max_elevation_per_tile(read_height_samples(spark, root), G)


def approx_distinct_positions_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of the covered pixels of every base tile."""
    return sample_ops.approx_distinct_positions_per_tile(read_height_samples(spark, root), G)


def approx_height_quantiles_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 height of every cell's readings."""
    return sample_ops.approx_height_quantiles_per_cell(read_height_samples(spark, root), G)


def render_sample_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The feed rendered into coloured base tiles.

    Feed pixels are sparse, so the long form is used: only land pixels are
    read, joined to their output weights and summed in generated code.
    """
    feed = read_height_samples(spark, root)
    tiles = present_cell_tiles(sample_ops.present_cells(feed, G), G)
    return pack_long_tiles(render_long(sample_ops.pixel_maxima(feed, G), G, P), tiles, G, P)


def sample_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """All zoom levels built from the feed's base tiles."""
    return build_pyramid(render_sample_tiles(spark, root), G, P)


def pyramid_level_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tile count and channel sums of every level of the feed pyramid."""
    return store_ops.pyramid_level_summary(sample_pyramid(spark, root))


def encode_tiles_query(spark: SparkSession, root: str) -> DataFrame:
    """The feed pyramid encoded as PNG tiles keyed by z/x/y."""
    return encode_tiles(sample_pyramid(spark, root), G)


# ---- cells and feed together ----------------------------------------------------------------


def feed_vs_cell_difference(spark: SparkSession, root: str) -> DataFrame:
    """Current feed heights against delivered cell values, per cell."""
    latest = sample_ops.latest_height_per_position(read_height_samples(spark, root), G)
    return _feed_vs_cell(latest, cell_maxima(read_hgt_listing(spark, root), G), G)


def render_combined_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Base tiles from delivered cells and feed readings together, highest value winning."""
    return render_tiles(_combined_tiles(spark, root), G, P)


def _combined_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Raw merged tiles of all files and readings, with all tiles under cells that have a reading."""
    feed = read_height_samples(spark, root)
    tiles = present_cell_tiles(sample_ops.present_cells(feed, G), G)
    return combined_mosaic(read_hgt_listing(spark, root), feed, G, tiles)


def fill_voids(spark: SparkSession, root: str) -> DataFrame:
    """Height tiles of files and readings together, with voids filled from the terrain around them."""
    return _fill_voids(_combined_tiles(spark, root), G)


def export_height_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one merged height file per cell under target and return the files with their contents."""
    target = target or work_dir(spark, "height-files")
    files = stage(merged_height_files(read_hgt_listing(spark, root), read_height_samples(spark, root), G), "merged-cells")
    stage(write_files(files.select(F.col("name").alias("rel_path"), "content"), target), "written-files")
    return files


# ---- tile store -----------------------------------------------------------------------------


def parse_tile_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored row keys parsed and checked against each row's z, x, y."""
    return store_ops.parse_tile_keys(read_tile_store(spark, root))


def tile_parents(spark: SparkSession, root: str) -> DataFrame:
    """Parent and quadrant of every stored tile above zoom 0."""
    return store_ops.tile_parents(read_tile_store(spark, root))


def tile_store_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Readable image, stored parent and stored children of every key."""
    return store_ops.tile_store_integrity(read_tile_store(spark, root), G)


def tile_store_level_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, broken images, extent and write times per zoom."""
    return store_ops.tile_store_level_summary(read_tile_store(spark, root), G)


def stale_parent_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Stored parents written before one of their children."""
    return store_ops.stale_parent_tiles(read_tile_store(spark, root))


def stored_tile_colour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of each map colour in every readable stored tile."""
    return store_ops.stored_tile_colour_counts(read_tile_store(spark, root), G, P)


def compose_quads(spark: SparkSession, root: str) -> DataFrame:
    """Readable stored base tiles laid out 2 x 2 per parent."""
    base = readable_tiles(read_tile_store(spark, root), G, zoom=G.zoom)
    return _compose_quads(base, G, P)


def zoom_out_stored(spark: SparkSession, root: str) -> DataFrame:
    """One pyramid step from the readable stored base tiles."""
    base = readable_tiles(read_tile_store(spark, root), G, zoom=G.zoom)
    return zoom_out(base, G, P)


def export_tiles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every stored png to target/z/x/y.png and list the files written."""
    target = target or work_dir(spark, "export")
    listing = work_dir(spark, "export-listing")
    _export(read_tile_store(spark, root), target).write.parquet(listing)
    return spark.read.parquet(listing)


def decoded_store(store: DataFrame) -> DataFrame:
    """Store rows with their decoded pixels (null when unreadable)."""
    return decode_tiles(store.select("key", "z", "x", "y", "png"), G, ("key", "z", "x", "y")).drop("png_state")


# ---- streams --------------------------------------------------------------------------------
# Each stream reads its table file from ``root`` as a file stream (the table is
# one file, so one batch), runs to the end of what is available and returns
# the sink read back.  Checkpoints live under a fresh work folder.


def _feed_stream(spark: SparkSession, root: str):
    from tessera.streaming import feeds

    return feeds.read_feed_stream(spark, root, glob="height_samples.parquet")


def ingest_height_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stage the height-file listing as a stream; returns the staging table."""
    from tessera.streaming import feeds

    work = work_dir(spark, "stage-stream")
    files = feeds.read_listing_stream(spark, root, glob="hgt_files.parquet")
    feeds.stage_file_stream(spark, files, f"{work}/staging", f"{work}/checkpoint", G)
    return StagingTable(spark, f"{work}/staging").cells().select("path", "lat", "lng", "size", "heights")


def ingest_samples_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into clean readings and a quarantine; returns the clean table."""
    from tessera.streaming import feeds

    work = work_dir(spark, "samples-stream")
    feeds.ingest_samples(spark, _feed_stream(spark, root), f"{work}/out", f"{work}/checkpoint", G)
    clean = feeds.sink(spark, f"{work}/out/clean", "clean").read()
    return clean.select(*[f.name for f in read_height_samples(spark, root).schema])


def stream_sample_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the feed's pixel mosaic from the stream; returns the mosaic table."""
    from tessera.streaming import feeds

    work = work_dir(spark, "mosaic-stream")
    feeds.maintain_sample_mosaic(spark, _feed_stream(spark, root), f"{work}/mosaic", f"{work}/checkpoint", G)
    return feeds.read_newest(spark, f"{work}/mosaic", "pixels").select("z", "x", "y", "px", "py", "h", "n_readings")


def stream_band_counts_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Maintain per-tile band counts of the feed mosaic from the stream."""
    from tessera.streaming import feeds

    work = work_dir(spark, "bands-stream")
    feeds.maintain_sample_mosaic(
        spark, _feed_stream(spark, root), f"{work}/mosaic", f"{work}/checkpoint", G, band_root=f"{work}/bands", palette=P
    )
    return feeds.sink(spark, f"{work}/bands", "bands").read().select("z", "x", "y", "band", "n_pixels")


def stream_latest_height_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the newest height of each position from the stream; returns the keyed table."""
    from tessera.streaming import feeds

    work = work_dir(spark, "latest-stream")
    feeds.maintain_latest_heights(spark, _feed_stream(spark, root), f"{work}/latest", f"{work}/checkpoint", G)
    return feeds.read_newest(spark, f"{work}/latest", "latest")


def stream_tiles_touched(spark: SparkSession, root: str) -> DataFrame:
    """Tiles and ancestors touched by the streamed feed, with their first arrival."""
    from tessera.streaming import feeds

    work = work_dir(spark, "touched-stream")
    feeds.maintain_touched_tiles(spark, _feed_stream(spark, root), f"{work}/touched", f"{work}/checkpoint", G)
    return feeds.sink(spark, f"{work}/touched", "touched").read().select("z", "x", "y", "first_received")


def cell_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Base tiles holding valid feed readings that no delivered cell overlaps.

    Such tiles are drawn from the feed alone; they show where cell deliveries
    are missing.  Columns: z, x, y, n_samples (distinct valid readings there),
    first_received.  Built from names and the feed only: no raster is read.
    """
    from tessera.functions.placement import with_sample_placement

    readings = sample_ops.valid_readings(
        read_height_samples(spark, root), G, ["lat", "lng", "r", "c", "sample_id", "received_at"]
    )
    feed_tiles = with_sample_placement(readings, G).groupBy("z", "x", "y").agg(
        F.count("*").alias("n_samples"), F.min("received_at").alias("first_received")
    )
    cell_tiles = cell_ops.cover_tiles(_cell_keys(spark, root), G).select("z", "x", "y").distinct()
    return feed_tiles.join(cell_tiles, ["z", "x", "y"], "left_anti")
