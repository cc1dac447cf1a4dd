"""Raster operators against hand-computed cases and brute-force NumPy versions."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import png
from tessera.functions.arrow import BATCH_BYTES, PART_BYTES, map_in_arrow, prepare_workers
from tessera.functions.cellname import parse_cell_name
from tessera.functions.raster import area_weights, cell_windows, colour_lut, decode_cell, resample_rgb
from tessera.grid import DEFAULT_GRID, DEFAULT_PALETTE, Grid
from tessera.operators.cells import cover_tiles, cut_fragments
from tessera.operators.mosaic import mosaic_tiles, raw_cell_mosaic
from tessera.operators.pyramid import zoom_out
from tessera.operators.render import render_tiles
from tessera.sources import hgt, tile_store
from tessera.sources.tables import HGT_FILES_SCHEMA

SMALL = Grid(n=37, s=26, t=8, zoom=8)


def listing(spark, rows):
    import datetime as dt

    stamp = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(p, stamp, len(c), c) for p, c in rows], HGT_FILES_SCHEMA)


def cells_df(spark, arrays: dict[tuple[str, int, int], np.ndarray]):
    """Packed cells (path, lat, lng, size, heights) from int16 arrays."""
    rows = [(p, lat, lng, a.size * 2, a.astype("<i2").tobytes()) for (p, lat, lng), a in arrays.items()]
    return spark.createDataFrame(rows, hgt.CELLS_SCHEMA)


def sample_raw_tiles(samples, grid=DEFAULT_GRID):
    """Feed pixels packed into raw tiles, with the tiles under every cell that has a reading."""
    from tessera.operators.render import pack_pixels, present_cell_tiles
    from tessera.operators.samples import pixel_maxima, present_cells

    return pack_pixels(pixel_maxima(samples, grid), present_cell_tiles(present_cells(samples, grid), grid), grid)


# ---- decoding and names ----------------------------------------------------------------------


def test_decode_byte_order_and_sign():
    grid = Grid(n=3, s=2, t=2)
    content = bytes.fromhex("0001" "0100" "7FFF" "FFFF" "8000")
    out = decode_cell(content, grid)
    assert out[:5].tolist() == [1, 256, 32767, -1, -32768]
    assert out[5:].tolist() == [0] * 4


def test_decode_truncates_long_content():
    grid = Grid(n=2, s=2, t=2)
    out = decode_cell(bytes.fromhex("0001000200030004" "7777"), grid)
    assert out.tolist() == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("N44W001.hgt", (44, -1)),
        ("n44w001.HGT", (44, -1)),
        ("s34e151.hgt", (-34, 151)),
        ("/a/b/S17E179.hgt", (-17, 179)),
        ("N44W001.hgt.zip", None),
        ("N4W001.hgt", None),
        ("S49W180_v2.hgt", None),
    ],
)
def test_cell_names(spark, name, expected):
    assert parse_cell_name(name) == expected
    df = hgt.locate(spark.createDataFrame([(name,)], "path string"))
    row = df.first()
    assert ((row.lat, row.lng) if row.valid else None) == expected


def test_validate_statuses(spark):
    full = DEFAULT_GRID.cell_bytes
    rows = [
        ("x/N44W001.hgt.zip", b"\x00" * 4),
        ("x/N44W001.hgt", b""),
        ("x/N45W001.hgt", b"\x00" * 3),
        ("x/N46W001.hgt", b"\x00" * 10),
        ("x/N47W001.hgt", b"\x00" * (full + 2)),
        ("x/N48W001.hgt", b"\x00" * full),
    ]
    got = {r.path: r.status for r in hgt.validate(listing(spark, rows)).collect()}
    assert [got[p] for p, _ in rows] == ["bad_name", "empty", "odd_length", "short", "long", "ok"]
    staged = {r.path for r in hgt.decode_cells(listing(spark, rows)).collect()}
    assert staged == {"x/N44W001.hgt", "x/N46W001.hgt", "x/N47W001.hgt", "x/N48W001.hgt"}


# ---- coverage on the real grid ---------------------------------------------------------------

COVERAGE = [
    # name, x tiles, y tiles, fragment widths, fragment heights
    ("N44E000.hgt", (256, 257), (65, 66), [728, 473], [458, 743]),
    ("N44W001.hgt", (254, 256), (65, 66), [241, 844, 116], [458, 743]),
    ("N27E086.hgt", (378, 379), (89, 91), [410, 791], [297, 844, 60]),
    ("N27W001.hgt", (254, 256), (89, 91), [241, 844, 116], [297, 844, 60]),
    ("s34e151.hgt", (471, 472), (176, 177), [837, 364], [464, 737]),
    ("N51W180.hgt", (0, 1), (55, 56), [844, 357], [425, 776]),
    ("S17E179.hgt", (510, 512), (152, 153), [125, 844, 232], [625, 576]),
]


@pytest.mark.parametrize("name,xs,ys,widths,heights", COVERAGE)
def test_cover_tiles_real_grid(spark, name, xs, ys, widths, heights):
    lat, lng = parse_cell_name(name)
    rows = cover_tiles(spark.createDataFrame([(lat, lng)], "lat int, lng int")).collect()
    assert sorted({r.x for r in rows}) == list(range(xs[0], xs[1] + 1))
    assert sorted({r.y for r in rows}) == list(range(ys[0], ys[1] + 1))
    by_x = {r.x: r.n_cols for r in rows}
    by_y = {r.y: r.n_rows for r in rows}
    assert [by_x[x] for x in sorted(by_x)] == widths
    assert [by_y[y] for y in sorted(by_y)] == heights
    # The column version and the kernel's windows agree.
    kernel = {(w[0], w[1]): w for w in cell_windows(lat, lng, DEFAULT_GRID)}
    for r in rows:
        assert kernel[(r.x, r.y)] == (r.x, r.y, r.row0, r.col0, r.n_rows, r.n_cols, r.row_off, r.col_off)


def test_windows_cover_cell_exactly_once():
    for lat in range(-60, 61, 7):
        for lng in range(-180, 180, 13):
            seen = np.zeros((DEFAULT_GRID.n, DEFAULT_GRID.n), dtype=np.int32)
            for _, _, r0, c0, nr, nc, ro, co in cell_windows(lat, lng, DEFAULT_GRID):
                assert 0 <= ro and ro + nr <= DEFAULT_GRID.s and 0 <= co and co + nc <= DEFAULT_GRID.s
                seen[r0 : r0 + nr, c0 : c0 + nc] += 1
            assert (seen == 1).all()


def test_no_wrap_past_tile_edge(spark):
    """A cell alone, all land: samples never wrap into the row below its last one."""
    land = np.full((DEFAULT_GRID.n, DEFAULT_GRID.n), 500, dtype=np.int16)
    cells = cells_df(spark, {("N44W001.hgt", 44, -1): land})
    tile = mosaic_tiles(cells).where("x = 255 and y = 66").first()
    h = np.frombuffer(tile.heights, dtype="<i2").reshape(DEFAULT_GRID.s, DEFAULT_GRID.s)
    assert (h[742] == 500).all()
    assert (h[743] == 0).all()


# ---- mosaic ----------------------------------------------------------------------------------


def brute_mosaic(arrays, grid):
    tiles = {}
    for (_, lat, lng), a in arrays.items():
        gx0 = (180 + lng) * grid.n
        gy0 = (grid.top - lat) * grid.n
        for r in range(grid.n):
            for c in range(grid.n):
                gx, gy = gx0 + c, gy0 + r
                key = (gx // grid.s, gy // grid.s)
                t = tiles.setdefault(key, np.full((grid.s, grid.s), -40000, dtype=np.int64))
                t[gy % grid.s, gx % grid.s] = max(t[gy % grid.s, gx % grid.s], int(a[r, c]))
    return {k: np.maximum(v, 0) for k, v in tiles.items()}


def test_mosaic_matches_brute_force_with_copies(spark):
    rng = np.random.default_rng(7)
    arrays = {}
    for i, (lat, lng) in enumerate([(0, 0), (0, 1), (-1, 0), (1, -1), (0, 0), (0, 0)]):
        a = rng.integers(-500, 4000, size=(SMALL.n, SMALL.n)).astype(np.int16)
        a[rng.random(a.shape) < 0.05] = -32768
        arrays[(f"copy{i}/x.hgt", lat, lng)] = a
    got = {
        (r.x, r.y): np.frombuffer(r.heights, dtype="<i2").reshape(SMALL.s, SMALL.s)
        for r in mosaic_tiles(cells_df(spark, arrays).repartition(3), SMALL).collect()
    }
    want = brute_mosaic(arrays, SMALL)
    assert set(got) == set(want)
    for k in want:
        assert (got[k] == want[k]).all(), k


def test_salted_mosaic_equals_plain_mosaic(spark):
    """Forcing every tile through the salted fold changes nothing."""
    rng = np.random.default_rng(5)
    arrays = {}
    for i in range(12):
        a = rng.integers(-500, 4000, size=(SMALL.n, SMALL.n)).astype(np.int16)
        arrays[(f"resent{i}/N00E000.hgt", 0, i % 2)] = a
    cells = cells_df(spark, arrays).repartition(6)
    salted = {(r.x, r.y): (bytes(r.heights), r.mask) for r in raw_cell_mosaic(cells, SMALL, rows_per_salt=1).collect()}
    plain = {(r.x, r.y): (bytes(r.heights), r.mask) for r in raw_cell_mosaic(cells, SMALL, rows_per_salt=10**9).collect()}
    assert salted == plain
    want = brute_mosaic(arrays, SMALL)
    for k, (h, _) in salted.items():
        assert (np.maximum(np.frombuffer(h, "<i2").reshape(SMALL.s, SMALL.s), 0) == want[k]).all()


def test_salted_copy_ranges_equal_plain(spark):
    from tessera.operators.deliveries import differing_positions

    rng = np.random.default_rng(9)
    arrays = {}
    for i in range(10):
        a = rng.integers(0, 3, size=(SMALL.n, SMALL.n)).astype(np.int16)
        arrays[(f"copy{i}", 1, 1 + i % 3)] = a
    cells = cells_df(spark, arrays).repartition(5)
    salted = sorted(tuple(r) for r in differing_positions(cells, rows_per_salt=1).collect())
    plain = sorted(tuple(r) for r in differing_positions(cells, rows_per_salt=10**9).collect())
    assert salted == plain
    for lat, lng, n in plain:
        stack = np.stack([a for (_, la, ln), a in arrays.items() if (la, ln) == (lat, lng)])
        assert n == int((stack.min(axis=0) != stack.max(axis=0)).sum())


def test_mosaic_takes_maximum_of_copies(spark):
    a = np.full((SMALL.n, SMALL.n), 100, dtype=np.int16)
    b = np.full((SMALL.n, SMALL.n), 700, dtype=np.int16)
    cells = cells_df(spark, {("a/N00E000.hgt", 0, 0): a, ("b/N00E000.hgt", 0, 0): b})
    values = {int(v) for r in mosaic_tiles(cells, SMALL).collect() for v in np.frombuffer(r.heights, "<i2")}
    assert values == {0, 700}


def test_cut_files_equals_decode_then_cut(spark):
    rng = np.random.default_rng(11)
    a = rng.integers(-32768, 32767, size=(SMALL.n, SMALL.n)).astype(">i2")
    files = listing(spark, [("d/N01W002.hgt", a.tobytes()), ("d/S01E001.hgt", a.tobytes()[:100])])
    fused = sorted(tuple(r) for r in cut_fragments_files(files))
    two = sorted(tuple(r) for r in cut_fragments(hgt.decode_cells(files, SMALL), SMALL).collect())
    assert fused == two and len(fused) > 0


def cut_fragments_files(files):
    from tessera.operators.cells import cut_files

    return cut_files(files, SMALL).collect()


def test_fragments_hold_each_sample_once(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(-100, 100, size=(SMALL.n, SMALL.n)).astype(np.int16)
    frags = cut_fragments(cells_df(spark, {("p", 1, 1): a}), SMALL).collect()
    assert sum(f.n_rows * f.n_cols for f in frags) == SMALL.n * SMALL.n
    assert sorted(int(v) for f in frags for v in np.frombuffer(f.heights, "<i2")) == sorted(a.ravel().tolist())


# ---- colour and resampling -------------------------------------------------------------------

COLOURS = [
    (-32768, (0, 75, 255)), (-1, (0, 75, 255)), (0, (0, 75, 255)),
    (1, (0, 179, 0)), (200, (0, 179, 0)),
    (201, (119, 119, 60)), (600, (119, 119, 60)),
    (601, (115, 77, 38)), (2000, (115, 77, 38)),
    (2001, (204, 153, 102)), (3500, (204, 153, 102)),
    (3501, (242, 242, 242)), (8999, (242, 242, 242)),
    (9000, (204, 153, 102)), (17999, (204, 153, 102)), (32767, (204, 153, 102)),
]


@pytest.mark.parametrize("h,rgb", COLOURS)
def test_colours(h, rgb):
    assert tuple(int(v) for v in colour_lut(DEFAULT_PALETTE)[h + 32768]) == rgb
    assert DEFAULT_PALETTE.colour_of(h) == rgb


def test_fractional_blend_is_a_gradient():
    from tessera.grid import Palette

    palette = Palette(blend="fractional")
    assert palette.colour_of(4500) == tuple((a * 4500 + b * 4500) // 9000 for a, b in zip((204, 153, 102), (242, 242, 242)))
    assert palette.colour_of(100) == tuple((a * 100 + b * 8900) // 9000 for a, b in zip((0, 75, 255), (0, 179, 0)))


def brute_resample(img, dst):
    src = img.shape[0]
    out = np.zeros((dst, dst, 3), dtype=np.int64)
    for j in range(dst):
        for k in range(dst):
            for ch in range(3):
                total = 0
                for i in range(src):
                    wi = max(0, min((i + 1) * dst, (j + 1) * src) - max(i * dst, j * src))
                    if not wi:
                        continue
                    for l in range(src):
                        wl = max(0, min((l + 1) * dst, (k + 1) * src) - max(l * dst, k * src))
                        total += wi * wl * int(img[i, l, ch])
                out[j, k, ch] = (2 * total + src * src) // (2 * src * src)
    return out


@pytest.mark.parametrize("src,dst", [(26, 8), (16, 8), (30, 7)])
def test_resample_matches_formula(src, dst):
    img = np.random.default_rng(src).integers(0, 256, size=(src, src, 3)).astype(np.uint8)
    assert (resample_rgb(img, dst).astype(np.int64) == brute_resample(img, dst)).all()


def test_resample_keeps_constant_image():
    img = np.empty((844, 844, 3), dtype=np.uint8)
    img[:] = (119, 119, 60)
    out = resample_rgb(img, 256)
    assert (out == np.array([119, 119, 60], dtype=np.uint8)).all()
    assert area_weights(844, 256).sum(axis=1).tolist() == [844.0] * 256


# ---- pyramid ---------------------------------------------------------------------------------


def tile(colour, t=8):
    a = np.empty((t, t, 3), dtype=np.uint8)
    a[:] = colour
    return a.tobytes()


def test_parent_and_quadrant(spark):
    from tessera.functions.placement import parent_xy, quadrant

    df = spark.createDataFrame([(255, 65), (256, 66)], "x int, y int")
    rows = df.select(parent_xy(F.col("x")).alias("px"), parent_xy(F.col("y")).alias("py"), quadrant(F.col("x"), F.col("y")).alias("q")).collect()
    assert [(r.px, r.py, r.q) for r in rows] == [(127, 32, 3), (128, 33, 0)]


def test_zoom_out_single_child_top_right(spark):
    grass = DEFAULT_PALETTE.band_colours[0][1]
    df = spark.createDataFrame([(8, 3, 0, tile(grass))], "z int, x int, y int, rgb binary")
    parent = zoom_out(df, SMALL).collect()
    assert [(p.z, p.x, p.y) for p in parent] == [(7, 1, 0)]
    img = np.frombuffer(parent[0].rgb, dtype=np.uint8).reshape(8, 8, 3)
    assert (img[:4, 4:] == grass).all()
    assert (img[:4, :4] == DEFAULT_PALETTE.sea).all() and (img[4:] == DEFAULT_PALETTE.sea).all()


def test_zoom_out_rounds_blocks(spark):
    grass, sea = DEFAULT_PALETTE.band_colours[0][1], DEFAULT_PALETTE.sea
    a = np.empty((8, 8, 3), dtype=np.uint8)
    a[:] = sea
    a[0::2, :] = grass
    df = spark.createDataFrame([(8, 0, 0, a.tobytes())], "z int, x int, y int, rgb binary")
    img = np.frombuffer(zoom_out(df, SMALL).first().rgb, dtype=np.uint8).reshape(8, 8, 3)
    assert tuple(int(v) for v in img[0, 0]) == (0, 127, 128)


# ---- PNG -------------------------------------------------------------------------------------


def _filtered_png(rgb: np.ndarray, filters: list[int]) -> bytes:
    """A PNG whose rows use these filters in turn, built the slow, obvious way."""
    h, w, _ = rgb.shape
    raw = bytearray()
    prev = np.zeros(w * 3, dtype=np.int32)
    for r in range(h):
        line = rgb[r].reshape(-1).astype(np.int32)
        ftype = filters[r % len(filters)]
        out = np.zeros_like(line)
        for i in range(line.size):
            a = line[i - 3] if i >= 3 else 0
            b = prev[i]
            c = prev[i - 3] if i >= 3 else 0
            if ftype == 0:
                pred = 0
            elif ftype == 1:
                pred = a
            elif ftype == 2:
                pred = b
            elif ftype == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            out[i] = (line[i] - pred) % 256
        raw += bytes([ftype]) + bytes(out.astype(np.uint8))
        prev = line

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def test_png_round_trip_and_filters():
    for height, width in [(6, 5), (1, 1), (1, 9), (9, 1), (20, 31)]:
        rgb = np.random.default_rng(1).integers(0, 256, size=(height, width, 3)).astype(np.uint8)
        assert png.decode_rgb(png.encode_rgb(rgb.tobytes(), width, height), width, height) == rgb.tobytes()
        for filters in ([1], [2], [3], [4], [4, 0, 3, 1, 2, 4], [2, 1, 0, 3]):
            assert png.decode_rgb(_filtered_png(rgb, filters), width, height) == rgb.tobytes(), (height, width, filters)
    assert png.decode_rgb(_filtered_png(rgb, [5]), width, height) is None


def test_png_rejects_broken_images():
    rgb = bytes(range(256)) * 3
    good = png.encode_rgb(rgb[: 16 * 16 * 3], 16, 16)
    assert png.decode_rgb(good, 16, 16) is not None
    assert png.decode_rgb(good[: len(good) // 2], 16, 16) is None
    assert png.decode_rgb(None, 16, 16) is None
    assert png.decode_rgb(good, 8, 8) is None
    assert png.decode_rgb(b"not a png", 16, 16) is None


# ---- small-grid fixture built from the nation table ------------------------------------------


def fixture_a_cells(spark, root):
    keys = sorted(r.n_nationkey for r in spark.read.parquet(f"{root}/nation.parquet").select("n_nationkey").collect())
    r, c = np.meshgrid(np.arange(37), np.arange(37), indexing="ij")
    arrays = {}
    for k in keys:
        h = (k * 397 + r * 131 + c * 71 + r * c * 3) % 5200 - 400
        h = np.where((k + r * 37 + c) % 97 == 0, -32768, h)
        arrays[(f"fixture/{k}", k // 5 - 2, k % 5 - 2)] = h.astype(np.int16)
    return cells_df(spark, arrays)


def test_fixture_a_mosaic_and_pyramid(spark, tables):
    from tessera.operators.pyramid import build_pyramid
    from tessera.operators.store import pyramid_level_summary
    from tessera.functions.raster import unpack_mask, band_counts

    cells = fixture_a_cells(spark, tables["sf0.01"])
    raw = raw_cell_mosaic(cells, SMALL).collect()
    covered = 0
    total = 0
    bands = np.zeros(6, dtype=np.int64)
    for t in raw:
        h = np.frombuffer(t.heights, dtype="<i2").reshape(SMALL.s, SMALL.s)
        cov = np.ones_like(h, dtype=bool) if t.mask is None else unpack_mask(t.mask, h.shape)
        vals = np.maximum(h[cov], 0)
        covered += int(cov.sum())
        total += int(vals.sum())
        bands += band_counts(vals, DEFAULT_PALETTE)
    assert covered == 34225
    assert total == 75126034
    assert bands.tolist() == [2966, 1317, 2618, 9065, 9742, 8517]
    pyramid = build_pyramid(render_tiles(raw_cell_mosaic(cells, SMALL), SMALL), SMALL)
    levels = {r.z: (r.n_tiles, r.green_sum) for r in pyramid_level_summary(pyramid).collect()}
    assert levels == {
        8: (64, 539349), 7: (25, 178146), 6: (9, 57759), 5: (4, 22850), 4: (4, 20114),
        3: (4, 19430), 2: (4, 19258), 1: (4, 19215), 0: (2, 9605),
    }


def test_fixture_b_sample_pyramid(spark, tables):
    """Sparse feed readings on the small grid, with gaps and repeated positions."""
    from tessera.operators.pyramid import build_pyramid
    from tessera.operators.store import pyramid_level_summary

    li = spark.read.parquet(f"{tables['sf0.01']}/lineitem.parquet")
    feed = li.select(
        F.monotonically_increasing_id().alias("sample_id"),
        (F.col("l_suppkey") % 4 - 2).cast("int").alias("lat"),
        (F.col("l_partkey") % 6 - 3).cast("int").alias("lng"),
        (F.col("l_orderkey") % 37).cast("int").alias("r"),
        ((F.floor(F.col("l_orderkey") / 37) + F.col("l_linenumber")) % 37).cast("int").alias("c"),
        (F.floor("l_extendedprice").cast("bigint") % 5200 - 400).cast("int").alias("h"),
        F.lit("fixture").alias("source"),
        F.current_timestamp().alias("observed_at"),
        F.current_timestamp().alias("received_at"),
    )
    base = render_tiles(sample_raw_tiles(feed, SMALL), SMALL)
    levels = {r.z: (r.n_tiles, r.green_sum) for r in pyramid_level_summary(build_pyramid(base, SMALL)).collect()}
    assert levels == {
        8: (70, 598998), 7: (24, 181039), 6: (12, 74087), 5: (4, 23335), 4: (4, 20235),
        3: (4, 19461), 2: (4, 19266), 1: (4, 19217), 0: (2, 9606),
    }


def test_kernels_get_few_rasters_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([batch.nbytes] * len(batch), pa.int64())], ["id", "size"])

    rows = spark.range(0, 24, 1, 1).selectExpr("id", "cast(repeat('x', 2000000) as binary) as heights")
    found = map_in_arrow(rows, sizes, T.StructType([T.StructField("id", T.LongType()), T.StructField("size", T.LongType())])).collect()
    assert [r.id for r in found] == list(range(24))
    assert max(r.size for r in found) < 5_000_000


def test_unpacking_makes_few_rasters_at_once():
    """Plain pictures and short files take little room until they are unpacked."""
    grid, n = DEFAULT_GRID, 100
    sea = png.encode_rgb(bytes(3 * grid.t * grid.t), grid.t, grid.t)
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("png_state", T.StringType()), T.StructField("rgb", T.BinaryType())])
    stored = pa.RecordBatch.from_pydict({"x": pa.array(range(n), pa.int32()), "png": [sea] * n})
    files = pa.RecordBatch.from_pydict(
        {"path": ["N00E000.hgt"] * n, "lat": pa.array([0] * n, pa.int32()), "lng": pa.array(range(n), pa.int32()), "content": [b""] * n}
    )
    kernels = [(tile_store._decode_batches(grid, schema, ["x"]), stored, "x"), (hgt._decode_batches(grid), files, "lng")]
    for kernel, packed, number in kernels:
        sizes, rows = zip(*((batch.nbytes, batch[number].to_pylist()) for batch in kernel(iter([packed]))), strict=True)
        assert sum(rows, []) == list(range(n))
        assert sum(sizes) > 4 * PART_BYTES and max(sizes) < PART_BYTES + (1 << 16)


def test_workers_get_few_rasters_at_once_unless_the_session_says_otherwise(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    session = spark.newSession()
    session.conf.unset(BATCH_BYTES)
    prepare_workers(session)
    rasters = session.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("raster"))
    found = [r["size"] for r in rasters.mapInArrow(sizes, "size bigint").collect()]  # as Spark sends them
    assert sum(found) >= 40 << 20 and max(found) <= PART_BYTES + (2 << 20)
    session.conf.set(BATCH_BYTES, "12345678")
    prepare_workers(session)
    assert session.conf.get(BATCH_BYTES) == "12345678"
