"""Jobs that change part of a map: later deliveries, withdrawals, publishing, files written back."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import types as T
from tessera.grid import Grid
from tessera.sources.tables import HEIGHT_SAMPLES_SCHEMA, HGT_FILES_SCHEMA
from tessera.sources.tile_store import TileStore, decode_tiles, encode_tiles, publish_tiles
from tessera.sources.versioned import VersionedTable

SMALL = Grid(n=9, s=8, t=4)
START = dt.datetime(2026, 3, 1)


def deliveries():
    """Made-up files: neighbours, a far cell, a second copy; the last three arrive late."""
    rng = np.random.default_rng(6)
    names = ["a/N10E010", "a/N10E011", "a/N09E010", "a/S40W100", "b/N10E011", "b/N11E012", "b/S20E050"]
    return {f"{name}.hgt": rng.integers(-300, 5000, (9, 9)).astype(">i2") for name in names}


def cells(files):
    from tessera.functions.cellname import parse_cell_name

    return [(*parse_cell_name(path), heights.astype(int)) for path, heights in files.items()]


def listing(spark, files):
    rows = [(p, START + dt.timedelta(days=k), h.nbytes, h.tobytes()) for k, (p, h) in enumerate(files.items())]
    return spark.createDataFrame(rows, HGT_FILES_SCHEMA)


def stored(store):
    return {(r.z, r.x, r.y): bytes(r.rgb) for r in decode_tiles(store.read(), SMALL, ("z", "x", "y")).collect()}


@pytest.fixture()
def roots(spark, scratch):
    """A staging table and a store that already holds a tile of other origin."""
    foreign = spark.createDataFrame([(8, 0, 0, bytes(48))], "z int, x int, y int, rgb binary")
    TileStore(spark, f"{scratch}/store").upsert(encode_tiles(foreign, SMALL))
    return f"{scratch}/staging", f"{scratch}/store"


def test_cells_elsewhere_are_not_read(spark, scratch):
    from tessera.operators.mosaic import mosaic_of_tiles

    good = np.ones(81, "<i2").tobytes()
    rows = [("a", 10, 10, good), ("b", -40, -100, b"not a raster")]  # the second would fail if it were cut
    frame = spark.createDataFrame(rows, "path string, lat int, lng int, heights binary")
    tiles = spark.createDataFrame([(8, 190 * 9 // 8, 80 * 9 // 8)], "z int, x int, y int")
    assert [(r.z, r.x, r.y) for r in mosaic_of_tiles(frame, tiles, SMALL).collect()] == [(8, 213, 90)]


def test_partitions_can_become_empty(spark, scratch):
    schema = "k int, p int"
    table = VersionedTable(spark, f"{scratch}/t", T.StructType.fromDDL(schema), ["p"])
    table.replace(spark.createDataFrame([(1, 0), (2, 0), (3, 1)], schema))
    table.delete(spark.createDataFrame([(3, 1), (1, 0), (9, 0)], schema), ["k"])
    assert [tuple(r) for r in table.read().collect()] == [(2, 0)]
    assert table.delete(spark.createDataFrame([(3, 1), (9, 5)], schema), ["k"]) is None
    table.upsert(spark.createDataFrame([(4, 1)], schema), ["k"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(2, 0), (4, 1)]


def test_publishing_writes_only_changed_pictures(spark, tmp_path):
    from tessera.functions.png import decode_rgb, encode_rgb
    from tessera.sources.tile_store import export_tiles

    schema = "key string, z int, x int, y int, png binary"
    old, new = encode_rgb(bytes(48), 4, 4), encode_rgb(bytes([9]) * 48, 4, 4)

    def store(**pngs):
        return spark.createDataFrame([(k.replace("_", "/"), *map(int, k.split("_")), v) for k, v in pngs.items()], schema)

    tree = str(tmp_path / "tree")
    export_tiles(store(**{"1_0_0": old, "1_0_1": old, "1_1_0": b"cut off", "0_0_0": b"broken", "1_1_1": old, "2_0_0": None}), tree).collect()
    times = {p: p.stat().st_mtime_ns for p in (tmp_path / "tree").rglob("*.png")}
    # 1/0/0 is the same picture in other bytes.
    now = store(**{"1_0_0": encode_rgb(bytes(48), 4, 4, 0), "1_0_1": new, "1_1_0": new, "0_0_0": b"broken", "2_0_0": None, "2_2_2": new})
    found = {r.rel_path: (r.action, r.rgb and bytes(r.rgb)) for r in publish_tiles(spark, now, tree, SMALL).collect()}
    shown = bytes([9]) * 48
    assert found == {"1/0/0.png": ("kept", bytes(48)), "1/0/1.png": ("replaced", shown), "1/1/0.png": ("replaced", shown),
                     "0/0/0.png": ("kept", None), "1/1/1.png": ("stale", None), "2/2/2.png": ("added", shown)}
    files = {str(p.relative_to(tree)): p for p in (tmp_path / "tree").rglob("*") if p.is_file()}
    assert set(files) == set(found)
    assert {n for n, p in files.items() if times.get(p) == p.stat().st_mtime_ns} == {"1/0/0.png", "0/0/0.png", "1/1/1.png"}
    assert all(decode_rgb(files[n].read_bytes(), 4, 4) == rgb for n, (action, rgb) in found.items() if action != "stale")
    times = {n: p.stat().st_mtime_ns for n, p in files.items()}
    again = {r.rel_path: r.action for r in publish_tiles(spark, now, tree, SMALL).collect()}
    assert set(again.values()) == {"kept"} and set(again) == set(found) - {"1/1/1.png"}
    assert times == {n: p.stat().st_mtime_ns for n, p in files.items()}


def test_files_and_readings_render_together(spark):
    from slow_map import colours, height_map, shrink
    from tessera.operators.height_files import combined_mosaic
    from tessera.operators.render import render_tiles

    files, at = deliveries(), dt.datetime(2026, 2, 1)
    rng = np.random.default_rng(12)
    readings = [(10, 10, int(r), int(c), int(h)) for r, c, h in zip(rng.integers(0, 9, 40), rng.integers(0, 9, 40), rng.integers(-90, 9500, 40))]
    readings += [(30, 30, 4, 4, 700), (30, 30, 4, 5, -32768)]
    feed = [(k, *row, None, at, at) for k, row in enumerate(readings)]
    merged = combined_mosaic(listing(spark, files), spark.createDataFrame(feed, HEIGHT_SAMPLES_SCHEMA), SMALL)
    heights = height_map(cells(files), SMALL)
    for lat, lng, r, c, h in readings:
        gx, gy = (180 + lng) * 9 + c, (90 - lat) * 9 + r
        tile = heights.setdefault((gx // 8, gy // 8), np.zeros((8, 8), int))
        tile[gy % 8, gx % 8] = max(tile[gy % 8, gx % 8], h)
    found = {(r.x, r.y): bytes(r.rgb) for r in render_tiles(merged, SMALL).collect()}
    assert found == {key: shrink(colours(h), 4) for key, h in heights.items()}
