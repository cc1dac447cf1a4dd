"""Whole jobs: staging runs, rebalancing, incremental selection and the k-th smallest value."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.png import encode_rgb
from tessera.grid import Grid
from tessera.operators.store import repaired_store_diff, tile_store_level_summary
from tessera.sources.tables import HGT_FILES_SCHEMA
from tessera.sources.tile_store import export_tiles


def _files(spark, names, day0=1):
    rows = []
    for i, name in enumerate(names):
        content = (np.full(4, i + 1, dtype=">i2")).tobytes() if not name.endswith(".odd") else b"\x00" * 3
        rows.append((name, dt.datetime(2026, 3, day0 + i), len(content), content))
    return spark.createDataFrame(rows, HGT_FILES_SCHEMA)


def test_versioned_table_never_deletes(spark, scratch):
    from tessera.sources.versioned import VersionedTable

    schema = "k int, v string, p int"
    table = VersionedTable(spark, os.path.join(scratch, "t"), T.StructType.fromDDL(schema), ["p"])
    table.replace(spark.createDataFrame([(1, "a", 0), (2, "b", 1)], schema))
    table.upsert(spark.createDataFrame([(2, "B", 1), (3, "c", 1)], schema), ["k"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 0), (2, "B", 1), (3, "c", 1)]
    table.upsert(spark.createDataFrame([(2, "B", 1), (3, "c", 1)], schema), ["k"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 0), (2, "B", 1), (3, "c", 1)]
    files_before = sum(len(f) for _, _, f in os.walk(os.path.join(scratch, "t")))
    table.replace(spark.createDataFrame([(9, "z", 5)], schema))
    assert [tuple(r) for r in table.read().collect()] == [(9, "z", 5)]
    assert sum(len(f) for _, _, f in os.walk(os.path.join(scratch, "t"))) > files_before


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scans_push_filters_and_prune_columns(spark, tables):
    from tessera.plans import catalog

    plan = _plan(catalog.latest_height_per_position(spark, tables["sf0.001"]))
    assert "PushedFilters: [IsNotNull(r), IsNotNull(c), IsNotNull(h)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("source" not in line for line in scan)


def test_mosaic_decodes_once(spark, tables):
    from tessera.plans import catalog

    plan = _plan(catalog.mosaic_tiles(spark, tables["sf0.001"]))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    # The decoded fragments cross one exchange by tile and salt; folded tiles cross a second one by tile.
    assert sum("hashpartitioning(z" in line and "_salt" in line for line in exchanges) == 1
    assert sum("content" in line for line in plan.splitlines() if "FileScan" in line) == 1


def test_source_loses_any_white_space(spark):
    from tessera.operators.samples import normalise_source

    df = spark.createDataFrame([("photogrammetry\u00a0",), ("\u2003 Photogrammetry\n",), ("a b",), (None,)], "s string")
    assert [r[0] for r in df.select(normalise_source(F.col("s"))).collect()] == ["photogrammetry", "photogrammetry", "a b", None]


def test_combined_render_keeps_sea_tiles(spark, tables):
    from tessera.plans import catalog

    root = tables["sf0.001"]

    def keys(df):
        return {(r.z, r.x, r.y) for r in df.select("z", "x", "y").collect()}

    combined = catalog.render_combined_tiles(spark, root)
    assert keys(combined) == keys(catalog.mosaic_tiles(spark, root)) | keys(catalog.render_sample_tiles(spark, root))


def test_repair_diff_names_every_kind_of_change(spark):
    grid = Grid(n=37, s=26, t=8, zoom=8)
    old = np.zeros((8, 8, 3), np.uint8)
    new = old.copy()
    new[0, :3] = 9
    new[1, 1, 2] = 1
    image = encode_rgb(old.tobytes(), 8, 8)
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    before = spark.createDataFrame(
        [("8/0/0", 8, 0, 0, image, early), ("7/0/0", 7, 0, 0, image, late), ("7/0/0", 7, 0, 0, None, early),
         ("6/0/0", 6, 0, 0, image, early), ("5/0/0", 5, 0, 0, None, early), ("4/0/0", 4, 0, 0, image[:20], early)],
        "key string, z int, x int, y int, png binary, stored_at timestamp")
    rebuilt = spark.createDataFrame(
        [(z, 0, 0, (new if z == 7 else old).tobytes()) for z in range(3, 8)], "z int, x int, y int, rgb binary")
    found = {r.key: (r.z, r.state, r.n_pixels) for r in repaired_store_diff(before, rebuilt, grid).collect()}
    assert found == {"8/0/0": (8, "kept", None), "7/0/0": (7, "changed", 4), "6/0/0": (6, "same", 0),
                     "5/0/0": (5, "restored", None), "4/0/0": (4, "restored", None), "3/0/0": (3, "added", None)}


def test_export_leaves_only_tiles_and_refuses_unknown_storage(spark, tmp_path):
    store = spark.createDataFrame([("1/2/3", 1, 2, 3, b"png"), ("1/2/4", 1, 2, 4, None)], "key string, z int, x int, y int, png binary")
    for _ in range(2):
        assert [tuple(r) for r in export_tiles(store, f"file:{tmp_path}/tree").collect()] == [("1/2/3.png", "1/2/3", 3)]
    assert [str(p.relative_to(tmp_path / "tree")) for p in (tmp_path / "tree").rglob("*") if p.is_file()] == ["1/2/3.png"]
    assert not list((tmp_path / "tree.drafts").iterdir())
    with pytest.raises(Exception, match="nowhere"):
        export_tiles(store, "nowhere://host/tree").collect()


def test_name_patterns_hold_for_empty_files_too(spark, tmp_path):
    from tessera.sources.tables import read_height_files

    for name, content in {"N01E001.hgt": b"", "N02E002.HGT": b"12", "N03E003.txt": b"", "a/N04E004.HGT": b"", "N05E005.txt": b"1"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = read_height_files(spark, str(tmp_path), "*.{hgt,HGT}")
    assert {r.path.rpartition("/")[2] for r in found.collect()} == {"N01E001.hgt", "N02E002.HGT", "N04E004.HGT"}


def test_level_summary_counts_images_by_state(spark):
    day = [dt.datetime(2026, 3, d) for d in range(1, 5)]
    image = encode_rgb(bytes(192), 8, 8)
    store = spark.createDataFrame(
        [(2, 1, 7, image, day[1]), (2, 5, 3, None, day[0]), (2, 4, 4, b"broken", day[3]), (1, 0, 0, image, day[2])],
        "z int, x int, y int, png binary, stored_at timestamp")
    rows = {r.z: tuple(r)[1:] for r in tile_store_level_summary(store, Grid(n=37, s=26, t=8, zoom=8)).collect()}
    assert rows == {2: (3, 1, 1, 1, 1, 5, 3, 7, day[0], day[3]), 1: (1, 1, 0, 0, 0, 0, 0, 0, day[2], day[2])}


def test_shared_edges_need_one_scan(spark, tables):
    from tessera.plans import catalog

    plan = catalog.cell_edge_mismatch(spark, tables["sf0.001"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
