"""Catalogue queries over the given tables against direct NumPy / pandas computations."""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tessera.functions.cellname import parse_cell_name
from tessera.grid import DEFAULT_GRID as G
from tessera.plans import catalog


def staged_cells(root):
    """(path, lat, lng, mtime, int16 n x n array) of every stageable file, decoded in NumPy."""
    t = pq.read_table(os.path.join(root, "hgt_files.parquet")).to_pylist()
    out = []
    for row in t:
        loc = parse_cell_name(row["path"])
        if loc is None or row["length"] % 2:
            continue
        a = np.zeros(G.n * G.n, dtype=np.int16)
        count = min(len(row["content"]), G.cell_bytes) // 2
        a[:count] = np.frombuffer(row["content"], dtype=">i2", count=count)
        out.append((row["path"], loc[0], loc[1], row["modification_time"], a.reshape(G.n, G.n)))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, tables):
    return tables[request.param]


def test_decode_cell_stats(spark, root):
    got = {r.path: r for r in catalog.decode_cell_stats(spark, root).collect()}
    cells = staged_cells(root)
    assert set(got) == {c[0] for c in cells}
    for path, lat, lng, _, a in cells:
        real = a[a != -32768]
        r = got[path]
        assert (r.lat, r.lng, r.n_void, r.n_zero) == (lat, lng, int((a == -32768).sum()), int((a == 0).sum()))
        assert r.min_h == (int(real.min()) if real.size else None)
        assert r.max_h == (int(real.max()) if real.size else None)
        assert r.sum_h == int(real.sum(dtype=np.int64))


def test_max_elevation_and_duplicates(spark, root):
    cells = staged_cells(root)
    by_cell = {}
    for path, lat, lng, mtime, a in cells:
        by_cell.setdefault((lat, lng), []).append((path, mtime, a))
    got = {(r.lat, r.lng): (r.n_copies, r.max_h) for r in catalog.max_elevation_per_cell(spark, root).collect()}
    assert got == {k: (len(v), int(max(a.max() for _, _, a in v))) for k, v in by_cell.items()}
    dups = {(r.lat, r.lng): r for r in catalog.duplicate_cell_deliveries(spark, root).collect()}
    want = {k: v for k, v in by_cell.items() if len(v) >= 2}
    assert set(dups) == set(want)
    for k, v in want.items():
        stack = np.stack([a for _, _, a in v])
        first = min(v, key=lambda t: (t[1], t[0]))[0]
        last = max(v, key=lambda t: (t[1], t[0]))[0]
        r = dups[k]
        assert (r.n_files, r.first_path, r.last_path) == (len(v), first, last)
        assert r.n_differing == int((stack.min(axis=0) != stack.max(axis=0)).sum())


def cell_maxima(cells):
    out = {}
    for _, lat, lng, _, a in cells:
        out[(lat, lng)] = a if (lat, lng) not in out else np.maximum(out[(lat, lng)], a)
    return out


def test_cell_edge_mismatch(spark, root):
    m = cell_maxima(staged_cells(root))
    want = {}
    for (lat, lng), a in m.items():
        if (lat - 1, lng) in m:
            want[(lat, lng, "south")] = int((a[-1] != m[(lat - 1, lng)][0]).sum())
        if (lat, lng + 1) in m:
            want[(lat, lng, "east")] = int((a[:, -1] != m[(lat, lng + 1)][:, 0]).sum())
    got = {(r.lat, r.lng, r.side): r.n_mismatch for r in catalog.cell_edge_mismatch(spark, root).collect()}
    assert got == want


def test_void_share(spark, root):
    cells = staged_cells(root)
    covered, void = {}, {}
    for _, lat, lng, _, a in cells:
        gx0, gy0 = (180 + lng) * G.n, (90 - lat) * G.n
        gy, gx = np.meshgrid(gy0 + np.arange(G.n), gx0 + np.arange(G.n), indexing="ij")
        df = pd.DataFrame({"x": (gx // G.s).ravel(), "y": (gy // G.s).ravel(), "p": ((gy % G.s) * G.s + gx % G.s).ravel(), "h": a.ravel()})
        for (x, y), g in df.groupby(["x", "y"]):
            covered.setdefault((x, y), {})
            for p, h in zip(g.p.to_numpy(), g.h.to_numpy()):
                covered[(x, y)][p] = max(covered[(x, y)].get(p, -40000), int(h))
    want = {k: (len(v), sum(1 for h in v.values() if h == -32768)) for k, v in covered.items()}
    got = {(r.x, r.y): (r.n_covered, r.n_void) for r in catalog.void_share_per_tile(spark, root).collect()}
    assert got == want


def test_feed_vs_cell(spark, root):
    m = cell_maxima(staged_cells(root))
    latest = {(r.lat, r.lng, r.r, r.c): r.h for r in catalog.latest_height_per_position(spark, root).collect()}
    want = {}
    for (lat, lng, r, c), h in latest.items():
        if (lat, lng) not in m:
            continue
        v = int(m[(lat, lng)][r, c])
        if h == -32768 or v == -32768:
            continue
        want.setdefault((lat, lng), []).append(abs(h - v))
    got = {(r.lat, r.lng): r for r in catalog.feed_vs_cell_difference(spark, root).collect()}
    assert set(got) == set(want)
    for k, d in want.items():
        r = got[k]
        assert (r.n_compared, r.n_differ, r.max_abs_diff) == (len(d), sum(1 for v in d if v), max(d))
        assert math.isclose(r.mean_abs_diff, sum(d) / len(d))


def test_cell_samples_long(spark, root):
    cells = staged_cells(root)
    df = catalog.cell_samples_long(spark, root)
    assert df.count() == G.n * G.n * len(cells)
    path, lat, lng, _, a = cells[0]
    rows = df.where(f"path = '{path}' and r in (0, 600, 1200) and c in (0, 7, 1200)").collect()
    assert {(r.r, r.c): r.h for r in rows} == {(r, c): int(a[r, c]) for r in (0, 600, 1200) for c in (0, 7, 1200)}
    assert all((r.lat, r.lng) == (lat, lng) for r in rows)


def test_byte_swapped_files_are_flagged(spark, scratch):
    import datetime as dt

    from tessera.operators.quality import detect_byte_swapped_files
    from tessera.sources.tables import HGT_FILES_SCHEMA

    r, c = np.meshgrid(np.arange(G.n), np.arange(G.n), indexing="ij")
    # Made-up smooth terrain, written once the right way and once byte-swapped.
    terrain = (800 + 300 * np.sin(r / 90.0) + 200 * np.cos(c / 70.0)).astype(np.int16)
    rows = [
        ("d/N10E010.hgt", dt.datetime(2026, 3, 1), G.cell_bytes, terrain.astype(">i2").tobytes()),
        ("d/N10E011.hgt", dt.datetime(2026, 3, 1), G.cell_bytes, terrain.astype("<i2").tobytes()),
    ]
    files = spark.createDataFrame(rows, HGT_FILES_SCHEMA)
    flags = {r.path: r.byte_swapped for r in detect_byte_swapped_files(files).collect()}
    assert flags == {"d/N10E010.hgt": False, "d/N10E011.hgt": True}


def test_approx_distinct_within_five_percent(spark, tables):
    root = tables["sf0.1"]
    exact = {}
    for r in catalog.sample_mosaic(spark, root).groupBy("z", "x", "y").count().collect():
        exact[(r.z, r.x, r.y)] = r["count"]
    got = {(r.z, r.x, r.y): r.n_pixels_est for r in catalog.approx_distinct_positions_per_tile(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_quantiles_within_one_percent_of_rank(spark, tables):
    root = tables["sf0.1"]
    df = pq.read_table(os.path.join(root, "height_samples.parquet")).to_pandas()
    df = df.drop_duplicates("sample_id")
    df = df[df.h.notna() & df.r.between(0, 1200) & df.c.between(0, 1200) & (df.h != -32768)]
    got = {(r.lat, r.lng): r for r in catalog.approx_height_quantiles_per_cell(spark, root).collect()}
    for (lat, lng), g in df.groupby(["lat", "lng"]):
        hs = np.sort(g.h.to_numpy().astype(np.int64))
        n = hs.size
        r = got[(lat, lng)]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            ranks = np.flatnonzero(hs == v) + 1
            assert ranks.size and np.min(np.abs(ranks - rank)) <= max(1, 0.01 * n), (lat, lng, q)


def _png_rgb(data):
    """Decode a filter-0 RGB PNG with zlib alone, for checking the library's decoder."""
    if data is None:
        return None
    try:
        pos, idat = 8, b""
        while pos < len(data):
            n = int.from_bytes(data[pos : pos + 4], "big")
            kind = data[pos + 4 : pos + 8]
            if kind == b"IDAT":
                idat += data[pos + 8 : pos + 8 + n]
            pos += 12 + n
        raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(256, 769)
        if raw[:, 0].any():
            return None
        return raw[:, 1:].reshape(256, 256, 3)
    except Exception:
        return None


def test_store_checks(spark, tables):
    root = tables["odd"]
    store = pq.read_table(os.path.join(root, "tile_store.parquet")).to_pylist()
    decoded = {r["key"]: _png_rgb(r["png"]) for r in store}
    coords = {(r["z"], r["x"], r["y"]): r for r in store}
    # Colour counts of readable tiles.
    named = np.array([(0, 75, 255), (0, 179, 0), (119, 119, 60), (115, 77, 38), (204, 153, 102), (242, 242, 242)])
    got = {r.key: r for r in catalog.stored_tile_colour_counts(spark, root).collect()}
    assert set(got) == {k for k, v in decoded.items() if v is not None}
    for k, r in got.items():
        px = decoded[k].reshape(-1, 3)
        counts = [int((px == c).all(axis=1).sum()) for c in named]
        assert [r.n_sea, r.n_grass, r.n_swamp, r.n_rock, r.n_cappuccino, r.n_snow] == counts
        assert r.n_other == 65536 - sum(counts)
    # Integrity: state, parent and children.
    integ = {r.key: r for r in catalog.tile_store_integrity(spark, root).collect()}
    for (z, x, y), row in coords.items():
        r = integ[row["key"]]
        state = "missing" if row["png"] is None else ("ok" if decoded[row["key"]] is not None else "unreadable")
        assert r.png_state == state
        assert r.has_parent == (None if z == 0 else (z - 1, x // 2, y // 2) in coords)
        kids = [coords.get((z + 1, 2 * x + i, 2 * y + j)) for i in (0, 1) for j in (0, 1)]
        kids = [k for k in kids if k is not None]
        if z == 8:
            assert r.n_children is None and r.n_children_ok is None
        else:
            assert r.n_children == len(kids)
            assert r.n_children_ok == sum(1 for k in kids if decoded[k["key"]] is not None)
    # Compose quads of readable zoom-8 tiles.
    quads = {(r.x, r.y): r for r in catalog.compose_quads(spark, root).collect()}
    want = {}
    for (z, x, y), row in coords.items():
        if z == 8 and decoded[row["key"]] is not None:
            want.setdefault((x // 2, y // 2), []).append(((x % 2) + 2 * (y % 2), decoded[row["key"]]))
    assert set(quads) == set(want)
    for k, kids in want.items():
        img = np.empty((512, 512, 3), dtype=np.uint8)
        img[:] = (0, 75, 255)
        for q, a in kids:
            img[(q // 2) * 256 : (q // 2) * 256 + 256, (q % 2) * 256 : (q % 2) * 256 + 256] = a
        assert quads[k].present == sum(1 << q for q, _ in kids)
        assert bytes(quads[k].rgb) == img.tobytes()


def test_export_writes_exact_bytes(spark, tables, scratch):
    from tessera.sources.tile_store import export_tiles
    from tessera.sources.tables import read_tile_store

    root = tables["odd"]
    target = os.path.join(scratch, "tiles")
    listing = export_tiles(read_tile_store(spark, root), target).collect()
    store = [r for r in pq.read_table(os.path.join(root, "tile_store.parquet")).to_pylist() if r["png"] is not None]
    assert sorted(r.rel_path for r in listing) == sorted(f"{r['z']}/{r['x']}/{r['y']}.png" for r in store)
    for r in store:
        with open(os.path.join(target, f"{r['z']}/{r['x']}/{r['y']}.png"), "rb") as fh:
            assert fh.read() == r["png"]
    written = [os.path.join(d, f) for d, _, fs in os.walk(target) for f in fs]
    assert len(written) == len(store)
