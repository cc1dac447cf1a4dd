"""NumPy helpers for packed rasters.

These run inside Spark tasks (``mapInArrow`` / ``applyInArrow``) on one cell
or one tile at a time.  Spark decides what is grouped and where; these only do
the pixel arithmetic that has no built-in SQL equivalent.

Packed layouts:
  cell heights   n*n little-endian int16, row-major (row 0 at the top)
  tile heights   s*s little-endian int16, row-major
  tile rgb       t*t*3 bytes, row-major, red, green, blue
"""

from __future__ import annotations

import functools

import numpy as np

from tessera.grid import Grid, Palette

# A value below every int16 height: marks "no sample here" in int32 accumulators.
UNCOVERED = -32769
VOID = -32768


def decode_cell(content: bytes, grid: Grid) -> np.ndarray:
    """Big-endian int16 file content -> n*n native int16, padded with 0 or truncated."""
    count = min(len(content), grid.cell_bytes) // 2
    out = np.zeros(grid.cell_samples, dtype="<i2")
    out[:count] = np.frombuffer(content, dtype=">i2", count=count)
    return out


def cell_array(heights: bytes, grid: Grid) -> np.ndarray:
    return np.frombuffer(heights, dtype="<i2").reshape(grid.n, grid.n)


def cell_windows(lat: int, lng: int, grid: Grid) -> list[tuple[int, int, int, int, int, int, int, int]]:
    """Base tiles a cell overlaps, as (x, y, row0, col0, n_rows, n_cols, row_off, col_off).

    row0/col0 are the first cell row/column in the tile, row_off/col_off their
    pixel position in the tile.  The windows never overlap and cover the cell.
    """
    n, s = grid.n, grid.s
    gx0 = (180 + lng) * n
    gy0 = (grid.top - lat) * n
    out = []
    for ty in range(gy0 // s, (gy0 + n - 1) // s + 1):
        lo_y, hi_y = max(ty * s, gy0), min((ty + 1) * s, gy0 + n)
        for tx in range(gx0 // s, (gx0 + n - 1) // s + 1):
            lo_x, hi_x = max(tx * s, gx0), min((tx + 1) * s, gx0 + n)
            out.append((tx, ty, lo_y - gy0, lo_x - gx0, hi_y - lo_y, hi_x - lo_x, lo_y - ty * s, lo_x - tx * s))
    return out


@functools.lru_cache(maxsize=8)
def colour_lut(palette: Palette) -> np.ndarray:
    """(65536, 3) uint8 map colour of every int16 height, indexed by h + 32768."""
    h = np.arange(-32768, 32768, dtype=np.int32)
    lut = np.empty((h.size, 3), dtype=np.uint8)
    lut[:] = palette.sea
    lower = palette.sea_level
    bounds = list(palette.bounds) + [np.iinfo(np.int32).max]
    H = palette.blend_divisor
    for (low, high), upper in zip(palette.band_colours, bounds):
        in_band = (h > lower) & (h <= upper)
        if palette.blend == "fractional":
            hc = np.minimum(h[in_band], H).astype(np.int64)[:, None]
            lut[in_band] = (np.array(low) * hc + np.array(high) * (H - hc)) // H
        else:
            lut[in_band & (h < H)] = high
            lut[in_band & (h >= H)] = low
        lower = upper
    return lut


def band_counts(heights: np.ndarray, palette: Palette) -> np.ndarray:
    """Pixels per band (sea first) of an array of heights."""
    edges = np.array([palette.sea_level, *palette.bounds], dtype=np.int64)
    bands = np.searchsorted(edges, heights.astype(np.int64), side="left")
    return np.bincount(bands.ravel(), minlength=palette.n_bands)


@functools.lru_cache(maxsize=8)
def area_weights(src: int, dst: int) -> np.ndarray:
    """(dst, src) overlap weights of an area-average resample from src to dst.

    w[j, i] = max(0, min((i+1)*dst, (j+1)*src) - max(i*dst, j*src)): the length
    that source pixel i and target pixel j share when both axes are scaled to
    src*dst units.  Each row sums to src.
    """
    i = np.arange(src)[None, :]
    j = np.arange(dst)[:, None]
    w = np.minimum((i + 1) * dst, (j + 1) * src) - np.maximum(i * dst, j * src)
    return np.maximum(w, 0).astype(np.float64)


def resample_rgb(rgb: np.ndarray, dst: int) -> np.ndarray:
    """Area-average an (src, src, 3) uint8 image to (dst, dst, 3), rounding half up.

    out = (2 * sum_{i,l} w[j,i] w[k,l] in[i,l] + src^2) div (2 src^2).  The sums
    are integers far below 2^53, so float64 matrix products are exact.
    """
    src = rgb.shape[0]
    w = area_weights(src, dst)
    out = np.empty((dst, dst, 3), dtype=np.uint8)
    denom = 2 * src * src
    for ch in range(3):
        acc = w @ rgb[:, :, ch].astype(np.float64) @ w.T
        out[:, :, ch] = (2 * np.rint(acc).astype(np.int64) + src * src) // denom
    return out


@functools.lru_cache(maxsize=8)
def channel_luts(palette: Palette) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The colour table split per channel, indexed by the int16 bits XOR 0x8000."""
    lut = colour_lut(palette)
    return tuple(np.ascontiguousarray(lut[:, ch]).astype(np.float64) for ch in range(3))


def render_heights(heights: np.ndarray | None, grid: Grid, palette: Palette) -> bytes:
    """Colour an (s, s) height tile and shrink it to t x t; None means all sea.

    Colouring is a per-channel table lookup on the raw int16 bits, and the
    area average is linear, so each channel is resampled straight from its
    lookup.  A tile with no land is sea whatever its size.
    """
    if heights is None or heights.max() <= palette.sea_level:
        return sea_tile(grid.t, palette)
    idx = heights.astype("<i2", copy=False).view(np.uint16) ^ np.uint16(0x8000)
    w = area_weights(grid.s, grid.t)
    denom = 2 * grid.s * grid.s
    out = np.empty((grid.t, grid.t, 3), dtype=np.uint8)
    for ch, lut in enumerate(channel_luts(palette)):
        acc = w @ np.take(lut, idx) @ w.T
        out[:, :, ch] = (2 * np.rint(acc).astype(np.int64) + grid.s * grid.s) // denom
    return out.tobytes()


@functools.lru_cache(maxsize=8)
def sea_tile(t: int, palette: Palette) -> bytes:
    return np.tile(np.array(palette.sea, dtype=np.uint8), t * t).tobytes()


def halve_rgb(rgb: bytes, t: int) -> bytes:
    """2x2 block average of a t x t RGB tile, (a + b + c + d + 2) div 4 per channel."""
    a = np.frombuffer(rgb, dtype=np.uint8).reshape(t, t, 3).astype(np.uint16)
    s = a[0::2, 0::2] + a[0::2, 1::2] + a[1::2, 0::2] + a[1::2, 1::2]
    return ((s + 2) // 4).astype(np.uint8).tobytes()


def place_quadrants(quads: list[bytes | None], side: int, palette: Palette) -> bytes:
    """Lay out four side x side RGB images 2 x 2 (0 TL, 1 TR, 2 BL, 3 BR); None is sea."""
    out = np.empty((2 * side, 2 * side, 3), dtype=np.uint8)
    out[:] = palette.sea
    for q, data in enumerate(quads):
        if data is None:
            continue
        r0, c0 = (q // 2) * side, (q % 2) * side
        out[r0 : r0 + side, c0 : c0 + side] = np.frombuffer(data, dtype=np.uint8).reshape(side, side, 3)
    return out.tobytes()


def pack_mask(mask: np.ndarray) -> bytes:
    return np.packbits(mask.ravel()).tobytes()


def unpack_mask(data: bytes, shape: tuple[int, int]) -> np.ndarray:
    n = shape[0] * shape[1]
    return np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=n).astype(bool).reshape(shape)
