"""Minimal PNG codec for 8-bit RGB tiles (no Pillow needed).

Encoding writes one IHDR, one zlib IDAT with filter 0 on every row, and IEND.
Decoding accepts any conforming 8-bit RGB, non-interlaced PNG of the expected
size, with all five row filters, and returns None for anything else: a null,
truncated or corrupt image counts as unreadable rather than failing the job.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_rgb(rgb: bytes, width: int, height: int, level: int = 6) -> bytes:
    """RGB bytes (row-major) -> PNG bytes."""
    rows = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width * 3)
    raw = np.zeros((height, width * 3 + 1), dtype=np.uint8)
    raw[:, 1:] = rows
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw.tobytes(), level)) + _chunk(b"IEND", b"")


def _nearest(left: np.ndarray, up: np.ndarray, corner: np.ndarray) -> np.ndarray:
    """Of three neighbours, the one closest to left + up - corner; ties go to the first."""
    by_left, by_up, by_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
    return np.where((by_left <= by_up) & (by_left <= by_corner), left, np.where(by_up <= by_corner, up, corner))


def _unfilter(raw: np.ndarray, bpp: int) -> np.ndarray | None:
    """Undo the filter of every row; `raw` has one row per line, its filter first.  None for unknown filters.

    A pixel needs only those to its left and above, so all pixels of a diagonal are restored at once.
    """
    kinds = raw[:, :1]
    if kinds.max() > 4:
        return None
    uses_nearest = kinds.max() == 4
    height, width = len(raw), raw.shape[1] // bpp
    image = np.zeros((height + 1, width + 1, bpp), np.int16)  # with a row and a column of zeros before the first
    image[1:, 1:] = raw[:, 1:].reshape(height, width, bpp)
    flat = image.reshape(-1, bpp)
    for diagonal in range(height + width - 1):
        top, end = max(0, diagonal - width + 1), min(height, diagonal + 1)
        first = (top + 1) * (width + 1) + diagonal - top + 1
        length = (end - top - 1) * width + 1  # one row down and one pixel back is `width` further on
        here, left, up, corner = (flat[k : k + length : width] for k in (first, first - 1, first - width - 1, first - width - 2))
        nearest = _nearest(left, up, corner) if uses_nearest else 0
        here[:] = here + np.choose(kinds[top:end], (0, left, up, (left + up) >> 1, nearest)) & 0xFF
    return image[1:, 1:].astype(np.uint8)


def decode_rgb(png: bytes | None, width: int, height: int) -> bytes | None:
    """PNG bytes -> RGB bytes (row-major), or None if not a complete width x height 8-bit RGB PNG."""
    if png is None or not png.startswith(SIGNATURE):
        return None
    pos, n = len(SIGNATURE), len(png)
    header = None
    idat = []
    ended = False
    while pos + 12 <= n:
        (length,) = struct.unpack(">I", png[pos : pos + 4])
        kind = png[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > n:
            return None
        data = png[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", png[end - 4 : end])
        if zlib.crc32(kind + data) & 0xFFFFFFFF != crc:
            return None
        if header is None and kind != b"IHDR":
            return None
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data) if length == 13 else None
            if header is None:
                return None
        elif kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if not ended or header != (width, height, 8, 2, 0, 0, 0) or not idat:
        return None
    stride = width * 3
    try:
        d = zlib.decompressobj()
        raw = d.decompress(b"".join(idat), height * (stride + 1) + 1)
        if not d.eof or len(raw) != height * (stride + 1):
            return None
    except zlib.error:
        return None
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    if not rows[:, 0].any():
        return rows[:, 1:].tobytes()
    out = _unfilter(rows, 3)
    return None if out is None else out.tobytes()
