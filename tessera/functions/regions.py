"""Connected regions of a raster, in NumPy."""

from __future__ import annotations

import numpy as np


def join_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of every item's group, where a[i] and b[i] belong together."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def label_regions(land: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the regions of a boolean raster whose pixels touch by their sides.

    Returns the region of every pixel (-1 outside) and the flat index of each region's first
    pixel: its topmost, the leftmost of several.  Regions are numbered in that order.
    Runs of pixels in a row are joined, not single pixels.
    """
    starts = land.copy()
    starts[:, 1:] &= ~land[:, :-1]
    run = np.cumsum(starts.ravel()).reshape(land.shape) - 1
    both = land[1:] & land[:-1]
    links = np.unique(run[:-1][both].astype(np.int64) << 32 | run[1:][both])
    first_run = join_groups(int(starts.sum()), links >> 32, links & 0xFFFFFFFF)
    firsts, region = np.unique(first_run, return_inverse=True)
    labels = np.full(land.shape, -1, np.int32)
    labels[land] = region[run[land]]
    return labels, np.flatnonzero(starts)[firsts]
