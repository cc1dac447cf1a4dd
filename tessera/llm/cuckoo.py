"""A cuckoo filter over NumPy arrays: a compact set that can forget.

An entry is a fingerprint of 16 bits that lies in one of two buckets; either bucket and the
fingerprint give the other, so entries can move to make room.  An added entry is always
found; one never added is found by mistake about once in 8,000 times.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SLOTS = 4
# Entries to plan for: most additions place an entry at once up to this load.
CAPACITY = int(0.8 * BUCKETS * SLOTS)
# An odd number whose product with a fingerprint spreads it over the buckets.
MIX = 40503
_MOST_MOVES = 5000


class CuckooFilter:
    """A set of (bucket, fingerprint) entries; fingerprints are 1 to 65535.

    Every array method takes the lesser bucket of each entry.
    """

    def __init__(self, saved: bytes | None = None):
        table = np.zeros(BUCKETS * SLOTS, "<u2") if saved is None else np.frombuffer(saved, "<u2").copy()
        self.table = table.reshape(BUCKETS, SLOTS)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @staticmethod
    def other(buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The second bucket of every entry."""
        return buckets ^ (prints * MIX & BUCKETS - 1)

    def holds(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Which entries are in the set."""
        here = (self.table[buckets] == prints[:, None]).any(axis=1)
        return here | (self.table[self.other(buckets, prints)] == prints[:, None]).any(axis=1)

    def add(self, buckets: np.ndarray, prints: np.ndarray) -> None:
        """Add distinct entries that the set does not hold yet."""
        rng = np.random.default_rng(0)
        for move in range(_MOST_MOVES):
            order = np.argsort(buckets, kind="stable")
            buckets, prints = buckets[order], prints[order]
            queue = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)  # the place among those for the same bucket
            free = (self.table[buckets] == 0).cumsum(axis=1)
            fits = queue < free[:, -1]
            slot = (free > queue[:, None]).argmax(axis=1)
            self.table[buckets[fits], slot[fits]] = prints[fits]
            buckets, prints, queue = buckets[~fits], prints[~fits].copy(), queue[~fits]
            if not len(buckets):
                return
            if move:  # both buckets are full: the first in each queue takes the slot of another entry, which moves on
                _, first = np.unique(buckets, return_index=True)
                slot = rng.integers(SLOTS, size=len(first))
                moved = self.table[buckets[first], slot]
                self.table[buckets[first], slot] = prints[first]
                prints[first] = moved
            buckets = self.other(buckets, prints)
        raise OverflowError("the filter is too full for more entries")

    def remove(self, buckets: np.ndarray, prints: np.ndarray) -> None:
        """Forget distinct entries of the set; others are left alone."""
        for at in (buckets, self.other(buckets, prints)):
            found = self.table[at] == prints[:, None]
            rows = np.flatnonzero(found.any(axis=1))
            self.table[at[rows], found[rows].argmax(axis=1)] = 0
