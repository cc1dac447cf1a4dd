"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tessera.llm import simhash
from tessera.operators.graph import connected_components


def slow_fingerprint(text: str, width: int) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).split()]
    if not words:
        return 0
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, pairs) -> dict:
    """Smallest reachable node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "a b c a b c a b c d", "É é\u00a0x y z\x0bQ"])
def test_fingerprint_of_short_texts(text):
    if "\u00a0" in text:  # a no-break space is part of a word
        assert simhash.fingerprint(text.encode(), 3) != simhash.fingerprint(text.replace("\u00a0", " ").encode(), 3)
    else:
        assert simhash.fingerprint(text.encode(), 3) == slow_fingerprint(text, 3)


def test_native_hash_agrees(spark):
    assert spark.sql("select xxhash64('one two three')").first()[0] % 2**64 == xxhash.xxh64_intdigest(b"one two three", 42)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_reach_all_pairs_within_distance(spark, distance, monkeypatch):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for s in seeds for _ in range(8)}
    values = [simhash._signed(v) for v in values]
    pairs = [(a, b) for a, b in combinations(values, 2) if 0 < ((a ^ b) % 2**64).bit_count() <= distance]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for most in (128, 3):  # the second makes most candidate groups count as very large
        monkeypatch.setattr(simhash, "PAIRWISE_MEMBERS", most)
        found = [tuple(r) for r in simhash.links(frame, distance).collect()]
        assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in found)
        assert groups_of(values, found) == groups_of(values, pairs)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    frame = spark.createDataFrame(edges, "u bigint, v bigint")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    nodes = {n for e in edges for n in e}
    expected = {n: c for n, c in groups_of(nodes, edges).items()}
    assert {n: found.get(n, n) for n in nodes} == expected


def test_one_row_stays_per_group(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (None, text, "c"), (9, None, "d"), (8, "", "e"), (7, "quite another text here", "f"),
            (7, "the same id with words of its own", "g")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fate_id string")
    kept = sorted((r.doc_id, r.fate_id) for r in simhash.keep_one_per_group(docs).collect())
    assert kept == [(3, "b"), (7, "f"), (7, "g"), (8, "e")]
