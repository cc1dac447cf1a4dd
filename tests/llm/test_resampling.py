"""Importance resampling against a plain count of every feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import resampling

DOCS = "doc_id bigint, text string, extra string"
ITEMS = "item_id bigint, text string"


def features(text: str | None) -> list[int]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def by_hand(docs, items, percent=25):
    corpus, target = Counter(), Counter()
    for _, text, _ in docs:
        corpus.update(features(text))
    for _, text in items:
        target.update(features(text))
    s, t = corpus.total(), target.total()
    rows = []
    for doc_id, text, _ in docs:
        found = features(text)
        gain = sum(math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in found)
        weight = gain // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    long_enough = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(long_enough[: percent * len(long_enough) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def test_scores_and_ranks_equal_a_plain_count(spark):
    rng = random.Random(1)
    vocabulary = ["The", "fox", "ÉTÉ", "x1", "don't", "42", "naïve", "snow man", "a-b"] + [f"w{i}" for i in range(300)]
    docs = [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=rng.randrange(60))), None) for i in range(200)]
    docs += [(900, None, "a"), (901, "", None), (902, " .!\t", None), (903, "echo " * 70_000, None), (904, docs[0][1], None)]
    items = [(i, " ".join(rng.choices(vocabulary[:40], k=9))) for i in range(30)] + [(None, None), (5, "")]
    found = resampling.resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), "item_id")
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == by_hand(docs, items)


@pytest.mark.parametrize("block", [1, 2, 5, 1000])
def test_long_texts_are_counted_in_blocks(block, monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK", block)
    text = "One two, two three two three one"
    words, counts = resampling.bucket_counts(text.encode())
    assert words == 7
    assert Counter(features(text)) == {b: int(counts[b]) for b in np.flatnonzero(counts)}


def test_sliced_sums_are_exact():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 5000, 8 * resampling._PLANE)
    gains = rng.integers(-9000, 9000, len(counts))
    planes = resampling.to_planes(counts, 13)
    assert resampling.weighted_sum(planes, resampling.to_planes(gains, 15)) == int(counts @ gains)
    assert resampling.weighted_sum(planes[:0], resampling.to_planes(gains, 15)) == 0


def test_empty_tables_and_odd_rows(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert resampling.resample(none, items, "item_id").count() == 0
    text = "word " * 25
    docs = spark.createDataFrame([(None, text, "x"), (3, text, None), (3, text, None), (4, None, None)], DOCS)
    found = {(r.doc_id, r.weight, r["rank"]) for r in resampling.resample(docs, items, "item_id", percent=100).collect()}
    assert {r for r in found if r[2] is None} == {(4, 0, None)}
    assert {r[2] for r in found} == {1, 2, 3, None} and len({r[1] for r in found if r[2]}) == 1
