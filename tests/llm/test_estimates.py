"""Robust estimates against NumPy, and license phrases in random texts against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np

from tessera.llm import quality, queries

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_outliers_do_not_move_the_estimates(spark):
    rng = np.random.default_rng(14)
    mix = rng.normal(size=(5, 5)) * 0.15
    clean = rng.normal(size=(4000, 5)) @ mix + np.array([1.6, 0.1, 0.2, 0.3, 0.05])
    odd = rng.normal(size=(500, 5)) * 0.02 + np.array([4.0, 1.5, -1.0, 2.0, 1.0])  # made-up outliers in one heap
    rows = [("en", None, v.tolist()) for v in np.concatenate([clean, odd])]
    slim = spark.createDataFrame(rows, "lang string, source string, x array<double>")
    found = quality.estimate(slim).first()
    spread = clean.std(axis=0)
    assert (np.abs(np.array(found.centre) - clean.mean(axis=0)) < 0.1 * spread).all()
    whiten = np.zeros((5, 5))
    whiten[np.tril_indices(5)] = found.whiten

    def distance(v: np.ndarray) -> np.ndarray:
        return (((v - found.centre) @ whiten.T) ** 2).sum(axis=1) / found.scale

    exact = np.einsum("ij,jk,ik->i", clean - clean.mean(axis=0), np.linalg.inv(np.cov(clean.T)), clean - clean.mean(axis=0))
    assert np.corrcoef(distance(clean), exact)[0, 1] > 0.95
    assert (distance(odd) > quality.CUTOFF).all() and (distance(clean) < quality.CUTOFF).mean() > 0.999


def test_license_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(15)
    stock = "cc by CC general public license All rights reserved, general. the".split()
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(stock, k=rng.randrange(60))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.license_notices(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))
