"""Whitening against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, row string"


def by_hand(vectors: np.ndarray):
    """Exact deviations, whitened rows and shares of the variance, components side by side."""
    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    n, s = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    centred = x - s / n
    white = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    return ((n * x - s) ** 2).sum(axis=1), white, values[::-1] / values.sum()


@pytest.mark.parametrize("block", [7, 4096])
def test_components_equal_numpy(spark, block, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(whitening, "COLUMNS_PER_BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.05, 2, 12) + rng.normal(size=12)).astype(np.float32)
    vectors[50:150] = vectors[50]  # a hundred copies of one vector
    odd = [(900, None, "a"), (901, [None] * 12, None), (902, [float("nan")] * 12, ""), (903, [float("inf")] + [0.0] * 11, None),
           (904, [], None), (905, [1.0], None), (906, [1e30] * 12, None)]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)] + odd
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    deviation, white, share = by_hand(vectors)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k + 1) for i in range(300) for k in range(8)]
    got = np.zeros((300, 8))
    for r in found:
        assert (r.n, int(r.deviation)) == (300, int(deviation[r.vec_id]))
        assert abs(r.explained - share[r.component - 1]) < 1e-9 and r.identity_error < 1e-9
        got[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((got * white[:, :8]).sum(axis=0))
    assert np.allclose(got * signs, white[:, :8], atol=1e-8)


def test_vectors_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(1, [0.5, 2.0], "a"), (1, [0.5, 2.0], "a"), (None, [0.5, 2.0], None)], SCHEMA)
    found = whitening.whiten(same).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert all(r.deviation == 0 and r.whitened is None and r.explained is None for r in found)
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], None) for i in range(9)], SCHEMA)
    found = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(line).collect()}
    assert all((found[i, 1] is not None, found[i, 2], found[i, 3]) == (True, None, None) for i in range(9))
