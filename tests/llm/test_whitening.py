"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm import whitening


def plain_whitening(vectors, count=8):
    """All coordinates from the whole covariance matrix: n, deviations, whitened vectors, explained shares."""
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = (np.array(x) * n - np.array(sums)) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return n, deviations, centred @ axes / np.sqrt(values), values / (np.array(deviations, float).sum() / n**3)


def test_matches_full_decomposition(spark, tmp_path):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(700, 48)) + draw.normal(size=(1, 48))  # a flat spectrum, wider than the block
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1), (901, [1.0, None], "x", 1), (902, [float("nan")] * 48, "x", 1), (903, [float("inf")] * 48, "x", 1)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_vectors(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    n, deviations, expected, shares = plain_whitening(vectors)
    got = np.zeros((700, 8))
    for r in found.collect():
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-8


def test_few_dimensions_uneven_lengths_and_no_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (None, [0.5, 0.5]), (4, [])], "vec_id long, embedding array<float>")
    found = whitening.whitened(frame).collect()
    assert len(found) == 8 and {r.component for r in found} == {1, 2} and {r.vec_id for r in found} == {1, 2, None, 4}
    assert sum(r.explained for r in found) == pytest.approx(4)
    assert whitening.whitened(frame.where("vec_id = 1")).count() == whitening.whitened(frame.limit(0)).count() == 0
