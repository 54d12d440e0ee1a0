"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import near_vectors


def all_pairs(rows, cosine=0.98):
    """Links and smallest reachable id of each row, from every pair's cosine."""
    def units(row):
        v = np.array([np.nan if x is None else x for x in row[1] or ()], float)
        return v / np.linalg.norm(v) if row[2] is not None and np.isfinite(v).all() and v.any() else None

    whole = [units(r) for r in rows]
    linked = [[j for j, w in enumerate(whole) if j != i and v is not None and w is not None and rows[i][2] == rows[j][2] and len(v) == len(w) and v @ w >= cosine]
              for i, v in enumerate(whole)]
    least = [r[0] for r in rows]
    while (after := [min([least[i], *(least[j] for j in linked[i])]) for i in range(len(rows))]) != least:
        least = after
    return sorted((r[0], len(links), low, r[0] == low) for r, links, low in zip(rows, linked, least))


@pytest.mark.parametrize("tile", [8192, 16])
def test_matches_all_pairs(spark, tmp_path, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)  # small tiles: one bucket is spread over many tasks
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 32))
    vectors = [c + draw.normal(size=32) * spread for c in centres for spread in [0.02] * 9 + [0.5]]
    vectors += [centres[0] + draw.normal(size=32) * 0.05 for _ in range(70)] + [centres[1] * 3, centres[1], centres[1], centres[1]]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, "x"), (901, [1.0, None], 1, "x"), (902, [0.0] * 32, 1, "x"), (903, [0.0] * 32, 1, "x"), (904, [float("nan")] * 32, 1, "x"),
             (905, centres[0].tolist(), None, "x"), (906, centres[0].tolist(), None, "x"), (907, [], 1, "x"), (908, [1.0, 2.0], 1, "x"), (909, [2.0, 4.0], 1, "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = near_vectors.vector_groups(spark, str(tmp_path))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_pairs_at_the_threshold_are_found():
    draw = np.random.default_rng(4)
    a, b = near_vectors.unit(draw.normal(size=(2000, 64))), draw.normal(size=(2000, 64))
    b = near_vectors.unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    near = 0.98 * a + np.sqrt(1 - 0.98**2) * b
    sizes = near_vectors.tables_for(1_000_000)
    met = (near_vectors.bucket_keys(a, *sizes) == near_vectors.bucket_keys(near, *sizes)).any(axis=1)
    assert met.mean() > 0.99


def test_empty_table(spark):
    assert near_vectors.grouped(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
