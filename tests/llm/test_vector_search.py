"""Bit-sliced search against sorting all inner products."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm import vector_search


def test_matches_sorting_all_scores(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, np.round(draw.normal(size=6), 1).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(40)]  # many ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6), (904, []), (7, vectors[7][1])]
    frame = spark.createDataFrame([(*v, "x") for v in [*vectors, *odd]], "vec_id long, embedding array<double>, score string")
    codes = vector_search.quantised(frame)
    found = {}
    for r in vector_search.nearest(vector_search.indexed(codes, block=100), codes.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    valid = {**dict(vectors), 904: [0.0] * 6}
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in valid.items()}
    assert set(found) == {i for i in whole if i % 20 == 0}
    for i, hits in found.items():
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:20]
        assert [hits[k] for k in range(1, 21)] == [(j, -s) for s, j in best]


def test_empty_table(spark):
    codes = vector_search.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.nearest(vector_search.indexed(codes), codes).count() == 0
