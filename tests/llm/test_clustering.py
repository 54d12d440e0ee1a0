"""Clustering against the same rounds in plain integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tallyhouse.llm import clustering


def plain_clusters(rows, clusters, rounds, scale, width):
    """The rounds one vector at a time: id, cluster, distance, cluster's and whole inertia, digest of the centroid."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:clusters]]
    for step in range(rounds + 1):
        near = [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
        if step < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, n) in zip(kept, near) if n == k]
                centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, sum(e for e, j in near if j == k), sum(e for e, _ in near), digest[k]) for (i, _), (d, k) in zip(kept, near)]


def test_matches_plain_rounds(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = [(i, np.round(draw.normal(size=64), 2).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(60)]  # equal vectors, so that some first centroids coincide
    rows += [(900, None), (901, [1.0] * 63 + [None]), (902, [float("nan")] * 64), (903, [float("-inf")] * 64), (904, []), (905, [1.0] * 63)]
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, cluster string, distance int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustering.vector_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows, 40, 5, 256, 64))


def test_fewer_vectors_than_clusters_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, 2.0]), (2, [-3.0, 0.0]), (2, [-3.0, 0.0])], "vec_id long, embedding array<float>")
    found = clustering.clustered(frame, clusters=5, rounds=2, width=2).collect()
    assert len(found) == 3 and {r.distance for r in found} == {0}
    none = clustering.clustered(frame.limit(0), width=2)
    assert none.count() == 0 and none.columns == clustering.clustered(frame, width=2).columns
