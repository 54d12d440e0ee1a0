"""Products viewed together, against all pairs; a session of many products is spread over many groups."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from compare import assert_same
from tallyhouse.plans import co_views


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(co_views.also_viewed_products_at(spark, path), path, "also_viewed_products")


def test_large_session_in_small_tiles(spark):
    views = [("all", f"P{n:03d}") for n in range(60)] + [("s1", "P001"), ("s1", "P002"), ("s1", "P001"), ("s2", "P002"), ("s2", "P001"), ("s3", "P009")]
    rows = [(s, p, "page_view") for s, p in views] + [("s3", "P001", "purchase"), ("s3", None, "page_view"), (None, "P001", "page_view")]
    events = spark.createDataFrame(rows, "session_id string, product_id string, event_type string")
    sessions = Counter(pair for s in ("all", "s1", "s2") for a, b in combinations(sorted({p for t, p in views if t == s}), 2) for pair in ((a, b), (b, a)))
    want = {(a, n, b, sessions[a, b]) for a in {a for a, _ in sessions}
            for n, (_, b) in enumerate(sorted((-sessions[x, y], y) for x, y in sessions if x == a)[:10], 1)}
    assert {tuple(r) for r in co_views.also_viewed_products(events, tile=7).collect()} == want


def test_only_the_best_partners_reach_the_ranking(spark, sf001):
    plan = co_views.also_viewed_products_at(spark, sf001)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "CartesianProduct" not in plan
