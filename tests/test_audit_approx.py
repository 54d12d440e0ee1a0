"""Profiles, rejected rows and sketch-based figures."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from tallyhouse import schemas
from tallyhouse.plans import approx, audit, marts, staging
from tallyhouse.sources.tables import Inputs, load_inputs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_raw_profile_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in audit.raw_profile_at(spark, path).collect()}
    con = duck(path)
    want = {}
    for feed in schemas.FEEDS:
        for col in [f.name for f in feed.schema.fields]:
            want[(feed.table, col)] = con.execute(
                f'select count(*), count(*) - count("{col}"), count(distinct "{col}") from {feed.table}').fetchall()[0]
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejected_rows_report(spark, request, folder):
    path = request.getfixturevalue(folder)
    report = audit.rejected_rows_report_at(spark, path)
    assert_same(report, path, "rejected_rows_report")
    inputs = load_inputs(spark, path)
    staged = staging.staged(inputs)
    by_table = Counter()
    for r in report.collect():
        by_table[r.table_name] += r.rows
    for name, (src, _) in staging.CLEANERS.items():
        assert inputs.by_table()[src].count() == staged[name].count() + by_table[src]


def test_rejected_side_table_rows(spark):
    rows = [("O1", 2, "2026-06-01"), ("O1", 2, "2026-06-01"), ("O1", 3, "2026-06-02"),
            ("O2", -1, "2026-06-01"), (None, 1, "2026-06-01"), (None, 1, "2026-06-03")]
    df = spark.createDataFrame(rows, "order_id string, quantity int, t string").select(
        "order_id", "quantity", F.col("t").cast("timestamp_ntz").alias("updated_at"))
    lab = audit._labelled(df, schemas.Feed("source_orders", "orders", "orders_clean", df.schema, df.schema,
                                           "order_id", "updated_at", "first"))
    got = Counter((r.order_id, r.quantity, r.chosen) for r in lab.collect())
    assert got == Counter([("O1", 2, True), ("O1", 2, True), ("O1", 3, False), ("O2", -1, True),
                           (None, 1, True), (None, 1, False)])


def _orders(spark, rows):
    """The six inputs, all empty but for these orders (order_id, quantity, updated_at), made up for the test."""
    empty = {f.table: spark.createDataFrame([], f.schema) for f in schemas.FEEDS}
    few = spark.createDataFrame(rows, "order_id string, quantity int, t string")
    return Inputs(**empty | {"source_orders": few.select(*[
        F.col("t").cast("timestamp_ntz").alias(f.name) if f.name == "updated_at" else
        (F.col(f.name) if f.name in few.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schemas.ORDERS.schema])})


def test_rejected_rows_of_odd_keys(spark):
    """NULL keys, copies, rows that tie without being copies, and rows without an arrival time."""
    rows = [("twice", 1, "2026-06-01"), ("twice", 1, "2026-06-01"), ("late", 1, "2026-06-02"), ("late", 1, "2026-06-02"),
            ("late", 5, "2026-06-01"), ("bad", 0, "2026-06-01"), ("bad", 0, "2026-06-01"), ("bad", 0, "2026-06-01"),
            ("only bad", None, "2026-06-01"), ("only good", 1, "2026-06-01"), ("ties", 1, "2026-06-01"), ("ties", -1, "2026-06-01"),
            ("no time", -1, None), ("some time", -1, None), ("some time", 2, "2026-06-01"),
            (None, -2, "2026-06-01"), (None, 3, "2026-06-02"), (None, 3, "2026-06-02")]
    found = audit.rejected_rows(_orders(spark, rows)).select(
        "table_name", "reason", "copies", F.get_json_object("row_json", "$.order_id").alias("id"), F.get_json_object("row_json", "$.quantity").alias("quantity"))
    got = Counter(tuple(r)[1:] for r in found.collect())
    assert got == Counter([
        ("superseded", 1, "twice", "1"), ("superseded", 1, "late", "1"), ("superseded", 1, "late", "1"),
        ("superseded", 2, "bad", "0"), ("non_positive_quantity", 1, "bad", "0"), ("non_positive_quantity", 1, "only bad", None),
        ("non_positive_quantity", 1, "ties", "-1"), ("non_positive_quantity", 1, None, "-2"),
        ("superseded", 1, None, "3"), ("superseded", 1, None, "3")])


def test_rejected_rows_scan_each_table_twice(spark, sf0001):
    """Once for keys and arrivals, once for the rows; the branches share the shuffled rows."""
    rejected = audit.rejected_rows(load_inputs(spark, sf0001))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # plans shared shuffles before running
    try:
        plan = rejected._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for feed in schemas.FEEDS:
        assert sum("FileScan" in line and f"/{feed.table}.parquet" in line for line in plan.splitlines()) == 2


def test_approx_visitors_within_bounds(spark, sf001):
    raw = load_inputs(spark, sf001).raw_web_events
    got = {r.event_date: r.approx_visitors for r in approx.approx_daily_unique_visitors(raw).collect()}
    exact = {r.d: r.n for r in raw.where(F.col("event_timestamp").isNotNull()).groupBy(
        F.to_date("event_timestamp").alias("d")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_bounds(spark, sf001):
    fact = marts.fact_from(spark, sf001)
    got = approx.approx_order_value_quantiles(fact).collect()
    values = {}
    for r in fact.where("order_date is not null and gross_revenue is not null").collect():
        values.setdefault(r.order_date, []).append(r.gross_revenue)
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r.order_date])
        n = len(vals)
        assert r.orders == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.median_revenue), (0.9, r.p90_revenue)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_viewed_products(spark, sf001):
    events = staging.clean_web_events(load_inputs(spark, sf001).raw_web_events)
    got = approx.approx_top_viewed_products(events).collect()
    views = events.where("event_type = 'page_view' and product_id is not null")
    exact = {r.product_id: r.n for r in views.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    assert len(got) == min(20, len(exact))
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    chosen = {r.product_id for r in got}
    for r in got:
        assert abs(r.approx_views - exact[r.product_id]) <= 0.001 * total
    for p, c in exact.items():
        if c > twentieth + 0.002 * total:
            assert p in chosen
        if c < twentieth - 0.002 * total:
            assert p not in chosen


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_deliveries(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(audit.load_delivery_report_at(spark, path), path, "load_delivery_report")
