"""Generators: sizes, keys, value domains, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import normalize
from tallyhouse.plans import generate as g

AS_OF = dt.datetime(2026, 9, 1)


@pytest.mark.parametrize("n", [1, 7, 250])
def test_customers(spark, n):
    df = g.gen_customers(spark, n, seed=3, as_of=AS_OF)
    rows = df.collect()
    assert len(rows) == n
    assert len({r.customer_id for r in rows}) == n and len({r.email for r in rows}) == n
    assert rows[0].customer_id == "C0001" or n > 1
    for r in rows:
        assert r.first_name and r.last_name and "@" in r.email
        assert r.country in g.COUNTRY_SPELLINGS and r.customer_segment in g.SEGMENTS
        assert dt.date(2024, 9, 1) <= r.signup_date <= dt.date(2026, 9, 1)
    assert normalize(rows) == normalize(g.gen_customers(spark, n, seed=3, as_of=AS_OF, partitions=5).collect())


def test_products(spark):
    rows = g.gen_products(spark, 500, seed=9).collect()
    assert [r.product_id for r in rows][:2] == ["P0001", "P0002"] and rows[0].product_name == "Product 1"
    for r in rows:
        assert Decimal("10.00") <= r.sale_price <= Decimal("500.00")
        assert Decimal("0.4") * r.sale_price - Decimal("0.01") <= r.cost_price <= Decimal("0.8") * r.sale_price + Decimal("0.01")
        assert r.category in g.CATEGORIES and r.brand in g.BRANDS
    share = sum(r.is_active for r in rows) / len(rows)
    assert 0.65 < share < 0.85


def test_orders_shipping_events_payments(spark):
    customers = g.gen_customers(spark, 40, seed=1, as_of=AS_OF)
    products = g.gen_products(spark, 12, seed=1)
    orders = g.gen_orders(customers, products, 3000, seed=1, as_of=AS_OF)
    rows = orders.collect()
    assert len(rows) == 3000 and len({r.order_id for r in rows}) == 3000
    prices = {r.product_id: r.sale_price for r in products.collect()}
    cust = {r.customer_id for r in customers.collect()}
    for r in rows:
        assert r.customer_id in cust and r.unit_price == prices[r.product_id]
        assert AS_OF - dt.timedelta(days=90, hours=23) <= r.order_timestamp <= AS_OF
        assert r.payment_id == "PAY" + r.order_id[1:] and r.shipping_id == "SHIP" + r.order_id[1:]
    share_neg = sum(r.quantity == -1 for r in rows) / len(rows)
    assert 0.12 < share_neg < 0.22
    again = g.gen_orders(g.gen_customers(spark, 40, seed=1, as_of=AS_OF, partitions=3),
                         g.gen_products(spark, 12, seed=1, partitions=2), 3000, seed=1, as_of=AS_OF, partitions=11)
    assert normalize(again.collect()) == normalize(rows)
    ships = g.gen_shipping(orders, seed=1).collect()
    by_order = {r.order_id: r for r in rows}
    assert len(ships) == 3000
    for s in ships:
        o = by_order[s.order_id]
        assert 0 <= (s.shipped_date - o.order_timestamp.date()).days <= 3
        assert 1 <= (s.delivered_date - s.shipped_date).days <= 7
    events = g.gen_web_events(customers, products, 2000, seed=1, as_of=AS_OF).collect()
    assert len({e.session_id for e in events}) == 2000 and len({e.event_id for e in events}) == 2000
    assert all(e.page_url == "/product/" + e.product_id for e in events)
    pays = g.gen_payments(spark, 100_000, seed=1, as_of=AS_OF)
    stats = pays.agg(F.count("*"), F.count_distinct("payment_id"), F.min("amount_paid"), F.max("amount_paid")).first()
    assert stats[0] == stats[1] == 100_000 and stats[2] >= Decimal("10.00") and stats[3] <= Decimal("500.00")


def test_dense_index_is_rank(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.format_string("K%05d", (F.col("id") * 7919) % 1000).alias("k"))
    got = {r.k: r["__idx"] for r in g.dense_index(df, "k").collect()}
    assert got == {k: i for i, k in enumerate(sorted(got))}


def test_event_and_payment_domains(spark):
    customers = g.gen_customers(spark, 30, seed=2, as_of=AS_OF)
    products = g.gen_products(spark, 9, seed=2)
    events = g.gen_web_events(customers, products, 3000, seed=2, as_of=AS_OF).collect()
    cust = {r.customer_id for r in customers.collect()}
    for e in events:
        assert e.customer_id in cust and e.event_type in g.EVENT_TYPES
        assert e.device_type in g.DEVICES and e.traffic_source in g.TRAFFIC_SOURCES
        assert AS_OF - dt.timedelta(days=60) <= e.event_timestamp <= AS_OF
        assert len(e.session_id) == 36 and e.session_id.count("-") == 4
    assert events[0].event_id.startswith("E") and len(events[0].event_id) >= 7
    pays = g.gen_payments(spark, 3000, seed=2, as_of=AS_OF).collect()
    for p in pays:
        assert p.payment_method in g.PAYMENT_METHODS and p.payment_status in g.PAYMENT_STATUSES
        assert p.currency == "EUR" and p.order_id == "O" + p.payment_id[3:]
        assert AS_OF - dt.timedelta(days=90) <= p.payment_timestamp <= AS_OF
    statuses = {p.payment_status for p in pays}
    assert statuses == set(g.PAYMENT_STATUSES)


def test_generated_orders_draw_uniformly(spark):
    customers = g.gen_customers(spark, 10, seed=4, as_of=AS_OF)
    products = g.gen_products(spark, 5, seed=4)
    rows = g.gen_orders(customers, products, 20_000, seed=4, as_of=AS_OF).groupBy("product_id").count().collect()
    shares = [r["count"] / 20_000 for r in rows]
    assert len(rows) == 5 and all(0.17 < s < 0.23 for s in shares)
