"""Models: output shape, held-out quality at the larger scale, forecast sanity."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import marts, models, staging
from tallyhouse.plans.common import DEFAULT_AS_OF
from tallyhouse.sources.tables import load_inputs


@pytest.fixture(scope="module")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_segment_model_beats_majority(spark, sf01):
    inputs = load_inputs(spark, sf01)
    customers = staging.clean_customers(inputs.raw_customers)
    pred = models.customer_segment_model(customers, marts.fact_from(spark, sf01), DEFAULT_AS_OF).cache()
    expected = customers.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != models.GUEST_ACCOUNT))
    assert pred.count() == expected.count()
    assert pred.select("customer_id").distinct().count() == pred.count()
    assert {r.predicted_segment for r in pred.select("predicted_segment").distinct().collect()} <= set(
        models.SEGMENT_LABELS)
    accuracy, rows = models.segment_accuracy(pred)
    train = pred.where("not held_out")
    majority = train.groupBy("customer_segment").count().agg(F.max("count")).first()[0] / train.count()
    assert rows >= 1000
    assert accuracy >= majority + 0.05


def test_failure_model_auc(spark, sf01):
    inputs = load_inputs(spark, sf01)
    payments = staging.clean_payments(inputs.raw_payments)
    scored = models.payment_failure_model(payments, staging.clean_orders(inputs.source_orders)).cache()
    assert scored.count() == payments.count()
    assert scored.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    auc, failures = models.failure_auc(scored)
    assert failures >= 100 and auc >= 0.60


def test_forecast_has_horizon_days(spark, sf0001):
    daily = marts.daily_sales(marts.fact_from(spark, sf0001))
    out = models.daily_revenue_forecast(daily, DEFAULT_AS_OF).collect()
    assert len(out) == models.FORECAST_DAYS
    assert out[0].forecast_date.isoformat() == "2026-09-01"
    assert all(r.predicted_revenue >= 0 for r in out)


def test_reorder_model(spark, sf01):
    cutoff = DEFAULT_AS_OF - dt.timedelta(days=30)
    assert cutoff == dt.datetime(2026, 8, 2)
    orders = marts.valued_orders_from(spark, sf01)
    scored = models.reorder_model_at(spark, sf01)
    want = {}
    for r in orders.where("customer_id is not null and order_timestamp is not null").select("customer_id", "order_timestamp").collect():
        before, again = want.get(r.customer_id, (False, False))
        want[r.customer_id] = before or r.order_timestamp < cutoff, again or cutoff <= r.order_timestamp < DEFAULT_AS_OF
    rows = scored.collect()
    assert {r.customer_id: r.ordered_again for r in rows} == {c: again for c, (before, again) in want.items() if before}
    assert len(rows) == len({r.customer_id for r in rows}) and all(0 <= r.reorder_probability <= 1 for r in rows)
    area, tested = models.held_out_auc(scored, "ordered_again", "reorder_probability")
    assert tested >= 1000 and area >= 0.65


def test_reorder_model_with_one_outcome(spark, sf0001):
    orders = marts.valued_orders_from(spark, sf0001)
    assert {r.reorder_probability < 0.1 for r in models.reorder_model(orders, dt.datetime(2030, 1, 1)).collect()} == {True}
    assert models.reorder_model(orders, dt.datetime(2020, 1, 1)).count() == 0
