"""Quality counts and constraint tests against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from tallyhouse.plans import quality

RUNNERS = {
    "orders_source_count": quality.orders_source_count_at,
    "duplicate_orders": quality.duplicate_orders_at,
    "invalid_ship_dates": quality.invalid_ship_dates_at,
    "future_orders": quality.future_orders_at,
    "negative_payments": quality.negative_payments_at,
    "quality_report": quality.quality_report_at,
    "not_null_test": quality.not_null_test_at,
    "unique_test": quality.unique_test_at,
    "relationship_test": quality.relationship_test_at,
    "orphan_fact_rows": quality.orphan_fact_rows_at,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(RUNNERS[name](spark, path), path, name)


def test_constraint_suite_after_publishing(spark, sf001):
    from tallyhouse.plans.common import default_warehouse

    report = quality.constraint_suite_at(spark, sf001)
    assert_same(report, sf001, "constraint_suite")
    # The stored tables hold NULL keys: the job ends in an error, and its report stays readable.
    with pytest.raises(quality.ConstraintTestsFailed):
        quality.check_published(default_warehouse(spark))
    assert_same(default_warehouse(spark).table("meta", quality.RESULTS), sf001, "constraint_suite")


def test_hand_made_counts(spark):
    df = spark.createDataFrame([("A",), ("A",), ("A",), (None,), (None,), ("B",)], "order_id string")
    assert quality.repeated_keys(df, "order_id").first().violations == 2
    assert quality.repeated_keys(df, "order_id", include_null=False).first().violations == 1
    ship = spark.createDataFrame(
        [(dt.date(2026, 6, 2), dt.date(2026, 6, 1)), (dt.date(2026, 6, 2), dt.date(2026, 6, 2)),
         (dt.date(2026, 6, 2), None)], "shipped_date date, delivered_date date")
    assert quality.count_where(ship, quality.ship_date_violation()).first().violations == 1
    as_of = dt.datetime(2026, 9, 1)
    orders = spark.createDataFrame(
        [(as_of,), (as_of + dt.timedelta(microseconds=1),), (None,)], "order_timestamp timestamp_ntz")
    assert quality.future_orders(orders, as_of).first().violations == 1


def test_orphans_each_row_counts(spark):
    fact = spark.createDataFrame(
        [("o1", "X", "P1"), ("o2", "X", "P1"), ("o3", None, "P1")],
        "order_id string, customer_id string, product_id string")
    dims = {
        "dim_customers": spark.createDataFrame([("Y",)], "customer_id string"),
        "dim_products": spark.createDataFrame([("P1",)], "product_id string"),
    }
    rows = {(r.column_name, r.failures) for r in quality.relationship_test({"fact_orders": fact, **dims}).collect()}
    assert rows == {("customer_id", 2), ("product_id", 0)}
