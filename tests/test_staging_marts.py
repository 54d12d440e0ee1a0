"""Staging and marts against their reference SQL on stored tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from tallyhouse.plans import marts, staging
from tallyhouse.sources.tables import load_inputs

CLEANERS = ["clean_orders", "clean_customers", "clean_products", "clean_shipping", "clean_payments",
            "clean_web_events"]


@pytest.mark.parametrize("name", CLEANERS)
def test_cleaning_matches_reference(spark, sf001, name):
    inputs = load_inputs(spark, sf001)
    table = {"clean_orders": "source_orders"}.get(name, "raw_" + name[len("clean_"):])
    df = getattr(staging, name)(inputs.by_table()[table])
    assert_same(df, sf001, name)


@pytest.mark.parametrize("name", CLEANERS)
def test_cleaning_odd_rows(spark, odd, name):
    inputs = load_inputs(spark, odd)
    table = {"clean_orders": "source_orders"}.get(name, "raw_" + name[len("clean_"):])
    df = getattr(staging, name)(inputs.by_table()[table])
    assert_same(df, odd, name)


def test_runner_reloads_staging(spark, sf0001):
    df = staging.clean_orders_at(spark, sf0001)
    assert_same(df, sf0001, "clean_orders")
    assert spark.table("staging.orders_clean").count() == df.count()


def test_published_daily_sales_sorted_null_last(spark, sf001):
    df = marts.daily_sales_at(spark, sf001)
    dates = [r.order_date for r in df.collect()]
    assert dates[-1] is None
    assert dates[:-1] == sorted(dates[:-1])
    assert_same(df, sf001, "daily_sales", ordered=True)


def test_dimensions(spark, sf001):
    assert_same(marts.dim_customers_at(spark, sf001), sf001, "dim_customers")
    assert_same(marts.dim_products_at(spark, sf001), sf001, "dim_products")


def test_fact_holds_one_row_per_order(spark, odd):
    from pyspark.sql import functions as F

    fact = marts.fact_from(spark, odd)
    dup = fact.where(F.col("order_id").isNotNull()).groupBy("order_id").count().where("count > 1").count()
    assert dup == 0
    assert fact.where(F.col("order_id").isNull()).count() <= 1
