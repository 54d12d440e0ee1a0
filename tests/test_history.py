"""Version histories: reference SQL, the current-row law, and daily merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, normalize
from tallyhouse.plans import history, staging
from tallyhouse.sources.tables import load_inputs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_histories_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = load_inputs(spark, path)
    assert_same(history.customer_history(raw.raw_customers), path, "customer_history")
    assert_same(history.product_price_history(raw.raw_products), path, "product_price_history")


def test_current_rows_equal_staging(spark, sf001):
    raw = load_inputs(spark, sf001).raw_customers
    cols = ["customer_id"] + history.CUSTOMER_COLUMNS
    current = history.customer_history(raw).where("is_current").select(*cols)
    staged = staging.clean_customers(raw).where(F.col("customer_id").isNotNull()).select(*cols)
    assert normalize(current.collect()) == normalize(staged.collect())


def test_daily_merge_equals_rebuild(spark, sf001):
    raw = load_inputs(spark, sf001).raw_customers
    cut = dt.datetime(2026, 8, 1)
    before = history.customer_history(raw.where(F.col("ingestion_ts") < cut))
    merged = history.merge_customer_history(before, raw.where(F.col("ingestion_ts") >= cut))
    full = history.customer_history(raw)
    assert normalize(merged.collect()) == normalize(full.select(*merged.columns).collect())


def test_equal_load_continues_version(spark):
    t = [dt.datetime(2026, 6, d) for d in (1, 2, 3, 4)]
    rows = [("C1", "a", t[0]), ("C1", "a", t[1]), ("C1", "b", t[2]), ("C1", "a", t[3]), ("C1", "a", t[3])]
    df = spark.createDataFrame(rows, "customer_id string, first_name string, ingestion_ts timestamp_ntz")
    for c in ["last_name", "email", "country", "customer_segment"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("signup_date", F.lit(None).cast("date"))
    got = sorted((r.first_name, r.valid_from, r.valid_to) for r in history.customer_history(df).collect())
    assert got == [("a", t[0], t[2]), ("a", t[3], None), ("b", t[2], t[3])]
