"""Properties: partitioning does not change results, totals agree, reloads
of the same batch change nothing, generated data passes the constraint tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import normalize
from tallyhouse import schemas
from tallyhouse.operators.dedupe import keep_version
from tallyhouse.plans import jobs, marts, staging
from tallyhouse.sources.tables import load_inputs
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse


def test_dedupe_ignores_partitioning(spark, odd):
    raw = load_inputs(spark, odd).raw_shipping
    one = keep_version(raw.repartition(1), "shipping_id", "ingestion_ts", "last")
    many = keep_version(raw.repartition(13, "ingestion_ts"), "shipping_id", "ingestion_ts", "last")
    assert normalize(one.collect()) == normalize(many.collect())


def test_daily_revenue_sums_to_fact_revenue(spark, odd):
    fact = marts.fact_from(spark, odd)
    total = fact.agg(F.sum("gross_revenue")).first()[0]
    daily = marts.daily_sales(fact).agg(F.sum("total_revenue")).first()[0]
    by_channel = marts.daily_sales_by_channel(fact).agg(F.sum("total_revenue")).first()[0]
    assert total == daily == by_channel


def test_loading_the_same_batch_twice_changes_no_staging_row(spark, sf0001, scratch_dir):
    inputs = load_inputs(spark, sf0001)
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"p{uuid.uuid4().hex[:6]}_")
    setup_warehouse(wh)
    wh.replace(inputs.source_orders, "source", "orders")
    for feed in schemas.LANDED_FEEDS:
        wh.append(inputs.by_table()[feed.table], "raw", feed.raw_table)
    t = dt.datetime(2026, 9, 2, 2)
    last = inputs.raw_customers.where(F.col("source_file") == inputs.raw_customers.agg(F.max("source_file")).first()[0])
    batch = jobs.Batch(schemas.CUSTOMERS, last.select(*schemas.CUSTOMERS_FEED.names), t, "customers_20260902.csv")
    jobs.load_and_stage(wh, [], dt.datetime(2026, 9, 1))
    before = wh.table("staging", "customers_clean").drop("ingestion_ts", "source_file").collect()
    jobs.load_and_stage(wh, [batch], dt.datetime(2026, 9, 1))
    jobs.load_and_stage(wh, [batch], dt.datetime(2026, 9, 1))
    after = wh.table("staging", "customers_clean").drop("ingestion_ts", "source_file").collect()
    assert normalize(before) == normalize(after)
    # Keys missing from the newest batch stay staged.
    assert wh.table("staging", "customers_clean").count() == len(before)


def test_generated_refresh_passes_constraints(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"g{uuid.uuid4().hex[:6]}_")
    report = jobs.generate_and_refresh(wh, dt.datetime(2026, 9, 1), customers=120, products=30, orders=600,
                                       events=900, seed=5)
    rows = report.collect()
    assert len(rows) == 10 and all(r.passed for r in rows)
    assert wh.table("mart", "fact_orders").count() == staging.clean_orders(wh.table("source", "orders")).count()
