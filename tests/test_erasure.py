"""Erased customers are gone from every table and version; orders, revenue and loaded files stay."""

from __future__ import annotations

import os
import uuid

from compare import normalize
from tallyhouse import schemas
from tallyhouse.plans import erasure, jobs, landing, marts, quality, staging
from tallyhouse.sources.tables import load_inputs
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse


def contents(wh):
    return {(layer, table): normalize(wh.snapshot(layer, table).collect()) for layer, table in [
        *(("staging", t) for t in staging.CLEANERS), *(("mart", t) for t in ("dim_customers", "dim_products", "fact_orders", "fct_daily_sales"))]}


def test_erasure_reaches_every_layer_and_lasts(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"e{uuid.uuid4().hex[:8]}_")
    setup_warehouse(wh)
    inputs = load_inputs(spark, sf0001)
    wh.replace(inputs.source_orders, "source", "orders")
    for feed in schemas.LANDED_FEEDS:
        wh.append(inputs.by_table()[feed.table], "raw", feed.raw_table)
    os.makedirs(f"{scratch_dir}/landing/customers")
    with open(f"{scratch_dir}/landing/customers/late.csv", "w", encoding="utf-8") as fh:
        fh.write("customer_id,email\nCLATE,late@example.org\n")  # made up
    landing.land_files(wh, f"{scratch_dir}/landing")
    staging.rebuild_staging(wh, jobs.warehouse_inputs(wh))
    marts.build_marts(wh)
    jobs.parted_fact(wh)  # the fact may be stored in parts
    sales, orphans = contents(wh)["mart", "fct_daily_sales"], quality.orphan_fact_rows(quality.published_models(wh)).count()
    ids = [r.customer_id for r in wh.table("mart", "dim_customers").where("customer_id like '%1'").collect()] + ["CLATE", None]
    report = {r.table_name: r for r in erasure.erase_customers(wh, spark.createDataFrame([(i,) for i in ids], "customer_id string")).collect()}
    assert len(report) == 8 and report["fact_orders"].cleared_rows > 0 < report["raw_customers"].deleted_rows
    gone = {i for i in ids if i}
    for layer, table in erasure.tables_with_customers(wh):
        for version in wh.folders_in(f"{wh.root}/{layer}/{table}"):  # old versions too
            stored = spark.read.option("recursiveFileLookup", "true").schema("customer_id string").parquet(f"{wh.root}/{layer}/{table}/{version}")
            assert not gone & {r.customer_id for r in stored.distinct().collect()}, (table, version)
    after = contents(wh)
    assert after["mart", "fct_daily_sales"] == sales
    assert quality.orphan_fact_rows(quality.published_models(wh)).count() <= orphans
    again = erasure.erase_customers(wh, spark.createDataFrame([(i,) for i in ids], "customer_id string"))
    assert again.where("deleted_rows + cleared_rows > 0").count() == 0
    assert [r.outcome for r in landing.land_files(wh, f"{scratch_dir}/landing").collect()] == ["skipped"]
    staging.rebuild_staging(wh, jobs.warehouse_inputs(wh))
    marts.build_marts(wh)
    assert contents(wh) == after


def test_few_ids_are_found_without_a_shuffle_of_the_table(spark, monkeypatch):
    rows = spark.createDataFrame([("C1", 1), ("C2", 2), (None, 3), ("C1", 4)], "customer_id string, n int")
    ids = spark.createDataFrame([("C1",), ("C1",), (None,), ("C9",)], "customer_id string")
    for limit, join in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
        monkeypatch.setattr(erasure, "SENT_IDS", limit)
        found = erasure.marked(rows, erasure.sent(ids))
        assert join in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.n for r in found.where("__erased is not null").collect()) == [1, 4] and found.count() == 4
