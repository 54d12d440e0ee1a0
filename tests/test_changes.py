"""Marts refreshed from changes equal a full build, and every changed row is listed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.dedupe import keep_version
from tallyhouse.plans import changes, marts, staging
from tallyhouse.sources.parted import PartedTable
from tallyhouse.sources.tables import load_inputs
from tallyhouse.sources.warehouse import Warehouse

KEYS = {"dim_customers": "customer_id", "dim_products": "product_id", "fact_orders": "order_id", "fct_daily_sales": "order_date"}


def stored_marts(wh):
    """Rows of each mart by key."""
    found = {table: {None if r[key] is None else str(r[key]): tuple(r) for r in wh.table("mart", table).collect()} for table, key in KEYS.items()}
    assert all(wh.table("mart", table).count() == len(rows) for table, rows in found.items())
    return found


def difference(old, new):
    return {(t, k, "inserted" if k not in old[t] else "deleted" if k not in new[t] else "updated")
            for t in KEYS for k in old[t].keys() | new[t].keys() if old[t].get(k) != new[t].get(k)}


def test_refresh_from_changes_equals_a_full_build(spark, odd, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"r{uuid.uuid4().hex[:8]}_")
    inputs, early = load_inputs(spark, odd), load_inputs(spark, odd)
    for feed in schemas.FEEDS:
        setattr(early, feed.table, inputs.by_table()[feed.table].where(F.col(feed.order_col) < F.lit(dt.datetime(2026, 8, 10))))
    early.source_orders = keep_version(early.source_orders, "order_id", "updated_at", "last")  # earlier versions arrive late
    staging.rebuild_staging(wh, early)
    marts.build_marts(wh)
    before = stored_marts(wh)
    staging.rebuild_staging(wh, inputs)
    listed = [tuple(r) for r in changes.refresh_marts(wh).collect()]
    after = stored_marts(wh)
    assert set(listed) == difference(before, after) and len(listed) == len(set(listed)) > 0
    assert {kind for _, _, kind in listed} == {"inserted", "updated", "deleted"}
    assert changes.refresh_marts(wh).count() == 0

    # One made-up price change rewrites one part of one mart.
    parts = {table: PartedTable.stored(wh, "mart", table).folders() for table in list(KEYS)[:3]}
    product = inputs.raw_products.where("product_id is not null").limit(1).withColumns(
        {"brand": F.lit("Changed"), "ingestion_ts": F.lit(dt.datetime(2027, 1, 1)).cast("timestamp_ntz")})
    inputs.raw_products = inputs.raw_products.union(product)
    staging.rebuild_staging(wh, inputs)
    assert [(r.table_name, r.change) for r in changes.refresh_marts(wh).collect()] == [("dim_products", "updated")]
    written = {table: sum(folder != parts[table][part] for part, folder in PartedTable.stored(wh, "mart", table).folders().items()) for table in parts}
    assert written == {"dim_customers": 0, "dim_products": 1, "fact_orders": 0}
    refreshed = stored_marts(wh)
    marts.build_marts(wh)
    assert stored_marts(wh) == refreshed


def test_changed_keys_are_found_by_hashes(spark):
    columns = "id string, a string, b string, n decimal(12,2)"
    old = spark.createDataFrame([("same", "x", None, None), ("moved", "x", None, None), ("text", "x", "y", None), ("gone", "x", "y", None), (None, None, None, None)], columns)
    new = spark.createDataFrame([("same", "x", None, None), ("moved", None, "x", None), ("text", "x", "Y", None), ("new", None, None, None), (None, None, None, None)], columns)
    found = changes.differing(old, new, "id")
    assert sorted(r.id for r in found.collect()) == ["gone", "moved", "new", "text"]
    assert sorted(r.id for r in changes.compared(old, new, "id").collect()) == ["gone", "moved", "new", "text"]
    assert "struct(" not in found._jdf.queryExecution().optimizedPlan().toString()  # no whole row is shuffled
