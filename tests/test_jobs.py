"""Warehouse writes and the end-to-end jobs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import duck, normalize
from tallyhouse import schemas
from tallyhouse.plans import jobs, staging
from tallyhouse.sources.tables import load_inputs
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse


def new_wh(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh", prefix=f"t{uuid.uuid4().hex[:8]}_")
    setup_warehouse(wh)
    return wh


def test_setup_is_idempotent(spark, scratch_dir):
    wh = new_wh(spark, scratch_dir)
    first = normalize(setup_warehouse(wh).collect())
    wh.append(spark.createDataFrame([("C1",)], "customer_id string"), "raw", "customers",
              dt.datetime(2026, 6, 1), "customers_20260601.csv")
    again = normalize(setup_warehouse(wh).collect())
    assert first == again
    assert wh.table("raw", "customers").count() == 1
    cols = [r.column_name for r in setup_warehouse(wh).where("table_name = 'orders_clean'").collect()]
    assert cols[-1] == "order_date" and cols[:-1] == schemas.SOURCE_ORDERS.names


def test_orders_clean_gains_order_date_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh2", prefix=f"t{uuid.uuid4().hex[:8]}_")
    wh.create_layers()
    wh.create_table("staging", "orders_clean", schemas.SOURCE_ORDERS)
    setup_warehouse(wh)
    setup_warehouse(wh)
    assert wh.table("staging", "orders_clean").columns == schemas.ORDERS_CLEAN.names


def test_replace_reload_and_failed_writes(spark, scratch_dir):
    wh = new_wh(spark, scratch_dir)
    orders = load_inputs(spark, scratch_dir and __import__("os").environ["TEST_DATA_DIR"] + "/sf0.001").source_orders
    wh.replace(orders, "source", "orders")
    n = orders.count()
    assert wh.replace(orders.limit(0), "source", "orders") is False
    assert wh.table("source", "orders").count() == n
    # A write that fails midway (an uncastable value) leaves the old rows readable.
    bad = orders.withColumn("quantity", F.concat(F.col("order_id"), F.lit("x")))
    with pytest.raises(Exception):
        wh.replace(bad, "source", "orders")
    assert wh.table("source", "orders").count() == n
    pay = staging.clean_payments(load_inputs(spark, __import__("os").environ["TEST_DATA_DIR"] + "/sf0.001").raw_payments)
    wh.reload(pay, "staging", "payments_clean")
    assert wh.table("staging", "payments_clean").count() == pay.count()
    wh.reload(pay.limit(0), "staging", "payments_clean")
    assert wh.table("staging", "payments_clean").count() == 0


def test_append_binds_by_name_and_is_all_or_nothing(spark, scratch_dir):
    wh = new_wh(spark, scratch_dir)
    t = dt.datetime(2026, 6, 1, 2)
    batch = spark.createDataFrame([("gold", "C1", "2026-01-02"), ("silver", "C2", None)],
                                  "customer_segment string, customer_id string, signup_date string")
    wh.append(batch, "raw", "customers", t, "customers_20260601.csv")
    wh.append(batch, "raw", "customers", t, "customers_20260601.csv")
    rows = wh.table("raw", "customers").collect()
    assert len(rows) == 4
    assert {(r.customer_id, r.customer_segment, r.source_file) for r in rows} == {
        ("C1", "gold", "customers_20260601.csv"), ("C2", "silver", "customers_20260601.csv")}
    bad = spark.createDataFrame([("C3", "2026-13-45")], "customer_id string, signup_date string")
    with pytest.raises(Exception):
        wh.append(bad, "raw", "customers", t, "customers_20260602.csv")
    assert wh.table("raw", "customers").count() == 4
    wh.append(batch.limit(0), "raw", "customers", t, "x.csv")
    assert wh.table("raw", "customers").count() == 4


def test_replay_matches_rebuild_at_every_load(spark, sf0001):
    got = {(r.load_date, r.table_name): r.row_count
           for r in jobs.replay_load_history(load_inputs(spark, sf0001)).collect()}
    con = duck(sf0001)
    from tallyhouse.plans import reference_sql

    dates = [r[0] for r in con.execute(
        "select distinct cast(ingestion_ts as date) d from (select ingestion_ts from raw_customers union all "
        "select ingestion_ts from raw_products union all select ingestion_ts from raw_shipping union all "
        "select ingestion_ts from raw_payments union all select ingestion_ts from raw_web_events) order by d"
    ).fetchall()]
    assert {d for d, _ in got} == set(dates)
    for d in dates:
        for name, (src, _) in staging.CLEANERS.items():
            col = "updated_at" if src == "source_orders" else "ingestion_ts"
            sql = reference_sql.statement("clean_" + name[: -len("_clean")])
            sql = sql.replace(f"from {src}\n", f"from (select * from {src} where cast({col} as date) <= date '{d}')\n")
            want = con.execute(f"select count(*) from ({sql})").fetchall()[0][0]
            assert got[(d, name)] == want, (d, name)


def test_upsert_equals_rebuild(spark, sf001):
    from tallyhouse.plans import marts

    inputs = load_inputs(spark, sf001)
    cut = dt.datetime(2026, 8, 1)
    early = dict(
        orders=inputs.source_orders.where(F.col("updated_at") < cut),
        payments=inputs.raw_payments.where(F.col("ingestion_ts") < cut),
        shipping=inputs.raw_shipping.where(F.col("ingestion_ts") < cut))
    f0 = marts.fact_orders(staging.clean_orders(early["orders"]), staging.clean_payments(early["payments"]),
                           staging.clean_shipping(early["shipping"]))
    st = staging.staged(inputs)
    new = (inputs.source_orders.where(F.col("updated_at") >= cut),
           inputs.raw_payments.where(F.col("ingestion_ts") >= cut),
           inputs.raw_shipping.where(F.col("ingestion_ts") >= cut))
    touched = jobs.touched_orders(st["orders_clean"], *new)
    merged = jobs.upsert_fact(f0, st["orders_clean"], st["payments_clean"], st["shipping_clean"], touched)
    full = marts.fact_orders(st["orders_clean"], st["payments_clean"], st["shipping_clean"])
    assert normalize(merged.collect()) == normalize(full.collect())
    twice = jobs.upsert_fact(merged, st["orders_clean"], st["payments_clean"], st["shipping_clean"], touched)
    assert normalize(twice.collect()) == normalize(full.collect())


def test_a_small_batch_rewrites_only_its_parts(spark, sf0001, scratch_dir):
    from tallyhouse.plans import marts

    wh = new_wh(spark, scratch_dir)
    inputs = load_inputs(spark, sf0001)
    staging.rebuild_staging(wh, inputs)
    marts.build_marts(wh)
    before = jobs.parted_fact(wh).folders()
    running = wh.snapshot("mart", "fact_orders")
    rows = normalize(running.collect())
    # One order gets a new payment status; one, which is new, is made up for the test.
    paid = inputs.raw_payments.where("payment_id = 'PAY' || substr('{0}', 2)".format(
        wh.table("staging", "orders_clean").join(wh.table("staging", "payments_clean").select("payment_id"), "payment_id").agg(F.min("order_id")).first()[0]))
    paid = paid.limit(1).withColumns({"payment_status": F.lit("refunded"), "ingestion_ts": F.lit(dt.datetime(2027, 1, 1)).cast("timestamp_ntz"), "amount_paid": F.lit(1).cast("decimal(12,2)")})
    order = inputs.source_orders.where("quantity > 0").limit(1).withColumn("order_id", F.lit("ONEW"))
    later = load_inputs(spark, sf0001)
    later.raw_payments, later.source_orders = inputs.raw_payments.union(paid), inputs.source_orders.union(order)
    staging.rebuild_staging(wh, later)
    merged = jobs.upsert_stored_fact(wh, order, paid, inputs.raw_shipping.limit(0))
    after = jobs.parted_fact(wh).folders()
    assert 1 <= sum(before.get(part) != folder for part, folder in after.items()) <= 3 < len(after)
    want = normalize(marts.fact_orders(*(wh.table("staging", t) for t in ("orders_clean", "payments_clean", "shipping_clean"))).collect())
    assert normalize(merged.collect()) == normalize(wh.table("mart", "fact_orders").collect()) == want != rows
    assert normalize(running.collect()) == rows  # a reader that had begun still sees the fact as it was
    marts.build_marts(wh)  # the fact can be published whole again
    assert normalize(wh.table("mart", "fact_orders").collect()) == want


def test_publishing_follows_new_columns(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh3", prefix=f"d{uuid.uuid4().hex[:6]}_")
    wh.publish_table(spark.createDataFrame([(1, "a")], "x int, y string"), "t")
    out = wh.publish_table(spark.createDataFrame([("b", 2.5)], "y string, z double"), "t")
    assert out.columns == ["y", "z"] and wh.table("mart", "t").columns == ["y", "z"]
    assert [tuple(r) for r in wh.table("mart", "t").collect()] == [("b", 2.5)]


def test_warehouse_setup_lists_every_declared_column(spark, sf0001):
    got = [(r.layer, r.table_name, r.position, r.column_name, r.data_type)
           for r in jobs.warehouse_setup_at(spark, sf0001).collect()]
    inputs = load_inputs(spark, sf0001).by_table()
    want = []
    plan = [("source", "orders", "source_orders")] + [("raw", f.raw_table, f.table) for f in schemas.LANDED_FEEDS]
    for layer, table, src in plan:
        want += [(layer, table, i, f.name, f.dataType.simpleString())
                 for i, f in enumerate(inputs[src].schema.fields, start=1)]
    orders = inputs["source_orders"].schema.fields
    want += [("staging", "orders_clean", i, f.name, f.dataType.simpleString()) for i, f in enumerate(orders, start=1)]
    want += [("staging", "orders_clean", len(orders) + 1, "order_date", "date")]
    for f in schemas.LANDED_FEEDS:
        want += [("staging", f.staging_table, i, c.name, c.dataType.simpleString())
                 for i, c in enumerate(inputs[f.table].schema.fields, start=1)]
    want += [("meta", "pipeline_runs", i, c.name, c.dataType.simpleString())
             for i, c in enumerate(schemas.PIPELINE_RUNS.fields, start=1)]
    assert got == want


def test_staging_with_a_third_of_rows_on_one_key(spark):
    # Made-up orders: a third of the rows carry no order id.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.format_string("O%d", F.col("id") % 5000)).alias("order_id"),
        F.lit("C1").alias("customer_id"), F.lit("P1").alias("product_id"),
        F.lit(dt.datetime(2026, 6, 1)).cast("timestamp_ntz").alias("order_timestamp"),
        (F.col("id") % 4).cast("int").alias("quantity"),
        F.lit(1).cast("decimal(12,2)").alias("unit_price"), F.lit(0).cast("decimal(12,2)").alias("discount_amount"),
        F.lit("PAY1").alias("payment_id"), F.lit(None).cast("string").alias("shipping_id"),
        F.lit("email").alias("channel"), F.lit("placed").alias("order_status"),
        (F.lit(dt.datetime(2026, 6, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("updated_at"),
    ).repartition(16)
    got = {r.order_id: r.quantity for r in staging.clean_orders(df).collect()}
    # The first version of the NULL key is id 0 (quantity 0): it is dropped.
    assert None not in got
    # Keys O1..O4999: the first id with that remainder is the id itself.
    want = {f"O{i}": i % 4 for i in range(1, 5000) if i % 3 != 0 and i % 4 > 0}
    want.update({f"O{i}": (i + 5000) % 4 for i in range(1, 5000) if i % 3 == 0 and (i + 5000) % 4 > 0})
    want.update({"O0": 5000 % 4} if 5000 % 4 > 0 else {})
    assert got == want


def test_rerun_repeats_no_finished_reload(spark, scratch_dir, monkeypatch):
    wh, reload, reloaded = new_wh(spark, scratch_dir), Warehouse.reload, []
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    batches = [jobs.Batch(schemas.CUSTOMERS, customers, dt.datetime(2026, 6, 1), "customers_20260601.csv")]

    def counted(self, df, layer, table, *rest):
        if layer == "staging":
            reloaded.append(table)
        return reload(self, df, layer, table, *rest)

    monkeypatch.setattr(Warehouse, "reload", counted)
    with pytest.raises(jobs.RefreshStopped):
        jobs.full_refresh(wh, batches, dt.datetime(2026, 9, 1), run_key="daily", stop_after=3)
    jobs.full_refresh(wh, batches, dt.datetime(2026, 9, 1), run_key="daily")
    assert sorted(reloaded) == sorted(staging.CLEANERS)
    assert wh.table("mart", "dim_customers").count() == wh.table("raw", "customers").count() == 2
