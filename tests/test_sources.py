"""File, HTTP and JDBC sources on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.functions.values import conform
from tallyhouse.plans import exports
from tallyhouse.sources import files, http
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse

T1 = dt.datetime(2026, 6, 1, 2, 0)
T2 = dt.datetime(2026, 6, 2, 2, 0)


def new_wh(spark, root):
    wh = Warehouse(spark, root + "/wh", prefix=f"s{uuid.uuid4().hex[:8]}_")
    setup_warehouse(wh)
    return wh


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_binds_by_header_and_keeps_text(spark, scratch_dir):
    land = os.path.join(scratch_dir, "customers")
    os.makedirs(land)
    # Made-up customers for the test: quotes, outer tabs and spaces, accents.
    write(os.path.join(land, "customers_20260601.csv"),
          'customer_id,first_name,last_name,email,country,signup_date,customer_segment\n'
          'C1,"Ann ""Jo""",\tÉlodie ,a@x.org, de ,2026-01-02,gold\n'
          'C1,"Ann ""Jo""",\tÉlodie ,a@x.org, de ,2026-01-02,gold\n'
          'C2,Bo,,,,,silver\n')
    write(os.path.join(land, "customers_20260602.csv"),
          'customer_segment,customer_id,country,signup_date\n'
          'bronze,C3,IN\t,2025-12-31\n')
    wh = new_wh(spark, scratch_dir)
    n = files.ingest_files(wh, schemas.CUSTOMERS, land,
                           load_times={"customers_20260601.csv": T1, "customers_20260602.csv": T2})
    assert n == 2
    rows = sorted(wh.table("raw", "customers").collect(), key=lambda r: (r.customer_id, r.ingestion_ts))
    assert len(rows) == 4
    assert rows[0].first_name == 'Ann "Jo"' and rows[0].last_name == "\tÉlodie " and rows[0].country == " de "
    assert rows[0].signup_date == dt.date(2026, 1, 2) and rows[0].source_file == "customers_20260601.csv"
    assert rows[2].customer_id == "C2" and rows[2].email is None and rows[2].signup_date is None
    assert (rows[3].customer_id, rows[3].country, rows[3].customer_segment, rows[3].ingestion_ts,
            rows[3].first_name) == ("C3", "IN\t", "bronze", T2, None)


def test_csv_bad_value_rejects_only_its_file(spark, scratch_dir):
    land = os.path.join(scratch_dir, "products")
    os.makedirs(land)
    header = "product_id,product_name,category,brand,cost_price,sale_price,is_active\n"
    write(os.path.join(land, "products_20260601.csv"), header + "P1,Lamp,Home,Zen,10.00,20.00,True\n")
    write(os.path.join(land, "products_20260602.csv"),
          header + "P2,Desk,Home,Zen,12.00,20.00,False\nP3,Bad,Home,Zen,abc,20.00,True\n")
    wh = new_wh(spark, scratch_dir)
    with pytest.raises(files.LoadFailed) as err:
        files.ingest_files(wh, schemas.PRODUCTS, land, default_time=T1)
    assert err.value.bad_files == ["products_20260602.csv"]
    rows = wh.table("raw", "products").collect()
    assert [(r.product_id, r.cost_price, r.is_active) for r in rows] == [("P1", Decimal("10.00"), True)]


def test_jsonl_malformed_line_rejects_its_file(spark, scratch_dir):
    land = os.path.join(scratch_dir, "events")
    os.makedirs(land)
    good = {"event_id": "E1", "customer_id": None, "event_type": "page_view",
            "event_timestamp": "2026-06-01T10:00:00.123456", "page_url": "/product/P1?q=%C3%A9" + "x" * 1200,
            "extra": 1}
    write(os.path.join(land, "web_events_20260601.jsonl"), json.dumps(good) + "\n")
    # Made-up corrupted input for the test: the second line is not JSON.
    write(os.path.join(land, "web_events_20260602.jsonl"), json.dumps({"event_id": "E2"}) + "\n{not json\n")
    wh = new_wh(spark, scratch_dir)
    with pytest.raises(files.LoadFailed):
        files.ingest_files(wh, schemas.WEB_EVENTS, land, default_time=T1, fmt="jsonl")
    rows = wh.table("raw", "web_events").collect()
    assert len(rows) == 1
    assert rows[0].event_timestamp == dt.datetime(2026, 6, 1, 10, 0, 0, 123456)
    assert rows[0].page_url == good["page_url"] and rows[0].customer_id is None


def test_http_payments_per_url(spark, scratch_dir):
    docs = os.path.join(scratch_dir, "api")
    os.makedirs(docs)
    write(os.path.join(docs, "a.json"), json.dumps([
        {"payment_id": "PAY1", "order_id": "O1", "payment_timestamp": "2026-06-01T01:02:03",
         "payment_method": "card", "payment_status": "paid", "amount_paid": 12.5, "currency": "EUR"},
        {"payment_id": "PAY2", "amount_paid": None}]).replace("12.5", "12.50"))
    write(os.path.join(docs, "b.json"), json.dumps({"not": "an array"}))
    urls = [("file://" + os.path.join(docs, "a.json"), T1), ("file://" + os.path.join(docs, "b.json"), T2),
            ("file://" + os.path.join(docs, "missing.json"), T2)]
    wh = new_wh(spark, scratch_dir)
    with pytest.raises(files.LoadFailed) as err:
        http.ingest_payments(wh, urls)
    assert len(err.value.bad_files) == 2
    rows = sorted(wh.table("raw", "payments").collect(), key=lambda r: r.payment_id)
    assert [(r.payment_id, r.amount_paid, r.ingestion_ts, r.source_file) for r in rows] == [
        ("PAY1", Decimal("12.50"), T1, "payments_api"), ("PAY2", None, T1, "payments_api")]
    assert rows[0].payment_timestamp == dt.datetime(2026, 6, 1, 1, 2, 3)


def test_listed_payment_documents_get_in_once(spark, scratch_dir):
    from tallyhouse.streaming import payments

    # Made-up documents; the second is broken at first, the first is listed twice with another load time.
    urls = [f"file://{scratch_dir}/{n}.json" for n in "ab"]
    os.makedirs(f"{scratch_dir}/list")
    write(f"{scratch_dir}/a.json", json.dumps([{"payment_id": "PAY1"}, {"payment_id": "PAY1"}]))
    write(f"{scratch_dir}/b.json", "oops")
    write(f"{scratch_dir}/list/1.txt", f"{urls[0]}\t{T1.isoformat()}\n{urls[1]}\t{T1.isoformat()}\n")
    wh = new_wh(spark, scratch_dir)
    run = lambda: sorted((r.payment_id, r.ingestion_ts) for r in payments.stream_payments(wh, f"{scratch_dir}/list", f"{scratch_dir}/checkpoint").collect())
    assert run() == [("PAY1", T1)] * 2
    assert [(r.url, r.load_time) for r in wh.table("meta", payments.FAILURES).collect()] == [(urls[1], T1)]
    write(f"{scratch_dir}/b.json", json.dumps([{"payment_id": "PAY2"}]))
    write(f"{scratch_dir}/list/2.txt", f"{urls[0]}\t{T2.isoformat()}\n{urls[0]}\t{T1.isoformat()}\n")
    assert run() == run() == [("PAY1", T1)] * 2 + [("PAY1", T2)] * 2 + [("PAY2", T1)]


def test_conform_binds_by_name_and_rounds(spark):
    text = spark.createDataFrame(
        [("True", "12.345", "-0.005", "P1"), (None, None, "7", "P2")],
        "is_active string, cost_price string, sale_price string, product_id string")
    out = conform(text, schemas.RAW_PRODUCTS)
    assert out.columns == schemas.RAW_PRODUCTS.names
    rows = sorted(out.collect(), key=lambda r: r.product_id)
    assert (rows[0].cost_price, rows[0].sale_price, rows[0].is_active) == (Decimal("12.35"), Decimal("-0.01"), True)
    assert (rows[1].cost_price, rows[1].sale_price, rows[1].is_active, rows[1].source_file) == (
        None, Decimal("7.00"), None, None)
    bad = spark.createDataFrame([("abc",)], "cost_price string")
    with pytest.raises(Exception):
        conform(bad, schemas.RAW_PRODUCTS).collect()


def test_exports_round_trip(spark, scratch_dir):
    rows = [("C1", " a\t", 'q"uote', "", None, dt.date(2026, 1, 1), "gold", dt.datetime(2026, 6, 1, 2, 0, 0, 1), "f.csv"),
            ("C1", " a\t", 'q"uote', "", None, dt.date(2026, 1, 1), "gold", dt.datetime(2026, 6, 1, 2, 0, 0, 1), "f.csv")]
    df = spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)
    target = os.path.join(scratch_dir, "out")
    os.makedirs(target)
    write(os.path.join(target, "old.csv"), "stale\n")
    back = exports.export_and_read_back_csv(df, target)
    assert not os.path.exists(os.path.join(target, "old.csv"))
    got = back.collect()
    assert len(got) == 2 and got[0].first_name == " a\t" and got[0].last_name == 'q"uote'
    assert got[0].email is None and got[0].ingestion_ts == rows[0][7]
    events = spark.createDataFrame(
        [("E1", None, "S", "page_view", "P1", dt.datetime(2026, 6, 1, 0, 0, 0, 999999), "/p/é", None, "google",
          T1, "w.jsonl")] * 2, schemas.RAW_WEB_EVENTS)
    back = exports.export_and_read_back_jsonl(events, os.path.join(scratch_dir, "ev"))
    assert sorted(back.collect()) == sorted(events.collect())


def test_csv_quoted_line_breaks_with_multi_line(spark, scratch_dir):
    land = os.path.join(scratch_dir, "multiline")
    os.makedirs(land)
    # Made-up product whose name spans two lines inside quotes.
    write(os.path.join(land, "products_20260601.csv"),
          'product_id,product_name,category,brand,cost_price,sale_price,is_active\n'
          'P1,"Lamp\nwith shade",Home,Zen,10.00,20.00,True\nP2,Desk,Home,Zen,12.00,20.00,False\n')
    wh = new_wh(spark, scratch_dir)
    assert files.ingest_files(wh, schemas.PRODUCTS, land, default_time=T1, multi_line=True) == 1
    names = {r.product_id: r.product_name for r in wh.table("raw", "products").collect()}
    assert names == {"P1": "Lamp\nwith shade", "P2": "Desk"}


def test_csv_null_markers(spark, scratch_dir):
    land = os.path.join(scratch_dir, "markers")
    os.makedirs(land)
    write(os.path.join(land, "shipping_20260601.csv"),
          "shipping_id,order_id,shipped_date,delivered_date,carrier,shipping_status,warehouse_location\n"
          "SHIP1,O1,2026-06-01,NA,DHL,N/A,Berlin\nSHIP2,O2,2026-06-02,2026-06-03,NAN,shipped,Munich\n")
    wh = new_wh(spark, scratch_dir)
    files.ingest_files(wh, schemas.SHIPPING, land, default_time=T1, null_markers=("NA", "N/A"))
    rows = {r.shipping_id: r for r in wh.table("raw", "shipping").collect()}
    assert rows["SHIP1"].delivered_date is None and rows["SHIP1"].shipping_status is None
    assert rows["SHIP2"].carrier == "NAN"
