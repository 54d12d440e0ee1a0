"""The command line runs the daily jobs and signals failing tests by exit status."""

from __future__ import annotations

import os

import pytest

from tallyhouse.__main__ import main


def test_stage_marts_check(spark, sf0001, scratch_dir):
    wh = ["--warehouse", os.path.join(scratch_dir, "cli-wh"), "--catalog-prefix", "cli1_"]
    assert main(["stage", *wh, "--tables", sf0001]) == 0
    assert main(["marts", *wh]) == 0
    # The stored tables hold NULL keys, so the not-null tests fail.
    assert main(["check", *wh]) == 1


def test_generated_refresh_passes(spark, scratch_dir):
    wh = ["--warehouse", os.path.join(scratch_dir, "cli-gen"), "--catalog-prefix", "cli2_"]
    assert main(["refresh", *wh, "--generate", "500", "--as-of", "2026-09-01T00:00:00"]) == 0


def test_refresh_from_a_landing_folder(spark, scratch_dir):
    import datetime as dt
    import json
    from decimal import Decimal

    from tallyhouse import schemas

    # Made-up landed files for the test: two customers, one product, two orders.
    land = os.path.join(scratch_dir, "landing")
    for sub in ("customers", "products", "shipping", "web_events"):
        os.makedirs(os.path.join(land, sub))
    with open(os.path.join(land, "customers", "customers_20260901.csv"), "w", encoding="utf-8") as fh:
        fh.write("customer_id,first_name,last_name,email,country,signup_date,customer_segment\n"
                 "C1,Ann,Lee,a@x.org, de ,2026-01-02,gold\nC2,Bo,Ng,b@x.org,IN,2026-02-03,bronze\n")
    with open(os.path.join(land, "products", "products_20260901.csv"), "w", encoding="utf-8") as fh:
        fh.write("product_id,product_name,category,brand,cost_price,sale_price,is_active\n"
                 "P1,Lamp,Home,Zen,10.00,20.00,True\n")
    with open(os.path.join(land, "shipping", "shipping_20260901.csv"), "w", encoding="utf-8") as fh:
        fh.write("shipping_id,order_id,shipped_date,delivered_date,carrier,shipping_status,warehouse_location\n"
                 "SHIP1,O1,2026-08-02,2026-08-04,DHL,delivered,Berlin\n")
    with open(os.path.join(land, "web_events", "web_events_20260901.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"event_id": "E1", "customer_id": "C1", "session_id": "S1", "event_type": "page_view",
                             "product_id": "P1", "event_timestamp": "2026-08-01T10:00:00.000000"}) + "\n")
    api = os.path.join(scratch_dir, "api.json")
    with open(api, "w", encoding="utf-8") as fh:
        fh.write('[{"payment_id": "PAY1", "order_id": "O1", "payment_timestamp": "2026-08-01T11:00:00", '
                 '"payment_method": "card", "payment_status": "paid", "amount_paid": 40.00, "currency": "EUR"}]')
    with open(os.path.join(land, "payments.txt"), "w", encoding="utf-8") as fh:
        fh.write(f"file://{api}\t2026-09-01T02:00:00\n")
    t = dt.datetime(2026, 8, 1, 9)
    orders = [("O1", "C1", "P1", t, 2, Decimal("20.00"), Decimal("0.00"), "PAY1", "SHIP1", "email", "completed", t),
              ("O2", "C2", "P1", t, 1, Decimal("20.00"), Decimal("5.00"), None, None, "social", "placed", t)]
    spark.createDataFrame(orders, schemas.SOURCE_ORDERS).write.parquet(os.path.join(land, "orders"))
    wh = ["--warehouse", os.path.join(scratch_dir, "cli-landing"), "--catalog-prefix", "cli3_"]
    assert main(["refresh", *wh, "--landing", f"file://{land}", "--as-of", "2026-09-01T03:00:00", "--null-markers", "NA,N/A"]) == 0
    assert main(["check", *wh]) == 0

    # One file with a made-up bad date: the others get in once, and the mended file gets in with the rerun.
    late = os.path.join(land, "customers", "customers_20260902.csv")
    head = "customer_id,first_name,last_name,email,country,signup_date,customer_segment\n"
    wh = ["--warehouse", os.path.join(scratch_dir, "cli-again"), "--catalog-prefix", "cli6_"]
    for date, status, customers in (("soon", 1, 2), ("2026-03-04", 0, 3)):
        with open(late, "w", encoding="utf-8") as fh:
            fh.write(head + f"C3,Cy,Oh,c@x.org,IN,{date},gold\n")
        assert main(["refresh", *wh, "--landing", land, "--as-of", "2026-09-01T03:00:00", "--run-key", "night"]) == status
        assert spark.table("cli6_raw.customers").count() == customers
        assert spark.table("cli6_raw.payments").count() == 1
        assert spark.table("cli6_mart.dim_customers").count() == customers


def test_every_landed_file_is_read_and_a_missing_folder_is_an_error(spark, scratch_dir):
    import gzip

    from tallyhouse import schemas
    from tallyhouse.sources import files
    from tallyhouse.sources.warehouse import Warehouse, setup_warehouse

    wh = Warehouse(spark, os.path.join(scratch_dir, "cli-all"), prefix="cli4_")
    setup_warehouse(wh)
    land = os.path.join(scratch_dir, "all", "products")
    os.makedirs(os.path.join(land, "late"))
    head = "product_id,product_name,category,brand,cost_price,sale_price,is_active\n"
    with gzip.open(os.path.join(land, "products_20260901.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write(head + "P1,Lamp,Home,Zen,10.00,20.00,True\n")
    with open(os.path.join(land, "late", "PRODUCTS_20260902.CSV"), "w", encoding="utf-8") as fh:
        fh.write(head + "P2,Rug,Home,Zen,10.00,20.00,True\n")
    assert files.ingest_files(wh, schemas.PRODUCTS, f"file://{land}") == 2
    assert wh.snapshot("raw", schemas.PRODUCTS.raw_table).count() == 2
    with pytest.raises(FileNotFoundError):
        main(["refresh", "--warehouse", scratch_dir, "--catalog-prefix", "cli5_", "--landing", f"{scratch_dir}/none"])
