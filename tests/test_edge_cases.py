"""Hand-built edge cases of the staging rules and column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions import gross_revenue, normalize_country, to_utc, utc_date
from tallyhouse.plans import marts, staging

T = [dt.datetime(2026, 6, 1, 2) + dt.timedelta(days=i) for i in range(5)]


def orders(spark, rows):
    full = []
    for oid, qty, t, pay in rows:
        full.append((oid, "C1", "P1", t, qty, Decimal("2.00"), Decimal("0.00"), pay, None, "email", "placed", t))
    return spark.createDataFrame(full, schemas.SOURCE_ORDERS)


def payments(spark, rows):
    return spark.createDataFrame(
        [(pid, oid, t, "card", "paid", None if a is None else Decimal(a), "EUR", t, "payments_api")
         for pid, oid, a, t in rows], schemas.RAW_PAYMENTS)


def test_first_order_version_wins_then_filter(spark):
    df = orders(spark, [("O1", -1, T[0], None), ("O1", 2, T[1], None), ("O2", 2, T[0], None),
                        ("O2", 3, T[1], None), ("O3", 0, T[0], None), ("O4", None, T[0], None),
                        ("O5", 1, T[0], None)])
    got = {r.order_id: r.quantity for r in staging.clean_orders(df).collect()}
    assert got == {"O2": 2, "O5": 1}


def test_latest_payment_wins_then_filter(spark):
    df = payments(spark, [("PAY1", "O1", "10.00", T[0]), ("PAY1", "O1", "-1.00", T[1]),
                          ("PAY2", "O2", "0.00", T[0]), ("PAY3", "O3", "-0.01", T[0]),
                          ("PAY4", "O4", None, T[0])])
    assert {r.payment_id for r in staging.clean_payments(df).collect()} == {"PAY2"}


def test_whole_latest_row_wins_and_null_keys_group(spark):
    rows = [("C1", "a@x", T[0]), ("C1", None, T[1]), (None, "n1", T[0]), (None, "n2", T[1])]
    df = spark.createDataFrame(rows, "customer_id string, email string, ingestion_ts timestamp_ntz")
    for c in ["first_name", "last_name", "country", "customer_segment", "source_file"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("signup_date", F.lit(None).cast("date")).select(*schemas.RAW_CUSTOMERS.names)
    got = {r.customer_id: r.email for r in staging.clean_customers(df).collect()}
    assert got == {"C1": None, None: "n2"}


def test_country_spellings(spark):
    # Made-up country spellings, including tabs, no-break spaces and blanks.
    values = [" De ", "\tin", "france", "fr", None, "   ", "Deutschland", "GERMANY ", "de ", "India ",
              "\u00a0fr\u00a0", "\u3000in\n", "Brazil", ""]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.n for r in df.select(normalize_country("c").alias("n")).collect()]
    assert got == ["GERMANY", "INDIA", "FRANCE", "FR", "UNKNOWN", "", "DEUTSCHLAND", "GERMANY", "GERMANY", "INDIA",
                   "FR", "INDIA", "BRAZIL", ""]


def test_timestamps_with_offsets_become_utc(spark):
    df = spark.createDataFrame([("2025-01-01T23:30:00-02:00",), ("2025-01-01 10:00:00",), ("not a time",), (None,)],
                               "t string")
    got = df.select(to_utc("t").alias("u")).select("u", utc_date("u").alias("d")).collect()
    assert got[0].u == dt.datetime(2025, 1, 2, 1, 30) and got[0].d == dt.date(2025, 1, 2)
    assert got[1].u == dt.datetime(2025, 1, 1, 10, 0)
    assert got[2].u is None and got[3].u is None


def test_revenue_is_net_and_not_floored(spark):
    df = spark.createDataFrame([(3, Decimal("19.99"), Decimal("5.00")), (1, Decimal("4.00"), Decimal("10.00")),
                                (1, Decimal("4.00"), None)], "quantity int, unit_price decimal(12,2), "
                                                             "discount_amount decimal(12,2)")
    got = df.select(gross_revenue().alias("g"))
    assert got.schema[0].dataType.simpleString() == "decimal(24,2)"
    assert [r.g for r in got.collect()] == [Decimal("54.97"), Decimal("-6.00"), None]


def test_payment_joins_on_payment_id_not_order_id(spark):
    o = staging.clean_orders(orders(spark, [("O1", 1, T[0], "PAY9"), ("O2", 1, T[0], None)]))
    p = staging.clean_payments(payments(spark, [("PAY1", "O1", "2.00", T[0]), ("PAY9", "O7", "2.00", T[0])]))
    s = spark.createDataFrame([], schemas.RAW_SHIPPING)
    got = {r.order_id: r.payment_method for r in marts.fact_orders(o, p, s).collect()}
    assert got == {"O1": "card", "O2": None}


def test_daily_average_divides_by_known_revenues(spark):
    day = dt.date(2026, 6, 1)
    fact = spark.createDataFrame([("O1", day, Decimal("10.00")), ("O2", day, Decimal("20.00")), ("O3", day, None),
                                  ("O4", None, Decimal("1.00"))],
                                 "order_id string, order_date date, gross_revenue decimal(24,2)")
    rows = marts.daily_sales(fact).collect()
    assert (rows[0].order_date, rows[0].total_orders, rows[0].total_revenue, rows[0].avg_order_value) == (
        day, 3, Decimal("30.00"), Decimal("15.000000"))
    assert rows[-1].order_date is None


def test_single_constraint_tests(spark):
    from tallyhouse.plans import quality

    df = spark.createDataFrame([("A",), ("A",), ("A",), (None,), (None,), ("B",)], "k string")
    assert quality.not_null(df, "k").first().failures == 2
    assert quality.unique(df, "k").first().failures == 1
    parent = spark.createDataFrame([("B",)], "k string")
    assert quality.relationships(df, "k", parent, "k").first().failures == 3


def test_lineage_columns(spark, scratch_dir):
    import os

    from tallyhouse.functions import with_load_time, with_source

    path = os.path.join(scratch_dir, "lineage")
    spark.createDataFrame([("x",)], "v string").write.parquet(path)
    df = with_load_time(with_source(spark.read.parquet(path)), T[0])
    row = df.first()
    assert row.source_file.startswith("part-") and row.ingestion_ts == T[0]
    assert with_source(df, "payments_api").first().source_file == "payments_api"


def test_create_like_adds_missing_columns_once(spark, scratch_dir):
    import uuid

    from pyspark.sql.types import DateType, StructField, StructType

    from tallyhouse.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_dir + "/like", prefix=f"l{uuid.uuid4().hex[:6]}_")
    wh.create_layers()
    wh.create_table("source", "orders", schemas.SOURCE_ORDERS)
    extra = StructType([StructField("order_date", DateType(), True)])
    assert wh.create_like("staging", "orders_clean", "source", "orders", extra)
    assert not wh.create_like("staging", "orders_clean", "source", "orders", extra)
    assert wh.table("staging", "orders_clean").columns == schemas.ORDERS_CLEAN.names


def test_null_keys_never_match_even_a_colliding_key(spark):
    from tallyhouse.operators.joins import attach

    left = spark.createDataFrame([("O1", None), ("O2", "PAY2")], "order_id string, payment_id string")
    # The stand-in key a NULL left row is spread by, reproduced on the right side.
    spread = left.where("payment_id is null").select(
        F.concat(F.lit("\u0000"), F.xxhash64("order_id", "payment_id").cast("string")).alias("k")).first().k
    right = spark.createDataFrame([(spread, "card"), ("PAY2", "paypal")], "payment_id string, payment_method string")
    got = {r.order_id: r.payment_method for r in attach(left, right, "payment_id", ["payment_method"]).collect()}
    assert got == {"O1": None, "O2": "paypal"}
