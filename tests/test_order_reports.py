"""Order profit and attribution, and staging of a text extract."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same
from tallyhouse import schemas
from tallyhouse.plans import audit, jobs, order_reports
from tallyhouse.session import fresh_folder
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 7, 1, hour, minute)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["order_profit", "order_attribution", "order_timeline"])
def test_report_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(getattr(order_reports, name + "_at")(spark, path), path, name)


ORDERS = "order_id string, customer_id string, product_id string, order_timestamp timestamp_ntz, order_date date, quantity int, gross_revenue decimal(24,2)"


def test_cost_price_is_that_of_the_order_time(spark):
    day, ten = dt.date(2026, 7, 1), Decimal(10)
    orders = spark.createDataFrame([
        ("before", "c", "p", at(1), day, 2, ten), ("first", "c", "p", at(5), day, 2, ten), ("change", "c", "p", at(8), day, 2, ten),
        ("unpriced", "c", "q", at(8), day, 2, ten), ("unknown", "c", "x", at(8), day, 2, ten), ("untimed", "c", "p", None, None, 2, ten)], ORDERS)
    periods = spark.createDataFrame([("p", at(4), Decimal(3)), ("p", at(8), Decimal(6)), ("q", at(2), Decimal(1)), ("q", at(7), None)],
                                    "product_id string, valid_from timestamp_ntz, cost_price decimal(12,2)")
    got = {r.order_id: r.profit for r in order_reports.order_profit(orders, periods).collect()}
    assert got == {"before": 4, "first": 4, "change": -2, "unpriced": None, "unknown": None, "untimed": None}


def test_last_click_at_or_before_the_order_gets_the_credit(spark):
    orders = spark.createDataFrame([(name, who, None, when, None, 1, Decimal(1)) for name, who, when in [
        ("early", "c", at(1)), ("tie", "c", at(3, 10)), ("later", "c", at(9)), ("nobody", None, at(9)), ("untimed", "c", None)]], ORDERS)
    events = spark.createDataFrame([
        ("e1", "c", "s1", "google", at(3, 10)), ("e2", "c", "s2", None, at(3, 10)), (None, "c", "s3", "direct", at(3, 10)),
        ("e4", "c", "s4", "direct", at(9, 1)), ("e5", None, "s5", "direct", at(2))],
        "event_id string, customer_id string, session_id string, traffic_source string, event_timestamp timestamp_ntz")
    got = {r.order_id: r.session_id for r in order_reports.order_attribution(orders, events).collect()}
    assert got == {"early": None, "tie": "s2", "later": "s2", "nobody": None, "untimed": None}


def extract(spark, *rows):
    """An order extract as text, made up for these tests."""
    return spark.createDataFrame([(key, time, quantity, "2026-07-01T00:00:00") for key, time, quantity in rows],
                                 "order_id string, order_timestamp string, quantity string, updated_at string")


def test_extract_times_are_read_leniently_and_other_values_strictly(spark):
    wh = Warehouse(spark, fresh_folder(spark, "extract"), prefix="extract_")
    setup_warehouse(wh)
    rows = extract(spark, ("a", "2026-07-01T05:00:00+02:00", "1"), ("b", "2026-07-01T05:00:00Z", "1"), ("c", "unknown", "1"))
    expected = {"a": at(3), "b": at(5), "c": None}
    assert {r.order_id: r.order_timestamp for r in jobs.stage_orders_extract(wh, rows).collect()} == expected
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        jobs.stage_orders_extract(wh, extract(spark, ("d", "unknown", "many")))
    assert {r.order_id for r in wh.table("staging", "orders_clean").collect()} == set(expected)


def test_csv_export_keeps_line_breaks(spark):
    df = spark.createDataFrame([("a", "one\ntwo"), ("b", 'say "three", four')], "k string, v string")
    path = fresh_folder(spark, "line-breaks")
    files.export_csv(df, path)
    assert sorted(files.read_csv_export(spark, path, df.schema).collect()) == sorted(df.collect())


def test_empty_table_has_a_profile(spark):
    empty = spark.createDataFrame([], schemas.RAW_PRODUCTS)
    rows = audit.profile(empty, "raw_products").collect()
    assert {r.column_name for r in rows} == set(empty.columns)
    assert {(r.rows, r.nulls, r.distinct_values) for r in rows} == {(0, 0, 0)}
