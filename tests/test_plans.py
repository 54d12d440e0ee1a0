"""Physical plans: hot keys are trimmed before shuffles, filters and columns
reach the scan, and no operator runs Python per row or pairs all rows."""

from __future__ import annotations

from tallyhouse.operators.dedupe import keep_version
from tallyhouse.plans import analytics, approx, marts, order_reports, quality
from tallyhouse.sources.tables import load_inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_trims_each_key_before_the_shuffle(spark, sf0001):
    raw = load_inputs(spark, sf0001).raw_web_events
    text = plan_text(keep_version(raw, "event_id", "ingestion_ts", "last"))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial_at = text.index("Partial")
    exchange_at = text.index("Exchange")
    # The tree prints top-down: the partial limit sits below (after) the exchange.
    assert partial_at > exchange_at


def test_fact_scan_reads_only_needed_payment_columns(spark, sf0001):
    fact = marts.fact_from(spark, sf0001)
    text = plan_text(fact)
    scans = [ln for ln in text.splitlines() if "raw_payments" in ln and "ReadSchema" in ln]
    assert scans
    assert all("currency" not in ln and "order_id" not in ln for ln in scans)


def test_reports_on_orders_read_neither_payments_nor_shipments(spark, sf0001):
    for report in (
        marts.daily_sales_by_channel_at, approx.approx_order_value_quantiles_at, analytics.revenue_by_category_at,
        analytics.revenue_by_country_at, analytics.customer_order_summary_at, analytics.cohort_retention_at,
        analytics.daily_sales_by_segment_at, order_reports.order_profit_at, order_reports.order_attribution_at,
    ):
        text = plan_text(report(spark, sf0001))
        assert "raw_payments" not in text and "raw_shipping" not in text


def test_no_python_udf_or_cartesian_product(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    frames = [
        marts.daily_sales(marts.fact_from(spark, sf0001)),
        quality.constraint_suite(quality.models_from(inputs)),
        analytics.web_sessions(analytics._events(spark, sf0001)),
        analytics.revenue_by_country_at(spark, sf0001),
    ]
    for df in frames:
        text = plan_text(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text


def test_load_time_filters_reach_the_scan(spark, sf0001):
    import datetime as dt

    from pyspark.sql import functions as F

    raw = load_inputs(spark, sf0001).raw_payments
    df = raw.where(F.col("ingestion_ts") >= F.lit(dt.datetime(2026, 8, 1))).select("payment_id", "amount_paid")
    scan = [ln for ln in plan_text(df).splitlines() if "raw_payments" in ln]
    assert scan and "PushedFilters: [IsNotNull(ingestion_ts), GreaterThanOrEqual(ingestion_ts" in scan[0]
    assert "ReadSchema: struct<payment_id:string,amount_paid:decimal(12,2),ingestion_ts:timestamp_ntz>" in scan[0]
