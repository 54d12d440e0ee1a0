"""Click-stream and sales reports against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from tallyhouse.plans import analytics

RUNNERS = {
    "event_funnel_daily": analytics.event_funnel_daily_at,
    "product_conversion": analytics.product_conversion_at,
    "traffic_by_source_device": analytics.traffic_by_source_device_at,
    "web_sessions": analytics.web_sessions_at,
    "late_event_report": analytics.late_event_report_at,
    "revenue_by_category": analytics.revenue_by_category_at,
    "revenue_by_country": analytics.revenue_by_country_at,
    "customer_order_summary": analytics.customer_order_summary_at,
    "payment_reconciliation": analytics.payment_reconciliation_at,
    "shipping_lead_times": analytics.shipping_lead_times_at,
    "cohort_retention": analytics.cohort_retention_at,
    "daily_sales_by_segment": analytics.daily_sales_by_segment_at,
    "refund_rate_by_method": analytics.refund_rate_by_method_at,
    "open_shipment_ages": analytics.open_shipment_ages_at,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(RUNNERS[name](spark, path), path, name)


def test_report_schemas(spark, sf0001):
    df = analytics.web_sessions_at(spark, sf0001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "timestamp_ntz", "timestamp_ntz", "bigint", "bigint", "bigint", "bigint", "double"]
    df = analytics.payment_reconciliation_at(spark, sf0001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "decimal(24,2)", "decimal(12,2)", "decimal(25,2)", "string"]
