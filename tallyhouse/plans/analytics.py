"""Reports over staged click events and the order fact.

Click-stream reports read the deduplicated events; sales reports read the
order fact, which holds one row per order id. Reports that attach a dimension
first reduce the fact to one row per product or customer, so the join and the
final grouping move per-key totals rather than every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.values import gross_revenue, utc_date
from tallyhouse.operators.joins import attach
from tallyhouse.plans import marts, staging
from tallyhouse.sources.tables import load_inputs


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == value, F.lit(False))


def _ratio(num: str, den: str):
    return F.when(F.col(den) == 0, F.lit(None)).otherwise(F.col(num) / F.col(den)).cast("double")


def micros_between(start, end):
    """Microseconds from ``start`` to ``end`` (timestamps); NULL if either is."""
    return F.timestamp_diff("MICROSECOND", start, end)


# ---- click stream ---------------------------------------------------------------

def event_funnel_daily(events_clean: DataFrame) -> DataFrame:
    """Sessions per day that viewed, carted and purchased, with step rates.

    A session (NULL as one) belongs to the UTC date of its earliest timed event.
    """
    timed = events_clean.where(F.col("event_timestamp").isNotNull())
    per_session = timed.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_at"),
        F.max(_is("event_type", "page_view").cast("int")).alias("viewed"),
        F.max(_is("event_type", "add_to_cart").cast("int")).alias("carted"),
        F.max(_is("event_type", "purchase").cast("int")).alias("bought"),
    )
    daily = per_session.groupBy(utc_date("first_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed").cast("bigint").alias("view_sessions"),
        F.sum("carted").cast("bigint").alias("cart_sessions"),
        F.sum("bought").cast("bigint").alias("purchase_sessions"),
    )
    return daily.select(
        "event_date", "sessions", "view_sessions", "cart_sessions", "purchase_sessions",
        _ratio("cart_sessions", "view_sessions").alias("view_to_cart"),
        _ratio("purchase_sessions", "cart_sessions").alias("cart_to_purchase"),
    )


def product_conversion(events_clean: DataFrame) -> DataFrame:
    """Views, carts and purchases per product and the purchase share of views."""
    per_product = events_clean.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(_is("event_type", "page_view")).alias("views"),
        F.count_if(_is("event_type", "add_to_cart")).alias("carts"),
        F.count_if(_is("event_type", "purchase")).alias("purchases"),
    )
    return per_product.withColumn("purchase_rate", _ratio("purchases", "views"))


def traffic_by_source_device(events_clean: DataFrame) -> DataFrame:
    """Events, sessions and known visitors per day, traffic source and device."""
    timed = events_clean.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(
        utc_date("event_timestamp").alias("event_date"), "traffic_source", "device_type"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def web_sessions(events_clean: DataFrame) -> DataFrame:
    """One summary row per session (NULL as one session)."""
    per_session = events_clean.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("event_type", "page_view")).alias("page_views"),
        F.count_if(_is("event_type", "add_to_cart")).alias("add_to_carts"),
        F.count_if(_is("event_type", "purchase")).alias("purchases"),
    )
    return per_session.withColumn(
        "duration_seconds", (micros_between(F.col("started_at"), F.col("ended_at")) / F.lit(1_000_000.0))
    )


def late_event_report(raw_web_events: DataFrame) -> DataFrame:
    """Per event day: deduplicated events, those that arrived over 24 hours
    after they happened, and the worst delay in hours.

    An event's arrival is its earliest load; its time is that of its latest
    copy (the staged row).
    """
    per_event = raw_web_events.groupBy("event_id").agg(
        F.min("ingestion_ts").alias("arrived_at"),
        F.max_by("event_timestamp", "ingestion_ts").alias("happened_at"),
    ).where(F.col("happened_at").isNotNull())
    delay = micros_between(F.col("happened_at"), F.col("arrived_at"))
    return per_event.groupBy(utc_date("happened_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(24 * 3600 * 1_000_000)).alias("late_events"),
        (F.max(delay) / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )


# ---- order fact -----------------------------------------------------------------

def _per_key_totals(fact: DataFrame, key: str) -> DataFrame:
    """The fact reduced to one row per ``key`` (order ids are unique in it)."""
    return fact.groupBy(key).agg(
        F.count("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("gross_revenue").alias("revenue"),
    )


def revenue_by_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Products ordered, orders, units and revenue per product category.

    A fact row with a NULL or unknown product, or a product without a
    category, falls in the NULL category.
    """
    per_product = _per_key_totals(fact, "product_id")
    categories = products_dim.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("__pid"), "category")
    joined = per_product.join(categories, F.col("product_id") == F.col("__pid"), "left")
    return joined.groupBy("category").agg(
        F.count("product_id").alias("products_ordered"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(34,2)").alias("total_revenue"),
    )


def revenue_by_country(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Customers, orders and revenue per normalized customer country.

    Unknown or NULL customers fall in the NULL country, apart from 'UNKNOWN'.
    """
    per_customer = _per_key_totals(fact, "customer_id")
    countries = customers_dim.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("__cid"), "country")
    joined = attach(per_customer, countries, "customer_id", ["country"], right_key="__cid")
    return joined.groupBy("country").agg(
        F.count("customer_id").alias("customers"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(34,2)").alias("total_revenue"),
    )


def customer_order_summary(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Order count, revenue, first and last order time per ordering customer,
    with the customer's current segment (NULL for unknown customers)."""
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("gross_revenue").cast("decimal(34,2)").alias("total_revenue"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )
    segments = customers_dim.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("__cid"), "customer_segment")
    joined = attach(per_customer, segments, "customer_id", ["customer_segment"], right_key="__cid")
    return joined.select("customer_id", "customer_segment", "orders", "total_revenue",
                         "first_order_at", "last_order_at")


def payment_reconciliation(orders_clean: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Each staged order's net revenue against its payment's amount."""
    orders = orders_clean.select("order_id", "payment_id", gross_revenue().alias("gross_revenue"))
    payments = payments_clean.select(
        "payment_id", "amount_paid", F.lit(True).alias("__paid"))
    joined = attach(orders, payments, "payment_id", ["amount_paid", "__paid"])
    diff = F.col("amount_paid") - F.col("gross_revenue")
    return joined.select(
        "order_id", "payment_id", "gross_revenue", "amount_paid", diff.alias("difference"),
        F.when(F.col("__paid").isNull(), "missing_payment")
        .when(diff.isNull(), "unknown")
        .when(diff == 0, "match")
        .when(diff < 0, "underpaid")
        .otherwise("overpaid").alias("outcome"),
    )


def shipping_lead_times(orders_clean: DataFrame, shipping_clean: DataFrame) -> DataFrame:
    """Shipments and average lead times per carrier and warehouse."""
    orders = orders_clean.where(F.col("shipping_id").isNotNull()).select(
        F.col("shipping_id").alias("__sid"), "order_date")
    ships = shipping_clean.where(F.col("shipped_date").isNotNull() & F.col("shipping_id").isNotNull())
    pairs = orders.join(ships, F.col("__sid") == F.col("shipping_id"), "inner")
    to_ship = F.date_diff("shipped_date", "order_date")
    to_deliver = F.date_diff("delivered_date", "shipped_date")
    return pairs.groupBy("carrier", "warehouse_location").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(to_ship).alias("avg_days_to_ship"),
        F.avg(F.when(to_deliver >= 0, to_deliver)).alias("avg_days_to_deliver"),
        F.count_if(to_deliver < 0).alias("invalid_dates"),
    )


# ---- runners over a folder of stored input tables ---------------------------

def _events(spark: SparkSession, folder: str) -> DataFrame:
    return staging.clean_web_events(load_inputs(spark, folder).raw_web_events)


def event_funnel_daily_at(spark: SparkSession, folder: str) -> DataFrame:
    """Daily session funnel of ``folder``'s click events."""
    return event_funnel_daily(_events(spark, folder))


def product_conversion_at(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts and purchases per product of ``folder``'s click events."""
    return product_conversion(_events(spark, folder))


def traffic_by_source_device_at(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic by source and device of ``folder``'s click events."""
    return traffic_by_source_device(_events(spark, folder))


def web_sessions_at(spark: SparkSession, folder: str) -> DataFrame:
    """Session summaries of ``folder``'s click events."""
    return web_sessions(_events(spark, folder))


def late_event_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per event day of ``folder``'s click events."""
    return late_event_report(load_inputs(spark, folder).raw_web_events)


def revenue_by_category_at(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by product category of ``folder``'s orders."""
    inputs = load_inputs(spark, folder)
    dim = marts.dim_products(staging.clean_products(inputs.raw_products))
    return revenue_by_category(marts.valued_orders_from(spark, folder), dim)


def revenue_by_country_at(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by customer country of ``folder``'s orders."""
    inputs = load_inputs(spark, folder)
    dim = marts.dim_customers(staging.clean_customers(inputs.raw_customers))
    return revenue_by_country(marts.valued_orders_from(spark, folder), dim)


def customer_order_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order history of ``folder``'s orders."""
    inputs = load_inputs(spark, folder)
    dim = marts.dim_customers(staging.clean_customers(inputs.raw_customers))
    return customer_order_summary(marts.valued_orders_from(spark, folder), dim)


def payment_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue against payment amounts of ``folder``'s tables."""
    inputs = load_inputs(spark, folder)
    return payment_reconciliation(staging.clean_orders(inputs.source_orders),
                                  staging.clean_payments(inputs.raw_payments))


def shipping_lead_times_at(spark: SparkSession, folder: str) -> DataFrame:
    """Lead times per carrier and warehouse of ``folder``'s tables."""
    inputs = load_inputs(spark, folder)
    return shipping_lead_times(staging.clean_orders(inputs.source_orders),
                               staging.clean_shipping(inputs.raw_shipping))


# ---- customer cohorts and segments -------------------------------------------------

def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order month's customers who order in later months.

    One row per (cohort_month, month_offset) with ordering customers, the
    cohort's size and their ratio. The fact is first reduced to one row per
    (customer, month), so the per-customer window covers months, not orders.
    """
    active = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    by_customer = Window.partitionBy("customer_id")
    dated = active.withColumn("cohort_month", F.min("month").over(by_customer)) \
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = dated.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    size = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("customers").alias("cohort_customers"))
    return counts.join(size, "cohort_month").withColumn(
        "retention", (F.col("customers") / F.col("cohort_customers")).cast("double"))


def daily_sales_by_segment(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Daily orders, revenue and average order value per current customer segment.

    The fact is reduced to one row per (day, customer) before the segment is
    attached; unknown and NULL customers fall in the NULL segment.
    """
    per = fact.groupBy("order_date", "customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("gross_revenue").alias("revenue"),
        F.count("gross_revenue").alias("valued"),
    )
    segments = customers_dim.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("__cid"), "customer_segment")
    joined = attach(per, segments, "customer_id", ["customer_segment"], right_key="__cid")
    daily = joined.groupBy("order_date", "customer_segment").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast("decimal(34,2)").alias("total_revenue"),
        F.sum("valued").alias("__n"),
    )
    avg = F.when(F.col("__n") > 0, (F.col("total_revenue") / F.col("__n")).cast("decimal(28,6)"))
    return daily.select("order_date", "customer_segment", "total_orders", "total_revenue",
                        avg.alias("avg_order_value"))


def cohort_retention_at(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of ``folder``'s orders."""
    return cohort_retention(marts.valued_orders_from(spark, folder))


def daily_sales_by_segment_at(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per customer segment of ``folder``'s tables."""
    inputs = load_inputs(spark, folder)
    dim = marts.dim_customers(staging.clean_customers(inputs.raw_customers))
    return daily_sales_by_segment(marts.valued_orders_from(spark, folder), dim)


# ---- payments and open shipments ---------------------------------------------------

def refund_rate_by_method(payments_clean: DataFrame) -> DataFrame:
    """Per payment method and ISO week of the payment: payments, refunded and
    failed ones, and their shares (NULL method or time form their own groups)."""
    week = F.to_date(F.date_trunc("week", F.col("payment_timestamp")))
    per = payments_clean.groupBy("payment_method", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(_is("payment_status", "refunded")).alias("refunded"),
        F.count_if(_is("payment_status", "failed")).alias("failed"),
    )
    return per.withColumn("refund_rate", _ratio("refunded", "payments")) \
        .withColumn("failure_rate", _ratio("failed", "payments"))


def open_shipment_ages(shipping_clean: DataFrame, as_of) -> DataFrame:
    """Shipments whose latest status is still shipped or in_transit, with the
    days since shipping at the run clock, per carrier and warehouse."""
    open_rows = shipping_clean.where(F.col("shipping_status").isin("shipped", "in_transit")
                                     & F.col("shipped_date").isNotNull())
    days = F.date_diff(F.to_date(F.lit(as_of).cast("timestamp_ntz")), F.col("shipped_date"))
    return open_rows.groupBy("carrier", "warehouse_location").agg(
        F.count(F.lit(1)).alias("open_shipments"),
        F.avg(days).alias("avg_days_open"),
        F.max(days).alias("max_days_open"),
    )


def refund_rate_by_method_at(spark: SparkSession, folder: str) -> DataFrame:
    """Refund and failure shares per payment method and week of ``folder``'s payments."""
    return refund_rate_by_method(staging.clean_payments(load_inputs(spark, folder).raw_payments))


def open_shipment_ages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Open shipments and their ages at the run clock for ``folder``'s shipments."""
    from tallyhouse.plans.common import run_clock

    return open_shipment_ages(staging.clean_shipping(load_inputs(spark, folder).raw_shipping), run_clock(spark))
