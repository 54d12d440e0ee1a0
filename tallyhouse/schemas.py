"""Declared schemas of the warehouse tables.

Every input is read under one of these schemas, never inferred. Each landed
feed has a business key and a keep policy: orders keep the first version of a
key (by ``updated_at``), every other feed keeps the last (by ``ingestion_ts``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINEAGE = (("ingestion_ts", TS), ("source_file", StringType()))

SOURCE_ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("order_timestamp", TS),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_amount", MONEY),
    ("payment_id", StringType()),
    ("shipping_id", StringType()),
    ("channel", StringType()),
    ("order_status", StringType()),
    ("updated_at", TS),
)

CUSTOMERS_FEED = _schema(
    ("customer_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("signup_date", DateType()),
    ("customer_segment", StringType()),
)

PRODUCTS_FEED = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("cost_price", MONEY),
    ("sale_price", MONEY),
    ("is_active", BooleanType()),
)

SHIPPING_FEED = _schema(
    ("shipping_id", StringType()),
    ("order_id", StringType()),
    ("shipped_date", DateType()),
    ("delivered_date", DateType()),
    ("carrier", StringType()),
    ("shipping_status", StringType()),
    ("warehouse_location", StringType()),
)

PAYMENTS_FEED = _schema(
    ("payment_id", StringType()),
    ("order_id", StringType()),
    ("payment_timestamp", TS),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
    ("amount_paid", MONEY),
    ("currency", StringType()),
)

WEB_EVENTS_FEED = _schema(
    ("event_id", StringType()),
    ("customer_id", StringType()),
    ("session_id", StringType()),
    ("event_type", StringType()),
    ("product_id", StringType()),
    ("event_timestamp", TS),
    ("page_url", StringType()),
    ("device_type", StringType()),
    ("traffic_source", StringType()),
)


def with_lineage(feed: StructType) -> StructType:
    return StructType(list(feed.fields) + [StructField(n, t, True) for n, t in LINEAGE])


RAW_CUSTOMERS = with_lineage(CUSTOMERS_FEED)
RAW_PRODUCTS = with_lineage(PRODUCTS_FEED)
RAW_SHIPPING = with_lineage(SHIPPING_FEED)
RAW_PAYMENTS = with_lineage(PAYMENTS_FEED)
RAW_WEB_EVENTS = with_lineage(WEB_EVENTS_FEED)

ORDERS_CLEAN = StructType(list(SOURCE_ORDERS.fields) + [StructField("order_date", DateType(), True)])

PIPELINE_RUNS = _schema(
    ("run_id", IntegerType()),
    ("pipeline_name", StringType()),
    ("status", StringType()),
    ("started_at", TS),
    ("finished_at", TS),
    ("message", StringType()),
)


@dataclass(frozen=True)
class Feed:
    """One input table: its stored name, schema, key and keep policy."""

    table: str  # file / table name of the landed rows
    raw_table: str  # name inside the raw (or source) layer
    staging_table: str  # name inside the staging layer
    schema: StructType  # full stored schema, lineage included
    business: StructType  # columns a landed file carries
    key: str
    order_col: str  # arrival order of the versions of one key
    keep: str  # "first" or "last"


ORDERS = Feed("source_orders", "orders", "orders_clean", SOURCE_ORDERS, SOURCE_ORDERS,
              "order_id", "updated_at", "first")
CUSTOMERS = Feed("raw_customers", "customers", "customers_clean", RAW_CUSTOMERS, CUSTOMERS_FEED,
                 "customer_id", "ingestion_ts", "last")
PRODUCTS = Feed("raw_products", "products", "products_clean", RAW_PRODUCTS, PRODUCTS_FEED,
                "product_id", "ingestion_ts", "last")
SHIPPING = Feed("raw_shipping", "shipping", "shipping_clean", RAW_SHIPPING, SHIPPING_FEED,
                "shipping_id", "ingestion_ts", "last")
PAYMENTS = Feed("raw_payments", "payments", "payments_clean", RAW_PAYMENTS, PAYMENTS_FEED,
                "payment_id", "ingestion_ts", "last")
WEB_EVENTS = Feed("raw_web_events", "web_events", "web_events_clean", RAW_WEB_EVENTS, WEB_EVENTS_FEED,
                  "event_id", "ingestion_ts", "last")

FEEDS = (ORDERS, CUSTOMERS, PRODUCTS, SHIPPING, PAYMENTS, WEB_EVENTS)
LANDED_FEEDS = (CUSTOMERS, PRODUCTS, SHIPPING, PAYMENTS, WEB_EVENTS)
FEED_BY_TABLE = {f.table: f for f in FEEDS}
