"""Staging: one current row per business key, cleaned.

Each landed table keeps every version of every key ever loaded. Staging picks
one version per key by arrival order and only then filters, so a key whose
chosen version is invalid disappears even when another version was valid:

- orders keep the **first** version (smallest ``updated_at``), then only
  positive quantities, and gain ``order_date``;
- customers, products, shipping, payments and web events keep the **last**
  version (greatest ``ingestion_ts``); customers get a normalized country and
  payments keep only non-negative amounts.

The whole chosen row wins, NULLs included; all NULL keys form one group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.text import normalize_country
from tallyhouse.functions.values import utc_date
from tallyhouse.operators.dedupe import keep_version
from tallyhouse.sources.tables import Inputs, load_inputs
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.plans.common import default_warehouse


def _pick(df: DataFrame, feed: schemas.Feed) -> DataFrame:
    return keep_version(df, feed.key, feed.order_col, feed.keep)


def clean_orders(source_orders: DataFrame) -> DataFrame:
    """First version per order, then ``quantity > 0``; adds the UTC ``order_date``."""
    chosen = _pick(source_orders, schemas.ORDERS)
    return chosen.where(F.col("quantity") > 0).withColumn("order_date", utc_date("order_timestamp"))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Latest version per customer with the country normalized."""
    chosen = _pick(raw_customers, schemas.CUSTOMERS)
    return chosen.withColumn("country", normalize_country("country"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Latest version per product; inactive products and NULL prices stay."""
    return _pick(raw_products, schemas.PRODUCTS)


def clean_shipping(raw_shipping: DataFrame) -> DataFrame:
    """Latest status row per shipment; impossible dates stay for the checks."""
    return _pick(raw_shipping, schemas.SHIPPING)


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Latest version per payment, then only ``amount_paid >= 0``."""
    return _pick(raw_payments, schemas.PAYMENTS).where(F.col("amount_paid") >= 0)


def clean_web_events(raw_web_events: DataFrame) -> DataFrame:
    """Latest copy per event id; nothing else is filtered or changed."""
    return _pick(raw_web_events, schemas.WEB_EVENTS)


CLEANERS = {
    "orders_clean": ("source_orders", clean_orders),
    "customers_clean": ("raw_customers", clean_customers),
    "products_clean": ("raw_products", clean_products),
    "shipping_clean": ("raw_shipping", clean_shipping),
    "payments_clean": ("raw_payments", clean_payments),
    "web_events_clean": ("raw_web_events", clean_web_events),
}


def staged(inputs: Inputs) -> dict[str, DataFrame]:
    """All six staging results as lazy plans, by staging table name."""
    by_table = inputs.by_table()
    return {name: fn(by_table[src]) for name, (src, fn) in CLEANERS.items()}


def reload_staging(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Truncate and reload one staging table (declaring it when absent)."""
    wh.declare("staging", table, df.schema)
    return wh.reload(df, "staging", table)


def reload_all(wh: Warehouse, frames: dict[str, DataFrame], parallel: int = 6,
               finished: Callable[[str], None] = lambda table: None) -> None:
    """Reload several staging tables, submitting their independent jobs side by
    side (Spark schedules jobs from several threads concurrently). ``finished``
    is called with each table's name as soon as that table is reloaded."""
    from concurrent.futures import ThreadPoolExecutor

    def run(item: tuple[str, DataFrame]) -> None:
        wh.reload(item[1], "staging", item[0])
        finished(item[0])

    for name, df in frames.items():
        wh.declare("staging", name, df.schema)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(run, frames.items()))


def versions(wh: Warehouse) -> dict[str, str]:
    """The folder that holds the current version of each staging table."""
    return {table: wh.location("staging", table) for table in CLEANERS}


def rebuild_staging(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Reload all six staging tables from full history; one row per table
    (table_name, row_count) counted on the reloaded tables."""
    frames = staged(inputs)
    reload_all(wh, frames)
    counts = [(name, wh.rows_written[("staging", name)]) for name in frames]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---- runners over a folder of stored input tables ---------------------------

def _stage_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    inputs = load_inputs(spark, folder)
    src, fn = CLEANERS[table]
    return reload_staging(default_warehouse(spark), table, fn(inputs.by_table()[src]))


def clean_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the orders of ``folder`` into ``staging.orders_clean``."""
    return _stage_one(spark, folder, "orders_clean")


def clean_customers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the customers of ``folder`` into ``staging.customers_clean``."""
    return _stage_one(spark, folder, "customers_clean")


def clean_products_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the products of ``folder`` into ``staging.products_clean``."""
    return _stage_one(spark, folder, "products_clean")


def clean_shipping_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the shipments of ``folder`` into ``staging.shipping_clean``."""
    return _stage_one(spark, folder, "shipping_clean")


def clean_payments_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the payments of ``folder`` into ``staging.payments_clean``."""
    return _stage_one(spark, folder, "payments_clean")


def clean_web_events_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the click events of ``folder`` into ``staging.web_events_clean``."""
    return _stage_one(spark, folder, "web_events_clean")


def rebuild_staging_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all six staging tables from the tables of ``folder``."""
    return rebuild_staging(default_warehouse(spark), load_inputs(spark, folder))
