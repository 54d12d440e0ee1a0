"""Marts: dimensions, the order fact and daily sales.

The fact has one row per staged order with net revenue and the attributes of
its payment (matched on ``payment_id``, not ``order_id``) and its shipment
(matched on ``shipping_id``). Daily sales count every order whatever its
order, payment or shipping status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import gross_revenue
from tallyhouse.operators.joins import attach
from tallyhouse.plans.common import default_warehouse
from tallyhouse.plans import staging
from tallyhouse.sources.tables import load_inputs
from tallyhouse.sources.warehouse import Warehouse

DIM_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country", "signup_date",
                        "customer_segment"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "cost_price", "sale_price",
                       "is_active"]
FACT_COLUMNS = ["order_id", "customer_id", "product_id", "order_timestamp", "order_date", "quantity",
                "unit_price", "discount_amount", "gross_revenue", "channel", "order_status",
                "payment_method", "payment_status", "carrier", "shipping_status", "shipped_date",
                "delivered_date"]


def dim_customers(customers_clean: DataFrame) -> DataFrame:
    """Current state of every staged customer, without lineage."""
    return customers_clean.select(*DIM_CUSTOMER_COLUMNS)


def dim_products(products_clean: DataFrame) -> DataFrame:
    """Current state of every staged product, inactive ones included."""
    return products_clean.select(*DIM_PRODUCT_COLUMNS)


def fact_orders(orders_clean: DataFrame, payments_clean: DataFrame, shipping_clean: DataFrame) -> DataFrame:
    """One row per staged order with net revenue, payment and shipment attributes."""
    orders = orders_clean.select(
        "order_id", "customer_id", "product_id", "order_timestamp", "order_date", "quantity",
        "unit_price", "discount_amount", "channel", "order_status", "payment_id", "shipping_id",
    )
    with_payment = attach(orders, payments_clean, "payment_id", ["payment_method", "payment_status"])
    with_shipment = attach(with_payment, shipping_clean, "shipping_id",
                           ["carrier", "shipping_status", "shipped_date", "delivered_date"])
    return with_shipment.withColumn("gross_revenue", gross_revenue()).select(*FACT_COLUMNS)


def valued_orders(orders_clean: DataFrame) -> DataFrame:
    """Staged orders with net revenue: the fact's order columns, without its joins.

    Payments and shipments never add or remove an order, so reports that need
    neither read this instead of the fact.
    """
    return orders_clean.withColumn("gross_revenue", gross_revenue()).select(
        *[c for c in FACT_COLUMNS if c in orders_clean.columns or c == "gross_revenue"])


def sales_figures(df: DataFrame, *keys: str) -> DataFrame:
    """Orders, revenue and average order value per group of ``keys``.

    ``total_orders`` counts distinct non-NULL order ids; ``total_revenue``
    sums non-NULL revenue (NULL if none); the average divides that sum by the
    number of non-NULL revenues, rounded half up to six places.

    The order fact holds one row per order id (staged orders are unique, and
    the payments and shipments they join are unique per key), so a plain count
    of order ids is their distinct count. It is combined on the map side per
    group, where a distinct count would shuffle every (group, order) pair.
    """
    return df.groupBy(*keys).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("gross_revenue").alias("total_revenue"),
        F.avg("gross_revenue").alias("avg_order_value"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """One row per order date (NULL date included), sorted by date, NULL last."""
    return sales_figures(fact, "order_date").orderBy(F.asc_nulls_last("order_date"))


def daily_sales_by_channel(fact: DataFrame) -> DataFrame:
    """Daily sales per (order_date, channel); channel compared as stored."""
    return sales_figures(fact, "order_date", "channel").select(
        "order_date", "channel", "total_orders", "total_revenue", "avg_order_value"
    )


# ---- publishing -----------------------------------------------------------------

def publish_daily_sales(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Rebuild ``mart.fct_daily_sales`` stored in date order, NULL last.

    The table has one row per day, so it is written as a single sorted file;
    its size is bounded by the number of days, not by the data.
    """
    return wh.publish_table(daily_sales(fact).coalesce(1), "fct_daily_sales")


def build_marts(wh: Warehouse) -> DataFrame:
    """Publish six staging views and rebuild the four mart tables from staging.

    Daily sales is built from the stored fact, and notes which versions of
    staging the marts reflect (see ``plans.changes``). Returns one row per published
    object: (object_name, kind, row_count).
    """
    rows = []
    built_from = staging.versions(wh)
    for table in staging.CLEANERS:
        view = "stg_" + table[: -len("_clean")]
        wh.publish_view(view, "staging", table)
        # A view shows its table; reuse the count of the table's last reload.
        known = wh.rows_written.get(("staging", table))
        rows.append((view, "view", known if known is not None else wh.table("mart", view).count()))
    st = {t: wh.table("staging", t) for t in staging.CLEANERS}
    tables = {
        "dim_customers": dim_customers(st["customers_clean"]),
        "dim_products": dim_products(st["products_clean"]),
        "fact_orders": fact_orders(st["orders_clean"], st["payments_clean"], st["shipping_clean"]),
    }
    # Independent rebuilds, submitted side by side.
    from concurrent.futures import ThreadPoolExecutor

    for name, df in tables.items():
        wh.declare("mart", name, df.schema)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: wh.reload(item[1], "mart", item[0]), tables.items()))
    for name in tables:
        rows.append((name, "table", wh.rows_written[("mart", name)]))
    publish_daily_sales(wh, wh.snapshot("mart", "fact_orders"))
    rows.append(("fct_daily_sales", "table", wh.rows_written[("mart", "fct_daily_sales")]))
    wh.set_notes("mart", "fct_daily_sales", built_from)
    return wh.spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")


# ---- runners over a folder of stored input tables ---------------------------

def fact_from(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact of the tables in ``folder`` (lazy, not published)."""
    inputs = load_inputs(spark, folder)
    return fact_orders(
        staging.clean_orders(inputs.source_orders),
        staging.clean_payments(inputs.raw_payments),
        staging.clean_shipping(inputs.raw_shipping),
    )


def valued_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with net revenue of the tables in ``folder``; reads the order table alone."""
    return valued_orders(staging.clean_orders(load_inputs(spark, folder).source_orders))


def dim_customers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``mart.dim_customers`` from the tables of ``folder``."""
    inputs = load_inputs(spark, folder)
    df = dim_customers(staging.clean_customers(inputs.raw_customers))
    return default_warehouse(spark).publish_table(df, "dim_customers")


def dim_products_at(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``mart.dim_products`` from the tables of ``folder``."""
    inputs = load_inputs(spark, folder)
    df = dim_products(staging.clean_products(inputs.raw_products))
    return default_warehouse(spark).publish_table(df, "dim_products")


def fact_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``mart.fact_orders`` from the tables of ``folder``."""
    return default_warehouse(spark).publish_table(fact_from(spark, folder), "fact_orders")


def daily_sales_at(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact and ``mart.fct_daily_sales`` from the tables of ``folder``."""
    wh = default_warehouse(spark)
    fact = wh.publish_table(fact_from(spark, folder), "fact_orders")
    return publish_daily_sales(wh, fact)


def daily_sales_by_channel_at(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per marketing channel from the tables of ``folder``."""
    return daily_sales_by_channel(valued_orders_from(spark, folder))


def build_marts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the tables of ``folder``, then publish views and marts."""
    wh = default_warehouse(spark)
    staging.rebuild_staging(wh, load_inputs(spark, folder))
    return build_marts(wh)
