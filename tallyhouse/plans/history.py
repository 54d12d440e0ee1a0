"""Change histories of customers and product prices from raw loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_country
from tallyhouse.operators.history import merge_versions, versions
from tallyhouse.plans.common import default_warehouse
from tallyhouse.sources.tables import load_inputs

CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "country", "signup_date", "customer_segment"]
PRICE_COLUMNS = ["sale_price", "cost_price", "is_active"]


def _normalized(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.withColumn("country", normalize_country("country"))


def _flag_current(df: DataFrame) -> DataFrame:
    return df.withColumn("is_current", F.col("valid_to").isNull())


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Dated versions of every customer (country normalized), current flagged."""
    return _flag_current(versions(_normalized(raw_customers), "customer_id", "ingestion_ts", CUSTOMER_COLUMNS))


def merge_customer_history(history: DataFrame, new_loads: DataFrame) -> DataFrame:
    """Merge later raw customer loads into a stored history."""
    merged = merge_versions(history.drop("is_current"), _normalized(new_loads), "customer_id",
                            "ingestion_ts", CUSTOMER_COLUMNS)
    return _flag_current(merged)


def product_price_history(raw_products: DataFrame) -> DataFrame:
    """Periods of unchanged sale price, cost price and active flag per product."""
    return versions(raw_products, "product_id", "ingestion_ts", PRICE_COLUMNS)


def customer_history_at(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer history of ``folder`` from all loads and store it
    as ``mart.customer_history`` (see ``refresh_customer_history`` for the
    daily merge)."""
    raw = load_inputs(spark, folder).raw_customers
    wh = default_warehouse(spark)
    return wh.publish_table(customer_history(raw), "customer_history")


def refresh_customer_history(wh, new_loads: DataFrame) -> DataFrame:
    """Daily maintenance of ``mart.customer_history``: merge the loads newer
    than the stored history into it, by customer and version, and store the
    result in one switch. Builds the table when it does not exist yet."""
    if wh.exists("mart", "customer_history"):
        stored = wh.snapshot("mart", "customer_history")
        merged = merge_customer_history(stored, new_loads)
    else:
        merged = customer_history(new_loads)
    return wh.publish_table(merged, "customer_history")


def product_price_history_at(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods of ``folder``'s products."""
    return product_price_history(load_inputs(spark, folder).raw_products)
