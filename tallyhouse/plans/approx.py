"""Dashboard figures from sketches instead of exact distinct counts and sorts.

- daily unique visitors: a HyperLogLog++ sketch per day
  (``approx_count_distinct``), merged across tasks, so no task ever holds a
  day's set of visitor ids;
- order value quantiles: a Greenwald-Khanna sketch per day
  (``percentile_approx``), whose answers are values of the day;
- most viewed products: view counts per product are combined on the map side
  (the catalog is small), then the top rows are taken with a bounded
  ``TakeOrderedAndProject``; the counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import utc_date
from tallyhouse.plans import marts, staging
from tallyhouse.sources.tables import load_inputs

# Relative standard deviation of the visitor sketch: 1% keeps every day well
# inside a 5% error band.
VISITOR_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of a day's orders.
QUANTILE_ACCURACY = 10_000
TOP_PRODUCTS = 20


def approx_daily_unique_visitors(raw_web_events: DataFrame, rsd: float = VISITOR_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers per event date (all raw rows)."""
    timed = raw_web_events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_visitors")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per order date: orders (exact), approximate median and 90th percentile."""
    valued = fact.where(F.col("order_date").isNotNull() & F.col("gross_revenue").isNotNull())
    q = F.percentile_approx("gross_revenue", [0.5, 0.9], accuracy)
    per_day = valued.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return per_day.select(
        "order_date", "orders",
        F.col("__q")[0].cast("decimal(24,2)").alias("median_revenue"),
        F.col("__q")[1].cast("decimal(24,2)").alias("p90_revenue"),
    )


def approx_top_viewed_products(events_clean: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` most viewed products with their view counts (ties by id)."""
    views = events_clean.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_views"))
    return counts.orderBy(F.desc("approx_views"), F.asc("product_id")).limit(k)


def approx_daily_unique_visitors_at(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated daily unique visitors of ``folder``'s raw click events."""
    return approx_daily_unique_visitors(load_inputs(spark, folder).raw_web_events)


def approx_order_value_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily order value quantiles of ``folder``'s orders."""
    return approx_order_value_quantiles(marts.valued_orders_from(spark, folder))


def approx_top_viewed_products_at(spark: SparkSession, folder: str) -> DataFrame:
    """The most viewed products of ``folder``'s click events."""
    return approx_top_viewed_products(staging.clean_web_events(load_inputs(spark, folder).raw_web_events))
