"""What each order earned, which visit led to it, and what became of it.

The first two reports match an order with the state of another table at the time of the
order: the product's cost price then, and the customer's last click before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach
from tallyhouse.plans import history, marts, staging
from tallyhouse.sources.tables import load_inputs


def order_profit(orders: DataFrame, price_periods: DataFrame) -> DataFrame:
    """Net revenue of each order less its goods at the cost price of that time.

    ``orders`` are valued orders. An order from before the product's first
    period takes the first cost price. Cost and profit are NULL where the time,
    the product or its price is unknown. A product's periods travel as one
    short array, so an order meets one row however often prices change.
    """
    periods = price_periods.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "cost_price"))).alias("periods"))
    begun = F.filter("periods", lambda p: p["valid_from"] <= F.col("order_timestamp"))
    period = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("periods", F.lit(0)))
    priced = attach(orders, periods, "product_id", ["periods"]).withColumn(
        "cost_price", F.when(F.col("order_timestamp").isNotNull(), period["cost_price"]))
    goods_cost = F.col("quantity") * F.col("cost_price")
    return priced.select("order_id", "product_id", "order_date", "gross_revenue", "cost_price",
                         goods_cost.alias("goods_cost"), (F.col("gross_revenue") - goods_cost).alias("profit"))


def order_attribution(orders: DataFrame, events_clean: DataFrame) -> DataFrame:
    """Each order with the customer's last click event at or before it.

    Orders and events of a customer are merged by hour, so a busy account is
    spread over its hours; only the last event of each hour is carried on to
    later hours. Of events at the same time the greatest id counts. Orders
    without a customer or time have no touch and are spread by their row.
    """
    touch = F.struct("event_timestamp", "event_id", "session_id", "traffic_source")
    known = F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*orders.columns).cast("string"))
    clicks = events_clean.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        F.col("customer_id").alias("who"), F.col("event_timestamp").alias("at"), touch.alias("touch"))
    bought = orders.select(
        F.when(known, F.col("customer_id")).otherwise(spread).alias("who"), F.col("order_timestamp").alias("at"),
        F.struct("order_id", "gross_revenue").alias("order"))
    merged = bought.unionByName(clicks, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))

    until_now = Window.partitionBy("who", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_hour = merged.withColumn("touch", F.max("touch").over(until_now)).where(F.col("order").isNotNull())
    hours_before = Window.partitionBy("who").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = merged.where(F.col("hour").isNotNull()).groupBy("who", "hour").agg(F.max("touch").alias("last")).select(
        "who", "hour", F.max("last").over(hours_before).alias("earlier"))
    found = same_hour.join(earlier, ["who", "hour"], "left").withColumn("touch", F.coalesce("touch", "earlier"))
    return found.select("order.order_id", "order.gross_revenue", F.col("touch.event_timestamp").alias("touched_at"),
                        "touch.session_id", "touch.traffic_source")


def order_timeline(source_orders: DataFrame, raw_payments: DataFrame, raw_shipping: DataFrame) -> DataFrame:
    """Every status change of an order, its payment and its shipment, in the order they were recorded.

    All versions count, also those that staging drops; copies count once. The
    payment and shipment are those that the order's earliest version names. An
    entry that repeats the status before it, of the same source, is left out.
    Returns ``order_id``, ``position`` (from 1), ``recorded_at``, ``source`` and
    ``status``; at the same time, order comes before payment, and that before shipping.
    """
    known = source_orders.where(F.col("order_id").isNotNull())
    first = known.groupBy("order_id").agg(F.min_by(F.struct("payment_id", "shipping_id"), "updated_at").alias("first")).select("order_id", "first.*")

    def versions(df: DataFrame, key: str, at: str, status: str, place: int, source: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key, F.col(at).alias("recorded_at")).agg(F.first(status).alias("status")).select(
            key, "recorded_at", "status", F.lit(place).alias("place"), F.lit(source).alias("source"))

    columns = ["order_id", "recorded_at", "status", "place", "source"]
    entries = versions(known, "order_id", "updated_at", "order_status", 1, "order").select(*columns)
    entries = entries.union(first.join(versions(raw_payments, "payment_id", "ingestion_ts", "payment_status", 2, "payment"), "payment_id").select(*columns))
    entries = entries.union(first.join(versions(raw_shipping, "shipping_id", "ingestion_ts", "shipping_status", 3, "shipping"), "shipping_id").select(*columns))
    same_source = Window.partitionBy("order_id", "place").orderBy("recorded_at")
    changed = entries.withColumn("before", F.lag(F.struct("status")).over(same_source)).where(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    position = F.row_number().over(Window.partitionBy("order_id").orderBy("recorded_at", "place"))
    return changed.select("order_id", position.alias("position"), "recorded_at", "source", "status")


# ---- runners over a folder of stored input tables ---------------------------

def order_timeline_at(spark: SparkSession, folder: str) -> DataFrame:
    """What happened to each order of ``folder``, and when."""
    inputs = load_inputs(spark, folder)
    return order_timeline(inputs.source_orders, inputs.raw_payments, inputs.raw_shipping)


def order_profit_at(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of each staged order of ``folder``."""
    return order_profit(marts.valued_orders_from(spark, folder),
                        history.product_price_history(load_inputs(spark, folder).raw_products))


def order_attribution_at(spark: SparkSession, folder: str) -> DataFrame:
    """The last click before each staged order of ``folder``."""
    return order_attribution(marts.valued_orders_from(spark, folder),
                             staging.clean_web_events(load_inputs(spark, folder).raw_web_events))
