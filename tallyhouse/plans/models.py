"""Models learned from the warehouse with Spark ML.

- **customer segment**: a random forest predicts each customer's loyalty
  segment from features of their own orders (counts, revenue, units, prices,
  channels, statuses and dates);
- **payment failure**: gradient-boosted trees give the chance that a staged
  payment ends failed, from its method, amount, currency and time and the
  attributes of the order it pays;
- **reorder**: gradient-boosted trees give the chance that a customer orders
  again within 30 days, from their orders before that time;
- **daily revenue forecast**: a linear trend with a weekday profile, fitted to
  the daily sales history, forecasts the coming days.

Features are built with grouped aggregations (combined on the map side), and
training and scoring are Spark ML jobs, so both grow with the data. A
deterministic fifth of the rows (by a hash of the key) is held out of
training; the held-out score is logged and kept in ``meta.model_metrics``.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import gross_revenue
from tallyhouse.plans import marts, staging
from tallyhouse.plans.common import default_warehouse, run_clock
from tallyhouse.sources.tables import load_inputs

log = logging.getLogger(__name__)

GUEST_ACCOUNT = "C000000001"
SEGMENT_LABELS = ["bronze", "silver", "gold"]
HOLD_OUT_SHARE = 5  # one row in five is held out
SEED = 42
METRICS_SCHEMA = "model string, metric string, value double, rows bigint, measured_at timestamp_ntz"


def held_out(key: str, salt: str) -> F.Column:
    """A fixed fifth of the keys, by hash (the same on every run)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(HOLD_OUT_SHARE)) == 0


def record_metric(spark: SparkSession, model: str, metric: str, value: float, rows: int) -> None:
    """Log a held-out score and keep it in ``meta.model_metrics``."""
    log.info("%s held-out %s = %.4f over %d rows", model, metric, value, rows)
    wh = default_warehouse(spark)
    wh.create_layers_if_needed("meta")
    from pyspark.sql.types import _parse_datatype_string

    wh.create_table("meta", "model_metrics", _parse_datatype_string(METRICS_SCHEMA))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    wh.append(spark.createDataFrame([(model, metric, float(value), rows, now)], METRICS_SCHEMA),
              "meta", "model_metrics")


# ---- customer segment ------------------------------------------------------------

CUSTOMER_FEATURES = ["orders", "revenue", "avg_revenue", "units", "avg_price", "channels", "cancelled_share",
                     "completed_share", "active_days", "recency_days", "orders_per_month"]


def customer_features(fact: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row per ordering customer with features of their orders."""
    per = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.avg("gross_revenue"), F.lit(0)).cast("double").alias("avg_revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.avg("unit_price"), F.lit(0)).cast("double").alias("avg_price"),
        F.count_distinct("channel").cast("double").alias("channels"),
        F.avg((F.col("order_status") == "cancelled").cast("double")).alias("cancelled_share"),
        F.avg((F.col("order_status") == "completed").cast("double")).alias("completed_share"),
        F.min("order_timestamp").alias("first_at"),
        F.max("order_timestamp").alias("last_at"),
    )
    clock = F.lit(as_of).cast("timestamp_ntz")
    active = F.coalesce(F.date_diff("last_at", "first_at"), F.lit(0)).cast("double")
    return per.select(
        "customer_id", "orders", "revenue", "avg_revenue", "units", "avg_price", "channels",
        F.coalesce("cancelled_share", F.lit(0.0)).alias("cancelled_share"),
        F.coalesce("completed_share", F.lit(0.0)).alias("completed_share"),
        active.alias("active_days"),
        F.coalesce(F.date_diff(clock, "last_at"), F.lit(9999)).cast("double").alias("recency_days"),
        (F.col("orders") * 30.0 / (active + 30.0)).alias("orders_per_month"),
    )


def customer_segment_model(customers_clean: DataFrame, fact: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """(customer_id, customer_segment, predicted_segment, held_out) for every
    staged customer except the NULL key and the shared guest account."""
    people = customers_clean.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != GUEST_ACCOUNT)) \
        .select("customer_id", "customer_segment")
    feats = customer_features(fact, as_of)
    rows = people.join(feats, "customer_id", "left").na.fill(0.0, subset=CUSTOMER_FEATURES) \
        .withColumn("orders", F.col("orders").cast("double")) \
        .withColumn("held_out", held_out("customer_id", "segment"))
    label = F.array_position(F.array(*[F.lit(s) for s in SEGMENT_LABELS]), F.col("customer_segment")) - 1
    rows = rows.withColumn("label", label.cast("double"))
    train = rows.where(~F.col("held_out") & (F.col("label") >= 0))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=6, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=CUSTOMER_FEATURES, outputCol="features"), forest]).fit(train)
    scored = model.transform(rows)
    names = F.array(*[F.lit(s) for s in SEGMENT_LABELS])
    out = scored.select("customer_id", "customer_segment",
                        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_segment"),
                        "held_out")
    return out


def segment_accuracy(predictions: DataFrame) -> tuple[float, int]:
    """Held-out accuracy and the number of held-out rows with a known label."""
    test = predictions.where(F.col("held_out") & F.col("customer_segment").isin(SEGMENT_LABELS))
    row = test.agg(F.avg((F.col("customer_segment") == F.col("predicted_segment")).cast("double")),
                   F.count(F.lit(1))).first()
    return (row[0] or 0.0), row[1]


# ---- payment failure --------------------------------------------------------------

PAYMENT_NUMERIC = ["amount_paid_d", "pay_hour", "pay_dow", "order_quantity", "order_price", "order_revenue",
                   "orders_paid", "amount_gap"]
PAYMENT_TEXT = ["payment_method", "currency_norm", "order_channel"]


def payment_features(payments_clean: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """One row per staged payment with its own and its orders' attributes.

    Orders are reduced to one row per payment id first (several orders may
    point at one payment), so the join keeps one row per payment.
    """
    per_payment = orders_clean.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
        F.min_by("channel", "order_id").alias("order_channel"),
        F.sum("quantity").cast("double").alias("order_quantity"),
        F.max("unit_price").cast("double").alias("order_price"),
        F.sum(gross_revenue()).cast("double").alias("order_revenue"),
        F.count(F.lit(1)).cast("double").alias("orders_paid"),
    ).withColumnRenamed("payment_id", "__pid")
    joined = payments_clean.join(per_payment, F.col("payment_id") == F.col("__pid"), "left")
    return joined.select(
        "payment_id",
        (F.coalesce(F.col("payment_status") == "failed", F.lit(False))).alias("failed"),
        F.col("amount_paid").cast("double").alias("amount_paid_d"),
        F.coalesce(F.hour("payment_timestamp"), F.lit(-1)).cast("double").alias("pay_hour"),
        F.coalesce(F.dayofweek("payment_timestamp"), F.lit(0)).cast("double").alias("pay_dow"),
        F.coalesce("order_quantity", F.lit(0.0)).alias("order_quantity"),
        F.coalesce("order_price", F.lit(0.0)).alias("order_price"),
        F.coalesce("order_revenue", F.lit(0.0)).alias("order_revenue"),
        F.coalesce("orders_paid", F.lit(0.0)).alias("orders_paid"),
        (F.col("amount_paid").cast("double") - F.coalesce("order_revenue", F.lit(0.0))).alias("amount_gap"),
        F.coalesce("payment_method", F.lit("none")).alias("payment_method"),
        F.coalesce(F.lower(F.trim("currency")), F.lit("none")).alias("currency_norm"),
        F.coalesce("order_channel", F.lit("none")).alias("order_channel"),
    ).na.fill(0.0, subset=["amount_paid_d"])


def payment_failure_model(payments_clean: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """(payment_id, failed, failure_probability, held_out) for every staged payment."""
    rows = payment_features(payments_clean, orders_clean).withColumn("held_out", held_out("payment_id", "failure")) \
        .withColumn("label", F.col("failed").cast("double"))
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in PAYMENT_TEXT]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in PAYMENT_TEXT], outputCols=[c + "_oh" for c in PAYMENT_TEXT],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=PAYMENT_NUMERIC + [c + "_oh" for c in PAYMENT_TEXT], outputCol="features")
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=SEED)
    model = Pipeline(stages=[*indexers, encoder, assembler, trees]).fit(rows.where(~F.col("held_out")))
    scored = model.transform(rows)
    return scored.select("payment_id", "failed",
                         vector_to_array("probability")[1].alias("failure_probability"), "held_out")


def failure_auc(scored: DataFrame) -> tuple[float, int]:
    """Held-out ROC area and the number of held-out failures."""
    test = scored.where("held_out").select(F.col("failure_probability").alias("rawPrediction"),
                                           F.col("failed").cast("double").alias("label"))
    failures = test.where(F.col("label") == 1).count()
    if failures == 0 or failures == test.count():
        return float("nan"), failures
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    return auc, failures


# ---- reordering -------------------------------------------------------------------

REORDER_DAYS = 30


def reorder_model(orders: DataFrame, cutoff: _dt.datetime, days: int = REORDER_DAYS) -> DataFrame:
    """The chance that each customer orders again within ``days`` of the cutoff.

    ``orders`` are valued orders. One row for each customer with an order
    before the cutoff: ``customer_id``, ``ordered_again``,
    ``reorder_probability``, ``held_out``. Features come from orders before the
    cutoff alone; orders without a time count nowhere. If all customers to learn
    from did the same, everyone gets their smoothed share.
    """
    clock = F.lit(cutoff).cast("timestamp_ntz")
    known = orders.where(F.col("customer_id").isNotNull())
    later = known.where((F.col("order_timestamp") >= clock) & (F.col("order_timestamp") < clock + F.make_dt_interval(days=F.lit(days))))
    again = later.select("customer_id", F.lit(True).alias("ordered_again")).distinct()
    rows = customer_features(known.where(F.col("order_timestamp") < clock), cutoff).join(again, "customer_id", "left").select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in CUSTOMER_FEATURES],
        F.coalesce("ordered_again", F.lit(False)).alias("ordered_again"), held_out("customer_id", "reorder").alias("held_out"))
    train = rows.where(~F.col("held_out")).withColumn("label", F.col("ordered_again").cast("double"))
    total, returned = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if returned in (0, total):
        return rows.select("customer_id", "ordered_again", F.lit((returned + 1) / (total + 2)).alias("reorder_probability"), "held_out")
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, minInstancesPerNode=10, stepSize=0.1, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=CUSTOMER_FEATURES, outputCol="features"), trees]).fit(train)
    return model.transform(rows).select("customer_id", "ordered_again", vector_to_array("probability")[1].alias("reorder_probability"), "held_out")


def held_out_auc(scored: DataFrame, label: str, probability: str) -> tuple[float, int]:
    """ROC area over the held-out rows, and how many these are; NaN if they all have one label."""
    test = scored.where("held_out").select(F.col(probability).alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    rows, positive = test.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, rows):
        return float("nan"), rows
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC").evaluate(test), rows


# ---- daily revenue forecast -------------------------------------------------------

FORECAST_DAYS = 14


def _calendar_features(df: DataFrame, start: _dt.date) -> DataFrame:
    return df.withColumn("t", F.date_diff("order_date", F.lit(start)).cast("double")) \
        .withColumn("dow", F.dayofweek("order_date").cast("string"))


def daily_revenue_forecast(daily: DataFrame, as_of: _dt.datetime, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast revenue for the ``horizon`` days after the last full day before ``as_of``.

    History is daily sales of dated days before the run clock (future-dated
    orders are left out). Returns (forecast_date, predicted_revenue,
    trained_days). The history has one row per day, so its size is bounded
    by the calendar, not by the orders.
    """
    spark = daily.sparkSession
    end = as_of.date() - _dt.timedelta(days=1)
    history = daily.where(F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(end))) \
        .select("order_date", F.col("total_revenue").cast("double").alias("label")).where(F.col("label").isNotNull())
    first = history.agg(F.min("order_date")).first()[0]
    if first is None:
        return spark.createDataFrame([], "forecast_date date, predicted_revenue double, trained_days bigint")
    days = history.count()
    model = Pipeline(stages=[
        StringIndexer(inputCol="dow", outputCol="dow_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["dow_ix"], outputCols=["dow_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["t", "dow_oh"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(_calendar_features(history, first))
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(end), F.col("id").cast("int")).alias("order_date"))
    scored = model.transform(_calendar_features(future, first))
    return scored.select(F.col("order_date").alias("forecast_date"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue"),
                         F.lit(days).cast("bigint").alias("trained_days"))


def forecast_backtest(daily: DataFrame, as_of: _dt.datetime, horizon: int = FORECAST_DAYS) -> float:
    """Mean absolute percentage error of a forecast made ``horizon`` days earlier."""
    cut = as_of - _dt.timedelta(days=horizon)
    predicted = daily_revenue_forecast(daily.where(F.col("order_date") < F.lit(cut.date())), cut, horizon)
    actual = daily.select(F.col("order_date").alias("forecast_date"), F.col("total_revenue").cast("double").alias("a"))
    row = predicted.join(actual, "forecast_date").agg(
        F.avg(F.abs(F.col("predicted_revenue") - F.col("a")) / F.col("a"))).first()
    return row[0] if row and row[0] is not None else float("nan")


# ---- runners over a folder of stored input tables ---------------------------

def customer_segment_model_at(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score and store the segment model on ``folder``'s tables; logs held-out accuracy."""
    inputs = load_inputs(spark, folder)
    predictions = customer_segment_model(staging.clean_customers(inputs.raw_customers),
                                         marts.valued_orders_from(spark, folder), run_clock(spark))
    stored = default_warehouse(spark).publish_table(predictions, "customer_segment_predictions")
    accuracy, rows = segment_accuracy(stored)
    record_metric(spark, "customer_segment", "accuracy", accuracy, rows)
    return stored


def payment_failure_model_at(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score and store the failure model on ``folder``'s tables; logs held-out ROC area."""
    inputs = load_inputs(spark, folder)
    scored = payment_failure_model(staging.clean_payments(inputs.raw_payments),
                                   staging.clean_orders(inputs.source_orders))
    stored = default_warehouse(spark).publish_table(scored, "payment_failure_scores")
    auc, failures = failure_auc(stored)
    record_metric(spark, "payment_failure", "roc_auc", auc, failures)
    return stored


def reorder_model_at(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score and store the reorder model for the 30 days before the run clock; logs held-out ROC area."""
    cutoff = run_clock(spark) - _dt.timedelta(days=REORDER_DAYS)
    stored = default_warehouse(spark).publish_table(reorder_model(marts.valued_orders_from(spark, folder), cutoff), "reorder_scores")
    record_metric(spark, "reorder", "roc_auc", *held_out_auc(stored, "ordered_again", "reorder_probability"))
    return stored


def daily_revenue_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and store daily revenue from ``folder``'s orders; logs a back-test error."""
    # One row a day; stored, as fitting and back-testing read it many times.
    daily = default_warehouse(spark).publish_table(
        marts.daily_sales(marts.valued_orders_from(spark, folder)), "daily_revenue_history")
    as_of = run_clock(spark)
    forecast = daily_revenue_forecast(daily, as_of)
    record_metric(spark, "daily_revenue_forecast", "backtest_mape", forecast_backtest(daily, as_of), FORECAST_DAYS)
    return default_warehouse(spark).publish_table(forecast, "daily_revenue_forecast")
