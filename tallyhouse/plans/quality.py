"""Data-quality counts and constraint tests.

Two kinds of checks:

- the **quality report**: four counts over staging (repeated order ids,
  deliveries before shipment, orders after the run clock, negative payments)
  that are reported and never stop a run;
- the **constraint suite**: ten tests on the published models (not-null and
  unique keys, fact-to-dimension relationships); a failure fails the run after
  publishing, and nothing is rolled back.

Every count is a grouped aggregation, so hot keys are combined on the map
side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import orphan_counts, orphan_rows
from tallyhouse.plans import marts, staging
from tallyhouse.plans.common import run_clock
from tallyhouse.sources.tables import Inputs, load_inputs

log = logging.getLogger(__name__)

# The tested models: (model, key column).
KEY_TESTS = [
    ("stg_orders", "order_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("fact_orders", "order_id"),
]
# Fact columns that must find their dimension row: (column, dimension, field).
RELATIONSHIPS = [
    ("customer_id", "dim_customers", "customer_id"),
    ("product_id", "dim_products", "product_id"),
]

#: The meta table that holds the latest report of the constraint tests.
RESULTS = "constraint_results"


class ConstraintTestsFailed(RuntimeError):
    """Raised after publishing when a constraint test fails; carries the report."""

    def __init__(self, report: DataFrame, failed: list[tuple]):
        self.report = report
        self.failed = failed
        names = ", ".join(f"{m}.{c} {t}={n}" for m, c, t, n in failed)
        super().__init__(f"{len(failed)} constraint test(s) failed: {names}")


# ---- counting checks ------------------------------------------------------------

def repeated_keys(df: DataFrame, key: str, include_null: bool = True) -> DataFrame:
    """One row ``(violations)``: distinct key values on two or more rows.

    With ``include_null`` the NULL key counts as one value; otherwise it is
    ignored. Counts keys, not rows.
    """
    rows = df if include_null else df.where(F.col(key).isNotNull())
    per_key = rows.groupBy(key).count()
    return per_key.agg(F.count_if(F.col("count") > 1).cast("bigint").alias("violations"))


def count_where(df: DataFrame, condition) -> DataFrame:
    """One row ``(violations)``: rows meeting ``condition`` (NULL is not met)."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).cast("bigint").alias("violations"))


def _scoped(**scopes: DataFrame) -> DataFrame:
    parts = [df.select(F.lit(name).alias("scope"), "violations") for name, df in scopes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ship_date_violation():
    return F.col("delivered_date") < F.col("shipped_date")


def duplicate_orders(source_orders: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Repeated order ids in the source table and in staging (NULL counts)."""
    return _scoped(source=repeated_keys(source_orders, "order_id"),
                   staging=repeated_keys(orders_clean, "order_id"))


def invalid_ship_dates(raw_shipping: DataFrame, shipping_clean: DataFrame) -> DataFrame:
    """Shipments delivered strictly before they shipped, in raw and staging."""
    return _scoped(raw=count_where(raw_shipping, ship_date_violation()),
                   staging=count_where(shipping_clean, ship_date_violation()))


def future_orders(orders_clean: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Staged orders timed strictly after the run clock."""
    return count_where(orders_clean, F.col("order_timestamp") > F.lit(as_of).cast("timestamp_ntz"))


def negative_payments(raw_payments: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Payments with a negative amount, in raw and staging."""
    return _scoped(raw=count_where(raw_payments, F.col("amount_paid") < 0),
                   staging=count_where(payments_clean, F.col("amount_paid") < 0))


def quality_report(orders_clean: DataFrame, shipping_clean: DataFrame, payments_clean: DataFrame,
                   as_of: _dt.datetime) -> DataFrame:
    """The four staging checks by name: (check_name, violations)."""
    parts = [
        ("duplicate_orders", repeated_keys(orders_clean, "order_id")),
        ("invalid_ship_dates", count_where(shipping_clean, ship_date_violation())),
        ("future_orders", future_orders(orders_clean, as_of)),
        ("negative_payments", count_where(payments_clean, F.col("amount_paid") < 0)),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


# ---- constraint tests -----------------------------------------------------------

def key_tests(df: DataFrame, model: str, column: str) -> DataFrame:
    """Not-null and unique failures of one key in a single grouped pass:
    (model, column_name, nulls, repeated)."""
    per_value = df.groupBy(column).count()
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(F.col(column).isNotNull() & (F.col("count") > 1)).cast("bigint").alias("repeated"),
    ).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "nulls", "repeated")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _models(models: dict[str, DataFrame]) -> DataFrame:
    return _union([key_tests(models[m], m, c) for m, c in KEY_TESTS])


def not_null(df: DataFrame, column: str) -> DataFrame:
    """One row ``(failures)``: rows whose ``column`` is NULL."""
    return count_where(df, F.col(column).isNull()).withColumnRenamed("violations", "failures")


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row ``(failures)``: non-NULL values of ``column`` on two or more rows."""
    return repeated_keys(df, column, include_null=False).withColumnRenamed("violations", "failures")


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row ``(failures)``: child rows whose non-NULL ``column`` has no parent ``field``."""
    return orphan_counts(child, column, parent, field)


def not_null_test(models: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL key: (model, column_name, failures)."""
    return _models(models).select("model", "column_name", F.col("nulls").alias("failures"))


def unique_test(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL key values: (model, column_name, failures)."""
    return _models(models).select("model", "column_name", F.col("repeated").alias("failures"))


def relationship_test(models: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose customer or product is missing from its dimension."""
    parts = [
        orphan_counts(models["fact_orders"], col, models[dim], field).select(
            F.lit("fact_orders").alias("model"), F.lit(col).alias("column_name"), "failures")
        for col, dim, field in RELATIONSHIPS
    ]
    return _union(parts)


def orphan_fact_rows(models: dict[str, DataFrame]) -> DataFrame:
    """The fact rows behind the relationship failures: (order_id, column_name, value)."""
    parts = [
        orphan_rows(models["fact_orders"], col, models[dim], field).select(
            "order_id", F.lit(col).alias("column_name"), F.col(col).alias("value"))
        for col, dim, field in RELATIONSHIPS
    ]
    return _union(parts)


def constraint_suite(models: dict[str, DataFrame]) -> DataFrame:
    """The ten tests: (model, column_name, test, failures, passed)."""
    tests = F.map_from_arrays(F.array(F.lit("not_null"), F.lit("unique")), F.array("nulls", "repeated"))
    rows = _union([
        _models(models).select("model", "column_name", F.explode(tests).alias("test", "failures")),
        relationship_test(models).select("model", "column_name", F.lit("relationships").alias("test"), "failures"),
    ])
    return rows.withColumn("passed", F.col("failures") == 0)


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``ConstraintTestsFailed`` when any test of the report failed."""
    failed = [(r.model, r.column_name, r.test, r.failures)
              for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise ConstraintTestsFailed(report, failed)
    return report


def check_published(wh) -> DataFrame:
    """Run the ten tests on the published models and end in an error if any fails.

    The report is stored as ``meta.constraint_results`` first, so it can be
    read after the error. Nothing published is rolled back.
    """
    rows = constraint_suite(published_models(wh)).collect()
    report = wh.spark.createDataFrame(rows, "model string, column_name string, test string, failures bigint, passed boolean")
    wh.create_layers_if_needed("meta")
    wh.create_table("meta", RESULTS, report.schema)
    wh.replace(report, "meta", RESULTS)
    return enforce(report)


def models_from(inputs: Inputs) -> dict[str, DataFrame]:
    """The tested models computed (lazily) from the input tables."""
    st = staging.staged(inputs)
    return {
        "stg_orders": st["orders_clean"],
        "stg_customers": st["customers_clean"],
        "stg_products": st["products_clean"],
        "fact_orders": marts.fact_orders(st["orders_clean"], st["payments_clean"], st["shipping_clean"]),
        "dim_customers": marts.dim_customers(st["customers_clean"]),
        "dim_products": marts.dim_products(st["products_clean"]),
    }


# ---- runners over a folder of stored input tables ---------------------------

def orders_source_count_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the source order table, repeats and NULL keys included."""
    return load_inputs(spark, folder).source_orders.agg(F.count(F.lit(1)).alias("orders_rows"))


def duplicate_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated order ids of ``folder``'s source table and staged orders."""
    inp = load_inputs(spark, folder)
    return duplicate_orders(inp.source_orders, staging.clean_orders(inp.source_orders))


def invalid_ship_dates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries before shipment in ``folder``'s raw and staged shipments."""
    inp = load_inputs(spark, folder)
    return invalid_ship_dates(inp.raw_shipping, staging.clean_shipping(inp.raw_shipping))


def future_orders_at(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders of ``folder`` timed after the run clock."""
    inp = load_inputs(spark, folder)
    return future_orders(staging.clean_orders(inp.source_orders), run_clock(spark))


def negative_payments_at(spark: SparkSession, folder: str) -> DataFrame:
    """Negative amounts in ``folder``'s raw and staged payments."""
    inp = load_inputs(spark, folder)
    return negative_payments(inp.raw_payments, staging.clean_payments(inp.raw_payments))


def quality_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """The four staging checks of ``folder``'s tables."""
    inp = load_inputs(spark, folder)
    return quality_report(staging.clean_orders(inp.source_orders), staging.clean_shipping(inp.raw_shipping),
                          staging.clean_payments(inp.raw_payments), run_clock(spark))


def not_null_test_at(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys in the tested models of ``folder``'s tables."""
    return not_null_test(models_from(load_inputs(spark, folder)))


def unique_test_at(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-NULL keys in the tested models of ``folder``'s tables."""
    return unique_test(models_from(load_inputs(spark, folder)))


def relationship_test_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of ``folder``'s tables missing their customer or product."""
    return relationship_test(models_from(load_inputs(spark, folder)))


def orphan_fact_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows behind the relationship failures of ``folder``'s tables."""
    return orphan_fact_rows(models_from(load_inputs(spark, folder)))


def constraint_suite_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and publish the tables of ``folder``, then test what is published.

    Returns the stored report, whether or not a failed test ended the job.
    """
    from tallyhouse.plans.common import default_warehouse

    wh = default_warehouse(spark)
    staging.rebuild_staging(wh, load_inputs(spark, folder))
    marts.build_marts(wh)
    try:
        check_published(wh)
    except ConstraintTestsFailed as failed:
        log.warning("%s", failed)
    return wh.snapshot("meta", RESULTS)


def published_models(wh) -> dict[str, DataFrame]:
    """The tested models as published in a warehouse (pinned versions)."""
    return {
        "stg_orders": wh.snapshot("staging", "orders_clean"),
        "stg_customers": wh.snapshot("staging", "customers_clean"),
        "stg_products": wh.snapshot("staging", "products_clean"),
        "fact_orders": wh.snapshot("mart", "fact_orders"),
        "dim_customers": wh.snapshot("mart", "dim_customers"),
        "dim_products": wh.snapshot("mart", "dim_products"),
    }
