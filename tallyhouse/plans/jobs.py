"""End-to-end jobs: daily load, mart build, full refresh, restart, replay, upsert.

These are plain Spark jobs calling the operators in a fixed order; every
table write is an atomic switch or a whole-batch append (see
``tallyhouse.sources.warehouse``), so a job that stops midway leaves each
table at its old or its new content. A refresh records each finished step in
``meta.refresh_steps``; rerunning it with the same run key resumes at the
first unfinished step.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.values import to_utc, utc_date
from tallyhouse.operators.dedupe import keep_version
from tallyhouse.plans import generate, marts, quality, staging
from tallyhouse.session import fresh_folder
from tallyhouse.sources.parted import PartedTable, in_parts
from tallyhouse.sources.tables import Inputs
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse

log = logging.getLogger(__name__)

STEPS_SCHEMA = "run_key string, step string, finished_at timestamp_ntz"


@dataclass
class Batch:
    """One landed batch: rows of a feed with its load time and file name."""

    feed: schemas.Feed
    rows: DataFrame
    load_time: _dt.datetime
    source_file: str


def warehouse_inputs(wh: Warehouse) -> Inputs:
    """The source table and the raw history as stored in the warehouse."""
    tables = {"source_orders": wh.table("source", "orders")}
    for feed in schemas.LANDED_FEEDS:
        tables[feed.table] = wh.table("raw", feed.raw_table)
    return Inputs(**tables)


def source_order_count(wh: Warehouse) -> int:
    """Rows of ``source.orders`` before staging; zero for an empty table."""
    n = wh.table("source", "orders").count()
    log.info("source.orders holds %d rows", n)
    return n


def load_and_stage(wh: Warehouse, batches: list[Batch], as_of: _dt.datetime,
                   ledger: "StepLedger | None" = None) -> DataFrame:
    """Daily load: count source orders, append the landed batches, rebuild
    all staging tables from the full history, and return the quality report.

    Violations are reported, never raised.
    """
    setup_warehouse(wh)
    source_order_count(wh)
    append_batches(wh, batches, ledger)
    inputs = warehouse_inputs(wh)
    todo = {name: df for name, df in staging.staged(inputs).items()
            if not (ledger and ledger.done(f"reload staging.{name}"))}
    # The reloads are independent jobs, submitted side by side. Each is recorded as
    # soon as it is done, so a rerun repeats only those that a stop interrupted.
    record = Lock()

    def finished(table: str) -> None:
        if ledger:
            with record:
                ledger.finish(f"reload staging.{table}")

    staging.reload_all(wh, todo, finished=finished)
    report = quality.quality_report(
        wh.snapshot("staging", "orders_clean"), wh.snapshot("staging", "shipping_clean"),
        wh.snapshot("staging", "payments_clean"), as_of)
    rows = report.collect()
    for r in rows:
        log.info("quality %s: %d", r.check_name, r.violations)
    return wh.spark.createDataFrame(rows, "check_name string, violations bigint")


def _append_step(b: Batch) -> str:
    return f"append raw.{b.feed.raw_table} {b.source_file} {b.load_time.isoformat()}"


def append_batches(wh: Warehouse, batches: list[Batch], ledger: "StepLedger | None" = None) -> None:
    """Append landed batches to their raw tables.

    Batches of one table are appended in order, one write at a time; the
    tables are served side by side. With a ledger, each append is recorded as
    soon as it is done, so a rerun skips it (records are written one at a time).
    """
    from concurrent.futures import ThreadPoolExecutor

    by_table: dict[str, list[Batch]] = {}
    for b in batches:
        if not (ledger and ledger.done(_append_step(b))):
            by_table.setdefault(b.feed.raw_table, []).append(b)
    record = Lock()

    def run(table_batches: list[Batch]) -> None:
        for b in table_batches:
            wh.append(b.rows, "raw", b.feed.raw_table, b.load_time, b.source_file)
            if ledger:
                with record:
                    ledger.finish(_append_step(b))

    with ThreadPoolExecutor(max_workers=max(1, len(by_table))) as pool:
        list(pool.map(run, by_table.values()))


class StepLedger:
    """Finished steps of one refresh run, kept in ``meta.refresh_steps``."""

    def __init__(self, wh: Warehouse, run_key: str):
        self.wh = wh
        self.run_key = run_key
        wh.create_layers_if_needed("meta")
        from pyspark.sql.types import _parse_datatype_string

        wh.create_table("meta", "refresh_steps", _parse_datatype_string(STEPS_SCHEMA))
        rows = wh.table("meta", "refresh_steps").where(F.col("run_key") == run_key).select("step").collect()
        self._done = {r.step for r in rows}

    def done(self, step: str) -> bool:
        return step in self._done

    def finish(self, *steps: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = self.wh.spark.createDataFrame([(self.run_key, step, now) for step in steps], STEPS_SCHEMA)
        self.wh.append(rows, "meta", "refresh_steps")
        self._done.update(steps)


def full_refresh(wh: Warehouse, batches: list[Batch], as_of: _dt.datetime, run_key: str | None = None,
                 stop_after: int | None = None) -> DataFrame:
    """Load and stage, build the marts, then run the ten constraint tests.

    Raises ``ConstraintTestsFailed`` (carrying the report) after publishing
    when a test fails; quality-report violations never fail the run. With a
    ``run_key``, finished steps are recorded and skipped on a rerun.
    ``stop_after`` ends the run after that many recorded steps, leaving the
    rest for a later rerun (used to split a long refresh); steps that run side
    by side at that moment still finish and are recorded.
    """
    ledger = StepLedger(wh, run_key) if run_key else None
    if ledger is not None and stop_after is not None:
        ledger = _StoppingLedger(ledger, stop_after)
    load_and_stage(wh, batches, as_of, ledger)
    if not (ledger and ledger.done("build marts")):
        marts.build_marts(wh)
        if ledger:
            ledger.finish("build marts")
    return quality.check_published(wh)


def stage_orders_extract(wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Replace the order table with a text extract and stage it.

    Order times are read leniently: an offset is converted to UTC, and an
    unreadable time is NULL, which loses no order. Any other value that doesn't
    fit its column fails the load before a table changes.
    """
    wh.replace(extract.withColumn("order_timestamp", to_utc("order_timestamp")), "source", "orders")
    return wh.reload(staging.clean_orders(wh.snapshot("source", "orders")), "staging", "orders_clean")


class RefreshStopped(RuntimeError):
    """The refresh ended early on request (``stop_after``)."""


class _StoppingLedger:
    def __init__(self, inner: StepLedger, limit: int):
        self.inner, self.limit, self.count = inner, limit, 0

    def done(self, step: str) -> bool:
        return self.inner.done(step)

    def finish(self, step: str) -> None:
        self.inner.finish(step)
        self.count += 1
        if self.count >= self.limit:
            raise RefreshStopped(f"stopped after {self.count} step(s)")


def staged_counts(wh: Warehouse) -> DataFrame:
    """Rows of every staging and mart table: (table_name, row_count)."""
    names = [("staging", t) for t in staging.CLEANERS] + [
        ("mart", t) for t in ("dim_customers", "dim_products", "fact_orders", "fct_daily_sales")]
    rows = [(t, wh.table(layer, t).count()) for layer, t in names]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---- replaying the load history ---------------------------------------------------

def _staged_deltas(df: DataFrame, feed: schemas.Feed, keeps) -> DataFrame:
    """Per load date, the change in the number of staged keys: (load_date, delta).

    A key's staged state only changes on dates when it gets a new version, so
    each key contributes its state changes, and a running sum over dates gives
    the staging size after any load. Keys are grouped first (map-side), so the
    per-key window covers one row per load date of the key.
    """
    dated = df.withColumn("__d", utc_date(feed.order_col))
    if feed.keep == "first":
        # The first version never changes once it has arrived.
        first = keep_version(dated, feed.key, feed.order_col, "first")
        ind = F.coalesce(keeps(), F.lit(False)) if keeps else F.lit(True)
        return first.select(F.col("__d").alias("load_date"), ind.cast("int").alias("delta"))
    if keeps is None:  # a key that has arrived stays staged
        return dated.groupBy(feed.key).agg(F.min("__d").alias("load_date")).select("load_date", F.lit(1).alias("delta"))
    staged = F.coalesce(keeps(), F.lit(False)).cast("int")
    state = dated.groupBy(feed.key, "__d").agg(F.max_by(staged, feed.order_col).alias("__s"))
    prev = F.lag("__s", 1, 0).over(Window.partitionBy(feed.key).orderBy("__d"))
    return state.select(F.col("__d").alias("load_date"), (F.col("__s") - prev).alias("delta"))


def replay_load_history(inputs: Inputs) -> DataFrame:
    """Staging sizes after each daily load: (load_date, table_name, row_count).

    Load dates are the UTC dates of the raw loads; step d sees every raw row
    loaded on or before d and the source orders written on or before d.
    """
    by_table = inputs.by_table()
    load_dates = None
    for feed in schemas.LANDED_FEEDS:
        d = by_table[feed.table].select(utc_date("ingestion_ts").alias("load_date")).distinct()
        load_dates = d if load_dates is None else load_dates.unionByName(d)
    load_dates = load_dates.distinct()
    filters = {
        "orders_clean": lambda: F.col("quantity") > 0,
        "payments_clean": lambda: F.col("amount_paid") >= 0,
    }
    parts = []
    for name, (src, _) in staging.CLEANERS.items():
        feed = schemas.FEED_BY_TABLE[src]
        deltas = _staged_deltas(by_table[src], feed, filters.get(name))
        if feed.keep == "first":
            deltas = deltas.where(F.col("delta") != 0)
        per_day = deltas.groupBy("load_date").agg(F.sum("delta").alias("delta"))
        parts.append(per_day.select(F.lit(name).alias("table_name"), "load_date", "delta",
                                    F.lit(False).alias("is_load")))
    # Load dates carry no change of their own; they mark where counts are read.
    allrows = load_dates.select(F.explode(F.array(*map(F.lit, staging.CLEANERS))).alias("table_name"), "load_date",
                                F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("is_load"))
    for p in parts:
        allrows = allrows.unionByName(p.withColumn("delta", F.col("delta").cast("bigint")))
    # One row per (table, date) at most: small, bounded by tables x days.
    running = Window.partitionBy("table_name").orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_date = allrows.groupBy("table_name", "load_date").agg(
        F.sum("delta").alias("delta"), F.max("is_load").alias("is_load"))
    counted = per_date.withColumn("row_count", F.sum("delta").over(running))
    return counted.where("is_load").select("load_date", "table_name", F.col("row_count").cast("bigint"))


# ---- upserting the order fact --------------------------------------------------

#: Parts of the stored order fact; a batch rewrites those that its orders fall in.
FACT_PARTS = 64


def touched_orders(orders_clean: DataFrame, new_orders: DataFrame, new_payments: DataFrame, new_shipping: DataFrame) -> DataFrame:
    """Ids (``__o``) of the orders that a landed batch may change: those with a
    new row, and those whose payment or shipment has a new version."""
    pay_ids = new_payments.where(F.col("payment_id").isNotNull()).select(F.col("payment_id").alias("__p")).distinct()
    ship_ids = new_shipping.where(F.col("shipping_id").isNotNull()).select(
        F.col("shipping_id").alias("__s")).distinct()
    via_pay = orders_clean.join(pay_ids, F.col("payment_id") == F.col("__p"), "left_semi").select(
        F.col("order_id").alias("__o"))
    via_ship = orders_clean.join(ship_ids, F.col("shipping_id") == F.col("__s"), "left_semi").select(
        F.col("order_id").alias("__o"))
    return new_orders.select(F.col("order_id").alias("__o")).unionByName(via_pay).unionByName(via_ship).distinct()


def upsert_fact(fact: DataFrame, orders_clean: DataFrame, payments_clean: DataFrame, shipping_clean: DataFrame,
                touched: DataFrame) -> DataFrame:
    """``fact`` with the touched orders (``__o``) recomputed from the staged tables.

    Touched orders that no longer survive staging are deleted; other fact rows
    stay as stored. Doing it again gives the same fact.
    """
    # Both sides hold one row per order id (NULL is one key like any other), so the null-safe match is not skewed.
    same = F.col("order_id").eqNullSafe(F.col("__o"))
    affected_orders = orders_clean.join(touched, same, "left_semi")
    recomputed = marts.fact_orders(affected_orders, payments_clean, shipping_clean)
    kept = fact.join(touched, same, "left_anti")
    return kept.select(*marts.FACT_COLUMNS).unionByName(recomputed.select(*marts.FACT_COLUMNS))


def parted_fact(wh: Warehouse) -> PartedTable:
    """``mart.fact_orders`` in parts by a hash of the order id. A fact that was published whole is cut into parts first."""
    return in_parts(wh, "fact_orders", "order_id", FACT_PARTS)


def upsert_stored_fact(wh: Warehouse, new_orders: DataFrame, new_payments: DataFrame,
                       new_shipping: DataFrame) -> DataFrame:
    """Merge a landed batch into ``mart.fact_orders``, using the current staging tables.

    Only the parts that hold touched orders are read and rewritten; readers see
    the fact before the batch or after it.
    """
    fact = parted_fact(wh)
    orders, payments, shipping = (wh.snapshot("staging", t) for t in ("orders_clean", "payments_clean", "shipping_clean"))
    path = fresh_folder(wh.spark, "touched-orders")
    touched_orders(orders, new_orders, new_payments, new_shipping).write.parquet(path)
    touched = wh.spark.read.schema("__o string").parquet(path)
    parts = [r.part for r in touched.select(F.col("__o").alias("order_id")).select(fact.part().alias("part")).distinct().collect()]
    if parts:
        fact.replace(upsert_fact(fact.read(parts), orders, payments, shipping, touched), parts)
    return fact.read()


# ---- runners over a folder of stored input tables ---------------------------

def replay_load_history_at(spark, folder: str) -> DataFrame:
    """Staging sizes after each load of ``folder``'s history, stored as
    ``meta.replay_counts``."""
    from tallyhouse.plans.common import default_warehouse
    from tallyhouse.sources.tables import load_inputs

    wh = default_warehouse(spark)
    return wh.publish_table(replay_load_history(load_inputs(spark, folder)), "replay_counts", layer="meta")


def warehouse_setup_at(spark, folder: str) -> DataFrame:
    """Declare the warehouse layers and tables with the columns of ``folder``'s tables."""
    from tallyhouse.plans.common import default_warehouse
    from tallyhouse.sources.tables import load_inputs

    inputs = load_inputs(spark, folder)
    return setup_warehouse(default_warehouse(spark), {t: df.schema for t, df in inputs.by_table().items()})


def reload_staging_table_at(spark, folder: str) -> DataFrame:
    """Truncate and reload ``staging.payments_clean`` with ``folder``'s staged payments."""
    from tallyhouse.plans.common import default_warehouse
    from tallyhouse.sources.tables import load_inputs

    wh = default_warehouse(spark)
    setup_warehouse(wh)
    return wh.reload(staging.clean_payments(load_inputs(spark, folder).raw_payments), "staging", "payments_clean")


# ---- refresh on generated feeds ------------------------------------------------

def generated_batches(spark, customers: int, products: int, orders: int, events: int, seed: int,
                      as_of: _dt.datetime) -> tuple[DataFrame, list[Batch]]:
    """Generated source orders and one landed batch per feed, loaded at ``as_of``."""
    cust = generate.gen_customers(spark, customers, seed, as_of)
    prod = generate.gen_products(spark, products, seed)
    ords = generate.gen_orders(cust, prod, orders, seed, as_of)
    day = as_of.strftime("%Y%m%d")
    batches = [
        Batch(schemas.CUSTOMERS, cust, as_of, f"customers_{day}.csv"),
        Batch(schemas.PRODUCTS, prod, as_of, f"products_{day}.csv"),
        Batch(schemas.SHIPPING, generate.gen_shipping(ords, seed), as_of, f"shipping_{day}.csv"),
        Batch(schemas.WEB_EVENTS, generate.gen_web_events(cust, prod, events, seed, as_of), as_of,
              f"web_events_{day}.jsonl"),
        Batch(schemas.PAYMENTS, generate.gen_payments(spark, orders, seed, as_of), as_of, "payments_api"),
    ]
    return ords, batches


def generate_and_refresh(wh: Warehouse, as_of: _dt.datetime, customers: int = 200, products: int = 50,
                         orders: int = 1000, events: int = 2000, seed: int = 42,
                         run_key: str | None = None) -> DataFrame:
    """The daily refresh on generated data: replace the source orders with a
    generated extract, land generated feeds, then load, stage, publish and test."""
    setup_warehouse(wh)
    ords, batches = generated_batches(wh.spark, customers, products, orders, events, seed, as_of)
    wh.replace(generate.as_written(ords), "source", "orders")
    return full_refresh(wh, batches, as_of, run_key=run_key)
