"""Marts brought up to date from what changed in staging.

The marts remember which stored versions of staging they reflect. A refresh
compares these with the current versions key by key, computes the mart rows of
the changed keys, and compares them with the stored ones. Dimensions and the
order fact lie in parts by a hash of their key, and only parts with a changed
row are written; each mart changes in one step. The note of the staging versions
comes last, so a refresh that stopped is simply made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import conform
from tallyhouse.plans import jobs, marts, staging
from tallyhouse.session import fresh_folder
from tallyhouse.sources.parted import in_parts
from tallyhouse.sources.warehouse import Warehouse

#: Parts of a dimension.
DIMENSION_PARTS = 16
REPORT = "table_name string, row_key string, change string"


def compared(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose row differs: the ``key``, and its row ``before`` and ``after`` (NULL if there is none).

    Both tables have one row per key (NULL is a key) and the same columns. Text
    is compared exactly, and NULL equals NULL.
    """
    row = F.struct(*new.columns)
    sides = old.select(F.col(key), F.lit(False).alias("is_new"), row.alias("row")).union(new.select(F.col(key), F.lit(True), row))
    both = sides.groupBy(key).agg(F.max(F.when(~F.col("is_new"), F.col("row"))).alias("before"), F.max(F.when(F.col("is_new"), F.col("row"))).alias("after"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))


def differing(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Only the keys that ``compared`` finds. Hashes of 128 bits stand for the rows, so that unchanged ones aren't moved whole."""
    content = [F.col(c) for c in new.columns] + [F.col(c).isNull() for c in new.columns]  # a hash skips NULLs
    hashes = [F.xxhash64(F.lit(n), *content).alias(f"__hash{n}") for n in (1, 2)]
    rows = old.select(key, *hashes).union(new.select(key, *hashes))
    return rows.groupBy(*rows.columns).count().where("count = 1").select(key).distinct()


def _changed_keys(wh: Warehouse, table: str, key: str, earlier: dict[str, str]) -> DataFrame:
    """Keys of a staging table whose row is another than in the version that the marts reflect; lineage doesn't count."""
    columns = [c for c in wh.schema("staging", table).names if c not in ("ingestion_ts", "source_file", "updated_at")]
    old = wh.version("staging", table, earlier[table]) if table in earlier else wh.snapshot("staging", table).limit(0)
    return _stored(differing(old.select(*columns), wh.snapshot("staging", table).select(*columns), key))


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_folder(df.sparkSession, "mart-changes")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _only(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    return rows.join(keys.select(F.col(key).alias("__key")), F.col(key).eqNullSafe(F.col("__key")), how)


def _refresh(wh: Warehouse, table: str, key: str, keys: DataFrame, fresh: DataFrame, parts: int) -> DataFrame:
    """Bring the rows of ``keys`` in a mart in line with ``fresh``; returns what changed (see ``compared``)."""
    mart = in_parts(wh, table, key, parts)
    candidates = [r.part for r in keys.select(mart.part().alias("part")).distinct().collect()]
    changed = _stored(compared(_only(mart.read(candidates), keys, key), fresh, key))
    touched = [r.part for r in changed.select(mart.part().alias("part")).distinct().collect()]
    if touched:
        mart.replace(_only(mart.read(touched), changed, key, "left_anti").unionByName(changed.where("after is not null").select("after.*")), touched)
    return changed


def _refresh_days(wh: Warehouse, changed_orders: DataFrame) -> DataFrame:
    """Compute the days of changed orders anew from the stored fact."""
    dates = changed_orders.select(F.explode(F.array("before", "after")).alias("row")).where("row is not null").select("row.order_date").distinct()
    fresh = marts.sales_figures(_only(wh.table("mart", "fact_orders"), dates, "order_date"), "order_date")
    stored = wh.snapshot("mart", "fct_daily_sales")
    changed = _stored(compared(_only(stored, dates, "order_date"), conform(fresh, stored.schema), "order_date"))
    if not changed.isEmpty():
        merged = _only(stored, changed, "order_date", "left_anti").unionByName(changed.where("after is not null").select("after.*"))
        wh.reload(merged.orderBy(F.asc_nulls_last("order_date")).coalesce(1), "mart", "fct_daily_sales")
    return changed


def refresh_marts(wh: Warehouse) -> DataFrame:
    """Update the four marts from the changes in staging since they were last built or refreshed.

    Returns a row for each mart row that changed: ``table_name``, ``row_key``
    (NULL for a NULL key) and ``change`` (``inserted``, ``updated`` or
    ``deleted``). Marts that were never built are built in full first.
    """
    if not wh.exists("mart", "fct_daily_sales"):
        marts.build_marts(wh)
    earlier, current = wh.notes("mart", "fct_daily_sales"), staging.versions(wh)
    st = {table: wh.snapshot("staging", table) for table in staging.CLEANERS}
    keys = {table: _changed_keys(wh, table, key, earlier) for table, key in [
        ("customers_clean", "customer_id"), ("products_clean", "product_id"), ("orders_clean", "order_id"),
        ("payments_clean", "payment_id"), ("shipping_clean", "shipping_id")]}
    orders = _stored(jobs.touched_orders(st["orders_clean"], keys["orders_clean"], keys["payments_clean"], keys["shipping_clean"]).withColumnRenamed("__o", "order_id"))
    changes = {
        "dim_customers": ("customer_id", _refresh(wh, "dim_customers", "customer_id", keys["customers_clean"], marts.dim_customers(
            _only(st["customers_clean"], keys["customers_clean"], "customer_id")), DIMENSION_PARTS)),
        "dim_products": ("product_id", _refresh(wh, "dim_products", "product_id", keys["products_clean"], marts.dim_products(
            _only(st["products_clean"], keys["products_clean"], "product_id")), DIMENSION_PARTS)),
        "fact_orders": ("order_id", _refresh(wh, "fact_orders", "order_id", orders, marts.fact_orders(
            _only(st["orders_clean"], orders, "order_id"), st["payments_clean"], st["shipping_clean"]), jobs.FACT_PARTS)),
    }
    changes["fct_daily_sales"] = ("order_date", _refresh_days(wh, changes["fact_orders"][1]))
    wh.set_notes("mart", "fct_daily_sales", current)
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("updated")
    report = wh.spark.createDataFrame([], REPORT)
    for table, (key, changed) in changes.items():
        report = report.union(changed.select(F.lit(table), F.col(key).cast("string"), change))
    return report
