"""Erasing customers from every stored table of the warehouse.

Tables about customers (those with an ``email`` column) lose the rows of the
listed customers, all versions included. Other tables with a ``customer_id``
keep their rows, so orders and revenue stay, but the id becomes NULL. Raw
history and the source table are rewritten like staging and marts, so building
these again brings nobody back. Old versions that still hold the customers are
deleted as well, even if a reader is using them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.landing import FOLDERS, Manifest
from tallyhouse.sources.parted import PartedTable
from tallyhouse.sources.warehouse import LAYERS, Warehouse

log = logging.getLogger(__name__)

#: Up to so many ids are sent to every task, so that tables needn't be shuffled to find them.
SENT_IDS = 500_000

REPORT = "table_name string, deleted_rows bigint, cleared_rows bigint, rows_left bigint"


def tables_with_customers(wh: Warehouse) -> list[tuple[str, str]]:
    """Layer and name of every stored table that has a ``customer_id``; views that only show another table are left out."""
    found = []
    for layer in LAYERS:
        if wh.spark.catalog.databaseExists(wh.db(layer)):
            for table in sorted(t.name for t in wh.spark.catalog.listTables(wh.db(layer)) if not t.isTemporary):
                if (not wh.is_view(layer, table) or PartedTable.stored(wh, layer, table)) and "customer_id" in wh.schema(layer, table).names:
                    found.append((layer, table))
    return found


def sent(ids: DataFrame) -> DataFrame:
    """The distinct ids to erase, sent to every task if they are few."""
    ids = ids.where("customer_id is not null").select("customer_id").distinct()
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with their customer as ``__erased``, if it is in ``ids``."""
    return rows.join(ids.withColumnRenamed("customer_id", "__erased"), F.col("customer_id") == F.col("__erased"), "left")


def erase_from(wh: Warehouse, layer: str, table: str, ids: DataFrame) -> tuple[int, int, int]:
    """Erase the customers in ``ids`` from one table; returns rows deleted, cleared and left. A table without them isn't written."""
    rows, about_customers = wh.snapshot(layer, table), "email" in wh.schema(layer, table).names
    listed = marked(rows, ids)
    total, found = listed.agg(F.count("*"), F.count("__erased")).first()
    parted = PartedTable.stored(wh, layer, table)
    if found:
        if about_customers:
            changed = listed.where("__erased is null").drop("__erased")
        else:
            changed = listed.withColumn("customer_id", F.when(F.col("__erased").isNull(), F.col("customer_id"))).drop("__erased")
        parted.replace(changed) if parted else wh.reload(changed, layer, table)
    current = {folder.split("/")[0] for folder in parted.folders().values()} if parted else {wh.location(layer, table).rstrip("/").rsplit("/", 1)[-1]}
    if stay := wh.drop_old_versions(layer, table, current):
        log.warning("versions of earlier runs may still hold erased customers, delete them in the storage: %s", ", ".join(stay))
    return (found, 0, total - found) if about_customers else (0, found, total)


def erase_customers(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Erase every customer whose ``customer_id`` is in ``ids`` (exact text; NULLs are ignored).

    Returns ``table_name``, ``deleted_rows``, ``cleared_rows`` (ids that became
    NULL) and ``rows_left``, for each table that has customers. Doing it again
    changes nothing.
    """
    ids = sent(ids)
    manifest = Manifest(wh)
    for folder, (feed, _) in FOLDERS.items():
        manifest.loaded(folder, feed.raw_table)  # notes which files are in, as rewriting ends their folders
    report = []
    for layer, table in tables_with_customers(wh):
        name = f"{layer}_{table}" if layer in ("source", "raw") else table
        report.append((name, *erase_from(wh, layer, table, ids)))
    return wh.spark.createDataFrame(report, REPORT)
