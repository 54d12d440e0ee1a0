"""Reading the stored input tables under their declared schemas.

A folder of Parquet tables (``<folder>/<table>.parquet``) stands for the
source and raw layers. Reads apply the declared schema, so a column whose
stored type differs fails fast instead of being silently re-inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.session import prepare


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One stored table by name, with its declared schema when it has one."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    feed = schemas.FEED_BY_TABLE.get(table)
    reader = spark.read
    if feed is not None:
        reader = reader.schema(feed.schema)
    return reader.parquet(path)


@dataclass
class Inputs:
    """The six input tables of one warehouse load."""

    source_orders: DataFrame
    raw_customers: DataFrame
    raw_products: DataFrame
    raw_shipping: DataFrame
    raw_payments: DataFrame
    raw_web_events: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {f.table: getattr(self, f.table) for f in schemas.FEEDS}


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The six input tables stored under ``folder``."""
    prepare(spark)
    return Inputs(**{f.table: read_table(spark, folder, f.table) for f in schemas.FEEDS})
