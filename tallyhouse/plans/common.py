"""Shared settings of the job runners."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from tallyhouse.session import prepare
from tallyhouse.sources.warehouse import Warehouse

# The run clock used when a session names none: midnight after the last day
# of the stored summer trading period (2026-06-01 to 2026-08-31).
DEFAULT_AS_OF = _dt.datetime(2026, 9, 1, 0, 0, 0)

AS_OF_CONF = "spark.tallyhouse.asOf"
WAREHOUSE_CONF = "spark.tallyhouse.warehouse"


def run_clock(spark: SparkSession) -> _dt.datetime:
    """The run's clock: the session's ``spark.tallyhouse.asOf``, else the default."""
    value = spark.conf.get(AS_OF_CONF, None)
    if value:
        return _dt.datetime.fromisoformat(value)
    return DEFAULT_AS_OF


def default_warehouse(spark: SparkSession) -> Warehouse:
    """The session's warehouse: ``spark.tallyhouse.warehouse``, else a
    ``tallyhouse`` folder inside ``spark.sql.warehouse.dir``."""
    prepare(spark)
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyhouse"
    return Warehouse(spark, root)
