"""Customer version history kept current from a stream of customer loads.

Loads and versions are stored in parts by a hash of the customer. New loads (one
row per customer and load time) are added to the parts of their customers, and
the versions of these parts are computed anew from all of their loads. So the
result doesn't depend on the order in which loads arrive, loads applied again
after a restart change nothing, and other parts are neither read nor written.

A micro-batch usually has customers of every part. The stream therefore logs its
batches and applies many of them at once (see ``batch_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tallyhouse import schemas
from tallyhouse.plans.history import customer_history
from tallyhouse.sources.parted import PartedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import upserts
from tallyhouse.streaming.batch_log import BatchLog

LOG_TABLE = "stream_customer_history_log"
LOADS_TABLE = "stream_customer_loads"
HISTORY_TABLE = "stream_customer_history"
HISTORY_SCHEMA = ("customer_id string, first_name string, last_name string, email string, country string, "
                  "signup_date date, customer_segment string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                  "is_current boolean")
#: Parts of the stored loads and of the history.
PARTS = 32


def stored_history(wh: Warehouse) -> tuple[PartedTable, PartedTable]:
    """The loads and the versions, with each customer in parts of the same name."""
    by_customer = f"pmod(xxhash64(customer_id), {PARTS})"
    return (PartedTable(wh, LOADS_TABLE, schemas.RAW_CUSTOMERS, by_customer, layer="staging"),
            PartedTable(wh, HISTORY_TABLE, _parse_datatype_string(HISTORY_SCHEMA), by_customer))


def apply_loads(wh: Warehouse, batch: DataFrame) -> list[str]:
    """Take in a batch of customer loads (copies merged, NULL customers left out); returns the parts that it changed."""
    loads, history = stored_history(wh)
    new = batch.select(*schemas.RAW_CUSTOMERS.names).where(F.col("customer_id").isNotNull())
    parts = [r.part for r in new.select(loads.part().alias("part")).distinct().collect()]
    if parts:
        loads.replace(loads.read(parts).unionByName(new).dropDuplicates(["customer_id", "ingestion_ts"]), parts)
        history.replace(customer_history(loads.read(parts)), parts)
    return parts


def stream_customer_history(wh: Warehouse, landed: str, checkpoint: str, files_per_batch: int = 8) -> DataFrame:
    """Apply landed customer loads as a stream and keep the history current."""
    upserts.run_logged(upserts.landed_stream(wh.spark, schemas.CUSTOMERS, landed, files_per_batch), checkpoint,
                       BatchLog(wh, LOG_TABLE, schemas.RAW_CUSTOMERS), lambda loads: apply_loads(wh, loads))
    return stored_history(wh)[1].read()
