"""Daily sales and hourly click counts, kept current from streams.

New rows update the stored versions by day (``by_day``), and the days that they
changed are computed anew from all of their rows and replaced. That is an
absolute revision, not an addition, so rows applied again after a restart give
the same table, and a late row of any age revises the day it belongs to. The
micro-batches of a backlog are logged and applied many at once (``batch_log``).

Daily sales count orders and their net revenue, which come from the order row
alone, so payment and shipment batches (staged as they arrive) touch no day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tallyhouse import schemas
from tallyhouse.functions.values import gross_revenue, utc_date
from tallyhouse.plans import marts
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import upserts
from tallyhouse.streaming.batch_log import BatchLog
from tallyhouse.streaming.by_day import RowsByDay

DAILY_SALES_TABLE = "stream_daily_sales"
HOURLY_TABLE = "stream_hourly_event_counts"
SALES_LOG, HOURLY_LOG = "stream_daily_sales_log", "stream_hourly_event_counts_log"
SALES_SCHEMA = "order_date date, total_orders bigint, total_revenue decimal(34,2), avg_order_value decimal(28,6)"
HOURLY_SCHEMA = "window_start timestamp_ntz, event_type string, events bigint, sessions bigint, customers bigint"


def _ensure_figures(wh: Warehouse, table: str, ddl: str) -> None:
    wh.create_layers_if_needed("mart")
    wh.create_table("mart", table, _parse_datatype_string(ddl))


def _replace_days(wh: Warehouse, table: str, time: str, days: list[str], fresh: DataFrame) -> None:
    """Put ``fresh`` in place of the figures of these days. The table has a few rows a day, in one sorted file."""
    current = wh.snapshot("mart", table)
    day = F.coalesce(F.to_date(time).cast("string"), F.lit("none"))
    merged = current.where(~day.isin(days)).unionByName(fresh.select(*current.columns))
    wh.reload(merged.orderBy(F.asc_nulls_last(time)).coalesce(1), "mart", table)


# ---- daily sales ---------------------------------------------------------------------

def revise_daily_sales(wh: Warehouse, batch: DataFrame) -> list[str]:
    """Take in a batch of orders; returns the days whose sales were revised (NULL dates as the day ``none``)."""
    _ensure_figures(wh, DAILY_SALES_TABLE, SALES_SCHEMA)

    def revise(rows: DataFrame, days: list[str]) -> None:
        orders = rows.where(F.col("quantity") > 0).select(
            "order_id", utc_date("order_timestamp").alias("order_date"), gross_revenue().alias("gross_revenue"))
        _replace_days(wh, DAILY_SALES_TABLE, "order_date", days, marts.sales_figures(orders, "order_date"))

    return RowsByDay(wh, schemas.ORDERS, "order_timestamp").apply(batch, revise)


def stream_daily_sales(wh: Warehouse, landed: dict[str, str], checkpoint_root: str,
                       files_per_batch: int = 8) -> DataFrame:
    """Apply landed orders, payments and shipments (paths by feed table name)
    and revise the days that new orders change."""
    _ensure_figures(wh, DAILY_SALES_TABLE, SALES_SCHEMA)
    upserts.run_logged(upserts.landed_stream(wh.spark, schemas.ORDERS, landed[schemas.ORDERS.table], files_per_batch),
                       f"{checkpoint_root}/{schemas.ORDERS.raw_table}", BatchLog(wh, SALES_LOG, schemas.ORDERS.schema),
                       lambda orders: revise_daily_sales(wh, orders))
    for feed in (schemas.PAYMENTS, schemas.SHIPPING):
        upserts.run_until_caught_up(wh, feed, landed[feed.table], f"{checkpoint_root}/{feed.raw_table}", files_per_batch)
    return wh.snapshot("mart", DAILY_SALES_TABLE)


# ---- hourly click counts ---------------------------------------------------------------

def hourly_event_counts(events_clean: DataFrame) -> DataFrame:
    """Per (hour, event type): events, sessions and known customers."""
    hour = F.date_trunc("hour", F.col("event_timestamp")).cast("timestamp_ntz")
    timed = events_clean.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(hour.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def revise_hourly_counts(wh: Warehouse, batch: DataFrame) -> list[str]:
    """Take in a batch of click events; returns the days whose hours were revised."""
    _ensure_figures(wh, HOURLY_TABLE, HOURLY_SCHEMA)
    return RowsByDay(wh, schemas.WEB_EVENTS, "event_timestamp").apply(
        batch, lambda rows, days: _replace_days(wh, HOURLY_TABLE, "window_start", days, hourly_event_counts(rows)))


def stream_hourly_event_counts(wh: Warehouse, landed: str, checkpoint: str, files_per_batch: int = 8) -> DataFrame:
    """Apply landed click events and revise the hours of the days that they change."""
    _ensure_figures(wh, HOURLY_TABLE, HOURLY_SCHEMA)
    upserts.run_logged(upserts.landed_stream(wh.spark, schemas.WEB_EVENTS, landed, files_per_batch), checkpoint,
                       BatchLog(wh, HOURLY_LOG, schemas.WEB_EVENTS.schema), lambda events: revise_hourly_counts(wh, events))
    return wh.snapshot("mart", HOURLY_TABLE)
