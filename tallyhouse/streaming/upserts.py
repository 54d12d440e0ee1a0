"""Structured Streaming staging: landed rows applied as they arrive.

Each stream reads landed Parquet files of one feed (``readStream``) and
applies every micro-batch with ``foreachBatch``. The stored state of a feed
has two parts:

- a **log**: each micro-batch is written as it is into a new folder of the
  log, so a batch costs a write the size of the batch, and no shuffle;
- a **base**: every ``compact_every`` batches the log is folded into a new
  base version (``keep_version`` of base and log) and the log moves to a new,
  empty folder; both moves are catalog location switches. A run that works off
  a backlog folds once, at its end, however many batches it took.

The staged rows are ``keep_version`` of base plus log, which depends only on
the rows, not on their arrival order, and is unchanged by rows appearing
twice. So a batch written again after a restart (the query's checkpoint
records the files each batch took), a batch written partly before a crash,
or a compaction interrupted between its two switches all leave the same
staged result. Nothing is deleted; older folders stay for readers using them.

Validity filters (positive quantity, non-negative amount) apply when the
rows are read, not when stored, so a payment removed by a negative latest
version comes back when a still later version is valid.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.operators.dedupe import keep_version
from tallyhouse.plans import staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batch_log import LAYER, BatchLog, is_due

COMPACT_EVERY = 8


def base_table(feed: schemas.Feed) -> str:
    return f"stream_{feed.raw_table}_base"


def log_table(feed: schemas.Feed) -> str:
    return f"stream_{feed.raw_table}_log"


def ensure_tables(wh: Warehouse, feed: schemas.Feed) -> None:
    wh.create_layers_if_needed(LAYER)
    wh.create_table(LAYER, base_table(feed), feed.schema)
    wh.create_table(LAYER, log_table(feed), feed.schema)


def _log(wh: Warehouse, feed: schemas.Feed) -> BatchLog:
    return BatchLog(wh, log_table(feed), feed.schema)


def versions(wh: Warehouse, feed: schemas.Feed) -> DataFrame:
    """The chosen version per key over base and log (before validity filters)."""
    base = wh.snapshot(LAYER, base_table(feed))
    log = _log(wh, feed)
    if not log.batches():
        return base  # has one row per key already
    both = base.unionByName(log.rows())
    return keep_version(both, feed.key, feed.order_col, feed.keep)


def apply_batch(wh: Warehouse, feed: schemas.Feed, batch: DataFrame, batch_id: int | None = None,
                compact_every: int = COMPACT_EVERY) -> None:
    """Record one micro-batch in a new log folder."""
    ensure_tables(wh, feed)
    _log(wh, feed).add(batch, batch_id)
    if batch_id is not None and compact_every and (batch_id + 1) % compact_every == 0:
        compact(wh, feed)


def compact(wh: Warehouse, feed: schemas.Feed) -> None:
    """Fold the log into a new base version, then start a new, empty log."""
    ensure_tables(wh, feed)
    wh.reload(versions(wh, feed), LAYER, base_table(feed))
    _log(wh, feed).clear()


def staged_view(wh: Warehouse, feed: schemas.Feed) -> DataFrame:
    """The staged rows the stored state stands for, as batch staging gives them."""
    ensure_tables(wh, feed)
    chosen = versions(wh, feed)
    if feed is schemas.ORDERS:
        return chosen.where(F.col("quantity") > 0).withColumn("order_date", F.to_date("order_timestamp"))
    if feed is schemas.PAYMENTS:
        return chosen.where(F.col("amount_paid") >= 0)
    if feed is schemas.CUSTOMERS:
        return staging.clean_customers(chosen)
    return chosen


def landed_stream(spark: SparkSession, feed: schemas.Feed, path: str, files_per_batch: int = 8) -> DataFrame:
    """Landed Parquet files of a feed as a stream, several files per micro-batch."""
    return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def run_batches(stream: DataFrame, checkpoint: str, each: Callable[[DataFrame, int], object]) -> None:
    """Hand every micro-batch that isn't done yet (per the checkpoint) to ``each``, and return when all are."""
    query = (stream.writeStream.foreachBatch(lambda batch, number: each(batch, number) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_logged(stream: DataFrame, checkpoint: str, log: BatchLog, take_in: Callable[[DataFrame], object]) -> None:
    """Log every micro-batch that isn't done yet, and have ``take_in`` apply the logged rows now and then and at the end."""
    def each(batch: DataFrame, number: int) -> None:
        log.add(batch, number)
        if is_due(number):
            log.hand_over(take_in)

    run_batches(stream, checkpoint, each)
    log.hand_over(take_in)


def start(wh: Warehouse, feed: schemas.Feed, path: str, checkpoint: str, files_per_batch: int = 8,
          after_batch: Callable[[DataFrame, int], None] | None = None,
          available_now: bool = True, interval: str = "1 minute",
          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream that keeps the feed's stored state current.

    ``after_batch(batch, batch_id)`` runs after each batch is recorded (for
    tables derived from the staged rows). With ``available_now`` the query
    takes every file present at start, in batches, and stops; otherwise it
    runs every ``interval``.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(wh, feed, batch, batch_id, compact_every=0)
        if after_batch is not None:
            after_batch(batch, batch_id)
        # Only now: figures are revised from all versions, and compaction drops the older ones.
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(wh, feed)

    ensure_tables(wh, feed)
    writer = (landed_stream(wh.spark, feed, path, files_per_batch).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint)
              .queryName(f"stage_{feed.raw_table}_{uuid.uuid4().hex[:6]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(wh: Warehouse, feed: schemas.Feed, path: str, checkpoint: str, files_per_batch: int = 8,
                        after_batch: Callable[[DataFrame, int], None] | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Apply every landed file not yet applied (per the checkpoint) and return
    the staged rows. The log is folded at the end, if it has ``compact_every`` batches by then."""
    query = start(wh, feed, path, checkpoint, files_per_batch, after_batch, compact_every=0)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if compact_every and len(_log(wh, feed).batches()) >= compact_every:
        compact(wh, feed)
    return staged_view(wh, feed)
