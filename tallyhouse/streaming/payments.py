"""Payment documents taken in from web addresses as they are listed.

A stream follows a folder of listings, text files with a URL and a load time on
each line. Every document is fetched on an executor. Its rows and the note that
they are in take effect together (see ``plans.landing``), so however often the
stream stops and starts, a listed document gets into raw history once. One that
can't be fetched or read adds nothing; it is reported and fetched again when the
stream next starts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tallyhouse import schemas
from tallyhouse.plans.landing import Manifest
from tallyhouse.sources import http
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse
from tallyhouse.streaming import upserts

FEED, FAILURES = "payments", "failed_payment_documents"
FAILURES_SCHEMA = "url string, load_time timestamp_ntz, reason string, failed_at timestamp_ntz"


def _key(entry: http.Entry) -> str:
    return f"{entry[0]}\t{entry[1].isoformat()}"


def take_in(wh: Warehouse, entries: list[http.Entry], timeout: float = 30.0) -> dict[http.Entry, str]:
    """Add the documents that aren't in yet to ``raw.payments``; returns those that failed, with the reason."""
    manifest = Manifest(wh)
    loaded = manifest.loaded(FEED, schemas.PAYMENTS.raw_table)
    todo = [entry for entry in dict.fromkeys(entries) if _key(entry) not in loaded]
    if not todo:
        return {}
    rows, counts, failed = http.fetch_payments(wh.spark, todo, timeout)
    if counts:
        load = f"load-{uuid.uuid4().hex}"
        wh.append_load(rows, "raw", schemas.PAYMENTS.raw_table, load, lambda: manifest.enter(load, FEED, {_key(e): n for e, n in counts.items()}))
        manifest.note(load)
    if failed:
        wh.create_table("meta", FAILURES, _parse_datatype_string(FAILURES_SCHEMA))
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        wh.append(wh.spark.createDataFrame([(*entry, why, now) for entry, why in failed.items()], FAILURES_SCHEMA), "meta", FAILURES)
    return failed


def stream_payments(wh: Warehouse, listings: str, checkpoint: str, timeout: float = 30.0) -> DataFrame:
    """Take in all documents listed since the last run, and those that failed then; returns raw payments.

    A URL that is listed again with another load time is a new document. What
    failed, and why, is in ``meta.failed_payment_documents``.
    """
    setup_warehouse(wh)
    wh.create_table("meta", FAILURES, _parse_datatype_string(FAILURES_SCHEMA))
    take_in(wh, [(r.url, r.load_time) for r in wh.table("meta", FAILURES).select("url", "load_time").distinct().collect()], timeout)

    def each(batch: DataFrame, _: int) -> None:
        parts = F.split("value", "\t")
        lines = batch.select(parts[0].alias("url"), parts[1].cast("timestamp_ntz").alias("load_time")).where("url <> ''").collect()
        take_in(wh, [(r.url, r.load_time) for r in lines], timeout)

    upserts.run_batches(wh.spark.readStream.text(listings), checkpoint, each)
    return wh.snapshot("raw", schemas.PAYMENTS.raw_table)
