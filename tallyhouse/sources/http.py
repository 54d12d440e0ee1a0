"""Payments from HTTP endpoints, as a Spark Python data source.

Each URL is one input partition, fetched once on an executor with a timeout
and no paging, retry or authentication. A body must be one JSON array of
objects; numbers are kept as their exact text so that money converts to
decimal without passing through floating point. A URL that answers with an
error status, times out or sends anything else is reported as a failed load
in the ``__error`` column instead of stopping the other URLs.

``ingest_payments`` lands the fetched rows once under a folder of the
session's shared directory, then appends the rows of the good URLs (each
stamped with its own load time and ``payments_api``) in one write and raises
``LoadFailed`` naming the failed URLs.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyhouse.schemas import PAYMENTS
from tallyhouse.session import fresh_folder
from tallyhouse.sources.files import LoadFailed, bad_value

SOURCE_NAME = "payments_http"
FIELDS = PAYMENTS.business.names
ERROR = "__error"
URL_INDEX = "__url"


def _schema() -> StructType:
    return StructType([StructField(URL_INDEX, IntegerType(), False), StructField(ERROR, StringType(), True)]
                      + [StructField(f, StringType(), True) for f in FIELDS])


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def fetch_rows(url: str, timeout: float):
    """Rows of one endpoint as text tuples, or raise on any failure."""
    import urllib.request

    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None)
        if status is not None and status >= 400:
            raise RuntimeError(f"HTTP status {status}")
        body = resp.read().decode("utf-8")
    data = json.loads(body, parse_float=str, parse_int=str)
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        raise ValueError("body is not a JSON array of objects")
    return [tuple(_text(obj.get(f)) for f in FIELDS) for obj in data]


class _UrlPartition(InputPartition):
    def __init__(self, index: int, url: str):
        super().__init__(index)
        self.index = index
        self.url = url


class _Reader(DataSourceReader):
    def __init__(self, urls: list[str], timeout: float):
        self.urls = urls
        self.timeout = timeout

    def partitions(self):
        return [_UrlPartition(i, u) for i, u in enumerate(self.urls)]

    def read(self, partition):
        try:
            rows = fetch_rows(partition.url, self.timeout)
        except Exception as exc:
            yield (partition.index, f"{type(exc).__name__}: {exc}") + (None,) * len(FIELDS)
            return
        for row in rows:
            yield (partition.index, None) + row


class PaymentsHttpSource(DataSource):
    """Options: ``urls`` (a JSON list of URLs) and ``timeout`` in seconds (30)."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return _schema()

    def reader(self, schema):
        urls = json.loads(self.options.get("urls", "[]"))
        return _Reader(urls, float(self.options.get("timeout", "30")))


def read_payments(spark: SparkSession, urls: list[str], timeout: float = 30.0) -> DataFrame:
    """Fetch every URL once: (__url, __error, seven text fields).

    The source is shipped to the Python workers by value, so they need not
    have this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PaymentsHttpSource)
    return (spark.read.format(SOURCE_NAME).option("urls", json.dumps(urls))
            .option("timeout", str(timeout)).load())


Entry = tuple[str, _dt.datetime]


def fetch_payments(spark: SparkSession, sources: list[Entry], timeout: float = 30.0) -> tuple[DataFrame, dict[Entry, int], dict[Entry, str]]:
    """Fetch the payments of each (URL, load time), once.

    Returns the rows of the good entries with lineage, how many each has, and
    why others failed (error status, timeout, not a JSON array, or a value that
    does not cast); a failed entry has no rows.
    """
    landing = fresh_folder(spark, "payments-landing")
    read_payments(spark, [u for u, _ in sources], timeout).write.mode("errorifexists").parquet(landing)
    landed = spark.read.parquet(landing)
    times = F.create_map(*[x for i, (_, t) in enumerate(sources) for x in (F.lit(i), F.lit(t))])
    landed = landed.withColumn("ingestion_ts", F.element_at(times, F.col(URL_INDEX)).cast("timestamp_ntz"))
    about = landed.groupBy(URL_INDEX).agg(F.count("*").alias("rows"), F.max(ERROR).alias("error"), F.bool_or(bad_value(landed, PAYMENTS.business)).alias("bad")).collect()
    failed = {r[URL_INDEX]: r.error or "value does not cast" for r in about if r.error or r.bad}
    counts = {entry: 0 for i, entry in enumerate(sources) if i not in failed} | {sources[r[URL_INDEX]]: r.rows for r in about if r[URL_INDEX] not in failed}
    good = landed.where(~F.col(URL_INDEX).isin(list(failed))) if failed else landed
    return good.drop(URL_INDEX, ERROR).withColumn("source_file", F.lit("payments_api")), counts, {sources[i]: why for i, why in failed.items()}


def ingest_payments(wh, sources: list[Entry], timeout: float = 30.0) -> int:
    """Append the payments of each (URL, load time) to ``raw.payments``.

    Returns the number of URLs appended; raises ``LoadFailed`` afterwards if
    any URL failed, appending none of that URL's rows.
    """
    if not sources:
        return 0
    rows, counts, failed = fetch_payments(wh.spark, sources, timeout)
    wh.append(rows, "raw", "payments")
    if failed:
        raise LoadFailed([url for url, _ in failed], "fetch failed or value does not cast")
    return len(counts)
