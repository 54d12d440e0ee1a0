"""The chosen version of every key of a feed, stored by day.

Figures per day or hour only need the rows of the days that a batch changes. So
the current version of each key lies in a part for its day, and an index in
parts by a hash of the key tells which day that is. A batch looks up its own
keys, and then reads and writes the days that its keys come from and go to.

The index is written last. A batch that is applied again after a stop finds the
same changes to make and leaves the same rows; once the index is written, it
finds nothing to change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tallyhouse import schemas
from tallyhouse.operators.dedupe import keep_version
from tallyhouse.session import fresh_folder
from tallyhouse.sources.parted import PartedTable
from tallyhouse.sources.warehouse import Warehouse

#: Parts of the index from key to day.
INDEX_PARTS = 32
INDEX_SCHEMA = "key string, day string, version timestamp_ntz"


class RowsByDay:
    """Versions of ``feed`` as staging chooses them, in parts by the day of ``time``; NULL times have a part of their own."""

    def __init__(self, wh: Warehouse, feed: schemas.Feed, time: str):
        self.wh, self.feed = wh, feed
        self.rows = PartedTable(wh, f"stream_{feed.raw_table}_by_day", feed.schema, f"to_date({time})", layer="staging")
        self.index = PartedTable(wh, f"stream_{feed.raw_table}_days", _parse_datatype_string(INDEX_SCHEMA),
                                 f"pmod(xxhash64(key), {INDEX_PARTS})", layer="staging")

    def changes(self, batch: DataFrame, known: DataFrame) -> DataFrame:
        """The batch's rows that become their key's version, with their ``day`` and the ``day_before`` of the key, given its part of the index.

        NULL is a key, and a join on equal values would miss it. So a text and a
        flag take the key's place: versions are chosen and looked up by them in
        one shuffle of the rows. Choosing leaves them sorted, so they are merged
        with the index, which then need not fit in memory.
        """
        feed, version = self.feed, F.col(self.feed.order_col)
        rows = batch.select(*[c for c in feed.schema.names if c != feed.key], F.coalesce(feed.key, F.lit("")).alias("__text"), F.isnull(feed.key).alias("__none"))
        before = known.select(F.coalesce("key", F.lit("")).alias("__text"), F.isnull("key").alias("__none"),
                              F.col("day").alias("day_before"), F.col("version").alias("version_before"))
        better = version > F.col("version_before") if feed.keep == "last" else version < F.col("version_before")
        found = keep_version(rows, ["__text", "__none"], feed.order_col, feed.keep).join(before.hint("merge"), ["__text", "__none"], "left")
        changed = found.where(F.col("day_before").isNull() | better).withColumn(feed.key, F.when(~F.col("__none"), F.col("__text")))
        return changed.select(*feed.schema.names, self.rows.part().alias("day"), "day_before")

    def apply(self, batch: DataFrame, revise: Callable[[DataFrame, list[str]], None]) -> list[str]:
        """Take in a batch, and have ``revise`` see all rows of the days it changed; returns these days."""
        feed = self.feed
        batch_keys = batch.select(F.col(feed.key).alias("key"))
        parts = [r.part for r in batch_keys.select(self.index.part().alias("part")).distinct().collect()]
        known = self.index.read(parts)
        found, path = self.changes(batch, known), fresh_folder(self.wh.spark, "changed-rows")
        seen = Observation(f"days_{uuid.uuid4().hex[:8]}")
        found.observe(seen, F.concat_ws(",", F.collect_set("day"), F.collect_set("day_before")).alias("days")).write.parquet(path)
        days = sorted(set(seen.get.get("days", "").split(",")) - {""})
        if not days:
            return []
        changed = self.wh.spark.read.schema(found.schema).parquet(path)
        keys = changed.select(F.col(feed.key).alias("changed_key"))
        others = self.rows.read(days).join(keys, F.col(feed.key).eqNullSafe(F.col("changed_key")), "left_anti")
        self.rows.replace(others.unionByName(changed.select(*feed.schema.names)), days)
        revise(self.rows.read(days), days)
        entries = changed.select(F.col(feed.key).alias("key"), "day", F.col(feed.order_col).alias("version"))
        self.index.replace(known.join(keys, F.col("key").eqNullSafe(F.col("changed_key")), "left_anti").unionByName(entries), parts)
        return days
