"""Exact deduplication of texts with streamed, disk-backed state.

Documents land in a table and stream through an aggregation keyed by the
digest of the text. The state lives in RocksDB and never expires. For each
digest it keeps the largest document id, the place of that document in the
landed table, and the number of copies. Where a digest was hit more than once,
the full texts are compared, so a clash of digests cannot merge two texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import settings, stored, table
from tallyhouse.session import fresh_folder

#: Up to this many repeated digests (about 60 bytes each) go to every executor; more are joined by a shuffle.
BROADCAST_DIGESTS = 500_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def land(docs: DataFrame, folder: str, batch: int = 0, digest: Digest = sha256) -> None:
    """Append ``docs`` to the landed table in ``folder``.

    A landed row holds the whole document, the digest of its text (NULL counts
    as empty) and a locator that no other landed row has; ``batch`` numbers
    the landings of one folder, from 0 to 2047.
    """
    docs.select(
        (F.lit(batch << 52) + F.monotonically_increasing_id()).alias("locator"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        digest(F.coalesce(F.col("text"), F.lit(""))).alias("digest"),
        F.struct("*").alias("document"),
    ).write.mode("append").parquet(f"{folder}/landed")


def retained(spark: SparkSession, folder: str) -> DataFrame:
    """Stream what has landed since the last call into the state, and return the state.

    One row for each digest ever seen: ``digest``, ``keep_id``,
    ``keep_locator`` and ``copies``. A stopped run resumes from the stream's
    checkpoint beside the landed table.
    """
    landed = f"{folder}/landed"
    arrivals = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
    kept = arrivals.groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.max_by("locator", "id").alias("keep_locator"), F.count("*").alias("copies"))
    names = {"spark__sql__streaming__stateStore__providerClass": ROCKSDB,
             "spark__sql__streaming__stateStore__rocksdb__boundedMemoryUsage": "true",
             "spark__sql__streaming__stateStore__rocksdb__maxMemoryUsageMB": "128",  # for all partitions of an executor, also after the stream
             "spark__sql__streaming__stateStore__rocksdb__allowFAllocate": "false"}  # else each partition holds 4 MB for its log
    with settings(spark, **names):
        stream = (kept.writeStream.outputMode("update").format("noop").trigger(availableNow=True)
                  .option("checkpointLocation", f"{folder}/state").start())
        stream.awaitTermination()
        state = spark.read.format("statestore").load(f"{folder}/state")
        keep_id, ordered, _, copies = (f"value.`{name}`" for name in state.schema["value"].dataType.names)
        return stored(state.select("key.digest", F.expr(keep_id).alias("keep_id"), F.expr(ordered).alias("keep_locator"),
                                   F.expr(copies).alias("copies")), "dedup-state")


def decisions(spark: SparkSession, folder: str, state: DataFrame) -> DataFrame:
    """One row for each landed document: ``locator``, ``id``, ``digest``, ``keep_id``, ``copies``, ``kept``.

    Of equal texts, the row with the largest id is kept; of repeated rows
    with that id, one.
    """
    landed = spark.read.parquet(f"{folder}/landed")
    rows = landed.select("locator", "id", "digest")
    texts = landed.select("locator", "id", "digest", F.coalesce("document.text", F.lit("")).alias("text"))
    repeated = state.where("copies > 1").select("digest")
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    compared = texts.join(repeated, "digest", "left_semi").groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
    clashes = stored(compared.where("a <> b").select("digest"), "dedup-clashes")
    groups = ["keep_id", "keep_locator", "copies"]
    if clashes.isEmpty():
        decided = rows.join(state, "digest")
    else:  # a digest that several texts share: these few rows are grouped by the text itself
        shared = texts.join(clashes, "digest", "left_semi")
        exact = shared.groupBy("digest", "text").agg(
            F.max("id").alias("keep_id"), F.max_by("locator", "id").alias("keep_locator"), F.count("*").alias("copies"))
        decided = (rows.join(clashes, "digest", "left_anti").join(state, "digest").select(*rows.columns, *groups)
                   .union(shared.join(exact, ["digest", "text"]).select(*rows.columns, *groups)))
    known = F.lit(-(2**63))
    return decided.select("locator", F.nullif("id", known).alias("id"), "digest", F.nullif("keep_id", known).alias("keep_id"),
                          "copies", (F.col("locator") == F.col("keep_locator")).alias("kept"))


def deduplicated(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """The rows of ``docs`` without repeated texts, all columns kept.

    NULL and empty texts are equal; a NULL ``doc_id`` is the smallest. An
    empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "exact-dedup")
    land(docs, folder, digest=digest)
    dropped = decisions(spark, folder, retained(spark, folder)).where("not kept").select("locator")
    landed = spark.read.parquet(f"{folder}/landed")
    return landed.join(dropped, "locator", "left_anti").select("document.*")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays, and how many copies there are."""
    run = fresh_folder(spark, "exact-dedup")
    land(table(spark, folder, "documents").select("doc_id", "text"), run)
    return decisions(spark, run, retained(spark, run)).select(
        F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
