"""Shards of equal row count along a Hilbert curve.

Several metadata columns are quantised to a grid, the documents are sorted by
the position of their cell on a Hilbert curve, and the sorted rows are cut
into runs. Neighbours on the curve are close in every dimension, so each shard
covers a small box of values and a filter on any of the columns can skip most
shards by their minima and maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import range_sorted, running_total, table

SHARDS = 40
#: Bits of each quantised dimension.
BITS = 10


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position of a grid cell on the Hilbert curve through a cube of ``2**bits`` cells a side.

    ``cells`` are integers from 0 to ``2**bits - 1``. The axes are swapped and
    reflected bit by bit from the highest, Gray-coded, and their bits are
    interleaved. The steps are elements of constant arrays that higher-order
    functions walk, so the work stays in one small expression.
    """
    n = len(cells)

    def steps(lowest: int) -> Column:
        return F.array(*[F.struct(F.lit(2**b).cast("long").alias("bit"), F.lit(i).alias("axis"))
                         for b in reversed(range(lowest, bits)) for i in range(n)])

    def turned(axes: Column, step: Column) -> Column:
        bit, axis = step["bit"], step["axis"]
        own, lower = F.get(axes, axis), bit - 1
        swap = F.get(axes, F.lit(0)).bitwiseXOR(own).bitwiseAND(lower)
        return F.transform(axes, lambda x, i: F.when(own.bitwiseAND(bit) != 0, F.when(i == 0, x.bitwiseXOR(lower)).otherwise(x))
                           .when((axis != 0) & ((i == 0) | (i == axis)), x.bitwiseXOR(swap)).otherwise(x))

    def gray(axes: Column) -> Column:
        return F.transform(axes, lambda _, i: F.aggregate(F.slice(axes, F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)))

    def reflected(axes: Column) -> Column:
        last = F.get(axes, F.lit(n - 1))
        highs = F.array(*[F.lit(2**b).cast("long") for b in range(1, bits)])
        flips = F.aggregate(highs, F.lit(0).cast("long"), lambda t, bit: F.when(last.bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t))
        return F.transform(axes, lambda x: x.bitwiseXOR(flips))

    def interleaved(axes: Column) -> Column:
        return F.aggregate(steps(0), F.lit(0).cast("long"), lambda h, step: h * 2 + F.when(
            F.get(axes, step["axis"]).bitwiseAND(step["bit"]) != 0, 1).otherwise(0))

    # A one-element array hands each stage's result to the next, computed once.
    stage = F.array(F.aggregate(steps(1), F.array(*[c.cast("long") for c in cells]), turned))
    for step in (gray, reflected, interleaved):
        stage = F.transform(stage, step)
    return F.get(stage, F.lit(0))


def curve_position(docs: DataFrame, bits: int = BITS) -> Column:
    """Hilbert position of a document by id range, source and text size (log scale).

    Ids are scaled between the table's smallest and largest; NULLs lie in cell 0.
    """
    cells = 2**bits - 1
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    span = max((high or 0) - (low or 0), 1)
    by_id = F.floor((F.col("doc_id").cast("double") - F.lit(low or 0)) / span * cells)
    by_source = F.pmod(F.crc32("source"), F.lit(cells)) + 1
    by_size = F.least(F.lit(cells), F.floor(F.log2(F.octet_length("text") + F.lit(1)) * (cells // 32)))
    return hilbert_index([F.coalesce(c.cast("long"), F.lit(0)) for c in (by_id, by_source, by_size)], bits)


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's ``shard`` and gapless ``slot`` in it; row counts of shards differ by one at most.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``curve``, ``shard``, ``slot``. Rows that share a cell are
    ordered by text checksum, then id, so copies lie together and ties are
    settled the same way in every run. NULL texts have size 16. With fewer
    rows than shards, some shards are empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text).alias("text_crc32"),
        curve_position(docs).alias("curve"))
    order = ["curve", "text_crc32", "doc_id"]
    ranked = running_total(range_sorted(rows, order, "shards"), order, F.lit(1), "rank")
    total = docs.count()
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first).drop("rank", "part")


def row_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row count, ordered along the curve."""
    return sharded(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
