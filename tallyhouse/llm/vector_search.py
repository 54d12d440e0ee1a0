"""Exact top-k search over a bit-sliced index.

Vectors are quantised to integers. A block of the index holds, for each
component and each binary digit, one bitmap over the block's rows. The inner
product with a query is then a sum of bitmaps: slices are added with carries,
all rows at once, which gives the score itself in slices. The best rows are
picked from the most significant slice downward; the rows that still tie at
the border are settled by id. All scores are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import settings, ship_by_value, stored, table

ship_by_value(__name__)

#: Rows of an index block, queries that meet a block at once, and hits of a query.
BLOCK, BATCH, TOP = 16_384, 1_024, 20
SCALE = 64
#: Quantised components are held within this, so that scores fit 64 bits.
LIMIT = 2**26


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``codes``, the components as floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out,
    and so are those without an id. Of rows that share an id, one counts. Where
    lengths differ, missing components count as 0.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    codes = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).groupBy("vec_id").agg(F.min(codes).alias("codes"))


class Slices:
    """Bitmaps of one block: ``digits[0, d, b]`` has the rows whose component d, less its minimum, has digit b; ``digits[1]`` the others."""

    def __init__(self, codes: np.ndarray):
        self.rows = len(codes)
        self.least = codes.min(axis=0)
        offset = (codes - self.least).astype(np.uint64)
        self.bits = max(1, int(offset.max(initial=0)).bit_length())
        padded = np.zeros((offset.shape[1], -(-self.rows // 64) * 64), np.uint64)
        padded[:, : self.rows] = offset.T
        on = np.stack([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1, bitorder="little").view("<u8") for b in range(self.bits)], axis=1)
        self.digits = np.stack([on, ~on])
        self.all_rows = np.packbits(np.arange(padded.shape[1]) < self.rows, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Inner products of all rows with ``query``, as slices of a number and what to add to it.

        A negative factor multiplies the inverted digits, so nothing is ever
        subtracted. Slices of one significance are added three at a time into
        a sum and a carry until one is left.
        """
        size, negative = np.abs(query), (query < 0).astype(int)
        top = (1 << self.bits) - 1
        base = int(query @ self.least) - int(size[query < 0].sum()) * top
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for j in range(int(size.max(initial=0)).bit_length()):
            with_digit = np.flatnonzero(size >> j & 1)
            for b in range(self.bits):
                columns[j + b].append(self.digits[negative[with_digit], with_digit, b])
        total = []
        while len(total) in columns:
            stack = np.concatenate(columns[len(total)])
            while len(stack) > 1:
                third = len(stack) // 3
                if third:
                    a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                    half = a ^ b
                    carry = (a & b) | (half & c)
                    stack = np.concatenate([half ^ c, stack[3 * third :]])
                else:
                    carry, stack = stack[:1] & stack[1:], stack[:1] ^ stack[1:]
                columns[len(total) + 1].append(carry)
            total.append(stack[0] if len(stack) else np.zeros_like(self.all_rows))
        return total, base

    def best(self, query: np.ndarray, top: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``top`` rows; of equal scores, earlier rows come first. Row ``without`` is left out."""
        total, base = self.scores(query)
        tied, sure, chosen = self.all_rows.copy(), np.zeros_like(self.all_rows), 0
        if without is not None:
            tied[without // 64] &= ~np.uint64(1 << without % 64)
        for digit in reversed(total):
            high = tied & digit
            count = int(np.bitwise_count(high).sum())
            if chosen + count > top:
                tied = high
            else:
                sure, chosen, tied = sure | high, chosen + count, tied & ~digit
        border = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))[: top - chosen]
        places = np.concatenate([np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little")), border])
        scores = np.full(len(places), base, np.int64)
        for weight, digit in enumerate(total):
            scores += (digit[places // 64] >> (places % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
        return places, scores


def matrix(codes: list[list[int]], width: int | None = None) -> np.ndarray:
    width = max(map(len, codes), default=0) if width is None else width
    return np.array([(row + [0] * (width - len(row)))[:width] for row in codes], np.int64).reshape(len(codes), width)


def indexed(codes: DataFrame, block: int = BLOCK) -> DataFrame:
    """The stored index: ``block`` numbers from 0, the ids of its rows in order, and their codes.

    A block holds a hash partition of the ids, sorted, so a task that runs
    again after a loss makes the same block.
    """
    blocks = -(-max(codes.count(), 1) // block)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).to_pydict() if (batches := list(batches)) else {}
        if rows and rows["vec_id"]:
            values = matrix(rows["codes"])
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([TaskContext.get().partitionId()], pa.int32()), "width": pa.array([values.shape[1]], pa.int32()),
                "ids": [np.array(rows["vec_id"], "<i8").tobytes()], "codes": [values.astype("<i4").tobytes()]})

    ordered = codes.repartition(blocks, "vec_id").sortWithinPartitions("vec_id")
    return stored(ordered.mapInArrow(build, "block int, width int, ids binary, codes binary"), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of the index with the highest inner product for each query, its own id left out.

    ``queries`` has ``vec_id`` and ``codes``. Batches of queries meet every
    block; only the best rows of a block leave it. Returns ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; ties go to smaller ids.
    """
    batches = -(-max(queries.count(), 1) // BATCH)
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    numbers = F.sequence(F.lit(0), F.lit(batches - 1))
    batched = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch")).agg(
        F.collect_list(F.struct("vec_id", "codes")).alias("queries"))
    met = batched.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
        index.withColumn("batch", F.explode(numbers)), ["batch", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], "<i8")
            slices = Slices(np.frombuffer(row["codes"], "<i4").reshape(len(ids), row["width"]).astype(np.int64))
            found = []
            for query in row["queries"]:
                at = int(np.searchsorted(ids, query["vec_id"]))
                own = at if at < len(ids) and ids[at] == query["vec_id"] else None
                places, scores = slices.best(matrix([query["codes"]], row["width"])[0], top, own)
                found.append((np.full(len(places), query["vec_id"]), ids[places], scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    with settings(index.sparkSession, spark__sql__execution__arrow__maxRecordsPerBatch="8"):  # each row holds a block
        hits = stored(met.select("queries", "width", "ids", "codes").mapInArrow(search, "query_id long, vec_id long, score long"), "vector-hits")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    codes = quantised(table(spark, folder, "embeddings"))
    return nearest(indexed(codes), codes.where("vec_id % 20 = 0"))
