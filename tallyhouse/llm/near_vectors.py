"""Near-duplicate vectors by Euclidean p-stable hashing.

A hash projects a unit vector on a random direction and takes the number of the
cell, of a fixed width, in which it falls. Vectors that lie close together
mostly share a cell. Several such numbers form a bucket, so that strangers part,
and several tables of buckets make up for neighbours parted by chance. Vectors
that share a bucket are compared exactly.

A group of m similar vectors has m² links. They are counted where the vectors
meet and never become rows: each vector leaves a bucket once, with its number
of links and one vector that it hangs together with. A pair that meets in
several tables counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import components, ship_by_value, stored, table
from tallyhouse.llm.word_hashes import mixed

ship_by_value(__name__)

#: Least cosine of a link, and the chance that a pair right at it meets in some table.
COSINE, FOUND = 0.98, 0.999
#: Width of a cell on the unit sphere, and strangers that a vector may meet in a table, on average.
CELL, STRANGERS = 2.0, 0.02
#: Vectors of a bucket that meet others in one task; larger buckets are dealt in tiles.
TILE = 8_192
#: Rows of a tile compared at once.
STRIP = 512


def same_cell(distance: float, cell: float = CELL) -> float:
    """Chance that two vectors this far apart fall in the same cell of a random direction."""
    c = cell / distance
    return math.erf(c / math.sqrt(2)) - math.sqrt(2 / math.pi) / c * (1 - math.exp(-c * c / 2))


def tables_for(vectors: int, cosine: float = COSINE, found: float = FOUND) -> tuple[int, int]:
    """Hashes in a bucket and number of tables.

    Buckets get finer as there are more vectors to compare with, so that a
    vector meets few strangers (vectors at right angles) at any size, and the
    tables are as many as a pair right at ``cosine`` needs to be ``found``.
    """
    hashes = max(1, math.ceil(math.log(max(vectors, 2) / STRANGERS) / -math.log(same_cell(math.sqrt(2)))))
    together = same_cell(math.sqrt(2 - 2 * cosine)) ** hashes
    return hashes, math.ceil(math.log(1 - found) / math.log(1 - together))


def bucket_keys(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """A row for each vector, with its bucket's key in every table."""
    draw = np.random.default_rng([23, vectors.shape[1]])
    directions = draw.standard_normal((vectors.shape[1], hashes * tables))
    cells = np.floor(vectors @ directions / CELL + draw.random(hashes * tables)).astype(np.int64).view(np.uint64)
    keys = np.broadcast_to(np.arange(tables, dtype=np.uint64), (len(vectors), tables))
    for i in range(hashes):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, i * tables : (i + 1) * tables])
    return keys.view(np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; first scaled by a power of two, so that no square overflows or vanishes."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def of_one_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of the lists of each length."""
    sizes = lists.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, unit(lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size).astype(float))


def met(bucket: dict[str, np.ndarray], cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors of a bucket that have links: their numbers, how many links are new in this table, and whom they hang together with.

    Between two tiles, only pairs with one vector in each are compared.
    """
    size, tile, keys, before = len(bucket["class_no"]), bucket["tile"], bucket["keys"], int(bucket["table_no"][0])
    links, root, hangs = np.zeros(size, np.int64), np.arange(size), np.zeros(size, bool)
    across = tile[0] != tile[-1]
    for start in range(0, size, STRIP):
        strip = slice(start, start + STRIP)
        linked = bucket["vectors"][strip] @ bucket["vectors"].T >= cosine
        if across:
            linked &= tile[strip, None] != tile
        linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
        for i in np.flatnonzero(linked.any(axis=1)):
            hangs[start + i] = True
            roots = np.unique(root[np.append(np.flatnonzero(linked[i]), start + i)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        if linked.any():
            for i in range(before):
                linked &= keys[strip, i, None] != keys[:, i]
            links[strip] = linked @ bucket["copies"]
    at = np.flatnonzero(hangs)
    if len(at):
        yield bucket["class_no"][at], links[at], bucket["class_no"][root[at]]


def runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Rows of a sorted stream that agree in ``by``, one table for each run."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]).combine_chunks() if rest else rows
        marks = np.stack([rows.column(c).to_numpy() for c in by])
        starts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()] if rows.num_rows else [0]
        for a, b in zip(starts, starts[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(starts[-1])
    if rest:
        yield rest


def grouped(vectors: DataFrame, cosine: float = COSINE, found: float = FOUND) -> DataFrame:
    """Every vector's links to others with its label and a cosine of at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (vectors linked directly) and
    ``component_id`` (the smallest id that links lead to). Vectors with a NULL
    label, and those that are NULL, zero or empty or hold a NULL or non-finite
    component, are alone; so is a vector among those of another length. Equal
    vectors are linked, repeated rows included, and take part once for all of
    them. A NULL id is never the smallest.
    """
    usable = F.coalesce(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
                        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))
    # Two hashes of 64 bits stand for a vector and its label, one more for the label and the length.
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), usable.alias("usable"),
                           F.xxhash64("label", F.size("embedding")).alias("kind"),
                           F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b"))
    rows = given.where("usable")
    equal = rows.groupBy("a", "b").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("embedding").alias("embedding"))
    classes = stored(equal.select(F.monotonically_increasing_id().alias("class_no"), "*"), "vector-classes")
    largest = classes.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    hashes, tables = tables_for(largest, cosine, found)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((batch.num_rows, tables), np.int64)
            for at, units in of_one_length(batch.column(0)):
                keys[at] = bucket_keys(units, hashes, tables)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([lists, *batch.columns], ["keys", *batch.schema.names])

    keyed = stored(classes.select("embedding", "class_no", "kind", "copies").mapInArrow(
        hashed, "keys array<long>, embedding array<double>, class_no long, kind long, copies long"), "vector-keys")
    # Only keys move until it is known which buckets hold more than one vector.
    members = keyed.select("class_no", "kind", F.posexplode("keys").alias("table_no", "key"))
    shared = members.groupBy("kind", "key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = members.join(shared, ["kind", "key"]).withColumn("tile", F.pmod(F.xxhash64("class_no"), F.col("tiles")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = paired.select("class_no", "table_no", "key", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    by = ["kind", "key", "i", "j"]
    buckets = pairs.join(keyed, "class_no").select(*by, "tile", "table_no", "class_no", "copies", "keys", "embedding")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, by):
            run = run.combine_chunks()
            bucket = {c: run.column(c).to_numpy() for c in ("tile", "table_no", "class_no", "copies")}
            for c, kind in (("keys", np.int64), ("embedding", float)):
                bucket[c] = run.column(c).chunk(0).flatten().to_numpy().astype(kind, copy=False).reshape(run.num_rows, -1)
            for columns in met(bucket | {"vectors": unit(bucket["embedding"])}, cosine):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["class_no", "links", "with"])

    links = stored(buckets.repartition(*by).sortWithinPartitions(*by, "tile").mapInArrow(compared, "class_no long, links long, with long"), "vector-links")
    counts = links.groupBy("class_no").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("class_no").alias("a"), F.col("with").alias("b")), "vector-groups").withColumnRenamed("node", "class_no")
    named = classes.join(counts, "class_no", "left").join(roots, "class_no", "left").withColumn("root", F.coalesce("root", "class_no"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    about = named.join(least, "root").select("a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = given.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.select("vec_id", "a", "b").join(about, ["a", "b"]).select("vec_id", "n_links", "component_id").union(alone)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among the stored embeddings; the vector with the smallest id of each is kept."""
    found = grouped(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
