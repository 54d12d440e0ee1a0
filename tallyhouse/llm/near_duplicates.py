"""Near-duplicate documents by a join of parity sketches.

A document is the set of its word n-grams. Every n-gram flips bits of a sketch,
so what two documents share cancels out and the Hamming distance of their
sketches is never more than the number of n-grams that differ. Documents of
similar size allow the same number of differences; a sketch cut into more
blocks than that must agree with a partner's in at least one whole block.
Equal blocks gather families. Comparing whole sketches, which are far smaller
than the texts, splits a family into groups of documents that can be linked,
and only inside these are the n-grams themselves compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import components, settled, ship_by_value, stored, table
from tallyhouse.llm.word_hashes import WordHashes, mixed, sequence_hashes

ship_by_value(__name__)

#: Words in an n-gram, and the least similarity (Jaccard, percent) of a link.
WIDTH, PERCENT = 5, 80
#: Orders of n-grams that a document with empty blocks is cut by.
SEEDS = 5
#: N-grams of the documents that meet in one task, as sketches and as texts.
SKETCH_TILE, TEXT_TILE = 1_500_000, 300_000
ODD = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63]


def shingles(text: bytes, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted hashes of the different n-grams of a text; fewer words than ``width`` are one n-gram, none are none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(sequence_hashes(hashes.of(words), min(width, len(words))))


def bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """Size bands: first size, blocks, and how many of the blocks may be empty.

    A document's partners are at most one band away. The blocks outnumber the
    differences that a smaller document of the band may have with a partner.
    """
    found, first, ratio = [], 1, max(1.5, 100 / percent)
    while first <= largest:
        after = max(first + 1, math.ceil(first * ratio))
        sizes = after - 1 + (after - 1) * 100 // percent
        differences = sizes * (100 - percent) // (100 + percent)
        found.append((first, differences + 1 + differences // 10, differences // 10))
        first = after
    return found


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a document: one for each block that has n-grams, in each band where partners may be.

    Two linked documents agree in more blocks than may be empty, so a document
    with few empty blocks shares a key that stands for n-grams. One with more
    is cut again in another order; after the last order, empty blocks count.
    """
    levels = bands(percent, len(grams))
    keys = []
    for band in range(len(levels) - 1, max(len(levels) - 3, -1), -1):
        first, blocks, spare = levels[band]
        if band < len(levels) - 1 and (levels[band + 1][0] - 1) * 100 < percent * len(grams):
            break  # everything in the band below is too small
        for seed in range(SEEDS):
            order = np.sort(grams * np.uint64(ODD[seed])) if seed else grams
            block = ((order >> np.uint64(40)) * np.uint64(blocks)) >> np.uint64(24)
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            parity = np.bitwise_xor.reduceat(mixed(order), starts)
            mark = np.uint64(((band * SEEDS + seed) * 0x1000003) & 0xFFFFFFFF)
            keys.append(mixed(parity + (block[starts] << np.uint64(32)) + mark))
            if blocks - len(starts) <= spare:
                break
        else:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[starts])
            keys.append(mixed((empty << np.uint64(32)) + mark))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that an odd number of n-grams falls on; four to eight bits for each n-gram, a power of two in all."""
    bits = 64 << max((4 * len(grams) - 1).bit_length() - 6, 0)
    odd = np.bincount((grams >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<u8")


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same n-grams on fewer bits: parities add up."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


Text = tuple[int, int, np.ndarray, np.ndarray | None]


def linked(left: list[Text], right: list[Text] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links among ``left``, or between ``left`` and ``right``, that join what other links don't yet join.

    A text is its number, its number of n-grams, its sketch and, if known, its
    n-grams. Pairs whose sketches differ too much are no links. Of the others,
    those with known n-grams are counted exactly before they are linked.
    """
    texts = sorted([(n, t, 0, s, g) for t, n, s, g in left] + [(n, t, 1, s, g) for t, n, s, g in right or ()], key=lambda x: x[:3])
    if not texts:
        return
    sizes, side = np.array([x[0] for x in texts]), np.array([x[2] for x in texts])
    words = min(len(x[3]) for x in texts)
    sketches = np.stack([folded(x[3], words) for x in texts])
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, (size, number, own, _, grams) in enumerate(texts):
        others = np.arange(i + 1, np.searchsorted(sizes, size * 100 // percent, side="right"))
        if right is not None:
            others = others[side[others] != own]
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in others[distance * (100 + percent) <= (sizes[others] + size) * (100 - percent)].tolist():
            a, b = find(i), find(j)
            if a != b:
                if grams is not None:
                    union = len(np.union1d(grams, texts[j][4]))
                    if 100 * (size + int(sizes[j]) - union) < percent * union:
                        continue
                root[b] = a
                yield number, texts[j][1]


def met_in_tiles(members: DataFrame, group: list[str], volume: int) -> DataFrame:
    """Each row once for every tile pair (``i``, ``j``) of its group that it belongs to; ``tile`` is its own tile.

    Groups are cut by a hash into tiles of about ``volume`` n-grams, so a
    group of any size is compared in tasks of bounded size.
    """
    tiles = members.groupBy(*group).agg(F.ceil(F.sum("n") / volume).cast("int").alias("tiles"))
    placed = members.join(tiles, group).withColumn("tile", F.pmod(F.hash("text_no"), F.col("tiles")))
    paired = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    return paired.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}).drop("other", "tiles")


def grouped(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Equal texts are linked unless they have no words; those stay alone, as do
    NULL texts. Also returns ``doc_id``, ``text_no`` (a 64-bit hash that stands
    for the text) and ``group_no``, which the texts of a group share.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_no"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        """The n-grams of the texts in each batch; copies in this task are cut once."""
        hashes, seen = WordHashes(), set()
        for batch in batches:
            grams = {}
            for text, number in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                if number not in seen:
                    seen.add(number)
                    grams[number] = shingles(text, hashes, width)
            if len(seen) > 200_000:
                seen.clear()
            if grams:
                yield list(grams), list(grams.values())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, grams in cut(batches):
            columns = [pa.array(numbers, pa.int64()), pa.array(map(len, grams), pa.int64()), pa.array([parity_sketch(g).tobytes() for g in grams], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["text_no", "n", "sketch"])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, grams in cut(batches):
            # 48 bits are enough: texts that meet by chance are told apart below.
            keys = [(block_keys(g, percent) >> np.uint64(16)).view(np.int64) for g in grams]
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))], ["text_no", "keys"])

    # Keys take more room than anything else here, so they are made on the way to their shuffle and never stored.
    texts = rows.select("text", "text_no")
    sketched = stored(texts.mapInArrow(sketch, "text_no long, n long, sketch binary"), "near-sketches")
    by_key = Window.partitionBy("key").orderBy("text_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = texts.mapInArrow(key, "text_no long, keys array<long>").select("text_no", F.explode("keys").alias("key"))
    met = keyed.select("text_no", F.min("text_no").over(by_key).alias("a"))
    families = components(met.where("a <> text_no").select("a", F.col("text_no").alias("b")), "near-families")

    # Linked texts are at most one of these size classes apart: each class meets the next one.
    size_class = F.floor(F.log("n") / (math.log(100 / percent) * 1.0001)).cast("int")
    members = families.withColumnRenamed("node", "text_no").join(sketched.select("text_no", "n", "sketch").dropDuplicates(["text_no"]), "text_no")
    classed = members.withColumn("size_class", F.explode(F.array(size_class, size_class - 1)))

    def compare_sketches(group: pa.Table) -> pa.Table:
        sides, i, j = ([], []), group.column("i")[0].as_py(), group.column("j")[0].as_py()
        for tile, number, n, sketch in zip(*(group.column(c).to_pylist() for c in ("tile", "text_no", "n", "sketch"))):
            sides[tile != i].append((number, n, np.frombuffer(sketch, "<u8"), None))
        return _pairs(linked(sides[0], sides[1] if i != j else None, percent))

    def compare_texts(group: pa.Table) -> pa.Table:
        hashes, sides = WordHashes(), ({}, {})
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        for tile, number, text in zip(*(group.column(c).to_pylist() for c in ("tile", "text_no", "text"))):
            grams = shingles(text.encode(), hashes, width)
            sides[tile != i][number] = number, len(grams), parity_sketch(grams), grams
        return _pairs(linked(list(sides[0].values()), list(sides[1].values()) if i != j else None, percent))

    def _pairs(links: Iterator[tuple[int, int]]) -> pa.Table:
        a, b = zip(*found) if (found := list(links)) else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    near = met_in_tiles(classed, ["root", "size_class"], SKETCH_TILE).groupBy("root", "size_class", "i", "j")
    families = components(near.applyInArrow(compare_sketches, "a long, b long"), "near-candidates")

    texts = stored(rows.groupBy("text_no").agg(F.min("doc_id").alias("least_id")).join(
        sketched.select("text_no", "n").distinct(), "text_no"), "near-texts")
    members = texts.join(families.withColumnRenamed("node", "text_no"), "text_no").withColumn("id", F.coalesce("least_id", F.lit(-1)))
    # By id as well, so that only one document of each text comes along.
    found = rows.withColumn("id", F.coalesce("doc_id", F.lit(-1))).select("text_no", "id", "text").join(
        met_in_tiles(members, ["root"], TEXT_TILE).select("text_no", "id", "root", "i", "j", "tile"), ["text_no", "id"])
    links = found.groupBy("root", "i", "j").applyInArrow(compare_texts, "a long, b long")
    groups = components(links, "near-groups").withColumnRenamed("node", "text_no")
    named = texts.join(groups, "text_no", "left").withColumn("root", F.coalesce("root", "text_no"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = named.join(least, "root").select("text_no", "n", "component_id", F.col("root").alias("group_no"))
    return rows.select("doc_id", "text_no").join(classes, "text_no").select(
        "doc_id", "text_no", "group_no", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; all columns kept.

    A NULL id comes last. Documents without words all stay, and of repeated
    rows with one id and text, one does.
    """
    last = F.lit(2**63 - 1)
    groups = settled(docs.sparkSession, lambda: grouped(docs, width, percent).select(
        F.coalesce("doc_id", last).alias("id"), "text_no", "group_no", "n_shingles"), "near-rows")
    first = groups.where("n_shingles > 0").groupBy("group_no").agg(F.min(F.struct("id", "text_no")).alias("first")).select("first.*")
    stay = first.union(groups.where("n_shingles = 0").select("id", "text_no"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_no"),
                       F.struct("*").alias("document"))
    kept = rows.join(stay, ["id", "text_no"], "left_semi")
    if not groups.groupBy("id", "text_no").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["id", "text_no"])
    return kept.select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word n-grams, directly or through others."""
    return grouped(table(spark, folder, "documents"), width=4, percent=85).select("doc_id", "n_shingles", "component_id")
