"""Removal of passages that an earlier document already has.

A passage is found by its windows of consecutive words. Windows next to each
other mostly share their minimiser, the least hash of a short word sequence in
them, and such a run of windows travels as one packed string to the bucket of
its minimiser. Equal windows have equal minimisers, so they meet there, and
walking a bucket in the order of the documents tells which windows are repeats.
Runs whose minimiser only one text has are left out before any text moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.llm.common import ship_by_value, stored, table
from tallyhouse.llm.word_hashes import WordHashes, sequence_hashes

ship_by_value(__name__)

#: Words in a window and in the sequences that minimisers are chosen from.
WINDOW, SEQUENCE = 50, 10
#: Stands for a NULL id, which comes after all others.
LAST = 2**63 - 1


def minimiser_runs(words: np.ndarray, window: int = WINDOW, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: the minimiser, the first window, the number of windows."""
    least, width, span = sequence_hashes(words, sequence), 1, window - sequence + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.diff(np.append(first, len(least)))


def repeats(buckets: Iterator[tuple[int, int, int, int, bytes]], window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """Word ranges (text, from, to) whose windows an earlier document has.

    ``buckets`` has the minimiser, document id, text, first word and packed
    words of each run, sorted by minimiser, then id.
    """
    hashes, bucket, owners = WordHashes(), None, {}
    for minimiser, owner, text, start, packed in buckets:
        if minimiser != bucket:
            bucket, owners = minimiser, {}
        earlier = [owners.setdefault(w, owner) < owner for w in sequence_hashes(hashes.of(packed.split()), window).tolist()]
        if True in earlier:
            edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(earlier, np.int8), [0]])))
            for a, b in edges.reshape(-1, 2).tolist():
                yield text, start + a, start + b - 1 + window


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` as ``document``, with ``text``, ``id`` and ``text_no``, a 64-bit hash that stands for the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
                       F.xxhash64(text).alias("text_no"), F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def repeated_ranges(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each text with repeats of other texts: ``text_no`` and ``ranges``, the word ranges to remove from its first document."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            found = []
            for text, number in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                words = text.split() if number not in seen else ()
                seen.add(number)  # copies in this task need no runs of their own
                if len(words) >= window:
                    least, first, count = minimiser_runs(hashes.of(words), window)
                    found.append((least.view(np.int64), np.full(len(first), number), first, count))
            if len(seen) > 1_000_000:
                seen.clear()
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["minimiser", "text_no", "first", "windows"])

    table_of_runs = stored(rows.select("text", "text_no").mapInArrow(runs, "minimiser long, text_no long, first long, windows long"), "passage-runs")
    shared = table_of_runs.groupBy("minimiser").agg(F.min("text_no").alias("a"), F.max("text_no").alias("b")).where("a <> b")
    needed = table_of_runs.join(shared.select("minimiser"), "minimiser", "left_semi").groupBy("text_no").agg(
        F.collect_set(F.struct("first", "windows", "minimiser")).alias("runs"))
    owners = rows.groupBy("text_no").agg(F.min("id").alias("id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                for run in row["runs"]:
                    packed = b" ".join(words[run["first"] : run["first"] + run["windows"] + window - 1])
                    rows.append((run["minimiser"], row["id"], row["text_no"], run["first"], packed))
                    size += len(packed)
                if size > 4 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["minimiser", "id", "text_no", "first", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (zip(*(batch.column(i).to_pylist() for i in range(5))) for batch in batches)
        found = []
        for part in repeats((row for rows in columns for row in rows), window):
            found.append(part)
            if len(found) == 50_000:
                yield _ranges(found)
                found = []
        if found:
            yield _ranges(found)

    def _ranges(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["text_no", "first", "end"])

    texts = rows.select("text", "id", "text_no").join(needed.join(owners, "text_no"), ["text_no", "id"])
    packed = texts.select("text", "id", "text_no", "runs").mapInArrow(pack, "minimiser long, id long, text_no long, first long, packed binary")
    buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser", "id")
    ranges = stored(buckets.mapInArrow(compare, "text_no long, first long, end long"), "passage-repeats")
    return owners.join(ranges.groupBy("text_no").agg(F.collect_set(F.struct("first", "end")).alias("ranges")), "text_no", "left")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with its text less the words of windows that a document with a smaller id also has.

    Returns ``document`` (the other columns), ``kept`` (the words that stay,
    joined by one space), ``n_words`` and ``n_removed``. Windows are judged on
    the given texts, not on what is left of them. Copies of a text lose all
    windows but in the copy with the smallest id; a NULL id is the largest,
    and documents that share an id don't remove from each other. NULL is an
    empty text; shorter texts than a window stay whole.
    """
    rows = identified(docs)
    judged = rows.join(repeated_ranges(rows, window).withColumnRenamed("id", "owner"), "text_no")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, ranges, is_copy in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                words = text.encode().split()
                if is_copy and len(words) >= window:
                    ranges = [{"first": 0, "end": len(words)}]
                keep = bytearray(b"\1") * len(words)
                for part in ranges or ():
                    keep[part["first"] : part["end"]] = bytes(part["end"] - part["first"])
                texts.append(b" ".join(w for w, k in zip(words, keep) if k) if ranges else b" ".join(words))
                counts.append((len(words), keep.count(0)))
            n_words, n_removed = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["document", "kept", "n_words", "n_removed"])

    given = judged.select("document", "text", "ranges", (F.col("id") > F.col("owner")).alias("is_copy"))
    return given.mapInArrow(clean, StructType([given.schema["document"], StructField("kept", StringType()),
                                               StructField("n_words", LongType()), StructField("n_removed", LongType())]))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what is left."""
    cleaned = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
