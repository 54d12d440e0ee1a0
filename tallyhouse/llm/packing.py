"""Packing documents into training windows of several lengths.

Documents are tokenised and routed to the shortest window that holds them.
Each window is filled with a document of its own tier, and its gap with
documents of shorter tiers; only what no whole document fits is cut. Windows
are powers of two and always full, so nothing is padded. Windows of one length
are grouped into steps that all hold the same number of tokens.

Tasks pack their own documents as they stream by, so memory doesn't grow with
the table and nothing is shuffled. The last few ids of a task go to windows of
halving size.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import ship_by_value, table
from tallyhouse.llm.word_tokens import WordTokens

ship_by_value(__name__)

WINDOWS = (512, 1024, 2048, 4096)
TOKENIZER = "word_bpe_49k.json"
#: Id written after each document.
END = 2
#: Tokens in a training step, and tokens that a task gathers before it packs.
STEP_TOKENS = 1 << 18
GATHERED = 1 << 19
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, window int, sequence_id long, offset long, step long"


class Packer:
    """Fills windows from documents added one by one; ``windows`` are powers of two in rising order."""

    def __init__(self, task: int, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        self.windows, self.step_tokens, self.task = windows, step_tokens, task
        self.waiting = {w: deque() for w in windows}
        self.tokens = 0
        self.sequences = 0
        self.made = dict.fromkeys(windows, 0)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._wait((doc_id, 0, ids, len(ids) // 4))

    def _wait(self, piece: tuple) -> None:
        """Queue a piece (document, start, ids, tokens of the document); whole longest windows leave at once."""
        doc_id, start, ids, total = piece
        longest = self.windows[-1]
        while len(ids) // 4 >= longest:
            self._emit(longest, [(doc_id, start, ids[: longest * 4], total)])
            start, ids = start + longest, ids[longest * 4 :]
        if ids:
            self.waiting[next(w for w in self.windows if len(ids) // 4 <= w)].append((doc_id, start, ids, total))
            self.tokens += len(ids) // 4

    def _emit(self, window: int, pieces: list[tuple]) -> None:
        step = self.made.get(window, 0) * window // self.step_tokens
        self.made[window] = self.made.get(window, 0) + 1
        sequence, offset = (self.task << 36) + self.sequences, 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, ids, total, window, sequence, offset, (self.task << 36) + step))
            offset += length
        self.sequences += 1

    def _take(self, gap: int, window: int) -> tuple:
        """The longest waiting piece, by tier, that fits the gap; else the front of the shortest tier, cut to fit."""
        tiers = [w for w in reversed(self.windows) if self.waiting[w]]
        for w in (w for w in tiers if w <= window):
            if len(self.waiting[w][0][2]) <= gap * 4:
                return self._leave(w)
        doc_id, start, ids, total = self._leave(tiers[-1])
        if len(ids) > gap * 4:
            self._wait((doc_id, start + gap, ids[gap * 4 :], total))
        return doc_id, start, ids[: gap * 4], total

    def _leave(self, window: int) -> tuple:
        piece = self.waiting[window].popleft()
        self.tokens -= len(piece[2]) // 4
        return piece

    def pack(self, last: bool = False) -> None:
        """Fill windows from the longest tier down; at the ``last`` call, shorter ones take what is left."""
        sizes = list(reversed(self.windows))
        while last and sizes[-1] > 1:
            sizes.append(sizes[-1] // 2)
        for window in sizes:
            while self.tokens >= window and (last or self.waiting[window]):
                pieces, gap = [], window
                while gap:
                    pieces.append(self._take(gap, window))
                    gap -= len(pieces[-1][2]) // 4
                self._emit(window, pieces)

    def emitted(self) -> Iterator[pa.RecordBatch]:
        rows, self.rows = self.rows, []
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
        types = [kinds[c.split()[1]] for c in SCHEMA.split(", ")]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def packed(docs: DataFrame, tokenizer: str | None = None, windows: tuple[int, ...] = WINDOWS, end: int = END) -> DataFrame:
    """Pieces of all documents in full windows, with their ids.

    ``tokenizer`` is the path of a tokenizers file that every worker can read;
    by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. A
    NULL or empty text is the ``end`` id alone; repeated rows are packed as
    often as they occur. Of other columns than ``doc_id`` and ``text`` nothing
    is read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        packer = Packer(TaskContext.get().partitionId(), windows)
        close = end.to_bytes(4, "little")
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(ids), 128):
                for doc_id, coded in zip(ids[i : i + 128], tokens.encode([t or "" for t in texts[i : i + 128]])):
                    packer.add(doc_id, coded + close)
                if packer.tokens >= GATHERED:
                    packer.pack()
                yield from packer.emitted()
        packer.pack(last=True)
        yield from packer.emitted()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return packed(table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
