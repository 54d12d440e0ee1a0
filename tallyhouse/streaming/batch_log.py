"""Micro-batches kept as they came, until a table takes them in together.

Revising a table costs about as much as the rows it has to look at, whether one
batch changed them or many did. So each batch of a stream is only written to a
log, without a shuffle, and the table takes in all logged batches after the
1st, 8th, 64th, ... batch and when the stream has caught up. However many
batches a backlog has, the table is then rewritten about twice in all.

The log is emptied after the table has taken it in. A run that stops in between,
or while it writes a batch, leaves rows that the next run takes in once more, so
taking in the same rows again must change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources.warehouse import Warehouse

LAYER = "staging"
#: A backlog is taken in whenever the number of its batches has grown by this factor.
GROWTH = 8


class BatchLog:
    """The logged batches of a stream, as the table ``table`` with a folder for each batch."""

    def __init__(self, wh: Warehouse, table: str, schema: StructType):
        self.wh, self.table, self.schema = wh, table, schema
        wh.create_layers_if_needed(LAYER)
        wh.create_table(LAYER, table, schema)

    def add(self, batch: DataFrame, number: int | None = None) -> None:
        tag = "none" if number is None else str(number)
        folder = f"{self.wh.location(LAYER, self.table).rstrip('/')}/batch={tag}-{uuid.uuid4().hex[:8]}"
        batch.select(*self.schema.names).write.mode("errorifexists").parquet(folder)

    def batches(self) -> set[str]:
        return self.wh.loads(LAYER, self.table)

    def rows(self) -> DataFrame:
        return self.wh.snapshot(LAYER, self.table)

    def clear(self) -> None:
        """Go on with a new, empty folder; the old one stays for its readers."""
        self.wh.start_empty_version(LAYER, self.table)

    def hand_over(self, take_in: Callable[[DataFrame], object]) -> None:
        """Have ``take_in`` apply all logged rows, then empty the log."""
        if self.batches():
            take_in(self.rows())
            self.clear()


def is_due(number: int) -> bool:
    """Whether the log is handed over after this batch (counted from 0) of a backlog."""
    count = number + 1
    while count % GROWTH == 0:
        count //= GROWTH
    return count == 1
