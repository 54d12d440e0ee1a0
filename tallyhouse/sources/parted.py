"""Mart tables stored in parts, of which single ones can be replaced.

A part holds the rows for which a SQL expression has one value, such as a hash
of the key or a day, and lies in a folder of its own. The table is a view over
the current folders. Replacing parts writes new folders for them and then
replaces the view, so the other parts are neither read nor written, and readers
see all parts as they were or all as they are now. The view also keeps the list
of folders, as its properties: there is no second place to bring in line.

Replaced folders stay where they are, as running readers may still need them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.values import conform
from tallyhouse.sources.warehouse import Warehouse

PART, PREFIX = "part", "part."


class PartedTable:
    """A table with the columns of ``schema``, cut into parts by the SQL expression ``cut`` over them; a NULL part is one too."""

    def __init__(self, wh: Warehouse, table: str, schema: StructType, cut: str, layer: str = "mart"):
        self.wh, self.table, self.schema, self.layer = wh, table, schema, layer
        self.root = f"{wh.root}/{layer}/{table}"
        self.given, self.cut = cut, f"coalesce(cast({cut} as string), 'none')"

    @classmethod
    def stored(cls, wh: Warehouse, layer: str, table: str) -> PartedTable | None:
        """The table as it is stored; None if it isn't stored in parts."""
        if not wh.is_view(layer, table):
            return None
        cut = [r.value for r in wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(layer, table)}").collect() if r.key == "cut"]
        return cls(wh, table, wh.schema(layer, table), cut[0], layer) if cut else None

    def part(self) -> Column:
        """The name of a row's part."""
        return F.expr(self.cut)

    def folders(self) -> dict[str, str]:
        """The current folder of each part, below the table's root."""
        if not self.wh.exists(self.layer, self.table) or not self.wh.is_view(self.layer, self.table):
            return {}
        rows = self.wh.spark.sql(f"SHOW TBLPROPERTIES {self.wh.name(self.layer, self.table)}").collect()
        return {r.key.removeprefix(PREFIX): r.value for r in rows if r.key.startswith(PREFIX)}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or of those named; no other folder is opened."""
        folders = self.folders()
        chosen = [folder for part, folder in folders.items() if parts is None or part in set(parts)]
        if not chosen:
            return self.wh.spark.createDataFrame([], self.schema)
        return self.wh.spark.read.schema(self.schema).parquet(*(f"{self.root}/{folder}" for folder in chosen))

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Make ``rows`` the content of the named parts (all parts, if none are named); parts without rows disappear."""
        path = self.wh.new_version(self.layer, self.table)
        conform(rows, self.schema).withColumn(PART, self.part()).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        version = path.rsplit("/", 1)[-1]
        fresh = {name.removeprefix(f"{PART}="): f"{version}/{name}" for name in self.wh.folders_in(path)}
        gone = set(self.folders() if parts is None else parts)
        if foreign := fresh.keys() - gone if parts is not None else None:
            raise ValueError(f"rows outside the replaced parts: {sorted(foreign)}")
        self._show({part: folder for part, folder in self.folders().items() if part not in gone} | fresh)

    def _show(self, folders: dict[str, str]) -> None:
        """Point the view at these folders, in one step."""
        columns = ", ".join(f"`{f.name}`" for f in self.schema)
        chosen = f"SELECT {columns} FROM parquet.`{self.root}/{{{','.join(sorted(folders.values()))}}}`"
        if not folders:
            chosen = "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema) + " WHERE false"
        listed = ", ".join(f"'{PREFIX}{part}' = '{folder}'" for part, folder in folders.items())
        self.wh.create_layers_if_needed(self.layer)
        self.wh.drop_unless_view(self.layer, self.table)
        self.wh.spark.sql(f"CREATE OR REPLACE VIEW {self.wh.name(self.layer, self.table)} TBLPROPERTIES ('cut' = '{self.given}'"
                          f"{', ' if listed else ''}{listed}) AS {chosen}")


def in_parts(wh: Warehouse, table: str, key: str, parts: int, layer: str = "mart") -> PartedTable:
    """A published table in parts by a hash of ``key``; one that was published whole is cut into parts first."""
    found = PartedTable.stored(wh, layer, table)
    if found is None:
        rows = wh.snapshot(layer, table)
        found = PartedTable(wh, table, rows.schema, f"pmod(xxhash64({key}), {parts})", layer)
        found.replace(rows)
    return found
