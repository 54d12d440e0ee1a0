"""The warehouse: layered Parquet tables in the Spark catalog.

Layers are catalog databases (``source``, ``raw``, ``staging``, ``meta``,
``mart``), each stored under one root folder. Three ways of writing a table:

- **append** (raw history): bind the batch to the table's columns by name,
  cast with errors raised, stamp load time and file name, and add the rows in
  one write job. A failed cast fails the job before its commit, so a batch is
  added whole or not at all; an empty batch adds nothing. ``append_load`` adds
  rows as a folder of their own, which shows up in one step.
- **replace** (source extract): write the new content to a fresh version
  folder, then point the table at it. An empty frame keeps the old rows.
- **reload** (staging and marts): the same switch, but an empty frame does
  empty the table.

Because a table only changes by switching its location after the new files
are complete, readers see either the old or the new content, and a write that
fails midway leaves the previous version readable. Earlier versions are not
deleted by the daily jobs (readers may still use them); the only folder they
remove is the one a replace has just written and not switched to, because
the extract was empty. Erasing customers deletes old versions too. Row counts come from the write job itself
(an ``Observation``), so publishing a table costs one job.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.values import conform
from tallyhouse.session import prepare

LAYERS = ("source", "raw", "staging", "meta", "mart")
# Layers declared up front; ``mart`` is declared by the first publication.
SETUP_LAYERS = ("source", "raw", "staging", "meta")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Layered tables under ``root``; ``prefix`` namespaces the databases."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.prefix = prefix
        # Rows written by the latest switch of each table, counted during the write.
        self.rows_written: dict[tuple[str, str], int] = {}
        # Version folders that this object has made, by table.
        self.made: dict[tuple[str, str], list[str]] = {}

    # ---- names -------------------------------------------------------------
    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.db(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db(layer)}.{table}")

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise RuntimeError(f"no location for {layer}.{table}")

    def is_view(self, layer: str, table: str) -> bool:
        return self.spark.catalog.getTable(f"{self.db(layer)}.{table}").tableType == "VIEW"

    def set_notes(self, layer: str, table: str, notes: dict[str, str]) -> None:
        """Keep short texts with the table, all set in one step."""
        listed = ", ".join(f"'note.{name}' = '{text}'" for name, text in notes.items())
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET TBLPROPERTIES ({listed})")

    def notes(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r.key.removeprefix("note."): r.value for r in rows if r.key.startswith("note.")}

    def drop_unless_view(self, layer: str, table: str) -> None:
        """Make the name free for a view; of a table, only the catalog entry goes."""
        if self.exists(layer, table) and not self.is_view(layer, table):
            self.spark.sql(f"DROP TABLE {self.name(layer, table)}")

    def new_version(self, layer: str, table: str) -> str:
        """The path of a new folder for the table's content."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/{layer}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"
        self.made.setdefault((layer, table), []).append(path)
        return path

    def drop_old_versions(self, layer: str, table: str, current: set[str]) -> list[str]:
        """Delete the table's version folders except those named; returns the names of old ones that stay.

        Only folders that this object has made are deleted. Those of earlier
        runs are left to whoever keeps the storage.
        """
        made = {path.rsplit("/", 1)[-1]: path for path in self.made.get((layer, table), [])}
        stay = []
        for name in self.folders_in(f"{self.root}/{layer}/{table}"):
            if name not in current:
                if name in made:
                    self._remove_own_version(made[name])
                else:
                    stay.append(f"{layer}/{table}/{name}")
        return stay

    # ---- declaring ---------------------------------------------------------
    def create_layers(self, layers: tuple[str, ...] = LAYERS) -> None:
        for layer in layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` LOCATION '{self.root}/{layer}.db'"
            )

    def create_table(self, layer: str, table: str, schema: StructType) -> bool:
        """Declare an empty Parquet table if absent; True when it was created.

        The table starts on an empty version folder, so declaring it runs no job.
        """
        if self.exists(layer, table):
            return False
        path = self.new_version(layer, table)
        self._mkdirs(path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({_ddl(schema)}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
        )
        return True

    def declare(self, layer: str, table: str, schema: StructType) -> None:
        """Make the table's declared columns those of ``schema``.

        A table declared earlier with other columns or types gets a new catalog
        entry (the old entry only is dropped; its files stay where they are).
        """
        self.create_layers_if_needed(layer)
        if self.exists(layer, table) and self.is_view(layer, table):
            self.spark.sql(f"DROP VIEW {self.name(layer, table)}")
        elif self.exists(layer, table):
            have = [(f.name, f.dataType) for f in self.schema(layer, table).fields]
            if have == [(f.name, f.dataType) for f in schema.fields]:
                return
            self.spark.sql(f"DROP TABLE {self.name(layer, table)}")
        self.create_table(layer, table, schema)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def _remove_own_version(self, path: str) -> None:
        """Delete a version folder that this object has written."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    def add_missing_columns(self, layer: str, table: str, schema: StructType) -> list[str]:
        """Add the columns of ``schema`` the table lacks, at the end."""
        have = {c.lower() for c in self.spark.table(f"{self.db(layer)}.{table}").columns}
        missing = [f for f in schema.fields if f.name.lower() not in have]
        if missing:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} ADD COLUMNS ({cols})")
        return [f.name for f in missing]

    def create_like(self, layer: str, table: str, source_layer: str, source_table: str,
                    extra: StructType | None = None) -> bool:
        """Declare a table with the columns of another, plus ``extra`` columns
        added only where missing (so running it again changes nothing)."""
        base = self.schema(source_layer, source_table)
        created = self.create_table(layer, table, base)
        if extra is not None:
            self.add_missing_columns(layer, table, extra)
        return created

    def schema(self, layer: str, table: str) -> StructType:
        return self.spark.table(f"{self.db(layer)}.{table}").schema

    # ---- reading -----------------------------------------------------------
    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(f"{self.db(layer)}.{table}")

    def snapshot(self, layer: str, table: str) -> DataFrame:
        """The table's current version, pinned: later switches do not affect it."""
        if self.is_view(layer, table):  # a view's files are settled when it is looked up
            return self.table(layer, table)
        return self._rows_in(self.location(layer, table), self.schema(layer, table))

    def version(self, layer: str, table: str, path: str) -> DataFrame:
        """A stored version of the table by its folder; without rows if that is gone."""
        fs, place = self._fs(path)
        return self._rows_in(path, self.schema(layer, table)) if fs.exists(place) else self.spark.createDataFrame([], self.schema(layer, table))

    def _rows_in(self, path: str, schema: StructType) -> DataFrame:
        """Rows of a version folder, those of loads in its sub-folders included."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    # ---- writing -----------------------------------------------------------
    def append(self, df: DataFrame, layer: str, table: str, load_time=None,
               source_file: str | None = None) -> None:
        """Append one batch by column name, stamping lineage when given."""
        target = self.schema(layer, table)
        batch = df
        if load_time is not None:
            batch = batch.withColumn("ingestion_ts", F.lit(load_time).cast("timestamp_ntz"))
        if source_file is not None:
            batch = batch.withColumn("source_file", F.lit(source_file))
        conform(batch, target).write.mode("append").insertInto(self.name(layer, table))

    def append_load(self, df: DataFrame, layer: str, table: str, load: str, before_commit: Callable[[], None] = lambda: None) -> None:
        """Append rows that become visible all at once, as the sub-folder ``load`` of the table.

        The rows are first written to a folder whose name starts with an
        underscore, which readers skip; renaming it is the commit. A job that
        stops earlier leaves no visible row. ``before_commit`` runs in between.
        """
        place = self.location(layer, table).rstrip("/")
        conform(df, self.schema(layer, table)).write.mode("errorifexists").parquet(f"{place}/_{load}")
        before_commit()
        fs, hidden = self._fs(f"{place}/_{load}")
        if not fs.rename(hidden, self._fs(f"{place}/{load}")[1]):
            raise OSError(f"could not commit {place}/{load}")
        self.spark.sql(f"REFRESH TABLE {self.name(layer, table)}")

    def loads(self, layer: str, table: str) -> set[str]:
        """Names of the committed loads in the table's current version."""
        return set(self.folders_in(self.location(layer, table)))

    def folders_in(self, path: str) -> list[str]:
        """Names of the visible sub-folders of a folder."""
        fs, place = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(place) if s.isDirectory() and not s.getPath().getName().startswith("_")]

    def _write_version(self, df: DataFrame, layer: str, table: str) -> tuple[str, int]:
        """Write a new version folder; returns its path and its row count,
        counted by the write job itself (no second pass)."""
        target = self.schema(layer, table)
        path = self.new_version(layer, table)
        counter = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        conform(df, target).observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return path, int(counter.get.get("rows", 0))

    def _point_to(self, layer: str, table: str, path: str, rows: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.name(layer, table)}")
        self.rows_written[(layer, table)] = rows

    def start_empty_version(self, layer: str, table: str) -> str:
        """Point the table at a new, empty version folder (no job runs)."""
        path = self.new_version(layer, table)
        self._mkdirs(path)
        self._point_to(layer, table, path, 0)
        return path

    def _switch(self, df: DataFrame, layer: str, table: str) -> str:
        path, rows = self._write_version(df, layer, table)
        self._point_to(layer, table, path, rows)
        return path

    def replace(self, df: DataFrame, layer: str, table: str) -> bool:
        """Replace the content in one switch; an empty frame keeps the old rows.

        The new rows are written first and counted by the same job; with none,
        the unused version folder is removed and the table is left alone.
        """
        path, rows = self._write_version(df, layer, table)
        if rows == 0:
            self._remove_own_version(path)
            return False
        self._point_to(layer, table, path, rows)
        return True

    def reload(self, df: DataFrame, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """Truncate and reload in one switch, even to empty; returns the new content."""
        if schema is not None:
            self.create_table(layer, table, schema)
        path = self._switch(df, layer, table)
        return self.spark.read.schema(self.schema(layer, table)).parquet(path)

    def publish_table(self, df: DataFrame, table: str, layer: str = "mart") -> DataFrame:
        """Rebuild a table in full with the columns of ``df``."""
        self.declare(layer, table, df.schema)
        return self.reload(df, layer, table)

    def publish_view(self, view: str, layer: str, table: str, view_layer: str = "mart") -> None:
        """A view showing a table; it follows later reloads of that table."""
        self.create_layers_if_needed(view_layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(view_layer, view)} AS SELECT * FROM {self.name(layer, table)}"
        )

    def create_layers_if_needed(self, layer: str) -> None:
        if not self.spark.catalog.databaseExists(self.db(layer)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` LOCATION '{self.root}/{layer}.db'")


def declared_tables(inputs_schema: dict[str, StructType] | None = None) -> list[tuple[str, str, StructType]]:
    """The twelve tables of the warehouse, in declaration order."""
    s = inputs_schema or {f.table: f.schema for f in schemas.FEEDS}
    orders = s["source_orders"]
    out = [("source", "orders", orders)]
    for feed in schemas.LANDED_FEEDS:
        out.append(("raw", feed.raw_table, s[feed.table]))
    from pyspark.sql.types import DateType, StructField

    out.append(("staging", "orders_clean", StructType(list(orders.fields) + [StructField("order_date", DateType(), True)])))
    for feed in schemas.LANDED_FEEDS:
        out.append(("staging", feed.staging_table, s[feed.table]))
    out.append(("meta", "pipeline_runs", schemas.PIPELINE_RUNS))
    return out


def setup_warehouse(wh: Warehouse, inputs_schema: dict[str, StructType] | None = None) -> DataFrame:
    """Idempotently declare the source, raw, staging and meta layers and their twelve tables.

    Existing tables keep their rows; ``staging.orders_clean`` gains
    ``order_date`` only when it lacks it. Returns one row per declared column
    (layer, table_name, position, column_name, data_type).
    """
    wh.create_layers(SETUP_LAYERS)
    for layer, table, schema in declared_tables(inputs_schema):
        if not wh.create_table(layer, table, schema):
            if (layer, table) == ("staging", "orders_clean"):
                wh.add_missing_columns(layer, table, schema)
    rows = []
    for layer, table, _ in declared_tables(inputs_schema):
        for pos, field in enumerate(wh.schema(layer, table).fields, start=1):
            rows.append((layer, table, pos, field.name, field.dataType.simpleString()))
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, position int, column_name string, data_type string"
    )
