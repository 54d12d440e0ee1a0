"""Landing: daily files of the feeds, each loaded into raw history exactly once.

A landing folder has one sub-folder for each feed. Every run reports every file
in it: ``loaded`` if the run added its rows, ``failed`` if its content can't be
read as declared, ``skipped`` if an earlier run loaded it.

What an earlier run loaded is known from a manifest, and a run's manifest and
its rows count together. The rows are written where readers don't see them,
then the manifest names them, then one rename shows them. Only a manifest entry
whose load can be seen, or is known to have been, counts. So a run that stops at
any point has either loaded its files of a feed or not, and the next run adds
just what is missing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tallyhouse import schemas
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse

#: Sub-folder, feed and format of the landed files.
FOLDERS = {"customers": (schemas.CUSTOMERS, "csv"), "products": (schemas.PRODUCTS, "csv"),
           "shipping": (schemas.SHIPPING, "csv"), "web_events": (schemas.WEB_EVENTS, "jsonl")}
MANIFEST, COMMITS = "landed_files", "landed_loads"
MANIFEST_SCHEMA = "load string, feed string, path string, rows_added bigint"
REPORT = "feed string, path string, source_file string, outcome string, rows_added bigint, reason string"


@dataclass
class Manifest:
    """Which files of the feeds are in raw history, by their paths below the landing folder."""

    wh: Warehouse

    def __post_init__(self) -> None:
        self.wh.create_layers_if_needed("meta")
        self.wh.create_table("meta", MANIFEST, _parse_datatype_string(MANIFEST_SCHEMA))
        self.wh.create_table("meta", COMMITS, _parse_datatype_string("load string"))

    def loaded(self, folder: str, raw_table: str) -> set[str]:
        """Paths that count as loaded; loads seen for the first time are noted, so that they count even if the raw table is rewritten."""
        entries = self.wh.table("meta", MANIFEST).where(F.col("feed") == folder)
        noted = {r.load for r in self.wh.table("meta", COMMITS).collect()}
        new = self.wh.loads("raw", raw_table) - noted
        if new:
            self.note(*new)
        return {r.path for r in entries.join(self.wh.table("meta", COMMITS), "load", "left_semi").select("path").collect()}

    def enter(self, load: str, folder: str, counts: dict[str, int]) -> None:
        self.wh.append(self.wh.spark.createDataFrame([(load, folder, path, n) for path, n in counts.items()], MANIFEST_SCHEMA), "meta", MANIFEST)

    def note(self, *loads: str) -> None:
        self.wh.append(self.wh.spark.createDataFrame([(load,) for load in loads], "load string"), "meta", COMMITS)


def land_feed(wh: Warehouse, landing: str, folder: str, manifest: Manifest, **options) -> list[tuple]:
    """Load the new files of one feed; a report row for each file in its folder."""
    feed, fmt = FOLDERS[folder]
    place = f"{landing.rstrip('/')}/{folder}"
    if not files.exists(wh.spark, place):
        return []
    found = files.list_files(wh.spark, place)
    root = files.full_path(wh.spark, landing) + "/"
    names = {path: path.removeprefix(root) for path in found}
    earlier = manifest.loaded(folder, feed.raw_table)
    todo = [path for path in found if names[path] not in earlier]
    report = [(path, "skipped", 0, None) for path in found if names[path] in earlier]
    if todo:
        read = files.read_feed(wh.spark, feed, todo, fmt=fmt, **options)
        if read.counts:
            load = f"load-{uuid.uuid4().hex}"
            rows = wh.spark.createDataFrame([], feed.schema) if read.rows is None else read.rows
            wh.append_load(rows, "raw", feed.raw_table, load, lambda: manifest.enter(load, folder, {names[p]: n for p, n in read.counts.items()}))
            manifest.note(load)
        report += [(path, "loaded", n, None) for path, n in read.counts.items()] + [(path, "failed", 0, why) for path, why in read.bad.items()]
    return [(folder, names[path], path.rsplit("/", 1)[-1], outcome, n, why) for path, outcome, n, why in report]


def land_files(wh: Warehouse, landing: str, load_times: dict[str, _dt.datetime] | None = None, **options) -> DataFrame:
    """Load every file below ``landing`` that isn't in raw history yet, and report each file.

    A failed file keeps no other out; mended, it loads with the next run. A
    file that was loaded is skipped from then on, whatever becomes of it.
    ``load_times`` and ``options`` are those of ``files.read_feed``, except that
    markers and line options hold for CSV feeds only. Returns ``feed``, ``path``
    (below the landing folder), ``source_file``, ``outcome``, ``rows_added``
    and ``reason`` (of a failure).
    """
    if not files.exists(wh.spark, landing):
        raise FileNotFoundError(f"no landing folder {landing}")
    manifest = Manifest(wh)
    report = [row for folder in FOLDERS for row in land_feed(wh, landing, folder, manifest, load_times=load_times, **options)]
    return wh.spark.createDataFrame(report, REPORT)
