"""Landed files: CSV and JSON Lines feeds, and exports.

Feeds are read as text under a declared list of columns and then conformed
to the feed's schema by column name (``functions.conform``), never with
inferred types. Every file is its own load: it keeps its own load time and
file name, and a file with a malformed line, an uncastable value or no header
adds none of its rows while the other files of the same call still load. That
takes a fixed number of passes over the files of a call, not one job per file:
one finds the CSV headers, one counts the rows and bad rows of each file, and
one appends the good files. Files are told apart by their full paths, so equal
names in different folders don't affect each other.

CSV files bind their columns by each file's own header line: files are
grouped by header, and each group is read with that header's column order.
"""

from __future__ import annotations

import csv
import datetime as _dt
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType


# Formats written and read for timestamps and dates: microseconds kept.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


class LoadFailed(RuntimeError):
    """Some files of a load were rejected; the other files were appended."""

    def __init__(self, bad_files: list[str], reason: str):
        self.bad_files = bad_files
        super().__init__(f"{len(bad_files)} file(s) rejected ({reason}): {', '.join(bad_files[:10])}")


# ---- file system helpers (Hadoop file system, so any cluster store works) -----

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as ``list_files`` writes it."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Files under a folder and its sub-folders (or the file itself), sorted; hidden entries skipped."""
    fs, p = _fs_path(spark, path)
    status = fs.getFileStatus(p)
    if status.isFile():
        return [status.getPath().toString()]
    out = []
    for st in fs.listStatus(p):
        if not st.getPath().getName().startswith(("_", ".")):
            out += list_files(spark, st.getPath().toString())
    return sorted(out)


def _plain(path: str) -> str:
    """A path as ``list_files`` writes it, from the URL that Spark gives for a row's file."""
    return re.sub("^file:/+", "file:/", unquote(path))


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """The column names in the first line of each UTF-8 CSV file; empty files are left out."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    first = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header")).collect()
    return {_plain(r.path): tuple(next(csv.reader([r.header.lstrip("\ufeff")]), ())) for r in first}


# ---- checking and conforming ---------------------------------------------------

def _try_value(col, target):
    """``col`` cast to ``target`` as ``conform`` does, but NULL instead of an error."""
    if isinstance(target, DecimalType):
        wide = DecimalType(min(38, target.precision + 10), min(38, target.scale + 10))
        return F.round(col.try_cast(wide), target.scale).try_cast(target)
    return col.try_cast(target)


def bad_value(df: DataFrame, schema: StructType) -> "F.Column":
    """True on a row holding a value that cannot be cast to ``schema``."""
    checks = [F.lit(False)]
    for field in schema.fields:
        if field.name in df.columns and not isinstance(field.dataType, StringType):
            c = F.col(f"`{field.name}`")
            checks.append(c.isNotNull() & _try_value(c, field.dataType).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


_CORRUPT, _PATH, _BAD = "__corrupt", "__path", "__bad"


def _stamped(df: DataFrame, load_times: dict[str, _dt.datetime] | None, default_time) -> DataFrame:
    df = df.withColumns({"source_file": F.col("_metadata.file_name"), _PATH: F.col("_metadata.file_path")})
    if load_times:
        mapping = F.create_map(*[x for name, t in load_times.items() for x in (F.lit(name), F.lit(t))])
        ts = F.coalesce(F.try_element_at(mapping, F.col("source_file")), F.lit(default_time))
    else:
        ts = F.lit(default_time)
    return df.withColumn("ingestion_ts", ts.cast("timestamp_ntz"))


@dataclass
class FeedFiles:
    """Files of one feed: ``rows`` of the good ones, the number of rows of each (by path), and why others are ``bad``."""

    rows: DataFrame | None
    counts: dict[str, int]
    bad: dict[str, str]


def _checked(df: DataFrame | None, paths: list[str], business: StructType, bad: dict[str, str]) -> FeedFiles:
    """Count every file's rows in one pass, and leave out the files with a row that can't be read as declared."""
    counts = {path: 0 for path in paths if path not in bad}
    if df is None:
        return FeedFiles(None, counts, bad)
    marked = df.withColumn(_BAD, F.col(_CORRUPT).isNotNull() | bad_value(df, business))
    urls = []
    # The digest has every column read: Spark doesn't look for malformed lines alone.
    read = F.bit_xor(F.xxhash64(*business.names))
    for r in marked.groupBy(_PATH).agg(F.count("*").alias("rows"), F.bool_or(_BAD).alias("bad"), read).collect():
        counts[_plain(r[_PATH])] = r.rows
        if r.bad:
            urls.append(r[_PATH])
            bad[_plain(r[_PATH])] = "malformed line or value that does not cast"
    good = df.where(~F.col(_PATH).isin(urls)) if urls else df
    return FeedFiles(good.drop(_CORRUPT, _PATH), {p: n for p, n in counts.items() if p not in bad}, bad)


# ---- CSV ------------------------------------------------------------------------

CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "false", "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def read_csv_feed(spark: SparkSession, paths: list[str], business: StructType,
                  load_times: dict[str, _dt.datetime] | None = None, default_time=None,
                  null_values: str | None = None, multi_line: bool = False,
                  null_markers: tuple[str, ...] = ()) -> FeedFiles:
    """CSV files as text, bound by header name, with lineage.

    ``load_times`` gives a load time per file name (default ``default_time``).
    ``multi_line`` reads quoted fields that span lines; it is off by default
    because it keeps each file in one task instead of splitting it.
    ``null_markers`` lists further field values that mean NULL (such as
    ``NA`` or ``N/A``), compared exactly. A file without a header is bad.
    """
    headers = csv_headers(spark, paths)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        if headers.get(path):
            groups.setdefault(headers[path], []).append(path)
    out = None
    for header, files in groups.items():
        text_schema = StructType([StructField(h, StringType(), True) for h in header]
                                 + [StructField(_CORRUPT, StringType(), True)])
        reader = (spark.read.options(**CSV_READ).option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", _CORRUPT).schema(text_schema))
        if null_values is not None:
            reader = reader.option("nullValue", null_values)
        if multi_line:
            reader = reader.option("multiLine", "true")
        df = _stamped(reader.csv(files), load_times, default_time)

        def field(name: str):
            c = F.col(f"`{name}`")
            if null_markers:
                c = F.when(c.isin(*null_markers), F.lit(None).cast("string")).otherwise(c)
            return c.alias(name)

        keep = [field(f.name) if f.name in header else F.lit(None).cast("string").alias(f.name)
                for f in business.fields]
        part = df.select(*keep, "ingestion_ts", "source_file", _PATH, _CORRUPT)
        out = part if out is None else out.unionByName(part)
    return _checked(out, paths, business, {path: "no header line" for path in paths if not headers.get(path)})


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line, replacing the folder's content.

    Quotes are doubled inside quoted fields, outer spaces and tabs are kept,
    NULL and empty text are both written as an empty field, and timestamps
    keep their microseconds.
    """
    (df.write.mode("overwrite")
     .option("header", "true").option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", "")
     .option("timestampNTZFormat", TS_FORMAT).option("dateFormat", DATE_FORMAT)
     .option("encoding", "UTF-8")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back an ``export_csv`` folder under its schema; quoted values may hold line breaks."""
    return (spark.read.options(**CSV_READ).option("multiLine", "true").option("timestampNTZFormat", TS_FORMAT)
            .option("dateFormat", DATE_FORMAT).schema(schema).csv(path))


# ---- JSON Lines -------------------------------------------------------------------


def read_jsonl_feed(spark: SparkSession, paths: list[str], business: StructType,
                    load_times: dict[str, _dt.datetime] | None = None,
                    default_time=None) -> FeedFiles:
    """JSON Lines files as text fields, with lineage.

    Fields are read as declared names (unknown fields ignored, absent ones
    NULL). A file with a malformed line or an uncastable value is bad.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in business.fields]
                             + [StructField(_CORRUPT, StringType(), True)])
    df = (spark.read.schema(text_schema).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", _CORRUPT).option("encoding", "UTF-8").json(paths))
    return _checked(_stamped(df, load_times, default_time), paths, business, {})


def export_jsonl(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON Lines, replacing the folder's content.

    NULL fields are left out of an object; timestamps keep microseconds.
    """
    (df.write.mode("overwrite").option("timestampNTZFormat", TS_FORMAT).option("dateFormat", DATE_FORMAT)
     .option("encoding", "UTF-8").option("ignoreNullFields", "true").json(path))


def read_jsonl_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back an ``export_jsonl`` folder under its schema (strict)."""
    return (spark.read.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", TS_FORMAT)
            .option("dateFormat", DATE_FORMAT).json(path))


# ---- ingesting into the warehouse -----------------------------------------------

def read_feed(spark: SparkSession, feed, paths: list[str], load_times: dict[str, _dt.datetime] | None = None,
              default_time=None, fmt: str = "csv", multi_line: bool = False,
              null_markers: tuple[str, ...] = ()) -> FeedFiles:
    """The files of a feed (paths from ``list_files``) in its format; the load time is that of ``load_times`` by file name, else ``default_time``, else now."""
    if default_time is None:
        default_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if fmt == "csv":
        return read_csv_feed(spark, paths, feed.business, load_times, default_time, multi_line=multi_line, null_markers=null_markers)
    return read_jsonl_feed(spark, paths, feed.business, load_times, default_time)


def ingest_files(wh, feed, path: str | list[str], **options) -> int:
    """Append every file under ``path``, or each of a list of files, to the feed's raw table; compressed ones too.

    ``options`` are those of ``read_feed``. Good files are appended in one
    write; then ``LoadFailed`` is raised if any file was rejected. Returns the
    number of files appended. ``plans.landing`` also remembers what it loaded.
    """
    files = [f for p in (path if isinstance(path, list) else [path]) for f in list_files(wh.spark, p)]
    if not files:
        return 0
    found = read_feed(wh.spark, feed, files, **options)
    if found.rows is not None:
        wh.append(found.rows, "raw", feed.raw_table)
    if found.bad:
        raise LoadFailed(sorted(path.rsplit("/", 1)[-1] for path in found.bad), ", ".join(sorted(set(found.bad.values()))))
    return len(found.counts)
