"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tallyhouse import schemas
from tallyhouse.plans import reference_sql

TABLES = [f.table for f in schemas.FEEDS]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalize(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def reference_rows(folder: str, name: str):
    con = duck(folder)
    return con.execute(reference_sql.statement(name)).fetchall()


def assert_same(spark_df, folder: str, name: str, places: int = 9, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = reference_rows(folder, name)
    assert len(got_rows) == len(want_rows), (name, len(got_rows), len(want_rows))
    if ordered:
        assert [tuple(_norm(v, places) for v in r) for r in got_rows] == [
            tuple(_norm(v, places) for v in r) for r in want_rows
        ]
    got, want = normalize(got_rows, places), normalize(want_rows, places)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{name}: missing {missing} extra {extra}")
