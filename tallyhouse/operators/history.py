"""Dated versions of a key's attributes from its load history (type-2 history).

Loads of one key are ordered by their load time; copies within one load are
merged. A version starts at each load whose tracked values differ from the
previous load's (NULL equal to NULL); an equal load only continues it. Each
version is valid from its first load until the next version starts.

The window runs per key over that key's distinct loads, so its size is
bounded by the number of loads, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _loads(df: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    """One row per (key, load): copies merged, NULL keys left out."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key, order_col)
        .agg(F.max(F.struct(*[F.col(c) for c in columns])).alias("__v"))
    )


def _versions_of_loads(loads: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    by_key = Window.partitionBy(key).orderBy(order_col)
    starts = loads.withColumn("__prev", F.lag("__v").over(by_key)).where(
        F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(F.col("__v"))
    )
    dated = starts.withColumn("valid_to", F.lead(order_col).over(by_key))
    return dated.select(
        key, *[F.col(f"__v.{c}").alias(c) for c in columns],
        F.col(order_col).alias("valid_from"), "valid_to",
    )


def versions(df: DataFrame, key: str, order_col: str, columns: list[str]) -> DataFrame:
    """Versions of ``columns`` per ``key``: key, columns, valid_from, valid_to."""
    return _versions_of_loads(_loads(df, key, order_col, columns), key, order_col, columns)


def merge_versions(history: DataFrame, new_rows: DataFrame, key: str, order_col: str,
                   columns: list[str]) -> DataFrame:
    """Merge later loads into an existing version table.

    Keys absent from ``new_rows`` keep their rows untouched; for the others the
    stored version starts and the new loads are re-dated together. Exact when
    the new loads are later than the key's stored loads, as with daily loads;
    an earlier (back-dated) load needs a rebuild with ``versions``.
    """
    fresh = _loads(new_rows, key, order_col, columns)
    touched = fresh.select(F.col(key).alias("__k")).distinct()
    kept = history.join(touched, F.col(key) == F.col("__k"), "left_anti")
    stored = history.join(touched, F.col(key) == F.col("__k"), "left_semi").select(
        key, F.col("valid_from").alias(order_col), F.struct(*[F.col(c) for c in columns]).alias("__v")
    )
    redone = _versions_of_loads(stored.unionByName(fresh), key, order_col, columns)
    return kept.select(*redone.columns).unionByName(redone)
