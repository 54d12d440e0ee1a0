"""Keep one version per key, by arrival order.

Written as ``row_number() == 1`` over a window partitioned by the key and
ordered by the arrival column. Spark plans this as a *partial*
``WindowGroupLimit`` before the shuffle (each map task keeps only its best row
per key), then the final window after it, so a hot key, such as the NULL key
or a shared guest account holding a large share of the rows, reaches its
reducer as at most one row per map task, never as the whole group. Unlike an
aggregate of the whole row, the window lets later projections prune unused
columns down to the scan. NULL keys form one group, as in a GROUP BY.

Rows that tie on the order column within a key must be exact copies (the
feeds promise it), so which copy wins does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def keep_version(df: DataFrame, key: str | list[str], order_col: str, keep: str = "last") -> DataFrame:
    """One row per key: the row with the greatest (``keep='last'``) or the
    smallest (``keep='first'``) value of ``order_col``; columns unchanged."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    keys = [key] if isinstance(key, str) else list(key)
    order = F.desc_nulls_last(order_col) if keep == "last" else F.asc_nulls_last(order_col)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_first(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    return keep_version(df, key, order_col, "first")


def keep_last(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    return keep_version(df, key, order_col, "last")
