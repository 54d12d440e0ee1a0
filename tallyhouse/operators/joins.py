"""Key joins used by the marts and the constraint tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(left: DataFrame, right: DataFrame, key: str, columns: list[str],
           right_key: str | None = None) -> DataFrame:
    """Left join: every left row, plus ``columns`` of the right row whose key
    equals the left row's ``key``. A NULL key matches nothing.

    The right side must hold at most one row per key. Left rows with a NULL
    key are spread over the shuffle by a hash of the row instead of all
    landing in the partition of NULL; the extra ``isNotNull`` condition keeps
    them from ever matching.
    """
    rkey = right_key or key
    r_alias = "__r_key"
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]).cast("string"))
    lk = F.coalesce(F.col(key), spread)
    right_side = right.where(F.col(rkey).isNotNull()).select(
        F.col(rkey).alias(r_alias), *[F.col(c) for c in columns]
    )
    joined = left.withColumn("__l_key", lk).join(
        right_side, (F.col("__l_key") == F.col(r_alias)) & F.col(key).isNotNull(), "left"
    )
    return joined.drop("__l_key", r_alias)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``field`` value of the parent.

    Returns one row ``(failures)``. The child is first reduced to one row per
    distinct value with its row count (partial aggregation before the
    shuffle, so a hot value costs nothing extra), then anti-joined with the
    distinct parent values.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).count()
    parents = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("__p")).distinct()
    missing = values.join(parents, F.col("__v") == F.col("__p"), "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("failures"))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """The child rows behind ``orphan_counts``, all columns kept."""
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("__v")).distinct()
    parents = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("__p")).distinct()
    missing = values.join(parents, F.col("__v") == F.col("__p"), "left_anti")
    return child.join(missing, F.col(column) == F.col("__v"), "left_semi")
