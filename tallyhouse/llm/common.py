"""What the corpus operators share: reading, written intermediate tables,
running totals over a globally sorted table, and connected components."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import fresh_folder

#: A word of a text: a run of anything but ASCII white space. ``bytes.split()`` cuts the same words.
WORD = r"[^\x20\x09-\x0D]+"


def ship_by_value(module: str) -> None:
    """Send the functions of ``module`` to Python workers as code, so that workers need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs its own tasks
    only, and a step that isn't repeatable (such as sampled range borders) is
    run once.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    if _on_the_way:
        _on_the_way[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_on_the_way: list[list[str]] = []


def settled(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """``make()`` stored, and the tables that it stored on the way deleted again."""
    _on_the_way.append([])
    try:
        result = stored(make(), purpose)
        final = _on_the_way[-1].pop()
    finally:
        for path in _on_the_way.pop():
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    if _on_the_way:
        _on_the_way[-1].append(final)
    return result


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings (dots written as ``__``) that hold inside the block."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_sorted(df: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """``df`` dealt into ranges of ``order`` and stored, with the number of each row's range in ``part``."""
    ranges = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    return stored(ranges.withColumn("part", F.spark_partition_id()), purpose)


def running_total(ranged: DataFrame, order: list[str], value: Column, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all earlier rows in ``order`` (within ``by``).

    ``ranged`` comes from ``range_sorted`` over ``by`` and ``order``. Each
    range sums its own rows; only one total for each range (and ``by`` value
    in it) is summed across ranges, so no task sees more than a range.
    """
    keys = ["part", *by]
    totals = ranged.groupBy(*keys).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("range_start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(starts, keys).withColumn(name, F.col(name) + F.col("range_start")).drop("range_start")


def components(links: DataFrame, purpose: str) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): ``node`` and ``root``, the smallest node it reaches.

    Alternates two steps until nothing moves: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest path. Each round is
    stored; no group of links meets in one Python task or on the driver.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), purpose)
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.where("u <> v").distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        joined = hung.join(least, "u")
        edges = stored(
            joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).distinct(), purpose)
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.countDistinct("u")).first())
        if now == before and now[0] == now[2]:
            roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = now
