"""Input profiling and the account of rows staging drops.

``raw_profile`` counts rows, NULLs and distinct values of every input column.
The table is unpivoted to (column, value) pairs and grouped once, rather than
one distinct count per column, which Spark would plan as one copy of the data
per column.

``rejected_rows`` gives every input row that staging does not keep exactly one
reason, so that input rows = staged rows + rejected rows for each table. A first
scan of keys and arrivals finds the keys with several rows; a second one compares
each row with its key's kept arrival (one shuffle of the input by key). Only kept
rows of such keys are then merged with their copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.common import default_warehouse
from tallyhouse.sources.tables import Inputs, load_inputs

def profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, distinct_values) per column; zeros for an empty table."""
    cols = df.columns
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in cols
    ])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = df.sparkSession.createDataFrame([(c, None, 0) for c in cols], "column_name string, value string, n long")
    per_column = per_value.unionByName(columns).groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    return per_column.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                             "distinct_values")


def raw_profile(inputs: Inputs) -> DataFrame:
    """Profiles of the six input tables."""
    out = None
    for name, df in inputs.by_table().items():
        p = profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


# A chosen version that staging still drops, by table: (kept column test, reason).
_FILTERS = {
    "source_orders": (lambda: F.col("quantity") > 0, "non_positive_quantity"),
    "raw_payments": (lambda: F.col("amount_paid") >= 0, "negative_or_null_amount"),
}


def _labelled(df: DataFrame, feed: schemas.Feed) -> DataFrame:
    """Every input row with ``chosen``, whether it carries its key's kept arrival,
    and ``repeated``, whether its key has other rows.

    Only keys with several rows are joined back. The join takes the NULL key like
    any other, and adaptive execution splits a key with very many rows.
    """
    pick = F.max if feed.keep == "last" else F.min
    repeated = df.groupBy(F.col(feed.key).alias("__k")).agg(
        pick(feed.order_col).alias("__best"), F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1)
    arrival = F.col(feed.order_col)
    return df.join(repeated, F.col(feed.key).eqNullSafe(F.col("__k")), "left").select(
        *[F.col(f"`{c}`") for c in df.columns], (arrival == F.coalesce("__best", arrival)).alias("chosen"),
        F.col("__rows").isNotNull().alias("repeated"))


def rejected_rows(inputs: Inputs) -> DataFrame:
    """Every dropped input row: (table_name, reason, copies, row_json).

    Rows of older arrivals are listed one by one (``copies`` 1), and so is a
    key's only row if it fails its table's filter. The kept arrival of a repeated
    key may have identical copies: they are merged, one copy is staged or listed
    with the filter's reason, and the others are superseded. Rows without an
    arrival time can't be compared and aren't listed.
    """
    out = None
    for feed in schemas.FEEDS:
        df = inputs.by_table()[feed.table].where(F.col(feed.order_col).isNotNull())
        lab = _labelled(df, feed)
        columns = [F.col(f"`{c}`") for c in df.columns]
        keeps, reason = _FILTERS.get(feed.table, (lambda: F.lit(True), None))
        dropped = ~F.coalesce(keeps(), F.lit(False))
        single = lab.where(~F.col("chosen") | (~F.col("repeated") & dropped)).select(
            F.when(F.col("chosen"), reason).otherwise("superseded").alias("reason"),
            F.lit(1).cast("bigint").alias("copies"), *columns)
        kept = lab.where(F.col("chosen") & F.col("repeated")).groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
        reasons = F.array(
            F.struct(F.lit("superseded").alias("reason"), (F.col("__copies") - 1).alias("copies")),
            F.struct(F.lit(reason).alias("reason"), dropped.cast("bigint").alias("copies")))
        merged = kept.select(F.inline(reasons), *columns).where(F.col("copies") > 0)
        part = single.unionByName(merged).select(
            F.lit(feed.table).alias("table_name"), "reason", "copies", F.to_json(F.struct(*columns)).alias("row_json"))
        out = part if out is None else out.unionByName(part)
    return out


def rejected_summary(rejected: DataFrame) -> DataFrame:
    """(table_name, reason, rows) with rows > 0."""
    return rejected.groupBy("table_name", "reason").agg(F.sum("copies").cast("bigint").alias("rows")).where(
        F.col("rows") > 0)


def load_deliveries(inputs: Inputs) -> DataFrame:
    """What each feed's deliveries of each day brought.

    One row per table and date, from the first load date of any feed to the
    last, with zeros for days without a delivery. Every row counts once: its
    key is NULL, or it repeats a row of the same load, or its key is new, or it
    changes the key's latest earlier row or doesn't. Later deliveries never
    change earlier dates. Copies are merged before a key's loads are compared.
    """
    counts = None
    for feed in schemas.LANDED_FEEDS:
        df, key = inputs.by_table()[feed.table], F.col(feed.key)
        day = F.to_date("ingestion_ts").alias("load_date")
        nulls = df.where(key.isNull()).groupBy(day).agg(F.count("*").alias("null_key_rows"))
        loads = df.where(key.isNotNull()).groupBy(feed.key, "ingestion_ts").agg(
            F.count("*").alias("copies"), F.first(F.struct(*feed.business.names)).alias("row"))
        before = F.lag("row").over(Window.partitionBy(feed.key).orderBy("ingestion_ts"))
        same = F.col("before").eqNullSafe(F.col("row"))
        known = loads.withColumn("before", before).groupBy(day).agg(
            F.count_if(F.col("before").isNull()).alias("new_rows"), F.count_if(F.col("before").isNotNull() & ~same).alias("changed_rows"),
            F.count_if(F.col("before").isNotNull() & same).alias("unchanged_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"))
        part = known.unionByName(nulls, allowMissingColumns=True).withColumn("table_name", F.lit(feed.table))
        counts = part if counts is None else counts.unionByName(part)
    kinds = ["new_rows", "changed_rows", "unchanged_rows", "repeated_rows", "null_key_rows"]
    # A few rows a day from here on.
    days = counts.agg(F.sequence(F.min("load_date"), F.max("load_date")).alias("days")).select(F.explode("days").alias("load_date"))
    tables = F.explode(F.array(*[F.lit(feed.table) for feed in schemas.LANDED_FEEDS])).alias("table_name")
    found = days.select("load_date", tables).unionByName(counts, allowMissingColumns=True).groupBy("table_name", "load_date").agg(
        *[F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in kinds])
    return found.select("table_name", "load_date", sum((F.col(kind) for kind in kinds[1:]), F.col(kinds[0])).alias("row_count"), *kinds)


def load_delivery_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """What the deliveries of each feed and day of ``folder`` brought."""
    return load_deliveries(load_inputs(spark, folder))


def raw_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of ``folder``'s six input tables."""
    return raw_profile(load_inputs(spark, folder))


def rejected_rows_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dropped rows as ``meta.rejected_rows`` and report them per
    table and reason."""
    wh = default_warehouse(spark)
    stored = wh.publish_table(rejected_rows(load_inputs(spark, folder)), "rejected_rows", layer="meta")
    return rejected_summary(stored)
