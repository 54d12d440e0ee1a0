"""Time, money and schema column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_utc(col: Column | str) -> Column:
    """Lenient timestamp parse to a UTC wall-clock ``timestamp_ntz``.

    Timestamps pass through. Text with an offset is converted to UTC, text
    without one is taken as UTC, and text that does not parse gives NULL.
    Needs a session in UTC (see ``tallyhouse.session``).
    """
    c = _c(col)
    return F.try_to_timestamp(c.cast("string")).cast("timestamp_ntz")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a UTC timestamp; NULL stays NULL."""
    return F.to_date(_c(col))


def gross_revenue(quantity: Column | str = "quantity", price: Column | str = "unit_price",
                  discount: Column | str = "discount_amount") -> Column:
    """Net order revenue: quantity times price less one discount per order.

    Exact decimal (``decimal(24,2)`` for the stored types), not floored at
    zero, NULL when any operand is NULL.
    """
    return _c(quantity) * _c(price) - _c(discount)


def _cast_value(col: Column, target) -> Column:
    """ANSI cast that raises on bad input; money rounds half away from zero."""
    if isinstance(target, DecimalType):
        # Parse at a wider scale first, then round to the column's scale, so
        # '12.345' becomes 12.35 rather than failing or truncating.
        wide = DecimalType(min(38, target.precision + 10), min(38, target.scale + 10))
        return F.round(col.cast(wide), target.scale).cast(target)
    if target.simpleString() == "boolean":
        # 'True' / 'False' as written by the feeds; ANSI cast accepts both cases.
        return col.cast(target)
    return col.cast(target)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows bound to a declared schema by column name.

    Columns are matched by name (in any order), cast with errors raised rather
    than nulled, money rounded to the declared scale half away from zero;
    columns the input lacks are NULL; extra input columns are dropped.
    Needs ANSI mode (set by ``tallyhouse.session.prepare``).
    """
    present = {name.lower(): name for name in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_cast_value(F.col(f"`{src}`"), field.dataType).alias(field.name))
    return df.select(*cols)


def with_source(df: DataFrame, label: str | None = None) -> DataFrame:
    """``source_file``: the given label (such as ``payments_api``), else the
    base name of the file each row was read from."""
    value = F.lit(label) if label is not None else F.col("_metadata.file_name")
    return df.withColumn("source_file", value)


def with_load_time(df: DataFrame, as_of=None) -> DataFrame:
    """``ingestion_ts``: one value for the whole load, the given time or the
    session's current local time (fixed once per query)."""
    value = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return df.withColumn("ingestion_ts", value)
