"""Exports of stored tables as files other systems can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import fresh_folder
from tallyhouse.sources import files
from tallyhouse.sources.tables import load_inputs


def export_and_read_back_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as CSV (replacing its content) and read it back."""
    files.export_csv(df, path)
    return files.read_csv_export(df.sparkSession, path, df.schema)


def export_and_read_back_jsonl(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as JSON Lines (replacing its content) and read it back."""
    files.export_jsonl(df, path)
    return files.read_jsonl_export(df.sparkSession, path, df.schema)


def export_csv_at(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``folder``'s raw customers as CSV under the shared folder and read them back."""
    raw = load_inputs(spark, folder).raw_customers
    return export_and_read_back_csv(raw, fresh_folder(spark, "export-customers-csv"))


def export_jsonl_at(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``folder``'s raw click events as JSON Lines under the shared folder and read them back."""
    raw = load_inputs(spark, folder).raw_web_events
    return export_and_read_back_jsonl(raw, fresh_folder(spark, "export-web-events-jsonl"))
