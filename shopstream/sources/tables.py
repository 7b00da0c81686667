"""Batch readers for the feed's Parquet tables.

Each reader returns a lazy scan: filters and column selections applied later
reach the Parquet reader (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_EVENTS = "shop_events"
RAW_LINES = "raw_lines"
TICKS = "ticks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events as picked up from the landing folder (eight columns)."""
    return read_table(spark, data_dir, SHOP_EVENTS)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files as text: ``file_name, line_no, line, arrival_ts``."""
    return read_table(spark, data_dir, RAW_LINES)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-source ticks: ``value, timestamp``."""
    return read_table(spark, data_dir, TICKS)
