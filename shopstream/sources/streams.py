"""Streaming readers: landing folders, JSON event files, the rate source.

Every file reader takes its schema up front and never infers one, so a file
with odd content cannot change the columns of a running query.

With ``archive_dir`` Spark moves each file there once the batch after its own has
begun, keeping its path below that folder.  Listing the landing folder then
takes no longer after months than on the first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstream.schema import EVENT_SCHEMA, RAW_LINE_SCHEMA, SEQUENCED_EVENT_SCHEMA, SHOP_EVENT_SCHEMA, TICK_SCHEMA


def _file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str,
    max_files_per_trigger: int | None,
    glob: str | None,
    options: dict | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Landing folders may hold sub-folders; take their files without reading folder names as columns.
    reader = reader.option("recursiveFileLookup", "true")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def typed_event_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Typed shop events (eight columns) from a folder of Parquet files, oldest file first."""
    return _file_stream(spark, path, SHOP_EVENT_SCHEMA, "parquet", max_files_per_trigger, glob, archive_dir=archive_dir)


def raw_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Raw landing line records (``file_name, line_no, line, arrival_ts``) from Parquet files."""
    return _file_stream(spark, path, RAW_LINE_SCHEMA, "parquet", max_files_per_trigger, glob, archive_dir=archive_dir)


def sequenced_event_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Typed shop events with their producers' ``event_seq`` from Parquet files."""
    return _file_stream(spark, path, SEQUENCED_EVENT_SCHEMA, "parquet", max_files_per_trigger, glob, archive_dir=archive_dir)


def tick_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Ticks (``value, timestamp``) from Parquet files, as a stream."""
    return _file_stream(spark, path, TICK_SCHEMA, "parquet", max_files_per_trigger, glob, archive_dir=archive_dir)


def json_event_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = EVENT_SCHEMA,
    max_files_per_trigger: int | None = None,
    mode: str = "PERMISSIVE",
    timestamp_format: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Events from JSON-lines files under the fixed schema, each new file read once."""
    options = {"mode": mode, "timeZone": "UTC"}
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    return _file_stream(spark, path, schema, "json", max_files_per_trigger, None, options, archive_dir)


def rate_stream(spark: SparkSession, rows_per_second: int = 5) -> DataFrame:
    """Live ticks from Spark's rate source: ``timestamp, value``."""
    return spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()


def rate_micro_batch_stream(spark: SparkSession, rows_per_batch: int, start_timestamp_ms: int = 0) -> DataFrame:
    """Repeatable ticks: ``rows_per_batch`` rows a batch with timestamps fixed by ``start_timestamp_ms``."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", int(rows_per_batch))
        .option("startTimestamp", int(start_timestamp_ms))
        .load()
    )
