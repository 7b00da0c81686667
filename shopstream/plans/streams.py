"""Stream jobs: a streaming source, an operator, an output mode and a sink.

Every job takes the streaming DataFrame it reads (from ``shopstream.sources
.streams``), a work folder for its checkpoint and output, and a trigger.  The
default trigger processes what is available and stops; pass
``{"processingTime": "10 seconds"}`` to keep a job running until stopped.
Results are read back from the sink as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.events import count_by, filter_event_types, window_counts
from shopstream.operators.landing import parse_landing_lines
from shopstream.operators.segments import segment_customers
from shopstream.schema import EVENT_FIELDS, EVENT_SCHEMA
from shopstream.session import ROCKSDB_STATE_CONF
from shopstream.sinks import json_options
from shopstream.streaming import runner
from shopstream.streaming.first_rows import FirstRows, new_keys_beside_rows
from shopstream.streaming.keyed_table import KeyedTable
from shopstream.streaming.lateness import CountsAndLateRows, counts_beside_events
from shopstream.streaming.report import BatchReport, read_report
from shopstream.streaming.watermark import batch_watermark, watermark_column

WINDOW = "5 minutes"
SLIDE = "1 minute"
DELAY = "1 minute"

#: Batches merged into a keyed table between compactions.
COMPACT_EVERY = 100

#: A batch holds far more users than the 128 after which Spark turns to sorting every row to build their sets of event types.
#: Up to so many keys a task, some tens of MB, the sets are built in memory.
SEGMENT_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "200000"}

WINDOW_KEYS = ["window_start", "event_type"]
SEGMENT_KEYS = ["window_start", "user_id"]


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return f"{work_dir}/{name}/checkpoint", f"{work_dir}/{name}/out"


def _final(spark, run, mode, keys):
    if mode == "append":
        return runner.appended_rows(spark, run)
    if mode == "update":
        return runner.updated_rows(spark, run, keys)
    return runner.complete_rows(spark, run)


def windowed_counts(
    events: DataFrame,
    work_dir: str,
    mode: str = "update",
    size: str = WINDOW,
    slide: str | None = None,
    by: str = "event_type",
    delay: str | None = DELAY,
    trigger: dict | None = None,
    name: str = "windowed_counts",
    state_partitions: int | None = None,
) -> DataFrame:
    """Counts per event-time window and key, kept as stream state under a watermark.

    append: each window once, when the watermark passes its end; update: the
    current count of every window a batch touched; complete: the whole table
    every batch.  Returns the final result.
    """
    spark = events.sparkSession
    result = window_counts(events.select("timestamp", by), by, size, slide, watermark=delay)
    checkpoint, out = _paths(work_dir, name)
    run = runner.run_to_folders(result, out, checkpoint, mode, trigger, name, state_partitions)
    return _final(spark, run, mode, ["window_start", by])


def customer_segments(
    events: DataFrame,
    work_dir: str,
    mode: str = "update",
    size: str = WINDOW,
    delay: str = DELAY,
    trigger: dict | None = None,
    name: str = "customer_segments",
    checkpoint: str | None = None,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Segment per user and window, revised as events arrive (update) or once final (append)."""
    spark = events.sparkSession
    result = segment_customers(events.select("timestamp", "user_id", "event_type"), size, watermark=delay)
    default_ck, default_out = _paths(work_dir, name)
    run = runner.run_to_folders(result, out_dir or default_out, checkpoint or default_ck, mode, trigger, name, state_partitions, SEGMENT_CONF)
    return _final(spark, run, mode, SEGMENT_KEYS)


def category_segments(
    events: DataFrame, work_dir: str, mode: str = "update", size: str = WINDOW, delay: str = DELAY, trigger: dict | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Segment per product category and window, by what all customers did in it.

    There are few categories and each holds many events; every task first
    gathers the event types it saw, so a heavy category costs one row per task.
    """
    labelled = segment_customers(events.select("timestamp", "category", "event_type"), size, user_col="category", watermark=delay)
    result = labelled.withColumnRenamed("user_id", "category")
    checkpoint, out_dir = _paths(work_dir, "category_segments")
    run = runner.run_to_folders(result, out_dir, checkpoint, mode, trigger, "category_segments", state_partitions)
    return _final(events.sparkSession, run, mode, ["window_start", "category"])


def segment_revisions(
    events: DataFrame, work_dir: str, size: str = WINDOW, delay: str = DELAY, trigger: dict | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Every row update mode emitted, with its batch id: the history of each user's label per window."""
    spark = events.sparkSession
    result = segment_customers(events.select("timestamp", "user_id", "event_type"), size, watermark=delay)
    checkpoint, out = _paths(work_dir, "segment_revisions")
    run = runner.run_to_folders(result, out, checkpoint, "update", trigger, "segment_revisions", state_partitions, SEGMENT_CONF)
    rows = runner.read_batches(spark, run.out_dir, run.schema)
    return rows.select(runner.BATCH_ID, *run.schema.fieldNames())


def running_counts(
    events: DataFrame,
    work_dir: str,
    by: str = "event_type",
    trigger: dict | None = None,
    name: str = "running_counts",
    checkpoint: str | None = None,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """All-time count per key with no watermark, the whole table emitted every batch (complete mode)."""
    spark = events.sparkSession
    result = count_by(events.select(by), by)
    default_ck, default_out = _paths(work_dir, name)
    run = runner.run_to_folders(result, out_dir or default_out, checkpoint or default_ck, "complete", trigger, name, state_partitions)
    return runner.complete_rows(spark, run)


def passthrough(events: DataFrame, work_dir: str, trigger: dict | None = None, name: str = "passthrough") -> DataFrame:
    """Rows as they come, handed batch by batch to the per-batch sink (append mode)."""
    spark = events.sparkSession
    checkpoint, out = _paths(work_dir, name)
    run = runner.run_to_folders(events, out, checkpoint, "append", trigger, name)
    return runner.appended_rows(spark, run)


def purchases(events: DataFrame, work_dir: str, trigger: dict | None = None) -> DataFrame:
    """Purchase events only, no aggregation."""
    return passthrough(filter_event_types(events, ["purchase"]), work_dir, trigger, "purchases")


def landing_events(lines: DataFrame) -> DataFrame:
    """Typed events from a stream of raw landing lines (permissive, blank lines dropped)."""
    return parse_landing_lines(lines)


def ingest_to_table(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Append typed rows of newly landed lines to a Parquet table.

    Spark's file sink commits each batch in its metadata log, so every landing
    file is committed exactly once, also across restarts on the same checkpoint;
    readers of the folder see committed files only.
    """
    spark = lines.sparkSession
    query = (
        parse_landing_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(table_dir)
    )
    runner.drain(query)
    return spark.read.parquet(table_dir)


def json_file_sink(events: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, max_records_per_file: int | None = None) -> DataFrame:
    """Write the six event fields into a folder of JSON-lines files, exactly once; return them read back."""
    spark = events.sparkSession
    writer = events.select(*EVENT_FIELDS).writeStream.format("json").outputMode("append").option("checkpointLocation", checkpoint)
    for key, value in json_options(max_records_per_file).items():
        writer = writer.option(key, value)
    query = writer.trigger(**(trigger or {"availableNow": True})).start(folder)
    runner.drain(query)
    return spark.read.schema(EVENT_SCHEMA).options(**json_options()).json(folder)


def batch_report(
    events: DataFrame, work_dir: str, trigger: dict | None = None, show_rows: int = 20, delay: str = DELAY, name: str = "batch_report"
) -> DataFrame:
    """Show every micro-batch's rows on the console and keep a row about it.

    Returns ``batch_id, arrival_ts, row_count, watermark, late_rows``, one row
    per batch, also for those without rows.  ``arrival_ts`` is null where events carry
    none; without event times there is no watermark and nothing is late.
    """
    spark = events.sparkSession
    checkpoint, out = _paths(work_dir, name)
    timed = events.withWatermark("timestamp", delay) if "timestamp" in events.columns else events
    query = runner.start_stream(timed, BatchReport(out, checkpoint, show_rows), checkpoint, "append", trigger, name)
    runner.drain(query)
    return read_report(spark, out)


def counts_with_late_rows(
    events: DataFrame,
    work_dir: str,
    by: str = "event_type",
    size: str = WINDOW,
    delay: str = DELAY,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    name: str = "counts_with_late_rows",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts per window and key, the rows that came too late for them, and a report of every batch, from one query.

    The counts are those of ``windowed_counts`` in update mode.  Every event with
    a time is either counted or among the late rows.
    """
    spark = events.sparkSession
    checkpoint, out = _paths(work_dir, name)
    result = counts_beside_events(events, by, size, delay)
    sink = CountsAndLateRows(out, checkpoint, by, size)
    runner.drain(runner.start_stream(result, sink, checkpoint, "update", trigger, name, state_partitions))
    return sink.counts(spark, result.schema), sink.late_events(spark, result.schema), sink.report(spark)


def late_event_quarantine(events: DataFrame, work_dir: str, trigger: dict | None = None, state_partitions: int | None = None) -> DataFrame:
    """Events that came too late for their window, with the batch and window; the window counts go on as usual."""
    return counts_with_late_rows(events, work_dir, trigger=trigger, state_partitions=state_partitions)[1]


def batch_progress(events: DataFrame, work_dir: str, trigger: dict | None = None, state_partitions: int | None = None) -> DataFrame:
    """Per batch of the window counts: input rows, the watermark in force and the rows dropped as late."""
    report = counts_with_late_rows(events, work_dir, trigger=trigger, state_partitions=state_partitions)[2]
    return report.select("batch_id", "arrival_ts", F.col("row_count").alias("input_rows"), "watermark", "late_rows")


def first_deliveries(
    events: DataFrame,
    work_dir: str,
    key: str = "event_seq",
    order: tuple[str, ...] = ("arrival_ts", "file_name"),
    trigger: dict | None = None,
    state_partitions: int | None = None,
    name: str = "first_deliveries",
) -> DataFrame:
    """Append events to a table that holds each ``key`` once, by the row first in ``order``; copies are dropped however late they come.

    Rows without an event time are events like any other.  A null key is one key.
    The keys seen are kept in RocksDB, on disk, as their number has no limit.
    """
    spark = events.sparkSession
    checkpoint, out = _paths(work_dir, name)
    result = new_keys_beside_rows(events, key)
    sink = FirstRows(out, key, list(order))
    runner.drain(runner.start_stream(result, sink, checkpoint, "append", trigger, name, state_partitions, ROCKSDB_STATE_CONF))
    return runner.read_batches(spark, out, events.schema).drop(runner.BATCH_ID)


def closed_window_audit(
    events: DataFrame, recorded: DataFrame, work_dir: str, by: str = "event_type", trigger: dict | None = None, state_partitions: int | None = None
) -> DataFrame:
    """What lateness cost each closed window: its count as the stream emitted it, and as ``recorded``, a table of the same events, gives it.

    Returns ``window_start, window_end, <by>, streamed_count, table_count,
    missed_count`` of the windows closed at the stream's last watermark.  A window
    whose events all came too late was never emitted and has a streamed count of 0.
    """
    spark = events.sparkSession
    name = "audited_counts"
    streamed = windowed_counts(events, work_dir, "append", by=by, trigger=trigger, name=name, state_partitions=state_partitions)
    checkpoint, out = _paths(work_dir, name)
    closed_at = batch_watermark(spark, checkpoint, max(runner.written_batch_ids(spark, out), default=-1))
    keys = ["window_start", "window_end", by]
    # Both counts in one column each and one sum per key: null keys meet without a join.
    none = F.lit(0).cast("bigint")
    emitted = streamed.select(*keys, F.col("event_count").alias("streamed_count"), none.alias("table_count"))
    counted = window_counts(recorded, by).select(*keys, none.alias("streamed_count"), F.col("event_count").alias("table_count"))
    both = emitted.unionByName(counted).where(F.col("window_end") <= watermark_column(closed_at))
    sums = both.groupBy(*keys).agg(F.sum("streamed_count").alias("streamed_count"), F.sum("table_count").alias("table_count"))
    return sums.withColumn("missed_count", F.col("table_count") - F.col("streamed_count"))


def upsert_segments(
    events: DataFrame, work_dir: str, size: str = WINDOW, delay: str = DELAY, trigger: dict | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Merge each batch's revised labels into a table keyed by (window_start, user_id)."""
    spark = events.sparkSession
    result = segment_customers(events.select("timestamp", "user_id", "event_type"), size, watermark=delay)
    return _upsert(spark, result, work_dir, "segments_upsert", SEGMENT_KEYS, trigger, state_partitions, SEGMENT_CONF)


def upsert_sliding_counts(events: DataFrame, work_dir: str, trigger: dict | None = None, state_partitions: int | None = None) -> DataFrame:
    """Merge each batch's changed sliding-window counts into a table keyed by (window_start, event_type)."""
    spark = events.sparkSession
    result = window_counts(events.select("timestamp", "event_type"), "event_type", WINDOW, SLIDE, watermark=DELAY)
    return _upsert(spark, result, work_dir, "sliding_upsert", WINDOW_KEYS, trigger, state_partitions)


def _upsert(spark: SparkSession, result: DataFrame, work_dir: str, name: str, keys: list[str], trigger, state_partitions=None, conf=None):
    checkpoint, out = _paths(work_dir, name)
    table = KeyedTable(out, keys, COMPACT_EVERY)
    query = runner.start_stream(result, table.merge_batch, checkpoint, "update", trigger, name, state_partitions, conf)
    runner.drain(query)
    return table.read(spark, result.schema)
