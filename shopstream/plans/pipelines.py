"""The feed's seven standing pipelines, each a source, a transform, an output mode and a sink.

Defaults are the feed's: a rate source of 5 ticks a second, 5-minute windows
(sliding by 1 minute), a 1-minute watermark.  Each runs until stopped on a
processing-time trigger unless another trigger is given, and hands every
micro-batch to a callback or the console; without either, its rows are shown and a
row about it is stored beside the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.events import count_by, filter_event_types, window_counts
from shopstream.operators.segments import segment_customers
from shopstream.operators.synth import rate_events
from shopstream.sources.streams import json_event_stream, rate_stream
from shopstream.streaming import runner
from shopstream.streaming.report import BatchReport

LIVE = {"processingTime": "5 seconds"}


def _start(result: DataFrame, checkpoint: str, mode: str, callback, trigger, console: bool, state_partitions=None) -> StreamingQuery:
    if console:
        return runner.run_to_console(result, checkpoint, mode, trigger or LIVE)
    return runner.start_stream(result, callback or BatchReport(f"{checkpoint.rstrip('/')}-report"), checkpoint, mode, trigger or LIVE, state_partitions=state_partitions)


def rate_events_pipeline(spark: SparkSession, checkpoint: str, rows_per_second: int = 5, seed: int = 42,
                         callback: Callable | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Rate ticks turned into user events (u0..u99, view or purchase), append mode, per-batch callback."""
    return _start(rate_events(rate_stream(spark, rows_per_second), seed), checkpoint, "append", callback, trigger, False)


def purchases_pipeline(spark: SparkSession, checkpoint: str, rows_per_second: int = 5, seed: int = 42,
                       callback: Callable | None = None, trigger: dict | None = None) -> StreamingQuery:
    """The rate events, purchases only, append mode."""
    events = filter_event_types(rate_events(rate_stream(spark, rows_per_second), seed), ["purchase"])
    return _start(events, checkpoint, "append", callback, trigger, False)


def json_ingest_pipeline(spark: SparkSession, landing_dir: str, checkpoint: str,
                         callback: Callable | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Typed rows of each new JSON-lines file in the landing folder, append mode."""
    return _start(json_event_stream(spark, landing_dir), checkpoint, "append", callback, trigger, False)


def running_counts_pipeline(spark: SparkSession, landing_dir: str, checkpoint: str,
                            callback: Callable | None = None, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """All-time count per event type, the whole table every batch (complete mode)."""
    result = count_by(json_event_stream(spark, landing_dir).select("event_type"), "event_type")
    return _start(result, checkpoint, "complete", callback, trigger, False, state_partitions)


def tumbling_counts_pipeline(spark: SparkSession, landing_dir: str, checkpoint: str, console: bool = True,
                             callback: Callable | None = None, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Final count per 5-minute window and type, each window once when the watermark passes it (append)."""
    events = json_event_stream(spark, landing_dir).select("timestamp", "event_type")
    return _start(window_counts(events, watermark="1 minute"), checkpoint, "append", callback, trigger, console, state_partitions)


def sliding_counts_pipeline(spark: SparkSession, landing_dir: str, checkpoint: str, console: bool = True,
                            callback: Callable | None = None, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running count per type in 5-minute windows starting every minute (update mode)."""
    events = json_event_stream(spark, landing_dir).select("timestamp", "event_type")
    result = window_counts(events, slide="1 minute", watermark="1 minute")
    return _start(result, checkpoint, "update", callback, trigger, console, state_partitions)


def customer_segments_pipeline(spark: SparkSession, landing_dir: str, checkpoint: str, console: bool = True,
                               callback: Callable | None = None, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Segment per user and 5-minute window, revised as events arrive (update mode)."""
    events = json_event_stream(spark, landing_dir).select("timestamp", "user_id", "event_type")
    return _start(segment_customers(events, watermark="1 minute"), checkpoint, "update", callback, trigger, console, state_partitions)
