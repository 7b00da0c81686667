"""Synthetic events: rate-tick events, and shop events written as landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.operators.events import filter_event_types
from shopstream.operators.synth import rate_events, shop_events_from_ticks
from shopstream.plans import streams as S
from shopstream.schema import GENERATED_EVENT_SCHEMA
from shopstream.sinks import JSON_TIMESTAMP_FORMAT, LINES_PER_FILE, read_json_lines, write_json_lines
from shopstream.sources.streams import json_event_stream


def rate_tick_events(ticks: DataFrame, work_dir: str, seed: int = 42, trigger: dict | None = None) -> DataFrame:
    """A stream of ticks turned into user events (u0..u99, view or purchase), emitted batch by batch."""
    return S.passthrough(rate_events(ticks, seed), work_dir, trigger, "rate_events")


def rate_purchases(ticks: DataFrame, work_dir: str, seed: int = 42, trigger: dict | None = None) -> DataFrame:
    """The rate-tick events restricted to purchases."""
    return S.passthrough(filter_event_types(rate_events(ticks, seed), ["purchase"]), work_dir, trigger, "rate_purchases")


def write_event_files(ticks: DataFrame, folder: str, seed: int = 42, max_records_per_file: int = 50, partitions: int | None = None) -> None:
    """One shop event per tick, written as JSON-lines files of at most ``max_records_per_file`` events.

    The tick value is written with each event as its key.  Files become
    visible under their final names only when complete.  ``partitions`` tasks
    write them, or as many as read the ticks.
    """
    write_json_lines(shop_events_from_ticks(ticks, seed), folder, max_records_per_file, partitions=partitions)


def event_file_generator(ticks: DataFrame, folder: str, seed: int = 42, max_records_per_file: int = 50, partitions: int | None = None) -> DataFrame:
    """Generate the event files, then return their contents read back."""
    write_event_files(ticks, folder, seed, max_records_per_file, partitions)
    return read_json_lines(ticks.sparkSession, folder, GENERATED_EVENT_SCHEMA, small_files=max_records_per_file <= LINES_PER_FILE)


def generated_event_type_counts(
    ticks: DataFrame, work_dir: str, seed: int = 42, files_per_trigger: int = 1000, max_records_per_file: int = 100_000, trigger: dict | None = None, state_partitions: int | None = None
) -> DataFrame:
    """End to end: generated events to landing files, read as a stream, counted per type in complete mode."""
    folder = f"{work_dir}/landing"
    write_event_files(ticks, folder, seed, max_records_per_file)
    events = json_event_stream(
        ticks.sparkSession, folder, GENERATED_EVENT_SCHEMA, max_files_per_trigger=files_per_trigger, timestamp_format=JSON_TIMESTAMP_FORMAT
    )
    return S.running_counts(events, work_dir, "event_type", trigger, "generated_counts", state_partitions=state_partitions)
