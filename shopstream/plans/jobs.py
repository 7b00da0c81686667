"""Named jobs on a source, each with a lasting work folder of its own.

Where no folder is named, a job's checkpoint and output lie in one that follows
from the job, its source and every option that shapes its result.  So the same
job started again goes on where it stopped and reads only new files, while
another source, mode or seed has state of its own.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstream.plans import generate, streams
from shopstream.session import lasting_root
from shopstream.sources import streams as sources

#: Jobs whose result depends on the output mode.
WITH_MODE = ("tumbling-counts", "sliding-counts", "customer-segments")
#: Jobs that draw their events, by a seed.
WITH_SEED = ("rate-events", "rate-purchases")
STREAM_JOBS = (
    "passthrough",
    "purchases",
    "running-counts",
    *WITH_MODE,
    "batch-report",
    "late-rows",
    "first-deliveries",
    "ingest-table",
    "json-sink",
    *WITH_SEED,
)
SOURCE_KINDS = ("events", "sequenced", "lines", "json", "ticks", "rate")


@dataclass(frozen=True)
class StreamJob:
    """A job and its source.

    ``source_kind`` says what the folder ``source`` holds: typed event Parquet
    files (``events``, or ``sequenced`` with the producers' numbers), raw landing
    line records (``lines``), JSON-lines event files (``json``), tick Parquet files
    (``ticks``); ``rate`` is Spark's live source and needs no folder.
    """

    job: str
    source: str | None = None
    source_kind: str = "events"
    mode: str = "update"
    seed: int = 42
    rows_per_second: int = 5

    def identity(self, spark: SparkSession) -> dict:
        """What tells this job's state from that of others: not how fast it runs, but what it computes."""
        names = {"job": self.job, "source_kind": self.source_kind}
        if self.source_kind != "rate":
            path = spark._jvm.org.apache.hadoop.fs.Path(self.source)
            names["source"] = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
        if self.job in WITH_MODE:
            names["mode"] = self.mode
        if self.job in WITH_SEED:
            names["seed"] = self.seed
        return names

    def work_dir(self, spark: SparkSession) -> str:
        """The job's own folder under the shared one, the same at every start."""
        digest = hashlib.sha256(json.dumps(self.identity(spark), sort_keys=True).encode()).hexdigest()
        return f"{lasting_root(spark)}/shopstream/jobs/{self.job}-{digest[:20]}"

    def events(self, spark: SparkSession, max_files_per_trigger: int | None = None, archive_dir: str | None = None) -> DataFrame:
        if self.source_kind == "rate":
            return sources.rate_stream(spark, self.rows_per_second)
        read = {
            "events": sources.typed_event_stream,
            "sequenced": sources.sequenced_event_stream,
            "lines": sources.raw_line_stream,
            "json": sources.json_event_stream,
            "ticks": sources.tick_stream,
        }[self.source_kind]
        rows = read(spark, self.source, max_files_per_trigger=max_files_per_trigger, archive_dir=archive_dir)
        return streams.landing_events(rows) if self.source_kind == "lines" and self.job != "ingest-table" else rows

    def run(
        self,
        spark: SparkSession,
        work: str | None = None,
        trigger: dict | None = None,
        max_files_per_trigger: int | None = None,
        state_partitions: int | None = None,
        archive_dir: str | None = None,
    ) -> DataFrame:
        """Process what the source holds beyond earlier runs (or keep running on ``trigger``), and return the result."""
        work = work or self.work_dir(spark)
        events = self.events(spark, max_files_per_trigger, archive_dir)
        state = {"trigger": trigger, "state_partitions": state_partitions}
        if self.job == "passthrough":
            return streams.passthrough(events, work, trigger)
        if self.job == "purchases":
            return streams.purchases(events, work, trigger)
        if self.job == "running-counts":
            return streams.running_counts(events, work, **state)
        if self.job == "tumbling-counts":
            return streams.windowed_counts(events, work, self.mode, **state)
        if self.job == "sliding-counts":
            return streams.windowed_counts(events, work, self.mode, slide=streams.SLIDE, **state)
        if self.job == "customer-segments":
            return streams.customer_segments(events, work, self.mode, **state)
        if self.job == "batch-report":
            return streams.batch_report(events, work, trigger)
        if self.job == "late-rows":
            return streams.late_event_quarantine(events, work, **state)
        if self.job == "first-deliveries":
            return streams.first_deliveries(events, work, **state)
        if self.job == "ingest-table":
            return streams.ingest_to_table(events, f"{work}/table", f"{work}/checkpoint", trigger)
        if self.job == "json-sink":
            return streams.json_file_sink(events, f"{work}/folder", f"{work}/checkpoint", trigger)
        if self.job == "rate-events":
            return generate.rate_tick_events(events, work, self.seed, trigger)
        if self.job == "rate-purchases":
            return generate.rate_purchases(events, work, self.seed, trigger)
        raise ValueError(f"no such job: {self.job}")
