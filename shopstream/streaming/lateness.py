"""Window counts that keep the rows they drop.

Spark's stateful aggregate silently drops rows of closed windows.  Here one query
has two branches over the same source: the window counts, and the rows that they
are counted from.  Both branches see the same micro-batches under the same
watermark, however the source cuts them, so a row is either counted or late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.windows import bucket_start, duration_micros
from shopstream.operators.events import window_counts
from shopstream.streaming.report import facts, read_report, store_facts
from shopstream.streaming.runner import BATCH_ID, last_row_per_key, read_batches
from shopstream.streaming.watermark import batch_watermark, is_late

EVENT = "event"


def counts_beside_events(events: DataFrame, by: str, size: str, delay: str) -> DataFrame:
    """The windows that a batch changes, and every event of the batch whole in the column ``event``.

    An event's row has no count, and a count's row no event.
    """
    counts = window_counts(events.select("timestamp", by), by, size, watermark=delay)
    return counts.unionByName(events.select(F.struct(*events.columns).alias(EVENT)), allowMissingColumns=True)


class CountsAndLateRows:
    """``foreachBatch`` sink for ``counts_beside_events``: keeps counts and late events under ``out_dir``, and a report of every batch.

    One pass over the batch writes both and observes the facts for the report.
    """

    def __init__(self, out_dir: str, checkpoint: str, by: str, size: str):
        self.rows_dir, self.report_dir = f"{out_dir.rstrip('/')}/rows", f"{out_dir.rstrip('/')}/report"
        self.checkpoint, self.by, self.size = checkpoint, by, size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        late = is_late(f"{EVENT}.timestamp", self.size, batch_watermark(spark, self.checkpoint, batch_id - 1))
        seen = Observation()
        event = batch.select("*", F.col(f"{EVENT}.arrival_ts")) if "arrival_ts" in batch.schema[EVENT].dataType.names else batch
        observed = event.observe(seen, *facts(event, late, EVENT)).select(*batch.columns)
        observed.where(F.col(EVENT).isNull() | late).write.mode("overwrite").parquet(f"{self.rows_dir}/{BATCH_ID}={batch_id}")
        found = seen.get
        current = batch_watermark(spark, self.checkpoint, batch_id)
        store_facts(spark, self.report_dir, batch_id, found["arrival_ts"], found["row_count"], current, found["late_rows"])

    def counts(self, spark: SparkSession, schema) -> DataFrame:
        """The latest count of every window and key."""
        rows = read_batches(spark, self.rows_dir, schema).where(F.col(EVENT).isNull()).drop(EVENT)
        return last_row_per_key(rows, ["window_start", self.by]).drop(BATCH_ID)

    def late_events(self, spark: SparkSession, schema) -> DataFrame:
        """``batch_id, window_start, window_end`` and the columns of every event that came too late for its window."""
        rows = read_batches(spark, self.rows_dir, schema).where(F.col(EVENT).isNotNull())
        start, width = bucket_start(f"{EVENT}.timestamp", duration_micros(self.size)), F.lit(duration_micros(self.size))
        end = F.timestamp_micros(F.unix_micros(start) + width)
        return rows.select(BATCH_ID, start.alias("window_start"), end.alias("window_end"), f"{EVENT}.*")

    def report(self, spark: SparkSession) -> DataFrame:
        return read_report(spark, self.report_dir)
