"""A report about every micro-batch of a stream: its rows shown, and a stored row of facts about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.streaming.runner import BATCH_ID
from shopstream.streaming.watermark import batch_watermark, is_late, watermark_column

REPORT_SCHEMA = "batch_id bigint, arrival_ts timestamp, row_count bigint, watermark timestamp, late_rows bigint"


def store_facts(spark: SparkSession, path: str, batch_id: int, arrival_ts, row_count: int, watermark_ms: int | None, late_rows: int) -> None:
    """Write the report's row about one batch, in place of an earlier one."""
    values = {"arrival_ts": F.lit(arrival_ts).cast("timestamp"), "row_count": F.lit(row_count).cast("bigint"), "late_rows": F.lit(late_rows).cast("bigint")}
    row = spark.range(0, 1, 1, 1).select(*(value.alias(name) for name, value in values.items()), watermark_column(watermark_ms).alias("watermark"))
    row.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per batch: ``batch_id, arrival_ts, row_count, watermark, late_rows``."""
    columns = REPORT_SCHEMA.split(", ")
    return spark.read.schema(", ".join([*columns[1:], columns[0]])).parquet(path).select(*(c.split()[0] for c in columns))


def facts(batch: DataFrame, late: Column, rows: str = "*") -> list[Column]:
    """The aggregates of a report: earliest ``arrival_ts`` (null where the rows carry none), rows and late rows."""
    arrival = F.min("arrival_ts") if "arrival_ts" in batch.columns else F.min(F.lit(None).cast("timestamp"))
    return [arrival.alias("arrival_ts"), F.count(rows).alias("row_count"), F.count_if(late).alias("late_rows")]


class BatchReport:
    """``foreachBatch`` callback for any stream: prints the batch's rows and stores its facts under ``out_dir``.

    ``show_rows`` rows are printed on the driver's console, as ``DataFrame.show``
    does; 0 prints none.  Every batch has a stored row, also one without rows; a
    retried batch replaces its row, so the rows count the batches seen.

    Given the query's ``checkpoint``, the report has the watermark of each batch
    and counts the rows whose ``window`` had closed before.  That needs a
    ``time_col``, and a stream with a watermark on it; otherwise no row is late.
    """

    def __init__(self, out_dir: str, checkpoint: str | None = None, show_rows: int = 20, time_col: str = "timestamp", window: str = "5 minutes"):
        self.out_dir = out_dir.rstrip("/")
        self.checkpoint, self.show_rows, self.time_col, self.window = checkpoint, show_rows, time_col, window

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.show_rows:
            print(f"Batch {batch_id}")
            batch.show(self.show_rows, truncate=False)
        current = before = None
        if self.checkpoint and self.time_col in batch.columns:
            current, before = (batch_watermark(spark, self.checkpoint, k) for k in (batch_id, batch_id - 1))
        late = is_late(self.time_col, self.window, before) if before is not None else F.lit(False)
        found = batch.agg(*facts(batch, late)).first()
        store_facts(spark, self.out_dir, batch_id, found["arrival_ts"], found["row_count"], current, found["late_rows"])
