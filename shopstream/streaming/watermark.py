"""The watermark that Spark kept to in each micro-batch of a query.

Spark records it in the query's checkpoint before it runs the batch, so a batch
sees its own value, also when it runs again after a failure.  A stateful operator
drops rows by the watermark of the batch before.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.windows import bucket_start, duration_micros


def batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int | None:
    """Watermark of a batch in milliseconds since the epoch; None before any event time was seen.

    Checkpoints keep the records of the latest batches, at least a hundred
    unless ``spark.sql.streaming.minBatchesToRetain`` is lowered.
    """
    if batch_id < 0:
        return None
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets/{batch_id}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        record = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    # A version line, then the batch's metadata as JSON, then the sources' offsets.
    return json.loads(record.split("\n")[1])["batchWatermarkMs"] or None


def watermark_column(watermark_ms: int | None) -> Column:
    return F.lit(None).cast("timestamp") if watermark_ms is None else F.timestamp_millis(F.lit(watermark_ms))


def is_late(time_col: str, size: str, watermark_ms: int | None) -> Column:
    """Whether an event's tumbling window had closed at the watermark; false for null event times."""
    if watermark_ms is None:
        return F.lit(False)
    end = F.unix_micros(bucket_start(time_col, duration_micros(size))) + F.lit(duration_micros(size))
    return F.coalesce(end <= F.lit(watermark_ms * 1000), F.lit(False))
