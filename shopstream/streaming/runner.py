"""Start, drain and read back streaming queries.

Results are written by a ``foreachBatch`` sink into one folder per batch id,
overwritten whole on a retry, so a batch replayed after a failure leaves the
same files: the output is exactly once although the callback may run twice.
The final result is then read from those folders:

* append mode: every emitted row;
* update mode: the last emitted row per key;
* complete mode: the rows of the last batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_ID = "batch_id"


#: Full results kept of a stream in complete mode: the last one counts, the others serve readers that are under way.
KEPT_RESULTS = 10


def remove_folder(spark: SparkSession, path: str) -> None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


class BatchFolders:
    """``foreachBatch`` sink writing batch ``k`` to ``<path>/batch_id=<k>``.

    With ``keep``, only the latest so many of the folders that this run has
    written stay; each removed one has been superseded by all of them.
    """

    def __init__(self, path: str, keep: int | None = None):
        self.path, self.keep = path.rstrip("/"), keep
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.path}/{BATCH_ID}={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if folder not in self.written:
            self.written.append(folder)
        while self.keep and len(self.written) > self.keep:
            remove_folder(batch.sparkSession, self.written.pop(0))


@dataclass
class StreamRun:
    """What a drained query left behind."""

    query: StreamingQuery
    out_dir: str
    schema: StructType


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stream(
    result: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``result`` with a per-batch callback; ``trigger`` defaults to processing what is there now.

    ``state_partitions`` sets how many partitions the query's state (and its
    shuffle) is split into.  Spark records it in the checkpoint at the first
    start and keeps it on every restart; by default the session's
    ``spark.sql.shuffle.partitions`` is used.  ``conf`` holds other settings for
    this query alone.
    """
    writer = result.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    spark = result.sparkSession
    settings = dict(conf or {})
    if state_partitions:
        settings[SHUFFLE_PARTITIONS] = str(int(state_partitions))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def drain(query: StreamingQuery) -> list:
    """Wait for a bounded query to finish; re-raise its failure.  Returns its progress reports."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return list(query.recentProgress)


def run_to_console(result: DataFrame, checkpoint: str, output_mode: str, trigger: dict | None = None, num_rows: int = 20) -> StreamingQuery:
    """Print every batch's result rows (untruncated) on the driver's console; returns the started query."""
    writer = (
        result.writeStream.format("console")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .option("truncate", "false")
        .option("numRows", int(num_rows))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_folders(
    result: DataFrame,
    out_dir: str,
    checkpoint: str,
    output_mode: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> StreamRun:
    """Run ``result`` until the available input is processed, one folder per batch under ``out_dir``.

    In complete mode every batch supersedes the ones before, and old ones are removed.
    """
    sink = BatchFolders(out_dir, KEPT_RESULTS if output_mode == "complete" else None)
    query = start_stream(result, sink, checkpoint, output_mode, trigger, query_name, state_partitions, conf)
    drain(query)
    return StreamRun(query, out_dir, result.schema)


def read_batches(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All rows written by ``BatchFolders``, with their ``batch_id``."""
    full = StructType(list(schema.fields) + [StructField(BATCH_ID, LongType(), True)])
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out_dir)


def appended_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    return read_batches(spark, run.out_dir, run.schema).drop(BATCH_ID)


def last_row_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id for each key (null keys compare equal).

    An aggregate (``max_by``) rather than a window: each task first keeps its
    own latest row per key, so the shuffle carries one row per key and task
    instead of every revision.  A key is emitted at most once per batch, so
    the batch id picks exactly one row.
    """
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(BATCH_ID)).alias("_last"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in rows.columns])


def updated_rows(spark: SparkSession, run: StreamRun, keys: list[str]) -> DataFrame:
    return last_row_per_key(read_batches(spark, run.out_dir, run.schema), keys).drop(BATCH_ID)


def written_batch_ids(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids that have a folder under ``out_dir`` (one name per batch, listed on the driver)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    prefix = f"{BATCH_ID}="
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def complete_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Rows of the last batch only; its id is read from the folder names, so only that folder is scanned."""
    rows = read_batches(spark, run.out_dir, run.schema)
    ids = written_batch_ids(spark, run.out_dir)
    last = ids[-1] if ids else None
    if last is None:
        return rows.drop(BATCH_ID).where(F.lit(False))
    return rows.where(F.col(BATCH_ID) == F.lit(last)).drop(BATCH_ID)
