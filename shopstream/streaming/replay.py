"""Replay a historical table through a stream job with its original batch boundaries.

A backfill tool: the rows of each arrival time (the moment a landing file
became visible) are written as the same number of Parquet files, and the files get
rising modification times in arrival order, followed by one empty closing file.  A
file stream reading that many files per trigger then sees the history
exactly as it arrived: batch k holds the rows of the k-th earliest arrival,
and a last, empty batch lets the watermark close what the data closed.

File times are set through the Hadoop FileSystem API, so the folder may live
on any file system that keeps modification times (local, HDFS).
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_PART = "_arrival_us"
FILE_PART = "_file"
CLOSING_DIR = "closing"
DATA_SUFFIXES = (".parquet",)

#: Rows of a staged file where the size of the arrivals decides how many files they have.
ROWS_PER_FILE = 50_000
#: Staging writes with at most so many tasks per core, as each may add a file to every arrival.
TASKS_PER_CORE = 4
#: Arrivals that a staging task writes side by side (two days of ten-minute arrivals); beyond them it sorts its rows.
OPEN_ARRIVALS = 300
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
#: Staged files are read a few times at most: dictionaries would cost more time, and memory in every open file, than they save.
STAGED_FORMAT = {"parquet.enable.dictionary": "false"}
#: Padding files written at a time.
COPIES_AT_ONCE = 16


@dataclass(frozen=True)
class ReplayFolder:
    """A staged replay: read it with ``maxFilesPerTrigger = files_per_batch``."""

    path: str
    batches: int
    files_per_batch: int


def _fs(spark, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _data_files(fs, folder):
    """Data files under ``folder``, at any depth."""
    files = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        # Spark hides names starting with "_" or ".", except "_name=value" partition folders.
        if name.startswith(".") or (name.startswith("_") and "=" not in name):
            continue
        if status.isDirectory():
            files.extend(_data_files(fs, status.getPath()))
        elif name.endswith(DATA_SUFFIXES):
            files.append(status.getPath())
    return files


def stage_by_arrival(
    df: DataFrame,
    dest: str,
    order_col: str = "arrival_ts",
    closing_file: bool = True,
    first_mtime_ms: int | None = None,
    files_per_arrival: int | None = 1,
) -> ReplayFolder:
    """Write ``df`` under ``dest`` as K files per distinct ``order_col``, arrivals in order.

    K is ``files_per_arrival``: each arrival is split into K files by a hash of
    the whole row, so the split is the same if a task is re-run.  With None, K
    follows from the largest arrival, so that every batch is read by many tasks:
    rows are written where they are read, without a shuffle, at most
    ``ROWS_PER_FILE`` to a file.  Arrivals with fewer than K files are padded with
    empty ones.  A stream reading ``dest`` with ``maxFilesPerTrigger = K`` gets one
    arrival per batch.
    """
    spark = df.sparkSession
    staged = df.withColumn(ARRIVAL_PART, F.unix_micros(F.col(order_col)))
    if files_per_arrival is None:
        _write_in_place(staged, dest)
    else:
        parts = [ARRIVAL_PART]
        if files_per_arrival > 1:
            staged = staged.withColumn(FILE_PART, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_arrival)))
            parts.append(FILE_PART)
        staged.repartition(*[F.col(p) for p in parts]).write.partitionBy(*parts).parquet(dest)
    fs, root = _fs(spark, dest)
    arrivals = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(ARRIVAL_PART + "="):
            arrivals.append((int(name.split("=", 1)[1]), status.getPath(), _data_files(fs, status.getPath())))
    arrivals.sort(key=lambda arrival: arrival[0])
    k = files_per_arrival or max((len(files) for _, _, files in arrivals), default=1)
    start = first_mtime_ms if first_mtime_ms is not None else int(time.time() * 1000) - 1000 * (len(arrivals) + 10)
    empty, pads = None, []
    for _, folder, files in arrivals:
        for i in range(k - len(files)):
            if empty is None:
                empty = _empty_file(df, f"{folder.toString()}/{FILE_PART}=pad")
                files.append(empty)
            else:
                pads.append((files, f"{folder.toString()}/pad-{i}.parquet"))
    with ThreadPoolExecutor(COPIES_AT_ONCE) as pool:
        copies = pool.map(lambda pad: _copy(spark, fs, empty, pad[1]), pads)
        for (files, _), path in zip(pads, copies):
            files.append(path)
    for rank, (_, _, files) in enumerate(arrivals):
        for path in files:
            fs.setTimes(path, start + 1000 * rank, -1)
    if closing_file:
        add_closing_file(df, dest, start + 1000 * len(arrivals))
    return ReplayFolder(dest, len(arrivals), k)


def _write_in_place(staged: DataFrame, dest: str) -> None:
    """Each task writes the arrivals it reads, without a shuffle, and without a sort up to ``OPEN_ARRIVALS`` of them."""
    spark = staged.sparkSession
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, str(OPEN_ARRIVALS))
    try:
        few = staged.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        few.write.partitionBy(ARRIVAL_PART).options(maxRecordsPerFile=str(ROWS_PER_FILE), **STAGED_FORMAT).parquet(dest)
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def _empty_file(df: DataFrame, folder: str):
    """Write a Parquet file holding the schema and no rows; returns its path."""
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).coalesce(1).write.parquet(folder)
    fs, jfolder = _fs(spark, folder)
    return _data_files(fs, jfolder)[0]


def _copy(spark, fs, source, target: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, fs, path, False, spark._jsc.hadoopConfiguration())
    return path


def add_closing_file(df: DataFrame, dest: str, mtime_ms: int | None = None) -> None:
    """Add one empty file, newer than every other, so the stream runs a last empty batch."""
    spark = df.sparkSession
    folder = f"{dest}/{CLOSING_DIR}"
    spark.createDataFrame([], df.schema).coalesce(1).write.parquet(folder)
    fs, jfolder = _fs(spark, folder)
    stamp = mtime_ms if mtime_ms is not None else int(time.time() * 1000)
    for path in _data_files(fs, jfolder):
        fs.setTimes(path, stamp, -1)
