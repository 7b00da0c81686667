"""A keyed table that stream batches are merged into.

Stored merge-on-read: each batch's rows go to their own delta folder,
overwritten whole if the batch runs again, and readers take the newest row
per key over the base and the deltas.  A merge therefore writes only the
batch's rows, however large the table; ``compact`` folds the deltas into a
new base, by itself after every ``compact_every`` batches.  A base counts only
once it is complete, and a retried compaction replaces an unfinished one.
Replaying a batch rewrites the same delta, so the table does not change.

What a compaction supersedes stays until the next one, for readers that are under
way, and then goes, as far as this run has written it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopstream.streaming.runner import BATCH_ID, last_row_per_key, remove_folder

DELTAS = "deltas"
BASE_PREFIX = "base-"


class KeyedTable:
    def __init__(self, path: str, keys: list[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self._deltas: dict[str, int] = {}
        self._bases: dict[str, int] = {}

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one batch (a ``foreachBatch`` callback): its rows replace older rows of the same key."""
        folder = f"{self.path}/{DELTAS}/{BATCH_ID}={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        self._deltas[folder] = batch_id
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            before = self._latest_base(batch.sparkSession)
            self.compact(batch.sparkSession, batch.schema)
            if before is not None:
                self._remove_superseded(batch.sparkSession, before)

    def _remove_superseded(self, spark: SparkSession, base: int) -> None:
        """Remove deltas that ``base`` holds and bases before it, if written in this run."""
        for written, last in ((self._deltas, base), (self._bases, base - 1)):
            for folder in [f for f, covers in written.items() if covers <= last]:
                remove_folder(spark, folder)
                del written[folder]

    def _fs(self, spark):
        jpath = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath

    def _latest_base(self, spark) -> int | None:
        fs, root = self._fs(spark)
        if not fs.exists(root):
            return None
        versions = [
            int(s.getPath().getName()[len(BASE_PREFIX):])
            for s in fs.listStatus(root)
            if s.getPath().getName().startswith(BASE_PREFIX) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
        ]
        return max(versions) if versions else None

    def _versioned(self, spark: SparkSession, schema: StructType) -> DataFrame:
        full = StructType(list(schema.fields) + [StructField(BATCH_ID, LongType(), True)])
        fs, _ = self._fs(spark)
        parts = []
        base = self._latest_base(spark)
        if base is not None:
            parts.append(spark.read.schema(schema).parquet(f"{self.path}/{BASE_PREFIX}{base}").withColumn(BATCH_ID, F.lit(base).cast("bigint")))
        deltas = f"{self.path}/{DELTAS}"
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(deltas)):
            rows = spark.read.schema(full).parquet(deltas)
            parts.append(rows if base is None else rows.where(F.col(BATCH_ID) > F.lit(base)))
        if not parts:
            return spark.createDataFrame([], full)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table: the newest row per key."""
        return last_row_per_key(self._versioned(spark, schema), self.keys).drop(BATCH_ID)

    def compact(self, spark: SparkSession, schema: StructType) -> int | None:
        """Fold every delta into a new base; returns the batch id the base covers."""
        versioned = self._versioned(spark, schema)
        top = versioned.agg(F.max(BATCH_ID)).first()[0]
        if top is None or top == self._latest_base(spark):
            return top
        folder = f"{self.path}/{BASE_PREFIX}{top}"
        last_row_per_key(versioned, self.keys).drop(BATCH_ID).write.mode("overwrite").parquet(folder)
        self._bases[folder] = top
        return top
