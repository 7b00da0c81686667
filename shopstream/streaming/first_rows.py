"""A table that holds every event once, as it was first delivered.

Stream state remembers the keys of all events so far, without a time limit, so a
copy is dropped however late it comes.  Only keys are state; the rows themselves
go to the table.  One query has two branches over the same micro-batches: the
keys that are new, and all rows.  Among a batch's rows with a new key the first
in a given order is the one to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.streaming.runner import BATCH_ID

NEW = "_is_new"


def new_keys_beside_rows(rows: DataFrame, key: str) -> DataFrame:
    """Every row of a batch, and one more row with only ``key`` for each key that no earlier batch held."""
    new = rows.select(key).dropDuplicates([key]).withColumn(NEW, F.lit(True))
    return rows.unionByName(new, allowMissingColumns=True)


class FirstRows:
    """``foreachBatch`` sink for ``new_keys_beside_rows``: appends the first row of each new key to the table in ``out_dir``.

    ``order`` names the columns that tell which row comes first.  Rows that are
    equal in them and the key count as copies.  A retried batch replaces its rows.
    """

    def __init__(self, out_dir: str, key: str, order: list[str]):
        self.out_dir, self.key, self.order = out_dir.rstrip("/"), key, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in batch.columns if c != NEW]
        place = F.when(F.col(NEW).isNull(), F.struct(*self.order))
        first = batch.groupBy(self.key).agg(F.min_by(F.struct(*columns), place).alias("first"), F.max(NEW).alias(NEW))
        first.where(NEW).select("first.*").write.mode("overwrite").parquet(f"{self.out_dir}/{BATCH_ID}={batch_id}")
