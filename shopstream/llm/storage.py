"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.session import new_work_dir

#: Texts go to Python in batches of about this many bytes, so that long ones do not fill a worker's memory.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later jobs read the files, which outlive any executor,
    instead of computing ``df`` again.  A batch size that the session sets
    itself stays in force.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    own = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, own or str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        if own is None:
            spark.conf.unset(BATCH_SETTING)
    return spark.read.schema(df.schema).parquet(path)
