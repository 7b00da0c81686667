"""Session settings and the shared work folder.

Streaming checkpoints, staged files and sink tables live under the folder the
cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint folder),
so that they survive the loss of any executor or of the machine that started
the job.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC event times, and adaptive execution for the
# batch plans (Spark turns it off by itself for stateful streaming plans).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Stream state kept in RocksDB on local disk, with changelog checkpoints: state larger than the
# heap, and a commit that writes only what changed.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shopstream", master: str | None = None, conf: dict | None = None, rocksdb_state: bool = False
) -> SparkSession:
    """Create or get a session with the recommended settings applied (and RocksDB state if asked)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    extra = ROCKSDB_STATE_CONF if rocksdb_state else {}
    for key, value in {**RECOMMENDED_CONF, **extra, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    """The folder named in ``spark.checkpoint.dir``, else the SparkContext's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/") if root else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    As configured; if nothing is, a session in local mode gets a new temporary
    folder.  On a cluster this raises, as a machine-local folder would not survive the
    loss of that machine.
    """
    root = _configured_root(spark)
    if not root:
        root = tempfile.mkdtemp(prefix="shopstream-")  # one machine does all the work, so any folder is shared
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """A folder that the next start of a job finds again: as configured, or in local mode ``checkpoint`` in the working directory."""
    return _configured_root(spark) or os.path.abspath("checkpoint")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/shopstream/{name}-{uuid.uuid4().hex[:12]}"
