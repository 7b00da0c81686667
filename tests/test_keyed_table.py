"""The keyed table: newest row per key wins, replayed batches change nothing, compaction keeps the result."""

from __future__ import annotations

import os
import uuid

from shopstream.streaming.keyed_table import KeyedTable

SCHEMA = "window_start string, user_id string, segment string"


def _rows(table, spark):
    return sorted(map(tuple, table.read(spark, spark.createDataFrame([], SCHEMA).schema).collect()), key=str)


def test_merge_replay_and_compact(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "keyed", uuid.uuid4().hex[:10])
    table = KeyedTable(path, ["window_start", "user_id"])
    schema = spark.createDataFrame([], SCHEMA).schema
    table.merge_batch(spark.createDataFrame([("10:00", "u1", "Lurker"), ("10:00", None, "Unknown")], SCHEMA), 0)
    table.merge_batch(spark.createDataFrame([("10:00", "u1", "Buyer"), ("10:05", "u2", "Lurker")], SCHEMA), 1)
    expected = sorted([("10:00", "u1", "Buyer"), ("10:00", None, "Unknown"), ("10:05", "u2", "Lurker")], key=str)
    assert _rows(table, spark) == expected
    table.merge_batch(spark.createDataFrame([("10:00", "u1", "Buyer"), ("10:05", "u2", "Lurker")], SCHEMA), 1)
    assert _rows(table, spark) == expected
    assert table.compact(spark, schema) == 1
    assert _rows(table, spark) == expected
    table.merge_batch(spark.createDataFrame([("10:00", None, "Cart abandoner")], SCHEMA), 2)
    assert _rows(table, spark) == sorted([("10:00", "u1", "Buyer"), ("10:00", None, "Cart abandoner"), ("10:05", "u2", "Lurker")], key=str)


def test_long_run_keeps_few_folders(spark):
    """Forty batches, compacted every four: the newest rows stay, and readers of the base before still find it."""
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "keyed", uuid.uuid4().hex[:10])
    table = KeyedTable(path, ["window_start", "user_id"], compact_every=4)
    for k in range(40):
        table.merge_batch(spark.createDataFrame([(f"{k % 3}", "u1", f"label {k}"), (f"{k}", "u2", "once")], SCHEMA), k)
        if k == 37:
            reader = table.read(spark, spark.createDataFrame([], SCHEMA).schema)
    rows = _rows(table, spark)
    assert [r for r in rows if r[1] == "u1"] == [("0", "u1", "label 39"), ("1", "u1", "label 37"), ("2", "u1", "label 38")]
    assert len(rows) == 3 + 40
    folders = [name for _, names, _ in os.walk(path) for name in names]
    assert len([f for f in folders if f.startswith("base-")]) == 2 and len([f for f in folders if f.startswith("batch_id=")]) <= 8
    assert reader.count() == 3 + 38
