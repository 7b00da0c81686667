"""Stream jobs on small made-up replays: window edges, late rows, output modes, segments, restarts.

Every batch is one arrival; times are on 2024-01-01, windows five minutes, the delay one minute.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shopstream.plans import streams as S
from shopstream.schema import SHOP_EVENT_SCHEMA
from shopstream.sources.streams import typed_event_stream
from shopstream.streaming.replay import stage_by_arrival


def t(hh, mm, ss=0, us=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss, us)


def _event(batch, user, kind, ts):
    # Made-up events; the arrival time is the batch number in minutes after noon.
    return (user, kind, ts, "p100", "books", 10.0, f"made_up_{batch}.json", dt.datetime(2024, 1, 1, 12, batch))


# Window edges, late rows and output modes (types a and b).
EDGE_BATCHES = [
    [("u1", "a", t(10, 0)), ("u1", "a", t(10, 4, 59, 999999)), ("u1", "b", t(10, 5))],
    [("u1", "a", t(10, 6))],
    [("u1", "a", t(10, 1))],
    [("u1", "a", t(10, 2)), ("u1", "b", t(10, 5, 10))],
    [("u1", "b", t(10, 11))],
]

SEGMENT_BATCHES = [
    [("u1", "view", t(10, 0, 10)), ("u2", "cart", t(10, 0, 20)), ("u3", "signup", t(10, 0, 30)), ("u4", None, t(10, 0, 40)), ("u5", "purchase", t(10, 0, 50))],
    [("u1", "cart", t(10, 1)), ("u2", "cart", t(10, 1, 10)), ("u5", "view", t(10, 1, 20))],
    [("u1", "purchase", t(10, 4)), ("u2", "purchase", t(10, 5))],
]


def _frame(spark, batches):
    rows = [_event(i, u, k, ts) for i, batch in enumerate(batches) for (u, k, ts) in batch]
    return spark.createDataFrame(rows, SHOP_EVENT_SCHEMA)


@pytest.fixture()
def work(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(root, "stream-tests", uuid.uuid4().hex[:10])


def _landing(spark, batches, work):
    folder = f"{work}/landing"
    stage_by_arrival(_frame(spark, batches), folder)
    return typed_event_stream(spark, folder, max_files_per_trigger=1)


def _counts(df):
    return sorted((r.window_start.strftime("%H:%M"), r.event_type, r.event_count) for r in df.collect())


def test_append_emits_closed_windows_once(spark, work):
    out = S.windowed_counts(_landing(spark, EDGE_BATCHES, work), work, "append")
    assert _counts(out) == [("10:00", "a", 3), ("10:05", "a", 1), ("10:05", "b", 2)]


def test_update_keeps_last_row_per_key(spark, work):
    out = S.windowed_counts(_landing(spark, EDGE_BATCHES, work), work, "update")
    assert _counts(out) == [("10:00", "a", 3), ("10:05", "a", 1), ("10:05", "b", 2), ("10:10", "b", 1)]


def test_complete_drops_nothing(spark, work):
    out = S.windowed_counts(_landing(spark, EDGE_BATCHES, work), work, "complete")
    assert _counts(out) == [("10:00", "a", 4), ("10:05", "a", 1), ("10:05", "b", 2), ("10:10", "b", 1)]


def _replayed_counts(batches, slide_minutes=None):
    """Brute force of the replay rules: L(k) from batches up to k-2, each window judged on its own."""
    size = dt.timedelta(minutes=5)
    counts = {}
    for k, batch in enumerate(batches):
        seen = [ts for b in batches[: max(k - 1, 0)] for (_, _, ts) in b]
        mark = None
        if k >= 2 and seen:
            top = max(seen)
            mark = top.replace(microsecond=top.microsecond // 1000 * 1000) - dt.timedelta(minutes=1)
        for _, kind, ts in batch:
            step = dt.timedelta(minutes=slide_minutes or 5)
            first = dt.datetime(2024, 1, 1) + ((ts - dt.datetime(2024, 1, 1)) // step) * step
            starts = [first - i * step for i in range(int(size / step))]
            for start in starts:
                if mark is None or start + size > mark:
                    key = (start.strftime("%H:%M"), kind)
                    counts[key] = counts.get(key, 0) + 1
    return sorted((w, k, n) for (w, k), n in counts.items())


def test_sliding_update_judges_each_window(spark, work):
    out = S.windowed_counts(_landing(spark, EDGE_BATCHES, work), work, "update", slide="1 minute")
    assert _counts(out) == _replayed_counts(EDGE_BATCHES, slide_minutes=1)


def test_tumbling_update_matches_brute_force(spark, work):
    out = S.windowed_counts(_landing(spark, EDGE_BATCHES, work), work, "update")
    assert _counts(out) == _replayed_counts(EDGE_BATCHES)


def test_segments_revised_upward(spark, work):
    out = S.customer_segments(_landing(spark, SEGMENT_BATCHES, work), work, "update")
    got = sorted((r.window_start.strftime("%H:%M"), r.user_id, tuple(r.event_types), r.segment) for r in out.collect())
    assert got == [
        ("10:00", "u1", ("cart", "purchase", "view"), "Buyer"),
        ("10:00", "u2", ("cart",), "Cart abandoner"),
        ("10:00", "u3", ("signup",), "Unknown"),
        ("10:00", "u4", (), "Unknown"),
        ("10:00", "u5", ("purchase", "view"), "Buyer"),
        ("10:05", "u2", ("purchase",), "Buyer"),
    ]


def test_category_segments_gather_all_customers(spark, work):
    """Users stand in for categories; a null one is a category of its own."""
    category = F.when(F.col("user_id").isin("u1", "u2"), "books").when(F.col("user_id") != "u4", "home")
    out = S.category_segments(_landing(spark, SEGMENT_BATCHES, work).withColumn("category", category), work)
    got = {(r.window_start.strftime("%H:%M"), r.category, tuple(r.event_types), r.segment) for r in out.collect()}
    assert got == {
        ("10:00", "books", ("cart", "purchase", "view"), "Buyer"),
        ("10:00", "home", ("purchase", "signup", "view"), "Buyer"),
        ("10:00", None, (), "Unknown"),
        ("10:05", "books", ("purchase",), "Buyer"),
    }


def test_revision_history_has_every_touched_key(spark, work):
    out = S.segment_revisions(_landing(spark, SEGMENT_BATCHES, work), work)
    got = sorted((r.batch_id, r.user_id, r.segment) for r in out.collect())
    assert (1, "u2", "Cart abandoner") in got  # emitted again although unchanged
    assert (1, "u1", "Cart abandoner") in got and (2, "u1", "Buyer") in got
    assert len(got) == 5 + 3 + 2


def test_late_rows_kept_aside_and_progress(spark, work):
    events = _landing(spark, EDGE_BATCHES, work)
    late = S.late_event_quarantine(events, work)
    rows = late.collect()
    assert [(r.batch_id, r.timestamp) for r in rows] == [(3, t(10, 2))]
    progress = sorted(S.batch_progress(_landing(spark, EDGE_BATCHES, work + "-p"), work + "-p").collect())
    assert [(r.batch_id, r.input_rows, r.late_rows) for r in progress] == [(0, 3, 0), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 1, 0), (5, 0, 0)]
    marks = [r.watermark.strftime("%H:%M") if r.watermark else None for r in progress]
    assert marks == [None, "10:04", "10:05", "10:05", "10:05", "10:10"]
    assert progress[-1].arrival_ts is None


@pytest.mark.parametrize("files", [None, 2, 3])
def test_every_timed_row_is_counted_or_late(spark, sf_small, work, files):
    """However the source cuts its batches, counts and late rows come from the same ones."""
    events = spark.read.parquet(f"{sf_small}/shop_events.parquet")
    folder = stage_by_arrival(events.where("arrival_ts < '2025-06-02 04:00:00'"), f"{work}/landing", files_per_arrival=2).path
    counts, late, report = S.counts_with_late_rows(typed_event_stream(spark, folder, files and files * 3), work, state_partitions=2)
    timed = spark.read.option("recursiveFileLookup", "true").parquet(folder).where("timestamp is not null").count()
    assert counts.agg({"event_count": "sum"}).first()[0] + late.count() == timed
    assert report.agg({"late_rows": "sum"}).first()[0] == late.count()
    assert late.count() > 0 if files else report.where("row_count > 0").count() == 1


def test_report_shows_rows_of_any_stream(spark, work, capsys):
    """Rows without arrival or event time are shown and counted; a batch without rows has its row too."""
    events = _landing(spark, EDGE_BATCHES[:2], work).where("user_id <> 'u1' or event_type = 'b'").select("user_id", "event_type")
    report = S.batch_report(events, work)
    assert sorted((r.batch_id, r.row_count, r.late_rows, r.watermark) for r in report.collect()) == [(0, 1, 0, None), (1, 0, 0, None), (2, 0, 0, None)]
    shown = capsys.readouterr().out
    assert "Batch 0" in shown and "|u1     |b         |" in shown


def test_upsert_table_equals_update_result(spark, work):
    merged = S.upsert_segments(_landing(spark, SEGMENT_BATCHES, work), work)
    assert merged.count() == 6
    assert {r.user_id: r.segment for r in merged.where("window_start = '2024-01-01 10:00:00'").collect()}["u1"] == "Buyer"


def test_running_counts_resume_on_checkpoint(spark, work):
    first = _frame(spark, EDGE_BATCHES[:1])
    folder, ck, out = f"{work}/landing", f"{work}/ck", f"{work}/out"
    stage_by_arrival(first, f"{folder}/first", closing_file=False, first_mtime_ms=1_000_000_000_000)
    counts = S.running_counts(typed_event_stream(spark, folder, 1), work, checkpoint=ck, out_dir=out)
    assert sorted((r.event_type, r.event_count) for r in counts.collect()) == [("a", 2), ("b", 1)]
    second = _frame(spark, EDGE_BATCHES[:2]).where("file_name = 'made_up_1.json'")
    stage_by_arrival(second, f"{folder}/second", closing_file=False, first_mtime_ms=1_000_000_010_000)
    counts = S.running_counts(typed_event_stream(spark, folder, 1), work, checkpoint=ck, out_dir=out)
    assert sorted((r.event_type, r.event_count) for r in counts.collect()) == [("a", 3), ("b", 1)]
    batch_ids = sorted(r.batch_id for r in spark.read.parquet(out).select("batch_id").distinct().collect())
    assert batch_ids == [0, 1]


def test_live_rate_source_to_console(spark, work):
    from shopstream.operators.synth import rate_events
    from shopstream.sources.streams import rate_stream
    from shopstream.streaming import runner

    query = runner.run_to_console(rate_events(rate_stream(spark, 5)), f"{work}/console", "append", {"processingTime": "1 second"}, 5)
    try:
        query.awaitTermination(6)
        assert query.exception() is None and query.isActive
        assert any(p["numInputRows"] > 0 for p in query.recentProgress)
    finally:
        query.stop()


def test_rate_micro_batch_events(spark, work):
    from shopstream.plans import generate as G
    from shopstream.sources.streams import rate_micro_batch_stream

    out = G.rate_tick_events(rate_micro_batch_stream(spark, 40, 1_700_000_000_000), work, trigger={"availableNow": True})
    rows = out.collect()
    assert rows and all(r.user_id.startswith("u") and 0 <= int(r.user_id[1:]) < 100 for r in rows)
    assert {r.event_type for r in rows} <= {"view", "purchase"}


def test_replay_splits_large_arrivals_and_keeps_batches(spark, sf_small, work):
    from pyspark.sql import functions as F

    from shopstream.streaming import runner

    events = spark.read.parquet(f"{sf_small}/shop_events.parquet")
    replay = stage_by_arrival(events, f"{work}/landing", files_per_arrival=2)
    assert replay.files_per_batch == 2
    per_arrival = events.groupBy("arrival_ts").count()
    run = runner.run_to_folders(typed_event_stream(spark, replay.path, replay.files_per_batch).groupBy("arrival_ts").count(), f"{work}/out", f"{work}/ck", "update")
    rows = runner.read_batches(spark, f"{work}/out", run.schema)
    assert rows.groupBy("batch_id").agg(F.countDistinct("arrival_ts").alias("n")).where("n != 1").count() == 0
    assert sorted(map(tuple, rows.drop("batch_id").collect())) == sorted(map(tuple, per_arrival.collect()))
    assert rows.select("batch_id").distinct().count() == replay.batches


def test_replay_gives_large_arrivals_as_many_files_as_they_need(spark, work, monkeypatch):
    """Made-up arrivals of 7, 1 and 3 rows, mixed up in the table: every batch is one arrival, and several tasks can read it."""
    from pyspark.sql import functions as F

    from shopstream.streaming import replay, runner

    monkeypatch.setattr(replay, "ROWS_PER_FILE", 2)
    arrival = F.expr("CASE WHEN id < 14 AND id % 2 = 0 THEN 1 WHEN id = 1 THEN 2 ELSE 3 END")
    fields = ("user_id", "event_type", "product_id", "category", "file_name")
    rows = spark.range(0, 14, 1, 2).where("id % 2 = 0 OR id IN (1, 3, 5, 7)").select(
        *[F.col("id").cast("string").alias(name) for name in fields],
        F.timestamp_seconds("id").alias("timestamp"),
        F.col("id").cast("double").alias("price"),
        F.timestamp_seconds(arrival * 600).alias("arrival_ts"),
    )
    staged = stage_by_arrival(rows, f"{work}/landing", files_per_arrival=None)
    assert staged.batches == 3 and 4 <= staged.files_per_batch <= 5
    stream = typed_event_stream(spark, staged.path, staged.files_per_batch)
    run = runner.run_to_folders(stream, f"{work}/out", f"{work}/ck", "append")
    got = runner.read_batches(spark, f"{work}/out", run.schema).select("batch_id", F.unix_seconds("arrival_ts"), "user_id").collect()
    expected = [(0, 600, str(i)) for i in range(0, 14, 2)] + [(1, 1200, "1")] + [(2, 1800, i) for i in "357"]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_replay_keeps_two_days_of_arrivals_open_and_builds_no_dictionaries(spark, work):
    """Sorting a large table, or a dictionary for each open file, takes memory that grows with the table."""
    import glob

    import pyarrow.parquet as pq

    from shopstream.streaming import replay

    assert replay.OPEN_ARRIVALS >= 2 * 24 * 6
    staged = stage_by_arrival(_frame(spark, EDGE_BATCHES).coalesce(1), f"{work}/landing", files_per_arrival=None)
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{staged.path}/_arrival_us=*/part-*.parquet")]
    assert len(groups) == len(EDGE_BATCHES)
    assert not any(group.column(i).has_dictionary_page for group in groups for i in range(group.num_columns))


def test_segment_streams_build_sets_of_many_users_without_sorting(spark, work, monkeypatch):
    from shopstream.streaming import keyed_table, runner

    key, seen = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", []
    before = spark.conf.get(key)
    for sink, method in ((runner.BatchFolders, "__call__"), (keyed_table.KeyedTable, "merge_batch")):
        def note(self, batch, batch_id, write=getattr(sink, method)):
            seen.append(int(batch.sparkSession.conf.get(key)))
            write(self, batch, batch_id)

        monkeypatch.setattr(sink, method, note)
    events = _landing(spark, SEGMENT_BATCHES[:1], work)
    for number, job in enumerate((S.customer_segments, S.segment_revisions, S.upsert_segments)):
        assert job(events, f"{work}/{number}").count() == 5
    assert len(seen) >= 3 and min(seen) >= 100_000
    assert spark.conf.get(key) == before


def test_rocksdb_state_gives_same_result(spark, work):
    from shopstream.session import ROCKSDB_STATE_CONF

    before = {k: spark.conf.get(k, None) for k in ROCKSDB_STATE_CONF}
    for k, v in ROCKSDB_STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        out = S.windowed_counts(_landing(spark, EDGE_BATCHES, work), work, "append")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert _counts(out) == [("10:00", "a", 3), ("10:05", "a", 1), ("10:05", "b", 2)]


def test_keys_of_first_deliveries_are_kept_on_disk(spark, work):
    batches = [[("u1", "a", t(10, 0)), (None, "b", None)], [("u1", "c", t(10, 1)), ("u2", "d", t(9, 0))], [(None, "e", t(11, 0)), ("u2", "f", t(11, 0))]]
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    first = S.first_deliveries(_landing(spark, batches, work), work, key="user_id")
    assert sorted((r.event_type, r.user_id) for r in first.collect()) == [("a", "u1"), ("b", None), ("d", "u2")]
    record = spark.read.text(f"{work}/first_deliveries/checkpoint/offsets/0").where(F.col("value").contains("RocksDBStateStoreProvider"))
    assert record.count() == 1 and spark.conf.get(provider) == before


def test_side_tables_have_declared_types(spark, work):
    events = _landing(spark, EDGE_BATCHES, work)
    late = S.late_event_quarantine(events, work)
    assert dict(late.dtypes)["batch_id"] == "bigint" and dict(late.dtypes)["window_end"] == "timestamp"
    progress = S.batch_progress(_landing(spark, EDGE_BATCHES, work + "-p"), work + "-p")
    assert progress.dtypes == [("batch_id", "bigint"), ("arrival_ts", "timestamp"), ("input_rows", "bigint"), ("watermark", "timestamp"), ("late_rows", "bigint")]
    report = S.batch_report(_landing(spark, EDGE_BATCHES, work + "-r"), work + "-r")
    assert report.dtypes == [("batch_id", "bigint"), ("arrival_ts", "timestamp"), ("row_count", "bigint"), ("watermark", "timestamp"), ("late_rows", "bigint")]
    rows = [(0, 3, 0), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 1, 0), (5, 0, 0)]
    assert sorted((r.batch_id, r.row_count, r.late_rows) for r in report.collect()) == rows


def test_file_sinks_exactly_once_across_restart(spark, work):
    import collections

    from shopstream.sources.streams import raw_line_stream

    frame = _frame(spark, EDGE_BATCHES)
    early, late = frame.where("file_name < 'made_up_3.json'"), frame.where("file_name >= 'made_up_3.json'")
    stage_by_arrival(early, f"{work}/landing/a", closing_file=False, first_mtime_ms=1_000_000_000_000)
    folder, ck = f"{work}/json", f"{work}/ck-json"
    S.json_file_sink(typed_event_stream(spark, f"{work}/landing", 1), folder, ck)
    stage_by_arrival(late, f"{work}/landing/b", closing_file=False, first_mtime_ms=1_000_000_100_000)
    back = S.json_file_sink(typed_event_stream(spark, f"{work}/landing", 1), folder, ck)
    six = ["user_id", "event_type", "timestamp", "product_id", "category", "price"]
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, frame.select(*six).collect()))

    # Made-up raw lines, landed in two parts; the typed table holds each line once after the restart.
    lines = spark.createDataFrame(
        [(f"made_up_{i}.json", 1, '{"user_id": "u%d", "event_type": "view"}' % i, dt.datetime(2024, 1, 1, 12, i)) for i in range(4)],
        "file_name string, line_no int, line string, arrival_ts timestamp",
    )
    stage_by_arrival(lines.where("line_no = 1 and file_name < 'made_up_2.json'"), f"{work}/lines/a", closing_file=False, first_mtime_ms=1_000_000_000_000)
    table, ck2 = f"{work}/table", f"{work}/ck-table"
    S.ingest_to_table(raw_line_stream(spark, f"{work}/lines", 1), table, ck2)
    stage_by_arrival(lines.where("file_name >= 'made_up_2.json'"), f"{work}/lines/b", closing_file=False, first_mtime_ms=1_000_000_100_000)
    rows = S.ingest_to_table(raw_line_stream(spark, f"{work}/lines", 1), table, ck2).collect()
    assert sorted(r.user_id for r in rows) == ["u0", "u1", "u2", "u3"]
