"""Properties: operators against brute force on random rows; streams against tables; labels never fall."""

from __future__ import annotations

import collections
import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.operators.events import sliding_window_counts_table, window_counts
from shopstream.operators.segments import segment_customers
from shopstream.plans import streams as S
from shopstream.schema import SHOP_EVENT_SCHEMA
from shopstream.sources.streams import typed_event_stream
from shopstream.streaming.replay import stage_by_arrival

BASE = dt.datetime(2024, 1, 1)
RANK = {"Unknown": 0, "Lurker": 1, "Cart abandoner": 2, "Buyer": 3}

# Made-up rows: odd types (case, padding, null), users with padding and case, times near window edges.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", " u1", "U1", "", None, "u2"]),
        st.sampled_from(["view", "cart", "purchase", "Purchase", " view", "signup", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3 * 3600 * 1_000_000).map(lambda us: BASE + dt.timedelta(microseconds=us))),
    ),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows):
    data = [(u, k, ts, "p1", "books", 1.0, "made_up.json", BASE) for (u, k, ts) in rows]
    return spark.createDataFrame(data, SHOP_EVENT_SCHEMA)


def _start(ts, width):
    return BASE + ((ts - BASE) // width) * width


def _brute_windows(rows, size_min, slide_min):
    size, slide = dt.timedelta(minutes=size_min), dt.timedelta(minutes=slide_min)
    out = collections.Counter()
    for _, kind, ts in rows:
        if ts is None:
            continue
        first = _start(ts, slide)
        for i in range(size // slide):
            out[(first - i * slide, kind)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_window_counts_brute_force(spark, rows):
    df = _frame(spark, rows)
    tumbling = collections.Counter({(r.window_start, r.event_type): r.event_count for r in window_counts(df).collect()})
    assert tumbling == _brute_windows(rows, 5, 5)
    sliding = collections.Counter({(r.window_start, r.event_type): r.event_count for r in sliding_window_counts_table(df).collect()})
    assert sliding == _brute_windows(rows, 5, 1)
    expanded = collections.Counter({(r.window_start, r.event_type): r.event_count for r in window_counts(df, slide="1 minute").collect()})
    assert expanded == sliding


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_segments_brute_force(spark, rows):
    groups = collections.defaultdict(set)
    for user, kind, ts in rows:
        if ts is not None:
            groups[(_start(ts, dt.timedelta(minutes=5)), user)].add(kind)
    expected = {}
    for key, kinds in groups.items():
        types = sorted(k for k in kinds if k is not None)
        label = "Buyer" if "purchase" in types else "Cart abandoner" if "cart" in types else "Lurker" if "view" in types else "Unknown"
        expected[key] = (tuple(types), label)
    got = {(r.window_start, r.user_id): (tuple(r.event_types), r.segment) for r in segment_customers(_frame(spark, rows)).collect()}
    assert got == expected


def test_stream_equals_table_when_nothing_is_late(spark):
    # Made-up feed in event-time order: each arrival holds the next ten minutes, so no row is late.
    rows = []
    for batch in range(6):
        for i in range(12):
            ts = BASE + dt.timedelta(minutes=10 * batch, seconds=50 * i)
            rows.append((f"u{i % 3}", ["view", "cart", "purchase"][i % 3], ts, "p1", "books", 1.0, f"made_up_{batch}.json", BASE + dt.timedelta(hours=1, minutes=10 * batch)))
    df = spark.createDataFrame(rows, SHOP_EVENT_SCHEMA)
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), "props", uuid.uuid4().hex[:10])
    stage_by_arrival(df, f"{work}/landing")
    stream = typed_event_stream(spark, f"{work}/landing", 1)
    streamed = sorted(map(tuple, S.windowed_counts(stream, work, "update").collect()))
    table = sorted(map(tuple, window_counts(df.select("timestamp", "event_type")).collect()))
    assert streamed == table


def test_labels_never_fall_across_revisions(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/shop_events.parquet")
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), "props", uuid.uuid4().hex[:10])
    stage_by_arrival(events, f"{work}/landing")
    history = S.segment_revisions(typed_event_stream(spark, f"{work}/landing", 1), work).collect()
    by_key = collections.defaultdict(list)
    for r in history:
        by_key[(r.window_start, r.user_id)].append((r.batch_id, RANK[r.segment], len(r.event_types)))
    assert by_key
    for revisions in by_key.values():
        revisions.sort()
        assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(revisions, revisions[1:]))
