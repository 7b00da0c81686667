"""Batch jobs against their DuckDB statements on the shared tables, including the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstream.operators.events import product_conversion
from shopstream.operators.segments import segment_sessions
from shopstream.plans import batch, batch_sql
from tests.helpers import assert_same_rows

CASES = [
    ("purchase_filter", batch.purchase_filter, batch_sql.PURCHASE_FILTER_SQL),
    ("event_type_counts", batch.event_type_counts, batch_sql.EVENT_TYPE_COUNTS_SQL),
    ("user_event_counts", batch.user_event_counts, batch_sql.USER_EVENT_COUNTS_SQL),
    ("tumbling_window_counts", batch.tumbling_window_counts, batch_sql.TUMBLING_WINDOW_COUNTS_SQL),
    ("category_window_counts", batch.category_window_counts, batch_sql.CATEGORY_WINDOW_COUNTS_SQL),
    ("sliding_window_counts", batch.sliding_window_counts, batch_sql.SLIDING_WINDOW_COUNTS_SQL),
    ("customer_window_segments", batch.customer_window_segments, batch_sql.CUSTOMER_WINDOW_SEGMENTS_SQL),
    ("customer_daily_segments", batch.customer_daily_segments, batch_sql.CUSTOMER_DAILY_SEGMENTS_SQL),
    ("segment_counts_per_window", batch.segment_counts_per_window, batch_sql.SEGMENT_COUNTS_PER_WINDOW_SQL),
    ("abandoned_carts", batch.abandoned_carts, batch_sql.ABANDONED_CARTS_SQL),
    ("product_funnel", batch.product_funnel, batch_sql.PRODUCT_FUNNEL_SQL),
    ("customer_session_segments", batch.customer_session_segments, batch_sql.CUSTOMER_SESSION_SEGMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_funnel_keeps_the_order_of_steps(spark):
    """A cart before the first view or after the last purchase leads to no sale; equal times count as after."""
    steps = {"in order": "vcp", "at once": "v=c=p", "cart first": "cvp", "bought first": "vpc", "second cart": "cvpcp", "two carts around": "cvpc", "no view": "cp"}
    rows = []
    for user, way in steps.items():
        time = 0
        for before, step in zip(" " + way, way):
            time += before != "="
            if step != "=":
                rows.append((user, "p1", {"v": "view", "c": "cart", "p": "purchase"}[step], 0 if "=" in way else time))
    events = spark.createDataFrame(rows, "user_id string, product_id string, event_type string, at long").withColumn("timestamp", F.timestamp_seconds("at"))
    (found,) = product_conversion(events.union(events)).collect()
    assert (found.viewers, found.cart_users, found.buyers, found.conversion) == (6, 5, 3, 0.5)


def test_daily_sales_set_events_aside_as_delivered(spark, tmp_path):
    """Made-up events: one delivered twice, one spelt oddly, and two that do not count."""
    rows = [
        (1, "u1", " PURCHASE\u00a0", "2024-01-01 23:59:59", "p1", "Books", 2.5, "b", "2024-01-02 00:00:00"),
        (1, "u1", "view", "2024-01-01 23:59:59", "p1", "Books", 2.5, "a", "2024-01-03 00:00:00"),
        (2, None, "purchase", "2024-01-01 00:00:00", "p1", "boo\u212as", None, "a", "2024-01-02 00:00:00"),
        (3, "u1", " refund", "2024-01-01 00:00:00", "p1", "books", 1.0, "a", "2024-01-02 00:00:00"),
        (4, "u1", "view", None, "p1", "books", 1.0, "a", "2024-01-02 00:00:00"),
    ]
    names = "event_seq long, user_id string, event_type string, timestamp string, product_id string, category string, price double, file_name string, arrival_ts string"
    events = spark.createDataFrame(rows, names).withColumns({c: F.col(c).cast("timestamp") for c in ("timestamp", "arrival_ts")})
    events.write.parquet(f"{tmp_path}/sequenced_events.parquet")
    report = batch.daily_sales_report(spark, str(tmp_path), f"{tmp_path}/out")
    assert {(str(r.day), r.category, r.views, r.carts, r.purchases, r.buyers, r.revenue) for r in report.collect()} == {
        ("2024-01-01", "books", 0, 0, 1, 1, 2.5), ("2024-01-01", None, 0, 0, 1, 0, 0.0),
    }
    aside = spark.read.parquet(f"{tmp_path}/out/deliveries").where("not countable")
    assert {(r.event_seq, r.event_type) for r in aside.collect()} == {(3, " refund"), (4, "view")}


def test_count_totals(spark, sf_mid):
    events = spark.read.parquet(f"{sf_mid}/shop_events.parquet")
    total = events.count()
    with_time = events.where("timestamp is not null").count()
    assert batch.event_type_counts(spark, sf_mid).groupBy().sum("event_count").first()[0] == total
    assert batch.user_event_counts(spark, sf_mid).groupBy().sum("event_count").first()[0] == total
    assert batch.tumbling_window_counts(spark, sf_mid).groupBy().sum("event_count").first()[0] == with_time
    assert batch.sliding_window_counts(spark, sf_mid).groupBy().sum("event_count").first()[0] == 5 * with_time


def test_sessions_end_after_more_than_the_gap(spark):
    """Exactly five minutes keep a session together, one microsecond more parts it; null is one user."""
    rows = [
        ("u1", "cart", "10:04:59"), ("u1", "purchase", "10:09:59"), ("u1", "view", "10:14:59.000001"),
        (None, "view", "10:00:00"), (None, None, "10:03:00"), (None, "view", "10:20:00"), ("u2", "view", None), ("u2", "other", "00:00:00"),
    ]
    events = spark.createDataFrame(rows, "user_id string, event_type string, t string")
    events = events.withColumn("timestamp", F.to_timestamp(F.concat(F.lit("2024-01-01 "), "t")))
    found = {(r.user_id, r.session_start.strftime("%H:%M")): (r.event_count, r.event_types, r.segment) for r in segment_sessions(events).collect()}
    assert found == {
        ("u1", "10:04"): (2, ["cart", "purchase"], "Buyer"),
        ("u1", "10:14"): (1, ["view"], "Lurker"),
        (None, "10:00"): (2, ["view"], "Lurker"),
        (None, "10:20"): (1, ["view"], "Lurker"),
        ("u2", "00:00"): (1, ["other"], "Unknown"),
    }
