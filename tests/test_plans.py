"""Physical plans: filters reach the scan, only needed columns are read, one shuffle per aggregate, no Python."""

from __future__ import annotations

import re

from shopstream.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> list[set[str]]:
    return [set(m.split(",")) for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_purchase_filter_pushed_to_scan(spark, sf_small):
    plan = _plan(batch.purchase_filter(spark, sf_small))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "Exchange" not in plan


def test_counts_read_one_column_and_shuffle_once(spark, sf_small):
    for job, column in ((batch.event_type_counts, "event_type"), (batch.user_event_counts, "user_id")):
        plan = _plan(job(spark, sf_small))
        assert _read_schema(plan) == [{f"{column}:string"}]
        assert plan.count("Exchange hashpartitioning") == 1
        assert "HashAggregate" in plan and "partial_count" in plan


def test_window_counts_prune_columns(spark, sf_small):
    plan = _plan(batch.tumbling_window_counts(spark, sf_small))
    assert _read_schema(plan) == [{"timestamp:timestamp", "event_type:string"}]
    assert plan.count("Exchange hashpartitioning") == 1


def test_segments_partial_set_before_shuffle(spark, sf_small):
    plan = _plan(batch.customer_window_segments(spark, sf_small))
    assert _read_schema(plan) == [{"user_id:string", "event_type:string", "timestamp:timestamp"}]
    assert "partial_collect_set" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_sliding_counts_spread_after_first_aggregate(spark, sf_small):
    plan = _plan(batch.sliding_window_counts(spark, sf_small))
    # Per-bucket counts shuffle once; the spread counts shuffle once more, both partially aggregated.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Expand") < plan.rindex("FileScan")  # the spread sits above the first aggregate


def test_no_python_in_any_batch_plan(spark, sf_small):
    for job in (batch.purchase_filter, batch.event_type_counts, batch.sliding_window_counts, batch.customer_daily_segments, batch.segment_counts_per_window):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_last_row_per_key_combines_before_shuffle(spark):
    from shopstream.streaming.runner import last_row_per_key

    rows = spark.createDataFrame(
        [("10:00", "u1", "Lurker", 0), ("10:00", "u1", "Buyer", 2), ("10:00", None, "Unknown", 1)],
        "window_start string, user_id string, segment string, batch_id bigint",
    )
    latest = last_row_per_key(rows, ["window_start", "user_id"])
    plan = _plan(latest)
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning")  # the partial step sits below the shuffle
    assert sorted(map(tuple, latest.collect()), key=str) == sorted([("10:00", "u1", "Buyer", 2), ("10:00", None, "Unknown", 1)], key=str)
