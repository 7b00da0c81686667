"""Synthetic events against a plain-Python draw, and JSON-lines round trips that lose nothing."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import hashlib
import os

import pytest

from shopstream.operators.synth import rate_events, shop_events_from_ticks
from shopstream.plans import generate as G
from tests.helpers import spark_rows


def u(field, value, seed=42):
    return int(hashlib.md5(f"{seed}:{field}:{value}".encode()).hexdigest()[:8], 16) / 2**32


def test_rate_events_match_python_draws(spark, sf_small):
    ticks = spark.read.parquet(f"{sf_small}/ticks.parquet")
    got = {r.value: (r.user_id, r.event_type) for r in rate_events(ticks).collect()}
    for value in list(got)[:300]:
        assert got[value] == (f"u{int(100 * u('user', value))}", "purchase" if u("event_type", value) > 0.7 else "view")
    share = sum(1 for _, k in got.values() if k == "purchase") / len(got)
    assert 0.25 < share < 0.35


def test_shop_events_match_python_draws(spark, sf_small):
    ticks = spark.read.parquet(f"{sf_small}/ticks.parquet")
    times = {r.value: r.timestamp for r in ticks.collect()}
    rows = shop_events_from_ticks(ticks).collect()
    cats = ["electronics", "books", "fashion", "home", "sports"]
    for r in rows[:300]:
        v = r.value
        kind = "view" if u("event_type", v) < 0.60 else "cart" if u("event_type", v) < 0.85 else "purchase"
        assert r.user_id == f"u{1 + int(50 * u('user', v))}"
        assert r.event_type == kind
        assert r.timestamp == times[v] - dt.timedelta(hours=2, seconds=int(301 * u("lag", v)))
        assert r.product_id == f"p{100 + int(21 * u('product', v))}"
        assert r.category == cats[int(5 * u("category", v))]
        assert r.price == (1000 + int(99001 * u("price", v))) / 100


def test_generation_independent_of_partitioning(spark, sf_small):
    ticks = spark.read.parquet(f"{sf_small}/ticks.parquet")
    assert spark_rows(shop_events_from_ticks(ticks.repartition(1))) == spark_rows(shop_events_from_ticks(ticks.repartition(7, "value")))


def test_event_files_hold_at_most_50_lines(spark, sf_small, tmp_path):
    ticks = spark.read.parquet(f"{sf_small}/ticks.parquet")
    folder = str(tmp_path / "gen")
    back = G.event_file_generator(ticks, folder)
    assert spark_rows(back) == spark_rows(shop_events_from_ticks(ticks))
    files = glob.glob(os.path.join(folder, "*.json"))
    assert files and max(sum(1 for _ in open(f)) for f in files) <= 50
    first = open(files[0]).readline()
    assert '"timestamp":"' in first and len(first.split('"timestamp":"')[1].split('"')[0]) == 26
