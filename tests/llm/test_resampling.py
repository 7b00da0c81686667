"""Importance resampling against a plain-Python version, on texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from shopstream.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, key string, part string, rank string"
LONG_WORD = "漢字" * 4000


def _texts():
    random = np.random.Generator(np.random.PCG64(4))
    words = "Alpha beta GAMMA delta. é naïve x1 漢字 -- theta's (iota)".split()
    made = [" ".join(words[i] for i in random.integers(0, len(words), size)) for size in random.integers(0, 60, 150)]
    return [None, "", " \n ", "...", LONG_WORD, LONG_WORD, LONG_WORD + "x", "same words " * 400, *made, *made[:20]]


def _features(text, longest):
    # Only A to Z change case.
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_python(spark, longest):
    texts, target = _texts(), ["alpha beta alpha beta", "x1", None]
    table = spark.createDataFrame([(i, t, "s", "k", "p", "r") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    bucket = lambda feature: zlib.crc32(feature) % 500
    source, wanted = (collections.Counter(bucket(f) for t in group for f in _features(t, longest)[1]) for group in (texts, target))
    share = lambda b: (wanted[b] + 1) * (source.total() + 500) / ((source[b] + 1) * (wanted.total() + 500))

    expected, eligible = {}, []
    for i, text in enumerate(texts):
        words, features = _features(text, longest)
        weight = sum(math.floor(1000 * math.log(share(bucket(f)))) for f in features)
        uniform = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = (len(features), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))))
        if words >= 20:
            eligible.append(i)
    eligible.sort(key=lambda i: (-expected[i][2], i))
    rank = {i: place for place, i in enumerate(eligible[: len(eligible) * 30 // 100], 1)}
    assert rank
    drawn = resampling.resampled(table, targets, percent=30, longest=longest, buckets=500)
    assert {r.key: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()} == {i: (*expected[i], rank.get(i)) for i in expected}


def test_draw_from_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resampled(empty, empty).count() == 0
    short = spark.createDataFrame([(1, "few words", "", "", "", "")], SCHEMA)
    assert [r["rank"] for r in resampling.resampled(short, empty).collect()] == [None]


def test_table_keeps_strings_with_one_slot_apart(monkeypatch):
    """With all hashes equal, bytes alone tell the strings apart."""
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda _: 7)
    words = [b"one", b"two", b"one", b"a" * 40 + b"x", b"a" * 40 + b"y", b"two", b"a" * 40 + b"x"]
    data = np.frombuffer(b" ".join(words), np.uint8)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = end - [len(w) for w in words]
    table = resampling.FeatureTable(data, start, end, 1000)
    slots = table.slots.tolist()
    assert [slots.index(s) for s in slots] == [0, 1, 0, 3, 4, 1, 3]
    assert [table.count[s] for s in slots] == [2, 2, 2, 2, 1, 2, 2]
    assert [table.bucket[s] for s in slots] == [zlib.crc32(w) % 1000 for w in words]
