"""Comparing Spark results with DuckDB SQL or plain Python, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return collections.Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(sql: str, data_dir: str, tables=("shop_events", "raw_lines", "ticks", "sequenced_events")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df, cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
