"""Event-time window columns.

Windows are half-open ``[start, start + size)``, aligned to the Unix epoch, so
they do not depend on the session time zone.  Rows with a null event time fall
in no window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = {"microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000, "week": 604_800_000_000}


def duration_micros(duration: str) -> int:
    """Length of a duration such as ``'5 minutes'`` or ``'1 day'`` in microseconds."""
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in MICROS:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(float(amount) * MICROS[unit])


def event_window(time_col: str, size: str, slide: str | None = None) -> Column:
    """The window struct (start, end) of Spark's ``window()``; sliding when ``slide`` is given."""
    if slide is None or duration_micros(slide) == duration_micros(size):
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct by ``window_start`` and ``window_end`` as the first columns."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *rest,
    )


def bucket_start(time_col: str, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_micros`` holding the event time."""
    us = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros).cast("bigint")))


def common_bucket_micros(size: str, slide: str) -> int:
    """Widest bucket whose rows all share the same set of sliding windows."""
    return math.gcd(duration_micros(size), duration_micros(slide))
