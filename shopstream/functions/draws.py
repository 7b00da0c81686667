"""Repeatable uniform draws.

A draw for field ``f`` of the event keyed by ``k`` is the first 32 bits of
``md5('<seed>:<f>:<k>')`` divided by 2**32: a value in [0, 1) that depends only
on seed, field and key.  Unlike ``rand()`` it does not change with partitioning,
task retries or the order rows arrive in, so a re-run after a lost executor
gives the same events.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(key: Column | str, field: str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) for one field of the row keyed by ``key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), key_col.cast("string"))
    first_32_bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return first_32_bits / F.lit(TWO_POW_32)


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Whole number in [low, high], both ends included, from a draw in [0, 1)."""
    return (F.lit(low) + F.floor(draw * F.lit(high - low + 1))).cast("bigint")


def weighted_choice(draw: Column, choices: list[tuple[str, float]]) -> Column:
    """Pick a value by cumulative weights: the first whose running total exceeds the draw."""
    total = 0.0
    expr = None
    for value, weight in choices[:-1]:
        total = round(total + weight, 12)
        expr = (F.when(draw < F.lit(total), F.lit(value)) if expr is None else expr.when(draw < F.lit(total), F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_choice(draw: Column, values: list[str]) -> Column:
    """Pick one of ``values`` with equal chance."""
    index = (F.floor(draw * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)
