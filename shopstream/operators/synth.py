"""Synthetic events from ticks, with fixed distributions and repeatable draws.

Each tick gives one event keyed by its value; every field comes from its own
hash draw (see ``shopstream.functions.draws``), so the events are the same on
any cluster, partitioning or retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.draws import uniform_choice, uniform_draw, uniform_int, weighted_choice

# Shop preset: event types with their weights, product categories.
SHOP_EVENT_TYPES = [("view", 0.60), ("cart", 0.25), ("purchase", 0.15)]
SHOP_CATEGORIES = ["electronics", "books", "fashion", "home", "sports"]


def rate_events(ticks: DataFrame, seed: int = 42, key_col: str = "value", users: int = 100, purchase_above: float = 0.7) -> DataFrame:
    """Rate preset: ``timestamp, value, user_id, event_type``.

    ``user_id`` is ``u0`` .. ``u<users-1>``; ``event_type`` is ``purchase`` when
    its draw exceeds ``purchase_above``, else ``view``.
    """
    key = F.col(key_col)
    user = F.concat(F.lit("u"), F.floor(uniform_draw(key, "user", seed) * F.lit(users)).cast("bigint").cast("string"))
    kind = F.when(uniform_draw(key, "event_type", seed) > F.lit(purchase_above), F.lit("purchase")).otherwise(F.lit("view"))
    return ticks.select("timestamp", key_col).withColumns({"user_id": user, "event_type": kind})


def shop_events_from_ticks(
    ticks: DataFrame,
    seed: int = 42,
    key_col: str = "value",
    time_col: str = "timestamp",
    users: tuple[int, int] = (1, 50),
    products: tuple[int, int] = (100, 120),
    max_lag_seconds: int = 300,
    shift_hours: int = 2,
) -> DataFrame:
    """Shop preset: ``value`` and the six event fields.

    The event time is the tick time shifted back by ``shift_hours`` and by a
    whole number of seconds in [0, ``max_lag_seconds``]; the price is whole
    cents in [10.00, 1000.00].
    """
    key = F.col(key_col)

    def draw(field: str):
        return uniform_draw(key, field, seed)

    lag = uniform_int(draw("lag"), 0, max_lag_seconds)
    cents = uniform_int(draw("price"), 1000, 100000)
    return ticks.select(
        key.cast("bigint").alias("value"),
        F.concat(F.lit("u"), uniform_int(draw("user"), *users).cast("string")).alias("user_id"),
        weighted_choice(draw("event_type"), SHOP_EVENT_TYPES).alias("event_type"),
        (F.col(time_col) - F.make_dt_interval(hours=F.lit(shift_hours), secs=lag.cast("decimal(18,6)"))).alias("timestamp"),
        F.concat(F.lit("p"), uniform_int(draw("product"), *products).cast("string")).alias("product_id"),
        uniform_choice(draw("category"), SHOP_CATEGORIES).alias("category"),
        (cents / F.lit(100.0)).alias("price"),
    )
