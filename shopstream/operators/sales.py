"""Daily sales from events that may be delivered more than once and spelt in several ways."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TYPES = ("view", "cart", "purchase")
CATEGORIES = ("electronics", "books", "fashion", "home", "sports")


def known_name(column: str, names: tuple[str, ...]) -> Column:
    """The one of ``names`` that the text spells, whatever the case of its ASCII letters and the white space around it; else null."""
    bare = F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")
    lower = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(lower.isin(*names), lower)


def first_deliveries(events: DataFrame, key_col: str = "event_seq") -> DataFrame:
    """Each event once, by the row that arrived first; of several, that from the file first by name."""
    order = ["arrival_ts", "file_name"]
    others = [c for c in events.columns if c not in (key_col, *order)]
    first = events.groupBy(key_col).agg(F.min(F.struct(*order, *others)).alias("first"))
    return first.select(*(F.col(c) if c == key_col else F.col(f"first.{c}") for c in events.columns))


def is_countable() -> Column:
    """Whether an event has a time and a known type."""
    return F.col("timestamp").isNotNull() & known_name("event_type", EVENT_TYPES).isNotNull()


def daily_sales(events: DataFrame) -> DataFrame:
    """``day, category, views, carts, purchases, buyers, revenue`` of countable events; days are those of UTC.

    Unknown categories count together under null.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    typed = events.select(
        day.alias("day"), known_name("category", CATEGORIES).alias("category"), known_name("event_type", EVENT_TYPES).alias("type"), "user_id", "price"
    )
    bought = F.col("type") == "purchase"
    per_user = typed.groupBy("day", "category", "user_id").agg(
        *(F.count_if(F.col("type") == kind).alias(f"{kind}s") for kind in EVENT_TYPES), F.sum(F.when(bought, F.col("price"))).alias("spent")
    )
    return per_user.groupBy("day", "category").agg(
        *(F.sum(f"{kind}s").alias(f"{kind}s") for kind in EVENT_TYPES),
        F.count_if(F.col("user_id").isNotNull() & (F.col("purchases") > 0)).alias("buyers"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue"),
    )
