"""Filters and counts over events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.windows import bucket_start, common_bucket_micros, duration_micros, event_window, flatten_window


def filter_event_types(df: DataFrame, types: Iterable[str] = ("purchase",), column: str = "event_type") -> DataFrame:
    """Keep rows whose ``column`` equals one of ``types`` exactly (case-sensitive, untrimmed; null never matches)."""
    types = list(types)
    cond = F.col(column) == F.lit(types[0]) if len(types) == 1 else F.col(column).isin(types)
    return df.where(cond)


def count_by(df: DataFrame, keys: str | list[str], name: str = "event_count") -> DataFrame:
    """Rows per distinct key, null being its own key.

    Spark aggregates partially in every task before the shuffle, so a key that
    holds a large share of the rows sends one row per task, not its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def window_counts(
    df: DataFrame,
    by: str | list[str] = "event_type",
    size: str = "5 minutes",
    slide: str | None = None,
    time_col: str = "timestamp",
    watermark: str | None = None,
    name: str = "event_count",
) -> DataFrame:
    """Rows per event-time window and key: ``window_start, window_end, *by, <name>``.

    Tumbling windows when ``slide`` is None, else sliding windows (a row falls in
    size/slide of them).  Null event times fall in no window; empty windows give
    no row.  With ``watermark`` (a delay such as ``'1 minute'``) the same plan
    runs as a stateful stream that drops rows of closed windows.
    """
    by = [by] if isinstance(by, str) else list(by)
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    counted = df.groupBy(event_window(time_col, size, slide).alias("window"), *by).agg(F.count(F.lit(1)).alias(name))
    return flatten_window(counted)


def window_revenue(purchases: DataFrame, by: str = "category", size: str = "5 minutes", time_col: str = "timestamp", price_col: str = "price") -> DataFrame:
    """Purchases and the sum of their prices per event-time window and key; a null price adds nothing."""
    sums = [F.count(F.lit(1)).alias("purchase_count"), F.coalesce(F.sum(price_col), F.lit(0.0)).alias("revenue")]
    return flatten_window(purchases.groupBy(event_window(time_col, size).alias("window"), by).agg(*sums))


def carts_not_bought(events: DataFrame) -> DataFrame:
    """``user_id, product_id, last_cart_at`` of products put in the cart and not bought at that time or later.

    Events without a user, product or time are left out.
    """
    latest = lambda kind: F.max(F.when(F.col("event_type") == kind, F.col("timestamp")))
    known = filter_event_types(events, ["cart", "purchase"]).dropna(subset=["user_id", "product_id", "timestamp"])
    pairs = known.groupBy("user_id", "product_id").agg(latest("cart").alias("last_cart_at"), latest("purchase").alias("last_bought_at"))
    left = F.col("last_bought_at").isNull() | (F.col("last_bought_at") < F.col("last_cart_at"))
    return pairs.where(F.col("last_cart_at").isNotNull() & left).drop("last_bought_at")


def product_conversion(events: DataFrame) -> DataFrame:
    """``product_id, viewers, cart_users, buyers, conversion`` of every product that was viewed.

    A cart counts at or after the same user's first view of the product, and a
    purchase at or after such a cart.  Events without a user, product or time
    are left out.

    A user's first view and last purchase of a product bound the carts that lead
    to a sale, so carts are compared with these two and never with each other.
    """
    keys = ["user_id", "product_id"]
    known = filter_event_types(events, ["view", "cart", "purchase"]).dropna(subset=[*keys, "timestamp"])
    of = lambda kind: F.when(F.col("event_type") == kind, F.col("timestamp"))
    bounds = known.groupBy(*keys).agg(F.min(of("view")).alias("viewed"), F.max(of("cart")).alias("carted"), F.max(of("purchase")).alias("bought"))
    bounds = bounds.where(F.col("viewed").isNotNull())
    carts = filter_event_types(known, ["cart"]).select(*keys, "timestamp").distinct()
    sales = carts.join(bounds.where("bought >= viewed"), keys).where(F.col("timestamp").between(F.col("viewed"), F.col("bought")))
    buyers = sales.select(*keys).distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    reached = bounds.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("cart_users"))
    joined = reached.join(buyers, "product_id", "left").withColumn("buyers", F.coalesce("buyers", F.lit(0).cast("bigint")))
    return joined.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def sliding_window_counts_table(
    df: DataFrame,
    by: str | list[str] = "event_type",
    size: str = "5 minutes",
    slide: str = "1 minute",
    time_col: str = "timestamp",
    name: str = "event_count",
) -> DataFrame:
    """Sliding window counts for a table, counting each row once instead of once per window.

    All rows in one bucket of gcd(size, slide) share the same windows, so the
    rows are first counted per bucket and key, and only those counts are spread
    over the windows and summed.  The fan-out then costs size/slide rows per
    bucket and key rather than per event.  Tables only: a stream keeps the
    single-aggregate plan of ``window_counts`` so its state follows the watermark.
    """
    by = [by] if isinstance(by, str) else list(by)
    width = common_bucket_micros(size, slide)
    per_bucket = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(bucket_start(time_col, width).alias("_bucket"), *by)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if duration_micros(size) == duration_micros(slide):
        windows = per_bucket.withColumn("window", event_window("_bucket", size))
    else:
        windows = per_bucket.withColumn("window", event_window("_bucket", size, slide))
    summed = windows.groupBy("window", *by).agg(F.sum("_n").cast("bigint").alias(name))
    return flatten_window(summed)
