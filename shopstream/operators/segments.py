"""Customer segmentation per event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.segments import DEFAULT_RULES, DEFAULT_SEGMENT, segment_of
from shopstream.functions.windows import bucket_start, duration_micros, event_window, flatten_window


def segment_customers(
    df: DataFrame,
    size: str = "5 minutes",
    user_col: str = "user_id",
    type_col: str = "event_type",
    time_col: str = "timestamp",
    rules=DEFAULT_RULES,
    default: str = DEFAULT_SEGMENT,
    watermark: str | None = None,
) -> DataFrame:
    """Label each user in each window by the set of event types they produced.

    Output: ``window_start, window_end, user_id, event_types, segment`` where
    ``event_types`` is the distinct non-null types sorted by code point.  The
    set is built by a partial aggregate in every task before the shuffle, so a
    heavy user costs one small set per task.
    """
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    grouped = df.groupBy(event_window(time_col, size).alias("window"), F.col(user_col).alias("user_id")).agg(
        F.array_sort(F.collect_set(type_col)).alias("event_types")
    )
    labelled = grouped.withColumn("segment", segment_of(F.col("event_types"), rules, default))
    return flatten_window(labelled)


def _rule_number(type_col: str, rules) -> Column:
    """The first rule that an event meets, counted from 0; the number of rules if it meets none."""
    rule = F.lit(len(rules))
    for number, (event_type, _) in reversed(list(enumerate(rules))):
        rule = F.when(F.col(type_col) == event_type, F.lit(number)).otherwise(rule)
    return rule


def segment_labels(
    df: DataFrame,
    size: str = "5 minutes",
    user_col: str = "user_id",
    type_col: str = "event_type",
    time_col: str = "timestamp",
    rules=DEFAULT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """``window_start, window_end, user_id, segment`` as in ``segment_customers``, without the event types.

    The first rule that any event meets decides, so the smallest rule number
    per user and window gives the label and no set needs to be built.
    """
    rule = F.min(_rule_number(type_col, rules))
    first = df.groupBy(event_window(time_col, size).alias("window"), F.col(user_col).alias("user_id")).agg(rule.alias("rule"))
    labels = F.array(*(F.lit(label) for _, label in rules), F.lit(default))
    return flatten_window(first.select("window", "user_id", F.get(labels, F.col("rule")).alias("segment")))


def segment_sessions(
    df: DataFrame,
    gap: str = "5 minutes",
    user_col: str = "user_id",
    type_col: str = "event_type",
    time_col: str = "timestamp",
    rules=DEFAULT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Label each customer session: events of one user, each at most ``gap`` after the one before.

    Output: ``user_id, session_start, session_end, event_count, event_types, segment``.
    Null is one user; events without a time are left out.

    Events in one epoch-aligned bucket as wide as the gap always share a session,
    so they are first counted per user and bucket.  Sessions are then chains of
    buckets, and a heavy user costs a row per bucket, not per event.
    """
    width = duration_micros(gap)
    user = F.col(user_col).alias("user_id")
    buckets = df.where(F.col(time_col).isNotNull()).groupBy(user, bucket_start(time_col, width).alias("bucket")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set(type_col).alias("types")
    )
    in_order = Window.partitionBy("user_id").orderBy("bucket")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = buckets.withColumn("starts", F.coalesce(pause > F.lit(width), F.lit(True)).cast("int"))
    chained = starts.withColumn("session", F.sum("starts").over(in_order))
    sessions = chained.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("event_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("event_types"),
    )
    return sessions.drop("session").withColumn("segment", segment_of(F.col("event_types"), rules, default))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Users per window and segment, from the output of ``segment_labels`` or ``segment_customers``."""
    return segments.groupBy("window_start", "window_end", "segment").agg(F.count(F.lit(1)).alias("users"))


def window_summary(events: DataFrame, size: str = "5 minutes", rules=DEFAULT_RULES, default: str = DEFAULT_SEGMENT) -> DataFrame:
    """One row per window: ``event_count``, ``revenue`` of its purchases, and the users in each segment.

    The segments' columns are their labels in the plural, such as ``cart_abandoners``.
    Events are first summed up per window and user, null being one user, so a
    heavy user costs one row per task and window.
    """
    price = F.when(F.col("event_type") == "purchase", F.col("price"))
    users = events.groupBy(event_window("timestamp", size).alias("window"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(price).alias("spent"), F.min(_rule_number("event_type", rules)).alias("rule")
    )
    names = [label.lower().replace(" ", "_") + "s" for _, label in rules] + [default.lower()]
    in_segment = [F.count_if(F.col("rule") == number).alias(name) for number, name in enumerate(names)]
    totals = [F.sum("n").alias("event_count"), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("revenue")]
    return flatten_window(users.groupBy("window").agg(*totals, *in_segment))
