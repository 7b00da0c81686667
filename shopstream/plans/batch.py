"""Batch jobs over the feed's tables.

Each returns a lazy DataFrame; nothing is collected to the driver.  Only the
daily sales report writes a table first, so that events set aside are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shopstream.operators.events import carts_not_bought, count_by, filter_event_types, product_conversion, sliding_window_counts_table, window_counts, window_revenue
from shopstream.operators.segments import segment_counts, segment_customers, segment_labels, segment_sessions
from shopstream.operators.sales import daily_sales, first_deliveries, is_countable
from shopstream.session import new_work_dir
from shopstream.sinks import write_table
from shopstream.sources.tables import read_table, shop_events

WINDOW = "5 minutes"
SLIDE = "1 minute"


def purchase_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events only, all columns unchanged; the filter reaches the Parquet scan."""
    return filter_event_types(shop_events(spark, data_dir), ["purchase"])


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type as written, over the whole table."""
    return count_by(shop_events(spark, data_dir).select("event_type"), "event_type")


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user as written.  One heavy user holds a large share of rows;
    the partial aggregate before the shuffle keeps that from landing on one task."""
    return count_by(shop_events(spark, data_dir).select("user_id"), "user_id")


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 5-minute window and event type, every row counted."""
    return window_counts(shop_events(spark, data_dir).select("timestamp", "event_type"), "event_type", WINDOW)


def category_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per 5-minute window and product category."""
    return window_counts(shop_events(spark, data_dir).select("timestamp", "category"), "category", WINDOW)


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type in 5-minute windows starting every minute."""
    events = shop_events(spark, data_dir).select("timestamp", "event_type")
    return sliding_window_counts_table(events, "event_type", WINDOW, SLIDE)


def customer_window_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every user in every 5-minute window."""
    events = shop_events(spark, data_dir).select("timestamp", "user_id", "event_type")
    return segment_customers(events, WINDOW)


def customer_daily_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every user per UTC calendar day."""
    events = shop_events(spark, data_dir).select("timestamp", "user_id", "event_type")
    return segment_customers(events, "1 day")


def segment_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per segment and 5-minute window."""
    events = shop_events(spark, data_dir).select("timestamp", "user_id", "event_type")
    return segment_counts(segment_labels(events, WINDOW))


def price_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per 5-minute window and product category."""
    return window_revenue(filter_event_types(shop_events(spark, data_dir), ["purchase"]), "category", WINDOW)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each customer put in the cart and has not bought since, as a basis for reminders."""
    return carts_not_bought(shop_events(spark, data_dir))


def customer_session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per customer session, so that a cart and its purchase count together across a window edge.

    A session ends when a customer does nothing for more than five minutes.
    """
    return segment_sessions(shop_events(spark, data_dir).select("timestamp", "user_id", "event_type"))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each viewed product went on to the cart, and on to buying it."""
    return product_conversion(shop_events(spark, data_dir).select("user_id", "product_id", "event_type", "timestamp"))


def daily_sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales per UTC day and category, counting each event once however often its file was delivered.

    Events are written once, by their first delivery, to ``deliveries`` in
    ``out_dir``: those that count under ``countable=true``; those without a time
    or a known type are set aside, as delivered, under ``countable=false``.
    """
    path = (out_dir or new_work_dir(spark, "daily_sales_report")) + "/deliveries"
    events = first_deliveries(read_table(spark, data_dir, "sequenced_events"))
    write_table(events.withColumn("countable", is_countable()), path, partition_by=["countable"])
    written = spark.read.schema(StructType([*events.schema, StructField("countable", BooleanType())])).parquet(path)
    return daily_sales(written.where(F.col("countable")))
