"""The feed's schemas, declared once and never inferred."""

from pyspark.sql import types as T

# The six fields every event carries, in the feed's order.
EVENT_FIELDS = ("user_id", "event_type", "timestamp", "product_id", "category", "price")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

# Typed events as picked up from the landing folder: the six fields plus the
# landing file and the time that file became visible.
SHOP_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
    ]
)

# Events from producers that number them.
SEQUENCED_EVENT_SCHEMA = T.StructType([T.StructField("event_seq", T.LongType(), True)] + SHOP_EVENT_SCHEMA.fields)

# One physical line of a landing file, before parsing.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
    ]
)

# Rate-source ticks.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("value", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Generated events carry the tick value as their key.
GENERATED_EVENT_SCHEMA = T.StructType([T.StructField("value", T.LongType(), True)] + EVENT_SCHEMA.fields)
