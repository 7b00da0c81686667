"""shopstream: event-time analytics over an online shop's event feed, on Spark.

The same DataFrame transforms serve a static table and a Structured Streaming
source: filters, running counts, tumbling and sliding event-time window counts
with watermarks, and customer segmentation per window.  Around them sit readers
for the landing feed (typed events, raw JSON lines, rate ticks), a strict JSON
line parser with quarantine, synthetic event generation, and streaming sinks
(per-batch tables, keyed upserts, JSON files, progress reports).
"""

from shopstream.schema import EVENT_FIELDS, EVENT_SCHEMA, RAW_LINE_SCHEMA, SHOP_EVENT_SCHEMA, TICK_SCHEMA

__all__ = ["EVENT_FIELDS", "EVENT_SCHEMA", "RAW_LINE_SCHEMA", "SHOP_EVENT_SCHEMA", "TICK_SCHEMA"]
