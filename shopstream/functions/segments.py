"""Customer segment rules.

A segment is chosen from the set of event types a user produced in a window.
Rules are tried in order and the first whose event type is in the set wins;
a set matching no rule gets the default.  Matching is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (event type, segment) rules and the fallback segment.
DEFAULT_RULES = (("purchase", "Buyer"), ("cart", "Cart abandoner"), ("view", "Lurker"))
DEFAULT_SEGMENT = "Unknown"


def segment_of(types: Column, rules=DEFAULT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """Segment label for an array of event types."""
    expr = None
    for event_type, label in rules:
        cond = F.array_contains(types, F.lit(event_type))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
