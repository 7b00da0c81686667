"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words made of anything but white space.
BLANK = r"[\x20\x09-\x0D]+"


def count_words(text: Column, separator: str = BLANK) -> Column:
    """How many words the text holds between runs of the separator; 0 for null."""
    parts = F.split(text, separator, -1)
    edges = (F.get(parts, F.lit(0)) == "").cast("int") + (F.get(parts, F.size(parts) - 1) == "").cast("int")
    return F.coalesce(F.greatest(F.size(parts) - edges, F.lit(0)), F.lit(0)).cast("long")
