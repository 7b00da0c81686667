"""Sharding by minimax contiguous partition.

Documents with equal texts form a group that stays in one shard.  Groups stand
in the order of a hash of their text.  The shards are consecutive runs of groups,
cut so that the largest shard is as small as possible: a binary search over the
shard capacity, each candidate checked by filling shards greedily.

The order is summarised in ORDER_CELLS cells, each holding whole groups, so the
search works on a table of fixed size however many documents there are.  A
group larger than a shard's fair share cannot stay whole in shards of equal size;
its documents are spread over cells of their own.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

ORDER_CELLS = 1 << 16
PIECES = 1 << 10


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Start of each shard after the first, for the smallest capacity that ``shards`` runs of ``sizes`` can keep to."""
    ends = [0, *accumulate(sizes)]

    def fill(capacity: int) -> list[int] | None:
        starts = [0]
        while len(starts) <= shards:
            end = bisect_right(ends, ends[starts[-1]] + capacity) - 1
            if end == len(sizes):
                return starts[1:]
            starts.append(end)
        return None

    low, high = max([*sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle) is not None else (middle + 1, high)
    return fill(low) or []


def assign_shards(documents: DataFrame, shards: int = 8, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``key``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Slots number the documents of a shard from 0 without gaps.  A null text has
    no bytes and groups with the empty text.  Rows with equal keys are separate documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(key_col).alias("key"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
    )
    rows = stored(rows, "shard-sizes")
    groups = rows.groupBy("group").agg(F.sum("size").alias("group_size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = [r["group"] for r in groups.filter(F.col("group_size") > total / shards).select("group").collect()]

    cell = F.shiftrightunsigned("group", 48)
    piece = F.when(F.col("group").isin(large), F.pmod(F.xxhash64("key"), F.lit(PIECES)) + 1).otherwise(0) if large else F.lit(0)
    rows = rows.withColumn("unit", cell.cast("long") * (PIECES + 1) + piece)
    units = stored(rows.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard-units")

    summary = units.orderBy("unit").select("unit", "bytes", "n").collect()
    cuts = [summary[i]["unit"] for i in smallest_capacity_cuts([r["bytes"] for r in summary], shards) if i < len(summary)]
    shard = sum((F.when(F.col("unit") >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")

    # A unit is numbered in parts, the more the larger its share of all rows: PIECES parts for all units together, and one more for each.
    total_rows = max(sum(r["n"] for r in summary), 1)
    parts = units.select("unit", (F.floor(F.col("n") * PIECES / total_rows) + 1).alias("parts"))
    rows = rows.join(F.broadcast(parts), "unit").withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), "parts")).drop("parts")
    sizes = rows.groupBy("unit", "part").agg(F.count("*").alias("n")).withColumn("shard", shard)
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("unit", "part")) - F.col("n")
    places = sizes.select("unit", "part", "shard", before.alias("before"))
    in_part = F.row_number().over(Window.partitionBy("unit", "part").orderBy("key", "group")) - 1
    # At most ORDER_CELLS units and PIECES more for each of fewer than ``shards`` large groups, in at most PIECES more parts.
    return rows.withColumn("in_part", in_part).join(F.broadcast(places), ["unit", "part"]).select(
        "key", "size", "text_crc32", "shard", (F.col("before") + F.col("in_part")).alias("slot")
    )
