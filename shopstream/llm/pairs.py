"""Comparing the members of groups with each other without emitting their pairs.

A group is dealt into blocks of bounded size, and every two blocks meet in one
tile, so a large group becomes many tasks of bounded memory.  Inside a tile numpy
compares the pairs; what leaves it is one edge per member at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored


#: Keys are counted in this many buckets to find the frequent ones.
KEY_BUCKETS = 1024
#: A bucket is cut when it has this many times the rows of an average one, and more than PART_ROWS.
PART_SHARE = 4
PART_ROWS = 1000


def joined_evenly(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts`` (one row per ``key``) such that the rows of a frequent key share out over many tasks.

    Keys fall into a fixed number of buckets.  A bucket with far more than its
    share of rows is cut into parts by the hash of ``spread_by``, and the facts
    of its keys are copied to each part.  Only the buckets' sizes reach the
    driver.  ``how`` is ``inner`` or ``left``; ``rows`` is read twice.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")
    sizes = dict(rows.groupBy(bucket).agg(F.count("*")).collect())  # at most KEY_BUCKETS numbers
    fair = max(PART_SHARE * sum(sizes.values()) / KEY_BUCKETS, PART_ROWS)
    parts = " ".join(str(1 + int(sizes.get(i, 0) / fair)) for i in range(KEY_BUCKETS))
    parts = F.get(F.split(F.lit(parts), " ").cast("array<int>"), bucket)
    left = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), spread_by), parts).cast("int"))
    right = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.join(right, [key, "_part"], how).drop("_part")


def meeting_tiles(block: Column, blocks: Column) -> Column:
    """The tiles in which members of ``block`` meet those of every block; explode it to deal them out."""
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )


def tiled(members: DataFrame, group_col: str, member_col: str, block_rows: int) -> DataFrame:
    """``members`` of groups of two or more, once per tile (``tile`` low, high; ``block``) they meet others in, sorted by tile."""
    sizes = members.groupBy(group_col).agg(F.count("*").alias("members")).filter("members > 1")
    rows = joined_evenly(members, sizes, group_col, member_col).withColumn("blocks", F.ceil(F.col("members") / block_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(member_col), "blocks"))
    rows = rows.withColumn("tile", F.explode(meeting_tiles(F.col("block"), F.col("blocks")))).drop("members", "blocks")
    return rows.repartition(group_col, "tile").sortWithinPartitions(group_col, "tile")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of sorted batches in tables that never part rows with equal values in the first ``keys`` columns."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        last = [c.combine_chunks().slice(len(table) - 1, 1).to_pylist()[0] for c in table.columns[:keys]]
        start = len(table)
        low = 0
        while low < start:  # the first row equal to the last one; rows are sorted
            middle = (low + start) // 2
            if [c[middle].as_py() for c in table.columns[:keys]] == last:
                start = middle
            else:
                low = middle + 1
        if start:
            yield pa.concat_tables([*waiting, table.slice(0, start)]).combine_chunks()
            waiting = []
        elif waiting and [c[0].as_py() for c in waiting[0].columns[:keys]] != last:
            yield pa.concat_tables(waiting).combine_chunks()
            waiting = []
        waiting.append(table.slice(start))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()


def group_numbers(table: pa.Table, keys: int) -> np.ndarray:
    """0 for the rows of the first group, 1 for the second, and so on."""
    change = np.zeros(max(len(table) - 1, 0), dtype=bool)
    for column in table.columns[:keys]:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for part in column.flatten() if pa.types.is_struct(column.type) else [column]:
            values = part.to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
    return np.concatenate([[0], np.cumsum(change)])[: len(table)]


def pairs_within(groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, as arrays of row numbers of bounded length; ``groups`` is sorted."""
    rows = np.arange(len(groups))
    distance = 1
    while len(rows):
        rows = rows[rows + distance < len(groups)]
        rows = rows[groups[rows] == groups[rows + distance]]
        if len(rows):
            yield rows, rows + distance
        distance += 1


def local_roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the smallest row that the given links connect it with."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[first], root[second])
        before = root.copy()
        np.minimum.at(root, first, least)
        np.minimum.at(root, second, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (columns a and b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are joined to its smallest neighbour, then its smaller ones.  A round is one
    written table; hubs are reduced by partial aggregates before any join.
    """
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stored(stars, "components")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        seen = state
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = joined_evenly(both.filter("b > a"), nearest, "a", "b").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "c")
        joined = larger.join(least, F.col("a") == F.col("c"))
        smaller = joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(smaller.union(least.select("c", "m")).distinct(), "components")


def classes_of(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``node``, ``class_id`` and ``n_links`` of every node.

    ``nodes`` has the smallest ``key`` and the number of ``copies`` that each
    node stands for; ``found`` has, per node and tile, the ``links`` seen there
    and a node ``b`` that it is connected with.  Copies are linked with each other.
    """
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("a", "b"))
    joined = nodes.join(links, "node", "left").join(classes, "node", "left")
    joined = stored(joined.withColumn("component", F.coalesce("component", "node")), "linked-nodes")
    least = joined.groupBy("component").agg(F.min("key").alias("class_id"))
    return joined_evenly(joined, least, "component", "node").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
