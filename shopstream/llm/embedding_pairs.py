"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions.  Two vectors collide in a
projection when one lies in a window centred on the other; the closer they are,
the more projections they collide in.  Pairs with enough collisions are verified
by their cosine in double precision.  How many are enough follows from the
wanted recall for pairs right at the threshold.

The order of the first projection divides the vectors into blocks of bounded size,
and only blocks within reach of each other meet.  Collisions are counted inside
those tiles.  The number of comparisons grows with the square of the number of
distinct vectors: at such a threshold a window holds a fixed share of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.pairs import classes_of, group_numbers, joined_evenly, local_roots, whole_groups
from shopstream.llm.storage import stored

THRESHOLD = 0.9
PROJECTIONS = 24
#: Half the window, and the reach between blocks, in standard deviations of the difference of a pair at the threshold.
WINDOW, REACH = 2.5, 4.0
RECALL = 0.999
BLOCK_ROWS = 4096
_SCALE, _LIMIT = 2000, 15.0


def enough_collisions(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count of collisions that a pair at the threshold reaches with probability ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    reached = 0.0
    for count in range(projections, -1, -1):
        reached += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def _directions(dimensions: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).standard_normal((dimensions, PROJECTIONS))


def _close_pairs(left: np.ndarray, right: np.ndarray, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``left`` and ``right`` (unit vectors) of pairs whose cosine reaches the threshold."""
    directions, least = _directions(left.shape[1]), enough_collisions()
    half = round(WINDOW * math.sqrt(2 - 2 * threshold) * _SCALE)
    place = [np.ascontiguousarray((np.clip(x @ directions, -_LIMIT, _LIMIT) * _SCALE).astype(np.int16).T).view(np.uint16) for x in (left, right)]
    rows = max(1, (1 << 19) // max(1, len(right)))
    found = []
    for low in range(0, len(left), rows):
        queries = place[0][:, low : low + rows] + np.uint16(half)
        counts = np.zeros((queries.shape[1], len(right)), np.uint8)
        gap, hit = np.empty(counts.shape, np.uint16), np.empty(counts.shape, bool)
        for query, other in zip(queries, place[1]):
            np.subtract(query[:, None], other[None, :], out=gap)  # wraps below the window, so one comparison does
            np.less_equal(gap, 2 * half, out=hit)
            np.add(counts, hit.view(np.uint8), out=counts)
        i, j = np.nonzero(counts >= least)
        i += low
        if same:
            i, j = i[i < j], j[i < j]
        for start in range(0, len(i), 1 << 16):
            a, b = i[start : start + (1 << 16)], j[start : start + (1 << 16)]
            close = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            found.append((a[close], b[close]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_vectors(vectors: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors at ``threshold`` or more) and ``class_id`` (smallest key connected with it).

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing.  Vectors of different length are never compared.  Rows
    with equal keys are separate vectors.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    node = F.concat_ws(" ", F.xxhash64(F.lit(1), vector), F.xxhash64(F.lit(2), vector))
    rows = vectors.select(F.col(key_col).alias("key"), F.when(usable, node).alias("node"), vector.alias("vector"))
    distinct = rows.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("key"), F.first("vector").alias("vector")
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, places, sizes = [], [], []
            for values in batch.column(3):
                vector = np.array(values.as_py())
                vector /= np.abs(vector).max()  # no overflow in the squares
                vector /= np.linalg.norm(vector)
                units.append(vector.tobytes())
                places.append(float(vector @ _directions(len(vector))[:, 0]))
                sizes.append(len(vector))
            made = [pa.array(units, pa.binary()), pa.array(places, pa.float64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *made], ["node", "copies", "key", "unit", "place", "size"])

    key_type = vectors.schema[key_col].dataType.simpleString()
    units = stored(distinct.mapInArrow(placed, f"node string, copies long, key {key_type}, unit binary, place double, size long"), "unit-vectors")

    blocks = -(-units.count() // BLOCK_ROWS)
    shares = [i / blocks for i in range(1, blocks)]
    edges = units.agg(F.percentile_approx("place", shares, 100 * blocks)).first()[0] if shares else []
    reach = REACH * math.sqrt(2 - 2 * threshold)
    starts = F.array(*(F.lit(float(e)) for e in edges)).cast("array<double>")
    within = lambda place: F.size(F.filter(starts, lambda e: e <= place)).cast("long")
    met = units.withColumn("block", within(F.col("place")))
    # A block is reached from another if it begins before the other's end plus the reach.
    ends = F.concat(starts, F.array(F.lit(float("inf"))))
    begins = F.concat(F.array(F.lit(float("-inf"))), starts)
    others = F.sequence(within(F.get(begins, F.col("block")) - reach), within(F.get(ends, F.col("block")) + reach))
    tile = F.transform(others, lambda o: F.struct(F.least("block", o).alias("low"), F.greatest("block", o).alias("high")))
    met = met.withColumn("tile", F.explode(tile)).select("size", "tile", "block", "node", "copies", "unit")
    met = met.repartition("size", "tile").sortWithinPartitions("size", "tile", "block")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            groups = group_numbers(table, 2)
            for start, end in zip(bounds := np.flatnonzero(np.diff(groups, prepend=-1)), [*bounds[1:], len(table)]):
                part = table.slice(start, end - start)
                blocks, copies = part["block"].to_numpy(), part["copies"].to_numpy()
                matrix = np.frombuffer(b"".join(part["unit"].to_pylist())).reshape(len(part), -1)
                tile = part["tile"][0].as_py()
                if tile["low"] == tile["high"]:
                    i, j = _close_pairs(matrix, matrix, True, threshold)
                else:
                    cut = int(np.searchsorted(blocks, tile["high"]))
                    i, j = _close_pairs(matrix[:cut], matrix[cut:], False, threshold)
                    j = j + cut
                links = np.bincount(i, copies[j], len(part)) + np.bincount(j, copies[i], len(part))
                kept, nodes = np.flatnonzero(links), part["node"].combine_chunks()
                roots = local_roots(len(part), i, j)[kept]
                arrays = [nodes.take(pa.array(kept)), nodes.take(pa.array(roots)), pa.array(links[kept].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, ["a", "b", "links"])

    found = stored(met.mapInArrow(linked, "a string, b string, links long"), "near-vectors")
    classes = classes_of(units.select("node", "copies", "key"), found)
    return joined_evenly(rows.select("key", "node"), classes, "node", "key", "left").select(
        "key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class_id", "key").alias("class_id")
    )
