"""Nearest neighbours through learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours.  Its nodes
are cut into partitions of nearly equal size that part few neighbours, and a
linear classifier learns from each vector where its neighbours lie.  The
classifier then files every vector of the table under its most probable partition
and sends a query to the several most probable ones, where it is compared with
all vectors.  How many partitions a query needs is measured on vectors that the
classifier has not seen.

Large partitions are searched in blocks of bounded size, so that one with most of
the rows is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.pairs import group_numbers, whole_groups
from shopstream.llm.storage import stored
from shopstream.llm.vectors import as_matrix, finite_vector, usual_length

#: Vectors that the partitions and the classifier are fitted on, at most.
SAMPLE_ROWS = 16_384
#: Vectors a partition should have, and the most partitions that the sample can tell apart.
PARTITION_ROWS, MAX_PARTITIONS = 1024, 128
#: Share of the true neighbours that lie in the partitions searched, as measured on held-out vectors.
RECALL = 0.97
GRAPH_NEIGHBOURS = 10
BLOCK_ROWS = 4096


@dataclass
class Router:
    """The classifier, and the number of partitions that a query is sent to."""

    weights: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return _with_square(vectors) @ self.weights

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable partitions of each vector, the best first."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]


def _with_square(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, (vectors**2).sum(1), np.ones(len(vectors))])


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest other rows of each row, by brute force in slices of bounded memory."""
    squares = (vectors**2).sum(1)
    found = []
    rows = max(1, (1 << 21) // len(vectors))
    for start in range(0, len(vectors), rows):
        part = vectors[start : start + rows]
        distance = squares[None, :] - 2 * part @ vectors.T
        distance[np.arange(len(part)), start + np.arange(len(part))] = np.inf
        found.append(np.argpartition(distance, neighbours - 1, axis=1)[:, :neighbours].copy())  # not a view that holds the slice
    return np.concatenate(found)


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, partitions: int, passes: int = 30, slack: float = 1.1) -> np.ndarray:
    """A partition for each row such that neighbours tend to share one and none exceeds its fair size by more than ``slack``.

    Starts from equal cuts across the direction of greatest spread, then moves
    rows to where most of their neighbours are, the greatest gains first, as far as there is room.
    """
    home = np.zeros(len(vectors), np.int64)

    def cut(rows: np.ndarray, first: int, count: int) -> None:
        if count == 1:
            home[rows] = first
            return
        centred = vectors[rows] - vectors[rows].mean(0)
        spread = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        ordered, half = rows[np.argsort(spread, kind="stable")], count // 2
        middle = len(rows) * half // count
        cut(ordered[:middle], first, half)
        cut(ordered[middle:], first + half, count - half)

    cut(np.arange(len(vectors)), 0, partitions)
    room = int(np.ceil(slack * len(vectors) / partitions))
    every = np.arange(len(vectors))
    source, target = np.repeat(every, graph.shape[1]), graph.ravel()
    for _ in range(passes):
        votes = np.zeros((len(vectors), partitions), np.int32)
        np.add.at(votes, (source, home[target]), 1)
        np.add.at(votes, (target, home[source]), 1)
        wish = votes.argmax(1)
        gain = votes[every, wish] - votes[every, home]
        movers = np.flatnonzero(gain > 0)
        movers = movers[np.lexsort((-gain[movers], wish[movers]))]
        place = np.arange(len(movers)) - np.searchsorted(wish[movers], wish[movers])
        movers = movers[place < (room - np.bincount(home, minlength=partitions))[wish[movers]]]
        if not len(movers):
            break
        home[movers] = wish[movers]
    return home


def fit_router(sample: np.ndarray, partitions: int, recall: float = RECALL, steps: int = 150) -> Router:
    """Partition the sample's neighbour graph and train the classifier on four fifths of it; the rest tells how many partitions to search."""
    if partitions == 1 or len(sample) < 2 * GRAPH_NEIGHBOURS:
        return Router(np.zeros((sample.shape[1] + 2, 1)), 1)
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    home = balanced_partitions(sample, graph, partitions)
    held_out = np.arange(len(sample)) % 5 == 4
    train = np.flatnonzero(~held_out)

    # What to predict: the partitions of a vector and of its neighbours.
    wanted = np.zeros((len(sample), partitions))
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), GRAPH_NEIGHBOURS), home[graph].ravel()), 1 / (GRAPH_NEIGHBOURS + 1))
    wanted[np.arange(len(sample)), home] += 1 / (GRAPH_NEIGHBOURS + 1)

    inputs = _with_square(sample[train])
    scale = np.sqrt((inputs**2).mean(0)) + 1e-12
    inputs = inputs / scale
    weights, moment, spread = np.zeros((3, inputs.shape[1], partitions))
    for step in range(1, steps + 1):  # Adam on the cross-entropy
        score = inputs @ weights
        chance = np.exp(score - score.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        slope = inputs.T @ (chance - wanted[train]) / len(train) + 1e-5 * weights
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)

    router = Router(weights / scale[:, None], partitions)
    filed = router.ranked(sample, 1)[:, 0]
    order = router.ranked(sample[held_out], partitions)
    position = np.argsort(order, axis=1)
    needed = np.take_along_axis(position, filed[graph[held_out]], axis=1).ravel()
    reached = np.cumsum(np.bincount(needed, minlength=partitions)) / len(needed)
    return Router(router.weights, int(np.searchsorted(reached, recall)) + 1)


def _fitted(vectors: DataFrame, length: int, partitions: int, recall: float) -> Router:
    """The router for ``vectors`` (key, vector), fitted by one task on the different ones among at most SAMPLE_ROWS of them."""
    if partitions == 1:
        return Router(np.zeros((length + 2, 1)), 1)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [as_matrix(batch.column(0)) for batch in batches if len(batch)]
        if read:
            sample = np.unique(np.concatenate(read), axis=0)
            sample = sample[np.random.Generator(np.random.PCG64(3)).permutation(len(sample))]
            router = fit_router(sample, max(1, min(partitions, len(sample) // (8 * GRAPH_NEIGHBOURS))), recall)
            yield pa.RecordBatch.from_arrays([pa.array([router.weights.ravel()]), pa.array([router.probes])], ["weights", "probes"])

    sample = vectors.withColumn("place", F.xxhash64("key")).orderBy("place", "key").limit(SAMPLE_ROWS)
    fitted = sample.select("vector").repartition(1).mapInArrow(fit, "weights array<double>, probes long").first()
    return Router(np.array(fitted["weights"]).reshape(length + 2, -1), fitted["probes"])


def _filed(vectors: DataFrame, router: Router, count: int) -> DataFrame:
    """``vectors`` (key, vector) once for each of its ``count`` most probable partitions."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best = router.ranked(as_matrix(batch.column(1)), count)
                offsets = pa.array(np.arange(0, best.size + 1, best.shape[1]), pa.int32())
                homes = pa.ListArray.from_arrays(offsets, pa.array(best.ravel(), pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, homes], ["key", "vector", "homes"])

    key = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(file, f"key {key}, vector array<double>, homes array<long>").select("key", "vector", F.explode("homes").alias("home"))


def _blocks(filed: DataFrame, partitions: int, block_rows: int) -> Column:
    """In how many blocks the rows of a row's partition come; the partitions' sizes pass through the driver."""
    sizes = dict(filed.groupBy("home").count().collect())
    return F.get(F.array(*(F.lit(-(-sizes.get(home, 1) // block_rows)) for home in range(partitions))), F.col("home").cast("int"))


def _nearest(query_keys: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray, neighbours: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row number of the query, row number of the vector, and distance, of each query's nearest vectors; slices of bounded size."""
    squares = (vectors**2).sum(1)
    for start in range(0, len(queries), 512):
        some = queries[start : start + 512]
        own = query_keys[start : start + 512, None] == keys[None, :]
        total = (some**2).sum(1)[:, None] + squares[None, :]
        rough = np.where(own, np.inf, total - 2 * some @ vectors.T)
        last = min(neighbours, len(vectors)) - 1
        # The quick formula rounds, so whatever is as near as the last within its error is measured exactly.
        limit = np.partition(rough, last, axis=1)[:, last]
        row, other = np.nonzero((rough <= limit[:, None] + 1e-12 * total) & ~own)
        distance = np.concatenate(
            [np.sqrt(((some[row[i : i + 8192]] - vectors[other[i : i + 8192]]) ** 2).sum(1)) for i in range(0, len(row), 8192)] or [np.zeros(0)]
        )
        order = np.lexsort((keys[other], distance, row))
        row, other, distance = row[order], other[order], distance[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < neighbours
        yield row[kept] + start, other[kept], distance[kept]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, key_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``distance`` of the nearest vectors found for each row of ``queries``.

    Both tables have the two columns named.  Distances are Euclidean; of equally
    near vectors the smaller keys come first.  A query never finds its own key.
    Repeated vectors with keys of their own are all found.

    Vectors that are null, empty or zero, hold null or non-finite components or
    have another length than most take no part, neither as vector nor as query.
    An empty table gives no rows.
    """
    usable = lambda df: df.select(F.col(key_col).alias("key"), finite_vector(F.col(vector_col)).alias("vector")).filter(F.exists("vector", lambda x: x != 0))
    vectors, queries = usable(vectors), usable(queries)
    length = usual_length(vectors, "vector")
    vectors, queries = (df.filter(F.size("vector") == length) for df in (vectors, queries))

    partitions = max(1, min(MAX_PARTITIONS, vectors.count() // PARTITION_ROWS))
    router = _fitted(vectors, length, partitions, recall)

    filed = stored(_filed(vectors, router, 1), "filed-vectors")
    sent = stored(_filed(queries, router, router.probes), "sent-queries")
    blocks, query_blocks = _blocks(filed, partitions, BLOCK_ROWS), _blocks(sent, partitions, BLOCK_ROWS)
    part = lambda count: F.pmod(F.xxhash64("key"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - F.lit(1).cast("long")))
    columns = ["home", "block", "query_block", "is_query", "key", "vector"]
    candidates = filed.withColumn("block", part(blocks)).withColumn("query_block", every(query_blocks)).withColumn("is_query", F.lit(0)).select(columns)
    asked = sent.withColumn("query_block", part(query_blocks)).withColumn("block", every(blocks)).withColumn("is_query", F.lit(1)).select(columns)
    met = candidates.unionByName(asked).repartition(*columns[:3]).sortWithinPartitions(*columns[:4])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            bounds = np.flatnonzero(np.diff(group_numbers(table, 3), prepend=-1, append=-1))
            for start, end in zip(bounds, bounds[1:]):
                tile = table.slice(start, end - start).combine_chunks()
                cut = int(np.searchsorted(tile["is_query"].to_numpy(), 1))
                if 0 < cut < len(tile):
                    keys, matrix = tile["key"].to_numpy(), as_matrix(tile["vector"])
                    for row, other, distance in _nearest(keys[cut:], matrix[cut:], keys[:cut], matrix[:cut], neighbours):
                        found = [pa.array(keys[cut:][row]), pa.array(keys[:cut][other]), pa.array(distance)]
                        yield pa.RecordBatch.from_arrays(found, ["query_key", "key", "distance"])

    key = vectors.schema["key"].dataType.simpleString()
    found = met.mapInArrow(search, f"query_key {key}, key {key}, distance double")
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy("distance", "key"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_key", "rank", "key", "distance")
