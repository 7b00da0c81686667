"""Vectors compressed to one byte a part, with codebooks fitted by Lloyd's algorithm on cover trees.

A vector is scaled to integers and cut into equal parts; a part's code is the
index of the nearest entry in the codebook of its position.  Lloyd's algorithm
moves every entry to the mean of the parts nearest to it, round by round.

Every batch of vectors keeps a cover tree for each part position, built once and
used in all rounds.  A node is a run of points around a centre, with the
greatest distance from it.  By the triangle inequality an entry that is nearer to
the centre than every other by more than twice that distance is nearest for the
whole node, whose points then add to the entry's sum by a difference of two
cumulative sums.  Only nodes with several possible entries pass on to their
children, and at the leaves to exact comparisons.

Distances are integers, so codes do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.pairs import joined_evenly
from shopstream.llm.storage import stored
from shopstream.llm.vectors import as_matrix, finite_vector, usual_length

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components are held within this range, so that sums of their squares stay exact in doubles.
LIMIT = 1 << 20
BRANCHES, LEAF_POINTS = 8, 48


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points (in doubles) to all entries."""
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)[None, :]


class CoverTree:
    """Points in the order of their tree, and its nodes level by level.

    ``order`` has the original row of each point.  Node i holds the points
    ``start[i]`` to ``end[i]``, none farther than ``radius[i]`` from the centre;
    its children are the nodes ``child[i]`` to ``last_child[i]``, none for a leaf.
    The children's centres are chosen farthest first, so that they lie farther
    from each other than any point from its own centre.
    """

    FIELDS = ("order", "points", "centre", "start", "end", "radius", "child", "last_child")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)
        self.sums = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])

    @classmethod
    def of(cls, rows: np.ndarray) -> CoverTree:
        points, order = rows.astype(float), np.arange(len(rows))
        nodes = [(0, len(rows), points[0].copy(), float(np.sqrt(((points - points[0]) ** 2).sum(1).max())))]
        children: list[tuple[int, int]] = []
        for start, end, centre, radius in nodes:  # grows while it is read
            first = len(nodes)
            if end - start > LEAF_POINTS and radius > 0:
                inside = points[start:end]
                nearest, owner = ((inside - centre) ** 2).sum(1), np.zeros(end - start, np.int64)
                centres = [centre]
                while len(centres) < BRANCHES and nearest.max() > 0:
                    centres.append(inside[nearest.argmax()].copy())  # the points are about to move
                    distance = ((inside - centres[-1]) ** 2).sum(1)
                    owner[distance < nearest] = len(centres) - 1
                    np.minimum(nearest, distance, out=nearest)
                by_owner = np.argsort(owner, kind="stable")
                points[start:end], order[start:end] = inside[by_owner], order[start:end][by_owner]
                reach = np.zeros(len(centres))
                np.maximum.at(reach, owner, nearest)
                bounds = start + np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(centres)))])
                nodes += [(int(a), int(b), c, float(np.sqrt(r))) for a, b, c, r in zip(bounds, bounds[1:], centres, reach) if b > a]
            children.append((first, len(nodes)))
        start, end, centre, radius = map(np.array, zip(*nodes))
        child, last_child = np.array(children).T
        return cls(order=order, points=points.astype(np.int32), centre=centre, start=start, end=end, radius=radius, child=child, last_child=last_child)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point in tree order (of equally near ones the first), and the count and sum of each entry's points."""
        entries = entries.astype(float)
        codes = np.zeros(len(self.points), np.int64)
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        node, possible = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        while len(node):
            squares = np.where(possible, squared_distances(self.centre[node], entries), np.inf)
            distance = np.sqrt(squares)
            within = (distance.min(1) + 2 * self.radius[node]) * (1 + 1e-9)  # the margin covers the roots' rounding
            possible = distance <= within[:, None]
            whole = (possible.sum(1) == 1) | (self.radius[node] == 0)
            start, end, entry = self.start[node[whole]], self.end[node[whole]], squares[whole].argmin(1)
            codes[_ranges(start, end)] = np.repeat(entry, end - start)
            np.add.at(counts, entry, end - start)
            np.add.at(sums, entry, self.sums[end] - self.sums[start])

            node, possible = node[~whole], possible[~whole]
            leaf = self.child[node] == self.last_child[node]
            single = _ranges(self.start[node[leaf]], self.end[node[leaf]])
            for some in np.array_split(single, len(single) // 4096 + 1):
                codes[some] = squared_distances(self.points[some].astype(float), entries).argmin(1)
            np.add.at(counts, codes[single], 1)
            np.add.at(sums, codes[single], self.points[single])

            node, possible = node[~leaf], possible[~leaf]
            possible = np.repeat(possible, self.last_child[node] - self.child[node], axis=0)
            node = _ranges(self.child[node], self.last_child[node])
        return codes, counts, sums


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... end[0] - 1, start[1], ..."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


def _packed(trees: list[CoverTree]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **{f"{name}{i}": getattr(tree, name) for i, tree in enumerate(trees) for name in CoverTree.FIELDS})
    return file.getvalue()


def _unpacked(packed: bytes) -> list[CoverTree]:
    arrays = np.load(io.BytesIO(packed))
    return [CoverTree(**{name: arrays[f"{name}{i}"] for name in CoverTree.FIELDS}) for i in range(len(arrays) // len(CoverTree.FIELDS))]


def plant_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per batch of ``vectors`` (key, label, scaled): its keys and labels, and a tree for each part."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                trees = [CoverTree.of(part) for part in np.split(as_matrix(batch.column(2)), parts, axis=1)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(i)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([_packed(trees)], pa.binary())], ["keys", "labels", "trees"])

    key, label = (vectors.schema[name].dataType.simpleString() for name in ("key", "label"))
    return stored(vectors.mapInArrow(plant, f"keys array<{key}>, labels array<{label}>, trees binary"), "cover-trees")


def lloyd_round(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it; unused ones stay."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                found = [tree.assign(book)[1:] for tree, book in zip(_unpacked(packed.as_py()), books)]
                counts, sums = (np.stack(x) for x in zip(*found))
                part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, sums.shape))
                columns = [part, entry, place, counts[part, entry], sums[part, entry, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "count", "total"])

    found = trees.select("trees").mapInArrow(totals, "part long, entry long, place long, count long, total long")
    moved = books.copy()
    # One row per component of the codebooks.
    for part, entry, place, count, total in found.groupBy("part", "entry", "place").agg(F.sum("count"), F.sum("total")).collect():
        moved[part, entry, place] = total // count
    return moved


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def vector_codes(
    vectors: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """One row per vector: ``key``, ``label``, ``code`` (two hex digits a part), ``error`` and ``label_error``; and the codebooks.

    The codebooks (part, entry, position) start as the parts of the vectors with
    the smallest keys.  ``error`` is the squared distance between a scaled vector
    and its code's entries, ``label_error`` its sum over the vectors of one label;
    null is a label.

    Left out are vectors that are null, empty, hold null or non-finite components,
    have another length than most, or cannot be cut into equal parts.  Scaled
    components beyond ``LIMIT`` count as ``LIMIT``.  Repeated rows are coded like
    any other; an empty table gives no rows and empty codebooks.
    """
    rows = vectors.select(F.col(key_col).alias("key"), F.col(label_col).alias("label"), finite_vector(F.col(vector_col)).alias("vector"))
    length = usual_length(rows, "vector")
    kept = rows.filter(F.size("vector") == length) if length % parts == 0 else rows.limit(0)
    whole = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    scaled = kept.select("key", "label", F.transform("vector", whole).alias("scaled"))

    first = [row["scaled"] for row in scaled.orderBy("key", "scaled").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    trees = plant_trees(scaled, parts)
    for _ in range(rounds if first else 0):
        books = lloyd_round(trees, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, labels, packed in zip(*batch.columns):
                codes = np.zeros((len(keys.values), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, tree in enumerate(_unpacked(packed.as_py())):
                    code = tree.assign(books[part])[0]
                    codes[tree.order, part] = code
                    error[tree.order] += ((tree.points - books[part][code]) ** 2).sum(1)
                text = codes.tobytes().hex()
                codes = pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)])
                yield pa.RecordBatch.from_arrays([keys.values, labels.values, codes, pa.array(error)], ["key", "label", "code", "error"])

    key, label = (scaled.schema[name].dataType.simpleString() for name in ("key", "label"))
    errors = stored(trees.mapInArrow(coded, f"key {key}, label {label}, code string, error long"), "vector-codes")
    # Null labels form a group of their own, so they join by a text that no label has.
    errors = errors.withColumn("group", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    totals = errors.groupBy("group").agg(F.sum("error").alias("label_error"))
    return joined_evenly(errors, totals, "group", "key").select("key", "label", "code", "error", "label_error"), books
