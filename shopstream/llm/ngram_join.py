"""Jaccard join on word n-grams with Bayesian pruning of candidates.

Documents whose five-word shingles overlap by 0.8 or more are linked.

1. Every document gets a sketch of MinHash values; documents with the same
   shingles share one representative.
2. Representatives that agree in a whole band of the sketch are candidates.
   Their sketches are compared a few values at a time; a pair is dropped as soon
   as the posterior probability of reaching the threshold, given the matches so
   far, falls below the tolerance.
3. Surviving links gather the candidates into clusters, which are independent of
   each other.  Only these documents are read again, once each; within a cluster
   the surviving pairs are verified on the full shingle sets.

The result has one row per document with its class and its number of links, so
pairs are counted, never emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.pairs import classes_of, connected_components, group_numbers, joined_evenly, local_roots, pairs_within, tiled, whole_groups
from shopstream.llm.storage import stored
from shopstream.llm.words import TextSlice, mix64, text_slices, word_windows

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-5
BANDS, BAND_VALUES = 25, 5
SKETCH = 128
STEP = 16
BLOCK_ROWS = 512

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(s: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and the first of each text; a text of fewer words is one shingle."""
    start, end, first = s.words()
    hashes = s.hashes(start, end)
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    windows, at = word_windows(hashes, first, size)
    whole = np.zeros(len(short), np.uint64)
    for k, i in enumerate(short):  # their words, not the spaces between them
        joined = int(n_words[i])
        for h in hashes[first[i] : first[i + 1]].tolist():
            joined = (joined * int(_FACTORS[0]) + h) % (1 << 64)
        whole[k] = joined
    values, place = np.concatenate([windows, whole]), np.concatenate([at, first[short]])
    order = np.argsort(place, kind="stable")
    return values[order], np.searchsorted(place[order], first)


def _sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SKETCH MinHash values of 16 bits for every text that has shingles."""
    filled = first[:-1][np.diff(first) > 0]
    result = np.empty((len(filled), SKETCH), np.uint16)
    for k, factor in enumerate(_FACTORS):
        result[:, k] = mix64(np.minimum.reduceat(values * factor, filled)) & np.uint64(0xFFFF)
    return result


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, the posterior probability
    of the threshold or more is a binomial sum.
    """

    def reaches(matches: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(matches + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, SKETCH + 1, STEP)}


def promising(sketches: np.ndarray, first: np.ndarray, second: np.ndarray, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that no step of the comparison drops."""
    matches = np.zeros(len(first), np.int16)
    for end, least in needed.items():
        part = slice(end - STEP, end)
        matches = matches + np.count_nonzero(sketches[first, part] == sketches[second, part], axis=1)
        stays = matches >= least
        first, second, matches = first[stays], second[stays], matches[stays]
    return first, second


def _described(s: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, the first of each text, which texts have any, and those texts' digests and sketches."""
    values, first = _shingles(s, SHINGLE_WORDS)
    rows = np.flatnonzero(np.diff(first))
    if not len(rows):
        return values, first, rows, np.zeros((0, 2), np.uint64), np.zeros((0, SKETCH), np.uint16)
    digests = [np.add.reduceat(mix64(values ^ np.uint64(salt)), first[rows]) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return values, first, rows, np.stack(digests, axis=1), _sketches(values, first)


def _matrix(column: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _links(sketches: np.ndarray, groups: np.ndarray, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    found = [promising(sketches, i, j, needed) for i, j in pairs_within(groups)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[value] > 1
    columns = np.cumsum(counts > 1) - 1
    owner, value, width = owner[common], columns[value[common]], int((counts > 1).sum())
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    result = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, width, step := max(64, (4 << 20) // len(sets))):
        a, b = np.searchsorted(value, [low, low + step])
        part = np.zeros((len(sets), min(step, width - low)), np.float32)
        part[owner[a:b], value[a:b] - low] = 1
        result += part @ part.T
    return result


def near_duplicates(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``key``, ``class_id`` (the smallest key of its class) and ``n_links`` (documents linked with it).

    Classes are the connected parts of the links.  Words are separated by white
    space and compared as written; a text of one to four words is a single
    shingle.  Null texts and texts without words have no links and stand alone.
    Rows with equal keys are separate documents, which the links count.
    """
    key_type = documents.schema[key_col].dataType.simpleString()
    chosen = documents.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    needed = least_matches(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in text_slices(batch.column(1)):
                _, _, filled, digests, values = _described(s)
                columns: list[list[bytes | None]] = [[None] * len(s), [None] * len(s)]
                for row, digest, value in zip(filled, digests, values):
                    columns[0][row], columns[1][row] = digest.tobytes(), value.tobytes()
                keys = batch.column(0).slice(s.first_row, len(s))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, pa.binary()) for c in columns)], ["key", "node", "sketch"])

    rows = stored(chosen.mapInArrow(sketch, f"key {key_type}, node binary, sketch binary"), "sketches")
    texts = rows.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("key"), F.first("sketch").alias("sketch")
    )
    texts = stored(texts, "distinct-texts")

    width = 2 * BAND_VALUES
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(BANDS)))
    members = texts.select("node", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = joined_evenly(members, shared, "bucket", "node")
    members = stored(members.join(texts.select("node", "sketch"), "node"), "band-members")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            sketches = _matrix(table["sketch"], np.uint16, SKETCH)
            i, j = _links(sketches, group_numbers(table, 2), needed)
            root = local_roots(len(table), i, j)
            child = np.flatnonzero(root != np.arange(len(table)))
            nodes = table["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(child)), nodes.take(pa.array(root[child]))], ["a", "b"])

    met = tiled(members, "bucket", "node", BLOCK_ROWS).select("bucket", "tile", "node", "sketch")
    clusters = stored(connected_components(met.mapInArrow(candidates, "a binary, b binary")), "clusters")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["component", "node", "copies", "sketch", "shingles"]
        for batch in batches:
            for s in text_slices(batch.column(3)):
                values, first, filled, digests, sketches = _described(s)
                left = [batch.column(i).slice(s.first_row, len(s)) for i in range(3)]
                # Where keys repeat, other texts may have come along.
                own = [k for k, row in enumerate(filled) if left[1][int(row)].as_py() == digests[k].tobytes()]
                unique = [np.unique(values[first[row] : first[row + 1]]).tobytes() for row in filled[own]]
                made = [pa.array([x.tobytes() for x in sketches[own]], pa.binary()), pa.array(unique, pa.binary())]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(filled[own])) for c in left), *made], names)

    wanted = clusters.join(texts.select("node", "copies", "key"), "node").alias("w")
    again = chosen.alias("d").join(wanted, F.col("d.key").eqNullSafe(F.col("w.key"))).select("component", "node", "copies", "text")
    again = stored(again.mapInArrow(sets, "component binary, node binary, copies long, sketch binary, shingles binary"), "cluster-texts")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            groups, nodes = group_numbers(table, 2), table["node"].combine_chunks()
            names = np.array(nodes.to_pylist(), dtype=object)
            repeated = np.concatenate([[False], (names[1:] == names[:-1]) & (groups[1:] == groups[:-1])])
            blocks, copies = table["block"].to_numpy(), table["copies"].to_numpy()
            tiles = table["tile"].combine_chunks()
            across = tiles.field("low").to_numpy() != tiles.field("high").to_numpy()
            i, j = _links(_matrix(table["sketch"], np.uint16, SKETCH), groups, needed)
            due = ~repeated[i] & ~repeated[j] & (~across[i] | (blocks[i] != blocks[j]))
            i, j = i[due], j[due]
            order = np.argsort(groups[i], kind="stable")
            i, j = i[order], j[order]
            linked = np.zeros(len(i), dtype=bool)
            starts = np.flatnonzero(np.diff(groups[i], prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(i)]):
                rows, place = np.unique(np.concatenate([i[a:b], j[a:b]]), return_inverse=True)
                sets_of = [np.frombuffer(table["shingles"][int(r)].as_py(), np.uint64) for r in rows]
                common = _shared(sets_of)[place[: b - a], place[b - a :]]
                sizes = np.array([len(x) for x in sets_of])
                both = sizes[place[: b - a]] + sizes[place[b - a :]] - common
                linked[a:b] = common + 1e-9 >= threshold * both
            i, j = i[linked], j[linked]
            links = np.bincount(i, copies[j], len(table)) + np.bincount(j, copies[i], len(table))
            root = local_roots(len(table), i, j)
            kept = pa.array(np.flatnonzero(links))
            arrays = [nodes.take(kept), nodes.take(pa.array(root).take(kept)), pa.array(links.astype(np.int64)).take(kept)]
            yield pa.RecordBatch.from_arrays(arrays, ["a", "b", "links"])

    met = tiled(again, "component", "node", BLOCK_ROWS).select("component", "tile", "node", "copies", "sketch", "shingles", "block")
    met = met.sortWithinPartitions("component", "tile", "node")
    found = stored(met.mapInArrow(verified, "a binary, b binary, links long"), "verified-links")
    nodes = classes_of(texts.select("node", "copies", "key"), found)
    return joined_evenly(rows.select("key", "node"), nodes, "node", "key", "left").select(
        "key", F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def one_of_each(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with only the smallest key of every class of near-duplicates.

    A key names one document, so of rows that repeat it one stays; rows without
    a key cannot be told apart and all stay.
    """
    classes = near_duplicates(documents, key_col, text_col, threshold)
    extra = classes.filter(F.col("key") != F.col("class_id")).select(F.col("key").cast("string").alias("own")).distinct()
    own = F.coalesce(F.col(key_col).cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    rows = documents.select(F.struct("*").alias("row"), own.alias("own"))
    return rows.join(extra, "own", "left_anti").dropDuplicates(["own"]).select("row.*")
