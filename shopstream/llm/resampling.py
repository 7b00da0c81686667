"""Documents drawn by how much more their words occur in a target text collection than in the corpus.

Features (runs of consecutive words) are counted in hashed buckets, for all
documents and for the target texts.  A bucket's gain is the logarithm of the ratio
of its two smoothed shares, a document's weight the sum of the gains of all its
features.  With a Gumbel-distributed number added to each weight, the highest
scores are a sample without replacement in proportion to the documents' likelihood
ratios.

Within a batch of texts every feature is interned in an open-addressed table of
numpy arrays: its 64-bit xxhash gives the first slot to try, and a slot counts as
its own only if the bytes are equal.  So buckets are computed once for each
different feature, and every occurrence needs no more than the number of its slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstream.llm.storage import stored
from shopstream.llm.words import TextSlice, text_slices

BUCKETS = 10_000
SEED = 2024
SLICE_BYTES = 4 << 20
#: Strings are compared by this many bytes all at once, and what is longer one by one.
COMPARED_TOGETHER = 24

#: Words hold digits, letters and all characters beyond ASCII; A to Z count as a to z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def spaced_words(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words in lower case with one space between them: bytes, start and end of each word, and the first word of each text."""
    data = _LOWER[texts.data]
    start, end, first = TextSlice(data, texts.offsets).runs(_IN_WORD[data])
    sizes = end - start + 1
    ends = np.cumsum(sizes)
    spaced = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[ends - 1] = False
    spaced[inside] = data[_IN_WORD[data]]
    return spaced, ends - sizes, ends - 1, first


class FeatureTable:
    """An open-addressed hash table of byte strings.

    Each occupied slot has the ``bucket`` and ``count`` of one string, and where
    it first stood; ``slots`` has the slot of every occurrence.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int):
        size = 1 << max(4, int(2 * len(start)).bit_length())
        raw = data.tobytes()
        hashes = np.fromiter((xxh64_intdigest(raw[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
        self.start, self.end = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.slots = (hashes & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(start))
        while len(waiting):
            slot = self.slots[waiting]
            free = self.end[slot] < 0
            self.start[slot[free]], self.end[slot[free]] = start[waiting[free]], end[waiting[free]]  # the last one stays
            other = ~_equal_bytes(data, raw, start[waiting], end[waiting], self.start[slot], self.end[slot])
            waiting = waiting[other]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        for slot in np.flatnonzero(self.count).tolist():
            self.bucket[slot] = zlib.crc32(raw[self.start[slot] : self.end[slot]]) % buckets


def _equal_bytes(data: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray, other_start: np.ndarray, other_end: np.ndarray) -> np.ndarray:
    """Whether the byte ranges start..end of ``data`` (and ``raw``, the same bytes) equal the other ones."""
    equal = end - start == other_end - other_start
    rows = np.flatnonzero(equal & (start != other_start))
    for place in range(COMPARED_TOGETHER):
        rows = rows[start[rows] + place < end[rows]]
        same = data[start[rows] + place] == data[other_start[rows] + place]
        equal[rows[~same]] = False
        rows = rows[same]
    for row in rows.tolist():  # few are longer
        equal[row] = raw[start[row] : end[row]] == raw[other_start[row] : other_end[row]]
    return equal


def _interned(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, FeatureTable, np.ndarray]]:
    """For slices of the texts and runs of 1 to ``longest`` words: first row, words of each text, table, and each text's first feature (and the end)."""
    for part in text_slices(texts, SLICE_BYTES):
        data, start, end, first = spaced_words(part)
        words = np.diff(first)
        last = np.repeat(first[1:], words)
        for run in range(1, longest + 1):
            whole = np.flatnonzero(np.arange(len(start)) + run <= last)
            yield part.first_row, words, FeatureTable(data, start[whole], end[whole + run - 1], buckets), np.searchsorted(whole, first)


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros(buckets, np.int64)
            for _, _, table, _ in _interned(batch.column(0), longest, buckets):
                np.add.at(totals, table.bucket, table.count)
            found = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["bucket", "features"])

    found = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, features long")
    totals = np.zeros(buckets, np.int64)
    for bucket, features in found.groupBy("bucket").agg(F.sum("features")).collect():  # one row per bucket
        totals[bucket] = features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the source, smoothed by one and rounded down."""
    source, target = source.astype(float), target.astype(float)
    ratio = (target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resampled(
    documents: DataFrame,
    targets: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = BUCKETS,
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Features are the runs of 1 to ``longest`` words.  Of the documents with at
    least ``least_words`` words, the ``percent`` of all such documents with the
    highest scores are drawn; they have their ``rank`` from 1, the others none.
    Equal scores rank by key.

    Null and empty texts have no features, weight 0, and are never drawn.
    Repeated rows are documents of their own.  Without target texts all buckets
    still have gains, from smoothing.  The same rows give the same draw, however
    they are partitioned.
    """
    gains = bucket_gains(bucket_counts(documents, text_col, longest, buckets), bucket_counts(targets, text_col, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, len(batch)), np.int64)
            for row, sizes, table, first in _interned(batch.column(1), longest, buckets):
                texts = slice(row, row + len(sizes))
                words[texts] = sizes
                features[texts] += np.diff(first)
                sums = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slots])])
                weight[texts] += sums[first[1:]] - sums[first[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight))], ["key", "n_words", "n_features", "weight"])

    key = documents.schema[key_col].dataType.simpleString()
    chosen = documents.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    rows = stored(chosen.mapInArrow(weigh, f"key {key}, n_words long, n_features long, weight long"), "resampling-weights")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))

    # Sorted over all tasks; a row's rank is its place in its part after the parts before.
    eligible = F.col("n_words") >= least_words
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("key").asc()]
    sorted_rows = rows.withColumn("eligible", eligible).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    sorted_rows = stored(sorted_rows, "resampling-scores")
    sizes = dict(sorted_rows.filter("eligible").groupBy("part").count().collect())  # one number per task
    drawn = percent * sum(sizes.values()) // 100
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    starts = F.array(*(F.lit(before.get(part, total)).cast("long") for part in range(max(sizes, default=0) + 1)))
    # Only parts that hold a drawn document are sorted again.
    reaches = F.col("eligible") & (F.get(starts, F.col("part")) < drawn)
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), "key")) + F.get(starts, F.col("part"))
    columns = ["key", "n_features", "weight", "score"]
    ranked = sorted_rows.filter(reaches).withColumn("place", place)
    ranked = ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    return ranked.unionByName(sorted_rows.filter(~reaches).select(*columns, F.lit(None).cast("long").alias("rank")))
