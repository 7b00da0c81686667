"""Quality classifier by co-training on two views of a document.

One classifier sees the text (words and the make-up of its characters), the other
only what is known about it (source, language, length).  Both start from labelled
documents.  In every round each labels the unlabelled documents it is surest of
for the other.  At the end both are calibrated and combined on labelled documents
kept aside, and every document is scored.

Training takes samples of bounded size (``max_labelled`` and ``max_unlabelled``
documents, chosen by a hash of the key); scoring covers all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import SPACE, mix64, text_slices

MAX_LABELLED, MAX_UNLABELLED = 8_000, 8_000
ROUNDS = 4
SURE = 0.95
WORD_BUCKETS, METADATA_BUCKETS = 128, 128

_BYTES = np.arange(256)
_CLASSES = np.stack([
    np.isin(_BYTES, np.arange(65, 91)), np.isin(_BYTES, np.arange(48, 58)), np.isin(_BYTES, np.frombuffer(b"#*$%&|<>=@^~_", np.uint8)),
    np.isin(_BYTES, np.frombuffer(b".,;:'\"()-", np.uint8)), np.isin(_BYTES, np.frombuffer(b"!?", np.uint8)), _BYTES > 127, _BYTES == 10,
])


def text_view(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes, word length and count, and shares of hashed words."""
    parts = [np.zeros((0, len(_CLASSES) + 3 + WORD_BUCKETS), np.float32)]
    for s in text_slices(texts):
        start, end, first = s.words()
        n_words = np.diff(first)
        letters = s.per_text(~SPACE[s.data])
        shares = [np.sqrt(s.per_text(c[s.data]) / (letters + 20)) for c in _CLASSES]
        hashes = s.hashes(start, end)
        text = np.repeat(np.arange(len(s)), n_words)
        buckets = np.bincount(text * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=len(s) * WORD_BUCKETS)
        words = np.sqrt(buckets.reshape(len(s), -1) / (n_words[:, None] + 5.0))
        made = [*shares, np.log((letters + 5) / (n_words + 1)), np.log1p(n_words) / 5, np.ones(len(s))]
        parts.append(np.column_stack([*made, words]).astype(np.float32))
    return np.concatenate(parts)


def metadata_view(source: pa.Array, lang: pa.Array, both: pa.Array, length: pa.Array) -> np.ndarray:
    """One row per document: its length, and buckets for the hashes of its source, its language and both together."""
    size = np.log1p(np.maximum(pc.fill_null(length.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False), 0.0)) / 10
    rows = np.zeros((len(source), METADATA_BUCKETS + 3), np.float32)
    rows[:, -3:] = np.column_stack([np.ones(len(source)), size, size**2])
    for hashes in (source, lang, both):
        keys = hashes.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        rows[np.arange(len(rows)), (mix64(keys) % np.uint64(METADATA_BUCKETS)).astype(np.int64)] += 1
    return rows


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression on rows ``x``, by Newton's method."""
    x = x.astype(np.float64)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = probability(x @ weights)
        curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x / len(x) + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (chance - y) / len(x) + ridge * weights)
        weights -= step * min(1.0, 5.0 / max(1e-9, np.abs(x @ step).max()) * 2)
    return weights


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class Model(NamedTuple):
    """Weights of both views, and of their logits (text, metadata, constant) in the combined score."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return probability(self._logits(text, metadata) @ self.combined)

    def _logits(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip(text @ self.text, -15, 15), np.clip(metadata @ self.metadata, -15, 15), np.ones(len(text))])


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> Model:
    """A model from rows of both views; ``labels`` is 1, 0, or -1 where unknown."""
    known = np.flatnonzero(labels >= 0)
    aside, known = known[::5], np.delete(known, np.s_[::5])  # every fifth for calibration
    pool = np.flatnonzero(labels < 0)
    given = [np.where(np.isin(np.arange(len(labels)), known), labels, -1) for _ in views]
    for turn in range(rounds + 1):
        weights = [fit_logistic(view[y >= 0], y[y >= 0]) for view, y in zip(views, given)]
        if turn == rounds or not len(pool):
            break
        for mine, other in ((0, 1), (1, 0)):
            free = pool[given[other][pool] < 0]
            chance = probability(views[mine][free] @ weights[mine])
            for label, sure in ((1, chance), (0, 1 - chance)):
                best = np.argsort(-sure, kind="stable")[: len(pool) // (4 * rounds)]
                given[other][free[best[sure[best] >= SURE]]] = label
    model = Model(*weights, np.array([1.0, 0.0, 0.0]))
    return model._replace(combined=fit_logistic(model._logits(views[0][aside], views[1][aside]), labels[aside])) if len(aside) else model


def _views(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    plain = lambda c: c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
    return text_view(plain(batch["text"])), metadata_view(*(plain(batch[c]) for c in ("source", "lang", "both", "length")))


def train_quality(
    documents: DataFrame, labels: DataFrame, key_col: str = "doc_id", label_col: str = "quality",
    max_labelled: int = MAX_LABELLED, max_unlabelled: int = MAX_UNLABELLED,
) -> Model | None:
    """A model from the labelled documents and a sample of the others; None if no label is known.

    Null labels count as unknown.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(key_col).alias("key")).agg(F.max(label_col).cast("int").alias("label"))
    keys = documents.select(F.col(key_col).alias("key")).filter("key is not null").distinct().join(known, "key", "left")
    place = F.xxhash64("key", F.lit(5))
    chosen = [keys.filter(c).orderBy(place).limit(n) for c, n in (("label is not null", max_labelled), ("label is null", max_unlabelled))]
    rows = _columns(documents, key_col).join(F.broadcast(chosen[0].union(chosen[1])), "key")  # bounded by the two limits

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array([row.tobytes() for row in view], pa.binary()) for view in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch["key"].cast(pa.string()), pc.fill_null(batch["label"], -1), *views], ["key", "label", "text", "metadata"])

    table = rows.mapInArrow(describe, "key string, label int, text binary, metadata binary").toArrow().sort_by("key")
    given = table["label"].to_numpy()
    if not (given >= 0).any():
        return None
    views = tuple(np.frombuffer(b"".join(table[c].to_pylist()), np.float32).reshape(len(table), -1) for c in ("text", "metadata"))
    return co_train(views, given)


def _columns(documents: DataFrame, key_col: str) -> DataFrame:
    """What the views are made of; hashes cover whole names, and the numbers between them tell a null by its place."""
    source, lang = (F.col(c).cast("string") for c in ("source", "lang"))
    hashes = {"source": F.xxhash64(F.lit(0), source), "lang": F.xxhash64(F.lit(1), lang), "both": F.xxhash64(F.lit(2), source, F.lit(3), lang)}
    return documents.select(F.col(key_col).alias("key"), "text", *(h.alias(n) for n, h in hashes.items()), F.length("text").alias("length"))


def score_quality(documents: DataFrame, model: Model | None, key_col: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (probability of good quality) of every document; null without a model."""
    rows = _columns(documents, key_col)
    kind = documents.schema[key_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [None] * len(batch) if model is None else model.scores(*_views(batch)).tolist()
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores, pa.float64())], ["key", "score"])

    return rows.mapInArrow(score, f"key {kind}, score double")
