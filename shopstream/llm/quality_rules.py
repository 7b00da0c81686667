"""Quality rules: fixed limits on word statistics, and robust multivariate outliers.

Every document gets word statistics.  Documents that break a fixed limit fail at
once.  The rest are judged against the other documents of their language and
source: a minimum-covariance-determinant estimate (the mean and covariance of
the three quarters of the group that lie closest together) gives each document a
Mahalanobis distance, and those far outside are rejected.  The fewer documents a
group has, the more its estimate is drawn towards that of its whole language.

The estimate is found by concentration steps over a small table of statistics:
each step is a grouped quantile of the distances and a grouped sum of moments,
both partially aggregated, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.words import SPACE, text_slices, word_windows

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SUBSET_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: A group of so many documents counts as much as its language; so does a language against WIDE.
PRIOR_ROWS = 50
#: Squared Mahalanobis distance beyond which a document is rejected: six standard deviations.
MAX_DISTANCE = 36.0
#: Median of the chi-squared distribution with as many degrees of freedom as FEATURES has.
CHI2_MEDIAN = 4.351

#: Least standard deviation of each feature: keeps groups whose documents nearly all agree
#: (no repeated line anywhere, say) from rejecting the first document that differs a little.
FEATURES = {"mean_length": 0.08, "symbols": 0.04, "capitals": 0.05, "dup_lines": 0.12, "repeats": 0.10}

#: Variances assumed where a language has hardly any documents: three times the least deviations.
WIDE = np.diag(np.square([3 * floor for floor in FEATURES.values()]))

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in _COUNTS]
    for s in text_slices(texts):
        inside = ~SPACE[s.data]
        start, end, first = s.runs(inside)
        n_words = np.diff(first)
        letters = s.per_text(inside & ((s.data & 0xC0) != 0x80))

        line_start, line_end, first_line = s.runs(s.data != 10)
        in_words = np.concatenate([[0], np.cumsum(inside)])
        with_word = in_words[line_end] > in_words[line_start]
        line_text = np.repeat(np.arange(len(s)), np.diff(first_line))[with_word]
        lines = s.hashes(line_start[with_word], line_end[with_word])
        order = np.lexsort((lines, line_text))
        again = (lines[order][1:] == lines[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])
        n_lines = np.bincount(line_text, minlength=len(s))
        dup_lines = np.bincount(line_text[order][1:][again], minlength=len(s))

        word_text = np.repeat(np.arange(len(s)), n_words)
        windows, at = word_windows(s.hashes(start, end), first, WINDOW_WORDS)
        windows = windows + word_text[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        found = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
        cover = np.bincount(found, minlength=len(start) + 1) - np.bincount(found + WINDOW_WORDS, minlength=len(start) + 1)[: len(start) + 1]
        repeated = np.bincount(word_text[np.cumsum(cover)[: len(start)] > 0], minlength=len(s))

        for part, values in zip(parts, (n_words, letters, s.per_text(_SYMBOL[s.data]), dup_lines, repeated, n_lines, s.per_text(_CAPITAL[s.data]))):
            part.append(values)
    return {name: np.concatenate(part) for name, part in zip(_COUNTS, parts)}


def word_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, the ``keep`` columns and seven counts of its whole text (null counts as empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word windows found more than once),
    ``n_lines`` (with a word) and ``n_capitals``.
    """
    chosen = documents.select(id_col, *(c for c in keep if c != id_col), F.col(text_col).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(i) for i in range(batch.num_columns - 1)]
            counts = _statistics(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*arrays, *(pa.array(v, pa.int64()) for v in counts.values())], [*batch.schema.names[:-1], *counts])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]]
    return chosen.mapInArrow(count, ", ".join(fields + [f"{c} long" for c in _COUNTS]))


def _features() -> dict[str, Column]:
    """The counts as five numbers of similar spread; a few added words steady short texts."""
    words, chars = F.col("n_words") + 50.0, F.col("word_chars") + 250.0
    return {
        "mean_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5.0)),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of the features from ``centre`` under ``inverse``."""
    names = list(FEATURES)
    off = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    return sum((off[i] * off[j] * F.col("inverse")[i * len(names) + j] for i in range(len(names)) for j in range(len(names))), F.lit(0.0))


def _inverted(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group from its sums of features and of their products."""
    floors = np.diag(np.square(list(FEATURES.values())))
    p = len(FEATURES)

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres, inverses = [], []
            for n, sums, products in zip(frame["n"], frame["sums"], frame["products"]):
                centre = np.asarray(sums) / n
                spread = np.asarray(products).reshape(p, p) / n - np.outer(centre, centre)
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(spread + floors).ravel().tolist())
            yield pd.DataFrame({"peers": frame["peers"], "centre": centres, "inverse": inverses})

    return moments.mapInPandas(invert, "peers string, centre array<double>, inverse array<double>")


def _drawn_together(estimates: DataFrame) -> DataFrame:
    """Centre and inverse covariance to judge each group by, from its own estimate and that of its language.

    The weight of each grows smoothly with its number of documents.
    """
    p = len(FEATURES)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres, inverses = [], []
            for own, language in zip(frame["own"], frame["language"]):
                (own_centre, own_spread), (centre, spread) = (
                    (np.asarray(e["centre"]), np.linalg.inv(np.asarray(e["inverse"]).reshape(p, p)) * e["scale"]) for e in (own, language)
                )
                known, weight = (e["n"] / (e["n"] + PRIOR_ROWS) for e in (language, own))
                spread = known * spread + (1 - known) * WIDE
                centres.append((weight * own_centre + (1 - weight) * centre).tolist())
                inverses.append(np.linalg.inv(weight * own_spread + (1 - weight) * spread).ravel().tolist())
            yield pd.DataFrame({"own_group": frame["own_group"], "centre": centres, "inverse": inverses})

    return estimates.mapInPandas(draw, "own_group string, centre array<double>, inverse array<double>")


def _prepared(statistics: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    """The counts with ``base_failed``, the group and its language (the first of ``group_cols``) as one string each, and the features."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    key = lambda cols: F.to_json(F.struct(*(F.col(c).cast("string").alias(f"k{i}") for i, c in enumerate(cols))))
    groups = {"own_group": key(group_cols), "own_language": F.concat(F.lit("all "), key(group_cols[:1]))}
    return statistics.withColumns({"base_failed": failed, **groups}).withColumns(_features())


def _judged(rows: DataFrame, limits: DataFrame, max_distance: float) -> DataFrame:
    """``rows`` with ``distance`` and ``kept``, without what only the judgement needs."""
    distance = F.when(~F.col("base_failed"), _distance())
    return (
        rows.join(limits, "own_group", "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= max_distance))
        .drop("own_group", "own_language", "centre", "inverse", *FEATURES)
    )


def _group_limits(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance for every group of prepared rows.

    Every row takes part in two estimates, that of its group and that of its language.

    What is found for a group is stored before it meets the rows again: Spark then
    knows its size and broadcasts it if small, instead of gathering each group's rows.
    """
    judged = rows.filter(~F.col("base_failed"))
    groups = stored(judged.select("own_group", "own_language").distinct(), "groups")
    judged = stored(judged.select(F.explode(F.array("own_group", "own_language")).alias("peers"), *FEATURES), "features")

    names = list(FEATURES)
    spread = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names]
    middle = judged.groupBy("peers").agg(*spread)
    widths = [1 / (F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) + floor**2) for n, floor in FEATURES.items()]
    inverse = F.array(*(widths[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names))))
    estimate = stored(middle.select("peers", F.array(*(F.col(n)[1] for n in names)).alias("centre"), inverse.alias("inverse")), "estimate")

    for _ in range(CONCENTRATION_STEPS):
        near = judged.join(estimate, "peers").withColumn("distance", _distance())
        limits = stored(near.groupBy("peers").agg(F.percentile_approx("distance", SUBSET_SHARE, 1000).alias("limit")), "limits")
        subset = near.join(limits, "peers").filter(F.col("distance") <= F.col("limit"))
        sums = [F.sum(n).alias(f"s{i}") for i, n in enumerate(names)]
        products = [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if i <= j]
        moments = subset.groupBy("peers").agg(F.count("*").alias("n"), *sums, *products)
        moments = moments.select(
            "peers", "n", F.array(*(f"s{i}" for i in range(len(names)))).alias("sums"),
            F.array(*(f"p{min(i, j)}_{max(i, j)}" for i in range(len(names)) for j in range(len(names)))).alias("products"),
        )
        estimate = _inverted(stored(moments, "moments"))

    medians = judged.join(estimate, "peers").groupBy("peers").agg(F.count("*").alias("n"), F.percentile_approx(_distance(), 0.5, 1000).alias("median"))
    scale = F.greatest(F.lit(1.0), F.col("median") / CHI2_MEDIAN).alias("scale")
    found = stored(estimate.join(medians, "peers").select("peers", F.struct("n", "centre", "inverse", scale).alias("estimate")), "group-estimates")
    own, language = (found.select(F.col("peers").alias(f"own_{n}"), F.col("estimate").alias(a)) for n, a in (("group", "own"), ("language", "language")))
    return stored(_drawn_together(groups.join(own, "own_group").join(language, "own_language").select("own_group", "own", "language")), "group-limits")


def outlier_verdicts(statistics: DataFrame, group_cols: tuple[str, ...] = ("lang", "source"), max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``statistics`` with ``base_failed``, ``distance`` (squared; null if not judged) and ``kept``.

    Groups are the values of ``group_cols``, null being a value like any other.
    The first of ``group_cols`` is the language, towards whose estimate small
    groups are drawn.  Documents that fail a fixed limit take no part in the
    estimates.
    """
    rows = stored(_prepared(statistics, group_cols), "word-statistics")
    return _judged(rows, _group_limits(rows), max_distance)


def without_outliers(documents: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"), max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``documents`` less those that fail a fixed limit or lie far outside their group, by the rules of ``outlier_verdicts``.

    Texts are read twice instead of being shuffled to meet their verdicts.
    """
    groups = documents.select(F.col(text_col), *(F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)))
    names = tuple(f"g{i}" for i in range(len(group_cols)))
    limits = _group_limits(stored(_prepared(word_statistics(groups, "g0", text_col, names), names), "word-statistics"))

    @F.arrow_udf(", ".join(f"{c} long" for c in _COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in _statistics(texts).values()], _COUNTS)

    counts = counts.asNondeterministic()  # else Spark counts every text a second time to filter before the join
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    rows = documents.select(whole, *(F.col(c).alias(n) for c, n in zip(group_cols, names)), counts(F.col(text_col)).alias("counts"))
    rows = _prepared(rows.select("document", *names, "counts.*"), names)
    return _judged(rows, limits, max_distance).filter("kept").select("document.*")
