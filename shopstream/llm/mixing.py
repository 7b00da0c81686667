"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled (by a hash of their key) and repeated
for as many epochs as allowed.  A document's virtual finish time is the number
of words its source has sent up to the document's middle, divided by the source's
target.  Taking documents of all sources in order of finish time until the
budget is spent gives every source its share at any point of the sequence.
Documents are taken whole, so a source misses its target by at most half a document
or so.

Running sums and the order are built from bucket totals, so neither a source
with most of the rows nor the whole corpus passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.columns import count_words
from shopstream.llm.storage import stored

MAX_REPEATS = 3
ORDER_BUCKETS = 4096
CUT_BINS = 1024
CUT_LEVELS = 3


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``sources`` (one row each) with ``weight``: the given ones in turn, by the source's code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def source_targets(sources: DataFrame, budget: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: the budget shared by weight.

    No target exceeds ``max_repeats`` times its source's size; what a source
    cannot take is shared by weight among the others.  The common level at which
    that settles follows from the sources in the order in which they fill up.
    """
    filling = Window.orderBy("full_at", "source")
    cap = F.col("source_size") * max_repeats
    rows = sources.withColumn("full_at", cap / F.col("weight"))
    rows = rows.withColumn("filled", F.sum(cap).over(filling) - cap)
    rows = rows.withColumn("open_weight", F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(filling) + F.col("weight"))
    reached = F.col("filled") + F.col("full_at") * F.col("open_weight") >= budget
    first = F.when(reached, F.struct("full_at", "source"))
    level = F.min_by((F.lit(budget) - F.col("filled")) / F.col("open_weight"), first).over(Window.partitionBy())
    target = F.least(cap.cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return rows.withColumn("target", target).drop("full_at", "filled", "open_weight")


def _cut(ranked: DataFrame, budget: int, max_repeats: int) -> float:
    """The latest finish time up to which all documents fit the budget.

    Narrowed down by histograms of CUT_BINS rows, each within the bin where the
    budget ran out before.
    """
    epochs = ranked.select("size", F.explode(_finish_times(max_repeats)).alias("finish"))
    low, width, spent = 0.0, 2.0, 0
    for _ in range(CUT_LEVELS):
        step = width / CUT_BINS
        inside = epochs.filter((F.col("finish") > low) & (F.col("finish") <= low + width))
        bins = inside.groupBy(F.ceil((F.col("finish") - low) / step).alias("bin")).agg(F.sum("size").alias("size")).orderBy("bin")
        over = None
        for row in bins.collect():
            if spent + row["size"] > budget:
                over = row["bin"]
                break
            spent += row["size"]
        if over is None:
            return low + width
        low, width = low + (over - 1) * step, step
    return low


def _finish_times(max_repeats: int) -> Column:
    """When each repeat of a document is sent up to its middle, so that one across the cut is taken if most of it lies before."""
    middle = F.col("sent") - F.col("size") / 2
    return F.array(*(F.try_divide(middle + e * F.col("source_size"), "target") for e in range(max_repeats)))


def fair_mix(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``key``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words).

    The budget is the size of all documents unless given.  Null is a source of
    its own.  Documents without words take nothing and are never copied.  Rows
    with equal keys count as separate documents.  The same documents give the
    same mix, however they are partitioned.
    """
    key, source = F.col(key_col), F.col(source_col)
    rows = documents.select(key.alias("key"), source.alias("source"), count_words(F.col(text_col)).alias("size"))
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed), "key"))
    rows = stored(rows.withColumn("bucket", F.pmod("place", F.lit(ORDER_BUCKETS))), "mix-sizes")

    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mix-buckets")
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    if budget is None:
        budget = buckets.agg(F.sum("bucket_size")).first()[0] or 0
    targets = source_targets(cycled_weights(sources, weights), budget, max_repeats)
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    offsets = buckets.withColumn("before", before).alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
    offsets = stored(offsets.select("b.source", "b.bucket", "before", "source_size", "target"), "mix-offsets")

    in_bucket = Window.partitionBy("source", "bucket").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = rows.withColumn("in_bucket", F.sum("size").over(in_bucket)).alias("r")
    same = F.col("r.source").eqNullSafe(F.col("o.source")) & (F.col("r.bucket") == F.col("o.bucket"))
    ranked = sent.join(offsets.alias("o"), same).select(
        "key", "size", "source_size", "target", (F.col("before") + F.col("in_bucket")).alias("sent")
    )
    ranked = stored(ranked, "mix-ranked")
    cut = _cut(ranked.filter("size > 0"), budget, max_repeats)
    copies = F.when(F.col("size") > 0, F.size(F.filter(_finish_times(max_repeats), lambda t: t <= cut))).otherwise(0)
    return ranked.select("key", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed(documents: DataFrame, key_col: str = "doc_id", **options) -> DataFrame:
    """The documents that ``fair_mix`` takes, each as often as it takes it; its options apply.

    A key names one document: rows that repeat it are taken equally often.
    """
    mix = fair_mix(documents, key_col, **options).groupBy("key").agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = documents.alias("d").join(mix.alias("m"), F.col(f"d.{key_col}").eqNullSafe(F.col("m.key")))
    return taken.select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), F.col("m.copies").cast("int")))).select("row.*")
