"""The operators applied to whole tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.cotraining import score_quality, train_quality
from shopstream.llm.embedding_pairs import near_vectors
from shopstream.llm.licenses import scan_licenses
from shopstream.llm.mixing import fair_mix
from shopstream.llm.ngram_join import near_duplicates
from shopstream.llm.partition_search import nearest_vectors
from shopstream.llm.personal_data import BASE_KINDS, private_spans, span_text
from shopstream.llm.piece_sampling import default_model, encode_samples, load_vocabulary
from shopstream.llm.quality_rules import outlier_verdicts, word_statistics
from shopstream.llm.resampling import resampled
from shopstream.llm.sharding import assign_shards
from shopstream.llm.vector_codes import books_digest, vector_codes
from shopstream.llm.warc_zip import read_records, write_archives
from shopstream.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the fixed limits and its group's outlier test."""
    counts = word_statistics(_table(spark, data_dir, "documents"), keep=("lang", "source"))
    return outlier_verdicts(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def license_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels found in every document."""
    return scan_licenses(_table(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2, 3 in turn."""
    mix = fair_mix(_table(spark, data_dir, "documents"))
    return mix.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 8 with nearly equal bytes, and the place in it of every document."""
    rows = assign_shards(_table(spark, data_dir, "documents"), shards=8)
    return rows.select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts and digest of the fixed kinds, and all spans."""
    found = private_spans(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["features"].isNull())
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return found.select(F.col("key").alias("doc_id"), *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to others: links and class of each; the first of a class is kept."""
    found = near_vectors(_table(spark, data_dir, "embeddings"))
    ids = found.select(F.col("key").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"))
    return ids.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 0.8 or more of their five-word shingles: class and links of each."""
    return near_duplicates(_table(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written as a record into ZIP-packed web archives, and read back from them."""
    archives = write_archives(_table(spark, data_dir, "pages"), new_work_dir(spark, "page-archives"))
    page = lambda name: F.regexp_extract(name, "[0-9-]+$", 0).cast("long")
    return read_records(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from the labelled ones; half or more is kept."""
    documents = _table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality(documents, _table(spark, data_dir, "labels")))
    return scored.select(F.col("key").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("kept"))


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled SentencePiece encodings of every document, decoded again to compare."""
    encoded = encode_samples(_table(spark, data_dir, "documents"), load_vocabulary(default_model()))
    return encoded.withColumnRenamed("key", "doc_id")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four one-byte codes, with its error, that of its label, and a digest of the codebooks."""
    codes, books = vector_codes(_table(spark, data_dir, "embeddings"))
    return codes.select(F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    embeddings = _table(spark, data_dir, "embeddings")
    found = nearest_vectors(embeddings, embeddings.filter("vec_id % 100 = 0"), neighbours=10)
    return found.select(F.col("query_key").alias("query_id"), "rank", F.col("key").alias("vec_id"), F.col("distance").alias("score"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's; all are returned with their scores."""
    drawn = resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10, longest=1)
    return drawn.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
