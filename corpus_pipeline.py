"""From raw documents to training samples, stage by stage.

Each stage reads the table that the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.mixing import mixed
from shopstream.llm.ngram_join import one_of_each
from shopstream.llm.personal_data import redact_private
from shopstream.llm.piece_sampling import default_model, encode_samples, load_vocabulary
from shopstream.llm.quality_rules import without_outliers
from shopstream.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality limit or lie far outside their language and source."""
    return without_outliers(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return redact_private(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that every source gets its share of the words."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece encodings of every document of the mix."""
    return encode_samples(docs, load_vocabulary(default_model())).withColumnRenamed("key", "doc_id")


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("redact", redact), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
