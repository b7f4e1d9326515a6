"""From raw documents to token ids, in five stages.

Low quality goes first, then exact copies, near copies and leaked benchmark items; what is left is
encoded. Each stage takes ``(spark, docs, source)`` and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import bpe, decontamination, exact_dedup, jobs, near_dedup, quality
from staffwise.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.3."""
    model = jobs.train_quality_model(docs, jobs.read(spark, source, "labels"))
    return quality.keep_above(docs, model, 0.3, metadata=("n_chars",))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document per text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document per group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, jobs.read(spark, source, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of each document."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), jobs.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``source``, writing each result before the next stage."""
    docs = jobs.read(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
