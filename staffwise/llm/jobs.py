"""Ready-made jobs over a folder of document tables; each takes ``(spark, source)``.

``source`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet. Tokenizer
files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import (
    bpe,
    decontamination,
    exact_dedup,
    near_dedup,
    page_text,
    quality,
    secret_scan,
    substring_dedup,
    token_counts,
)
from staffwise.llm.personal_data import personal_data_report


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """Fit the quality model on labelled documents that are not held out."""
    known = labels.where("quality is not null").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    return quality.train(docs.select("doc_id", "text", "n_chars"), known, metadata=("n_chars",))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, with a decision at 0.3."""
    docs = read(spark, source, "documents")
    model = train_quality_model(docs, read(spark, source, "labels"))
    scores = quality.quality_scores(docs, model, metadata=("n_chars",))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Tell for every document whether it stays when exact copies go.

    A new digest index takes the documents in two loads. The half with the larger ids comes first, as
    the row with the largest id stays, and the other half then meets it in the index.
    """
    docs = read(spark, source, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    later = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return exact_dedup.DigestIndex(spark).add_all([docs.where(later), docs.where(~later)])


def byte_pair_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(read(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the tokens of every document and mark those over 2048."""
    return token_counts.token_counts(read(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """List the credentials in every document."""
    docs = read(spark, source, "documents")
    return secret_scan.secret_digests(docs, secret_scan.train(docs))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List the personal data in every document, discovered identifiers included."""
    return personal_data_report(read(spark, source, "documents"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that share 80 percent of their four-word shingles."""
    return near_dedup.near_duplicates(read(spark, source, "documents"), words=4, percent=80)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Take passages of 50 words out of every document but the first that has them."""
    found = substring_dedup.remove_repeats(read(spark, source, "documents"), window=50, digest=True)
    return found.withColumnRenamed("kept", "kept_sha256")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    return decontamination.leaked_items(read(spark, source, "documents"), read(spark, source, "benchmark"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(read(spark, source, "pages"))
