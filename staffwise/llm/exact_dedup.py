"""Exact duplicates, found through a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest, so that a new
batch meets it in a sort-merge anti-join without moving the rows already indexed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.storage import stored


def digest_of(text: str) -> Column:
    """SHA-256 of a text column; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


class DigestIndex:
    """Digests of all texts accepted so far, each with the id of the row that stays."""

    def __init__(self, spark: SparkSession, table: str | None = None) -> None:
        self.spark = spark
        self.table = table or f"text_digests_{uuid.uuid4().hex}"

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Decide which rows of a batch stay, and append their digests to the index; see ``add_all``."""
        return self.add_all([docs], id_col, text_col)

    def add_all(self, batches: list[DataFrame], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Decide which rows of successive batches stay, each batch against the index that the last one left.

        Texts are equal when they are identical; a null text counts as empty. A text
        the index already holds keeps its earlier row; otherwise the row with the
        largest id stays. Returns one row per input row (repeated rows repeat):
        ``doc_id``, ``keep_id``, ``group_size`` (rows of these batches with the text),
        ``kept`` and ``text_sha256``. Rows without an id stay only when no row of
        their text has one. Empty batches give no rows.

        The row that the index names stays when it comes again, so a batch repeated after a crash
        gets the same answer. Without an id a row can't be told from the one indexed, and stays too.
        """
        rows = [docs.select(F.col(id_col).alias("doc_id"), digest_of(text_col).alias("digest")) for docs in batches]
        groups = reduce(DataFrame.unionByName, [self.add_groups(batch) for batch in rows])
        if len(batches) > 1:
            # A text has the same keep_id in every batch: the first one that held it decided.
            groups = groups.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        return reduce(DataFrame.unionByName, rows).join(groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def add_groups(self, rows: DataFrame) -> DataFrame:
        """Append the new digests of ``rows`` (``doc_id``, ``digest``) to the index.

        Returns one row per digest: ``keep_id``, the id of the row that stays, ``group_size`` in this
        batch, and ``known``: whether the index held the digest before.
        """
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
        keep_id = F.col("last_id")
        if self.spark.catalog.tableExists(self.table):
            known = self.read().select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known"))
            groups = groups.join(known.hint("merge"), "digest", "left")
            keep_id = F.when(F.col("known"), F.col("known_id")).otherwise(keep_id)
        else:
            groups = groups.withColumn("known", F.lit(None).cast("boolean"))
        groups = groups.select("digest", keep_id.alias("keep_id"), "group_size", F.col("known").isNotNull().alias("known"))
        # Written before the index grows: a repeated task must not meet its own batch there.
        groups = stored(groups, "digest-groups")
        self._append(groups.where("not known").select("digest", "keep_id"))
        return groups

    def _append(self, fresh: DataFrame) -> None:
        # The shuffle deals rows out as the bucketing does, so each bucket gets one file.
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if self.spark.catalog.tableExists(self.table):
            described = self.spark.sql(f"DESCRIBE FORMATTED {self.table}")
            buckets = int(described.where("col_name = 'Num Buckets'").first()["data_type"])
        (
            fresh.repartition(buckets, "digest")
            .write.mode("append")
            .bucketBy(buckets, "digest")
            .sortBy("digest")
            .option("compression", "zstd")
            .saveAsTable(self.table)
        )


def drop_exact_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """``docs`` without exact copies: one row per text, the one with the largest id.

    Texts decide, not ids: different texts without an id, or with the same one, all stay. With an
    ``index`` that already holds texts, those keep the row that it names and lose all others.
    """
    groups = (index or DigestIndex(docs.sparkSession)).add_groups(docs.select("doc_id", digest_of("text").alias("digest")))
    # As one struct, text and id deal out the copies of a text, and null ids are equal.
    kept = groups.select(F.struct("digest", F.col("keep_id").alias("doc_id")).alias("copy"))
    # Whole rows travel as one column, so none of theirs can clash with ``copy``.
    rows = docs.select(F.struct("*").alias("row"), F.struct(digest_of("text").alias("digest"), "doc_id").alias("copy"))
    return rows.join(kept.hint("merge"), "copy", "left_semi").dropDuplicates(["copy"]).select("row.*")
