"""Intermediate results, written once below the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staffwise.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    This cuts the lineage, so a lost executor costs one stage and not the whole job,
    and gives Spark the exact size, from which it chooses how to join the result.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
