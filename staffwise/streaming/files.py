"""File streams of HR exports and the sinks the streaming jobs write to.

A landing folder receives export files over time (``engagement-2024-06.parquet``,
``engagement-2024-07.parquet``, ...). A stream reads each new file once, with the
declared raw schema, and remembers in its checkpoint which files it has taken;
restarting from the same checkpoint continues after the last committed batch.

Two sinks are used:

* appended rows go to Spark's file sink, whose commit log makes each batch
  visible exactly once, however often a batch is retried;
* running totals (a small aggregate re-emitted whole on every batch) go to a
  snapshot sink: each batch overwrites the folder of its own batch id, so a
  retried batch replaces itself, and readers take the newest batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffwise.sources.raw import RAW_SCHEMAS, export_pattern

BATCH_COLUMN = "batch_id"


def read_export_stream(
    spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the raw rows of every export file of ``table`` landing in ``landing``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(export_pattern(landing, table))


def distinct_raw_rows(stream: DataFrame, key: str | None = None) -> DataFrame:
    """Drop rows seen before, in this or an earlier file.

    With ``key`` (for exports whose rows are copies whenever the key is equal) a
    row is a repeat when its key was seen, and the state holds only keys;
    otherwise a repeat equals an earlier row in every column. The state lives in
    the checkpoint's state store (RocksDB, spilling to disk), so it grows with the
    distinct keys or rows without bounding them and survives restarts.
    """
    return stream.dropDuplicates([key]) if key else stream.dropDuplicates()


def append_to_files(df: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start appending a stream's rows to Parquet files under ``output``."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def write_snapshots(
    totals: DataFrame,
    output: str,
    checkpoint: str,
    once: bool = True,
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start writing the whole current value of a running aggregate after each batch.

    ``finish`` turns the aggregate into the result that readers get.
    """

    def _write(batch: DataFrame, batch_id: int) -> None:
        (
            finish(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(output)
        )

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def latest_snapshot(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The rows of the newest batch written by :func:`write_snapshots`, or of the newest one ``before`` another.

    The newest batch id comes from the folder listing (file names only), and the
    filter on the batch column prunes the read to that one folder, so older
    snapshots are never scanned.
    """
    snaps = spark.read.parquet(output)
    found = (re.search(rf"/{BATCH_COLUMN}=(\d+)/", f) for f in snaps.inputFiles())
    batches = [int(m.group(1)) for m in found if m and (before is None or int(m.group(1)) < before)]
    if not batches:
        return snaps.drop(BATCH_COLUMN)
    return snaps.where(F.col(BATCH_COLUMN) == max(batches)).drop(BATCH_COLUMN)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a stream started with ``once`` to take in all available files."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
