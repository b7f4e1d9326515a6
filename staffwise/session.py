"""Spark session settings for the HR jobs, and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run time:
# a side whose shuffle output turns out small is broadcast, and oversized shuffle
# partitions caused by a hot key (one department, one employee) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "staffwise", master: str | None = None, **conf) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Checkpoints, stream progress and job scratch tables live below it. When the
    session names none, a single-machine session (as in tests) gets a private
    folder; a cluster session without one is an error, since a folder local to
    one machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="staffwise-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A folder path below the configured shared folder that is the same in every session.

    Spark checkpoints below a folder of its own per session; what must outlive the session,
    such as the progress of a stream, goes here instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return os.path.join((configured or shared_dir(spark)).rstrip("/"), "staffwise", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path below :func:`shared_dir` for one run of a job."""
    import uuid

    return os.path.join(shared_dir(spark), "staffwise", *parts, uuid.uuid4().hex)
