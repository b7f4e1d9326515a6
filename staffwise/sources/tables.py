"""Clean tables under one namespace, replaced atomically.

Each write lands in a fresh, versioned table (its own folder); only after the write
has committed does the reader-facing name, a view, move to it. A job stopped half
way therefore leaves readers on the previous complete version, and a rerun simply
writes another version. Earlier versions are left in place for readers that are
still scanning them; retiring them is a storage-housekeeping task.

Layouts follow the common filters and joins: cluster columns keep equal values in
few files, bucket columns co-locate joins on the key without a shuffle, and sort
columns keep values together inside each file, so Parquet min/max statistics skip
files and row groups. Values never become folder names, so any text can be stored:
blank, very long or with signs a path cannot hold.

Tables live in the session's warehouse. A session whose catalog does not know a table
yet finds the newest complete version there.
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class Layout:
    """How a table is laid out on storage."""

    cluster_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    options: dict = field(default_factory=dict)


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the database if it is missing, optionally at a given location."""
    ns = _check(namespace)
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{location.rstrip('/')}/{ns}.db'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")


def replace_table(
    df: DataFrame,
    namespace: str,
    name: str,
    layout: Layout | None = None,
    location: str | None = None,
    origin: str | None = None,
) -> str:
    """Write ``df`` as a new version of ``namespace.name`` and switch readers to it.

    ``origin`` says where the rows come from, such as a landing folder; :func:`comes_from` tells
    it again. Returns the fully qualified name of the version written.
    """
    spark = df.sparkSession
    ns, nm = _check(namespace), _check(name)
    ensure_namespace(spark, ns, location)
    version = f"{nm}__v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}{_mark(origin) if origin else ''}"
    layout = layout or Layout()
    df = _rebalanced(df, layout)
    if (layout.cluster_by or layout.sort_by) and not layout.bucket_by:
        df = df.sortWithinPartitions(*layout.cluster_by, *layout.sort_by)
    writer = df.write.format("parquet").mode("errorifexists")
    for k, v in layout.options.items():
        writer = writer.option(k, v)
    if layout.bucket_by:
        writer = writer.bucketBy(layout.buckets or 8, *layout.bucket_by)
        if layout.sort_by:
            writer = writer.sortBy(*layout.sort_by)
    writer.saveAsTable(f"{ns}.{version}")
    _show(spark, ns, nm, f"{ns}.{version}", version)
    return f"{ns}.{version}"


def _mark(origin: str) -> str:
    """End of the version names of tables from ``origin``, so that the origin changes with the rows."""
    return f"_from_{sha256(origin.rstrip('/').encode()).hexdigest()[:16]}"


def _show(spark: SparkSession, ns: str, nm: str, rows: str, version: str) -> None:
    """Point the reader-facing name at one version."""
    spark.sql(f"CREATE OR REPLACE VIEW {ns}.{nm} TBLPROPERTIES ('staffwise.version' = '{version}') AS SELECT * FROM {rows}")


def comes_from(spark: SparkSession, namespace: str, name: str, origin: str) -> bool:
    """Whether there is a complete version of the table and its rows come from ``origin``."""
    if not table_exists(spark, namespace, name):
        return False
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_check(namespace)}.{_check(name)}").collect()}
    return properties.get("staffwise.version", "").endswith(_mark(origin))


def _rebalanced(df: DataFrame, layout: Layout) -> DataFrame:
    """``df`` shuffled so each bucket, or value of the cluster columns, is written by few tasks.

    Without it every task writes a file per bucket it holds rows of, which on a large
    input means millions of small files. The rebalance hint lets adaptive execution
    split a bucket or value holding a large share of the rows into several tasks of the
    advisory size and merge small ones, so files stay near that size whatever the skew.
    """
    cols = layout.bucket_by or layout.cluster_by
    return df.hint("rebalance", *cols) if cols else df


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    ns, nm = _check(namespace), _check(name)
    if not spark.catalog.tableExists(f"{ns}.{nm}"):
        _adopt_newest(spark, ns, nm)
    return spark.table(f"{ns}.{nm}")


def _adopt_newest(spark: SparkSession, ns: str, nm: str) -> None:
    """Make the newest complete version in the warehouse known to this session's catalog."""
    ensure_namespace(spark, ns)
    home = spark.catalog.getDatabase(ns).locationUri
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{home}/{nm.lower()}__v*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    versions = sorted(str(f.getPath().getParent()) for f in found or ())
    if versions:
        _show(spark, ns, nm, f"parquet.`{versions[-1]}`", versions[-1].rsplit("/", 1)[-1])


def publish_files(spark: SparkSession, namespace: str, name: str, folder: str) -> DataFrame:
    """Make ``namespace.name`` the Parquet files that a stream appends to in ``folder``."""
    ns, nm = _check(namespace), _check(name)
    ensure_namespace(spark, ns)
    spark.sql(f"CREATE OR REPLACE VIEW {ns}.{nm} AS SELECT * FROM parquet.`{folder}`")
    return spark.table(f"{ns}.{nm}")


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    """Whether the catalog or the warehouse has a complete version of the table."""
    ns, nm = _check(namespace), _check(name)
    if not spark.catalog.tableExists(f"{ns}.{nm}"):
        _adopt_newest(spark, ns, nm)
    return spark.catalog.tableExists(f"{ns}.{nm}")


def write_clustered(
    df: DataFrame,
    namespace: str,
    name: str,
    cluster_by: tuple[str, ...] = (),
    bucket_by: tuple[str, ...] = (),
    buckets: int = 0,
    sort_by: tuple[str, ...] = (),
    location: str | None = None,
) -> str:
    """Write ``df`` laid out for its common filters and joins (see :class:`Layout`)."""
    layout = Layout(
        cluster_by=tuple(cluster_by), bucket_by=tuple(bucket_by), buckets=buckets, sort_by=tuple(sort_by)
    )
    return replace_table(df, namespace, name, layout, location)


def save_tables(
    tables: dict[str, DataFrame],
    namespace: str,
    layouts: dict[str, Layout] | None = None,
    location: str | None = None,
    origin: str | None = None,
) -> dict[str, str]:
    """Write each DataFrame as ``namespace.<name>``; the version written per name.

    The tables are written side by side: while the last tasks of one run, the others use the free cores.
    """
    layouts = layouts or {}
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        running = {
            n: pool.submit(inheritable_thread_target(df.sparkSession)(replace_table), df, namespace, n, layouts.get(n), location, origin)
            for n, df in tables.items()
        }
    return {n: written.result() for n, written in running.items()}


def preview_table(df: DataFrame, cols=None, n: int | None = None, order_by=None) -> DataFrame:
    """All or some columns of ``df``, optionally ordered, optionally only ``n`` rows.

    With both ``order_by`` and ``n`` Spark plans a top-k (each task keeps its best
    ``n`` rows), so a preview of a large table never sorts it whole.
    """
    out = df.select(*cols) if cols else df
    if order_by is not None:
        out = out.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    if n is not None:
        out = out.limit(n)
    return out
