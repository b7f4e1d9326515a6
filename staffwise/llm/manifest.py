"""A Merkle manifest of a dataset, to prove that single rows are still what was recorded.

Every row is a leaf, hashed from its fields. The leaves of a branch (a source of documents) are
hashed together three at a time until one node is left, and so are the branches. Each node is kept
as a record from its digest to its children, and records that hang together form a page. A proof
descends from the root: at every level the next digit of the leaf's rank selects a child, and the
children not selected are the siblings that fold the leaf back into the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import stored

FAN = 3
#: Levels of a page, which so holds at most 729 leaves and 364 records.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _field(name: str) -> Column:
    """A value with its length in bytes in front, so that no two rows give the same text."""
    value = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*fields: str) -> Column:
    """Digest of a row's fields, as lowercase hex."""
    return F.sha2(F.concat(*map(_field, fields)), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``tree``, ``key``, ``digest`` with the 0-based ``rank`` in the tree, by key, and the tree's ``total``.

    The order is cut over all tasks, so a tree that holds most rows does not meet in one of them.
    """
    order = ["tree", "key", "digest"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("total"),
    )
    return placed.join(runs, ["tree", "part"]).select(*order, (F.col("place") + F.col("shift")).alias("rank"), "total")


def _hash_pages(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops, depths, pages = [], [], []
        for nodes, total in zip(batch.column("nodes"), batch.column("total").to_pylist(), strict=True):
            level, records, depth = nodes.as_py(), [], 0
            # One page of several is always hashed to the same height, whatever it holds.
            while len(level) > 1 or (total > FAN**levels and depth < levels):
                runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
                level = [sha256("".join(run).encode()).hexdigest() for run in runs]
                records += ({"digest": d, "children": run} for d, run in zip(level, runs, strict=True))
                depth += 1
            tops.append(level[0])
            depths.append(depth)
            pages.append(records)
        kind = pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("page"), batch.column("total"), pa.array(tops, pa.string()), pa.array(depths, pa.int32()), pa.array(pages, kind)],
            names=["tree", "page", "total", "top", "depth", "records"],
        )


def _rise(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes of every tree up to one; the pages of each tier, lowest first, and the tops."""
    tiers, size = [], FAN**levels
    while True:
        ordered = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda n: n["digest"])
        pages = nodes.groupBy("tree", F.floor(F.col("rank") / size).alias("page"), "total").agg(ordered.alias("nodes"))
        schema = "tree string, page long, total long, top string, depth int, records array<struct<digest: string, children: array<string>>>"
        tiers.append(stored(pages.mapInArrow(partial(_hash_pages, levels=levels), schema), "pages"))
        most = tiers[-1].agg(F.max("total")).first()[0] or 0
        nodes = tiers[-1].select("tree", F.col("page").alias("rank"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"))
        if most <= size:
            return tiers, nodes


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            asked = row.column("asked").flatten()
            top, depth, path = (row.column(c)[0].as_py() for c in ("top", "depth", "path"))
            children = {r["digest"]: r["children"] for r in row.column("records")[0].as_py()}
            ends, paths = [], []
            for slot in asked.field("rank").to_pylist():
                at, steps = top, [path] if path else []
                for level in reversed(range(depth)):
                    run, digit = children[at], slot // FAN**level % FAN
                    steps.append("".join(run[:digit]) + "*" + "".join(run[digit + 1 :]))
                    at = run[digit]
                ends.append(at)
                paths.append(",".join(steps))
            same = pa.array([0] * len(asked), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [row.column("tree").take(same), asked.field("rank"), asked.field("payload"), row.column("branch").take(same), pa.array(ends, pa.string()), pa.array(paths, pa.string())],
                names=["tree", "rank", "payload", "branch", "at", "path"],
            )


def _descend(tiers: list[DataFrame], size: int, start: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow ``requests`` (``tree``, ``rank``, ``payload``) down the pages from ``start``.

    ``start`` holds the digest ``at`` the top of each tree, the ``branch`` digest to carry along and
    the ``path`` so far. Requests below one page travel as one until they part.
    """
    kind = requests.schema["payload"].dataType.simpleString()
    schema = f"tree string, rank long, payload {kind}, branch string, at string, path string"
    here = start.select("tree", F.lit(0).cast("long").alias("page"), "branch", "at", "path")
    for tier in reversed(range(len(tiers))):
        wanted = requests
        if tier:
            node = F.floor(F.col("rank") / size**tier)
            wanted = requests.select("tree", node.alias("rank")).distinct().withColumn("payload", F.lit(None).cast(kind))
        asked = wanted.groupBy("tree", F.floor(F.col("rank") / size).alias("page")).agg(F.collect_list(F.struct("rank", "payload")).alias("asked"))
        pages = tiers[tier].select("top", "depth", "records").dropDuplicates(["top"])
        found = here.join(asked, ["tree", "page"]).join(pages, F.col("at") == F.col("top"))
        found = found.select("tree", "branch", "path", "top", "depth", "records", "asked").mapInArrow(_walk, schema)
        here = found.withColumnRenamed("rank", "page")
    return here.withColumnRenamed("page", "rank")


@dataclass(frozen=True)
class Manifest:
    """A recorded dataset: its leaves, its pages of records and its root digest."""

    leaves: DataFrame
    pages: list[DataFrame]
    branch_pages: list[DataFrame]
    branches: DataFrame
    root: str | None
    fields: tuple[str, ...]
    branch: str
    key: str
    levels: int

    def verify(self, copy: DataFrame) -> DataFrame:
        """Prove every recorded row against the root, as the row stands in ``copy``.

        Returns per recorded row its key, ``leaf``, ``subroot`` of its branch, ``root``,
        ``proof_sha256`` (digest of all siblings from the leaf up), ``folded_root`` (what the copy's
        leaf and the siblings fold to) and ``verified``. A row is matched by branch and key; rows
        that share both are matched by content first. A row that the copy lacks, or has moved to
        another branch, has no ``folded_root`` and isn't verified. An empty manifest gives no rows.
        """
        theirs = copy.select(_tree(self.branch).alias("tree"), _field(self.key).alias("id"), leaf_digest(*self.fields).alias("theirs"))
        same = theirs.distinct().withColumnRenamed("theirs", "digest").withColumn("unchanged", F.lit(True))
        other = theirs.groupBy("tree", "id").agg(F.min("theirs").alias("theirs"))
        leaves = self.leaves.withColumn("id", _field("key")).join(other, ["tree", "id"], "left").join(same, ["tree", "id", "digest"], "left")
        received = F.when(F.col("unchanged"), F.col("digest")).otherwise(F.col("theirs"))
        requests = leaves.select("tree", "rank", F.struct("key", received.alias("received")).alias("payload"))

        top = self.branches.sparkSession.createDataFrame([("", self.root, "", "")], "tree string, at string, branch string, path string")
        branches = self.branches.select(F.lit("").alias("tree"), "rank", F.struct(F.col("key").alias("name")).alias("payload"))
        branches = _descend(self.branch_pages, FAN**self.levels, top, branches)
        start = branches.select(F.col("payload.name").alias("tree"), "at", F.col("at").alias("branch"), "path")

        steps = F.filter(F.reverse(F.split("path", ",")), lambda s: s != "")
        proofs = _descend(self.pages, FAN**self.levels, start, requests).select("payload.*", F.col("at").alias("leaf"), F.col("branch").alias("subroot"), steps.alias("steps"))
        folded = F.aggregate("steps", F.col("received"), lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))
        return proofs.select(
            F.col("key").alias(self.key),
            "leaf",
            "subroot",
            F.lit(self.root).alias("root"),
            F.sha2(F.replace(F.array_join("steps", ""), F.lit("*"), F.lit("")), 256).alias("proof_sha256"),
            folded.alias("folded_root"),
        ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _tree(branch: str) -> Column:
    """Name of a branch's tree; the null branch sorts before all others."""
    return F.coalesce(F.concat(F.lit(":"), F.col(branch).cast("string")), F.lit("-"))


def record(rows: DataFrame, fields: tuple[str, ...] = FIELDS, branch: str = "source", key: str = "doc_id", levels: int = LEVELS) -> Manifest:
    """Record a dataset: one branch per value of ``branch``, leaves in the order of ``key``.

    Nulls come first and are told apart from empty text. Rows that share a key go by their digest,
    so repeated rows have equal leaves side by side. Columns outside ``fields`` don't matter.
    """
    leaves = _ranked(rows.select(_tree(branch).alias("tree"), F.col(key).alias("key"), leaf_digest(*fields).alias("digest")))
    pages, tops = _rise(leaves, levels)
    branches = _ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    branch_pages, top = _rise(branches, levels)
    root = top.first()
    return Manifest(leaves, pages, branch_pages, branches, root and root["digest"], fields, branch, key, levels)
