"""Passages that repeat across documents, found by doubling the length of what repeats.

A passage of 50 words that repeats contains a run of 12 words that repeats, chosen by its
hash alone: the smallest among the runs of the passage. Only such runs are counted in the
first round. Those that repeat are extended to 25 words, and the ones that still repeat to
the full 50, so unique text leaves after the first round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.rolling import WordRuns
from staffwise.llm.storage import stored


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each stretch of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(runs: WordRuns, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the smallest runs of ``length`` words in each stretch of ``window`` words."""
    hashes = runs.hashes(length)
    width = window - length + 1
    if len(hashes) < width:
        return np.empty(0, np.int64), hashes[:0]
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(hashes == _sliding(np.concatenate((edge, least, edge)), width, np.maximum))
    return chosen, hashes[chosen]


Places = tuple[np.ndarray, np.ndarray]


def _places(docs: DataFrame, find: Callable[..., Places]) -> DataFrame:
    """One row per run of words and document (``doc_id``, ``run``, ``starts``), however often it stands there.

    ``find`` gives the hash and start of each run in a text. So a run that fills whole texts brings one
    row per document to the task that compares it, not one per place.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                hashes, starts = find(*(column[row].as_py() for column in batch.columns[1:]))
                order = np.argsort(hashes, kind="stable")
                runs, first = np.unique(hashes[order], return_index=True)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(first, len(order)), pa.int32()), pa.array(starts[order], pa.int32())
                )
                ids = pa.array(np.full(len(runs), batch.column(0)[row].as_py()), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs.view(np.int64)), lists], names=["doc_id", "run", "starts"])

    return docs.mapInArrow(each, "doc_id long, run long, starts array<int>")


def _per_document(places: DataFrame) -> DataFrame:
    """All places of each document in one list."""
    return places.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key stands in more than one document, with the smallest of these as ``first_doc``."""
    seen = rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return rows.join(seen.where("first_doc < last_doc").drop("last_doc"), key)


def _profiles(docs: DataFrame, short: int, window: int) -> DataFrame:
    """Per row: a fingerprint of all its words, and the hashes of its anchors."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, found = [], []
            for text in batch.column(1):
                runs = WordRuns(text.as_py())
                prints.append(blake2b(b" ".join(runs.words), digest_size=16).digest())
                found.append(np.unique(anchors(runs, short, window)[1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "content", "runs"],
            )

    return docs.mapInArrow(describe, "doc_id long, content binary, runs array<long>")


def _repeated_starts(texts: DataFrame, short: int, window: int) -> DataFrame:
    """Per document, the starts of windows that also stand in one with a smaller id."""
    middle = window // 2

    def extend(text: str) -> Places:
        """Each anchor's run, extended to twice its length behind it and before it."""
        runs = WordRuns(text)
        at, _ = anchors(runs, short, window)
        hashes = runs.hashes(middle)
        starts = np.unique(np.concatenate((at, at - (middle - short))))
        starts = starts[(starts >= 0) & (starts < len(hashes))]
        return hashes[starts], starts

    def windows(text: str, near: list[int]) -> Places:
        """Windows that hold one of the runs still repeated."""
        runs = WordRuns(text)
        hashes = runs.hashes(window)
        cover = np.zeros(len(runs) + 1, np.int32)
        near = np.array(near)
        np.add.at(cover, np.maximum(near - (window - middle), 0), 1)
        np.add.at(cover, near + 1, -1)
        at = np.flatnonzero(np.cumsum(cover)[: len(hashes)] > 0)
        return hashes[at], at

    near = _per_document(_repeated(_places(texts, extend), "run"))
    found = stored(_places(texts.join(near, "doc_id"), windows), "passages")
    return _per_document(_repeated(found, "run").where("first_doc < doc_id"))


def remove_repeats(docs: DataFrame, window: int = 50, digest: bool = False) -> DataFrame:
    """Take repeated passages out of every text, keeping each where its document's id is smallest.

    Words are runs of characters other than white space. Each word covered by a window of
    ``window`` words that also starts in a document with a smaller id goes; windows are judged on
    the input. Returns per row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words left,
    joined by one space, or with ``digest`` the SHA-256 of that text, which moves less data.

    A null text has no words. Rows without an id lose nothing and take nothing from others. Rows
    that share an id are taken for copies of one row, and each is returned. An empty table gives no
    rows.
    """
    short = max(1, window // 4)

    def cut(text: str | None, starts: list[int] | None, copy: bool = False) -> tuple[int, int, str]:
        words = WordRuns(text).words
        total = len(words)
        if copy and total >= window:
            words = []
        elif starts:
            cover = np.zeros(total + 1, np.int32)
            starts = np.unique(starts)
            cover[starts] += 1
            cover[starts + window] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
        kept = b" ".join(words)
        return total, total - len(words), sha256(kept).hexdigest() if digest else kept.decode("utf-8", "replace")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish the rows whose fate is known; pass on the texts of the others."""
        for batch in batches:
            rows = zip(batch.column("text"), batch.column("fate").to_pylist(), strict=True)
            found = [(None, None, None, t.as_py()) if f == "open" else (*cut(t.as_py(), None, f == "copy"), None) for t, f in rows]
            yield _result(batch.column("doc_id"), found, "text")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text"), batch.column("starts"), strict=True)
            yield _result(batch.column("doc_id"), [cut(t.as_py(), s.as_py()) for t, s in rows])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(_profiles(docs.where("doc_id is not null"), short, window), "passage-profiles")
    # Of texts with the same words, the first alone is searched; its copies lose every word.
    originals = profiles.groupBy("content").agg(F.min_by(F.struct("doc_id", "runs"), "doc_id").alias("first")).select("first.*")
    copies = profiles.select("doc_id").distinct().join(originals.select("doc_id"), "doc_id", "left_anti")
    open_ = _repeated(originals.select("doc_id", F.explode("runs").alias("run")), "run").select("doc_id").distinct()
    fates = copies.withColumn("fate", F.lit("copy")).unionByName(open_.withColumn("fate", F.lit("open")))

    schema = "doc_id long, n_words long, n_removed long, kept string"
    settled = docs.join(stored(fates, "passage-fates").hint("merge"), "doc_id", "left").select("doc_id", "text", "fate")
    settled = stored(settled.mapInArrow(settle, f"{schema}, text string"), "passage-texts")
    texts = settled.where("n_words is null").select("doc_id", "text")
    starts = stored(_repeated_starts(texts, short, window), "passage-starts")
    searched = texts.join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(finish, schema)
    return settled.where("n_words is not null").drop("text").unionByName(searched)


def _result(ids: pa.Array, found: list[tuple], *more: str) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = ["n_words", "n_removed", "kept", *more]
    columns = [pa.array([row[k] for row in found], kinds[k]) for k in range(len(names))]
    return pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", *names])
