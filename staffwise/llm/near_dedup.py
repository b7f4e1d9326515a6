"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full sets.

A document's signature keeps the two low bits of each of 256 minima, packed into eight
numbers. Documents that share a whole band of minima are candidates; the share of equal
lanes, corrected for lanes that agree by chance, estimates how similar two of them are.
Pairs far below the threshold go no further, and the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.components import components
from staffwise.llm.rolling import WordRuns
from staffwise.llm.storage import stored

MINIMA = 256
LANES = 8  # numbers that hold the low bits, 32 pairs of bits each
BANDS, ROWS = 22, 4  # at 80 percent similarity, one pair in 100,000 shares no band
#: How far an estimate may fall below the threshold: three standard deviations.
SLACK = 0.09

_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, letters A-Z folded.

    A text with fewer words is one run; a text without words has none.
    """
    runs = WordRuns(text, fold_case=True)
    return np.unique(runs.hashes(min(words, max(1, len(runs)))))


def signature(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits of the minima, and one key per band, of a set of shingles."""
    short = (sets >> np.uint64(32)).astype(np.uint32)
    minima = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for part in np.array_split(short, -(-len(short) // 512)) if len(short) else ():
        np.minimum(minima, (part * _FACTORS[:, None] + _SHIFTS[:, None]).min(1), out=minima)
    # The multiplication leaves low bits that depend on low bits only; mix before keeping them.
    mixed = minima * np.uint32(0x9E3779B1)
    low = (mixed >> np.uint32(30)).astype(np.uint64).reshape(LANES, 32)
    packed = np.bitwise_or.reduce(low << (2 * np.arange(32, dtype=np.uint64)), axis=1)
    rows = minima[: BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = (keys ^ rows[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return packed, keys


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per row: size and fingerprint of the set, signature and bands."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, lanes, bands = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words)
                packed, keys = signature(found)
                sizes.append(len(found))
                second = (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
                prints.append(np.array([found.sum(), np.bitwise_xor.reduce(second) if len(found) else 0], np.uint64).tobytes())
                lanes.append(packed.view(np.int64))
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(lanes, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "lanes", "bands"],
            )

    schema = "doc_id long, n_shingles long, content binary, lanes array<long>, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _estimate(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures: equal pairs of bits, less those equal by chance."""

    def unequal(k: int) -> Column:
        odd = a[k].bitwiseXOR(b[k])
        return F.bit_count(odd.bitwiseOR(F.shiftrightunsigned(odd, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    return 1 - reduce(Column.__add__, map(unequal, range(LANES))) / MINIMA * (4 / 3)


def _both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with the row of ``rows`` that belongs to each, as ``x`` and ``y``."""
    row = F.struct(*(c for c in rows.columns if c != "rep"))
    left, right = rows.select(F.col("rep").alias("a"), row.alias("x")), rows.select(F.col("rep").alias("b"), row.alias("y"))
    return pairs.join(left, "a").join(right, "b")


def _similar(x: Column, y: Column, percent: int) -> Column:
    """Whether sizes and signatures leave it possible that two sets overlap by ``percent``."""
    sizes = 100 * F.least(x.n_shingles, y.n_shingles) >= percent * F.greatest(x.n_shingles, y.n_shingles)
    return sizes & (_estimate(x.lanes, y.lanes) >= percent / 100 - SLACK)


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets overlap by ``percent`` of their union or more."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = shingles(x.as_py(), words), shingles(y.as_py(), words)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _both(pairs, texts).select("a", "b", "x.text", F.col("y.text").alias("other")).mapInArrow(overlap, "a long, b long")


def _outlines(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """How the set of ``a`` lies to that of ``b``, in bits: which of b's shingles it has, and which others.

    The first are exact, one bit per shingle of ``b``. The others are hashed to twice as many bits,
    and ``spare`` counts those that found their bit taken.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within, beyond, spare = [], [], []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = shingles(x.as_py(), words), shingles(y.as_py(), words)
                size = -(-len(y) // 64) * 64
                bits, others = np.zeros(size, bool), np.zeros(2 * size, bool)
                bits[: len(y)] = np.isin(y, x, assume_unique=True)
                rest = np.setdiff1d(x, y, assume_unique=True)
                others[rest % np.uint64(2 * size)] = True
                within.append(np.packbits(bits).view(np.int64))
                beyond.append(np.packbits(others).view(np.int64))
                spare.append(len(rest) - int(others.sum()))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(within, longs), pa.array(beyond, longs), pa.array(spare, pa.int64())], names=["a", "b", "within", "beyond", "spare"]
            )

    schema = "a long, b long, within array<long>, beyond array<long>, spare long"
    return _both(pairs, texts).select("a", "b", "x.text", F.col("y.text").alias("other")).mapInArrow(outline, schema)


def _may_overlap(x: Column, y: Column, percent: int) -> Column:
    """Whether two sets, outlined against the same third one, can overlap by ``percent``.

    What they share within the third set is counted exactly. Beyond it they share at most one shingle
    per common bit, and one for each that found its bit taken in both. No pair that overlaps is lost.
    """

    def common(field: str) -> Column:
        both = F.zip_with(x[field], y[field], lambda a, b: F.bit_count(a.bitwiseAND(b)).cast("long"))
        return F.aggregate(both, F.lit(0).cast("long"), lambda total, n: total + n)

    most = common("within") + common("beyond") + F.least(x["spare"], y["spare"])
    return 100 * most >= percent * (x["n_shingles"] + y["n_shingles"] - most)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Two documents are linked when ``100 * shared >= percent * union`` over the distinct runs of
    ``words`` words. Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (the row has that id). Null and empty texts have no
    shingles and are linked with nothing; rows without an id form no links, get no component and are kept.
    Repeated rows repeat; an empty table gives no rows.

    Equal sets are first merged into one class. Each band's bucket then compares its members with
    one centre, the member that shares most buckets with others, which joins nearly all of a large
    group in one step. Members left in different components are outlined against their centre, in
    bits, and only pairs whose outlines leave a link possible are compared in full.
    """
    profiles = stored(_profiles(docs, words), "profiles")
    classes = (
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy("content", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.min_by(F.struct("lanes", "bands"), "doc_id").alias("signature"))
    )
    classes = stored(classes, "classes")
    known = classes.select("rep", "n_shingles", "signature.*")
    rows = known.select("rep", F.posexplode("bands").alias("number", "band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(rows.join(shared, "band"), "buckets")
    fame = buckets.groupBy("rep").agg(F.sum("members").alias("fame"))
    centres = buckets.join(fame, "rep").groupBy("band").agg(F.max_by("rep", F.struct("fame", -F.col("rep"))).alias("centre"))
    members = stored(buckets.join(centres, "band").where("rep <> centre"), "members")
    texts = stored(_texts(docs, fame), "texts")

    stars = members.select(F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b")).distinct()
    stars = _both(stars, known.drop("bands")).where(_similar(F.col("x"), F.col("y"), percent)).select("a", "b")
    links = stored(_confirm(stars, texts, words, percent), "confirmed")
    groups = components(links)

    # What is left: pairs in one bucket, neither of them its centre, that the stars did not bring together.
    placed = members.where("members > 2").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    placed = placed.select("number", "band", "rep", "centre", F.coalesce("component", "rep").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    placed = stored(placed.join(split.select("band"), "band", "left_semi"), "apart")
    outlines = _outlines(placed.select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct(), texts, words)
    placed = placed.join(known, "rep").join(outlines.withColumnsRenamed({"a": "rep", "b": "centre"}), ["rep", "centre"])
    outlined = F.struct("rep", "n_shingles", "lanes", "bands", "within", "beyond", "spare")
    placed = stored(placed.select("number", "band", "component", outlined.alias("m")), "outlined")
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.m.rep") < F.col("y.m.rep")) & (F.col("x.component") != F.col("y.component"))
    # A pair comes from the first of the bands it shares, and from no other.
    once = F.coalesce(*(F.when(F.col("x.m.bands")[k] == F.col("y.m.bands")[k], k) for k in range(BANDS))) == F.col("x.number")
    possible = _similar(F.col("x.m"), F.col("y.m"), percent) & once & _may_overlap(F.col("x.m"), F.col("y.m"), percent)
    rest = x.join(y, apart & possible).select(F.col("x.m.rep").alias("a"), F.col("y.m.rep").alias("b"))
    more = stored(_confirm(rest, texts, words, percent), "confirmed")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    found = classes.select("content", "n_shingles", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    found = found.select("content", "n_shingles", F.coalesce("component", "rep").alias("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return (
        profiles.select("doc_id", "n_shingles", "content")
        .join(found, ["content", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each ``rep`` in ``wanted``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    return rows.join(wanted.select("rep").hint("merge"), "rep", "left_semi").dropDuplicates(["rep"])


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near-duplicates."""
    gone = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)
