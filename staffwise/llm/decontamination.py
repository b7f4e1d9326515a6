"""Benchmark items that leaked into documents, found by their rarest shingles.

Everything is a DataFrame expression. A window can only resemble an item if it shares one of
its shingles, so windows of an item's size are laid where a shared shingle says the item would
begin. A window that reaches the threshold shares so many shingles with the item that one of the
item's rarest must be among them, so looking those up finds every such pair. The weighted shingles
of the pairs found then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import stored

def words_of(text: str) -> Column:
    """Words of a text column in lower case; white space separates them."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def shingles_of(words: str, size: int) -> Column:
    """Hashes of the runs of ``size`` words, repeats included; none for shorter texts."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(f"if(size({words}) >= {size}, transform(sequence(0, size({words}) - {size}), i -> xxhash64({run})), array())")


def _rarest(items: DataFrame, threshold: float) -> DataFrame:
    """Shingles of each item, the rarest first, of which a window at the threshold has one or more.

    The two share ``threshold`` times the item's shingles at least, so the rest are too few.
    """
    each = items.select("item", F.size("item_shingles").alias("total"), F.explode("item_shingles").alias("shingle"))
    each = each.join(each.groupBy("shingle").agg(F.count("*").alias("times")), "shingle")
    place = F.row_number().over(Window.partitionBy("item").orderBy("times", "shingle"))
    # A little less than the product, so that rounding never leaves a shingle out.
    return each.withColumn("place", place).where(F.col("place") <= F.col("total") - F.ceil(F.col("total") * threshold - 1e-6) + 1)


def _similarity(a: str, b: str) -> Column:
    """Shared over total weight of two lists of shingles, where repeats count."""
    times = lambda where: f"size(filter({where}, y -> y = x))"
    shared = F.expr(f"aggregate(array_distinct({a}), 0, (n, x) -> n + least({times(a)}, {times(b)}))")
    return shared / (F.size(a) + F.size(b) - shared)


def leaked_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Documents with a passage that resembles a benchmark item.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``similarity`` (of the best
    window) and ``start`` (its place in words). Null texts, texts and items of fewer than ``size``
    words and rows without an id match nothing; repeated rows give one result; an empty table
    gives no rows.
    """
    items = benchmark.where("item_id is not null").select("item_id", words_of("text").alias("words"))
    items = items.select("item_id", F.size("words").alias("length"), shingles_of("words", size).alias("item_shingles"))
    # Numbered, since an id may stand for several texts.
    items = stored(items.where("size(item_shingles) > 0").withColumn("item", F.monotonically_increasing_id()), "items")

    # Written to a table so that Spark knows its size: small ones are broadcast, others shuffled.
    # As many tasks as the items take: many small files would make a small table look large.
    seeds = items.select("length", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    seeds = stored(seeds.coalesce(items.rdd.getNumPartitions()), "item-shingles")
    texts = docs.where("doc_id is not null").select("doc_id", words_of("text").alias("words"))
    texts = texts.select("doc_id", "words", shingles_of("words", size).alias("shingles"))
    # The outer form keeps Spark from computing the shingles a second time to filter on them.
    hits = texts.select("doc_id", "words", F.posexplode_outer("shingles").alias("at", "shingle")).join(seeds, "shingle")
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    end = F.col("at") - F.col("offset") + F.col("length")
    windows = hits.select("doc_id", start.alias("start"), F.slice("words", start + 1, end - start).alias("window")).distinct()
    windows = stored(windows.select("doc_id", "start", shingles_of("window", size).alias("shingles")), "windows")

    rarest = stored(_rarest(items, threshold).select("item", "shingle").distinct(), "rarest-shingles")
    looked_up = windows.select("doc_id", "start", "shingles", F.explode(F.array_distinct("shingles")).alias("shingle"))
    pairs = looked_up.join(rarest, "shingle").select("doc_id", "start", "shingles", "item").distinct()
    pairs = pairs.join(items.select("item", "item_id", "item_shingles"), "item")
    scored = pairs.withColumn("similarity", _similarity("shingles", "item_shingles")).where(F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start")))
    return scored.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = stored(leaked_items(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
