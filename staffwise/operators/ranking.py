"""Exact ranks, percentiles, row positions and tiles that scale past skewed groups.

A window ``PARTITION BY department ORDER BY rating`` sends a whole department to
one task, and an unpartitioned window sends the whole table to one task. HR data
is skewed (one department can hold two thirds of all staff), so the reports use
two exact patterns instead:

* **Value histogram** for rank, dense rank, percent rank and cumulative
  distribution. These depend only on how many rows come before, at and after a
  value, so they are computed on the table of ``(group, value, count)``, which
  has one row per distinct value, and joined back.
* **Ordered bucket offsets** for row numbers and tiles, which need each row's
  exact position. The sort key is cut into ordered buckets: ranges of the sort
  value, and for values held by many rows (ratings, a clamped salary) ranges of
  the tie-break id as well. Bucket sizes are counted, running totals of the
  counts give each bucket's offset, and a row number inside the bucket finishes
  the position. Every bucket is a bounded slice of the data, so the only window
  over raw rows is partitioned by bucket.

Bucket boundaries come from approximate quantiles, which only affect how evenly
the work is spread, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ordered buckets per shuffle partition of the session. The shuffle width is sized
# to the data (partitions that fit in executor memory), so buckets scale with it
# and need no count of the input.
BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 100_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"):
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    if not keys:
        raise ValueError("a join needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__k_{k}" for k in keys])


def _order(col: str, descending: bool, nulls_last: bool) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def value_histogram(df: DataFrame, partition_cols: Sequence[str], value_col: str) -> DataFrame:
    """``partition_cols..., value_col, _count``: rows per group and value."""
    return df.groupBy(*partition_cols, value_col).agg(F.count(F.lit(1)).alias("_count"))


def histogram_positions(
    hist: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    descending: bool = False,
    nulls_last: bool = False,
) -> DataFrame:
    """Add ``_before``, ``_n`` and ``_dense`` to a :func:`value_histogram`.

    ``_before`` counts rows of the group strictly before the value in the given
    order, ``_n`` is the group size and ``_dense`` the value's 1-based position
    among the group's distinct values. The window runs over the histogram, one
    row per distinct value, never over raw rows.
    """
    order = _order(value_col, descending, nulls_last)
    w = Window.partitionBy(*partition_cols).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*partition_cols)
    return hist.select(
        *partition_cols,
        value_col,
        "_count",
        (F.sum("_count").over(running) - F.col("_count")).cast("bigint").alias("_before"),
        F.sum("_count").over(whole).cast("bigint").alias("_n"),
        F.row_number().over(w).cast("bigint").alias("_dense"),
    )


def attach_histogram(
    df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    descending: bool = False,
    nulls_last: bool = False,
    hist_source: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``_count, _before, _n, _dense`` of its group and value attached.

    ``hist_source`` (default ``df``) is the population the positions refer to.
    The histogram has one row per group and distinct value; adaptive execution
    broadcasts it when it is small and falls back to a shuffle join otherwise.
    """
    src = df if hist_source is None else hist_source
    hist = histogram_positions(
        value_histogram(src, partition_cols, value_col),
        partition_cols,
        value_col,
        descending,
        nulls_last,
    )
    return _null_safe_join(df, hist, [*partition_cols, value_col], "left")


def rank_from_histogram() -> Column:
    """RANK(): 1 + rows strictly before."""
    return (F.col("_before") + 1).cast("bigint")


def percent_rank_from_histogram() -> Column:
    """PERCENT_RANK(): rows before / (n - 1), 0 for a single row (as a ratio pair)."""
    return F.when(F.col("_n") > 1, F.col("_before") / (F.col("_n") - 1)).otherwise(F.lit(0.0))


def cume_dist_from_histogram() -> Column:
    """CUME_DIST(): rows at or before / n."""
    return (F.col("_before") + F.col("_count")) / F.col("_n")


# ---------------------------------------------------------------------------
# Ordered bucket offsets
# ---------------------------------------------------------------------------


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(4 * n / max(1, rows_per_bucket))))


def _default_bucket_count(df: DataFrame) -> int:
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(MAX_BUCKETS, BUCKETS_PER_PARTITION * width))


def _quantile_splits(df: DataFrame, cols: Sequence[str], k: int) -> list[list[float]]:
    """Approximate ``k``-quantile boundaries of numeric columns, all in one pass.

    NULLs are ignored; the driver receives ``k - 1`` values per column.
    """
    if k <= 1:
        return [[] for _ in cols]
    probs = [i / k for i in range(1, k)]
    names = [f"_q{i}" for i in range(len(cols))]
    numeric = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    return numeric.approxQuantile(names, probs, 1.0 / (4 * k))


def _range_bucket(value: Column, splits: list[float], out: str, df: DataFrame) -> DataFrame:
    """Add ``out``: index of the range of ``splits`` holding ``value`` (binary search)."""
    if not splits:
        return df.withColumn(out, F.lit(0.0))
    from pyspark.ml.feature import Bucketizer

    tmp = f"{out}__in"
    edges = [-math.inf, *splits, math.inf]
    b = Bucketizer(splits=edges, inputCol=tmp, outputCol=out, handleInvalid="keep")
    df = df.withColumn(tmp, F.coalesce(value.cast("double"), F.lit(0.0)))
    return b.transform(df).drop(tmp)


def attach_positions(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    tie_col: str,
    descending: bool = False,
    nulls_last: bool = False,
    rows_per_bucket: int | None = None,
    with_before: bool = False,
) -> DataFrame:
    """``df`` with ``_pos`` (1-based row position in its group) and ``_n`` (group size).

    Rows are ordered by ``order_col`` (direction and NULL placement as given),
    then by ``tie_col`` ascending, which must be unique within a group. With
    ``with_before`` it also adds ``_before``, the number of rows of the group whose
    value comes strictly before the row's value, which gives rank and percent rank
    for values with too many distinct levels for a histogram.

    The order is cut into ``BUCKETS_PER_PARTITION`` buckets per shuffle partition
    of the session, found in one sketch pass; with ``rows_per_bucket`` the buckets
    hold about that many rows instead, at the price of counting the input first.
    """
    if rows_per_bucket is None:
        k = _default_bucket_count(df)
    else:
        k = _bucket_count(df.count(), rows_per_bucket)
    value_splits, id_splits = _quantile_splits(df, [order_col, tie_col], k)
    # Values that span several quantiles are hot: each gets its own bucket, cut
    # further by ranges of the tie-break id. NULL is treated as one more value.
    hot = sorted({v for a, v in zip(value_splits, value_splits[1:]) if a == v})
    edges = sorted(set(value_splits) | {math.nextafter(h, math.inf) for h in hot})
    id_splits = sorted(set(id_splits))
    hot_lookup = [float(h) for h in hot]

    v = F.col(order_col)
    work = _range_bucket(v, edges, "_vb", df)
    top = float(len(edges) + 1)
    null_slot = top if nulls_last else -1.0
    vb = F.when(v.isNull(), F.lit(null_slot)).otherwise(F.col("_vb"))
    if descending:
        vb = F.when(v.isNull(), F.lit(null_slot)).otherwise(F.lit(top - 1) - F.col("_vb"))
    work = work.withColumn("_vb", vb)
    is_hot = v.isNull()
    if hot_lookup:
        is_hot = is_hot | v.cast("double").isin(hot_lookup)
    work = _range_bucket(F.col(tie_col), id_splits, "_sb_all", work)
    work = work.withColumn("_sb", F.when(is_hot, F.col("_sb_all")).otherwise(F.lit(0.0))).drop(
        "_sb_all"
    )

    keys = [*partition_cols, "_vb", "_sb"]
    counts = work.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bcount"))
    w = Window.partitionBy(*partition_cols).orderBy("_vb", "_sb")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        *keys,
        (F.sum("_bcount").over(running) - F.col("_bcount")).cast("bigint").alias("_offset"),
        F.sum("_bcount").over(Window.partitionBy(*partition_cols)).cast("bigint").alias("_n"),
    )
    if with_before:
        # A hot value starts at the offset of its first id range.
        offsets = offsets.withColumn(
            "_value_offset",
            F.min("_offset").over(Window.partitionBy(*partition_cols, "_vb")),
        )
    inner = Window.partitionBy(*keys).orderBy(
        _order(order_col, descending, nulls_last), F.col(tie_col).asc()
    )
    ranked = work.withColumn("_rn", F.row_number().over(inner))
    if with_before:
        by_value = Window.partitionBy(*keys).orderBy(_order(order_col, descending, nulls_last))
        ranked = ranked.withColumn("_rank_in_bucket", F.rank().over(by_value)).withColumn(
            "_hot", is_hot
        )
    out = _null_safe_join(ranked, offsets, keys, "inner")
    out = out.withColumn("_pos", (F.col("_offset") + F.col("_rn")).cast("bigint"))
    if with_before:
        out = out.withColumn(
            "_before",
            F.when(F.col("_hot"), F.col("_value_offset"))
            .otherwise(F.col("_offset") + F.col("_rank_in_bucket") - 1)
            .cast("bigint"),
        ).drop("_value_offset", "_rank_in_bucket", "_hot")
    return out.drop("_vb", "_sb", "_rn", "_offset")


def tile_of(pos: Column, n: Column, tiles: int = 4) -> Column:
    """NTILE(tiles) from a 1-based position and the group size.

    With ``q, r = divmod(n, tiles)`` the first ``r`` tiles hold ``q + 1`` rows and
    the rest ``q``.
    """
    q = F.floor(n / tiles).cast("bigint")
    r = (n - q * tiles).cast("bigint")
    big = r * (q + 1)
    first = F.floor((pos - 1) / (q + 1)) + 1
    rest = r + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("bigint")
