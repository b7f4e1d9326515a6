"""Generic cleaning operators: trimming, renaming, typing and category folding.

Every operator is a DataFrame-to-DataFrame function built from column
expressions, so a cleaning chain collapses into one projection over the scan.
The one exception is folding by frequency, which needs the frequency of every
spelling: it aggregates the distinct spellings (a small table) and joins the
chosen spelling back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Comparison that ignores case, accents and trailing spaces.
FOLD_COLLATION = "UNICODE_CI_AI_RTRIM"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` (old name to new name)."""
    return df.withColumnsRenamed(dict(mapping))


def strip_header_bom(df: DataFrame) -> DataFrame:
    """Remove a byte-order mark from column names."""
    from staffwise.sources.raw import strip_header_bom as strip

    return df.toDF(*[strip(c) for c in df.columns])


def trim_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces of string columns (all of them by default)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Retype columns; a value that does not convert becomes NULL unless ``strict``."""
    conv = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({c: conv(c, t) for c, t in types.items()})


def fold_to_domain(c, domain: Iterable[str]) -> Column:
    """Trimmed value, replaced by the declared spelling it equals ignoring case."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    low = F.lower(col)
    expr = None
    for v in domain:
        cond = low == v.lower()
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(col)


def null_matching(df: DataFrame, col: str, substring: str) -> DataFrame:
    """Set values containing ``substring`` to NULL, keeping the row."""
    return df.withColumn(col, F.when(~F.col(col).contains(substring), F.col(col)))


def spelling_frequencies(df: DataFrame, col: str) -> DataFrame:
    """``raw_value, rows``: each distinct non-null trimmed spelling and its row count."""
    v = F.trim(F.col(col))
    return df.where(v.isNotNull()).groupBy(v.alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def canonical_spellings(freq: DataFrame) -> DataFrame:
    """``raw_value, canonical, rows`` from a :func:`spelling_frequencies` table.

    Spellings equal ignoring case, accents and trailing spaces are variants; each
    maps to the variant held by most rows, ties going to the lowest in binary
    order. The input holds one row per distinct spelling, so the sort-based
    grouping on the collated key runs over a small table.
    """
    key = F.collate(F.col("raw_value"), FOLD_COLLATION)
    w = Window.partitionBy(key).orderBy(F.col("rows").desc(), F.col("raw_value").asc())
    return freq.select(
        "raw_value",
        F.first("raw_value").over(w).alias("canonical"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def fold_by_frequency(df: DataFrame, col: str, mapping: DataFrame | None = None) -> DataFrame:
    """Replace ``col`` by its canonical spelling (see :func:`canonical_spellings`).

    Only spellings that change are looked up. They are few and go to every task, so
    rows stay where they are; a join by value would deal a common one to a single task.
    """
    if mapping is None:
        mapping = canonical_spellings(spelling_frequencies(df, col))
    changed = mapping.where(F.col("raw_value") != F.col("canonical"))
    m = changed.select(F.col("raw_value").alias("__raw"), F.col("canonical").alias("__canon"))
    trimmed = F.trim(F.col(col))
    out = df.withColumn("__raw", trimmed).join(F.broadcast(m), "__raw", "left")
    return out.withColumn(col, F.coalesce(F.col("__canon"), F.col("__raw"))).drop(
        "__raw", "__canon"
    )


def fold_categories(df: DataFrame, col: str, domain: Iterable[str] | None = None) -> DataFrame:
    """Make spellings of ``col`` that differ only in case, accents or trailing spaces one value.

    With ``domain`` each value equal to a declared spelling ignoring case becomes
    that spelling (a per-row expression). Without it each value becomes the most
    frequent of its variants (:func:`fold_by_frequency`).
    """
    if domain is not None:
        return df.withColumn(col, fold_to_domain(col, list(domain)))
    return fold_by_frequency(df, col)


def parse_dates(df: DataFrame, cols: Iterable[str], year_digits: tuple[int, ...] = (2, 4)) -> DataFrame:
    """Replace ``d-Mon-yy`` / ``d-Mon-yyyy`` text columns by dates; bad text becomes NULL."""
    from staffwise.functions.dates import parse_day_month_abbrev

    return df.withColumns({c: parse_day_month_abbrev(c, year_digits) for c in cols})


def parse_mixed_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace day-first ``d/m/yyyy`` or ``d-m-yyyy`` text columns by dates; else NULL."""
    from staffwise.functions.dates import parse_day_month_year

    return df.withColumns({c: parse_day_month_year(c) for c in cols})


def parse_optional_dates(df: DataFrame, cols: Iterable[str], year_digits: tuple[int, ...] = (2, 4)) -> DataFrame:
    """As :func:`parse_dates`, but blank text first becomes NULL, meaning "no date"."""
    cols = list(cols)
    blanked = df.withColumns({c: F.nullif(F.trim(F.col(c)), F.lit("")) for c in cols})
    return parse_dates(blanked, cols, year_digits)


def enforce_lengths(df: DataFrame, limits: Mapping[str, int], flag: str = "too_long") -> DataFrame:
    """Add boolean ``flag``: some column of ``limits`` holds a value longer than its width.

    Rows are kept; a NULL value never violates its width.
    """
    cond = F.lit(False)
    for c, width in limits.items():
        cond = cond | F.coalesce(F.length(F.col(c)) > width, F.lit(False))
    return df.withColumn(flag, cond)
