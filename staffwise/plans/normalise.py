"""Integer codes for repeated category text, so that reports join and sort on short keys.

All lookups live in one stored table, ``category_codes`` (``lookup``, ``value``, ``code``), and each
is also readable under the name of its column. Codes are only ever added: a value keeps its code
on later runs, also while no row holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.sources.tables import Layout, read_table, replace_table, save_tables, table_exists

#: Columns that get codes, per clean table. The lookup of a column has its name.
CATEGORIES = {
    "employees": ("DepartmentType", "PayZone", "PerformanceScore", "EmployeeType", "EmployeeStatus", "GenderCode", "Title"),
    "training": ("TrainingProgramName", "TrainingType", "TrainingOutcome"),
    "recruitment": ("EducationLevel", "JobTitle", "Status"),
}
#: Performance tiers sort by their code, best first.
FIXED_CODES = [("PerformanceScore", tier, n) for n, tier in enumerate(("Exceeds", "Fully Meets", "Needs Improvement", "PIP"), 1)]
CODES = "category_codes"
BINS = 1024


def _entries(table: DataFrame, columns: tuple[str, ...], value: str) -> DataFrame:
    """``lookup``, ``value`` and ``uses`` over the non-null values of all columns, in one pass."""
    return (
        table.select(*columns)
        .unpivot([], list(columns), "lookup", value)
        .where(F.col(value).isNotNull())
        .groupBy("lookup", value)
        .agg(F.count("*").alias("uses"))
    )


def number_new_values(known: DataFrame, values: DataFrame) -> DataFrame:
    """``known`` codes and, for ``values`` (``lookup``, ``value``) not among them, the next free ones.

    Free text can have very many values, so positions are found within bins of the value's hash
    and shifted by the sizes of the bins before.
    """
    new = values.join(known, ["lookup", "value"], "left_anti").withColumn("bin", F.pmod(F.xxhash64("value"), F.lit(BINS)))
    sizes = new.groupBy("lookup", "bin").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("lookup").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("lookup", "bin", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    used = known.groupBy("lookup").agg(F.max("code").alias("used"))
    place = F.row_number().over(Window.partitionBy("lookup", "bin").orderBy("value"))
    numbered = new.withColumn("place", place).join(offsets, ["lookup", "bin"]).join(used, "lookup", "left")
    code = F.coalesce("used", F.lit(0)) + F.col("offset") + F.col("place")
    return known.unionByName(numbered.select("lookup", "value", code.cast("int").alias("code")))


def encode(table: DataFrame, columns: tuple[str, ...], codes: DataFrame) -> DataFrame:
    """``table`` with the codes of ``columns`` in place of their text, null for null."""
    for column in columns:
        lookup = codes.where(F.col("lookup") == column).select(F.col("value").alias(column), F.col("code").alias("__code"))
        names = [F.col("__code").alias(c) if c == column else F.col(c) for c in table.columns]
        table = table.join(lookup, column, "left").select(*names)
    return table


def decode(table: DataFrame, columns: tuple[str, ...], codes: DataFrame) -> DataFrame:
    """The text back in place of the codes: undoes :func:`encode`."""
    return encode(table, columns, codes.select("lookup", F.col("code").alias("value"), F.col("value").alias("code")))


def normalise_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Write the lookups and the coded tables (``<table>_coded``); the codes in use.

    Returns ``lookup``, ``value``, ``code`` and ``uses``, counted in the coded tables as written. A code
    there that its lookup lacks raises an error. The lookups are written first, so a job that stops
    midway leaves coded tables whose codes all have a value.
    """
    known = spark.createDataFrame(FIXED_CODES, "lookup string, value string, code int")
    if table_exists(spark, namespace, CODES):
        known = read_table(spark, namespace, CODES)
    values = [_entries(tables[name], columns, "value").drop("uses") for name, columns in CATEGORIES.items()]
    codes = number_new_values(known, reduce(DataFrame.unionByName, values))
    replace_table(codes, namespace, CODES, Layout(cluster_by=("lookup",)))
    codes = read_table(spark, namespace, CODES)

    for column in (c for columns in CATEGORIES.values() for c in columns):
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{column} AS SELECT code, value FROM {namespace}.{CODES} WHERE lookup = '{column}'")
    save_tables({f"{name}_coded": encode(tables[name], columns, codes) for name, columns in CATEGORIES.items()}, namespace)
    uses = [_entries(read_table(spark, namespace, f"{name}_coded"), columns, "code") for name, columns in CATEGORIES.items()]
    found = reduce(DataFrame.unionByName, uses).join(codes, ["lookup", "code"], "left")
    missing = F.raise_error(F.concat(F.lit("no value for code "), F.col("code"), F.lit(" of "), F.col("lookup")))
    return found.select("lookup", F.when(F.col("value").isNull(), missing).otherwise(F.col("value")).alias("value"), "code", "uses")
