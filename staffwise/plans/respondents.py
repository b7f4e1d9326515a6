"""Distinct survey respondents over any range of months, from one small stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import first_of_month, parse_day_month_year
from staffwise.sources.tables import read_table, replace_table, table_exists

#: The sketch has 2^14 registers: some 16 KB a month and a standard error of 0.8 %.
PRECISION = 14


def monthly_respondents(engagement: DataFrame) -> DataFrame:
    """``month``, ``responses`` and a mergeable ``sketch`` of who answered; undated responses are left out."""
    dated = engagement.select("EmployeeID", first_of_month(parse_day_month_year("SurveyDate")).alias("month")).where("month is not null")
    return dated.groupBy("month").agg(F.count("*").alias("responses"), F.hll_sketch_agg("EmployeeID", PRECISION).alias("sketch"))


def record_months(spark: SparkSession, engagement: DataFrame, namespace: str) -> DataFrame:
    """Store the summaries of the months that ``engagement`` covers, in place of any they had.

    Only these responses are read, never those of other months, and recording a month again changes nothing.
    """
    new = monthly_respondents(engagement)
    if table_exists(spark, namespace, "monthly_respondents"):
        stored = read_table(spark, namespace, "monthly_respondents")
        new = new.unionByName(stored.join(new.select("month"), "month", "left_anti"))
    replace_table(new, namespace, "monthly_respondents")
    return read_table(spark, namespace, "monthly_respondents")


def respondents_by_period(months: DataFrame) -> DataFrame:
    """Responses and distinct respondents of every range of months, from the summaries alone.

    A range grows month by month from its first one, and the sketches are merged along. The result has
    a row per pair of calendar months, so its size doesn't depend on the number of responses.
    """
    first = months.agg(F.min("month")).first()[0]
    since = F.explode(F.sequence(F.lit(first), "month", F.expr("interval 1 month")))
    ranges = months.withColumn("from_month", since).join(months.select(F.col("month").alias("from_month")), "from_month", "left_semi")
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select(
        "from_month",
        F.col("month").alias("to_month"),
        F.sum("responses").over(so_far).alias("responses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_respondents"),
    )
