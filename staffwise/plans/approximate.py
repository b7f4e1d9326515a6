"""One-pass approximate statistics for very large HR histories.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) aggregate map-side and merge in a single shuffle of small states, so
their cost does not grow with skew or with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.vocabulary import perf_order

DEPT = "DepartmentType"

# Quantile accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_salary_quartiles(rec: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of desired salary, one row."""
    q = F.percentile_approx(F.col("DesiredSalary").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return rec.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def approx_training_cost_percentiles(
    emp: DataFrame, trn: DataFrame
) -> DataFrame:
    """Median and 90th-percentile session cost per department.

    Sessions are first counted per employee and cost, so an employee with a large share of
    them brings one row per price to the join; the percentiles then come from the table of
    distinct costs per department.
    """
    paid = trn.where(F.col("TrainingCost").isNotNull()).groupBy("EmployeeID", "TrainingCost").agg(F.count(F.lit(1)).alias("n"))
    staff = emp.select(F.col("EmpID").alias("EmployeeID"), DEPT)
    costs = paid.join(staff, "EmployeeID").groupBy(DEPT, "TrainingCost").agg(F.sum("n").alias("n"))
    department = Window.partitionBy(DEPT)
    costs = costs.withColumn("upto", F.sum("n").over(department.orderBy("TrainingCost")))
    costs = costs.withColumn("total", F.sum("n").over(department))
    cut = lambda share: F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("TrainingCost"))).cast("double")
    return (
        costs.groupBy(DEPT)
        .agg(F.sum("n").cast("bigint").alias("sessions"), cut(0.5).alias("p50"), cut(0.9).alias("p90"))
        .orderBy(F.col(DEPT).asc_nulls_first())
    )


def approx_respondents_by_performance(
    emp: DataFrame, eng: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Exact response count and sketched distinct respondents per performance tier."""
    paired = eng.select(F.col("EmployeeID").alias("EmpID")).join(
        emp.select("EmpID", "PerformanceScore"), "EmpID", "inner"
    )
    agg = paired.groupBy("PerformanceScore").agg(
        F.count(F.lit(1)).alias("responses"),
        F.approx_count_distinct("EmpID", rsd).cast("bigint").alias("approx_employees"),
    )
    return agg.orderBy(perf_order().asc_nulls_first(), F.col("PerformanceScore").asc_nulls_first())
