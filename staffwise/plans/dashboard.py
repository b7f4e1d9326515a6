"""Datasets behind the three dashboard tabs, and the department slicer.

Headline cards are one-row aggregates; breakdowns are ``dimension, total, pct``
tables (share of all rows, rounded to one decimal), ordered by ``total``
descending. All are small aggregates computed with partial (map-side)
aggregation, so hot categories never concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.rounding import cents, exact_ratio, percent
from staffwise.functions.vocabulary import count_where, is_active, is_attrited, is_successful

DEPT = "DepartmentType"


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row aggregates with disjoint columns into one row.

    Each part is padded with NULL columns for the others, the parts are stacked,
    and a final aggregate keeps the one non-NULL value of each column.
    """
    cols = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [
        p.select(*[(F.col(c) if c in p.columns else F.lit(None).cast(types[c])).alias(c) for c in cols])
        for p in parts
    ]
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def breakdown(df: DataFrame, dim: str, digits: int = 1) -> DataFrame:
    """``dim, total, pct``: rows per distinct value (NULL its own row) and share of all."""
    agg = df.groupBy(dim).agg(F.count(F.lit(1)).alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return agg.select(dim, "total", percent("total", grand, digits).alias("pct")).orderBy(
        F.col("total").desc(), F.col(dim).asc_nulls_first()
    )


def attrition_breakdown(emp: DataFrame, dim: str) -> DataFrame:
    """``dim, total, attrited, attrition_pct`` per distinct value."""
    agg = emp.groupBy(dim).agg(
        F.count(F.lit(1)).alias("total"), count_where(is_attrited()).alias("attrited")
    )
    return agg.select(
        dim, "total", "attrited", percent("attrited", "total", 1).alias("attrition_pct")
    ).orderBy(F.col("total").desc(), F.col(dim).asc_nulls_first())


SUBTOTAL_COLUMNS = (DEPT, "PayZone", "PerformanceScore", "EmployeeType")


def workforce_subtotals(emp: DataFrame) -> DataFrame:
    """Headcount, attrition and mean rating for every combination of four attributes, with all subtotals.

    ``grouped_by`` names the attributes that a row is split by; the others are null. Employees are
    counted per combination first, so only those few rows are repeated for the 16 groupings.
    """
    counts = emp.groupBy(*SUBTOTAL_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        count_where(is_attrited()).alias("gone"),
        F.sum("CurrentEmployeeRating").alias("rating"),
        F.count("CurrentEmployeeRating").alias("rated"),
    )
    used = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in SUBTOTAL_COLUMNS))
    sums = (F.sum(c).alias(c) for c in ("n", "gone", "rating", "rated"))
    return counts.cube(*SUBTOTAL_COLUMNS).agg(used.alias("grouped_by"), *sums).select(
        "grouped_by",
        *SUBTOTAL_COLUMNS,
        F.col("n").alias("headcount"),
        F.col("gone").alias("attrited"),
        percent("gone", "n", 1).alias("attrition_pct"),
        exact_ratio("rating", "rated", 2).alias("avg_rating"),
    )


def _workforce_cards(emp: DataFrame, eng: DataFrame) -> DataFrame:
    people = emp.agg(
        F.count(F.lit(1)).alias("total_employees"),
        count_where(is_active()).alias("active_employees"),
        count_where(is_attrited()).alias("_attr"),
    )
    surveys = eng.agg(
        F.sum("EngagementScore").alias("_esum"), F.count("EngagementScore").alias("_ecnt")
    )
    row = _one_row(people, surveys)
    return row.select(
        F.coalesce("total_employees", F.lit(0)).cast("bigint").alias("total_employees"),
        F.coalesce("active_employees", F.lit(0)).cast("bigint").alias("active_employees"),
        percent("_attr", "total_employees", 2).alias("attrition_rate_pct"),
        exact_ratio("_esum", "_ecnt", 2).alias("avg_engagement"),
    )


def workforce_kpis(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Total and active employees, attrition rate and mean engagement (all responses)."""
    return _workforce_cards(emp, eng)


def headcount_by_department(emp: DataFrame) -> DataFrame:
    return breakdown(emp, DEPT)


def headcount_by_employment_type(emp: DataFrame) -> DataFrame:
    return breakdown(emp, "EmployeeType")


def headcount_by_gender(emp: DataFrame) -> DataFrame:
    return breakdown(emp, "GenderCode")


def headcount_by_pay_zone(emp: DataFrame) -> DataFrame:
    return breakdown(emp, "PayZone")


def headcount_by_performance(emp: DataFrame) -> DataFrame:
    return breakdown(emp, "PerformanceScore")


def headcount_by_status(emp: DataFrame) -> DataFrame:
    return breakdown(emp, "EmployeeStatus")


def attrition_kpis(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Attrited count, attrition rate and mean satisfaction over all responses."""
    people = emp.agg(
        F.count(F.lit(1)).alias("_total"), count_where(is_attrited()).alias("attrited")
    )
    surveys = eng.agg(
        F.sum("SatisfactionScore").alias("_ssum"), F.count("SatisfactionScore").alias("_scnt")
    )
    row = _one_row(people, surveys)
    return row.select(
        F.coalesce("attrited", F.lit(0)).cast("bigint").alias("attrited"),
        percent("attrited", "_total", 2).alias("attrition_rate_pct"),
        exact_ratio("_ssum", "_scnt", 2).alias("avg_satisfaction"),
    )


def attrition_by_gender(emp: DataFrame) -> DataFrame:
    return attrition_breakdown(emp, "GenderCode")


def attrition_by_pay_zone(emp: DataFrame) -> DataFrame:
    return attrition_breakdown(emp, "PayZone")


def training_recruitment_kpis(trn: DataFrame, rec: DataFrame) -> DataFrame:
    """Total training spend, training success rate and offer rate."""
    sessions = trn.agg(
        F.sum("TrainingCost").alias("_cost"),
        F.count(F.lit(1)).alias("_sessions"),
        count_where(is_successful()).alias("_succ"),
    )
    applicants = rec.agg(
        F.count(F.lit(1)).alias("_applicants"),
        count_where(F.col("Status") == "Offered").alias("_offers"),
    )
    row = _one_row(sessions, applicants)
    return row.select(
        exact_ratio(cents("_cost"), F.lit(100), 2).alias("total_training_cost"),
        percent("_succ", "_sessions", 2).alias("training_success_pct"),
        percent("_offers", "_applicants", 2).alias("offer_rate_pct"),
    )


def training_outcomes(trn: DataFrame) -> DataFrame:
    """Sessions, share and spend per training outcome."""
    agg = trn.groupBy("TrainingOutcome").agg(
        F.count(F.lit(1)).alias("total"), F.sum("TrainingCost").alias("_cost")
    )
    grand = F.sum("total").over(Window.partitionBy())
    return agg.select(
        "TrainingOutcome",
        "total",
        percent("total", grand, 1).alias("pct"),
        exact_ratio(cents("_cost"), F.lit(100), 2).alias("total_cost"),
    ).orderBy(F.col("total").desc(), F.col("TrainingOutcome").asc_nulls_first())


def training_type_split(trn: DataFrame) -> DataFrame:
    return breakdown(trn, "TrainingType")


def top_training_programs(trn: DataFrame, n: int | None = None) -> DataFrame:
    """Programs by number of sessions, with share and rank (ties share a rank).

    The rank window runs over the per-program table, one row per program.
    """
    agg = trn.groupBy("TrainingProgramName").agg(F.count(F.lit(1)).alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(F.col("total").desc()))
    out = agg.select(
        "TrainingProgramName",
        "total",
        percent("total", grand, 1).alias("pct"),
        rank.cast("bigint").alias("program_rank"),
    )
    out = out.orderBy("program_rank", F.col("TrainingProgramName").asc_nulls_first())
    return out.limit(n) if n is not None else out


def recruitment_pipeline(rec: DataFrame) -> DataFrame:
    """Count and share of applicants per hiring stage."""
    return breakdown(rec, "Status")


def slice_by_department(
    tables: dict[str, DataFrame], departments: Iterable[str]
) -> dict[str, DataFrame]:
    """Restrict the clean tables to chosen departments, as the dashboard slicer does.

    Employees are filtered on ``DepartmentType``; survey and training rows are
    kept when their employee is kept (a semi join); applicants have no
    department and pass through.
    """
    depts = list(departments)
    out = dict(tables)
    emp = tables["employees"].where(F.col(DEPT).isin(*depts))
    out["employees"] = emp
    ids = emp.select(F.col("EmpID").alias("EmployeeID"))
    for child in ("engagement", "training"):
        if child in tables:
            out[child] = tables[child].join(ids, "EmployeeID", "left_semi")
    return out


def department_slice_kpis(
    emp: DataFrame, eng: DataFrame, departments: Iterable[str] = ("Production", "Sales")
) -> DataFrame:
    """Workforce headline cards for the chosen departments only."""
    sliced = slice_by_department({"employees": emp, "engagement": eng}, departments)
    return _workforce_cards(sliced["employees"], sliced["engagement"])
