"""Why and when people leave: attrition drivers, retention curves, pay, engagement and ratings.

All functions take clean tables; ``payroll`` and ``reviews`` are taken as exported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffwise.functions.dates import completed_years, parse_day_month_abbrev, parse_day_month_year
from staffwise.functions.rounding import cents, exact_mean, percent
from staffwise.functions.vocabulary import count_where, is_attrited, is_successful
from staffwise.operators.intervals import join_within_days
from staffwise.sources.raw import parts_for

DRIVERS = ("DepartmentType", "PayZone", "PerformanceScore", "EmployeeType", "GenderCode", "CurrentEmployeeRating")
DIMENSIONS = ("DepartmentType", "EmployeeType", "GenderCode", "PayZone", "PerformanceScore", "EmployeeStatus")


def _per_category(df: DataFrame, columns: tuple[str, ...], name: str, **sums: Column) -> DataFrame:
    """Sums per value of each column: ``name`` (the column), ``category`` and one column per sum.

    Rows are first summed per combination of values, so only those few are repeated per column.
    """
    combined = df.groupBy(*columns).agg(*(F.sum(c).alias(k) for k, c in sums.items()))
    pairs = F.array(*(F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("category")) for c in columns))
    rows = combined.select(F.inline(pairs), *sums)
    return rows.groupBy(name, "category").agg(*(F.sum(k).alias(k) for k in sums))


def attrition_drivers(employees: DataFrame) -> DataFrame:
    """How strongly each attribute goes with leaving: chi-square and Cramer's V.

    A missing value is a category of its own. Both measures are null for an attribute with one
    category, and when nobody or everybody left.
    """
    table = _per_category(employees, DRIVERS, "factor", n=F.lit(1), gone=is_attrited().cast("int"))
    totals = table.groupBy("factor").agg(F.sum("n").alias("all"), F.sum("gone").alias("all_gone"), F.count("*").alias("categories"))
    expected = F.col("n") * F.col("all_gone") / F.col("all")
    expected_stay = F.col("n") - expected
    off = F.col("gone") - expected  # those who stayed are off by as much, the other way
    usable = (F.col("categories") > 1) & (F.col("all_gone") > 0) & (F.col("all_gone") < F.col("all"))
    cells = table.join(totals, "factor").withColumn("part", F.when(usable, off * off / expected + off * off / expected_stay))
    out = cells.groupBy("factor", "categories", "all").agg(F.sum("part").alias("chi_square"))
    return out.select("factor", "categories", "chi_square", F.sqrt(F.col("chi_square") / F.col("all")).alias("cramers_v"))


def declining_engagement(employees: DataFrame, engagement: DataFrame) -> DataFrame:
    """Active high performers of the lowest pay zone who answer worse than in earlier surveys."""
    good = employees.where(
        "EmployeeStatus = 'Active' and PayZone = 'Zone A' and CurrentEmployeeRating >= 4"
        " and PerformanceScore in ('Exceeds', 'Fully Meets')"
    )
    answers = engagement.select("EmployeeID", parse_day_month_year("SurveyDate").alias("day"), "EngagementScore")
    days = answers.where("day is not null and EngagementScore is not null").groupBy("EmployeeID", "day")
    days = days.agg(F.sum("EngagementScore").alias("total"), F.count("*").alias("n"))
    last = F.max(F.struct("day", "total", "n")).alias("last")
    people = days.groupBy("EmployeeID").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), last)
    people = people.where("n > last.n").select(
        F.col("EmployeeID").alias("EmpID"),
        F.col("last.day").alias("last_survey"),
        F.try_divide(F.col("total") - F.col("last.total"), F.col("n") - F.col("last.n")).alias("earlier_engagement"),
        (F.col("last.total") / F.col("last.n")).alias("latest_engagement"),
    )
    found = good.select("EmpID", "DepartmentType").join(people.where("latest_engagement < earlier_engagement"), "EmpID")
    return found.withColumn("decline", F.col("earlier_engagement") - F.col("latest_engagement"))


def pay_to_performance(employees: DataFrame, payroll: DataFrame) -> DataFrame:
    """Pay, and pay per rating point of leavers and stayers, by department and tier."""
    pay = payroll.select(F.col("employee_id").alias("EmpID"), "annual_salary").dropDuplicates(["EmpID"])
    point = F.try_divide("annual_salary", F.col("CurrentEmployeeRating").cast("double"))
    rows = employees.join(pay, "EmpID", "left").withColumn("point", point)
    return rows.groupBy("DepartmentType", "PerformanceScore").agg(
        F.count("*").alias("employees"),
        F.avg("annual_salary").alias("avg_salary"),
        F.avg("point").alias("pay_per_point"),
        F.avg(F.when(is_attrited(), F.col("point"))).alias("leaver_pay_per_point"),
        F.avg(F.when(~is_attrited(), F.col("point"))).alias("stayer_pay_per_point"),
    )


def rating_change_after_training(training: DataFrame, reviews: DataFrame, parts: int | None = None) -> DataFrame:
    """The rating before and after each session, from the nearest review days on either side.

    Sessions and reviews are reduced to one row per employee and day before they are put in
    order, so an employee with very many sessions is no longer than the calendar. Every step deals its
    rows into ``parts``, by default as :func:`parts_for` has it, which bounds the memory of a task.
    """
    parts = parts or parts_for(training, reviews)
    rated = reviews.repartition(parts, *reviews.columns).distinct().select(
        F.col("employee_id").alias("EmployeeID"),
        parse_day_month_abbrev(F.trim("review_date"), year_digits=(2,)).alias("TrainingDate"),
        "rating",
    )
    sessions = training.select("EmployeeID", "TrainingDate", F.lit(None).cast("bigint").alias("rating"))
    # Sessions without a date may stay: they have no rating and find no partner in the join.
    days = rated.where("rating is not null and TrainingDate is not null").unionByName(sessions)
    days = days.repartition(parts, "EmployeeID", "TrainingDate").groupBy("EmployeeID", "TrainingDate").agg(F.avg("rating").alias("rating"))
    order = "over (partition by EmployeeID order by TrainingDate)"
    near = days.repartition(parts, "EmployeeID").select(
        "EmployeeID",
        "TrainingDate",
        F.expr(f"lag(rating) ignore nulls {order}").alias("rating_before"),
        F.expr(f"lead(rating) ignore nulls {order}").alias("rating_after"),
    )
    rows = training.select("EmployeeID", "TrainingDate", "TrainingProgramName", "TrainingOutcome")
    rows = rows.repartition(parts, "EmployeeID", "TrainingDate").join(near, ["EmployeeID", "TrainingDate"], "left")
    return rows.withColumn("rating_change", F.col("rating_after") - F.col("rating_before"))


def engagement_after_training(training: DataFrame, engagement: DataFrame, days: int = 30) -> DataFrame:
    """Mean engagement in the days before and after a session, per program.

    Sessions and answers are counted per employee and day before they meet, and the counts are
    multiplied, so an employee with very many sessions makes few pairs. The day itself is neither
    before nor after.
    """
    # The sessions are used twice: on their own and with the answers near them. Both times they are the same rows,
    # those without a date or an employee included, so Spark works them out once.
    held = training.groupBy("EmployeeID", "TrainingDate", "TrainingProgramName").agg(F.count("*").alias("sessions"))
    answers = engagement.where("EngagementScore is not null").groupBy("EmployeeID", parse_day_month_year("SurveyDate").alias("day"))
    answers = answers.agg(F.count("*").alias("n"), F.sum("EngagementScore").alias("score"))
    pairs = join_within_days(held, answers.where("day is not null"), "EmployeeID", "TrainingDate", "day", days, "left")
    sums = {}
    for side, there in (("before", F.col("day") < F.col("TrainingDate")), ("after", F.col("day") > F.col("TrainingDate"))):
        for name in ("n", "score"):
            sums[f"{name}_{side}"] = F.when(there, F.col(name) * F.col("sessions")).otherwise(0)
    zero = F.lit(0).cast("bigint")
    dated = F.when(F.col("TrainingDate").isNotNull(), F.col("sessions")).otherwise(0)
    rows = held.select("TrainingProgramName", dated.alias("sessions"), *(zero.alias(c) for c in sums)).unionByName(
        pairs.select("TrainingProgramName", zero.alias("sessions"), *(v.alias(c) for c, v in sums.items()))
    )
    totals = rows.groupBy("TrainingProgramName").agg(*(F.sum(c).alias(c) for c in ("sessions", *sums)))
    return totals.where("sessions > 0").select(
        "TrainingProgramName",
        "sessions",
        F.col("n_before").alias("responses_before"),
        F.try_divide("score_before", "n_before").alias("engagement_before"),
        F.col("n_after").alias("responses_after"),
        F.try_divide("score_after", "n_after").alias("engagement_after"),
    ).withColumn("engagement_change", F.col("engagement_after") - F.col("engagement_before"))


def retention_curve(employees: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Share of hires still employed after each year of service, per department.

    Current staff count as long as they have served and then leave the base, not the company.
    """
    day = F.lit(as_of)
    gone = is_attrited() & F.coalesce(F.col("ExitDate") < day, F.lit(True))
    rows = employees.where(F.col("StartDate") < day).withColumn("gone", gone)
    rows = rows.where(~F.col("gone") | F.coalesce(F.col("ExitDate") >= F.col("StartDate"), F.lit(False)))
    rows = rows.withColumn("service_year", completed_years("StartDate", F.when(F.col("gone"), F.col("ExitDate")).otherwise(day)))
    served = rows.groupBy("DepartmentType", "service_year").agg(F.count("*").alias("n"), count_where(F.col("gone")).alias("left_count"))
    years = served.groupBy("DepartmentType").agg(F.max("service_year").alias("top"))
    years = years.select("DepartmentType", F.explode(F.sequence(F.lit(0).cast("bigint"), "top")).alias("service_year"))
    none = F.lit(0).cast("bigint")
    served = served.unionByName(years.withColumns({"n": none, "left_count": none}))
    served = served.groupBy("DepartmentType", "service_year").agg(F.sum("n").alias("n"), F.sum("left_count").alias("left_count"))
    # A department has one row per year of service here, some dozens at most.
    onward = W.partitionBy("DepartmentType").orderBy(F.desc("service_year")).rowsBetween(W.unboundedPreceding, 0)
    so_far = W.partitionBy("DepartmentType").orderBy("service_year").rowsBetween(W.unboundedPreceding, 0)
    curve = served.withColumn("at_risk", F.sum("n").over(onward))
    kept = F.product(1 - F.col("left_count") / F.col("at_risk")).over(so_far)
    return curve.select("DepartmentType", "service_year", "at_risk", "left_count", (100 * kept).alias("retained_pct"))


def department_dashboard(
    employees: DataFrame, engagement: DataFrame, training: DataFrame, departments: tuple[str, ...]
) -> DataFrame:
    """Headcount, attrition, survey and training figures per category, for chosen departments.

    Answers and sessions are summed per employee before they meet the employee, so nobody counts twice.
    """
    surveys = engagement.groupBy(F.col("EmployeeID").alias("EmpID")).agg(
        F.sum("EngagementScore").alias("engaged"), F.count("EngagementScore").alias("engaged_n"),
        F.sum("SatisfactionScore").alias("satisfied"), F.count("SatisfactionScore").alias("satisfied_n"),
    )
    sessions = training.groupBy(F.col("EmployeeID").alias("EmpID")).agg(
        F.count("*").alias("trainings"), count_where(is_successful()).alias("passed"), F.sum(cents("TrainingCost")).alias("cost"),
    )
    chosen = employees.where(F.col("DepartmentType").isin(*departments))
    people = chosen.join(surveys, "EmpID", "left").join(sessions, "EmpID", "left")
    sums = ("engaged", "engaged_n", "satisfied", "satisfied_n", "trainings", "passed", "cost")
    table = _per_category(
        people, DIMENSIONS, "dimension", total=F.lit(1), gone=is_attrited().cast("int"), **{c: F.col(c) for c in sums}
    )
    everyone = table.groupBy("dimension").agg(F.sum("total").alias("everyone"))
    return table.join(everyone, "dimension").select(
        "dimension",
        "category",
        "total",
        percent("total", "everyone", 1).alias("pct"),
        percent("gone", "total", 1).alias("attrition_pct"),
        exact_mean("engaged", "engaged_n", 2).alias("avg_engagement"),
        exact_mean("satisfied", "satisfied_n", 2).alias("avg_satisfaction"),
        F.coalesce("trainings", F.lit(0)).cast("bigint").alias("trainings"),
        percent("passed", "trainings", 1).alias("success_rate_pct"),
        (F.col("cost").cast("double") / 100).alias("training_cost"),
    )
