"""Stored tables that are kept current from what changed, instead of being computed again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.rounding import cents, exact_ratio, percent
from staffwise.functions.vocabulary import count_where, is_attrited
from staffwise.operators.intervals import valid_on
from staffwise.plans.reports import DEPT, RATING, survey_totals, training_totals
from staffwise.sources.tables import read_table, replace_table, table_exists

# --- department totals -----------------------------------------------------


def department_totals(emp: DataFrame, eng: DataFrame, trn: DataFrame) -> DataFrame:
    """Sums and counts per department that can be added up and subtracted; all its figures follow from them."""
    people = emp.select("EmpID", DEPT, RATING, is_attrited().alias("gone"))
    people = people.join(survey_totals(eng), "EmpID", "left").join(training_totals(trn), "EmpID", "left")
    kept = ("eng_sum", "eng_cnt", "sat_sum", "sat_cnt", "successful", "graded")
    return people.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("headcount"),
        count_where(F.col("gone")).alias("attrited"),
        F.coalesce(F.sum(RATING), F.lit(0)).alias("rating_sum"),
        F.count(RATING).alias("rated"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in kept),
        F.coalesce(F.sum(cents("cost_sum")), F.lit(0)).cast("decimal(38,0)").alias("cost"),
        F.coalesce(F.sum("cost_cnt"), F.lit(0)).alias("priced"),
    )


def store_department_totals(totals: DataFrame, namespace: str, batch: str) -> None:
    """Store totals as the table ``department_totals``, with the name of the last batch they include."""
    replace_table(totals.withColumns({"previous_headcount": F.lit(0).cast("bigint"), "batch": F.lit(batch)}), namespace, "department_totals")


def update_department_totals(
    spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame], changed: DataFrame, namespace: str, batch: str
) -> DataFrame:
    """Bring the stored totals up to date and return them.

    ``before`` and ``after`` are the tables ``employees``, ``engagement`` and ``training`` as they were
    and as they are; ``changed`` lists the ``EmpID`` of everyone with a changed row in any of them. What
    these employees added to their departments is subtracted, and what they add now is added, answers
    and sessions included; nobody else's rows are read into the sums. The table is replaced in one step
    and names the batch it includes, so a stop midway leaves the old totals, and a batch that is applied
    again changes nothing.
    """
    stored = read_table(spark, namespace, "department_totals")
    last = stored.select("batch").first()
    if last and last["batch"] == batch:
        return stored
    ids = changed.select("EmpID").distinct()

    def share(tables: dict[str, DataFrame]) -> DataFrame:
        children = (tables[t].join(ids, F.col("EmployeeID") == F.col("EmpID"), "left_semi") for t in ("engagement", "training"))
        return department_totals(tables["employees"].join(ids, "EmpID", "left_semi"), *children)

    columns = [c for c in stored.columns if c not in (DEPT, "previous_headcount", "batch")]
    none = F.lit(0).cast("bigint").alias("previous_headcount")
    parts = [
        stored.select(DEPT, *columns, F.col("headcount").alias("previous_headcount")),
        share(after).select(DEPT, *columns, none),
        share(before).select(DEPT, *((-F.col(c)).alias(c) for c in columns), none),
    ]
    sums = [F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in (*columns, "previous_headcount")]
    updated = reduce(DataFrame.unionByName, parts).groupBy(DEPT).agg(*sums).withColumn("batch", F.lit(batch))
    replace_table(updated, namespace, "department_totals")
    return read_table(spark, namespace, "department_totals")


def department_summary(totals: DataFrame) -> DataFrame:
    """The figures of every named department that has employees, from its totals."""
    return totals.where(F.col(DEPT).isNotNull() & (F.col("headcount") > 0)).select(
        DEPT,
        F.col("previous_headcount").alias("old_headcount"),
        "headcount",
        exact_ratio("rating_sum", "rated", 2).alias("avg_rating"),
        exact_ratio("eng_sum", "eng_cnt", 2).alias("avg_engagement"),
        exact_ratio("sat_sum", "sat_cnt", 2).alias("avg_satisfaction"),
        percent("successful", "graded", 1).alias("training_success_pct"),
        F.when(F.col("priced") > 0, exact_ratio("cost", F.lit(100), 0)).alias("total_training_cost"),
        percent("attrited", "headcount", 1).alias("attrition_pct"),
    )


# --- employee history ------------------------------------------------------

TRACKED = ("EmployeeStatus", "ExitDate", RATING)


def record_employee_export(spark: SparkSession, export: DataFrame, day: dt.date, namespace: str) -> DataFrame:
    """Take the clean employee export of a day into the table ``employee_history``; return the history.

    A version lasts as long as an employee stands in every export with the same status, exit date and
    rating; it is valid from the day of its first export until that of the first one after it. Exports
    come one after another, and the latest one can be taken in again without effect. An earlier one is
    refused. The table is replaced in one step.
    """
    columns = ["EmpID", DEPT, *TRACKED]
    when = F.lit(day)
    if not table_exists(spark, namespace, "employee_history"):
        first = export.select(*columns, when.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        replace_table(first, namespace, "employee_history")
        return read_table(spark, namespace, "employee_history")
    history = read_table(spark, namespace, "employee_history")
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest and latest > day:
        raise ValueError(f"an export of {latest} is already recorded, {day} comes too late")
    now = F.struct(*columns)
    both = export.select("EmpID", now.alias("new")).join(
        history.where("valid_to is null").select("EmpID", now.alias("old"), "valid_from"), "EmpID", "full"
    )
    same = F.lit(True)
    for c in TRACKED:
        same &= F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    same &= F.col("new").isNotNull() & F.col("old").isNotNull()
    version = "struct<row: struct<{}>, valid_from: date, valid_to: date>".format(
        ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in history.select(columns).schema)
    )

    def entry(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.alias("valid_from"), end.cast("date").alias("valid_to")).cast(version)

    kept = F.when(F.col("old").isNotNull(), entry("old", F.col("valid_from"), F.when(~same, when)))
    opened = F.when(F.col("new").isNotNull() & ~same, entry("new", when, F.lit(None)))
    versions = both.select(F.explode(F.array_compact(F.array(kept, opened))).alias("v")).select("v.row.*", "v.valid_from", "v.valid_to")
    # A version opened and closed on one day comes from a corrected export of that day.
    versions = versions.where("valid_to is null or valid_from < valid_to")
    replace_table(versions.unionByName(history.where("valid_to is not null")), namespace, "employee_history")
    return read_table(spark, namespace, "employee_history")


def employees_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The employees as the export that was current on a day had them."""
    return history.where(valid_on(history, F.lit(day))).drop("valid_from", "valid_to")


def with_employee_version(records: DataFrame, history: DataFrame, day: str, key: str = "EmployeeID") -> DataFrame:
    """Dated records with the employee's version of their day; without one, its columns are null."""
    versions = history.withColumnRenamed("EmpID", "_id")
    return records.join(versions, (records[key] == versions["_id"]) & valid_on(versions, records[day]), "left").drop("_id")
