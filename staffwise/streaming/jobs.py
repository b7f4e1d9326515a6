"""The streaming jobs: continuous survey ingest, monthly training spend and
department attrition, each kept correct across restarts by its checkpoint.

Every job takes the landing folder, an output folder and a checkpoint folder.
Started again with the same output and checkpoint after a stop, a job resumes
after its last committed batch: no file is read twice and no row is written
twice. With ``once`` the job takes in every file present and stops (the batch
style of scheduling); without it the job keeps running and the caller owns the
returned query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import first_of_month, parse_day_month_abbrev
from staffwise.functions.vocabulary import EMPLOYEE_STATUSES, count_where, is_successful
from staffwise.operators.cleaning import canonical_spellings, fold_to_domain
from staffwise.plans.clean import EXPORT_KEYS, engagement_columns, training_columns
from staffwise.plans.reports import attrition_counts, attrition_rates
from staffwise.streaming.files import (
    append_to_files,
    distinct_raw_rows,
    latest_snapshot,
    read_export_stream,
    run_to_end,
    write_snapshots,
)

DEPT = "DepartmentType"


def survey_stream_ingest(
    spark: SparkSession, landing: str, output: str, checkpoint: str, once: bool = True
):
    """Append each new distinct survey response, cleaned, to the engagement files.

    Returns the clean engagement table as written so far (with ``once``) or the
    running query.
    """
    rows = distinct_raw_rows(read_export_stream(spark, landing, "engagement"))
    query = append_to_files(engagement_columns(rows), output, checkpoint, once)
    if not once:
        return query
    run_to_end(query)
    return spark.read.parquet(output)


def monthly_training_totals(sessions: DataFrame) -> DataFrame:
    """``month, sessions, successful, total_cost`` over clean training sessions."""
    return sessions.groupBy(first_of_month("TrainingDate").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count_where(is_successful()).alias("successful"),
        F.sum("TrainingCost").cast("decimal(20,2)").alias("total_cost"),
    )


def training_spend_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, once: bool = True
):
    """Keep training sessions, spend and successes per month up to date."""
    rows = distinct_raw_rows(read_export_stream(spark, landing, "training"))
    query = write_snapshots(monthly_training_totals(training_columns(rows)), output, checkpoint, once)
    if not once:
        return query
    run_to_end(query)
    return latest_snapshot(spark, output).orderBy(F.col("month").asc_nulls_first())


def _department_spelling_counts(raw_rows: DataFrame) -> DataFrame:
    """Attrition counts per trimmed raw department spelling of distinct employee rows.

    Spellings are kept apart here because the canonical spelling of a department
    depends on how many rows each spelling has over all input; the counts are
    additive, so folding them after the stream gives the batch answer.
    """
    status = fold_to_domain("employee_status", EMPLOYEE_STATUSES).alias("EmployeeStatus")
    typed = raw_rows.select(F.trim(F.col("department_type")).alias("raw_value"), status)
    return attrition_counts(typed.groupBy("raw_value"))


def fold_department_counts(counts: DataFrame) -> DataFrame:
    """Sum per-spelling counts into their canonical department and compute the rates."""
    spellings = canonical_spellings(
        counts.where(F.col("raw_value").isNotNull()).select(
            "raw_value", F.col("total_employees").alias("rows")
        )
    ).select("raw_value", "canonical")
    folded = counts.join(spellings, counts["raw_value"].eqNullSafe(spellings["raw_value"]), "left")
    summed = folded.groupBy(F.col("canonical").alias(DEPT)).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_employees", "vol_left", "cause_left", "total_attrited")]
    )
    return attrition_rates(summed)


def attrition_stream_by_department(
    spark: SparkSession, landing: str, output: str, checkpoint: str, once: bool = True
):
    """Keep department attrition counts up to date as employee exports arrive.

    Every batch publishes the counts and rates per department, spellings folded.
    """
    rows = distinct_raw_rows(read_export_stream(spark, landing, "employees"), EXPORT_KEYS["employees"])
    query = write_snapshots(_department_spelling_counts(rows), output, checkpoint, once, fold_department_counts)
    if not once:
        return query
    run_to_end(query)
    return latest_snapshot(spark, output)
