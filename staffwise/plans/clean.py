"""Cleaning jobs: raw exports to the four typed, clean tables.

Each job drops repeated raw rows (see :func:`distinct_rows`), trims text, folds
category spellings, parses text dates and projects the declared clean schema. Dates that do not parse
become NULL and the row is kept; the parse audit counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_day_month_abbrev, parse_day_month_year
from staffwise.functions.vocabulary import EMPLOYEE_STATUSES, TRAINING_OUTCOMES, TRAINING_TYPES
from staffwise.operators.cleaning import (
    canonical_spellings,
    fold_by_frequency,
    fold_to_domain,
    rename_columns,
    spelling_frequencies,
    trim_strings,
)

EMPLOYEE_COLUMNS = {
    "emp_id": "EmpID",
    "first_name": "FirstName",
    "last_name": "LastName",
    "start_date": "StartDate",
    "exit_date": "ExitDate",
    "title": "Title",
    "employee_status": "EmployeeStatus",
    "employee_type": "EmployeeType",
    "pay_zone": "PayZone",
    "department_type": "DepartmentType",
    "dob": "DOB",
    "gender_code": "GenderCode",
    "performance_score": "PerformanceScore",
    "current_employee_rating": "CurrentEmployeeRating",
}

ENGAGEMENT_COLUMNS = {
    "employee_id": "EmployeeID",
    "survey_date": "SurveyDate",
    "engagement_score": "EngagementScore",
    "satisfaction_score": "SatisfactionScore",
    "work_life_balance_score": "WorkLifeBalanceScore",
}

TRAINING_COLUMNS = {
    "employee_id": "EmployeeID",
    "training_date": "TrainingDate",
    "training_program_name": "TrainingProgramName",
    "training_type": "TrainingType",
    "training_outcome": "TrainingOutcome",
    "training_duration_days": "TrainingDurationDays",
    "training_cost": "TrainingCost",
}

RECRUITMENT_COLUMNS = {
    "applicant_id": "ApplicantID",
    "application_date": "ApplicationDate",
    "first_name": "FirstName",
    "last_name": "LastName",
    "date_of_birth": "DateOfBirth",
    "phone_number": "PhoneNumber",
    "zip_code": "ZipCode",
    "education_level": "EducationLevel",
    "years_of_experience": "YearsOfExperience",
    "desired_salary": "DesiredSalary",
    "job_title": "JobTitle",
    "status": "Status",
}

# Exports whose rows are copies of each other whenever their key is equal. They
# are de-duplicated on the key alone, so a job reads only the columns it uses and
# the de-duplication shuffles on the key; other exports drop whole repeated rows.
EXPORT_KEYS = {"employees": "emp_id", "recruitment": "applicant_id"}
# A split of a compressed export has up to some ten million rows.
PARTS_PER_SPLIT = 8


def distinct_rows(raw: DataFrame, table: str) -> DataFrame:
    """``raw`` with repeated rows dropped (on the key for keyed exports).

    Whole rows of a large export are dealt into more parts the more splits it is read in. With the
    session's fixed number of parts, a task would have to remember ever more rows.
    """
    key = EXPORT_KEYS.get(table)
    if key:
        return raw.dropDuplicates([key])
    parts = PARTS_PER_SPLIT * raw.rdd.getNumPartitions()
    if parts > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        raw = raw.repartition(parts, *raw.columns)
    return raw.distinct()


# Which clean date column comes from which parser, per table.
DATE_COLUMNS = {
    "employees": ("StartDate", "ExitDate", "DOB"),
    "training": ("TrainingDate",),
    "recruitment": ("ApplicationDate", "DateOfBirth"),
}


def department_spellings(raw_employees: DataFrame) -> DataFrame:
    """``raw_value, canonical, rows`` for every trimmed department spelling.

    Counted over distinct raw rows; variants (equal ignoring case, accents and
    trailing spaces) map to the spelling held by most rows, ties to the lowest in
    binary order.
    """
    rows = distinct_rows(raw_employees, "employees")
    return canonical_spellings(spelling_frequencies(rows, "department_type"))


def clean_employees(raw: DataFrame, keep_raw_exit: bool = False) -> DataFrame:
    """The clean employee table from the raw employee export.

    With ``keep_raw_exit`` a trailing ``raw_exit_date`` column keeps the trimmed
    exit text, so validation can tell a blank exit date from an unparseable one.
    """
    rows = distinct_rows(raw, "employees")
    mapping = canonical_spellings(spelling_frequencies(rows, "department_type"))
    df = trim_strings(rows)
    df = rename_columns(df, EMPLOYEE_COLUMNS)
    df = fold_by_frequency(df, "DepartmentType", mapping)
    extra = [F.col("ExitDate").alias("raw_exit_date")] if keep_raw_exit else []
    return df.select(
        F.col("EmpID").cast("bigint").alias("EmpID"),
        "FirstName",
        "LastName",
        parse_day_month_abbrev("StartDate").alias("StartDate"),
        parse_day_month_abbrev(F.nullif(F.col("ExitDate"), F.lit(""))).alias("ExitDate"),
        "Title",
        fold_to_domain("EmployeeStatus", EMPLOYEE_STATUSES).alias("EmployeeStatus"),
        "EmployeeType",
        "PayZone",
        "DepartmentType",
        parse_day_month_year("DOB").alias("DOB"),
        "GenderCode",
        "PerformanceScore",
        F.col("CurrentEmployeeRating").try_cast("int").alias("CurrentEmployeeRating"),
        *extra,
    )


def clean_engagement(raw: DataFrame) -> DataFrame:
    """The clean survey table; ``SurveyDate`` stays trimmed text."""
    return engagement_columns(distinct_rows(raw, "engagement"))


def engagement_columns(rows: DataFrame) -> DataFrame:
    """Rename and type already de-duplicated raw survey rows (a per-row projection)."""
    df = rename_columns(rows, ENGAGEMENT_COLUMNS)
    return df.select(
        F.col("EmployeeID").cast("bigint").alias("EmployeeID"),
        F.trim(F.col("SurveyDate")).alias("SurveyDate"),
        F.col("EngagementScore").try_cast("int").alias("EngagementScore"),
        F.col("SatisfactionScore").try_cast("int").alias("SatisfactionScore"),
        F.col("WorkLifeBalanceScore").try_cast("int").alias("WorkLifeBalanceScore"),
    )


def clean_training(raw: DataFrame) -> DataFrame:
    """The clean training table: folded type and outcome, parsed date, cost in cents."""
    return training_columns(distinct_rows(raw, "training"))


def training_columns(rows: DataFrame) -> DataFrame:
    """Trim, rename, fold and parse already de-duplicated raw sessions (per row)."""
    df = rename_columns(trim_strings(rows), TRAINING_COLUMNS)
    return df.select(
        F.col("EmployeeID").cast("bigint").alias("EmployeeID"),
        parse_day_month_abbrev("TrainingDate", year_digits=(2,)).alias("TrainingDate"),
        "TrainingProgramName",
        fold_to_domain("TrainingType", TRAINING_TYPES).alias("TrainingType"),
        fold_to_domain("TrainingOutcome", TRAINING_OUTCOMES).alias("TrainingOutcome"),
        F.col("TrainingDurationDays").try_cast("int").alias("TrainingDurationDays"),
        F.col("TrainingCost").try_cast("decimal(10,2)").alias("TrainingCost"),
    )


def clean_recruitment(raw: DataFrame) -> DataFrame:
    """The clean applicant table: junk phones nulled, dates parsed, zip kept as text."""
    df = rename_columns(trim_strings(distinct_rows(raw, "recruitment")), RECRUITMENT_COLUMNS)
    return df.select(
        F.col("ApplicantID").cast("bigint").alias("ApplicantID"),
        parse_day_month_abbrev("ApplicationDate", year_digits=(2,)).alias("ApplicationDate"),
        "FirstName",
        "LastName",
        parse_day_month_year("DateOfBirth").alias("DateOfBirth"),
        F.when(~F.col("PhoneNumber").contains("#"), F.col("PhoneNumber")).alias("PhoneNumber"),
        "ZipCode",
        "EducationLevel",
        F.col("YearsOfExperience").try_cast("int").alias("YearsOfExperience"),
        F.col("DesiredSalary").try_cast("decimal(10,2)").alias("DesiredSalary"),
        "JobTitle",
        "Status",
    )


CLEANERS = {
    "employees": clean_employees,
    "engagement": clean_engagement,
    "training": clean_training,
    "recruitment": clean_recruitment,
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All four clean tables from the four raw exports."""
    return {name: CLEANERS[name](df) for name, df in raw.items()}
