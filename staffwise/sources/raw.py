"""Raw HR exports: their declared schemas and readers.

Exports arrive as Parquet (or CSV) files named after their table, for example
``employees.parquet`` or ``employees-2024-06.parquet``, in one landing folder.
Readers always apply the declared schema, so a file with a drifted type fails
loudly instead of silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "employees": T.StructType(
        [
            T.StructField("emp_id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("start_date", T.StringType()),
            T.StructField("exit_date", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("employee_status", T.StringType()),
            T.StructField("employee_type", T.StringType()),
            T.StructField("pay_zone", T.StringType()),
            T.StructField("department_type", T.StringType()),
            T.StructField("dob", T.StringType()),
            T.StructField("gender_code", T.StringType()),
            T.StructField("performance_score", T.StringType()),
            T.StructField("current_employee_rating", T.LongType()),
        ]
    ),
    "engagement": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("survey_date", T.StringType()),
            T.StructField("engagement_score", T.LongType()),
            T.StructField("satisfaction_score", T.LongType()),
            T.StructField("work_life_balance_score", T.LongType()),
        ]
    ),
    "training": T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("training_date", T.StringType()),
            T.StructField("training_program_name", T.StringType()),
            T.StructField("training_type", T.StringType()),
            T.StructField("training_outcome", T.StringType()),
            T.StructField("training_duration_days", T.LongType()),
            T.StructField("training_cost", T.DoubleType()),
        ]
    ),
    "recruitment": T.StructType(
        [
            T.StructField("applicant_id", T.LongType()),
            T.StructField("application_date", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("date_of_birth", T.StringType()),
            T.StructField("phone_number", T.StringType()),
            T.StructField("zip_code", T.StringType()),
            T.StructField("education_level", T.StringType()),
            T.StructField("years_of_experience", T.LongType()),
            T.StructField("desired_salary", T.DoubleType()),
            T.StructField("job_title", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Exports that reports read as delivered; they have no clean table.
HISTORY_SCHEMAS = {
    "reviews": "employee_id bigint, review_date string, rating bigint",
    "payroll": "employee_id bigint, manager_id bigint, annual_salary double",
}


def export_pattern(landing: str, table: str, suffix: str = "parquet") -> str:
    """Glob matching every export file of ``table`` in a landing folder."""
    return f"{landing.rstrip('/')}/{table}*.{suffix}"


def read_raw(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read every Parquet export of ``table`` from ``landing`` with its declared schema."""
    schema = RAW_SCHEMAS.get(table) or HISTORY_SCHEMAS[table]
    return spark.read.schema(schema).parquet(export_pattern(landing, table))


def read_all_raw(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, landing, t) for t in RAW_TABLES}


def parts_for(*exports: DataFrame, rows: int = 500_000) -> int:
    """Into how many parts to deal the rows of exports so that a part has about ``rows`` of them at most.

    A fixed number of parts would let the memory of a task grow with the exports. Parquet files
    tell how many rows they have without being read. Small exports get smaller parts, up to the session's
    shuffle width.
    """
    total = sum(export.count() for export in exports)
    width = int(exports[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(total // rows, min(total // 20_000, width - 1)) + 1


def load_csv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a CSV export with a header row.

    Without ``table`` every column is read as text, as the export delivers it. With
    ``table`` the raw column names are matched to the declared schema (header text
    such as ``"Employee ID"`` or a byte-order-marked ``"\\ufeffEmpID"`` maps to
    ``employee_id``) and values are cast with ``try_cast``. Quoted text may hold commas,
    doubled quotes and line breaks; an empty field is null.
    """
    options = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"', "emptyValue": ""}
    df = spark.read.options(**options).csv(path)
    df = df.select(*(F.nullif(df[f"`{c}`"], F.lit("")).alias(c) for c in df.columns))
    df = df.toDF(*[strip_header_bom(c) for c in df.columns])
    if table is None:
        return df

    schema = RAW_SCHEMAS[table]
    by_key = {_header_key(c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_key.get(_header_key(field.name))
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(cols)


_BOMS = ("﻿", "ï»¿")


def strip_header_bom(name: str) -> str:
    """Drop a byte-order mark, raw (U+FEFF) or mis-decoded (``ï»¿``), from a header."""
    for bom in _BOMS:
        if name.startswith(bom):
            return name[len(bom) :]
    return name


def _header_key(name: str) -> str:
    """Header text reduced to lower-case letters and digits, for matching."""
    name = strip_header_bom(name).lower()
    key = "".join(ch for ch in name if ch.isalnum())
    # Headers name the employee key as EmpID or Employee ID.
    return {"empid": "employeeid"}.get(key, key)
