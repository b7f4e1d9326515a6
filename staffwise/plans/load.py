"""The load: raw exports in a landing folder to the clean tables of one namespace.

Each clean table is written as a new version and readers switch to it only after
the write has committed (see :mod:`staffwise.sources.tables`), so a load stopped
at any point leaves readers on complete tables and a rerun converges to the same
result. Layouts follow how the reports read the tables:

* employees: rows of a department in few files (reports filter and group by it),
  sorted by rating so rating filters skip row groups;
* engagement and training: bucketed by employee id, so the per-employee
  aggregates and the joins to employees read co-located buckets without a
  shuffle of the large side;
* recruitment: rows of a hiring stage in few files, the dashboard's main filter.

Alongside each clean table the job writes its quality side tables: the audit of
every date conversion and the values longer than the declared column widths.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.plans import clean, quality
from staffwise.sources.raw import RAW_TABLES, export_pattern, load_csv, read_raw
from staffwise.sources.tables import Layout, comes_from, read_table, replace_table, save_tables

NAMESPACE = "hr"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for the per-employee tables: the session's shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def layouts(spark: SparkSession) -> dict[str, Layout]:
    buckets = default_buckets(spark)
    return {
        "employees": Layout(cluster_by=("DepartmentType",), sort_by=("CurrentEmployeeRating",)),
        "engagement": Layout(bucket_by=("EmployeeID",), buckets=buckets, sort_by=("EmployeeID",)),
        "training": Layout(bucket_by=("EmployeeID",), buckets=buckets, sort_by=("EmployeeID",)),
        "recruitment": Layout(cluster_by=("Status",)),
    }


def _write(
    spark, df: DataFrame, name: str, namespace: str, layout: Layout | None = None, origin: str | None = None
) -> DataFrame:
    replace_table(df, namespace, name, layout, origin=origin)
    return read_table(spark, namespace, name)


def _side_tables(spark, table: str, clean_df: DataFrame, namespace: str) -> None:
    """Write the date-parse audit and width violations of one clean table."""
    dates = clean.DATE_COLUMNS.get(table)
    if dates:
        _write(spark, quality.parse_audit(clean_df, table, dates), f"{table}_date_audit", namespace)
    if table in quality.COLUMN_WIDTHS:
        _write(
            spark,
            quality.length_violations({table: clean_df}),
            f"{table}_length_violations",
            namespace,
        )


def _clean_one(spark: SparkSession, landing: str, table: str, namespace: str) -> DataFrame:
    cleaned = clean.CLEANERS[table](read_raw(spark, landing, table))
    written = _write(spark, cleaned, table, namespace, layouts(spark)[table], landing)
    # The audits read the committed table, not the raw export again.
    _side_tables(spark, table, written, namespace)
    return written


def clean_employees_table(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> DataFrame:
    """Clean the employee export, write ``namespace.employees`` and return it."""
    return _clean_one(spark, landing, "employees", namespace)


def clean_engagement_table(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> DataFrame:
    """Clean the survey export, write ``namespace.engagement`` and return it."""
    return _clean_one(spark, landing, "engagement", namespace)


def clean_training_table(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> DataFrame:
    """Clean the training export, write ``namespace.training`` and return it."""
    return _clean_one(spark, landing, "training", namespace)


def clean_recruitment_table(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> DataFrame:
    """Clean the applicant export, write ``namespace.recruitment`` and return it."""
    return _clean_one(spark, landing, "recruitment", namespace)


def load_clean_tables(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> DataFrame:
    """Clean and write all four tables; ``table_name, number_rows`` of what was written.

    Counts come from the committed tables (Parquet footers, no data scan).
    """
    written = {t: _clean_one(spark, landing, t, namespace) for t in RAW_TABLES}
    return quality.table_row_counts(written)


def clean_tables(spark: SparkSession, namespace: str = NAMESPACE) -> dict[str, DataFrame]:
    """The current clean tables of a namespace written by :func:`load_clean_tables`."""
    order = {
        "employees": list(clean.EMPLOYEE_COLUMNS.values()),
        "engagement": list(clean.ENGAGEMENT_COLUMNS.values()),
        "training": list(clean.TRAINING_COLUMNS.values()),
        "recruitment": list(clean.RECRUITMENT_COLUMNS.values()),
    }
    return {t: read_table(spark, namespace, t).select(*order[t]) for t in RAW_TABLES}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.table_row_counts(tables)


def write_results(
    spark: SparkSession, results: dict[str, DataFrame], namespace: str
) -> DataFrame:
    """Write each result as a table of ``namespace``; ``table_name, number_rows`` back."""
    written = {name: _write(spark, df, name, namespace) for name, df in results.items()}
    return quality.table_row_counts(written).orderBy(F.col("table_name"))


def load_csv_exports(spark: SparkSession, landing: str, namespace: str = NAMESPACE) -> DataFrame:
    """Clean the CSV exports of a folder, write the four clean tables and profile their columns."""
    exports = {t: load_csv(spark, export_pattern(landing, t, "csv"), t) for t in RAW_TABLES}
    save_tables(clean.clean_all(exports), namespace, layouts(spark))
    return quality.column_profile({t: read_table(spark, namespace, t) for t in RAW_TABLES})


def stored_or_cleaned(spark: SparkSession, landing: str, table: str, namespace: str = NAMESPACE) -> DataFrame:
    """The clean table last stored for a landing folder; without one, the export is cleaned and stored."""
    return all_stored_or_cleaned(spark, landing, (table,), namespace)[table]


def all_stored_or_cleaned(
    spark: SparkSession, landing: str, tables: Iterable[str], namespace: str = NAMESPACE
) -> dict[str, DataFrame]:
    """As :func:`stored_or_cleaned` for several tables; those to be cleaned are written side by side."""
    tables = tuple(tables)
    missing = [t for t in tables if not comes_from(spark, namespace, t, landing)]
    cleaned = {t: clean.CLEANERS[t](read_raw(spark, landing, t)) for t in missing}
    save_tables(cleaned, namespace, layouts(spark), origin=landing)
    return {t: read_table(spark, namespace, t) for t in tables}


def apply_employee_export(spark: SparkSession, export: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Bring the stored employee table up to date with a newer clean export; the changes made.

    New employees are added, those that differ in any column are overwritten and the rest stay.
    The export meets the stored table once; the outcome is kept as the table ``employee_update``, from
    which the changes (``employee_changes``) and the new employee table are written. That table is
    replaced last and in one step, so a job stopped midway leaves the old one and can run again.
    """
    columns = export.columns
    stored = read_table(spark, namespace, "employees").select(columns)
    new = export.select("EmpID", F.struct(*columns).alias("new"))
    old = stored.select("EmpID", F.struct(*columns).alias("old"))
    both = new.join(old, "EmpID", "full")
    differs = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    merged = both.select(
        F.coalesce("new", "old").alias("row"),
        F.when(differs, F.when(F.col("old").isNull(), "added").otherwise("changed")).alias("change"),
        F.when(differs, F.col("old.EmployeeStatus")).alias("old_status"),
    )
    merged = _write(spark, merged, "employee_update", namespace)
    changes = merged.where("change is not null").select(
        "row.EmpID", "change", "old_status", F.col("row.EmployeeStatus").alias("new_status"), "row.ExitDate"
    )
    log = _write(spark, changes, "employee_changes", namespace)
    replace_table(merged.select("row.*"), namespace, "employees", layouts(spark)["employees"])
    return log
