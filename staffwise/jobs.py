"""Runnable jobs: each reads the raw HR exports from a landing folder and returns a result.

Every job has the signature ``job(spark, source) -> DataFrame`` where ``source`` is
the folder holding the raw exports (``employees*.parquet``, ``engagement*.parquet``,
``training*.parquet``, ``recruitment*.parquet``). Jobs clean the raw rows exactly
as the cleaning jobs do and then run one report, check or dataset. Nothing is
collected: the caller decides whether to show, write or count the result.

Jobs that write (the cleaning and load jobs, the quarantine list, the report and
dashboard refreshes, the streams) write below the session's warehouse or shared
working folder, replacing earlier versions atomically.
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.plans import (
    approximate,
    attrition_model,
    clean,
    dashboard,
    load,
    managers,
    normalise,
    patterns,
    quality,
    refresh,
    reports,
    respondents,
    retention,
    scorecards,
    time_to_exit,
)
from staffwise.session import lasting_path
from staffwise.sources.raw import parts_for, read_raw
from staffwise.sources.tables import preview_table, publish_files, read_table, replace_table
from staffwise.streaming import alerts
from staffwise.streaming import jobs as stream_jobs

NAMESPACE = "hr"


def _raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    return read_raw(spark, source, table)


def _emp(spark, source) -> DataFrame:
    return clean.clean_employees(_raw(spark, source, "employees"))


def _eng(spark, source) -> DataFrame:
    return clean.clean_engagement(_raw(spark, source, "engagement"))


def _trn(spark, source) -> DataFrame:
    return clean.clean_training(_raw(spark, source, "training"))


def _rec(spark, source) -> DataFrame:
    return clean.clean_recruitment(_raw(spark, source, "recruitment"))


# --- reports ---------------------------------------------------------------


def department_ranking(spark: SparkSession, source: str) -> DataFrame:
    return reports.department_ranking(_emp(spark, source), limit=10)


def department_ranking_all(spark: SparkSession, source: str) -> DataFrame:
    return reports.department_ranking(_emp(spark, source), limit=None)


def rating_vs_department(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_vs_department(_emp(spark, source), limit=8)


def rating_vs_department_all(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_vs_department(_emp(spark, source), limit=None)


def top_performers(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_performers(_emp(spark, source), limit=10)


def top_performers_all(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_performers(_emp(spark, source), limit=None)


def attrition_by_department(spark: SparkSession, source: str) -> DataFrame:
    return reports.attrition_by_department(_emp(spark, source))


def tenure_retention_risk(spark: SparkSession, source: str) -> DataFrame:
    return reports.tenure_retention_risk(_emp(spark, source))


def attrition_by_performance(spark: SparkSession, source: str) -> DataFrame:
    return reports.attrition_by_performance(_emp(spark, source))


def pay_zone_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.pay_zone_distribution(_emp(spark, source))


def rating_distribution(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_distribution(_emp(spark, source), limit=10)


def rating_distribution_all(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_distribution(_emp(spark, source), limit=None)


def rating_outliers(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_outliers(_emp(spark, source))


def engagement_by_performance(spark: SparkSession, source: str) -> DataFrame:
    return reports.engagement_by_performance(_emp(spark, source), _eng(spark, source))


def training_roi(spark: SparkSession, source: str) -> DataFrame:
    return reports.training_roi(_emp(spark, source), _trn(spark, source))


def flight_risk(spark: SparkSession, source: str) -> DataFrame:
    return reports.flight_risk(_emp(spark, source), _eng(spark, source))


def hiring_funnel(spark: SparkSession, source: str) -> DataFrame:
    return reports.hiring_funnel(_rec(spark, source))


def salary_quartiles(spark: SparkSession, source: str) -> DataFrame:
    return reports.salary_quartiles(_rec(spark, source))


def executive_summary(spark: SparkSession, source: str) -> DataFrame:
    return reports.executive_summary(_emp(spark, source), _eng(spark, source), _trn(spark, source))


def rating_bands(spark: SparkSession, source: str) -> DataFrame:
    return reports.rating_bands(_emp(spark, source))


def attrition_by_rating_band(spark: SparkSession, source: str) -> DataFrame:
    return reports.attrition_by_rating_band(_emp(spark, source))


# --- scorecards ------------------------------------------------------------


def retention_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.retention_risk_summary(_emp(spark, source))


def flight_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.flight_risk_summary(_emp(spark, source), _eng(spark, source))


def rating_outlier_counts(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.rating_outlier_counts(_emp(spark, source))


def department_median_rating(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.department_median_rating(_emp(spark, source))


def employee_training_totals(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.employee_training_totals(_emp(spark, source), _trn(spark, source))


def engagement_by_department(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.engagement_by_department(_emp(spark, source), _eng(spark, source))


def training_coverage_by_department(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.training_coverage_by_department(_emp(spark, source), _trn(spark, source))


def training_roi_by_program(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.training_roi_by_program(_trn(spark, source))


def survey_trend_by_month(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.survey_trend_by_month(_emp(spark, source), _eng(spark, source))


def training_effect_on_rating(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.training_effect_on_rating(_emp(spark, source), _trn(spark, source))


def tenure_cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.tenure_cohort_attrition(_emp(spark, source))


def applicant_pipeline_by_job_title(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.applicant_pipeline_by_job_title(_rec(spark, source))


def attrition_by_engagement_level(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.attrition_by_engagement_level(_emp(spark, source), _eng(spark, source))


def attrition_by_age_band(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.attrition_by_age_band(_emp(spark, source))


def training_spend_by_year(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.training_spend_by_year(_trn(spark, source))


def exits_by_year(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.exits_by_year(_emp(spark, source))


def applicant_salary_by_experience(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.applicant_salary_by_experience(_rec(spark, source))


def gender_gap_by_department(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.gender_gap_by_department(_emp(spark, source))


def applications_by_month(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.applications_by_month(_rec(spark, source))


def headcount_by_year(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.headcount_by_year(_emp(spark, source))


def engagement_by_tenure_band(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.engagement_by_tenure_band(_emp(spark, source), _eng(spark, source))


def performance_by_employment_type(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.performance_by_employment_type(_emp(spark, source))


def applicant_contact_quality(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.applicant_contact_quality(_raw(spark, source, "recruitment"))


def applicant_salary_percentile(spark: SparkSession, source: str) -> DataFrame:
    tiled = reports.salary_tiles(_rec(spark, source))
    from staffwise.functions.rounding import percent

    pct = F.when(F.col("_n") > 1, percent("_before", F.col("_n") - 1, 1)).otherwise(F.lit(0.0))
    return tiled.select("ApplicantID", "DesiredSalary", pct.alias("salary_percentile"), "salary_quartile")


# --- dashboard -------------------------------------------------------------


def workforce_kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.workforce_kpis(_emp(spark, source), _eng(spark, source))


def headcount_by_department(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.headcount_by_department(_emp(spark, source))


def headcount_by_employment_type(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.headcount_by_employment_type(_emp(spark, source))


def headcount_by_gender(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.headcount_by_gender(_emp(spark, source))


def headcount_by_pay_zone(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.headcount_by_pay_zone(_emp(spark, source))


def headcount_by_performance(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.headcount_by_performance(_emp(spark, source))


def headcount_by_status(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.headcount_by_status(_emp(spark, source))


def attrition_kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.attrition_kpis(_emp(spark, source), _eng(spark, source))


def attrition_by_gender(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.attrition_by_gender(_emp(spark, source))


def attrition_by_pay_zone(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.attrition_by_pay_zone(_emp(spark, source))


def training_recruitment_kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.training_recruitment_kpis(_trn(spark, source), _rec(spark, source))


def training_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.training_outcomes(_trn(spark, source))


def training_type_split(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.training_type_split(_trn(spark, source))


def top_training_programs(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.top_training_programs(_trn(spark, source))


def applicants_by_stage(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.recruitment_pipeline(_rec(spark, source))


def department_slice_kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.department_slice_kpis(
        _emp(spark, source), _eng(spark, source), departments=("Production", "Sales")
    )


# --- approximate -----------------------------------------------------------


def approx_salary_quartiles(spark: SparkSession, source: str) -> DataFrame:
    return approximate.approx_salary_quartiles(_rec(spark, source))


def approx_training_cost_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return approximate.approx_training_cost_percentiles(_emp(spark, source), _trn(spark, source))


def approx_respondents_by_performance(spark: SparkSession, source: str) -> DataFrame:
    return approximate.approx_respondents_by_performance(_emp(spark, source), _eng(spark, source))


# --- data quality ----------------------------------------------------------


def distinct_departments(spark: SparkSession, source: str) -> DataFrame:
    return quality.distinct_values(_emp(spark, source), "DepartmentType")


def fold_department_spelling(spark: SparkSession, source: str) -> DataFrame:
    return clean.department_spellings(_raw(spark, source, "employees"))


def date_parse_audit(spark: SparkSession, source: str) -> DataFrame:
    return quality.date_parse_audit(
        {"employees": _emp(spark, source), "training": _trn(spark, source), "recruitment": _rec(spark, source)}
    )


def raw_row_counts(spark: SparkSession, source: str) -> DataFrame:
    tables = ("employees", "engagement", "training", "recruitment")
    return quality.table_row_counts({t: _raw(spark, source, t) for t in tables})


def status_domain_check(spark: SparkSession, source: str) -> DataFrame:
    return quality.status_domain_check(_emp(spark, source))


def referential_integrity(spark: SparkSession, source: str) -> DataFrame:
    return quality.referential_integrity(
        _emp(spark, source),
        "EmpID",
        {
            "engagement": (_eng(spark, source), "EmployeeID"),
            "training": (_trn(spark, source), "EmployeeID"),
        },
    )


def length_violations(spark: SparkSession, source: str) -> DataFrame:
    return quality.length_violations(
        {"employees": _emp(spark, source), "training": _trn(spark, source), "recruitment": _rec(spark, source)}
    )


def category_variants(spark: SparkSession, source: str) -> DataFrame:
    return quality.category_variants(_raw(spark, source, "employees"), _raw(spark, source, "training"))


def preview_employees(spark: SparkSession, source: str) -> DataFrame:
    cols = ["EmpID", "DepartmentType", "EmployeeStatus", "StartDate", "ExitDate", "DOB",
            "PerformanceScore", "CurrentEmployeeRating"]
    return preview_table(_emp(spark, source), cols, n=20, order_by="EmpID")


def employee_validation_flags(spark: SparkSession, source: str) -> DataFrame:
    """Write the flagged employee rows to the quarantine table and return them."""
    emp = clean.clean_employees(_raw(spark, source, "employees"), keep_raw_exit=True)
    flags = quality.employee_validation_flags(emp)
    load.write_results(spark, {"employee_quarantine": flags}, NAMESPACE)
    return read_table(spark, NAMESPACE, "employee_quarantine").select(*flags.columns)


# --- load and refresh ------------------------------------------------------


def clean_employees(spark: SparkSession, source: str) -> DataFrame:
    return load.clean_employees_table(spark, source, NAMESPACE)


def clean_engagement(spark: SparkSession, source: str) -> DataFrame:
    return load.clean_engagement_table(spark, source, NAMESPACE)


def clean_training(spark: SparkSession, source: str) -> DataFrame:
    return load.clean_training_table(spark, source, NAMESPACE)


def clean_recruitment(spark: SparkSession, source: str) -> DataFrame:
    return load.clean_recruitment_table(spark, source, NAMESPACE)


def load_clean_tables(spark: SparkSession, source: str) -> DataFrame:
    return load.load_clean_tables(spark, source, NAMESPACE)


def build_report_tables(spark: SparkSession, source: str) -> DataFrame:
    load.load_clean_tables(spark, source, NAMESPACE)
    return refresh.build_report_tables(spark, NAMESPACE)


def refresh_dashboard_datasets(spark: SparkSession, source: str, departments: list[str] | None = None) -> DataFrame:
    """Write every dashboard dataset, for the given departments or for all."""
    load.load_clean_tables(spark, source, NAMESPACE)
    return refresh.refresh_dashboard_datasets(spark, NAMESPACE, departments=departments)


def load_csv_exports(spark: SparkSession, source: str) -> DataFrame:
    """Load a folder of CSV exports (``employees*.csv`` and so on) and profile the clean tables."""
    return load.load_csv_exports(spark, source, NAMESPACE)


def department_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """All dashboard figures of Production and Sales, from the clean tables stored for ``source``."""
    emp, eng, trn = (load.stored_or_cleaned(spark, source, t, NAMESPACE) for t in ("employees", "engagement", "training"))
    result = retention.department_dashboard(emp, eng, trn, departments=("Production", "Sales"))
    replace_table(result, "hr_dashboard", "department_dashboard")
    return read_table(spark, "hr_dashboard", "department_dashboard")


def normalise_tables(spark: SparkSession, source: str) -> DataFrame:
    """Integer codes for the category text of the clean tables stored for ``source``, with lookup tables."""
    tables = load.all_stored_or_cleaned(spark, source, normalise.CATEGORIES, NAMESPACE)
    return normalise.normalise_tables(spark, tables, "hr_coded")


def report_on_demand(spark: SparkSession, source: str, report: str | None = None, **parameters) -> DataFrame:
    """Any analytical report from the stored clean tables, for the values that the caller chooses.

    Without a report's name it is the flight risk in the middle pay zone of Production and Sales,
    down to a rating of 3 and as of 1 July 2025.
    """
    if report is None:
        chosen = {"departments": ["Production", "Sales"], "pay_zone": "Zone B", "lowest_rating": 3, "as_of": dt.date(2025, 7, 1)}
        report, parameters = "flight_risk", chosen | parameters
    return refresh.run_report(spark, source, report, NAMESPACE, **parameters)


def respondents_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Store a summary per survey month, then count distinct respondents of every range of months."""
    return respondents.respondents_by_period(respondents.record_months(spark, _eng(spark, source), f"{NAMESPACE}_{_folder_key(source)}"))


def attrition_patterns(spark: SparkSession, source: str) -> DataFrame:
    return patterns.attrition_patterns(_emp(spark, source), _trn(spark, source))


def time_to_exit_factors(spark: SparkSession, source: str) -> DataFrame:
    return time_to_exit.time_to_exit_factors(_emp(spark, source))


def workforce_subtotals(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.workforce_subtotals(_emp(spark, source))


# --- retention -------------------------------------------------------------


def attrition_drivers(spark: SparkSession, source: str) -> DataFrame:
    return retention.attrition_drivers(_emp(spark, source))


def declining_engagement(spark: SparkSession, source: str) -> DataFrame:
    return retention.declining_engagement(_emp(spark, source), _eng(spark, source))


def pay_to_performance(spark: SparkSession, source: str) -> DataFrame:
    return retention.pay_to_performance(_emp(spark, source), _raw(spark, source, "payroll"))


def rating_change_after_training(spark: SparkSession, source: str) -> DataFrame:
    reviews = _raw(spark, source, "reviews")
    parts = parts_for(_raw(spark, source, "training"), reviews)
    return retention.rating_change_after_training(_trn(spark, source), reviews, parts)


def engagement_after_training(spark: SparkSession, source: str) -> DataFrame:
    return retention.engagement_after_training(_trn(spark, source), _eng(spark, source))


def retention_curve(spark: SparkSession, source: str) -> DataFrame:
    return retention.retention_curve(_emp(spark, source))


def manager_span_and_attrition(spark: SparkSession, source: str) -> DataFrame:
    return managers.manager_span_and_attrition(_emp(spark, source), _raw(spark, source, "payroll"))


# --- streams ---------------------------------------------------------------


def _folder_key(source: str) -> str:
    return sha256(source.rstrip("/").encode()).hexdigest()[:16]


def _stream_folders(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Output and progress of a stream, the same for a landing folder in every session."""
    home = lasting_path(spark, "streams", name, _folder_key(source))
    return f"{home}/output", f"{home}/checkpoint"


def survey_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "survey_stream_ingest", source)
    stream_jobs.survey_stream_ingest(spark, source, out, ckpt)
    return publish_files(spark, NAMESPACE, "engagement", out)


def training_spend_stream(spark: SparkSession, source: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "training_spend_stream", source)
    return stream_jobs.training_spend_stream(spark, source, out, ckpt)


def attrition_stream_by_department(spark: SparkSession, source: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "attrition_stream_by_department", source)
    return stream_jobs.attrition_stream_by_department(spark, source, out, ckpt)


def engagement_drop_alerts(spark: SparkSession, source: str) -> DataFrame:
    # Progress under the former name belongs to another form of state and can't be resumed.
    out, ckpt = _stream_folders(spark, "engagement_drops", source)
    return alerts.engagement_drop_alerts(spark, source, out, ckpt)


# --- attrition model -------------------------------------------------------


def attrition_classifier(spark: SparkSession, source: str) -> DataFrame:
    return attrition_model.attrition_classifier(_emp(spark, source), _eng(spark, source), _trn(spark, source))
