"""Entry points that recompute the report tables and the dashboard datasets.

Both read the clean tables of a namespace (written by
:func:`staffwise.plans.load.load_clean_tables`), compute every result as one
DataFrame plan each, and write each result as a table of an output namespace.
Report tables are written whole: the display limits of the on-screen previews
(first ten rows and the like) apply only to the preview jobs, never to a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.plans import dashboard, reports
from staffwise.plans.load import NAMESPACE, clean_tables, stored_or_cleaned, write_results


#: The seventeen analytical reports: what computes each, the tables it reads, and the parameters that
#: a caller may choose, by the name of the argument they set.
REPORTS = {
    "department_ranking": (partial(reports.department_ranking, limit=None), ("employees",), {}),
    "rating_vs_department": (partial(reports.rating_vs_department, limit=None), ("employees",), {}),
    "top_performers": (partial(reports.top_performers, limit=None), ("employees",), {}),
    "attrition_by_department": (reports.attrition_by_department, ("employees",), {}),
    "tenure_retention_risk": (reports.tenure_retention_risk, ("employees",), {"as_of": "as_of"}),
    "attrition_by_performance": (reports.attrition_by_performance, ("employees",), {}),
    "pay_zone_distribution": (reports.pay_zone_distribution, ("employees",), {}),
    "rating_distribution": (partial(reports.rating_distribution, limit=None), ("employees",), {}),
    "rating_outliers": (reports.rating_outliers, ("employees",), {}),
    "engagement_by_performance": (reports.engagement_by_performance, ("employees", "engagement"), {}),
    "training_roi": (reports.training_roi, ("employees", "training"), {}),
    "flight_risk": (
        reports.flight_risk,
        ("employees", "engagement"),
        {"as_of": "as_of", "pay_zone": "pay_zone", "lowest_rating": "min_rating"},
    ),
    "hiring_funnel": (reports.hiring_funnel, ("recruitment",), {}),
    "salary_quartiles": (reports.salary_quartiles, ("recruitment",), {}),
    "executive_summary": (reports.executive_summary, ("employees", "engagement", "training"), {}),
    "rating_bands": (reports.rating_bands, ("employees",), {}),
    "attrition_by_rating_band": (reports.attrition_by_rating_band, ("employees",), {}),
}


def report_results(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seventeen analytical reports over clean tables ``t``, unabridged."""
    return {name: compute(*(t[table] for table in tables)) for name, (compute, tables, _) in REPORTS.items()}


def run_report(spark: SparkSession, landing: str, report: str, namespace: str = NAMESPACE, **parameters) -> DataFrame:
    """One report, whole, from the clean tables stored for a landing folder.

    ``departments`` restricts any report about employees to departments of exactly these names. Reports
    that depend on the day take ``as_of``, and ``flight_risk`` also ``pay_zone`` and ``lowest_rating``;
    what is left out keeps the report's own value. Unknown reports and parameters are refused before
    anything is read. Exports are cleaned only if no clean table is stored for the folder.
    """
    if report not in REPORTS:
        raise ValueError(f"no report {report!r}; there are {', '.join(REPORTS)}")
    compute, tables, names = REPORTS[report]
    allowed = {*names, *(["departments"] if "employees" in tables else [])}
    if unknown := sorted(set(parameters) - allowed):
        raise ValueError(f"{report} takes {', '.join(sorted(allowed)) or 'no parameters'}, not {', '.join(unknown)}")
    departments = parameters.pop("departments", None)
    if isinstance(departments, str):
        raise ValueError("departments is a list of names")
    read = {table: stored_or_cleaned(spark, landing, table, namespace) for table in tables}
    if departments is not None:
        read["employees"] = read["employees"].where(F.col("DepartmentType").isin(*departments))
    return compute(*read.values(), **{names[p]: value for p, value in parameters.items()})


def dashboard_results(
    t: dict[str, DataFrame], departments: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Every dashboard dataset over clean tables ``t``, sliced to ``departments`` if given."""
    if departments is not None:
        t = dashboard.slice_by_department(t, departments)
    emp, eng, trn, rec = t["employees"], t["engagement"], t["training"], t["recruitment"]
    return {
        "workforce_kpis": dashboard.workforce_kpis(emp, eng),
        "headcount_by_department": dashboard.headcount_by_department(emp),
        "headcount_by_employment_type": dashboard.headcount_by_employment_type(emp),
        "headcount_by_gender": dashboard.headcount_by_gender(emp),
        "headcount_by_pay_zone": dashboard.headcount_by_pay_zone(emp),
        "headcount_by_performance": dashboard.headcount_by_performance(emp),
        "headcount_by_status": dashboard.headcount_by_status(emp),
        "attrition_kpis": dashboard.attrition_kpis(emp, eng),
        "attrition_by_department": reports.attrition_by_department(emp),
        "attrition_by_gender": dashboard.attrition_by_gender(emp),
        "attrition_by_pay_zone": dashboard.attrition_by_pay_zone(emp),
        "training_recruitment_kpis": dashboard.training_recruitment_kpis(trn, rec),
        "training_outcomes": dashboard.training_outcomes(trn),
        "training_type_split": dashboard.training_type_split(trn),
        "top_training_programs": dashboard.top_training_programs(trn),
        "applicants_by_stage": dashboard.recruitment_pipeline(rec),
    }


def build_report_tables(
    spark: SparkSession, namespace: str = NAMESPACE, out_namespace: str = "hr_reports"
) -> DataFrame:
    """Write the seventeen reports as tables; ``table_name, number_rows`` per table."""
    return write_results(spark, report_results(clean_tables(spark, namespace)), out_namespace)


def refresh_dashboard_datasets(
    spark: SparkSession,
    namespace: str = NAMESPACE,
    out_namespace: str = "hr_dashboard",
    departments: Iterable[str] | None = None,
) -> DataFrame:
    """Write every dashboard dataset as a table; ``table_name, number_rows`` per table."""
    results = dashboard_results(clean_tables(spark, namespace), departments)
    return write_results(spark, results, out_namespace)
