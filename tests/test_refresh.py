"""The refresh entry points write the same rows the individual jobs return."""

from compare import diff_rows
from staffwise import jobs
from staffwise.plans import dashboard, refresh
from staffwise.plans.load import clean_tables
from staffwise.sources.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_tables_equal_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counts = {r.table_name: r.number_rows for r in jobs.build_report_tables(spark, folder).collect()}
    assert len(counts) == 17
    for name in ("executive_summary", "rating_bands", "salary_quartiles", "top_performers"):
        written = read_table(spark, "hr_reports", name)
        direct = getattr(jobs, name if name != "top_performers" else "top_performers_all")(spark, folder)
        assert counts[name] == written.count()
        assert diff_rows(_rows(written.select(*direct.columns)), _rows(direct)) == []


def test_dashboard_refresh_and_department_slice(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counts = {r.table_name: r.number_rows for r in jobs.refresh_dashboard_datasets(spark, folder).collect()}
    assert counts["workforce_kpis"] == 1
    written = read_table(spark, "hr_dashboard", "headcount_by_department")
    direct = jobs.headcount_by_department(spark, folder)
    assert diff_rows(_rows(written.select(*direct.columns)), _rows(direct)) == []

    depts = ("Production", "Sales")
    refresh.refresh_dashboard_datasets(spark, out_namespace="hr_dashboard_slice", departments=depts)
    sliced = read_table(spark, "hr_dashboard_slice", "workforce_kpis")
    t = dashboard.slice_by_department(clean_tables(spark), depts)
    expected = dashboard.workforce_kpis(t["employees"], t["engagement"])
    assert diff_rows(_rows(sliced.select(*expected.columns)), _rows(expected)) == []
    assert diff_rows(_rows(expected), _rows(jobs.department_slice_kpis(spark, folder))) == []
