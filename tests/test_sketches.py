"""Sketch-based queries stay within their stated error against brute force."""

import bisect

import pytest

from staffwise import jobs
from staffwise.plans import clean
from staffwise.sources.raw import read_raw


def _rank_range_overlaps(sorted_values, v, f):
    """Ranks (1-based) holding ``v`` overlap [f*n - 0.01*n, f*n + 0.01*n]."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, v) + 1
    hi = bisect.bisect_right(sorted_values, v)
    return hi >= f * n - 0.01 * n and lo <= f * n + 0.01 * n and lo <= hi


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_salary_quartiles_rank_error(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    row = jobs.approx_salary_quartiles(spark, folder).first()
    rec = clean.clean_recruitment(read_raw(spark, folder, "recruitment"))
    values = sorted(float(r[0]) for r in rec.select("DesiredSalary").where("DesiredSalary IS NOT NULL").collect())
    for f, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        assert v in values
        assert _rank_range_overlaps(values, v, f)
    assert row.p25 <= row.p50 <= row.p75


def test_training_cost_percentiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.DepartmentType: r for r in jobs.approx_training_cost_percentiles(spark, folder).collect()}
    emp = clean.clean_employees(read_raw(spark, folder, "employees"))
    trn = clean.clean_training(read_raw(spark, folder, "training"))
    pairs = trn.join(emp.withColumnRenamed("EmpID", "EmployeeID"), "EmployeeID").where("TrainingCost IS NOT NULL")
    by_dept = {}
    for r in pairs.select("DepartmentType", "TrainingCost").collect():
        by_dept.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(by_dept)
    for dept, values in by_dept.items():
        values.sort()
        assert got[dept].sessions == len(values)
        assert _rank_range_overlaps(values, got[dept].p50, 0.5)
        assert _rank_range_overlaps(values, got[dept].p90, 0.9)


def test_distinct_respondents_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r.PerformanceScore: r for r in jobs.approx_respondents_by_performance(spark, folder).collect()}
    exact = {r.PerformanceScore: r.employee_count for r in jobs.engagement_by_performance(spark, folder).collect()}
    assert set(approx) == set(exact)
    for tier, n in exact.items():
        assert abs(approx[tier].approx_employees - n) <= 0.05 * n
