"""Retention, pay and span-of-control jobs on small clean tables. All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from staffwise.plans import clean, load, managers, quality, retention
from staffwise.sources.raw import parts_for
from staffwise.sources.tables import read_table, replace_table

D = dt.date


def _rows(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_drivers_measure_association_and_skip_constant_attributes(spark):
    # Ten women of whom six left, ten men of whom two left; everything else is the same for all.
    rows = [("Sales", "Zone A", "Exceeds", "Full-Time", g, None, "Terminated" if i < n else None) for g, n in (("F", 6), (None, 2)) for i in range(10)]
    schema = "DepartmentType string, PayZone string, PerformanceScore string, EmployeeType string, GenderCode string, CurrentEmployeeRating int, EmployeeStatus string"
    out = _rows(retention.attrition_drivers(spark.createDataFrame(rows, schema)), "factor")
    # Expected 4 leavers and 6 stayers each: 2 * (4 / 4 + 4 / 6).
    assert out["GenderCode"]["chi_square"] == pytest.approx(10 / 3)
    assert out["GenderCode"]["cramers_v"] == pytest.approx((1 / 6) ** 0.5)
    assert out["PayZone"]["categories"] == 1 and out["PayZone"]["chi_square"] is None
    assert len(out) == 6


def test_declining_engagement_compares_the_last_day_with_all_before(spark):
    emp = spark.createDataFrame(
        [(1, "IT", "Active", "Zone A", 4, "Exceeds"), (2, "IT", "Active", "Zone A", 5, "Exceeds"), (3, "IT", "Active", "Zone B", 5, "Exceeds")],
        "EmpID bigint, DepartmentType string, EmployeeStatus string, PayZone string, CurrentEmployeeRating int, PerformanceScore string",
    )
    eng = spark.createDataFrame(
        [(1, "01-02-2023", 5), (1, "01-03-2023", 4), (1, "02-01-2024", 3), (1, "02-01-2024", 4), (1, "bad", 1), (1, "03-01-2024", None),
         (2, "01-02-2023", 2), (3, "01-02-2023", 5), (3, "01-02-2024", 1)],
        "EmployeeID bigint, SurveyDate string, EngagementScore int",
    )
    (row,) = retention.declining_engagement(emp, eng).collect()
    assert tuple(row) == (1, "IT", D(2024, 1, 2), 4.5, 3.5, 1.0)


def test_pay_per_point_ignores_missing_pay_and_zero_ratings(spark):
    emp = spark.createDataFrame(
        [(1, None, "PIP", 2, "Terminated"), (2, None, "PIP", 4, None), (3, None, "PIP", 0, "Active"), (4, None, "PIP", 3, "Active")],
        "EmpID bigint, DepartmentType string, PerformanceScore string, CurrentEmployeeRating int, EmployeeStatus string",
    )
    pay = spark.createDataFrame([(1, 100.0), (1, 100.0), (2, 400.0), (3, 700.0)], "employee_id bigint, annual_salary double")
    (row,) = retention.pay_to_performance(emp, pay).collect()
    assert tuple(row) == (None, "PIP", 4, 400.0, 75.0, 50.0, 100.0)


def test_rating_change_takes_the_nearest_days_but_not_the_day_itself(spark):
    trn = spark.createDataFrame(
        [(1, D(2020, 5, 5), "a", "Passed"), (1, D(2020, 5, 5), "a", "Passed"), (1, D(2020, 6, 1), "b", None), (1, None, "c", None), (2, D(2020, 5, 5), "d", None)],
        "EmployeeID bigint, TrainingDate date, TrainingProgramName string, TrainingOutcome string",
    )
    reviews = spark.createDataFrame(
        [(1, "01-Jan-20", 1), (1, "04-May-20", 2), (1, "04-May-20", 3), (1, "04-May-20", 3), (1, "05-May-20", 5), (1, "07-Jul-20", 4), (1, "06-Jul-20", None), (1, "pending", 1)],
        "employee_id bigint, review_date string, rating bigint",
    )
    out = sorted((r[0], r[2], *r[4:]) for r in retention.rating_change_after_training(trn, reviews).collect())
    assert out == [(1, "a", 2.5, 4.0, 1.5), (1, "a", 2.5, 4.0, 1.5), (1, "b", 5.0, 4.0, -1.0), (1, "c", None, None, None), (2, "d", None, None, None)]


def test_rating_change_uses_more_parts_for_more_rows(spark):
    rows = spark.range(100_000)
    assert [parts_for(rows, rows, rows=n) for n in (10_000, 100_000, 1_000_000)] == [21, 8, 8]  # the session's width is 8
    assert parts_for(rows.limit(1)) == 1
    trn = spark.sql("select id as EmployeeID, date'2020-05-05' as TrainingDate, 'a' as TrainingProgramName, 'Passed' as TrainingOutcome from range(50)")
    reviews = spark.sql("select id as employee_id, '01-Jan-20' as review_date, 3L as rating from range(50)")
    out = retention.rating_change_after_training(trn, reviews, parts=40)
    assert out.rdd.getNumPartitions() == 40
    assert {tuple(r)[4:] for r in out.collect()} == {(3.0, None, None)}


def test_retention_curve_counts_staff_only_as_long_as_they_served(spark):
    rows = [
        (D(2020, 2, 29), D(2021, 2, 28), "Terminated"),  # one day short of a year
        (D(2020, 1, 1), D(2022, 6, 1), "terminated for cause"),
        (D(2022, 1, 1), None, "Active"),
        (D(2024, 6, 1), D(2025, 1, 1), "Terminated"),  # still there on the report day
        (D(2020, 1, 1), None, "Terminated"), (D(2020, 1, 1), D(2019, 1, 1), "Terminated"), (D(2025, 1, 1), None, "Active"), (None, None, "Active"),
    ]
    emp = spark.createDataFrame([(None, *r) for r in rows], "DepartmentType string, StartDate date, ExitDate date, EmployeeStatus string")
    out = sorted(tuple(r)[1:] for r in retention.retention_curve(emp).collect())
    assert [r[:3] for r in out] == [(0, 4, 1), (1, 2, 0), (2, 2, 1), (3, 1, 0)]
    assert [r[3] for r in out] == pytest.approx([75.0, 75.0, 37.5, 37.5])


def _below(links):
    """Everyone from whom following links leads to a manager, never the manager."""
    found = {}
    for start in links:
        at, seen = links.get(start), set()
        while at is not None and at not in seen:
            seen.add(at)
            if at != start:
                found.setdefault(at, set()).add(start)
            at = links.get(at)
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_span_of_control_equals_walking_every_link(spark, seed):
    rng = random.Random(seed)
    # Random managers make circles; a long chain and an unknown manager are added.
    pay = {i: rng.choice([None, i, rng.randint(1, 30), rng.randint(1, 30)]) for i in range(1, 31)}
    pay |= {i: i + 1 for i in range(40, 55)} | {60: 99}
    status = {i: rng.choice(["Active", "Terminated", None]) for i in pay if i % 7}
    emp = spark.createDataFrame(list(status.items()), "EmpID bigint, EmployeeStatus string")
    payroll = spark.createDataFrame([*pay.items(), (60, 99)], "employee_id bigint, manager_id bigint")
    links = {k: v for k, v in pay.items() if v not in (None, k)}
    want = {}
    for boss, people in _below(links).items():
        people = people & set(status)
        direct = [p for p in people if links[p] == boss]
        if people:
            gone = sum(status[p] == "Terminated" for p in people)
            want[boss] = (len(direct), sum(status[p] == "Active" for p in direct), len(people), gone)
    out = _rows(managers.manager_span_and_attrition(emp, payroll), "manager_id")
    got = {k: (r.direct_reports, r.direct_active, r.all_reports, round(r.all_attrition_pct * r.all_reports / 100)) for k, r in out.items()}
    assert got == want
    assert all((r.direct_attrition_pct is None) == (r.direct_reports == 0) for r in out.values())


def test_dashboard_counts_each_employee_once(spark):
    dims = "DepartmentType string, EmployeeType string, GenderCode string, PayZone string, PerformanceScore string, EmployeeStatus string"
    emp = spark.createDataFrame(
        [(1, "Sales", "a", "F", "z", "p", "Active"), (2, "Sales", "a", None, "z", "p", "Terminated"), (3, "IT", "a", "F", "z", "p", "Active")], f"EmpID bigint, {dims}"
    )
    eng = spark.createDataFrame([(1, 4, None), (1, 5, None), (3, 1, 1)], "EmployeeID bigint, EngagementScore int, SatisfactionScore int")
    trn = spark.createDataFrame([(1, "Passed", "10.25"), (1, "Failed", None)], "EmployeeID bigint, TrainingOutcome string, TrainingCost string")
    trn = trn.withColumn("TrainingCost", trn.TrainingCost.cast("decimal(10,2)"))
    out = _rows(retention.department_dashboard(emp, eng, trn, ("Sales",)), "dimension", "category")
    assert tuple(out["DepartmentType", "Sales"])[2:] == (2, 100.0, 50.0, 4.5, None, 2, 50.0, 10.25)
    assert tuple(out["GenderCode", None])[2:] == (1, 50.0, 100.0, None, None, 0, None, None)
    assert len(out) == 8


def test_applying_an_export_adds_changes_and_keeps_then_does_nothing(spark):
    schema = "EmpID bigint, EmployeeStatus string, ExitDate date, DepartmentType string, CurrentEmployeeRating int"
    same, old, new = (1, None, None, "IT", 3), (2, "Active", None, "IT", 3), (2, "Terminated", D(2024, 8, 1), "IT", 3)
    added, absent = (3, None, None, None, None), (4, "Active", None, "IT", 1)
    replace_table(spark.createDataFrame([same, old, absent], schema), "apply_test", "employees")
    export = spark.createDataFrame([same, new, added], schema)
    log = {tuple(r) for r in load.apply_employee_export(spark, export, "apply_test").collect()}
    assert log == {(2, "changed", "Active", "Terminated", D(2024, 8, 1)), (3, "added", None, None, None)}
    assert {tuple(r) for r in read_table(spark, "apply_test", "employees").select(export.columns).collect()} == {same, new, added, absent}
    assert load.apply_employee_export(spark, export, "apply_test").isEmpty()


def test_repeated_rows_of_many_splits_are_dropped_in_more_parts(spark):
    rows = spark.range(0, 600, 1, 6).selectExpr("id % 300 as employee_id", "cast(id % 300 as string) as survey_date")
    found = clean.distinct_rows(rows, "engagement")
    assert found.rdd.getNumPartitions() == 48  # the session's width is 8
    assert sorted(r.employee_id for r in found.collect()) == list(range(300))
    assert clean.distinct_rows(rows.coalesce(1), "engagement").count() == 300


def test_csv_exports_keep_text_and_profile_filled_and_distinct_values(spark, tmp_path):
    (tmp_path / "employees.csv").write_text('﻿EmpID,Title,DepartmentType,StartDate\n1,"a, ""b""\nc",IT,01-Jan-20\n2,,it,\n', "utf-8")
    (tmp_path / "engagement.csv").write_text("Employee ID,Engagement Score\n", "utf-8")
    (tmp_path / "training.csv").write_text("Employee ID,Training Duration(Days)\n1,3\n", "utf-8")
    (tmp_path / "recruitment.csv").write_text("Applicant ID,Zip Code\n1,00501\n", "utf-8")
    out = _rows(load.load_csv_exports(spark, str(tmp_path), "csv_test"), "table_name", "column_name")
    assert tuple(out["employees", "Title"])[2:] == (2, 1, 1)
    assert tuple(out["employees", "EmpID"])[2:] == (2, 2, 2)
    assert tuple(out["engagement", "EmployeeID"])[2:] == (0, 0, 0)
    assert tuple(out["training", "TrainingDurationDays"])[2:] == (1, 1, 1)
    titles = {r.Title for r in read_table(spark, "csv_test", "employees").collect()}
    assert titles == {'a, "b"\nc', None}
    assert read_table(spark, "csv_test", "recruitment").first().ZipCode == "00501"


def test_profile_does_not_count_empty_text_as_filled(spark):
    (row,) = quality.column_profile({"t": spark.createDataFrame([("",), ("x",), ("X",), (None,)], "c string")}).collect()
    assert tuple(row) == ("t", "c", 4, 2, 2)
