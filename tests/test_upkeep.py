"""Department totals and employee history kept up to date, on small tables made up for the tests."""

import datetime as dt

import pytest

from staffwise.operators.intervals import join_within_days
from staffwise.plans import retention, upkeep
from staffwise.sources.tables import read_table

D = dt.date
EMP = "EmpID bigint, DepartmentType string, EmployeeStatus string, ExitDate date, CurrentEmployeeRating int"
ENG = "EmployeeID bigint, EngagementScore int, SatisfactionScore int, WorkLifeBalanceScore int"
TRN = "EmployeeID bigint, TrainingOutcome string, TrainingCost decimal(10,2), TrainingDate date"


def _tables(spark, emp, eng, trn):
    from decimal import Decimal

    return {
        "employees": spark.createDataFrame([(i, d, s, None, r) for i, d, s, r in emp], EMP),
        "engagement": spark.createDataFrame([(i, e, s, None) for i, e, s in eng], ENG),
        "training": spark.createDataFrame([(i, o, c and Decimal(c), None) for i, o, c in trn], TRN),
    }


def test_summary_follows_hires_moves_and_new_answers(spark):
    before = _tables(
        spark,
        [(1, "IT", "Active", 4), (2, "IT", "Active", 2), (3, "HR", "Active", None), (4, "Old", "Active", 5), (5, None, "Active", 1)],
        [(1, 5, 5), (2, 1, None), (4, 3, 3), (99, 1, 1)],
        [(1, "Passed", "10.50"), (2, "Failed", None), (3, None, "1.00")],
    )
    after = _tables(  # 2 moves to HR and leaves, 4 moves to IT, 6 is new, 3 answers for the first time
        spark,
        [(1, "IT", "Active", 4), (2, "HR", "Terminated", 2), (3, "HR", "Active", None), (4, "IT", "Active", 5), (5, None, "Active", 1), (6, "New", "Active", 3)],
        [(1, 5, 5), (2, 1, None), (4, 3, 3), (99, 1, 1), (3, 4, 2)],
        [(1, "Passed", "10.50"), (2, "Failed", None), (3, None, "1.00"), (2, "Passed", "2.49")],
    )
    upkeep.store_department_totals(upkeep.department_totals(*before.values()), "hr_sums", "first")
    changed = spark.createDataFrame([(i,) for i in (2, 4, 6, 3, 2)], "EmpID bigint")
    for _ in range(2):  # the second time changes nothing
        totals = upkeep.update_department_totals(spark, before, after, changed, "hr_sums", "second")
        rows = {r[0]: tuple(r)[1:] for r in upkeep.department_summary(totals).collect()}
        assert rows == {
            "IT": (2, 2, 4.5, 4.0, 4.0, 100.0, 11.0, 0.0),
            "HR": (1, 2, 2.0, 2.5, 2.0, 50.0, 3.0, 50.0),
            "New": (0, 1, 3.0, None, None, None, None, 0.0),
        }
    columns = [c for c in totals.columns if c not in ("previous_headcount", "batch")]
    fresh = {tuple(r) for r in upkeep.department_totals(*after.values()).select(columns).collect()}
    assert {tuple(r) for r in totals.where("headcount > 0").select(columns).collect()} == fresh


def test_history_keeps_one_version_per_unbroken_run(spark):
    def take(day, *rows):
        return upkeep.record_employee_export(spark, spark.createDataFrame(rows, EMP), day, "hr_versions")

    a, b, c = D(2021, 1, 1), D(2022, 1, 1), D(2023, 1, 1)
    one, two = (1, "IT", "Active", None, 3), (2, "IT", "Active", None, None)
    gone = (1, "IT", "Terminated", D(2022, 5, 5), 3)
    take(a, one, two)
    take(b, one)  # 2 is missing for a year
    for _ in range(2):
        history = take(c, gone, two, (3, None, None, None, None))
        assert sorted((r.EmpID, r.valid_from, r.valid_to) for r in history.collect()) == [(1, a, c), (1, c, None), (2, a, b), (2, c, None), (3, c, None)]
    assert {tuple(r) for r in upkeep.employees_on(history, D(2022, 12, 31)).collect()} == {one}
    assert {tuple(r) for r in upkeep.employees_on(history, c).select(*EMP.replace(",", "").split()[::2]).collect()} == {gone, two, (3, None, None, None, None)}
    with pytest.raises(ValueError, match="too late"):
        take(b, one)

    sessions = spark.createDataFrame([(1, D(2022, 3, 3)), (1, c), (2, D(2022, 6, 6)), (1, None)], "EmployeeID bigint, TrainingDate date")
    joined = upkeep.with_employee_version(sessions, read_table(spark, "hr_versions", "employee_history"), "TrainingDate")
    found = {(r.EmployeeID, r.TrainingDate): r.EmployeeStatus for r in joined.collect()}
    assert found == {(1, D(2022, 3, 3)): "Active", (1, c): "Terminated", (2, D(2022, 6, 6)): None, (1, None): None}


def test_engagement_counts_answers_within_thirty_days_but_not_the_day_itself(spark):
    trn = spark.createDataFrame([(1, D(2024, 3, 31), "a"), (1, D(2024, 3, 31), "a"), (1, D(2024, 4, 30), None), (2, D(2024, 1, 1), "b"), (1, None, "c")], "EmployeeID bigint, TrainingDate date, TrainingProgramName string")
    eng = spark.createDataFrame(
        [(1, "01-03-2024", 1), (1, "29-02-2024", 5), (1, "31-03-2024", 5), (1, "30-04-2024", 4), (1, "01-05-2024", 2), (1, "01-04-2024", None), (2, "bad", 3)],
        "EmployeeID bigint, SurveyDate string, EngagementScore int",
    )
    rows = {r[0]: tuple(r)[1:] for r in retention.engagement_after_training(trn, eng).collect()}
    assert rows == {"a": (2, 2, 1.0, 2, 4.0, 3.0), None: (1, 1, 5.0, 1, 2.0, -3.0), "b": (1, 0, None, 0, None, None)}


def test_engagement_counts_sessions_without_employee_and_reads_the_sessions_once(spark):
    # Repeated rows, and some without an employee, a date or a program.
    held = [(1, D(2024, 3, 1), "a"), (1, D(2024, 3, 1), "a"), (None, D(2024, 3, 1), "a"), (None, None, "a"), (1, None, "a"), (2, None, "c"), (None, D(2024, 3, 1), None)]
    trn = spark.createDataFrame(held, "EmployeeID bigint, TrainingDate date, TrainingProgramName string").repartition(2)
    eng = spark.createDataFrame([(1, "02-03-2024", 4), (1, "02-03-2024", 4), (None, "02-03-2024", 1), (1, None, 1)], "EmployeeID bigint, SurveyDate string, EngagementScore int")
    out = retention.engagement_after_training(trn, eng)
    assert {tuple(r) for r in out.collect()} == {("a", 3, 0, None, 4, 4.0, None), (None, 1, 0, None, 0, None, None)}
    assert retention.engagement_after_training(trn.limit(0), eng).isEmpty()
    # Once run, the plan tells that the counted sessions were taken from the first time.
    assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("days", [1, 7, 30])
def test_rows_within_days_meet_once_wherever_the_stretches_begin(spark, days):
    numbers = range(-3 * days, 3 * days + 1)  # days around 1 January 1970, where the count of days changes its sign
    dated = lambda name: spark.createDataFrame([(1, D(1970, 1, 1) + dt.timedelta(n)) for n in numbers] + [(1, None), (None, D(1970, 1, 1))], f"k int, {name} date")
    pairs = sorted((a, b) for a in numbers for b in numbers if abs(a - b) <= days)
    number = lambda day: (day - D(1970, 1, 1)).days
    found = join_within_days(dated("a"), dated("b"), "k", "a", "b", days)
    assert found.columns == ["k", "a", "b"] and sorted((number(r.a), number(r.b)) for r in found.collect()) == pairs
    kept = join_within_days(dated("a"), dated("b"), "k", "a", "b", days, "left")
    assert kept.count() == len(pairs) + 2 and kept.where("b is null").count() == 2


def test_an_export_is_computed_once_for_the_changes_and_the_table(spark):
    import uuid

    from pyspark.sql import functions as F

    from staffwise.plans.load import apply_employee_export
    from staffwise.sources.tables import read_table, replace_table

    schema = "EmpID bigint, EmployeeStatus string, DepartmentType string, CurrentEmployeeRating int, ExitDate date"
    stored = spark.createDataFrame([(1, "Active", "IT", 3, None), (3, "Active", "IT", 4, None)], schema)
    replace_table(stored, "hr_once", "employees")
    # A status that is another one each time the export is computed, made up for the test.
    status = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    export = spark.createDataFrame([(1, "", "IT", 3, None), (2, "", None, None, None)], schema).withColumn("EmployeeStatus", status())
    log = {r.EmpID: (r.change, r.old_status, r.new_status) for r in apply_employee_export(spark, export, "hr_once").collect()}
    now = {r.EmpID: r.EmployeeStatus for r in read_table(spark, "hr_once", "employees").collect()}
    assert log == {1: ("changed", "Active", now[1]), 2: ("added", None, now[2])} and now[3] == "Active"
