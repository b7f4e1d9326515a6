"""The attrition classifier learns a planted pattern and scores active staff."""

import datetime as dt
import random

from pyspark.sql import types as T

from staffwise.plans import attrition_model

EMP = T.StructType(
    [
        T.StructField("EmpID", T.LongType()),
        T.StructField("DepartmentType", T.StringType()),
        T.StructField("EmployeeStatus", T.StringType()),
        T.StructField("EmployeeType", T.StringType()),
        T.StructField("CurrentEmployeeRating", T.IntegerType()),
        T.StructField("PerformanceScore", T.StringType()),
        T.StructField("PayZone", T.StringType()),
        T.StructField("StartDate", T.DateType()),
        T.StructField("ExitDate", T.DateType()),
    ]
)
ENG = "EmployeeID bigint, SurveyDate string, EngagementScore int, SatisfactionScore int, WorkLifeBalanceScore int"
TRN = "EmployeeID bigint, TrainingOutcome string, TrainingCost decimal(10,2), TrainingDate date"


def _made_up_staff(n=3000, seed=3):
    """Invented employees: leavers have low ratings and low engagement (plus noise)."""
    rnd = random.Random(seed)
    emp, eng, trn = [], [], []
    for i in range(1, n + 1):
        leaves = rnd.random() < 0.3
        rating = rnd.choice([1, 2, 2, 3]) if leaves else rnd.choice([3, 4, 4, 5])
        if rnd.random() < 0.1:
            rating = rnd.randint(1, 5)
        status = rnd.choice(["Voluntarily Terminated", "Terminated for Cause"]) if leaves else "Active"
        start = dt.date(2010 + rnd.randint(0, 12), rnd.randint(1, 12), 1)
        exit_ = dt.date(2024, 6, 1) if leaves else None
        rating_v = None if rnd.random() < 0.02 else rating
        emp.append((i, rnd.choice(["Production", "Sales", "IT/IS"]), status, "Full-Time", rating_v,
                    "PIP" if rating <= 2 else "Fully Meets", rnd.choice(["Zone A", "Zone B"]), start, exit_))
        for _ in range(rnd.randint(0, 3)):
            score = rnd.randint(1, 3) if leaves else rnd.randint(3, 5)
            eng.append((i, "01-03-2023", score, score, rnd.randint(1, 5)))
        for _ in range(rnd.randint(0, 2)):
            trn.append((i, rnd.choice(["Passed", "Failed", None]), None, dt.date(2023, 5, 1)))
    return emp, eng, trn


def test_held_out_auc_on_planted_pattern(spark):
    emp, eng, trn = _made_up_staff()
    e = spark.createDataFrame(emp, EMP)
    g = spark.createDataFrame(eng, ENG)
    t = spark.createDataFrame(trn, TRN)
    features = attrition_model.employee_features(e, g, t, "2024-01-01", "2025-01-01")
    fitted = attrition_model.fit_classifier(features)
    assert fitted.holdout_rows > 300
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.85
    scored = attrition_model.score_active(fitted, attrition_model.employee_features(e, g, t, "2025-01-01"))
    assert scored.count() == sum(1 for r in emp if r[2] == "Active")
    probs = [r.attrition_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_exit_shows_in_the_label_alone(spark):
    """The same person, leaving or staying, has the same inputs."""
    staff = [
        (1, "IT/IS", "Active", "Full-Time", 3, "PIP", "Zone A", dt.date(2020, 1, 1), None),
        (2, "IT/IS", "Terminated", "Full-Time", 3, "PIP", "Zone A", dt.date(2020, 1, 1), dt.date(2024, 3, 1)),
        (3, "IT/IS", "Terminated", "Full-Time", 3, "PIP", "Zone A", dt.date(2020, 1, 1), dt.date(2023, 3, 1)),
        (4, "IT/IS", "Active", "Full-Time", 3, "PIP", "Zone A", dt.date(2024, 2, 1), None),
    ]
    surveys = [(i, day, s, s, s) for i in (1, 2) for day, s in (("01-05-2023", 4), ("01-02-2024", i))]
    sessions = [(i, "Passed", None, day) for i in (1, 2) for day in (dt.date(2023, 5, 1), dt.date(2024, 2, i))][:-1]
    found = attrition_model.employee_features(
        spark.createDataFrame(staff, EMP), spark.createDataFrame(surveys, ENG), spark.createDataFrame(sessions, TRN),
        "2024-01-01", "2025-01-01",
    )
    rows = {r.EmpID: r.asDict() for r in found.collect()}
    assert {i: r["label"] for i, r in rows.items()} == {1: 0.0, 2: 1.0}
    inputs = (*attrition_model.NUMERIC_FEATURES, *attrition_model.CATEGORICAL_FEATURES)
    assert [rows[1][c] for c in inputs] == [rows[2][c] for c in inputs]


def test_job_scores_every_active_employee(spark, data_root):
    from staffwise import jobs

    folder = f"{data_root}/sf0.001"
    scored = jobs.attrition_classifier(spark, folder)
    active = jobs.headcount_by_status(spark, folder).where("EmployeeStatus = 'Active'").first()
    assert scored.count() == active.total
    assert scored.select("EmpID").distinct().count() == active.total


def test_people_without_a_start_date_are_scored_but_not_learnt_from(spark):
    emp, eng, trn = _made_up_staff(400)
    emp += [(1000 + i, "Sales", "Active", "Full-Time", 3, "Fully Meets", "Zone A", None, None) for i in range(5)]
    e, g, t = spark.createDataFrame(emp, EMP), spark.createDataFrame(eng, ENG), spark.createDataFrame(trn, TRN)
    past = attrition_model.employee_features(e, g, t, "2024-01-01", "2025-01-01")
    assert past.where("EmpID >= 1000").count() == 0
    scored = attrition_model.score_active(attrition_model.fit_classifier(past), attrition_model.employee_features(e, g, t, "2025-01-01"))
    found = scored.where("EmpID >= 1000").collect()
    assert len(found) == 5 and all(0 <= r.attrition_probability <= 1 for r in found)
