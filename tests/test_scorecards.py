"""Band edges and odd rows of the scorecards, on small hand-built clean tables.

Names and values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from staffwise.plans import scorecards

D = dt.date
AS_OF = D(2025, 1, 1)
EMP_SCHEMA = (
    "EmpID bigint, StartDate date, ExitDate date, EmployeeStatus string, DOB date, "
    "DepartmentType string, GenderCode string, CurrentEmployeeRating int"
)


def _emp(spark, rows):
    return spark.createDataFrame(rows, EMP_SCHEMA)


def test_age_band_edges_and_age_at_exit(spark):
    rows = [
        # 25th birthday on the report day: 25, not under 25.
        (1, D(2020, 1, 1), None, "Active", D(2000, 1, 1), "Sales", "Female", 4),
        # 25th birthday one day after the report day: still 24.
        (2, D(2020, 1, 1), None, "Active", D(2000, 1, 2), "Sales", "Male", 2),
        # Leaver counted at the age they left (24), though 34 on the report day.
        (3, D(2012, 6, 1), D(2015, 3, 1), "voluntarily terminated ", D(1990, 6, 1), "IT", None, None),
        # Birth date after the end and missing birth date: NULL band.
        (4, D(2020, 1, 1), None, "Active", D(2030, 1, 1), "IT", "Male", 3),
        (5, D(2020, 1, 1), None, "Terminated", None, "IT", "Male", 5),
        # 55 exactly.
        (6, D(2001, 1, 1), None, "Active", D(1970, 1, 1), "IT", "Female", 1),
    ]
    out = {r["age_band"]: r for r in scorecards.attrition_by_age_band(_emp(spark, rows), AS_OF).collect()}
    assert out["25-34"]["employees"] == 1
    assert out["under 25"]["employees"] == 2 and out["under 25"]["attrited"] == 1
    assert out["under 25"]["attrition_rate_pct"] == 50.0
    assert out["under 25"]["avg_tenure_years"] == 3.5  # 5 years, and 2 years at exit
    assert out["under 25"]["avg_rating"] == 2.0  # the leaver has no rating
    assert out[None]["employees"] == 2 and out[None]["attrited"] == 1
    assert out["55 and over"]["employees"] == 1
    assert set(out) == {"under 25", "25-34", "55 and over", None}


def test_exits_by_year_splits_kinds_and_keeps_missing_years(spark):
    rows = [
        (1, D(2010, 5, 1), D(2020, 4, 30), "VOLUNTARILY TERMINATED", None, "Sales", "Female", 3),
        (2, D(2019, 1, 1), D(2020, 1, 1), "Terminated for Cause", None, "Sales", "Male", 2),
        (3, D(2019, 1, 1), D(2020, 7, 1), "Terminated", None, "Sales", "Male", None),
        (4, D(2019, 1, 1), None, "Voluntarily Terminated", None, "Sales", "Male", 4),
        (5, D(2019, 1, 1), D(2020, 7, 1), "Active", None, "Sales", "Male", 5),
        # Start after exit: no tenure.
        (6, D(2021, 1, 1), D(2020, 7, 1), "Terminated", None, "Sales", "Male", 1),
    ]
    out = {r["exit_year"]: r for r in scorecards.exits_by_year(_emp(spark, rows)).collect()}
    y = out[2020]
    assert (y["leavers"], y["voluntary"], y["for_cause"], y["other_terminated"]) == (4, 1, 1, 2)
    assert y["voluntary_pct"] == 25.0
    assert y["avg_tenure_at_exit"] == 3.67  # 9, 1 and 1 years; the sixth has none
    assert y["avg_rating"] == 2.0
    assert out[None]["leavers"] == 1 and out[None]["voluntary"] == 1


def test_gender_gap_needs_ratings_on_both_sides(spark):
    rows = [
        (1, None, None, "Active", None, "Sales", "Female", 4),
        (2, None, None, "Active", None, "Sales", "female", 3),
        (3, None, None, "Terminated", None, "Sales", "Male", 3),
        (4, None, None, "Active", None, "Sales", "X", 1),
        (5, None, None, "Active", None, "IT", "Male", None),
        (6, None, None, "Active", None, "IT", "Female", 5),
    ]
    out = {r["DepartmentType"]: r for r in scorecards.gender_gap_by_department(_emp(spark, rows)).collect()}
    s = out["Sales"]
    assert (s["women"], s["men"]) == (2, 1)
    assert (s["women_avg_rating"], s["men_avg_rating"], s["rating_gap"]) == (3.5, 3.0, 0.5)
    assert (s["women_attrition_pct"], s["men_attrition_pct"]) == (0.0, 100.0)
    assert out["IT"]["men_avg_rating"] is None and out["IT"]["rating_gap"] is None


def test_experience_bands_and_salary_means(spark):
    rows = [
        (2, "PhD", Decimal("30000.01"), "Offered"),
        (3, "PhD", Decimal("40000.00"), "rejected"),
        (5, "PhD", None, "OFFERED"),
        (16, "PhD", Decimal("90000.00"), "Applied"),
        (-1, "PhD", Decimal("50000.00"), "Applied"),
        (None, "PhD", Decimal("50000.03"), "Applied"),
    ]
    rec = spark.createDataFrame(
        rows, "YearsOfExperience int, EducationLevel string, DesiredSalary decimal(10,2), Status string"
    )
    out = {r["experience_band"]: r for r in scorecards.applicant_salary_by_experience(rec).collect()}
    assert out["0-2 years"]["offered"] == 1
    b = out["3-5 years"]
    assert (b["applicants"], b["offered"], b["offer_rate_pct"], b["avg_desired_salary"]) == (2, 1, 50.0, 40000.0)
    assert out["16+ years"]["max_desired_salary"] == 90000.0
    assert out[None]["applicants"] == 2 and out[None]["avg_desired_salary"] == 50000.02
    assert set(out) == {"0-2 years", "3-5 years", "16+ years", None}


def test_headcount_by_year_fills_quiet_years_and_skips_bad_spells(spark):
    rows = [
        (1, D(2018, 3, 1), D(2020, 6, 1), "Terminated", None, "IT", "Male", 3),
        (2, D(2018, 7, 1), None, "Active", None, "IT", "Female", 3),
        (3, D(2020, 1, 1), None, "Active", None, "IT", "Female", 3),
        # No start date, and an exit before the start: both left out.
        (4, None, D(2019, 1, 1), "Terminated", None, "IT", "Male", 3),
        (5, D(2022, 1, 1), D(2021, 1, 1), "Terminated", None, "IT", "Male", 3),
    ]
    out = [tuple(r) for r in scorecards.headcount_by_year(_emp(spark, rows)).collect()]
    assert out == [
        (2018, 2, 0, 0, 2, 2, 0.0),
        (2019, 0, 0, 2, 2, 0, 0.0),
        (2020, 1, 1, 2, 2, 0, 50.0),
    ]


def test_headcount_by_year_leaves_out_what_lies_ahead(spark):
    rows = [
        (1, D(2023, 3, 1), D(2026, 2, 1), "Active", None, "IT", "Male", 3),
        (2, D(2025, 7, 1), None, "Future Start", None, "IT", "Female", 3),
        (3, D(2024, 5, 1), D(2024, 9, 1), "Terminated", None, "IT", "Female", 3),
    ]
    out = [tuple(r) for r in scorecards.headcount_by_year(_emp(spark, rows), AS_OF).collect()]
    assert out == [(2023, 1, 0, 0, 1, 1, 0.0), (2024, 1, 1, 1, 1, 0, 100.0)]


def test_engagement_by_tenure_band_uses_service_at_the_survey(spark):
    rows = [
        (1, D(2020, 6, 15), None, "Active", None, "IT", "Male", 3),
        (2, D(2000, 1, 1), D(2023, 1, 1), "Terminated", None, "IT", "Male", 3),
        (4, None, None, "Active", None, "IT", "Male", 3),
    ]
    eng = spark.createDataFrame(
        [
            # One day short of a year, exactly a year, and three years of service.
            (1, "14-06-2021", 5, 4, None),
            (1, "15-06-2021", 3, None, None),
            (1, "15-06-2023", 1, 2, 3),
            (2, "01-05-2022", 2, 2, 2),
            (2, "01-06-2022", 3, 3, 3),
            # Before the start, without a start, without a date, and by nobody known.
            (1, "01-01-2020", 5, 5, 5),
            (4, "01-05-2022", 1, 1, 1),
            (2, None, 3, 3, 3),
            (99, "01-05-2022", 5, 5, 5),
        ],
        "EmployeeID bigint, SurveyDate string, EngagementScore int, SatisfactionScore int, WorkLifeBalanceScore int",
    )
    out = [tuple(r) for r in scorecards.engagement_by_tenure_band(_emp(spark, rows), eng).collect()]
    assert out == [
        (None, 3, 3, 3.0, 3.0, 3.0),
        ("under 1 year", 1, 1, 5.0, 4.0, None),
        ("1-2 years", 1, 1, 3.0, None, None),
        ("3-5 years", 1, 1, 1.0, 2.0, 3.0),
        ("over 10 years", 1, 2, 2.5, 2.5, 2.5),
    ]
