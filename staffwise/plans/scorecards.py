"""Compact department scorecards and per-employee totals built on the reports.

These roll the row-level reports up to one row per department and label, and
expose the per-employee pre-aggregates that keep department KPIs exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import completed_years, first_of_month, parse_day_month_year
from staffwise.functions.rounding import cents, exact_ratio, percent
from staffwise.functions.vocabulary import count_where, is_attrited, is_successful
from staffwise.plans.clean import distinct_rows
from staffwise.plans.reports import (
    DEFAULT_AS_OF,
    _as_of,
    _z_columns,
    department_outlier_stats,
    flight_risk,
    survey_totals,
    tenure_retention_risk,
    training_totals,
)

DEPT = "DepartmentType"
RATING = "CurrentEmployeeRating"


def retention_risk_summary(emp: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Long-serving active employees per department and retention-risk label."""
    rows = tenure_retention_risk(emp, as_of=as_of)
    agg = rows.groupBy(DEPT, "retention_risk").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("tenure_years").alias("_t")
    )
    return agg.select(
        DEPT,
        "retention_risk",
        "employees",
        exact_ratio("_t", "employees", 2).alias("avg_tenure_years"),
    ).orderBy(F.col(DEPT).asc_nulls_first(), "retention_risk")


def flight_risk_summary(emp: DataFrame, eng: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flagged flight-risk responses and distinct employees per department and label."""
    rows = flight_risk(emp, eng, as_of=as_of)
    per_emp = rows.groupBy(DEPT, "flight_risk", "EmpID").agg(F.count(F.lit(1)).alias("_r"))
    agg = per_emp.groupBy(DEPT, "flight_risk").agg(
        F.sum("_r").cast("bigint").alias("responses"),
        F.count(F.lit(1)).alias("employees"),
    )
    return agg.orderBy(F.col(DEPT).asc_nulls_first(), "flight_risk")


def rating_outlier_counts(emp: DataFrame, threshold: float = 2) -> DataFrame:
    """High and low rating outliers per department, with the department statistics."""
    stats = department_outlier_stats(emp)
    joined = emp.join(stats, DEPT, "inner")
    z, _ = _z_columns(threshold)
    per_dept = joined.groupBy(DEPT).agg(
        count_where(z > threshold).alias("high_outliers"),
        count_where(z < -threshold).alias("low_outliers"),
    )
    out = per_dept.join(stats.select(DEPT, "_rcnt", "dept_mean", "dept_stddev"), DEPT, "inner")
    has = F.col("_rcnt") > 0
    return out.select(
        DEPT,
        "high_outliers",
        "low_outliers",
        F.when(has, F.col("dept_mean")).alias("dept_mean"),
        F.when(has, F.col("dept_stddev")).alias("dept_stddev"),
    ).orderBy(DEPT)


def department_median_rating(emp: DataFrame) -> DataFrame:
    """Exact median of the non-null ratings per department.

    ``median`` keeps a count per distinct value while it aggregates, so its state
    is bounded by the rating scale and it combines partial results map-side.
    """
    agg = emp.groupBy(DEPT).agg(
        F.count(RATING).alias("rated"), F.median(RATING).alias("median_rating")
    )
    return agg.select(DEPT, "rated", F.col("median_rating").cast("double")).orderBy(
        F.col(DEPT).asc_nulls_first()
    )


def employee_training_totals(emp: DataFrame, trn: DataFrame) -> DataFrame:
    """Per trained employee: sessions, graded and successful sessions, spend and dates."""
    totals = training_totals(trn)
    joined = emp.select("EmpID", DEPT).join(totals, "EmpID", "inner")
    return joined.select(
        "EmpID",
        DEPT,
        "sessions",
        "graded",
        "successful",
        F.col("cost_sum").cast("decimal(20,2)").alias("total_cost"),
        "first_training",
        "last_training",
    )


def engagement_by_department(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Survey coverage and mean scores per department (responses of known employees)."""
    joined = emp.select("EmpID", DEPT).join(survey_totals(eng), "EmpID", "left")
    agg = joined.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("responses").alias("surveyed"),
        F.coalesce(F.sum("responses"), F.lit(0)).cast("bigint").alias("responses"),
        *[F.sum(c).alias(c) for c in ("eng_sum", "eng_cnt", "sat_sum", "sat_cnt", "wlb_sum", "wlb_cnt")],
    )
    return agg.select(
        DEPT,
        "headcount",
        "surveyed",
        percent("surveyed", "headcount", 1).alias("coverage_pct"),
        "responses",
        exact_ratio("eng_sum", "eng_cnt", 2).alias("avg_engagement"),
        exact_ratio("sat_sum", "sat_cnt", 2).alias("avg_satisfaction"),
        exact_ratio("wlb_sum", "wlb_cnt", 2).alias("avg_wlb"),
    ).orderBy(F.col("headcount").desc(), F.col(DEPT).asc_nulls_first())


def training_coverage_by_department(emp: DataFrame, trn: DataFrame) -> DataFrame:
    """Share of each department's employees with training, and sessions per trainee."""
    joined = emp.select("EmpID", DEPT).join(training_totals(trn), "EmpID", "left")
    agg = joined.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("sessions").alias("trained"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
    )
    return agg.select(
        DEPT,
        "headcount",
        "trained",
        percent("trained", "headcount", 1).alias("coverage_pct"),
        "sessions",
        exact_ratio("sessions", "trained", 2).alias("sessions_per_trained"),
    ).orderBy(F.col("headcount").desc(), F.col(DEPT).asc_nulls_first())


def training_roi_by_program(trn: DataFrame) -> DataFrame:
    """Training success and cost per program, over all sessions."""
    agg = trn.groupBy("TrainingProgramName").agg(
        F.count(F.lit(1)).alias("total_trainings"),
        count_where(is_successful()).alias("successful"),
        F.sum("TrainingCost").alias("_cost"),
    )
    c = cents("_cost")
    return agg.select(
        "TrainingProgramName",
        "total_trainings",
        "successful",
        percent("successful", "total_trainings", 1).alias("success_rate_pct"),
        exact_ratio(c, F.lit(100), 0).alias("total_cost"),
        exact_ratio(c, F.col("successful") * 100, 0).alias("cost_per_success"),
    ).orderBy(F.col("total_trainings").desc(), F.col("TrainingProgramName").asc_nulls_first())


def applicant_contact_quality(raw_rec: DataFrame) -> DataFrame:
    """Junk and missing phone numbers and unparseable birth dates per education level.

    Works on distinct raw applicant rows, so junk is counted before cleaning
    replaces it with NULL.
    """
    rows = distinct_rows(raw_rec, "recruitment")
    agg = rows.groupBy(F.trim(F.col("education_level")).alias("EducationLevel")).agg(
        F.count(F.lit(1)).alias("applicants"),
        count_where(F.col("phone_number").contains("#")).alias("junk_phones"),
        count_where(F.col("phone_number").isNull()).alias("missing_phones"),
        count_where(parse_day_month_year(F.trim(F.col("date_of_birth"))).isNull()).alias(
            "bad_birth_dates"
        ),
    )
    return agg.orderBy(F.col("applicants").desc(), F.col("EducationLevel").asc_nulls_first())


def survey_trend_by_month(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Respondents, responses and mean scores per department and survey month.

    Survey dates are day-first text; a date that does not parse gives a NULL
    month, kept as its own row. Responses are first reduced to one row per
    employee and month (partial aggregation), so a prolific respondent is one row
    when the responses meet the employee table. Responses of unknown employees
    have no department and are left out, as in the other survey reports.
    """
    month = first_of_month(parse_day_month_year("SurveyDate"))
    per_emp = eng.groupBy(F.col("EmployeeID").alias("EmpID"), month.alias("survey_month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("EngagementScore").alias("eng_sum"),
        F.count("EngagementScore").alias("eng_cnt"),
        F.sum("SatisfactionScore").alias("sat_sum"),
        F.count("SatisfactionScore").alias("sat_cnt"),
        F.sum("WorkLifeBalanceScore").alias("wlb_sum"),
        F.count("WorkLifeBalanceScore").alias("wlb_cnt"),
    )
    joined = emp.select("EmpID", DEPT).join(per_emp, "EmpID")
    agg = joined.groupBy(DEPT, "survey_month").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum("responses").cast("bigint").alias("responses"),
        *[F.sum(c).alias(c) for c in ("eng_sum", "eng_cnt", "sat_sum", "sat_cnt", "wlb_sum", "wlb_cnt")],
    )
    return agg.select(
        DEPT,
        "survey_month",
        "respondents",
        "responses",
        exact_ratio("eng_sum", "eng_cnt", 2).alias("avg_engagement"),
        exact_ratio("sat_sum", "sat_cnt", 2).alias("avg_satisfaction"),
        exact_ratio("wlb_sum", "wlb_cnt", 2).alias("avg_wlb"),
    ).orderBy(F.col(DEPT).asc_nulls_first(), F.col("survey_month").asc_nulls_first())


def training_effect_on_rating(emp: DataFrame, trn: DataFrame) -> DataFrame:
    """Trained versus untrained employees per department: rating and attrition.

    An employee is trained with at least one recorded session. Sessions are
    reduced to one row per employee before the join, so heavy trainees neither
    skew the join nor count twice.
    """
    trained_ids = trn.groupBy(F.col("EmployeeID").alias("EmpID")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    joined = emp.select("EmpID", DEPT, RATING, "EmployeeStatus").join(trained_ids, "EmpID", "left")
    agg = joined.groupBy(DEPT, F.col("sessions").isNotNull().alias("trained")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(RATING).alias("_rating_sum"),
        F.count(RATING).alias("_rating_cnt"),
        count_where(is_attrited()).alias("attrited"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
    )
    return agg.select(
        DEPT,
        "trained",
        "employees",
        "sessions",
        exact_ratio("_rating_sum", "_rating_cnt", 2).alias("avg_rating"),
        "attrited",
        percent("attrited", "employees", 1).alias("attrition_rate_pct"),
    ).orderBy(F.col(DEPT).asc_nulls_first(), F.col("trained").desc())


def tenure_cohort_attrition(emp: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Attrition per start-year cohort, and how early in tenure the leavers left.

    Tenure is in completed years from the start date to the exit date, or to
    ``as_of`` for employees without one; it is NULL for a start after that end.
    ``early_leavers`` are attrited employees whose tenure at exit is under two
    years. A start date that did not parse gives a NULL cohort, kept as a row.
    """
    end = F.coalesce(F.col("ExitDate"), _as_of(as_of))
    years = F.when(F.col("StartDate") <= end, completed_years("StartDate", end))
    rows = emp.select(
        F.year("StartDate").alias("start_year"),
        years.alias("_years"),
        is_attrited().alias("_attrited"),
    )
    agg = rows.groupBy("start_year").agg(
        F.count(F.lit(1)).alias("employees"),
        count_where(F.col("_attrited")).alias("attrited"),
        count_where(F.col("_attrited") & (F.col("_years") < 2)).alias("early_leavers"),
        F.sum("_years").alias("_ysum"),
        F.count("_years").alias("_ycnt"),
    )
    return agg.select(
        "start_year",
        "employees",
        "attrited",
        percent("attrited", "employees", 1).alias("attrition_rate_pct"),
        "early_leavers",
        percent("early_leavers", "attrited", 1).alias("early_leaver_pct"),
        exact_ratio("_ysum", "_ycnt", 2).alias("avg_tenure_years"),
    ).orderBy(F.col("start_year").asc_nulls_first())


def applicant_pipeline_by_job_title(rec: DataFrame) -> DataFrame:
    """Applicants at each hiring stage per job title and education level.

    Stage names are compared ignoring case. A title with many applicants and few
    offers is a role that is hard to fill.
    """
    status = F.lower(F.col("Status"))
    agg = rec.groupBy("JobTitle", "EducationLevel").agg(
        F.count(F.lit(1)).alias("applicants"),
        count_where(status == "applied").alias("applied"),
        count_where(status == "in review").alias("in_review"),
        count_where(status == "interviewing").alias("interviewing"),
        count_where(status == "offered").alias("offered"),
        count_where(status == "rejected").alias("rejected"),
    )
    return agg.select(
        "JobTitle",
        "EducationLevel",
        "applicants",
        "applied",
        "in_review",
        "interviewing",
        "offered",
        "rejected",
        percent("offered", "applicants", 1).alias("offer_rate_pct"),
        percent("rejected", "applicants", 1).alias("rejection_rate_pct"),
    ).orderBy(F.col("JobTitle").asc_nulls_first(), F.col("EducationLevel").asc_nulls_first())


def attrition_by_engagement_level(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Attrition per engagement level: does low engagement go with leaving?

    An employee's level is their mean engagement score over all their survey
    responses, rounded half away from zero to a whole score; employees without a
    scored response have a NULL level, kept as its own row. Responses are reduced
    to one row per employee before the join.
    """
    level = exact_ratio("eng_sum", "eng_cnt", 0).cast("int")
    per_emp = survey_totals(eng).select("EmpID", level.alias("engagement_level"))
    joined = emp.select("EmpID", "EmployeeStatus", RATING).join(per_emp, "EmpID", "left")
    agg = joined.groupBy("engagement_level").agg(
        F.count(F.lit(1)).alias("employees"),
        count_where(is_attrited()).alias("attrited"),
        F.sum(RATING).alias("_rating_sum"),
        F.count(RATING).alias("_rating_cnt"),
    )
    return agg.select(
        "engagement_level",
        "employees",
        "attrited",
        percent("attrited", "employees", 1).alias("attrition_rate_pct"),
        exact_ratio("_rating_sum", "_rating_cnt", 2).alias("avg_rating"),
    ).orderBy(F.col("engagement_level").asc_nulls_first())


# Age bands for the attrition-by-age report: label and lowest age, youngest first.
AGE_BANDS = [("under 25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55 and over", 55)]


def attrition_by_age_band(emp: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Attrition, tenure and rating per age band: do leavers cluster at some ages?

    Age is in completed years from the birth date to the exit date, or to
    ``as_of`` for employees without one, so a leaver is counted at the age they
    left. A birth date that is missing, did not parse or lies after that end gives
    a NULL band, kept as its own row. Tenure is measured the same way from the
    start date. All measures are sums and counts, so the grouping combines
    partial aggregates before its five-row shuffle.
    """
    end = F.coalesce(F.col("ExitDate"), _as_of(as_of))
    age = F.when(F.col("DOB") <= end, completed_years("DOB", end))
    band = None
    start = None
    for label, lowest in reversed(AGE_BANDS):
        band = F.when(age >= lowest, F.lit(label)) if band is None else band.when(age >= lowest, label)
        start = F.when(age >= lowest, F.lit(lowest)) if start is None else start.when(age >= lowest, lowest)
    tenure = F.when(F.col("StartDate") <= end, completed_years("StartDate", end))
    rows = emp.select(
        band.alias("age_band"),
        start.alias("_band_start"),
        is_attrited().alias("_attrited"),
        tenure.alias("_years"),
        F.col(RATING).alias("_rating"),
    )
    agg = rows.groupBy("age_band", "_band_start").agg(
        F.count(F.lit(1)).alias("employees"),
        count_where(F.col("_attrited")).alias("attrited"),
        F.sum("_years").alias("_ysum"),
        F.count("_years").alias("_ycnt"),
        F.sum("_rating").alias("_rsum"),
        F.count("_rating").alias("_rcnt"),
    )
    return agg.orderBy(F.col("_band_start").asc_nulls_first()).select(
        "age_band",
        "employees",
        "attrited",
        percent("attrited", "employees", 1).alias("attrition_rate_pct"),
        exact_ratio("_ysum", "_ycnt", 2).alias("avg_tenure_years"),
        exact_ratio("_rsum", "_rcnt", 2).alias("avg_rating"),
    )


def training_spend_by_year(trn: DataFrame) -> DataFrame:
    """Training volume, spend and success per year and session type.

    Shows how training spend and its success rate move over the years, split
    into internal and external sessions. A session date that did not parse gives
    a NULL year, kept as its own row. ``trainees`` counts distinct employees;
    spend figures are exact cents sums, rounded once at the end. Every measure
    is combined map-side before the shuffle on year and type, so the employee
    that carries a large share of all sessions adds no hot task.
    """
    agg = trn.groupBy(F.year("TrainingDate").alias("training_year"), "TrainingType").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("EmployeeID").alias("trainees"),
        count_where(is_successful()).alias("_ok"),
        F.sum(cents("TrainingCost")).alias("_cents"),
        F.count("TrainingCost").alias("_cost_cnt"),
        F.sum("TrainingDurationDays").alias("training_days"),
    )
    return agg.select(
        "training_year",
        "TrainingType",
        "sessions",
        "trainees",
        "training_days",
        exact_ratio("_cents", F.lit(100), 2).alias("total_cost"),
        exact_ratio("_cents", F.col("_cost_cnt") * 100, 2).alias("avg_cost_per_session"),
        percent("_ok", "sessions", 1).alias("success_rate_pct"),
    ).orderBy(F.col("training_year").asc_nulls_first(), F.col("TrainingType").asc_nulls_first())


def exits_by_year(emp: DataFrame) -> DataFrame:
    """Leavers per exit year and department, split by kind of exit.

    Leavers are employees whose status names a termination of any kind;
    ``voluntary`` and ``for_cause`` count the two named kinds (compared ignoring
    case), and the rest of the leavers are plain terminations. Tenure at exit is
    in completed years from the start date, NULL when a date is missing or the
    start lies after the exit. A leaver without a parsed exit date gives a NULL
    year, kept as its own row.
    """
    status = F.lower(F.col("EmployeeStatus"))
    years = F.when(F.col("StartDate") <= F.col("ExitDate"), completed_years("StartDate", "ExitDate"))
    leavers = emp.where(is_attrited()).select(
        F.year("ExitDate").alias("exit_year"),
        DEPT,
        (status == "voluntarily terminated").alias("_voluntary"),
        (status == "terminated for cause").alias("_for_cause"),
        years.alias("_years"),
        F.col(RATING).alias("_rating"),
    )
    agg = leavers.groupBy("exit_year", DEPT).agg(
        F.count(F.lit(1)).alias("leavers"),
        count_where(F.col("_voluntary")).alias("voluntary"),
        count_where(F.col("_for_cause")).alias("for_cause"),
        F.sum("_years").alias("_ysum"),
        F.count("_years").alias("_ycnt"),
        F.sum("_rating").alias("_rsum"),
        F.count("_rating").alias("_rcnt"),
    )
    return agg.select(
        "exit_year",
        DEPT,
        "leavers",
        "voluntary",
        "for_cause",
        (F.col("leavers") - F.col("voluntary") - F.col("for_cause")).alias("other_terminated"),
        percent("voluntary", "leavers", 1).alias("voluntary_pct"),
        exact_ratio("_ysum", "_ycnt", 2).alias("avg_tenure_at_exit"),
        exact_ratio("_rsum", "_rcnt", 2).alias("avg_rating"),
    ).orderBy(F.col("exit_year").asc_nulls_first(), F.col(DEPT).asc_nulls_first())


# Experience bands for applicants: label and fewest years, least experienced first.
EXPERIENCE_BANDS = [("0-2 years", 0), ("3-5 years", 3), ("6-10 years", 6), ("11-15 years", 11), ("16+ years", 16)]


def applicant_salary_by_experience(rec: DataFrame) -> DataFrame:
    """Desired salary and offer rate per experience band and education level.

    Shows what applicants ask for as experience grows, and whether the more
    experienced are offered more often. Applicants without a stated experience
    (or a negative one) form a NULL band, kept as a row. The mean salary is an
    exact cents sum over the applicants that state one, rounded once.
    """
    years = F.col("YearsOfExperience")
    band = None
    start = None
    for label, fewest in reversed(EXPERIENCE_BANDS):
        band = F.when(years >= fewest, F.lit(label)) if band is None else band.when(years >= fewest, label)
        start = F.when(years >= fewest, F.lit(fewest)) if start is None else start.when(years >= fewest, fewest)
    rows = rec.select(
        band.alias("experience_band"),
        start.alias("_band_start"),
        "EducationLevel",
        F.col("DesiredSalary").alias("_salary"),
        (F.lower(F.col("Status")) == "offered").alias("_offered"),
    )
    agg = rows.groupBy("experience_band", "_band_start", "EducationLevel").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.sum(cents("_salary")).alias("_cents"),
        F.count("_salary").alias("_salary_cnt"),
        F.min("_salary").alias("_min"),
        F.max("_salary").alias("_max"),
        count_where(F.col("_offered")).alias("offered"),
    )
    return agg.orderBy(
        F.col("_band_start").asc_nulls_first(), F.col("EducationLevel").asc_nulls_first()
    ).select(
        "experience_band",
        "EducationLevel",
        "applicants",
        exact_ratio("_cents", F.col("_salary_cnt") * 100, 2).alias("avg_desired_salary"),
        F.col("_min").cast("double").alias("min_desired_salary"),
        F.col("_max").cast("double").alias("max_desired_salary"),
        "offered",
        percent("offered", "applicants", 1).alias("offer_rate_pct"),
    )


def gender_gap_by_department(emp: DataFrame) -> DataFrame:
    """Headcount, mean rating and attrition of women and men per department.

    ``rating_gap`` is the women's mean rating minus the men's, from the exact
    means, rounded once; NULL when either group has no rating. Gender codes are
    compared ignoring case; other or missing codes count in neither group.
    """
    g = F.lower(F.col("GenderCode"))
    rated = F.col(RATING).isNotNull()
    parts = []
    for code, tag in (("female", "f"), ("male", "m")):
        is_g = g == code
        parts += [
            count_where(is_g).alias(f"_{tag}_n"),
            count_where(is_g & is_attrited()).alias(f"_{tag}_left"),
            F.sum(F.when(is_g, F.col(RATING))).alias(f"_{tag}_rsum"),
            count_where(is_g & rated).alias(f"_{tag}_rcnt"),
        ]
    agg = emp.groupBy(DEPT).agg(*parts)
    gap_num = F.col("_f_rsum") * F.col("_m_rcnt") - F.col("_m_rsum") * F.col("_f_rcnt")
    gap_den = F.col("_f_rcnt") * F.col("_m_rcnt")
    return agg.select(
        DEPT,
        F.col("_f_n").alias("women"),
        F.col("_m_n").alias("men"),
        exact_ratio("_f_rsum", "_f_rcnt", 2).alias("women_avg_rating"),
        exact_ratio("_m_rsum", "_m_rcnt", 2).alias("men_avg_rating"),
        exact_ratio(gap_num, gap_den, 2).alias("rating_gap"),
        percent("_f_left", "_f_n", 1).alias("women_attrition_pct"),
        percent("_m_left", "_m_n", 1).alias("men_attrition_pct"),
    ).orderBy(F.col(DEPT).asc_nulls_first())


def applications_by_month(rec: DataFrame) -> DataFrame:
    """Applications per month, with where they stand and what applicants ask for.

    ``open`` counts applications still in the pipeline (applied, in review or
    interviewing); stage names are compared ignoring case. An application date
    that did not parse gives a NULL month, kept as its own row. The mean desired
    salary is an exact cents sum, rounded once.
    """
    status = F.lower(F.col("Status"))
    agg = rec.groupBy(first_of_month("ApplicationDate").alias("application_month")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_where(status.isin("applied", "in review", "interviewing")).alias("open"),
        count_where(status == "offered").alias("offered"),
        count_where(status == "rejected").alias("rejected"),
        F.sum(cents("DesiredSalary")).alias("_cents"),
        F.count("DesiredSalary").alias("_salary_cnt"),
    )
    return agg.select(
        "application_month",
        "applications",
        "open",
        "offered",
        "rejected",
        percent("offered", "applications", 1).alias("offer_rate_pct"),
        exact_ratio("_cents", F.col("_salary_cnt") * 100, 2).alias("avg_desired_salary"),
    ).orderBy(F.col("application_month").asc_nulls_first())


def headcount_by_year(emp: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hires, exits, headcount and turnover per calendar year.

    Each employee is one spell from the start date to the exit date (open while
    there is none); spells without a start date, or ending before they start,
    are left out, and so is what happens after ``as_of``: future starters are not
    staff yet. ``headcount_start`` and ``headcount_end`` are the employees on
    the books at the start and end of the year, and ``turnover_pct`` is exits
    over the mean of the two. Every year from the first event to the last gets a
    row, also a year without events.

    The employee rows are reduced to one row per year and kind of event before
    anything else, so the running totals run over a table with one row per
    calendar year whatever the number of employees.
    """
    # The validity test goes into the event years rather than a filter on the
    # spell, so the date parsing is not repeated inside a pushed-down filter.
    ok = F.col("StartDate").isNotNull() & F.coalesce(F.col("ExitDate") >= F.col("StartDate"), F.lit(True))
    spells = emp.select(
        F.when(ok & (F.col("StartDate") <= _as_of(as_of)), F.year("StartDate")).alias("_hired"),
        F.when(ok & (F.col("ExitDate") <= _as_of(as_of)), F.year("ExitDate")).alias("_left"),
    )
    events = spells.select(
        F.explode(
            F.array(
                F.struct(F.col("_hired").alias("year"), F.lit(1).alias("hire"), F.lit(0).alias("exit")),
                F.struct(F.col("_left").alias("year"), F.lit(0).alias("hire"), F.lit(1).alias("exit")),
            )
        ).alias("e")
    ).where(F.col("e.year").isNotNull())
    per_year = events.groupBy(F.col("e.year").alias("year")).agg(
        F.sum("e.hire").cast("bigint").alias("hires"), F.sum("e.exit").cast("bigint").alias("exits")
    )
    years = per_year.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("year")
    )
    filled = years.join(per_year, "year", "left").select(
        "year",
        F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
    )
    # One row per calendar year: the running total needs no partitioning.
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("hires") - F.col("exits")).over(upto)
    counted = filled.select("year", "hires", "exits", end.cast("bigint").alias("headcount_end"))
    start = F.col("headcount_end") - F.col("hires") + F.col("exits")
    return counted.select(
        "year",
        "hires",
        "exits",
        start.alias("headcount_start"),
        "headcount_end",
        (F.col("hires") - F.col("exits")).alias("net_change"),
        percent(F.col("exits") * 2, start + F.col("headcount_end"), 1).alias("turnover_pct"),
    ).orderBy("year")


# Tenure bands in completed years of service: label and fewest years, newest first.
TENURE_BANDS = [("under 1 year", 0), ("1-2 years", 1), ("3-5 years", 3), ("6-10 years", 6), ("over 10 years", 11)]


_SCORES = {"EngagementScore": "eng", "SatisfactionScore": "sat", "WorkLifeBalanceScore": "wlb"}


def engagement_by_tenure_band(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Survey scores per band of service at the time of the survey: does engagement fade?

    Service is in completed years from the start date to the survey date, so one employee's
    answers spread over several bands. A missing date, or an answer from before the start,
    gives a NULL band, kept as a row. ``respondents`` counts employees with an answer in the
    band and ``responses`` their answers. Answers of unknown employees are left out.
    """
    answered = eng.groupBy(F.col("EmployeeID").alias("EmpID"), "SurveyDate").agg(
        F.count(F.lit(1)).alias("responses"),
        *[f(c).alias(n) for c, k in _SCORES.items() for f, n in ((F.sum, f"{k}_sum"), (F.count, f"{k}_cnt"))],
    )
    day = parse_day_month_year("SurveyDate")
    rows = answered.withColumn("_day", day).join(emp.select("EmpID", "StartDate"), "EmpID")
    years = F.when(F.col("StartDate") <= F.col("_day"), completed_years("StartDate", F.col("_day")))
    band = start = None
    for label, fewest in reversed(TENURE_BANDS):
        band = F.when(years >= fewest, F.lit(label)) if band is None else band.when(years >= fewest, label)
        start = F.when(years >= fewest, F.lit(fewest)) if start is None else start.when(years >= fewest, fewest)
    totals = ["responses", *(f"{k}_{part}" for k in _SCORES.values() for part in ("sum", "cnt"))]
    per_employee = rows.groupBy("EmpID", band.alias("tenure_band"), start.alias("_band_start")).agg(
        *[F.sum(c).alias(c) for c in totals]
    )
    agg = per_employee.groupBy("tenure_band", "_band_start").agg(
        F.count(F.lit(1)).alias("respondents"), *[F.sum(c).alias(c) for c in totals]
    )
    return agg.orderBy(F.col("_band_start").asc_nulls_first()).select(
        "tenure_band",
        "respondents",
        "responses",
        exact_ratio("eng_sum", "eng_cnt", 2).alias("avg_engagement"),
        exact_ratio("sat_sum", "sat_cnt", 2).alias("avg_satisfaction"),
        exact_ratio("wlb_sum", "wlb_cnt", 2).alias("avg_work_life_balance"),
    )


def performance_by_employment_type(emp: DataFrame) -> DataFrame:
    """Ratings, performance tiers and attrition per employment type.

    Compares full-time, part-time and contract staff: mean rating, the share of
    employees in the top tier (Exceeds) and on an improvement plan (PIP), and
    attrition. Tier names are compared ignoring case; shares are of all the
    type's employees.
    """
    tier = F.lower(F.col("PerformanceScore"))
    agg = emp.groupBy("EmployeeType").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(RATING).alias("_rsum"),
        F.count(RATING).alias("_rcnt"),
        count_where(tier == "exceeds").alias("_top"),
        count_where(tier == "pip").alias("_pip"),
        count_where(is_attrited()).alias("attrited"),
    )
    return agg.select(
        "EmployeeType",
        "employees",
        exact_ratio("_rsum", "_rcnt", 2).alias("avg_rating"),
        percent("_top", "employees", 1).alias("exceeds_pct"),
        percent("_pip", "employees", 1).alias("pip_pct"),
        "attrited",
        percent("attrited", "employees", 1).alias("attrition_rate_pct"),
    ).orderBy(F.col("employees").desc(), F.col("EmployeeType").asc_nulls_first())
