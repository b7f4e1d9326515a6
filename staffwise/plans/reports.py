"""The analytical reports over the clean HR tables.

Every report is a function of clean DataFrames (``emp``, ``eng``, ``trn``, ``rec``
as produced by :mod:`staffwise.plans.clean`) that returns a DataFrame. Rates and
means are rounded half away from zero from their exact value (see
:mod:`staffwise.functions.rounding`). Ranks, percentiles and tiles use the
skew-safe operators of :mod:`staffwise.operators.ranking`; child tables are
reduced to one row per employee before they meet the employee table, so an
employee with thousands of sessions neither skews a join nor counts twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import completed_years
from staffwise.functions.rounding import cents, exact_ratio, percent, round_half_up
from staffwise.functions.vocabulary import (
    count_where,
    is_active,
    is_attrited,
    is_successful,
    is_unsuccessful,
    perf_order,
    zone_order,
)
from staffwise.operators.ranking import (
    attach_histogram,
    attach_positions,
    histogram_positions,
    tile_of,
    value_histogram,
    _null_safe_join,
)

DEPT = "DepartmentType"
RATING = "CurrentEmployeeRating"

# Default reference day for tenure in the reports' examples and tests.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if not isinstance(as_of, str) else F.to_date(F.lit(as_of))


def _listing_order() -> list[Column]:
    """Department ascending (NULL first), rating descending (NULL last), id."""
    return [F.col(DEPT).asc_nulls_first(), F.col(RATING).desc_nulls_last(), F.col("EmpID").asc()]


# ---------------------------------------------------------------------------
# Per-employee pre-aggregates of the child tables
# ---------------------------------------------------------------------------


def survey_totals(eng: DataFrame) -> DataFrame:
    """One row per surveyed employee: response count and per-score sums and counts."""
    return eng.groupBy(F.col("EmployeeID").alias("EmpID")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("EngagementScore").alias("eng_sum"),
        F.count("EngagementScore").alias("eng_cnt"),
        F.sum("SatisfactionScore").alias("sat_sum"),
        F.count("SatisfactionScore").alias("sat_cnt"),
        F.sum("WorkLifeBalanceScore").alias("wlb_sum"),
        F.count("WorkLifeBalanceScore").alias("wlb_cnt"),
        F.min("EngagementScore").alias("eng_min"),
        F.max("EngagementScore").alias("eng_max"),
    )


def training_totals(trn: DataFrame) -> DataFrame:
    """One row per trained employee: session counts by outcome, cost and dates."""
    return trn.groupBy(F.col("EmployeeID").alias("EmpID")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("TrainingOutcome").alias("graded"),
        count_where(is_successful()).alias("successful"),
        count_where(is_unsuccessful()).alias("unsuccessful"),
        F.sum("TrainingCost").alias("cost_sum"),
        F.count("TrainingCost").alias("cost_cnt"),
        F.min("TrainingDate").alias("first_training"),
        F.max("TrainingDate").alias("last_training"),
    )


# ---------------------------------------------------------------------------
# Ranking within department
# ---------------------------------------------------------------------------


def _ranking_columns() -> list[str]:
    return ["EmpID", DEPT, "Title", "PayZone", RATING, "PerformanceScore"]


def department_ranking(emp: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rank employees by rating within department: rank, dense rank and row number.

    With a ``limit``, only the first rows of the department listing are returned.
    Every row that precedes a listed row inside its department is listed too, so
    the ranks of the listed rows follow from the listed rows alone: the report
    takes the top rows (no full sort) and ranks that bounded set.
    """
    if limit is not None:
        top = emp.select(*_ranking_columns()).orderBy(*_listing_order()).limit(limit)
        w = Window.partitionBy(DEPT).orderBy(F.col(RATING).desc_nulls_last())
        w_row = Window.partitionBy(DEPT).orderBy(F.col(RATING).desc_nulls_last(), "EmpID")
        return top.select(
            *_ranking_columns(),
            F.rank().over(w).cast("bigint").alias("rating_rank"),
            F.dense_rank().over(w).cast("bigint").alias("rating_dense_rank"),
            F.row_number().over(w_row).cast("bigint").alias("row_num"),
        ).orderBy(*_listing_order())
    rows = emp.select(*_ranking_columns())
    ranked = attach_histogram(rows, [DEPT], RATING, descending=True, nulls_last=True)
    ranked = ranked.select(
        *_ranking_columns(),
        (F.col("_before") + 1).cast("bigint").alias("rating_rank"),
        F.col("_dense").alias("rating_dense_rank"),
    )
    positioned = attach_positions(ranked, [DEPT], RATING, "EmpID", descending=True, nulls_last=True)
    return positioned.select(
        *_ranking_columns(),
        "rating_rank",
        "rating_dense_rank",
        F.col("_pos").alias("row_num"),
    )


def department_rating_stats(emp: DataFrame) -> DataFrame:
    """Per department: sum, count and sum of squares of the non-null ratings."""
    r = F.col(RATING).cast("bigint")
    return emp.groupBy(DEPT).agg(
        F.sum(r).alias("_rsum"),
        F.count(r).alias("_rcnt"),
        F.sum(r * r).alias("_rsq"),
    )


def rating_vs_department(emp: DataFrame, limit: int | None = 8) -> DataFrame:
    """Each rating against the department mean, labelled above, at or below average."""
    rows = emp.select(*_ranking_columns())
    if limit is not None:
        rows = rows.orderBy(*_listing_order()).limit(limit)
    stats = department_rating_stats(emp)
    joined = _null_safe_join(rows, stats, [DEPT], "left")
    diff_num = F.col(RATING).cast("bigint") * F.col("_rcnt") - F.col("_rsum")
    tier = (
        F.when(diff_num >= F.col("_rcnt"), "Above Average")
        .when(diff_num <= -F.col("_rcnt"), "Below Average")
        .otherwise("At Average")
    )
    out = joined.select(
        *_ranking_columns(),
        exact_ratio("_rsum", "_rcnt", 2).alias("dept_avg_rating"),
        exact_ratio(diff_num, F.col("_rcnt"), 2).alias("diff_from_avg"),
        F.when(F.col(RATING).isNull(), "At Average").otherwise(tier).alias("rating_tier"),
    )
    return out.orderBy(*_listing_order()) if limit is not None else out


def top_performers(emp: DataFrame, min_percentile: float = 90, limit: int | None = 10) -> DataFrame:
    """The company's top decile by rating (percent rank over all employees).

    Ties share the lowest rank, so the report is empty when more than a tenth of
    staff hold the top rating.
    """
    hist = histogram_positions(value_histogram(emp, [], RATING), [], RATING)
    hist = hist.withColumn(
        "percentile",
        F.when(F.col("_n") > 1, percent("_before", F.col("_n") - 1, 1)).otherwise(F.lit(0.0)),
    ).where(F.col("percentile") >= float(min_percentile))
    cols = ["EmpID", DEPT, "Title", "PayZone", "PerformanceScore", RATING]
    picked = _null_safe_join(emp.select(*cols), hist.select(RATING, "percentile"), [RATING], "inner")
    out = picked.select(*cols, "percentile")
    order = [F.col(RATING).desc_nulls_last(), F.col(DEPT).asc_nulls_first(), F.col("EmpID").asc()]
    if limit is not None:
        return out.orderBy(*order).limit(limit)
    return out


# ---------------------------------------------------------------------------
# Attrition
# ---------------------------------------------------------------------------


def attrition_by_department(emp: DataFrame) -> DataFrame:
    """Attrition per department, split into voluntary and for-cause terminations."""
    return attrition_rates(attrition_counts(emp.groupBy(DEPT)))


def attrition_counts(grouped) -> DataFrame:
    """The additive attrition counts of each group of a ``groupBy``."""
    return grouped.agg(
        F.count(F.lit(1)).alias("total_employees"),
        count_where(F.col("EmployeeStatus") == "Voluntarily Terminated").alias("vol_left"),
        count_where(F.col("EmployeeStatus") == "Terminated for Cause").alias("cause_left"),
        count_where(is_attrited()).alias("total_attrited"),
    )


def attrition_rates(counts: DataFrame) -> DataFrame:
    """Per-department attrition report from per-department counts."""
    return counts.select(
        DEPT,
        "total_employees",
        "vol_left",
        "cause_left",
        "total_attrited",
        percent("total_attrited", "total_employees", 1).alias("attrition_rate_pct"),
    ).orderBy(F.col("attrition_rate_pct").desc_nulls_last(), F.col(DEPT).asc_nulls_first())


RETENTION_LABELS = (
    "Critical — Veteran High Performer",
    "At Risk — Long Tenure, Low Pay Zone",
    "Monitor — Senior Employee",
    "Standard",
)


def tenure_retention_risk(emp: DataFrame, as_of=DEFAULT_AS_OF, min_years: int = 5) -> DataFrame:
    """Long-serving active staff, ranked by tenure within department, with a risk label.

    The filter applies before the rank, as the ranking is of long-serving staff.
    """
    tenure = completed_years("StartDate", _as_of(as_of))
    rows = emp.withColumn("tenure_years", tenure).where(
        is_active() & (F.col("tenure_years") >= min_years)
    )
    ranked = attach_histogram(rows, [DEPT], "tenure_years", descending=True, nulls_last=True)
    t = F.col("tenure_years")
    label = (
        F.when((t >= 8) & (F.col("PerformanceScore") == "Exceeds"), RETENTION_LABELS[0])
        .when((t >= 6) & (F.col("PayZone") == "Zone A"), RETENTION_LABELS[1])
        .when(t >= 5, RETENTION_LABELS[2])
        .otherwise(RETENTION_LABELS[3])
    )
    return ranked.select(
        "EmpID",
        DEPT,
        "Title",
        "PayZone",
        "PerformanceScore",
        RATING,
        "EmployeeStatus",
        "StartDate",
        "tenure_years",
        (F.col("_before") + 1).cast("bigint").alias("tenure_rank_in_dept"),
        label.alias("retention_risk"),
    )


def attrition_by_performance(emp: DataFrame) -> DataFrame:
    """Attrition and mean rating per performance tier."""
    agg = emp.groupBy("PerformanceScore").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(is_attrited()).alias("attrited"),
        F.sum(F.col(RATING).cast("bigint")).alias("_rsum"),
        F.count(RATING).alias("_rcnt"),
    )
    return agg.select(
        "PerformanceScore",
        perf_order().alias("perf_order"),
        "total",
        "attrited",
        percent("attrited", "total", 1).alias("attrition_pct"),
        exact_ratio("_rsum", "_rcnt", 2).alias("avg_numeric_rating"),
    ).orderBy(F.col("perf_order").asc_nulls_first(), F.col("PerformanceScore").asc_nulls_first())


def pay_zone_distribution(emp: DataFrame) -> DataFrame:
    """Each pay zone's share of its department, with attrition per department and zone."""
    agg = emp.groupBy(DEPT, "PayZone").agg(
        F.count(F.lit(1)).alias("employees_in_zone"),
        count_where(is_attrited()).alias("attrited"),
    )
    dept_total = F.sum("employees_in_zone").over(Window.partitionBy(DEPT))
    return agg.select(
        DEPT,
        "PayZone",
        "employees_in_zone",
        percent("employees_in_zone", dept_total, 1).alias("pct_of_dept"),
        "attrited",
        percent("attrited", "employees_in_zone", 1).alias("attrition_pct"),
    ).orderBy(
        F.col(DEPT).asc_nulls_first(),
        zone_order().asc_nulls_last(),
        F.col("PayZone").asc_nulls_first(),
    )


RATING_BANDS = ("Top 25%", "Upper Mid", "Lower Mid", "Bottom 25%")


def rating_distribution(emp: DataFrame, limit: int | None = 10) -> DataFrame:
    """Cumulative rating percentile within department and company, with a company band."""
    cols = ["EmpID", DEPT, "Title", RATING, "PerformanceScore", "PayZone"]
    rows = emp.select(*cols)
    if limit is not None:
        rows = rows.orderBy(*_listing_order()).limit(limit)
    dept = histogram_positions(value_histogram(emp, [DEPT], RATING), [DEPT], RATING).select(
        DEPT, RATING, (F.col("_before") + F.col("_count")).alias("_d_at"), F.col("_n").alias("_d_n")
    )
    comp = histogram_positions(value_histogram(emp, [], RATING), [], RATING).select(
        RATING, (F.col("_before") + F.col("_count")).alias("_c_at"), F.col("_n").alias("_c_n")
    )
    joined = _null_safe_join(_null_safe_join(rows, dept, [DEPT, RATING], "left"), comp, [RATING], "left")
    at, n = F.col("_c_at"), F.col("_c_n")
    band = (
        F.when(at * 4 >= n * 3, RATING_BANDS[0])
        .when(at * 2 >= n, RATING_BANDS[1])
        .when(at * 4 >= n, RATING_BANDS[2])
        .otherwise(RATING_BANDS[3])
    )
    out = joined.select(
        *cols,
        percent("_d_at", "_d_n", 1).alias("dept_percentile"),
        percent("_c_at", "_c_n", 1).alias("company_percentile"),
        band.alias("company_rating_band"),
    )
    return out.orderBy(*_listing_order()) if limit is not None else out


OUTLIER_LABELS = ("Exceptional Outlier — Promote / Retain", "Low Outlier — Intervention Needed")

_W = "decimal(38,0)"


def _with_isqrt(df: DataFrame, x: str, out: str) -> DataFrame:
    """``df`` plus ``out``, the exact integer square root of the integer decimal ``x``.

    The double square root is within one of the answer for the magnitudes that occur
    here; two correction passes make it exact. Each pass is its own projection so
    the expression never nests copies of the one before (Spark keeps projections
    whose non-trivial outputs are read more than once apart).
    """
    df = df.withColumn(out, F.floor(F.sqrt(F.col(x).cast("double"))).cast(_W))
    s, xv = F.col(out), F.col(x)
    for _ in range(2):
        df = df.withColumn(out, F.when(s * s > xv, s - 1).otherwise(s).cast(_W))
        df = df.withColumn(out, F.when((s + 1) * (s + 1) <= xv, s + 1).otherwise(s).cast(_W))
    return df


def department_outlier_stats(emp: DataFrame) -> DataFrame:
    """Per non-null department: mean and population deviation of ratings, 4 decimals.

    ``_m4`` and ``_s4`` hold them as integers scaled by 10^4, rounded half away from
    zero from the exact values (the deviation via an exact integer square root).
    """
    from staffwise.functions.rounding import floor_divide

    stats = department_rating_stats(emp.where(F.col(DEPT).isNotNull()))
    c = F.col("_rcnt").cast(_W)
    s = F.col("_rsum").cast(_W)
    q = F.col("_rsq").cast(_W)
    # sqrt(V) * 10^4 with V = (c*q - s^2) / c^2; round(sqrt(X) / c), X = (c*q - s^2) * 10^8.
    stats = stats.select(
        DEPT,
        "_rcnt",
        exact_ratio(s, c, 0, scale=10_000).cast(_W).alias("_m4"),
        ((c * q - s * s) * F.lit(10**8).cast(_W) * 4).cast(_W).alias("_x4"),
    )
    stats = _with_isqrt(stats, "_x4", "_t")
    c = F.col("_rcnt").cast(_W)
    stats = stats.withColumn("_s4", F.when(c > 0, floor_divide(F.col("_t") + c, c * 2)).cast(_W))
    return stats.select(
        DEPT,
        "_rcnt",
        "_m4",
        "_s4",
        (F.col("_m4").cast("double") / 10_000).alias("dept_mean"),
        (F.col("_s4").cast("double") / 10_000).alias("dept_stddev"),
    )


def _z_columns(threshold: float) -> tuple[Column, Column]:
    z_num = F.col(RATING).cast(_W) * 10_000 - F.col("_m4")
    z = F.when((F.col("_s4") != 0) & F.col(RATING).isNotNull(), exact_ratio(z_num, F.col("_s4"), 2))
    label = F.when(z > threshold, OUTLIER_LABELS[0]).when(z < -threshold, OUTLIER_LABELS[1])
    return z, label


def rating_outliers(emp: DataFrame, threshold: float = 2) -> DataFrame:
    """Employees whose rating lies more than ``threshold`` deviations from the department mean."""
    stats = department_outlier_stats(emp)
    joined = emp.join(stats, DEPT, "inner")
    z, label = _z_columns(threshold)
    out = joined.select(
        "EmpID",
        DEPT,
        "Title",
        "PayZone",
        "PerformanceScore",
        RATING,
        "dept_mean",
        "dept_stddev",
        z.alias("z_score"),
        "EmployeeStatus",
        label.alias("outlier_action"),
    )
    return out.where((F.col("z_score") > threshold) | (F.col("z_score") < -threshold))


# ---------------------------------------------------------------------------
# Engagement and training
# ---------------------------------------------------------------------------


def engagement_by_performance(emp: DataFrame, eng: DataFrame) -> DataFrame:
    """Survey scores per performance tier, over the responses of known employees."""
    per_emp = survey_totals(eng)
    joined = emp.select("EmpID", "PerformanceScore").join(per_emp, "EmpID", "inner")
    agg = joined.groupBy("PerformanceScore").agg(
        F.count(F.lit(1)).alias("employee_count"),
        *[F.sum(c).alias(c) for c in ("eng_sum", "eng_cnt", "sat_sum", "sat_cnt", "wlb_sum", "wlb_cnt")],
        F.min("eng_min").alias("min_engagement"),
        F.max("eng_max").alias("max_engagement"),
    )
    return agg.select(
        "PerformanceScore",
        perf_order().alias("perf_order"),
        "employee_count",
        exact_ratio("eng_sum", "eng_cnt", 2).alias("avg_engagement"),
        exact_ratio("sat_sum", "sat_cnt", 2).alias("avg_satisfaction"),
        exact_ratio("wlb_sum", "wlb_cnt", 2).alias("avg_wlb"),
        F.col("min_engagement").cast("int"),
        F.col("max_engagement").cast("int"),
    ).orderBy(F.col("perf_order").asc_nulls_first(), F.col("PerformanceScore").asc_nulls_first())


def training_roi(emp: DataFrame, trn: DataFrame) -> DataFrame:
    """Training success and cost per department, over sessions of known employees."""
    per_emp = training_totals(trn)
    joined = emp.select("EmpID", DEPT).join(per_emp, "EmpID", "inner")
    agg = joined.groupBy(DEPT).agg(
        F.sum("sessions").alias("total_trainings"),
        F.sum("successful").alias("successful"),
        F.sum("unsuccessful").alias("unsuccessful"),
        F.sum("cost_sum").alias("cost_sum"),
        F.sum("cost_cnt").alias("cost_cnt"),
    )
    c = cents("cost_sum")
    return agg.select(
        DEPT,
        F.col("total_trainings").cast("bigint"),
        F.col("successful").cast("bigint"),
        F.col("unsuccessful").cast("bigint"),
        percent("successful", "total_trainings", 1).alias("success_rate_pct"),
        exact_ratio(c, F.lit(100), 0).alias("total_cost"),
        exact_ratio(c, F.col("cost_cnt") * 100, 0).alias("avg_cost_per_session"),
        exact_ratio(c, F.col("successful") * 100, 0).alias("cost_per_success"),
    ).orderBy(F.col("success_rate_pct").desc_nulls_last(), F.col(DEPT).asc_nulls_first())


FLIGHT_LABELS = ("CRITICAL — Actively Disengaged", "HIGH RISK — Low Engagement", "MONITOR")


def flight_risk(
    emp: DataFrame,
    eng: DataFrame,
    as_of=DEFAULT_AS_OF,
    pay_zone: str = "Zone A",
    min_rating: int = 4,
    tiers: tuple[str, ...] = ("Exceeds", "Fully Meets"),
) -> DataFrame:
    """Low-paid, highly rated active employees, one row per survey response, labelled.

    The department rank counts every (active employee, response) pair; the pay
    zone, rating and tier filters apply only after ranking. The rank therefore
    comes from a histogram of pairs per department and rating, built from
    per-employee response counts, and the filters can then run before the
    response join.
    """
    active = emp.where(is_active())
    counts = eng.groupBy(F.col("EmployeeID").alias("EmpID")).agg(F.count(F.lit(1)).alias("_resp"))
    pairs = active.select("EmpID", DEPT, RATING).join(counts, "EmpID", "inner")
    hist = pairs.groupBy(DEPT, RATING).agg(F.sum("_resp").alias("_count"))
    ranks = histogram_positions(hist, [DEPT], RATING, descending=True, nulls_last=True).select(
        DEPT, RATING, (F.col("_before") + 1).cast("bigint").alias("dept_rank")
    )
    kept = active.where(
        (F.col("PayZone") == pay_zone)
        & (F.col(RATING) >= min_rating)
        & F.col("PerformanceScore").isin(*tiers)
    )
    responses = eng.select(
        F.col("EmployeeID").alias("EmpID"), "EngagementScore", "SatisfactionScore"
    )
    rows = kept.join(responses, "EmpID", "inner")
    rows = _null_safe_join(rows, ranks, [DEPT, RATING], "left")
    e, s = F.col("EngagementScore"), F.col("SatisfactionScore")
    label = (
        F.when((e <= 2) & (s <= 2), FLIGHT_LABELS[0])
        .when(e <= 3, FLIGHT_LABELS[1])
        .otherwise(FLIGHT_LABELS[2])
    )
    return rows.select(
        "EmpID",
        DEPT,
        "Title",
        "PayZone",
        "PerformanceScore",
        RATING,
        "dept_rank",
        completed_years("StartDate", _as_of(as_of)).alias("tenure_years"),
        "EngagementScore",
        "SatisfactionScore",
        label.alias("flight_risk"),
    )


# ---------------------------------------------------------------------------
# Recruitment
# ---------------------------------------------------------------------------


def hiring_funnel(rec: DataFrame) -> DataFrame:
    """Funnel counts and desired-salary range per education level."""
    status = F.lower(F.col("Status"))
    agg = rec.groupBy("EducationLevel").agg(
        F.count(F.lit(1)).alias("total_applicants"),
        count_where(status == "offered").alias("offers_made"),
        count_where(status == "rejected").alias("rejected"),
        count_where(status == "interviewing").alias("interviewing"),
        F.sum("DesiredSalary").alias("_ssum"),
        F.count("DesiredSalary").alias("_scnt"),
        F.min("DesiredSalary").alias("_smin"),
        F.max("DesiredSalary").alias("_smax"),
    )
    return agg.select(
        "EducationLevel",
        "total_applicants",
        "offers_made",
        "rejected",
        "interviewing",
        percent("offers_made", "total_applicants", 1).alias("offer_rate_pct"),
        exact_ratio(cents("_ssum"), F.col("_scnt") * 100, 0).alias("avg_desired_salary"),
        round_half_up("_smin", 0).cast("double").alias("min_desired_salary"),
        round_half_up("_smax", 0).cast("double").alias("max_desired_salary"),
    ).orderBy(F.col("avg_desired_salary").desc_nulls_last(), F.col("EducationLevel").asc_nulls_first())


SALARY_BANDS = ("Q1 — $30K–$47K", "Q2 — $47K–$65K", "Q3 — $65K–$82K", "Q4 — $82K–$100K")


def salary_tiles(rec: DataFrame, tiles: int = 4, rows_per_bucket: int | None = None) -> DataFrame:
    """Applicants with ``salary_quartile`` (NTILE over desired salary, ties by id) and
    ``_before``/``_n`` for the salary percent rank."""
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    pos = attach_positions(rec, [], "DesiredSalary", "ApplicantID", with_before=True, **kw)
    return pos.withColumn("salary_quartile", tile_of(F.col("_pos"), F.col("_n"), tiles))


def salary_quartiles(rec: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Offers and experience per desired-salary quartile of all applicants."""
    tiled = salary_tiles(rec, rows_per_bucket=rows_per_bucket)
    agg = tiled.groupBy("salary_quartile").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.sum(F.col("YearsOfExperience").cast("bigint")).alias("_ysum"),
        F.count("YearsOfExperience").alias("_ycnt"),
        count_where(F.col("Status") == "Offered").alias("offers"),
        F.sum("DesiredSalary").alias("_ssum"),
        F.count("DesiredSalary").alias("_scnt"),
    )
    band = F.element_at(F.array(*[F.lit(b) for b in SALARY_BANDS]), F.col("salary_quartile").cast("int"))
    return agg.select(
        "salary_quartile",
        band.alias("salary_band"),
        "applicants",
        exact_ratio("_ysum", "_ycnt", 1).alias("avg_years_exp"),
        "offers",
        exact_ratio(cents("_ssum"), F.col("_scnt") * 100, 0).alias("avg_salary_in_band"),
    ).orderBy("salary_quartile")


# ---------------------------------------------------------------------------
# Executive summary and rating quartiles
# ---------------------------------------------------------------------------


def executive_summary(emp: DataFrame, eng: DataFrame, trn: DataFrame) -> DataFrame:
    """All department KPIs in one table, each employee counted once."""
    base = emp.where(F.col(DEPT).isNotNull()).select(
        "EmpID", DEPT, RATING, is_attrited().alias("_attrited")
    )
    joined = base.join(survey_totals(eng), "EmpID", "left").join(training_totals(trn), "EmpID", "left")
    agg = joined.groupBy(DEPT).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum(F.col(RATING).cast("bigint")).alias("_rsum"),
        F.count(RATING).alias("_rcnt"),
        F.median(RATING).alias("_median"),
        F.sum("eng_sum").alias("_esum"),
        F.sum("eng_cnt").alias("_ecnt"),
        F.sum("sat_sum").alias("_ssum"),
        F.sum("sat_cnt").alias("_scnt"),
        F.sum("successful").alias("_succ"),
        F.sum("graded").alias("_graded"),
        F.sum("cost_sum").alias("_cost"),
        count_where(F.col("_attrited")).alias("_attr"),
    )
    return agg.select(
        DEPT,
        "headcount",
        exact_ratio("_rsum", "_rcnt", 2).alias("avg_rating"),
        round_half_up("_median", 1).cast("double").alias("median_rating"),
        exact_ratio("_esum", "_ecnt", 2).alias("avg_engagement"),
        exact_ratio("_ssum", "_scnt", 2).alias("avg_satisfaction"),
        percent("_succ", "_graded", 1).alias("training_success_pct"),
        exact_ratio(cents("_cost"), F.lit(100), 0).alias("total_training_cost"),
        percent("_attr", "headcount", 1).alias("attrition_pct"),
    ).orderBy(F.col("headcount").desc(), F.col(DEPT).asc())


def department_rating_tiles(emp: DataFrame, tiles: int = 4, rows_per_bucket: int | None = None):
    """Employees with ``rating_quartile``: NTILE within department, rating descending."""
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    pos = attach_positions(emp, [DEPT], RATING, "EmpID", descending=True, nulls_last=True, **kw)
    return pos.withColumn("rating_quartile", tile_of(F.col("_pos"), F.col("_n"), tiles)).drop(
        "_pos", "_n"
    )


BAND_LABELS = (
    "Top 25% Performers",
    "Upper Mid Performers",
    "Lower Mid Performers",
    "Bottom 25% Performers",
)


def _label(index: Column, labels) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int"))


def rating_bands(emp: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Each employee's rating quartile within department, with a readable band."""
    tiled = department_rating_tiles(emp, rows_per_bucket=rows_per_bucket)
    return tiled.select(
        "EmpID",
        DEPT,
        "Title",
        "PayZone",
        RATING,
        "PerformanceScore",
        "EmployeeStatus",
        "GenderCode",
        "rating_quartile",
        _label(F.col("rating_quartile"), BAND_LABELS).alias("rating_band"),
    )


def attrition_by_rating_band(emp: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Attrition per department and rating quartile."""
    tiled = department_rating_tiles(emp, rows_per_bucket=rows_per_bucket)
    agg = tiled.groupBy(DEPT, F.col("rating_quartile").alias("quartile")).agg(
        F.count(F.lit(1)).alias("total"),
        count_where(is_attrited()).alias("attrited"),
    )
    return agg.select(
        DEPT,
        _label(F.col("quartile"), RATING_BANDS).alias("rating_band"),
        "quartile",
        "total",
        "attrited",
        percent("attrited", "total", 1).alias("attrition_pct"),
    ).orderBy(F.col(DEPT).asc_nulls_first(), "quartile")
