"""Attrition classifier: who is likely to leave, learned from the clean tables.

One feature row per employee combines the employee record (rating, performance
tier, pay zone, employment type, department, tenure) with that employee's survey
and training history, each reduced to one row per employee first (partial
aggregation, so an employee with a large share of all sessions costs one
combined row, not a skewed join). A logistic regression from Spark ML learns from the
staff of a past day who left within a year of it, is checked on a held-out share of
them, and then scores the staff of today.

Everything runs as distributed Spark jobs: feature building is DataFrame
aggregation and joins, and the model fit is Spark ML's distributed optimiser,
whose per-iteration work is a tree aggregate over the partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staffwise.functions.dates import completed_years, parse_day_month_year
from staffwise.functions.vocabulary import is_active, perf_order, zone_order
from staffwise.plans.reports import DEFAULT_AS_OF, _as_of, survey_totals, training_totals

DEPT = "DepartmentType"

NUMERIC_FEATURES = (
    "rating",
    "tier",
    "zone",
    "tenure_years",
    "responses",
    "avg_engagement",
    "avg_satisfaction",
    "avg_wlb",
    "sessions",
    "success_share",
    "training_cost",
)
CATEGORICAL_FEATURES = ("EmployeeType", DEPT)

# Probability cut-offs of the risk labels, highest first.
RISK_LABELS = ((0.5, "High"), (0.25, "Medium"), (0.0, "Low"))


def employee_features(emp: DataFrame, eng: DataFrame, trn: DataFrame, on, until=None) -> DataFrame:
    """One row per person employed on the day ``on``: ``EmpID``, department, label and the model inputs.

    Every input with a date is taken as it was on that day: tenure, surveys answered and
    sessions attended. With ``until``, the label says whether the person left after ``on`` and
    by ``until``; otherwise it is NULL. Nothing after ``on`` reaches an input, so an exit cannot
    show in them. Employees without responses or sessions get zero counts and null means.

    People without a readable start date have unknown tenure. They are scored, but not learnt from,
    as they may have joined after ``on``.
    """
    day = _as_of(on)
    started = F.coalesce(F.col("StartDate") <= day, F.lit(until is None))
    employed = started & (F.col("ExitDate").isNull() | (F.col("ExitDate") > day))
    left = F.lit(None) if until is None else F.coalesce(F.col("ExitDate") <= _as_of(until), F.lit(False))
    base = emp.where(employed).select(
        "EmpID",
        DEPT,
        "EmployeeType",
        F.col("CurrentEmployeeRating").cast(DoubleType()).alias("rating"),
        perf_order().cast(DoubleType()).alias("tier"),
        zone_order().cast(DoubleType()).alias("zone"),
        completed_years("StartDate", day).cast(DoubleType()).alias("tenure_years"),
        left.cast(DoubleType()).alias("label"),
        is_active().alias("is_active"),
    )
    eng = eng.where(parse_day_month_year("SurveyDate") <= day)
    trn = trn.where(F.col("TrainingDate") <= day)
    surveys = survey_totals(eng).select(
        "EmpID",
        F.col("responses").cast(DoubleType()).alias("responses"),
        F.try_divide("eng_sum", "eng_cnt").alias("avg_engagement"),
        F.try_divide("sat_sum", "sat_cnt").alias("avg_satisfaction"),
        F.try_divide("wlb_sum", "wlb_cnt").alias("avg_wlb"),
    )
    sessions = training_totals(trn).select(
        "EmpID",
        F.col("sessions").cast(DoubleType()).alias("sessions"),
        F.try_divide("successful", "graded").alias("success_share"),
        F.col("cost_sum").cast(DoubleType()).alias("training_cost"),
    )
    out = base.join(surveys, "EmpID", "left").join(sessions, "EmpID", "left")
    return out.fillna(0.0, subset=["responses", "sessions", "training_cost"])


def build_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Imputation, encoding, scaling and the logistic regression, as one pipeline."""
    imputed = [f"{c}_in" for c in NUMERIC_FEATURES]
    stages = [Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median")]
    encoded = []
    for c in CATEGORICAL_FEATURES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCols=encoded, handleInvalid="keep"
        )
    )
    stages += [
        VectorAssembler(inputCols=imputed + encoded, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ]
    return Pipeline(stages=stages)


@dataclass
class FittedClassifier:
    model: PipelineModel
    holdout_auc: float | None
    holdout_rows: int


def fit_classifier(features: DataFrame, holdout: float = 0.2, seed: int = 7) -> FittedClassifier:
    """Fit on employees with a known outcome; area under ROC on a held-out share.

    The split hashes the employee id, so it is the same on every run and every
    cluster, unlike a random split over partitions whose layout may change.
    """
    known = features.where(F.col("label").isNotNull())
    bucket = F.abs(F.xxhash64(F.col("EmpID"), F.lit(seed))) % 1000
    train = known.where(bucket >= int(holdout * 1000))
    test = known.where(bucket < int(holdout * 1000))
    model = build_pipeline().fit(train)
    n_test = test.count()
    auc = None
    if n_test and test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
            model.transform(test)
        )
    return FittedClassifier(model, auc, n_test)


def _risk_label(p) -> F.Column:
    expr = None
    for cut, name in RISK_LABELS:
        expr = F.when(p >= cut, name) if expr is None else expr.when(p >= cut, name)
    return expr


def score_active(fitted: FittedClassifier, features: DataFrame) -> DataFrame:
    """``EmpID, DepartmentType, attrition_probability, risk_label`` for active employees."""
    scored = fitted.model.transform(features.where(F.col("is_active")))
    p = F.get(_prob_array("probability"), 1)
    return scored.select(
        "EmpID",
        DEPT,
        F.round(p, 4).alias("attrition_probability"),
        _risk_label(p).alias("risk_label"),
    ).withColumn("holdout_auc", F.lit(fitted.holdout_auc).cast(DoubleType()))


def _prob_array(col: str) -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def attrition_classifier(
    emp: DataFrame, eng: DataFrame, trn: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Score who of the active employees may leave in the ``months`` after ``as_of``.

    The model learns from the people employed ``months`` before ``as_of`` and whether they
    left since; it then scores the people employed on ``as_of`` by their inputs on that day.
    """
    from staffwise.session import shared_dir

    shared_dir(emp.sparkSession)
    # Fitting and the held-out check read the inputs many times: compute them once, in
    # the shared checkpoint folder.
    before = F.add_months(_as_of(as_of), -months)
    fitted = fit_classifier(employee_features(emp, eng, trn, before, as_of).checkpoint())
    return score_active(fitted, employee_features(emp, eng, trn, as_of))
