"""How much sooner or later employees leave by attribute, all else being equal."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.vocabulary import count_where, is_attrited
from staffwise.plans.retention import DRIVERS


def served_days(employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Employees with their ``days`` of service and whether they are ``gone``; staff have served until ``as_of``.

    Future starts, leavers without a usable exit date and people without a day of service are left out.
    """
    day = F.lit(as_of)
    gone = is_attrited() & F.coalesce(F.col("ExitDate") < day, F.lit(True))
    end = F.when(F.col("gone"), F.col("ExitDate")).otherwise(day)
    rows = employees.where(F.col("StartDate") < day).withColumn("gone", gone)
    return rows.withColumn("days", F.date_diff(end, "StartDate")).where("days > 0")


def time_to_exit_factors(employees: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per attribute and value, the expected time to exit relative to the attribute's commonest value.

    Service is taken to follow a Weibull distribution whose scale depends on all attributes at once;
    current staff count as not yet gone. A value that no leaver has can't be placed: it gets no ratio, and
    its employees stay out of the fit. A missing value is a value of its own.
    """
    # A sign in front keeps missing values apart from all text, and before it.
    value = {c: F.coalesce(F.concat(F.lit(":"), F.col(c).cast("string")), F.lit("-")).alias(c) for c in DRIVERS}
    rows = served_days(employees, as_of).select("days", "gone", *value.values())
    rows = rows.persist()
    try:
        combined = rows.groupBy(*DRIVERS).agg(F.count("*").alias("n"), count_where(F.col("gone")).alias("left"))
        pairs = F.array(*(F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in DRIVERS))
        table = combined.select(F.inline(pairs), "n", "left").groupBy("factor", "value").agg(F.sum("n").alias("employees"), F.sum("left").alias("leavers"))
        # One row per value, as in the model. Rows are picked by these lists and not by joins on the
        # attributes, which would deal most of them to the task of the commonest value.
        counts = [tuple(r) for r in table.collect()]
        fitted = rows
        for factor in DRIVERS:
            fitted = fitted.where(F.col(factor).isin([v for f, v, _, left in counts if f == factor and left]))
        ratios = {(factor, value): ratio for factor, value, ratio in _ratios(fitted)}
    finally:
        rows.unpersist()
    result = [(f, None if v == "-" else v[1:], n, left, ratios.get((f, v))) for f, v, n, left in counts]
    return employees.sparkSession.createDataFrame(result, "factor string, value string, employees bigint, leavers bigint, time_ratio double")


def _ratios(rows: DataFrame) -> list[tuple[str, str, float]]:
    """Ratio per factor and value, from one survival regression over all rows.

    Its size is that of the model, one number per value, however many rows there are.
    """
    if rows.isEmpty():
        return []
    # Labels go by frequency, then by text, so the first one is the reference.
    names = [f"{c}_index" for c in DRIVERS]
    index = StringIndexer(inputCols=list(DRIVERS), outputCols=names, stringOrderType="frequencyDesc").fit(rows)
    labels = dict(zip(DRIVERS, index.labelsArray, strict=True))
    varied = [c for c in DRIVERS if len(labels[c]) > 1]
    effects = iter(())
    if varied:
        data = index.transform(rows)
        flags = OneHotEncoder(inputCols=[f"{c}_index" for c in varied], outputCols=[f"{c}_flags" for c in varied]).fit(data)
        data = VectorAssembler(inputCols=[f"{c}_flags" for c in varied], outputCol="features").transform(flags.transform(data))
        data = data.select("features", F.col("days").cast("double").alias("label"), F.col("gone").cast("double").alias("censor"))
        effects = iter(AFTSurvivalRegression(maxIter=500, tol=1e-10).fit(data).coefficients.toArray())
    ratios = []
    for factor, values in labels.items():
        # The encoder leaves the last value out; its effect is zero.
        found = [next(effects) for _ in values[1:]] + [0.0]
        ratios += [(factor, value, math.exp(effect - found[0])) for value, effect in zip(values, found, strict=True)]
    return ratios
