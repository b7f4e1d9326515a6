"""Survey scores over rolling four-week windows, published once and never changed by late responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.rounding import exact_mean
from staffwise.streaming.files import BATCH_COLUMN, run_to_end

#: A window begins on each Monday and lasts this many days.
WINDOW_DAYS = 28
#: A response that arrives more days than this after its survey is late.
GRACE_DAYS = 30
SCORES = {"avg_engagement": "EngagementScore", "avg_satisfaction": "SatisfactionScore", "avg_wlb": "WorkLifeBalanceScore"}


def _per_day(responses: DataFrame) -> DataFrame:
    """Sums per survey day, late responses apart, with the last arrival among them."""
    sums = [f(c).cast("bigint").alias(f"{name}_{part}") for name, c in SCORES.items() for part, f in (("sum", F.sum), ("n", F.count))]
    late = F.date_diff("ArrivalDate", "SurveyDay") > GRACE_DAYS
    return responses.groupBy("SurveyDay", late.alias("late")).agg(
        F.max("ArrivalDate").alias("arrived"), F.count("*").alias("responses"), *sums
    )


def _windows(days: DataFrame) -> DataFrame:
    """Sums per window; each day lies in four. Only daily sums are multiplied, never responses."""
    monday = F.to_date(F.date_trunc("week", "SurveyDay"))
    starts = F.array(*[F.date_sub(monday, back) for back in range(0, WINDOW_DAYS, 7)])
    sums = ["responses", *(f"{name}_{part}" for name in SCORES for part in ("sum", "n"))]
    return days.withColumn("window_start", F.explode(starts)).groupBy("window_start").agg(*[F.sum(c).alias(c) for c in sums])


def _figures(days: DataFrame) -> DataFrame:
    means = [exact_mean(f"{name}_sum", f"{name}_n", 2).alias(name) for name in SCORES]
    return _windows(days.where("not late")).select("window_start", "responses", *means)


def rolling_engagement(responses: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Publish the scores of each window when no response in time can follow any more.

    ``responses`` is a stream of distinct responses with ``SurveyDay``, ``ArrivalDate`` and the three scores,
    in files that come in order of arrival. The last arrival so far is the clock: a window is published in
    the first batch whose clock is past its last day and the days of grace. Below ``output``, ``late`` holds the
    late responses, ``published`` the figures that stand and ``days`` the daily sums. A batch repeated
    after a stop replaces its own files.

    Returns :func:`all_windows`, or with ``once`` off the running query.
    """
    spark = responses.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = f"{BATCH_COLUMN}={batch_id}"
        batch = batch.persist()
        late = batch.where(F.date_diff("ArrivalDate", "SurveyDay") > GRACE_DAYS)
        late.write.mode("overwrite").parquet(f"{output}/late/{own}")
        _per_day(batch).write.mode("overwrite").parquet(f"{output}/days/{own}")
        batch.unpersist()

        days = spark.read.parquet(f"{output}/days")
        clock, before = days.select(
            F.max("arrived"), F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("arrived")))
        ).first()
        closes = F.date_add("window_start", WINDOW_DAYS - 1 + GRACE_DAYS)
        due = (closes < F.lit(clock)) & (F.lit(before is None) | (closes >= F.lit(before)))
        _figures(days).where(due).write.mode("overwrite").parquet(f"{output}/published/{own}")

    query = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    query = (query.trigger(availableNow=True) if once else query).start()
    if not once:
        return query
    run_to_end(query)
    return all_windows(spark.read.parquet(f"{output}/published"), spark.read.parquet(f"{output}/days"))


def all_windows(published: DataFrame, days: DataFrame) -> DataFrame:
    """Every window with a response: published figures, those of open windows so far, and the late responses."""
    published = published.drop(BATCH_COLUMN)
    figures = published.unionByName(_figures(days).join(published, "window_start", "left_anti"))
    late = _windows(days.where("late")).select("window_start", F.col("responses").alias("late_responses"))
    return figures.join(late, "window_start", "full").select(
        "window_start",
        F.date_add("window_start", WINDOW_DAYS - 1).alias("window_end"),
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        *SCORES,
        F.coalesce("late_responses", F.lit(0)).cast("bigint").alias("late_responses"),
    )
