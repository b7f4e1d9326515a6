"""Alerts on falling engagement, kept up to date while survey responses stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_day_month_year
from staffwise.plans.clean import engagement_columns
from staffwise.streaming.files import BATCH_COLUMN, distinct_raw_rows, latest_snapshot, read_export_stream, run_to_end

#: What each batch adds to an employee's days: the sum and number of the scores.
DAYS = f"EmployeeID bigint, day date, total bigint, n bigint, {BATCH_COLUMN} bigint"


def drops(days: DataFrame) -> DataFrame:
    """The alerts that survey days make: both the day's mean score and the one before it are a fall.

    A day may have several rows of ``total`` and ``n``, which are added up.
    """
    order = W.partitionBy("EmployeeID").orderBy("day")
    # Dealt by employee once, for the sums as well as for the order of the days.
    means = days.repartition("EmployeeID").groupBy("EmployeeID", "day").agg((F.sum("total") / F.sum("n")).alias("latest_score"))
    scores = means.select(
        "EmployeeID",
        F.col("day").alias("alert_date"),
        "latest_score",
        F.lag("latest_score").over(order).alias("previous_score"),
        F.lag("latest_score", 2).over(order).alias("earlier_score"),
    )
    return scores.where("latest_score < previous_score and previous_score < earlier_score")


def engagement_drop_alerts(spark: SparkSession, landing: str, output: str, checkpoint: str, once: bool = True, files_per_batch: int | None = None):
    """Keep a table of alerts: days on which an employee's engagement has fallen twice in a row.

    A late response counts on its own date, so it can raise alerts and withdraw them. Each batch stores
    what it adds to the days of its employees beside the output, in ``<output>_days``, and works out their
    alerts from all their days; alerts of others stay as they were. A batch that is repeated after a stop
    replaces itself. Returns the alerts, or with ``once`` off the running query.
    """
    rows = engagement_columns(distinct_raw_rows(read_export_stream(spark, landing, "engagement", files_per_batch)))
    scores = rows.select("EmployeeID", parse_day_month_year("SurveyDate").alias("day"), "EngagementScore")
    scores = scores.where("day is not null and EngagementScore is not null")
    folder = f"{output.rstrip('/')}_days"

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("EmployeeID", "day").agg(F.sum("EngagementScore").alias("total"), F.count("*").alias("n"))
        added.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")
        days = spark.read.schema(DAYS).parquet(folder).where(F.col(BATCH_COLUMN) <= batch_id)
        if batch_id:
            touched = days.where(F.col(BATCH_COLUMN) == batch_id).select("EmployeeID").distinct()
            before = latest_snapshot(spark, output, before=batch_id)
            merged = drops(days.join(touched, "EmployeeID", "left_semi")).unionByName(before.join(touched, "EmployeeID", "left_anti"))
        else:
            merged = drops(days)
        # A folder of its own also for no alerts at all, so that readers see the last ones withdrawn.
        merged.write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    query = scores.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge)
    query = (query.trigger(availableNow=True) if once else query).start()
    if not once:
        return query
    run_to_end(query)
    return latest_snapshot(spark, output)
