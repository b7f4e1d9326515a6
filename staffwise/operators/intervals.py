"""Joins of dated rows that lie within some days of each other, or within a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_within_days(
    left: DataFrame, right: DataFrame, key: str, left_day: str, right_day: str, days: int, how: str = "inner"
) -> DataFrame:
    """Pairs of rows with an equal ``key`` whose dates lie at most ``days`` apart.

    Time is cut into stretches of twice that length, and rows join on key and stretch: each left row
    stands in its own stretch, each right row in the two that it can reach. So a key with many
    rows is spread over time, and only rows near each other are compared. Rows without a key or a
    date match nothing; with ``how="left"`` every left row stays. The other columns of both sides must differ in name.
    """

    def stretch(day: str, shift: int = 0) -> Column:
        return F.floor((F.unix_date(F.col(day)) + shift) / (2 * days))

    first = stretch(right_day, -days)
    others = right.withColumnRenamed(key, "_key").withColumn("_near", F.explode(F.array(first, first + 1)))
    near = F.abs(F.date_diff(right_day, left_day)) <= days
    same = (F.col(key) == F.col("_key")) & (F.col("_stretch") == F.col("_near"))
    return left.withColumn("_stretch", stretch(left_day)).join(others, same & near, how).drop("_key", "_stretch", "_near")


def valid_on(versions: DataFrame, day: Column) -> Column:
    """Whether a version, valid from ``valid_from`` until before ``valid_to``, covers a day."""
    return (versions["valid_from"] <= day) & (versions["valid_to"].isNull() | (versions["valid_to"] > day))
