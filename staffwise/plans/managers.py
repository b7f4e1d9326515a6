"""Span of control: direct reports of each manager, and everyone below them.

Everyone has at most one manager, so the links form trees, some of which end in a circle. Sums
travel up the trees by doubling: after k rounds each person has the sums of everyone less than
2^k links below, and points 2^k links up. Deep hierarchies take few rounds, and no list of all
(manager, report) pairs is ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.rounding import percent
from staffwise.functions.vocabulary import is_active, is_attrited
from staffwise.session import shared_dir


def _circles(links: DataFrame) -> DataFrame:
    """``node`` and ``circle`` (its smallest member) of everyone who is their own indirect manager."""
    jump, before = links, None
    while True:
        ends = jump.select(F.col("up").alias("node")).distinct()
        now = ends.count()
        # Once doubling the jump loses no end, every end is reached from an end: all lie on circles.
        if now in (0, before):
            break
        before = now
        jump = jump.join(_next_jump(jump), "up").select("node", F.col("next").alias("up")).checkpoint()
    ring = links.join(ends, "node").withColumn("circle", F.col("node")).checkpoint()
    while True:
        ahead = ring.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("circle").alias("other"))
        step = ring.join(ahead, "up").select("node", F.col("next").alias("up"), F.least("circle", "other").alias("circle"), (F.col("other") < F.col("circle")).alias("moved"))
        step = step.checkpoint()
        if step.where("moved").isEmpty():
            return step.select("node", "circle")
        ring = step.drop("moved")


def _next_jump(jump: DataFrame) -> DataFrame:
    """Where each person's jump leads, keyed for those who arrive at that person."""
    return jump.select(F.col("node").alias("up"), F.col("up").alias("next"))


def manager_span_and_attrition(employees: DataFrame, payroll: DataFrame) -> DataFrame:
    """Reports and their attrition per manager, direct and over all levels.

    Only people in ``employees`` are counted, but links also lead through others. In a circle
    of managers everyone reports to everyone else, and never to themselves.
    """
    shared_dir(employees.sparkSession)
    links = payroll.where("manager_id <> employee_id").select(F.col("employee_id").alias("node"), F.col("manager_id").alias("up"))
    links = links.dropDuplicates(["node"]).checkpoint()
    staff = employees.select(
        F.col("EmpID").alias("node"), F.lit(1).cast("bigint").alias("own"),
        is_attrited().cast("bigint").alias("own_gone"), is_active().cast("bigint").alias("active"),
    )
    direct = links.join(staff, "node").groupBy(F.col("up").alias("node")).agg(
        F.sum("own").alias("direct"), F.sum("active").alias("direct_active"), F.sum("own_gone").alias("direct_gone")
    )

    circles = _circles(links)
    nodes = links.select("node").union(links.select("up")).distinct()
    people = nodes.join(staff.drop("active"), "node", "left").na.fill(0, ["own", "own_gone"])
    open_links = links.join(circles, "node", "left_anti")
    tree = people.join(open_links, "node", "left").withColumns({"n": F.col("own"), "gone": F.col("own_gone")}).checkpoint()
    while not tree.where("up is not null").isEmpty():
        below = tree.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("n").alias("more"), F.sum("gone").alias("more_gone"))
        added = tree.join(below, "node", "left").na.fill(0, ["more", "more_gone"])
        tree = added.join(_next_jump(tree), "up", "left").select(
            "node", "own", "own_gone", F.col("next").alias("up"),
            (F.col("n") + F.col("more")).alias("n"), (F.col("gone") + F.col("more_gone")).alias("gone"),
        ).checkpoint()

    placed = tree.join(circles, "node", "left")
    whole = placed.where("circle is not null").groupBy("circle").agg(F.sum("n").alias("ring_n"), F.sum("gone").alias("ring_gone"))
    every = placed.join(whole, "circle", "left").select(
        "node",
        (F.coalesce("ring_n", "n") - F.col("own")).alias("reports"),
        (F.coalesce("ring_gone", "gone") - F.col("own_gone")).alias("gone"),
    )
    return every.where("reports > 0").join(direct, "node", "left").select(
        F.col("node").alias("manager_id"),
        F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct_reports"),
        F.coalesce("direct_active", F.lit(0)).cast("bigint").alias("direct_active"),
        percent("direct_gone", "direct", 1).alias("direct_attrition_pct"),
        F.col("reports").alias("all_reports"),
        percent("gone", "reports", 1).alias("all_attrition_pct"),
    )
