"""Combinations of attributes and attended trainings whose employees leave unusually often."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.vocabulary import is_attrited
from staffwise.plans.retention import DRIVERS

ITEMS = "items"
#: Bytes that the bits of all combinations may take at once while a task counts them.
BITS_AT_ONCE = 2**26


def employee_items(employees: DataFrame, training: DataFrame) -> DataFrame:
    """``EmpID``, ``gone`` and ``items``: a ``COLUMN=value`` text per attribute and attended program."""
    programs = training.where("TrainingProgramName is not null").select(F.col("EmployeeID").alias("EmpID"), "TrainingProgramName").distinct()
    programs = programs.groupBy("EmpID").agg(F.collect_list(F.concat(F.lit("TrainingProgramName="), "TrainingProgramName")).alias("programs"))
    own = F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in DRIVERS)))
    none = F.array().cast("array<string>")
    return employees.join(programs, "EmpID", "left").select("EmpID", is_attrited().alias("gone"), F.concat(own, F.coalesce("programs", none)).alias(ITEMS))


def frequent_combinations(rows: DataFrame, share: float) -> list[tuple[tuple[str, ...], int]]:
    """Every combination of items that at least this share of the rows has, and how many have it.

    With a combination, all its parts are there too. Their number depends on the share, not on the rows.
    """
    # A trace less, so that rounding can't raise the count asked for; the caller compares exactly.
    found = FPGrowth(itemsCol=ITEMS, minSupport=share * (1 - 1e-9)).fit(rows).freqItemsets
    return [(tuple(r[0]), r[1]) for r in found.select(F.array_sort(ITEMS), "freq").collect()]


def count_combinations(people: DataFrame, combinations: list[tuple[str, ...]]) -> DataFrame:
    """``place`` of each combination in the list, and how many ``employees`` have all its items.

    The list has sorted items and holds every part of its combinations. Each item is a row of bits, one
    per person; those of a combination are the bits of all items but the last, and of the last.
    """
    names = sorted({item for c in combinations for item in c})
    item = {name: i for i, name in enumerate(names)}
    levels, rank = [], {}
    for size in range(1, max(map(len, combinations)) + 1):
        level = [(n, c) for n, c in enumerate(combinations) if len(c) == size]
        shorter = np.array([rank[c[:-1]] for _, c in level]) if size > 1 else None
        levels.append((np.array([n for n, _ in level]), shorter, np.array([item[c[-1]] for _, c in level])))
        rank = {c: i for i, (_, c) in enumerate(level)}
    width = max(8, BITS_AT_ONCE // len(combinations) // 8 * 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(combinations), np.int64)
        known = pa.array(names, pa.string())
        for batch in batches:
            lists = batch.column(0)
            places = pc.index_in(lists.flatten().cast(pa.string()), known)
            owner = pc.list_parent_indices(lists).to_numpy()
            has = np.zeros((len(names), -(-len(lists) // 64) * 64), bool)
            there = places.is_valid().to_numpy(zero_copy_only=False)
            has[places.drop_null().to_numpy(), owner[there]] = True
            packed = np.packbits(has, axis=1)
            for start in range(0, packed.shape[1], width):
                bits = np.ascontiguousarray(packed[:, start : start + width]).view(np.uint64)
                above = None
                for which, shorter, last in levels:
                    above = bits[last] if shorter is None else above[shorter] & bits[last]
                    totals[which] += np.bitwise_count(above).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "employees"])

    return people.select(ITEMS).mapInArrow(count, "place bigint, employees bigint").groupBy("place").agg(F.sum("employees").alias("employees"))


def attrition_patterns(employees: DataFrame, training: DataFrame, percent: int = 1, lift_percent: int = 125) -> DataFrame:
    """Combinations that ``percent`` of all employees have, with an attrition of ``lift_percent`` of the company's.

    Combinations are mined among leavers, where one that qualifies must be at least
    ``percent * lift_percent`` percent strong. Only these are then counted among all employees.
    No rows if nobody left.
    """
    schema = "combination string, employees bigint, leavers bigint, attrition_pct double, lift double"
    spark = employees.sparkSession
    people = employee_items(employees, training).persist()
    try:
        everyone, gone = people.agg(F.count("*"), F.count_if("gone")).first()
        left = frequent_combinations(people.where("gone"), min(1.0, percent * lift_percent / 10_000)) if gone else []
        counted = {r.place: r.employees for r in count_combinations(people, [c for c, _ in left]).collect()} if left else {}
    finally:
        people.unpersist()
    rows = []
    for place, (items, leavers) in enumerate(left):
        n = counted[place]
        if n * 100 >= percent * everyone and leavers * 100 * everyone >= n * lift_percent * gone:
            rate = leavers / n
            rows.append(("; ".join(items), n, leavers, 100 * rate, rate / (gone / everyone)))
    return spark.createDataFrame(rows, schema)
