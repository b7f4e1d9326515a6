"""Pattern mining and the survival regression against plain calculations. All rows are made up."""

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import pytest

from staffwise.plans import patterns, time_to_exit

SCHEMA = (
    "EmpID bigint, DepartmentType string, PayZone string, PerformanceScore string, EmployeeType string, GenderCode string,"
    " CurrentEmployeeRating int, EmployeeStatus string, StartDate date, ExitDate date"
)


def test_patterns_equal_counting_every_combination(spark):
    rng = random.Random(8)
    people, attended = [], {}
    for i in range(200):
        zone, dept = rng.choice(["A", "B", None]), rng.choice(["IT", "HR"])
        attended[i] = set(rng.sample(["safety", "lean", "agile", "rare " * 30], rng.randint(0, 3)))
        gone = rng.random() < (0.7 if zone == "A" and "lean" in attended[i] else 0.2)
        people.append((i, dept, zone, None, "Full-Time", None, rng.choice([3, 4]), "TERMINATED for cause" if gone else None, None, None))
    sessions = [(i, p) for i, programs in attended.items() for p in programs] * 2 + [(0, None), (999, "safety")]
    out = patterns.attrition_patterns(spark.createDataFrame(people, SCHEMA), spark.createDataFrame(sessions, "EmployeeID bigint, TrainingProgramName string"), percent=5)
    got = {r.combination: (r.employees, r.leavers, r.attrition_pct, r.lift) for r in out.collect()}

    names = [part.split()[0] for part in SCHEMA.split(", ")][:7]
    names[-1] = "CurrentEmployeeRating"
    counts, company = {}, [0, 0]
    for row in people:
        items = [f"{n}={v}" for n, v in zip(names[1:], row[1:7]) if v is not None] + [f"TrainingProgramName={p}" for p in attended[row[0]]]
        gone = row[7] is not None
        company = [company[0] + 1, company[1] + gone]
        for size in range(1, len(items) + 1):
            for combination in itertools.combinations(sorted(items), size):
                n = counts.setdefault("; ".join(combination), [0, 0])
                n[0] += 1
                n[1] += gone
    rate = Fraction(company[1], company[0])
    want = {c: (n, g) for c, (n, g) in counts.items() if 100 * n >= 5 * len(people) and Fraction(g, n) >= Fraction(5, 4) * rate}
    assert {c: v[:2] for c, v in got.items()} == want and want
    for n, g, pct, lift in got.values():
        assert pct == pytest.approx(100 * g / n) and lift == pytest.approx(g / n / rate)


def test_combinations_are_counted_in_pieces_of_any_width(spark, monkeypatch):
    monkeypatch.setattr(patterns, "BITS_AT_ONCE", 1)
    people = spark.createDataFrame([(["a", "b"][: i % 3] + ["other"],) for i in range(3000)], "items array<string>")
    counted = patterns.count_combinations(people, [("a", "b"), ("b",), ("a",)])
    assert {r.place: r.employees for r in counted.collect()} == {0: 1000, 1: 1000, 2: 2000}


def test_no_patterns_if_nobody_left(spark):
    emp = spark.createDataFrame([(1, "IT", None, None, None, None, None, "Active", None, None)], SCHEMA)
    assert patterns.attrition_patterns(emp, spark.createDataFrame([], "EmployeeID bigint, TrainingProgramName string")).count() == 0


def test_time_ratios_are_those_behind_the_data(spark):
    rng = random.Random(2)
    as_of, rows = dt.date(2025, 1, 1), []
    for i in range(12_000):
        dept, zone = rng.choices(["IT", "HR", None], [5, 3, 2])[0], rng.choice(["A", "B", "B"])
        scale = 900 * {"IT": 1, "HR": 2, None: 0.5}[dept] * {"A": 0.7, "B": 1}[zone]
        days = max(1, round(scale * (-math.log(1 - rng.random())) ** (1 / 1.5)))
        start = as_of - dt.timedelta(days=rng.randint(1, 3000))
        left = start + dt.timedelta(days=days)
        rows.append((i, dept, zone, "x", "y", None, 3, "Terminated" if left < as_of else "Active", start, left if left < as_of else None))
    # Nobody of this department left, and these rows can't be used.
    rows += [(-1, "New", "A", "x", "y", None, 3, "Active", dt.date(2024, 1, 1), None), (-2, "IT", "A", "x", "y", None, 3, "Terminated", dt.date(2024, 1, 1), None)]
    rows += [(-3, "IT", "A", "x", "y", None, 3, "Active", as_of, None), (-4, "IT", "A", "x", "y", None, 3, "Active", None, None)]
    out = {(r.factor, r.value): r for r in time_to_exit.time_to_exit_factors(spark.createDataFrame(rows, SCHEMA)).collect()}
    ratios = {k: r.time_ratio for k, r in out.items()}
    assert ratios["DepartmentType", "IT"] == ratios["PayZone", "B"] == ratios["GenderCode", None] == 1
    assert ratios["DepartmentType", "HR"] == pytest.approx(2, rel=0.06)
    assert ratios["DepartmentType", None] == pytest.approx(0.5, rel=0.06)
    assert ratios["PayZone", "A"] == pytest.approx(0.7, rel=0.06)
    assert ratios["DepartmentType", "New"] is None and out["DepartmentType", "New"].employees == 1
    assert sum(r.employees for k, r in out.items() if k[0] == "PayZone") == 12_001
