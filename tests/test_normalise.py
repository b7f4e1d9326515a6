"""Codes for category text: lookups that only grow, and tables that read back as they were. All rows are made up."""

from collections import Counter
from threading import Barrier

from staffwise import jobs
from staffwise.plans import load
from staffwise.plans.normalise import CATEGORIES, decode, normalise_tables
from staffwise.sources import tables
from staffwise.sources.tables import read_table


def _tables(spark, programs, tiers=("PIP", "Exceeds", None, "PIP")):
    employees = [(n, "Sales", "Zone A", tier, None, "Active", "F", " Analyst") for n, tier in enumerate(tiers)]
    training = [(n, program, "Internal", None) for n, program in enumerate(programs)]
    return {
        name: spark.createDataFrame(rows, f"id int, {', '.join(f'{c} string' for c in CATEGORIES[name])}")
        for name, rows in (("employees", employees), ("training", training), ("recruitment", []))
    }


def test_codes_stay_on_later_runs_and_new_values_get_unused_ones(spark):
    programs = [f"Course {n % 3000}" for n in range(4000)] + ["course 1", "Course 1 ", "", None]
    first = {(r.lookup, r.value): r for r in normalise_tables(spark, _tables(spark, programs), "codes_kept").collect()}
    assert {v: r.uses for (name, v), r in first.items() if name == "TrainingProgramName"} == Counter(p for p in programs if p is not None)
    assert (first["PerformanceScore", "Exceeds"].code, first["PerformanceScore", "PIP"].code) == (1, 4)
    assert ("PerformanceScore", "Fully Meets") not in first

    later = _tables(spark, ["Course 7", "Course 7", "New", "Newer"], ("Needs Improvement", "Unrated"))
    second = {(r.lookup, r.value): r for r in normalise_tables(spark, later, "codes_kept").collect()}
    assert second["TrainingProgramName", "Course 7"][2:] == (first["TrainingProgramName", "Course 7"].code, 2)
    assert second["PerformanceScore", "Needs Improvement"].code == 3 and second["PerformanceScore", "Unrated"].code == 5
    lookup = spark.table("codes_kept.TrainingProgramName").collect()
    assert len(lookup) == len({r.code for r in lookup}) == len({r.value for r in lookup}) == 3005
    assert min(r.code for r in lookup) == 1


def test_coded_tables_are_written_side_by_side(spark, monkeypatch):
    together, write, names = Barrier(3, timeout=60), tables.replace_table, set()

    def waiting(df, namespace, name, *more):
        together.wait()  # breaks if one table has to be done before the next begins
        names.add(name)
        return write(df, namespace, name, *more)

    monkeypatch.setattr(tables, "replace_table", waiting)
    normalise_tables(spark, _tables(spark, ["Course"]), "codes_together")
    assert names == {"employees_coded", "training_coded", "recruitment_coded"}


def test_lookups_give_back_the_clean_tables(spark, data_root):
    source = f"{data_root}/odd"
    found = jobs.normalise_tables(spark, source)
    assert found.dtypes == [("lookup", "string"), ("value", "string"), ("code", "int"), ("uses", "bigint")]
    codes = read_table(spark, "hr_coded", "category_codes")
    for name, columns in CATEGORIES.items():
        clean = load.stored_or_cleaned(spark, source, name)
        back = decode(read_table(spark, "hr_coded", f"{name}_coded"), columns, codes).select(clean.columns)
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, clean.collect()))
