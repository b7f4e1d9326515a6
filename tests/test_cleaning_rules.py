"""Cleaning, rounding and ranking rules on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffwise.functions.dates import completed_years, parse_day_month_abbrev, parse_day_month_year
from staffwise.functions.rounding import exact_ratio, percent
from staffwise.operators.cleaning import canonical_spellings, fold_to_domain, spelling_frequencies
from staffwise.operators.ranking import attach_positions, tile_of
from staffwise.plans import reports


@pytest.mark.parametrize(
    "text, expected",
    [
        ("20-Sep-19", dt.date(2019, 9, 20)),
        ("5-sep-2019", dt.date(2019, 9, 5)),
        ("01-JAN-70", dt.date(1970, 1, 1)),
        ("31-Dec-69", dt.date(2069, 12, 31)),
        ("29-Feb-21", None),
        ("29-Feb-24", dt.date(2024, 2, 29)),
        ("TBD", None),
        ("", None),
        (None, None),
        ("5-Sept-19", None),
    ],
)
def test_day_month_abbrev(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_month_abbrev("t")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/03/1990", dt.date(1990, 3, 5)),
        ("5-3-1990", dt.date(1990, 3, 5)),
        ("31/04/1990", None),
        ("5/3-1990", None),
        ("unknown", None),
        ("", None),
        ("5/3/90", None),
    ],
)
def test_day_month_year(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_month_year("t")).first()[0]
    assert got == expected


def test_completed_years_leap_day(spark):
    row = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2021, 2, 28))], "a date, b date")
    assert row.select(completed_years("a", "b")).first()[0] == 0


@pytest.mark.parametrize(
    "num, den, digits, expected",
    [(1, 8, 2, 0.13), (5, 2, 0, 3.0), (-5, 2, 0, -3.0), (2, 3, 2, 0.67), (1, 0, 2, None), (0, 7, 1, 0.0)],
)
def test_exact_ratio_rounds_half_away(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(exact_ratio("n", "d", digits)).first()[0] == expected


def test_percent_of_ties(spark):
    df = spark.createDataFrame([(1, 8), (1, 3)], "n bigint, d bigint")
    assert [r[0] for r in df.select(percent("n", "d", 1)).collect()] == [12.5, 33.3]


def test_fold_to_domain_keeps_unknown_values(spark):
    df = spark.createDataFrame([(" active ",), ("ACTIVE",), ("Retired ",), (None,)], "s string")
    got = [r[0] for r in df.select(fold_to_domain("s", ["Active"])).collect()]
    assert got == ["Active", "Active", "Retired", None]


def test_department_spelling_folds_case_accents_and_trailing_spaces(spark):
    # Invented department spellings, with an accent and stray spaces.
    rows = [("Production",)] * 3 + [("production  ",), ("Prodúction",), ("Sales",), ("SALES",), (None,)]
    raw = spark.createDataFrame(rows, "department_type string")
    mapping = {r.raw_value: r.canonical for r in canonical_spellings(spelling_frequencies(raw, "department_type")).collect()}
    assert mapping["production"] == "Production"
    assert mapping["Prodúction"] == "Production"
    # Sales and SALES tie on rows: the lowest in binary order wins.
    assert mapping["Sales"] == mapping["SALES"] == "SALES"
    assert None not in mapping


def test_positions_match_window_with_small_buckets(spark):
    # A hot group (a third of the rows) and a hot value, cut into many small buckets.
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 5}", None if i % 17 == 0 else (i * 7) % 4) for i in range(1, 901)]
    df = spark.createDataFrame(rows, "id bigint, grp string, v int")
    got = attach_positions(df, ["grp"], "v", "id", descending=True, nulls_last=True, rows_per_bucket=40)
    got = got.withColumn("tile", tile_of(F.col("_pos"), F.col("_n"))).select("id", "_pos", "tile")
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    want = df.select("id", F.row_number().over(w).alias("_pos"), F.ntile(4).over(w).alias("tile"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rating_bands_do_not_depend_on_bucket_size(spark, data_root):
    from staffwise.sources.raw import read_raw
    from staffwise.plans import clean

    emp = clean.clean_employees(read_raw(spark, f"{data_root}/odd", "employees"))
    small = reports.rating_bands(emp, rows_per_bucket=100).select("EmpID", "rating_quartile")
    large = reports.rating_bands(emp).select("EmpID", "rating_quartile")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_clean_training_keeps_orphans_and_rounds_cost(spark):
    from staffwise.plans import clean

    # Invented session rows: an orphan id, a repeated row, odd spellings.
    rows = [
        (999999, "05-Mar-21", " Leadership ", "internal", "PASSED ", 2, 10.005),
        (999999, "05-Mar-21", " Leadership ", "internal", "PASSED ", 2, 10.005),
        (1, "bad", "Safety", "External", None, 1, None),
    ]
    raw = spark.createDataFrame(
        rows,
        "employee_id bigint, training_date string, training_program_name string, training_type string, "
        "training_outcome string, training_duration_days bigint, training_cost double",
    )
    got = sorted(clean.clean_training(raw).collect(), key=lambda r: r.EmployeeID)
    assert len(got) == 2
    assert got[1].TrainingType == "Internal" and got[1].TrainingOutcome == "Passed"
    assert got[1].TrainingProgramName == "Leadership"
    assert got[1].TrainingCost == Decimal("10.01")
    assert got[0].TrainingDate is None and got[0].TrainingCost is None


def test_named_date_operators(spark):
    from staffwise.operators.cleaning import parse_dates, parse_mixed_dates, parse_optional_dates

    df = spark.createDataFrame(
        [("20-Sep-19", "05/03/1990", "  "), ("bad", "5-3-1990", "1-Jan-20"), (None, "31/04/1990", None)],
        "a string, b string, c string",
    )
    a = [r[0] for r in parse_dates(df, ["a"]).select("a").collect()]
    b = [r[0] for r in parse_mixed_dates(df, ["b"]).select("b").collect()]
    c = [r[0] for r in parse_optional_dates(df, ["c"]).select("c").collect()]
    assert a == [dt.date(2019, 9, 20), None, None]
    assert b == [dt.date(1990, 3, 5), dt.date(1990, 3, 5), None]
    assert c == [None, dt.date(2020, 1, 1), None]


def test_fold_categories_with_and_without_domain(spark):
    from staffwise.operators.cleaning import fold_categories

    df = spark.createDataFrame(
        [(1, "active "), (2, "ACTIVE"), (3, "Sales"), (4, "sales"), (5, "Sales"), (6, None)],
        "id int, v string",
    )
    by_domain = dict(fold_categories(df, "v", ["Active", "Sales"]).collect())
    assert by_domain == {1: "Active", 2: "Active", 3: "Sales", 4: "Sales", 5: "Sales", 6: None}
    by_freq = dict(fold_categories(df, "v").collect())
    assert by_freq[4] == "Sales" and by_freq[3] == "Sales" and by_freq[6] is None


def test_enforce_lengths_flags_without_dropping(spark):
    from staffwise.operators.cleaning import enforce_lengths

    df = spark.createDataFrame([("abc", "x"), ("abcdef", None), (None, "toolong")], "a string, b string")
    got = [r.too_long for r in enforce_lengths(df, {"a": 5, "b": 3}).collect()]
    assert got == [False, True, True]


def test_preview_table_is_top_k(spark):
    from staffwise.sources.tables import preview_table

    df = spark.range(1000).select((999 - F.col("id")).alias("k"), F.lit("x").alias("other"))
    out = preview_table(df, ["k"], n=3, order_by="k")
    assert [r.k for r in out.collect()] == [0, 1, 2]
    assert out.columns == ["k"]
    assert "TakeOrderedAndProject" in out._jdf.queryExecution().executedPlan().toString()


def test_write_clustered_and_save_tables(spark):
    from staffwise.sources.tables import read_table, save_tables, write_clustered

    df = spark.createDataFrame([(1, "A", 3), (2, "B", 1), (3, "A", 2)], "id int, dept string, r int")
    write_clustered(df, "layout_test", "people", cluster_by=("dept",), sort_by=("r",))
    back = read_table(spark, "layout_test", "people").select("id", "dept", "r")
    assert sorted(map(tuple, back.collect())) == [(1, "A", 3), (2, "B", 1), (3, "A", 2)]
    written = save_tables({"people_copy": df}, "layout_test")
    assert set(written) == {"people_copy"}
    assert read_table(spark, "layout_test", "people_copy").count() == 3


def test_csv_exports_are_written_side_by_side(spark, tmp_path, monkeypatch):
    from threading import Barrier

    from staffwise.plans import load
    from staffwise.sources import tables

    for table, key in (("employees", "EmpID"), ("engagement", "Employee ID"), ("training", "Employee ID"), ("recruitment", "Applicant ID")):
        (tmp_path / f"{table}.csv").write_text(f"{key}\n1\n")
    together, write, names = Barrier(4, timeout=60), tables.replace_table, set()

    def waiting(df, namespace, name, *more):
        together.wait()  # breaks if one table has to be done before the next begins
        names.add(name)
        return write(df, namespace, name, *more)

    monkeypatch.setattr(tables, "replace_table", waiting)
    load.load_csv_exports(spark, str(tmp_path), "csv_together")
    assert names == {"employees", "engagement", "training", "recruitment"}


@pytest.mark.parametrize("descending, nulls_last", [(False, False), (True, True), (False, True)])
def test_rank_from_bucket_offsets_matches_window(spark, descending, nulls_last):
    # Many distinct values plus two hot ones holding over half the rows, and NULLs,
    # cut into buckets far smaller than the data so hot values span several buckets.
    rows = []
    for i in range(1, 1201):
        if i % 13 == 0:
            v = None
        elif i % 2 == 0:
            v = 500.0
        elif i % 5 == 0:
            v = 42.5
        else:
            v = float((i * 37) % 997)
        rows.append((i, v))
    df = spark.createDataFrame(rows, "id bigint, v double")
    got = attach_positions(
        df, [], "v", "id", descending=descending, nulls_last=nulls_last, rows_per_bucket=60, with_before=True
    ).select("id", "_pos", "_before")
    order = F.col("v")
    if descending:
        order = order.desc_nulls_last() if nulls_last else order.desc_nulls_first()
    else:
        order = order.asc_nulls_last() if nulls_last else order.asc_nulls_first()
    w_rank = Window.orderBy(order)
    w_pos = Window.orderBy(order, F.col("id"))
    want = df.select(
        "id",
        F.row_number().over(w_pos).alias("_pos"),
        (F.rank().over(w_rank) - 1).alias("_before"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_folding_a_common_value_leaves_rows_in_their_partitions(spark):
    from staffwise.operators.cleaning import fold_by_frequency

    rows = spark.range(0, 1000, 1, 4).selectExpr("if(id = 7, 'SALES', 'Sales') as dept")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folded = fold_by_frequency(rows, "dept").selectExpr("dept", "spark_partition_id() as part").groupBy("dept", "part").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r["dept"], r["count"]) for r in folded) == [("Sales", 250)] * 4


def test_only_month_names_are_months(spark):
    names = ["jan", "Feb", "MAR", "apr", "May", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    texts = [f"7-{n}-24" for n in [*names, "anf", "bma", "xyz"]]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day_month_abbrev("t").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == dict(zip(texts, [dt.date(2024, m, 7) for m in range(1, 13)] + [None] * 3, strict=True))
