"""CSV loading and the generic cleaning operators, on small files and rows made up here."""

import pytest
from pyspark.sql import types as T

from staffwise.operators.cleaning import cast_columns, null_matching, rename_columns, strip_header_bom, trim_strings
from staffwise.sources.raw import RAW_SCHEMAS, load_csv


def _write_csv(path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_load_csv_strips_byte_order_marks_and_reads_text(spark, tmp_path):
    # Made-up rows; the header starts with a byte-order mark as some exports do.
    f = _write_csv(tmp_path / "employees.csv", "\ufeffEmpID,First Name,Current Employee Rating\n1,Ann,4\n2,Bo,x\n")
    df = load_csv(spark, f)
    assert df.columns == ["EmpID", "First Name", "Current Employee Rating"]
    assert all(isinstance(fld.dataType, T.StringType) for fld in df.schema.fields)
    assert df.count() == 2


def test_load_csv_maps_headers_to_the_declared_schema(spark, tmp_path):
    # Made-up rows with header spellings that differ from the declared names.
    f = _write_csv(
        tmp_path / "employees.csv",
        "ï»¿EmpID,First Name,Current Employee Rating,DepartmentType\n1,Ann,4,Sales\n2,Bo,x,IT/IS\n",
    )
    df = load_csv(spark, f, "employees")
    assert df.schema == RAW_SCHEMAS["employees"]
    rows = {r.emp_id: r for r in df.collect()}
    assert rows[1].first_name == "Ann" and rows[1].current_employee_rating == 4
    assert rows[2].current_employee_rating is None
    assert rows[2].department_type == "IT/IS"
    assert rows[1].exit_date is None


def test_strip_header_bom_on_frames(spark):
    df = spark.createDataFrame([(1, 2)], ["\ufeffa", "b"])
    assert strip_header_bom(df).columns == ["a", "b"]


def test_cast_columns_lenient_and_strict(spark):
    df = spark.createDataFrame([("1", "2.50"), ("x", None)], "a string, b string")
    got = cast_columns(df, {"a": "int", "b": "decimal(10,2)"}).collect()
    assert got[0].a == 1 and float(got[0].b) == 2.5
    assert got[1].a is None and got[1].b is None
    with pytest.raises(Exception):
        cast_columns(df, {"a": "int"}, strict=True).collect()


def test_null_matching_keeps_the_row(spark):
    # Made-up phone numbers; the second is a junk value of the kind exports contain.
    df = spark.createDataFrame([(1, "555-0100"), (2, "555-01#0"), (3, None)], "id int, phone string")
    got = dict(null_matching(df, "phone", "#").collect())
    assert got == {1: "555-0100", 2: None, 3: None}


def test_trim_and_rename(spark):
    df = spark.createDataFrame([("  a ", 1, " b")], "x string, n int, y string")
    out = rename_columns(trim_strings(df, ["x"]), {"x": "X"})
    row = out.first()
    assert out.columns == ["X", "n", "y"]
    assert row.X == "a" and row.y == " b"
    assert trim_strings(df).first().y == "b"
