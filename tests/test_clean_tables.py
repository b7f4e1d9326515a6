"""The clean tables hold any text, stay findable, and streams go on where they stopped."""

import pyarrow.parquet as pq

from compare import diff_rows
from staffwise import jobs
from staffwise.plans import clean, load
from staffwise.sources.raw import read_raw
from staffwise.sources.tables import read_table


def test_blank_and_long_values_are_stored_as_they_are(spark, data_root, tmp_path):
    staff = read_raw(spark, f"{data_root}/sf0.001", "employees").limit(3).toPandas()
    # Made up for the test: values that no folder name could hold.
    staff["department_type"] = ["  ", "d" * 300, "a/b=c:%"]
    staff["employee_status"] = ["", "s" * 300, None]
    staff.to_parquet(tmp_path / "employees.parquet")
    landing = str(tmp_path)
    expected = clean.clean_employees(read_raw(spark, landing, "employees"))
    written = load.clean_employees_table(spark, landing, "odd_text")
    assert diff_rows(written.collect(), expected.collect()) == []
    assert {len(r.DepartmentType) for r in written.collect()} == {0, 7, 300}
    assert read_table(spark, "odd_text", "employees_length_violations").count() > 0


def test_a_session_without_the_table_in_its_catalog_finds_it(spark, data_root):
    rows = load.clean_recruitment_table(spark, f"{data_root}/sf0.001", "found_again").count()
    spark.sql("DROP VIEW found_again.recruitment")
    assert read_table(spark, "found_again", "recruitment").count() == rows


def test_registered_streams_read_only_what_is_new(spark, data_root, tmp_path):
    landing = str(tmp_path)
    for table, job, column in (
        ("engagement", jobs.survey_stream_ingest, None),
        ("employees", jobs.attrition_stream_by_department, "total_employees"),
    ):
        rows = pq.read_table(f"{data_root}/sf0.001/{table}.parquet")
        half = rows.num_rows // 2
        pq.write_table(rows.slice(0, half), tmp_path / f"{table}-1.parquet")
        first = job(spark, landing)
        before = first.groupBy().sum(column).first()[0] if column else first.count()
        # Without the first file, a job that started over would lose its rows.
        (tmp_path / f"{table}-1.parquet").rename(tmp_path / f"taken-{table}")
        pq.write_table(rows.slice(half), tmp_path / f"{table}-2.parquet")
        second = job(spark, landing)
        after = second.groupBy().sum(column).first()[0] if column else second.count()
        read = clean.CLEANERS[table](read_raw(spark, f"{data_root}/sf0.001", table)).count()
        assert 0 < before < after == read
    assert read_table(spark, "hr", "engagement").count() > 0
