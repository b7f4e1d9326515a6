"""Streams end equal to the batch jobs over the same files, across restarts.

Each test lands an export in three files, the last repeating rows of the first,
runs the stream over the first two, lands the third and restarts from the same
checkpoint. The final result must equal the batch job over all three files.
"""

import pyarrow.parquet as pq
import pytest

from compare import diff_rows
from staffwise.plans import clean, reports
from staffwise.sources.raw import read_raw
from staffwise.streaming import jobs as streams


def _land_in_parts(src: str, table: str, landing) -> list:
    """Write ``table`` as three files; the third repeats the first file's first rows."""
    t = pq.read_table(f"{src}/{table}.parquet")
    n = t.num_rows
    a, b = n // 3, 2 * n // 3
    parts = [t.slice(0, a), t.slice(a, b - a), t.slice(b, n - b)]
    repeats = t.slice(0, min(25, a))
    from pyarrow import concat_tables

    parts[2] = concat_tables([parts[2], repeats])
    paths = []
    for i, part in enumerate(parts, start=1):
        paths.append((landing / f"{table}-part{i}.parquet", part))
    return paths


def _run_in_two_steps(spark, data_root, tmp_path, table, job):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land_in_parts(f"{data_root}/odd", table, landing)
    for path, part in files[:2]:
        pq.write_table(part, path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    job(spark, str(landing), out, ckpt)
    path, part = files[2]
    pq.write_table(part, path)
    return job(spark, str(landing), out, ckpt), str(landing)


def test_survey_ingest_appends_each_distinct_row_once(spark, data_root, tmp_path):
    result, landing = _run_in_two_steps(spark, data_root, tmp_path, "engagement", streams.survey_stream_ingest)
    expected = clean.clean_engagement(read_raw(spark, landing, "engagement"))
    assert diff_rows(result.collect(), expected.collect()) == []


def test_training_spend_totals_survive_restart(spark, data_root, tmp_path):
    result, landing = _run_in_two_steps(spark, data_root, tmp_path, "training", streams.training_spend_stream)
    expected = streams.monthly_training_totals(clean.clean_training(read_raw(spark, landing, "training")))
    assert diff_rows(result.collect(), expected.collect()) == []


def test_department_attrition_stream_equals_batch(spark, data_root, tmp_path):
    result, landing = _run_in_two_steps(
        spark, data_root, tmp_path, "employees", streams.attrition_stream_by_department
    )
    expected = reports.attrition_by_department(clean.clean_employees(read_raw(spark, landing, "employees")))
    assert diff_rows(result.collect(), expected.collect()) == []


@pytest.mark.parametrize("table", ["engagement"])
def test_rerun_without_new_files_changes_nothing(spark, data_root, tmp_path, table):
    landing = tmp_path / "landing"
    landing.mkdir()
    for path, part in _land_in_parts(f"{data_root}/sf0.001", table, landing):
        pq.write_table(part, path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = streams.survey_stream_ingest(spark, str(landing), out, ckpt).count()
    again = streams.survey_stream_ingest(spark, str(landing), out, ckpt).count()
    assert first == again
