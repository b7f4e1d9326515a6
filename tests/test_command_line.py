"""The command line runs any job by name and can store its result as a table."""

import pytest

from staffwise.__main__ import job_names, main
from staffwise.sources.tables import read_table


def test_every_job_is_offered():
    names = job_names()
    assert "executive_summary" in names and "load_clean_tables" in names
    assert all(not n.startswith("_") for n in names)


def test_show_and_write(spark, data_root, capsys):
    folder = f"{data_root}/sf0.001"
    assert main(["workforce_kpis", folder, "--show", "1"]) == 0
    assert "total_employees" in capsys.readouterr().out
    assert main(["headcount_by_status", folder, "--write", "cli_out.headcount_by_status"]) == 0
    written = read_table(spark, "cli_out", "headcount_by_status")
    assert written.count() > 0


def test_unknown_job_is_refused(data_root):
    with pytest.raises(SystemExit):
        main(["no_such_job", f"{data_root}/sf0.001"])


def test_departments_reach_the_refresh_and_no_other_job(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert main(["refresh_dashboard_datasets", folder, "--departments", "Sales"]) == 0
    rows = read_table(spark, "hr_dashboard", "headcount_by_department").collect()
    assert [r["DepartmentType"] for r in rows] == ["Sales"]
    with pytest.raises(SystemExit):
        main(["workforce_kpis", folder, "--departments", "Sales"])
