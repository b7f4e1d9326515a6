"""Reports and the department dashboard read the stored clean tables, for the values a caller chooses."""

import pytest

from staffwise import jobs
from staffwise.__main__ import main
from staffwise.plans import refresh
from staffwise.sources.raw import read_raw
from staffwise.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_without_parameters_a_report_keeps_its_own_values(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert _rows(refresh.run_report(spark, folder, "flight_risk")) == _rows(jobs.flight_risk(spark, folder))


def test_departments_one_by_one_make_up_the_report_for_all(spark, data_root):
    folder = f"{data_root}/sf0.001"
    chosen = {"pay_zone": "Zone B", "lowest_rating": 2}
    parts = [refresh.run_report(spark, folder, "flight_risk", departments=[d], **chosen) for d in ("Production", "Sales", "no such")]
    together = refresh.run_report(spark, folder, "flight_risk", departments=["Production", "Sales"], **chosen)
    assert _rows(together) == sorted(sum(map(_rows, parts), []), key=repr)
    assert {r.PayZone for r in together.collect()} == {"Zone B"}


def test_unknown_reports_and_parameters_are_refused(spark, data_root):
    for report, parameters in (("no_such", {}), ("hiring_funnel", {"departments": ["IT"]}), ("flight_risk", {"zone": 1}), ("training_roi", {"departments": "IT"})):
        with pytest.raises(ValueError):
            refresh.run_report(spark, f"{data_root}/sf0.001", report, **parameters)


def test_dashboard_and_reports_follow_the_latest_load(spark, data_root, tmp_path):
    landing = str(tmp_path / "landing")
    for table in ("employees", "engagement", "training", "recruitment"):
        read_raw(spark, f"{data_root}/sf0.001", table).write.parquet(f"{landing}/{table}.parquet")
    total = lambda: sum(r.total for r in jobs.department_dashboard(spark, landing).collect() if r.dimension == "GenderCode")
    first = total()
    hired = spark.read.parquet(f"{landing}/employees.parquet").where("trim(department_type) = 'Sales'").limit(1).selectExpr("* except (emp_id)", "-5L as emp_id")
    hired.write.mode("append").parquet(f"{landing}/employees.parquet")
    assert total() == first  # nothing is cleaned again until the next load
    jobs.load_clean_tables(spark, landing)
    assert total() == first + 1
    assert -5 in {r.EmpID for r in refresh.run_report(spark, landing, "rating_bands", departments=["Sales"]).collect()}


def test_command_line_passes_the_choice_on(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert main(["report_on_demand", folder, "--report", "flight_risk", "--pay-zone", "Zone C", "--lowest-rating", "1", "--write", "cli_out.risk"]) == 0
    assert {r.PayZone for r in read_table(spark, "cli_out", "risk").collect()} <= {"Zone C"}
    with pytest.raises(SystemExit):
        main(["workforce_kpis", folder, "--pay-zone", "Zone C"])
