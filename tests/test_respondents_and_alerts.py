"""Stored respondent sketches, and alerts from a stream that arrives in any order. All rows are made up."""

import datetime as dt
import random

from staffwise.plans.respondents import record_months, respondents_by_period
from staffwise.streaming.alerts import engagement_drop_alerts

ENG = "EmployeeID bigint, SurveyDate string"
RAW = "employee_id bigint, survey_date string, engagement_score bigint, satisfaction_score bigint, work_life_balance_score bigint"


def test_ranges_of_months_count_everyone_once(spark):
    rng = random.Random(6)
    months = [(2023, 11), (2023, 12), (2024, 2), (2024, 3)]
    rows = [(rng.randint(1, 4000), y, m) for y, m in months for _ in range(3000)]
    table = lambda part: spark.createDataFrame([(i, f"05-{m:02}-{y}") for i, y, m in part] + [(1, "soon")], ENG)
    record_months(spark, table([r for r in rows if r[1] == 2023]), "hr_months")
    for _ in range(2):  # the new months are taken in twice, without effect
        stored = record_months(spark, table([r for r in rows if r[1] == 2024]), "hr_months")
    out = {(r.from_month, r.to_month): r for r in respondents_by_period(stored).collect()}
    days = [dt.date(y, m, 1) for y, m in months]
    assert set(out) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), r in out.items():
        inside = [i for i, y, m in rows if a <= dt.date(y, m, 1) <= b]
        assert r.responses == len(inside)
        assert abs(r.approx_respondents - len(set(inside))) <= 0.05 * len(set(inside))


def test_late_answers_raise_and_withdraw_alerts_and_a_restart_repeats_nothing(spark, tmp_path):
    landing, folders = tmp_path / "landing", (str(tmp_path / "out"), str(tmp_path / "progress"))
    landing.mkdir()

    def arrive(name, *answers):
        spark.createDataFrame([(i, d, s, None, None) for i, d, s in answers], RAW).coalesce(1).write.parquet(f"{landing}/engagement-{name}.parquet")
        return run()

    def run():
        alerts = engagement_drop_alerts(spark, str(landing), *folders)
        return sorted((r[0], r[1].isoformat(), *r[2:]) for r in alerts.collect())

    one = (1, "2024-03-01", 2.0, 4.0, 5.0)
    assert arrive("a", (1, "01-01-2024", 5), (1, "01-03-2024", 2), (2, "01-01-2024", 3), (2, "bad", 1), (1, "02-03-2024", None)) == []
    assert arrive("b", (1, "01-02-2024", 4), (1, "01-02-2024", 4)) == [one]  # a day in between, late
    assert run() == [one]
    assert arrive("c", (2, "01-02-2024", 2), (2, "01-03-2024", 1), (1, "01-04-2024", 1)) == [one, (1, "2024-04-01", 1.0, 2.0, 4.0), (2, "2024-03-01", 1.0, 2.0, 3.0)]
    assert arrive("d", (1, "15-02-2024", 1), (2, "01-03-2024", 5)) == [(1, "2024-02-15", 1.0, 4.0, 5.0)]


def test_alerts_follow_from_stored_days_and_a_repeated_batch_adds_nothing(spark, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    months = [("01-01-2024", 5), ("01-02-2024", 4), ("01-02-2024", 2), ("01-03-2024", 1)]
    for n, part in enumerate((months[:2], months[2:])):
        spark.createDataFrame([(i, d, s, None, None) for i in range(500) for d, s in part], RAW).coalesce(1).write.parquet(f"{landing}/engagement-{n}.parquet")
        alerts = engagement_drop_alerts(spark, landing, out, progress)
    want = {(i, dt.date(2024, 3, 1), 1.0, 3.0, 5.0) for i in range(500)}
    assert {tuple(r) for r in alerts.collect()} == want
    assert sorted(map(tuple, spark.read.parquet(f"{out}_days").groupBy("batch_id").count().collect())) == [(0, 1000), (1, 1000)]
    for name in ("1", ".1.crc"):  # as if the job had stopped before the last batch was committed
        (tmp_path / "progress" / "commits" / name).unlink(missing_ok=True)
    assert {tuple(r) for r in engagement_drop_alerts(spark, landing, out, progress).collect()} == want
    assert spark.read.parquet(f"{out}_days").count() == 2000
