"""Rolling survey windows: published once, with late responses apart. All rows are made up."""

import datetime as dt

from staffwise.streaming.rolling import rolling_engagement

SCHEMA = "EmployeeID bigint, SurveyDay date, ArrivalDate date, EngagementScore int, SatisfactionScore int, WorkLifeBalanceScore int"
D = dt.date


def test_published_windows_stand_and_late_responses_are_kept_apart(spark, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))

    def arrive(*rows):
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = rolling_engagement(spark.readStream.schema(SCHEMA).parquet(landing), out, progress).collect()
        assert all(r.window_end - r.window_start == dt.timedelta(27) and r.window_start.weekday() == 0 for r in found)
        return {r.window_start: tuple(r)[2:] for r in found}

    published = lambda: sorted(r.window_start for r in spark.read.parquet(f"{out}/published").collect())
    # 1 January 2024 is a Monday, so it lies in the windows from 11 December on.
    mondays = [D(2023, 12, 11), D(2023, 12, 18), D(2023, 12, 25), D(2024, 1, 1)]
    first = arrive((1, D(2024, 1, 1), D(2024, 1, 1), 5, None, 1), (2, D(2024, 1, 7), D(2024, 1, 9), 4, None, 2))
    assert first == {m: (2, 4.5, None, 1.5, 0) for m in mondays} and published() == []

    # The window from 11 December ends on 7 January; responses in time can follow until 6 February.
    second = arrive((3, D(2024, 1, 7), D(2024, 2, 6), 4, 3, None))
    assert second == {m: (3, 4.33, 3.0, 1.5, 0) for m in mondays} and published() == []
    third = arrive((4, D(2024, 2, 7), D(2024, 2, 7), 1, 1, 1), (5, D(2024, 1, 1), D(2024, 2, 7), 1, 1, 1))
    assert published() == mondays[:1]
    assert third[mondays[0]] == (3, 4.33, 3.0, 1.5, 1)
    assert third[D(2024, 1, 15)] == (1, 1.0, 1.0, 1.0, 0)
    assert arrive() == third and published() == mondays[:1]

    last = arrive((6, D(2023, 6, 1), D(2024, 3, 20), 2, 2, 2), (7, D(2024, 1, 3), D(2024, 3, 20), 2, 2, 2))
    assert last[mondays[3]] == (3, 4.33, 3.0, 1.5, 2) and last[D(2023, 5, 29)] == (0, None, None, None, 1)
    # The window from 22 January closes on 19 March, the next one on 26 March.
    assert published() == [*mondays, D(2024, 1, 15), D(2024, 1, 22)]
    assert {r.EmployeeID for r in spark.read.parquet(f"{out}/late").collect()} == {5, 6, 7}
