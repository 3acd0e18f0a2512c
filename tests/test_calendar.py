"""Business-week calendar: week numbers, bounds and Wednesday counts against a brute-force walk of the days."""

import datetime as dt

from pyspark.sql import functions as F

from fieldscope.functions import dates
from fieldscope.operators.calendar import month_week_calendar


def _brute_week(d: dt.date) -> int:
    return min((d.day + 6) // 7, 4)


def test_week_number_and_bounds_every_day_of_two_years(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(731)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(
        "d", dates.week_no("d").alias("w"),
        dates.week_start(dates.month_start("d"), dates.week_no("d")).alias("ws"),
        dates.week_end(dates.month_start("d"), dates.week_no("d")).alias("we"),
    ).collect()
    for r in out:
        assert r["w"] == _brute_week(r["d"])
        assert r["ws"] <= r["d"] <= r["we"]
        assert r["ws"].month == r["d"].month and r["we"].month == r["d"].month


def test_weekday_count_matches_brute_force(spark):
    rows = []
    base = dt.date(2024, 2, 1)
    for s in range(0, 40, 3):
        for length in range(0, 20, 2):
            a = base + dt.timedelta(days=s)
            b = a + dt.timedelta(days=length)
            rows.append((a, b, sum(1 for i in range(length + 1) if (a + dt.timedelta(days=i)).weekday() == 2)))
    df = spark.createDataFrame(rows, "a date, b date, n long")
    for r in df.select("n", dates.weekday_count("a", "b", 4).alias("got")).collect():
        assert r["got"] == r["n"]


def test_calendar_started_weeks_and_flags(spark):
    as_of = dt.date(2026, 10, 15)
    cal = month_week_calendar(spark, dt.date(2026, 9, 1), as_of, as_of).orderBy("month", "week_no").collect()
    oct_weeks = [r for r in cal if r["month"] == dt.date(2026, 10, 1)]
    assert [r["week_no"] for r in oct_weeks] == [1, 2, 3]
    assert [r["complete"] for r in oct_weeks] == [True, True, False]
    assert [r["current"] for r in oct_weeks] == [False, False, True]
    sep4 = [r for r in cal if r["month"] == dt.date(2026, 9, 1) and r["week_no"] == 4][0]
    assert sep4["week_end"] == dt.date(2026, 9, 30) and sep4["days"] == 9
    assert sum(r["days"] for r in cal if r["month"] == dt.date(2026, 9, 1)) == 30
