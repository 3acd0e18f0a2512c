"""The business-week calendar and placing dated facts in it.

Months have four weeks: days 1-7, 8-14, 15-21 and 22 to month end.  The
calendar is generated from its bounds (a few rows per month), so joining it is
a broadcast equi-join on ``(month, week_no)``; no range join is needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions import dates


def month_week_calendar(
    spark: SparkSession,
    start: _dt.date = rules.HORIZON_START,
    end: _dt.date | None = None,
    as_of: _dt.date = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Started business weeks of every month from ``start``'s month to ``end``'s (default ``as_of``).

    Columns: month, week_no, week_start, week_end, days, wednesdays,
    complete (week_end before as_of) and current (as_of inside the week).
    """
    end = end or as_of
    first, last = dates.first_of_month(start), dates.first_of_month(end)
    if first > last:
        first = last
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )
    cal = months.select("month", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(4).cast("long"))).alias("week_no"))
    cal = cal.select(
        "month",
        "week_no",
        dates.week_start("month", "week_no").alias("week_start"),
        dates.week_end("month", "week_no").alias("week_end"),
    )
    cal = cal.filter(F.col("week_start") <= F.lit(as_of))
    return cal.select(
        "month",
        "week_no",
        "week_start",
        "week_end",
        (F.datediff("week_end", "week_start") + 1).cast("long").alias("days"),
        dates.weekday_count("week_start", "week_end", 4).alias("wednesdays"),
        (F.col("week_end") < F.lit(as_of)).alias("complete"),
        ((F.col("week_start") <= F.lit(as_of)) & (F.col("week_end") >= F.lit(as_of))).alias("current"),
    )


def with_week(df: DataFrame, date_col: str) -> DataFrame:
    """Add the business ``month`` and ``week_no`` of ``date_col``."""
    return df.withColumns({"month": dates.month_start(date_col), "week_no": dates.week_no(date_col)})


def place_in_calendar(df: DataFrame, calendar: DataFrame, date_col: str, how: str = "inner") -> DataFrame:
    """Equi-join facts to the calendar week containing ``date_col`` (calendar is tiny: broadcast)."""
    return with_week(df, date_col).join(F.broadcast(calendar), ["month", "week_no"], how)


def complete_weeks(start: _dt.date, end: _dt.date | None, as_of: _dt.date) -> list[tuple[_dt.date, int, _dt.date, _dt.date]]:
    """Complete business weeks ``(month, week_no, week_start, week_end)`` in order, from the parameters alone."""
    end = end or as_of
    month, last = dates.first_of_month(start), dates.first_of_month(end)
    out = []
    while month <= last:
        for w in range(1, 5):
            ws = month + _dt.timedelta(days=7 * (w - 1))
            we = dates.last_of_month(month) if w == 4 else month + _dt.timedelta(days=7 * w - 1)
            if we < as_of:
                out.append((month, w, ws, we))
        month = dates.add_months(month, 1)
    return out
