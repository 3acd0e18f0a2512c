"""Business-calendar expressions.

A month has four business weeks: days 1-7, 8-14, 15-21 and 22 to month end.
Each helper is a native Spark expression.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(d), "month")


def week_no(d: Column | str) -> Column:
    """Business week of the month: min(ceil(day / 7), 4)."""
    return F.least(F.ceil(F.dayofmonth(col(d)) / F.lit(7)), F.lit(4)).cast("long")


def week_start(month: Column | str, week: Column | str) -> Column:
    """First day of business week ``week`` of ``month``."""
    return F.date_add(col(month), (col(week) - F.lit(1)).cast("int") * F.lit(7))


def week_end(month: Column | str, week: Column | str) -> Column:
    """Last day of business week ``week``: day 7, 14, 21, or the month's last day."""
    m, w = col(month), col(week)
    return F.when(w >= 4, F.last_day(m)).otherwise(F.date_add(m, w.cast("int") * F.lit(7) - F.lit(1)))


def weekday_count(start: Column | str, end: Column | str, weekday: int = 4) -> Column:
    """Days between ``start`` and ``end`` inclusive falling on ``weekday`` (Spark's 1 = Sunday, 4 = Wednesday).

    Closed-form, so no array is materialised per row.
    """
    s, e = col(start), col(end)
    days = F.datediff(e, s) + F.lit(1)
    # Offset from start to the first matching weekday (0-6).
    offset = F.pmod(F.lit(weekday) - F.dayofweek(s), F.lit(7))
    n = F.floor((days - offset - F.lit(1)) / F.lit(7)) + F.lit(1)
    return F.when(days <= offset, F.lit(0)).otherwise(n).cast("long")


def wednesdays_in_month(month: Column | str) -> Column:
    m = col(month)
    return weekday_count(m, F.last_day(m), 4)


def first_of_month(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def add_months(d: _dt.date, n: int) -> _dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return _dt.date(y, m + 1, 1)


def last_of_month(d: _dt.date) -> _dt.date:
    return add_months(first_of_month(d), 1) - _dt.timedelta(days=1)


def as_date(d) -> _dt.date:
    if d is None or isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))
