"""Small column helpers with the null behaviour the business rules need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Trimmed text with the empty string as null."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def strip_branch_suffix(c: Column | str) -> Column:
    """Drop a trailing run of optional white space plus the word ``Branch``."""
    return F.regexp_replace(col(c), r"\s*Branch$", "")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that gives null for a zero or null denominator."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0)))


def floor_at_zero(c: Column | str) -> Column:
    """max(c, 0), null when c is null."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(x, F.lit(0.0)))


def null_if_before(c: Column | str, floor: Column | str) -> Column:
    """The date, or null when it precedes ``floor`` (a null floor keeps it)."""
    x, f = col(c), col(floor)
    return F.when(f.isNotNull() & (x < f), F.lit(None).cast("date")).otherwise(x)


def rounded_sum(c: Column | str, digits: int = 0) -> Column:
    """Sum rounded to ``digits``, taken over decimals so the result does not depend on summation order.

    Each value is first fixed to six decimals, the sum is exact, then rounded
    half away from zero and returned as a double.
    """
    return F.round(F.sum(col(c).cast("decimal(28,6)")), digits).cast("double")


def spread_nulls(key: str, row_id: str) -> Column:
    """A join key for left joins: nulls, which match nothing, are spread by row instead of meeting in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("none "), F.col(row_id)))
