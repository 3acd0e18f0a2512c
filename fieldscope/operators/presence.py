"""Counting people who are present in some weeks, without a copy of a person for every period that is asked for.

People never add up: someone who works in two weeks, or in two units of a district, is one person there.  Two ways to
count them distinct over many overlapping periods at once:

* within a month, one number per person holds a bit for each way of being present and each of the month's four weeks;
  any choice of weeks is then a bit mask (:func:`week_bits`, :func:`seen_in`);
* over blocks of the latest few weeks, a person enters at a week of presence and leaves when the block has passed their
  last one, so a running sum of entries and exits is the head count (:func:`rolling_head_count`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

WEEKS = (1, 2, 3, 4)


def week_mask(weeks) -> int:
    """Bits of some week numbers of a month."""
    return sum(1 << week - 1 for week in set(weeks))


def week_bits(way: str, week_no: str) -> Column:
    """All weeks of a group in which ``way`` (SQL for a number from 0) holds, as four bits per way; null ways count for nothing."""
    return F.expr(f"bit_or(shiftleft(1, CAST({len(WEEKS)} * ({way}) + {week_no} - 1 AS int)))")


def seen_in(way: int, mask: int | str) -> str:
    """SQL that is true for those whose ``seen`` shows them present in this way in any week of the mask, else false."""
    return f"coalesce((shiftright(seen, {way * len(WEEKS)}) & {mask}) <> 0, false)"


def rolling_head_count(seen: DataFrame, grid: DataFrame, groups: list[str], person: str, week: str, width: int) -> DataFrame:
    """``heads`` and ``heads_before`` for every group and week of ``grid``.

    ``seen`` has one row per group, person and week number of presence; weeks are numbered without gaps.  ``heads``
    counts everyone seen in the latest ``width`` weeks, ``heads_before`` everyone in the ``width`` weeks before those.
    """
    again = F.lead(week).over(Window.partitionBy(*groups, person).orderBy(week))
    leaves = F.least(F.col(week) + width, F.coalesce(again, F.col(week) + width))
    moves = seen.withColumn("_leaves", leaves).select(*groups, F.inline(F.array(
        F.struct(F.col(week).alias("_week"), F.lit(1).alias("_move")),
        F.struct(F.col("_leaves").alias("_week"), F.lit(-1).alias("_move")))))
    steps = moves.groupBy(*groups, "_week").agg(F.sum("_move").alias("_move"))
    place = Window.partitionBy(*groups).orderBy(week)
    counted = grid.select(*groups, week).join(steps.withColumnRenamed("_week", week), [*groups, week], "left")
    counted = counted.withColumn("heads", F.coalesce(F.sum("_move").over(place), F.lit(0)).cast("long"))
    return counted.select(*groups, week, "heads", F.lag("heads", width, 0).over(place).alias("heads_before"))
