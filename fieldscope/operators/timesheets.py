"""Timesheet lines placed in units, and their work and pay facts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.columns import trimmed
from ..sources.tables import Tables, distinct_copies

# Timesheet columns the jobs read (repeated copies are removed over these).
LINE_COLUMNS = ["id", "mason_id", "mason", "opportunity_id", "location_id", "country", "district", "territory", "status",
                "start_date", "end_date", "amount_of_payment", "sqm", "is_deleted", "fivetran_deleted"]

# Those of them that work and pay facts need.
EVENT_COLUMNS = ["id", "mason_id", "status", "start_date", "end_date", "amount_of_payment", "is_deleted"]


def placed_lines(
    t: Tables, columns: Sequence[str] = LINE_COLUMNS, since: _dt.date | None = None, with_unplaced: bool = False,
) -> DataFrame:
    """Lines kept by replication (a null flag drops), with a mason, each id once, placed in a unit.

    Only ``columns`` and those the placing needs are read.  With ``since``, lines that start and end before it are
    left out in the scan.

    unit: Rwanda, the line's trimmed territory; elsewhere the trimmed branch of
    the line's location, else the line's trimmed district.  Lines with no
    country drop, and so do lines with no unit unless ``with_unplaced``.
    """
    lines = t.timesheets.filter((F.col("fivetran_deleted") == F.lit(False)) & F.col("mason_id").isNotNull())
    if since is not None:
        lines = lines.filter((F.col("start_date") >= F.lit(since)) | (F.col("end_date") >= F.lit(since)))
    lines = distinct_copies(lines, sorted({*columns, "location_id", "country", "district", "territory"}))
    loc = t.locations.select(F.col("id").alias("_loc_id"), trimmed("branch_c").alias("_loc_branch"))
    lines = lines.join(F.broadcast(loc), F.col("location_id") == F.col("_loc_id"), "left")
    unit = F.when(F.col("country") == rules.RWANDA, trimmed("territory")).otherwise(
        F.coalesce(F.col("_loc_branch"), trimmed("district"))
    )
    lines = lines.withColumn("unit", unit)
    placed = F.col("country").isNotNull() & (F.lit(with_unplaced) | F.col("unit").isNotNull())
    return lines.filter(placed).drop("_loc_id", "_loc_branch")


def events_from_lines(lines: DataFrame) -> DataFrame:
    """A ``ts`` fact at each line's start date, and a ``pay`` fact at its end date when approved and not deleted."""
    pay_ok = (F.col("status") == "Approved") & (F.col("is_deleted") == F.lit(False)) & F.col("end_date").isNotNull()
    facts = F.array(
        F.struct(
            F.lit("ts").alias("kind"),
            F.col("start_date").alias("event_date"),
            F.lit(None).cast("double").alias("amount"),
            F.col("start_date").isNotNull().alias("_keep"),
        ),
        F.struct(
            F.lit("pay").alias("kind"),
            F.col("end_date").alias("event_date"),
            F.coalesce(F.col("amount_of_payment"), F.lit(0.0)).alias("amount"),
            pay_ok.alias("_keep"),
        ),
    )
    out = lines.select(F.col("id").alias("line_id"), "mason_id", "country", "unit", F.inline(facts))
    out = out.filter(F.col("_keep") == F.lit(True)).drop("_keep")
    return out.select("line_id", "kind", "event_date", "mason_id", "country", "unit", "amount")


def timesheet_events(t: Tables) -> DataFrame:
    """Placed work (``ts``) and pay (``pay``) facts, one row per line id and kind."""
    return events_from_lines(placed_lines(t, EVENT_COLUMNS))


def approved_lines(t: Tables) -> DataFrame:
    """Approved lines, both delete flags exactly false, with mason and end date, each id once."""
    df = t.timesheets.filter(
        (F.col("status") == "Approved")
        & (F.col("is_deleted") == F.lit(False))
        & (F.col("fivetran_deleted") == F.lit(False))
        & F.col("mason_id").isNotNull()
        & F.col("end_date").isNotNull()
    )
    return distinct_copies(df, LINE_COLUMNS)
