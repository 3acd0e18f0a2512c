"""Sales officers: head counts, home units, tenure, open follow-ups and commission."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.columns import null_if_before
from ..functions.products import contract_product_class, product_text
from ..operators.contracts import contract_events, live_stage, master_population
from ..operators.places import with_place
from ..sources.tables import Tables, live_contracts


def cso_headcount(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Rwandan distinct sales officers with a phase-1 sale or collection per territory, district and country by month."""
    c = with_place(live_contracts(t), t, "umudugudu_c").withColumn("product_class", contract_product_class())
    c = c.filter(
        (F.col("place_country") == rules.RWANDA) & (F.col("phase_c") == "1") & F.col("signed_by_employee_c").isNotNull()
        & live_stage() & F.col("product_class").isin("Floor", "Plaster", "Paint")
    )
    gate = F.when(
        F.col("product_class") == "Floor",
        F.coalesce("date_50_of_total_payment_is_made_c", "date_100_of_total_payment_is_made_c"),
    ).otherwise(F.col("date_100_of_total_payment_is_made_c"))
    collected = null_if_before(gate, "customer_signed_date_c")
    staff = t.staff.select(F.col("id").alias("_sid"), (F.col("employee_status_c") == "Active").alias("_active"))
    c = c.join(staff, F.col("signed_by_employee_c") == F.col("_sid"), "left")
    months = F.array_distinct(F.filter(
        F.array(F.trunc("customer_signed_date_c", "month"), F.trunc(collected, "month")), lambda m: m.isNotNull()
    ))
    presence = c.select(
        F.col("signed_by_employee_c").alias("cso_id"),
        F.col("place_territory").alias("territory"),
        F.col("place_district").alias("district"),
        F.coalesce(F.col("_active"), F.lit(False)).alias("current_staff"),
        F.explode(months).alias("month"),
    ).filter(F.col("month") <= F.lit(as_of.replace(day=1))).distinct()
    levels = F.array(
        F.struct(F.lit("territory").alias("level"), F.col("territory").alias("name"), F.col("district").alias("parent")),
        F.struct(F.lit("district").alias("level"), F.col("district").alias("name"), F.lit(None).cast("string").alias("parent")),
        F.struct(F.lit("country").alias("level"), F.lit(rules.RWANDA).alias("name"), F.lit(None).cast("string").alias("parent")),
    )
    df = presence.select("cso_id", "month", "current_staff", F.inline(levels)).filter(F.col("name").isNotNull())
    keys = ["level", "name", "month", "current_staff"]
    csos = df.select(*keys, "cso_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("csos"))
    # Alphabetically first parent: distinct names first (hash), then the minimum over few rows.
    parents = df.select(*keys, "parent").distinct().groupBy(*keys).agg(F.min("parent").alias("parent"))
    return csos.join(parents, keys).select("level", "name", "parent", "month", "current_staff", "csos")


def _top_by_count(df: DataFrame, keys: list[str], item: str, count: str) -> DataFrame:
    """Per ``keys``, the ``item`` with the highest ``count``; ties go to the alphabetically first."""
    w = Window.partitionBy(*keys).orderBy(F.col(count).desc(), F.col(item))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def cso_home_unit(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Each sales officer's unit per month and stable home unit, by where most of their contracts fall."""
    ev = contract_events(t, as_of).filter(
        F.col("kind").isin("sold", "collected") & F.col("person_id").isNotNull() & F.col("unit").isNotNull()
    )
    cm = ev.select(F.col("person_id").alias("cso_id"), F.trunc("event_date", "month").alias("month"), "contract_id", "unit").distinct()
    per_unit = cm.groupBy("cso_id", "month", "unit").agg(F.count(F.lit(1)).alias("contracts_in_unit"))
    totals = per_unit.groupBy("cso_id", "month").agg(F.sum("contracts_in_unit").alias("contracts_total"))
    monthly = _top_by_count(per_unit, ["cso_id", "month"], "unit", "contracts_in_unit")
    home = per_unit.groupBy("cso_id", "unit").agg(F.sum("contracts_in_unit").alias("_months"))
    home = _top_by_count(home, ["cso_id"], "unit", "_months").select("cso_id", F.col("unit").alias("home_unit"))
    out = monthly.join(totals, ["cso_id", "month"]).join(home, "cso_id")
    return out.select(
        "cso_id", "month", "unit", F.col("contracts_in_unit").cast("long").alias("contracts_in_unit"),
        F.col("contracts_total").cast("long").alias("contracts_total"), "home_unit",
    )


def cso_tenure_ratio(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Share of each month a sales officer was available, for prorating targets."""
    s = t.staff.filter(F.col("staff_position_c").isin(*rules.CSO_POSITIONS))
    s = s.filter(F.col("hire_date_c").isNull() | (F.col("hire_date_c") <= F.lit(as_of)))
    first = F.greatest(F.lit(rules.HORIZON_START), F.coalesce(F.trunc("hire_date_c", "month"), F.lit(rules.HORIZON_START)))
    df = s.select(
        F.col("id").alias("cso_id"), "hire_date_c",
        F.explode(F.sequence(first, F.lit(as_of.replace(day=1)), F.expr("interval 1 month"))).alias("month"),
    )
    start = F.when(F.trunc("hire_date_c", "month") == F.col("month"), F.col("hire_date_c")).otherwise(F.col("month"))
    end = F.least(F.last_day("month"), F.lit(as_of))
    days = F.greatest(F.datediff(end, start) + 1, F.lit(1)).cast("long")
    dim = F.dayofmonth(F.last_day("month")).cast("long")
    ratio = F.least(days / dim, F.lit(1.0))
    return df.select(
        "cso_id", "month", days.alias("days_available"), dim.alias("days_in_month"),
        ratio.alias("tenure_ratio"), (ratio < 0.999).alias("part_month"),
    )


def gate_share() -> Column:
    """Share of the price that must be paid before building: walls need more."""
    text = F.coalesce(F.lower(product_text()), F.lit(""))
    wall = F.col("product_class").isin("Plaster", "Paint")
    full = (F.col("country_c") == rules.RWANDA) | text.startswith("paint")
    return F.when(wall & full, F.lit(1.0)).when(wall, F.lit(0.75)).otherwise(F.lit(0.5))


def gate_milestone(share: Column) -> Column:
    """The payment milestone date matching a gate share."""
    return (
        F.when(share == 0.5, F.col("date_50_of_total_payment_is_made_c"))
        .when(share == 0.75, F.col("seventyfive_payment_made_c"))
        .otherwise(F.col("date_100_of_total_payment_is_made_c"))
    )


PROGRESS_DATES = (
    "actual_construction_start_date_c", "insecticide_movement_date_c", "anti_termite_movement_date_c",
    "varnish_movement_date_c", "plaster_paint_movement_date_c", "date_associated_project_completed_c",
)


def collections_backlog(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Signed contracts still to collect: under the gate, no gate milestone and no construction progress."""
    c = live_contracts(t).filter(
        (F.col("customer_signed_date_c") <= F.lit(as_of)) & live_stage()
        & ~F.coalesce(F.col("type_c").isin(*rules.DEMO_TYPES), F.lit(False))
        & (F.col("total_payment_amount_c") > 0)
    ).withColumn("product_class", contract_product_class())
    share = gate_share()
    paid = F.coalesce(F.col("total_cash_paid_c"), F.lit(0.0))
    c = c.withColumns({"gate_share": share, "share_paid": paid / F.col("total_payment_amount_c")})
    waiting = (F.col("share_paid") < F.col("gate_share")) & gate_milestone(F.col("gate_share")).isNull()
    for d in PROGRESS_DATES:
        waiting = waiting & F.col(d).isNull()
    c = with_place(c.filter(waiting), t, "umudugudu_c")
    return c.select(
        F.col("id").alias("contract_id"),
        F.col("place_country").alias("country"),
        F.col("place_branch").alias("branch"),
        F.col("place_territory").alias("territory"),
        F.col("signed_by_employee_c").alias("cso_id"),
        F.col("customer_signed_date_c").alias("signed_date"),
        "share_paid",
        F.greatest(F.col("total_payment_amount_c") - paid, F.lit(0.0)).alias("amount_owed"),
        F.datediff(F.lit(as_of), F.col("customer_signed_date_c")).cast("long").alias("days_waiting"),
    )


def cso_open_followups(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per sales officer: contracts still to collect, value owed and how many are over a year old."""
    b = collections_backlog(t, as_of)
    agg = b.groupBy("cso_id").agg(
        F.count(F.lit(1)).alias("open_contracts"),
        F.sum("amount_owed").alias("value_owed"),
        F.count_if(F.col("days_waiting") > 365).alias("over_a_year"),
        F.min("signed_date").alias("oldest_signed"),
    )
    names = t.staff.select(F.col("id").alias("_sid"), F.col("name").alias("cso_name"))
    out = agg.join(names, F.col("cso_id") == F.col("_sid"), "left")
    return out.select("cso_id", "cso_name", "open_contracts", "value_owed", "over_a_year", "oldest_signed")


def commission_events(
    t: Tables, since: _dt.date = _dt.date(2026, 1, 1), as_of: _dt.date = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Each positive sales commission booked on the date its payment milestone was reached."""
    c = with_place(master_population(t), t, "umudugudu_c").filter(
        F.col("signed_by_employee_c").isNotNull() & F.col("place_country").isin(*rules.COUNTRIES)
    )
    facts = F.array(
        F.struct(F.lit("50").alias("milestone"), F.col("date_50_of_total_payment_is_made_c").alias("event_date"),
                 F.col("x_50_cso_commission_rw_c").alias("commission")),
        F.struct(F.lit("100").alias("milestone"), F.col("date_100_of_total_payment_is_made_c").alias("event_date"),
                 F.col("x_100_cso_commission_rw_c").alias("commission")),
    )
    df = c.select(F.col("id").alias("contract_id"), F.col("signed_by_employee_c").alias("cso_id"), F.inline(facts))
    df = df.filter(
        (F.col("commission") > 0) & (F.col("event_date") >= F.lit(since)) & (F.col("event_date") <= F.lit(as_of))
    )
    return df.select("contract_id", "milestone", "cso_id", "event_date", "commission")


def idle_sales_officers(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Active sales officers without a sale or collection in a month, with the length of the gap so far.

    One row per officer and idle month; officers count from their hire month on.
    """
    staff = t.staff.filter((F.col("is_deleted") == F.lit(False)) & (F.col("employee_status_c") == "Active")).select(
        F.col("id").alias("cso_id"), F.col("name").alias("cso_name"), F.col("country_c").alias("country"),
        F.col("work_location_c").alias("work_location"))
    own = cso_tenure_ratio(t, as_of).select("cso_id", "month").join(staff.select("cso_id"), "cso_id")
    events = contract_events(t, as_of).filter(F.col("kind").isin("sold", "collected") & F.col("person_id").isNotNull())
    active = events.groupBy(F.col("person_id").alias("cso_id"), F.trunc("event_date", "month").alias("month")).agg(
        F.max("event_date").alias("_last"))
    # Months of activity from before the officer's own months still tell when they were last active.
    months = own.withColumn("_own", F.lit(True)).join(active, ["cso_id", "month"], "full_outer")
    before = Window.partitionBy("cso_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("cso_id").orderBy("month")
    months = months.withColumns({
        "last_activity": F.max("_last").over(before), "_gap": F.count(F.when(F.col("_own"), F.col("_last"))).over(so_far)})
    idle = months.filter(F.col("_own") & F.col("_last").isNull()).withColumn(
        "idle_months", F.row_number().over(Window.partitionBy("cso_id", "_gap").orderBy("month")).cast("long"))
    return idle.join(staff, "cso_id").select(
        "cso_id", "month", "cso_name", "country", "work_location", "idle_months", "last_activity")
