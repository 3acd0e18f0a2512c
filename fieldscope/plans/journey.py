"""The customer journey: payment gates, first signs of building, step events and positions.

Each job moves forward through signed, paid enough, materials ready, started,
delivered, completed (or lost).  Dates are recorded by hand, so they can be
missing, in the future or out of order; the jobs here say which.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.columns import safe_div
from ..functions.dates import add_months, last_of_month
from ..functions.products import contract_product_class, product_text, scored_area
from ..operators.contracts import collected_date, live_stage, without_contractors
from ..operators.places import with_place
from ..sources.tables import Tables, live_contracts, live_instalments, live_plans, not_true
from .sales import gate_milestone, gate_share


def _text() -> Column:
    return F.coalesce(F.lower(product_text()), F.lit(""))


def contract_payment_flags(t: Tables) -> DataFrame:
    """Per contract: build track, demonstration and free flags, payment gate, share paid and amount owed."""
    c = live_contracts(t).withColumn("product_class", contract_product_class())
    text = _text()
    k = F.col("product_class")
    price, paid = F.col("total_payment_amount_c"), F.coalesce(F.col("total_cash_paid_c"), F.lit(0.0))
    is_demo = F.coalesce(F.col("type_c").isin(*rules.DEMO_TYPES), F.lit(False))
    is_free = F.col("customer_signed_date_c").isNotNull() & (
        text.contains("donatediscount") | text.contains("donate discount")
        | ((F.coalesce(price, F.lit(0.0)) <= 0) & (text != ""))
    )
    share_paid = safe_div(paid, price)
    gate = gate_share()
    return c.select(
        F.col("id").alias("contract_id"),
        F.when(k == "Repair", "repair").when(k.isin("Plaster", "Paint"), "wall").otherwise("floor").alias("track"),
        is_demo.alias("is_demo"),
        is_free.alias("is_free"),
        gate.alias("gate_share"),
        share_paid.alias("share_paid"),
        (is_demo | is_free | F.coalesce(share_paid >= gate, F.lit(False))).alias("is_paid"),
        F.when(price.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(price - paid, F.lit(0.0))).alias("amount_owed"),
    )


def counted_payments(t: Tables) -> DataFrame:
    """Instalments that count towards a contract's gate, summed per contract and payment day."""
    inst = live_instalments(t).filter(
        ~F.coalesce(F.col("status_c") == "Refunded", F.lit(False))
        & F.col("date_paid_c").isNotNull() & F.col("installment_amount_c").isNotNull()
    )
    plans = live_plans(t).select(F.col("id").alias("_plan"), F.col("opportunity_c").alias("contract_id"))
    df = inst.join(plans, F.col("payment_c") == F.col("_plan"))
    return df.groupBy("contract_id", F.col("date_paid_c").alias("day")).agg(F.sum("installment_amount_c").alias("paid"))


def gate_crossing_date(t: Tables) -> DataFrame:
    """Date each signed contract became paid enough to build, and where that date came from."""
    c = live_contracts(t).filter(F.col("customer_signed_date_c").isNotNull()).withColumn("product_class", contract_product_class())
    c = c.withColumn("gate_share", gate_share())
    c = c.withColumn("_milestone", gate_milestone(F.col("gate_share")))
    c = c.withColumn("_need", F.col("gate_share") * F.col("total_payment_amount_c"))
    need = c.filter(F.col("_milestone").isNull() & (F.col("total_payment_amount_c") > 0)).select(F.col("id").alias("contract_id"), "_need")
    daily = counted_payments(t).join(need, "contract_id")
    w = Window.partitionBy("contract_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = daily.withColumn("_cum", F.sum("paid").over(w)).filter(F.col("_cum") >= F.col("_need"))
    crossed = crossed.groupBy("contract_id").agg(F.min("day").alias("_crossed"))
    df = c.join(crossed, F.col("id") == F.col("contract_id"), "left")
    last_ok = F.col("last_payment_date_c").isNotNull() & (F.col("total_cash_paid_c") >= F.col("_need"))
    gate_date = F.coalesce(F.col("_milestone"), F.col("_crossed"), F.when(last_ok, F.col("last_payment_date_c")))
    source = (
        F.when(F.col("_milestone").isNotNull(), "milestone")
        .when(F.col("_crossed").isNotNull(), "instalments")
        .when(last_ok, "last_payment")
    )
    return df.select(F.col("id").alias("contract_id"), "gate_share", gate_date.alias("gate_date"), source.alias("gate_source"))


def first_site_activity(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Each contract's first valid timesheet and first plaster evaluation between signing and ``as_of``."""
    signed = live_contracts(t).select(F.col("id").alias("_cid"), F.col("customer_signed_date_c").alias("_signed"))

    def first(df: DataFrame, key: str, day: str, name: str) -> DataFrame:
        days = df.filter(F.col(key).isNotNull() & (F.col(day) <= F.lit(as_of))).select(
            F.col(key).alias("contract_id"), F.col(day).alias("_day")
        ).distinct()
        days = days.join(signed, F.col("contract_id") == F.col("_cid"), "left")
        days = days.filter(F.col("_signed").isNull() | (F.col("_day") >= F.col("_signed")))
        return days.groupBy("contract_id").agg(F.min("_day").alias(name))

    ts = t.timesheets.filter(not_true("fivetran_deleted") & not_true("is_deleted"))
    rt = t.record_types.filter(F.col("name").isin(*rules.PLASTER_EVALUATIONS)).select(F.col("id").alias("_rt"))
    qa = t.qa_checks.filter(not_true("_fivetran_deleted") & not_true("is_deleted"))
    qa = qa.join(F.broadcast(rt), F.col("record_type_id") == F.col("_rt"), "left_semi")
    out = first(ts, "opportunity_id", "start_date", "first_timesheet").join(
        first(qa, "opportunity_name_c", "date_c", "first_plaster_eval"), "contract_id", "full_outer"
    )
    return out.select("contract_id", "first_timesheet", "first_plaster_eval",
                      F.least("first_timesheet", "first_plaster_eval").alias("first_activity"))


# Journey steps in order.
JOURNEY_STEPS = ("signed", "paid_enough", "materials_ready", "started", "delivered", "completed", "lost")


def journey_events(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Event log of each job's forward steps with the previous step reached."""
    jobs = live_contracts(t).filter(F.col("phase_c") == "1")
    gate = gate_crossing_date(t).select(F.col("contract_id").alias("_g_id"), "gate_date")
    site = first_site_activity(t, as_of).select(F.col("contract_id").alias("_s_id"), "first_activity")
    jobs = jobs.join(gate, F.col("id") == F.col("_g_id"), "left").join(site, F.col("id") == F.col("_s_id"), "left")
    dates = [
        F.col("customer_signed_date_c"),
        F.col("gate_date"),
        F.col("date_materials_confirmed_c"),
        F.least("actual_construction_start_date_c", "insecticide_movement_date_c", "anti_termite_movement_date_c", "first_activity"),
        F.least("varnish_movement_date_c", "plaster_paint_movement_date_c"),
        F.col("date_associated_project_completed_c"),
        F.when(F.col("stage_name") == rules.LOST_STAGE, F.col("close_date")),
    ]
    steps = F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("step_no"), F.lit(name).alias("step"), d.alias("step_date"))
        for i, (name, d) in enumerate(zip(JOURNEY_STEPS, dates))
    ])
    ev = jobs.select(F.col("id").alias("contract_id"), F.inline(steps))
    ev = ev.filter(F.col("step_date").isNotNull() & (F.col("step_date") <= F.lit(as_of)))
    w = Window.partitionBy("contract_id").orderBy("step_no")
    return ev.select(
        "contract_id", "step_no", "step", "step_date",
        F.lag("step").over(w).alias("previous_step"), F.lag("step_date").over(w).alias("previous_date"),
    )


def _snapshots(as_of: _dt.date) -> list[_dt.date]:
    """The month ends from the horizon's first month on, and ``as_of``."""
    months = _months_between(rules.HORIZON_START, as_of.replace(day=1))
    return [*(last_of_month(add_months(rules.HORIZON_START, i)) for i in range(months)), as_of]


def _snapshot_of(d: Column, as_of: _dt.date) -> Column:
    """The first snapshot on or after a date."""
    end = F.when(F.trunc(d, "month") < F.lit(as_of.replace(day=1)), F.last_day(d)).otherwise(F.lit(as_of))
    return F.greatest(end, F.lit(last_of_month(rules.HORIZON_START)))


def _position_changes(t: Tables, as_of: _dt.date) -> DataFrame:
    """Per job, the dates on which its furthest step so far moved on, and that ``position``."""
    ev = journey_events(t, as_of).select("contract_id", "step_no", "step_date")
    daily = ev.groupBy("contract_id", "step_date").agg(F.max("step_no").alias("_top"))
    w = Window.partitionBy("contract_id").orderBy("step_date")
    pos = daily.withColumn("position", F.max("_top").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = F.lag("position").over(w)
    return pos.withColumn("_prev", before).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("position"))).drop("_prev", "_top")


def journey_position_as_of(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Jobs at each journey step at each month end from January 2024, and at ``as_of``.

    A job's position only changes on its event dates, so instead of pairing
    every job with every snapshot date, each change adds the job to its new
    step from the first snapshot on or after the change and removes it from
    the old one; a running sum over snapshots then gives the counts.
    """
    snaps = _snapshots(as_of)
    pos = _position_changes(t, as_of)
    pos = pos.withColumn("_next", F.lead("step_date").over(Window.partitionBy("contract_id").orderBy("step_date")))
    start = _snapshot_of(F.col("step_date"), as_of)
    stop = F.when(F.col("_next").isNotNull(), _snapshot_of(F.col("_next"), as_of))
    deltas = pos.select(
        "position",
        F.inline(F.array(
            F.struct(start.alias("as_of_date"), F.lit(1).alias("delta")),
            F.struct(stop.alias("as_of_date"), F.lit(-1).alias("delta")),
        )),
    ).filter(F.col("as_of_date").isNotNull())
    deltas = deltas.groupBy("as_of_date", F.col("position").alias("step_no")).agg(F.sum("delta").alias("delta"))
    spark = t.spark
    # Snapshot dates × steps: a grid derived from the parameters alone (a few hundred rows).
    grid = spark.createDataFrame(
        [(d, i + 1, name) for d in snaps for i, name in enumerate(JOURNEY_STEPS)], "as_of_date date, step_no long, step string")
    df = grid.join(deltas, ["as_of_date", "step_no"], "left").fillna(0, subset=["delta"])
    run = Window.partitionBy("step_no").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("jobs", F.sum("delta").over(run).cast("long"))
    return df.filter(F.col("jobs") > 0).select("as_of_date", "step_no", "step", "jobs")


def _months_between(a: _dt.date, b: _dt.date) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


# Contract date findings, in the order they are reported.
DATE_FINDINGS = (
    "signed_future", "paid_before_signing", "completed_future", "completed_before_signing",
    "completed_unsigned", "full_without_half", "start_after_completion",
)

PAYMENT_DATES = (
    "dp_date_c", "date_50_of_total_payment_is_made_c", "seventyfive_payment_made_c",
    "date_100_of_total_payment_is_made_c", "last_payment_date_c",
)


def contract_date_anomalies(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Each contract's impossible or suspicious dates, one row per finding."""
    signed, done = F.col("customer_signed_date_c"), F.col("date_associated_project_completed_c")
    start = F.col("actual_construction_start_date_c")
    early_pay = F.least(*[F.when(F.col(d) < signed, F.col(d)) for d in PAYMENT_DATES])
    checks = [
        (signed > F.lit(as_of), signed),
        (early_pay.isNotNull(), early_pay),
        (done > F.lit(as_of), done),
        (done < signed, done),
        (done.isNotNull() & signed.isNull(), done),
        (F.col("date_100_of_total_payment_is_made_c").isNotNull() & F.col("date_50_of_total_payment_is_made_c").isNull(),
         F.col("date_100_of_total_payment_is_made_c")),
        (start > done, start),
    ]
    facts = F.array(*[
        F.struct(F.lit(name).alias("finding"), F.coalesce(cond, F.lit(False)).alias("_hit"), day.alias("finding_date"))
        for name, (cond, day) in zip(DATE_FINDINGS, checks)
    ])
    df = live_contracts(t).select(F.col("id").alias("contract_id"), F.inline(facts))
    return df.filter("_hit").select("contract_id", "finding", "finding_date")


def contracts_to_clean(t: Tables, findings: DataFrame) -> DataFrame:
    """The contracts that have any of the findings, as stored, for cleanup."""
    return t.contracts.join(findings.select(F.col("contract_id").alias("id")).distinct(), "id", "left_semi")


def backlog_months_of_work(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per unit: collected jobs waiting to be built and months of work at the recent build rate."""
    c = live_contracts(t).filter((F.col("phase_c") == "1") & live_stage())
    c = with_place(without_contractors(c, t), t, "umudugudu_c").withColumn("product_class", contract_product_class())
    collected = collected_date("product_class")
    done = F.col("date_associated_project_completed_c")
    this_month = as_of.replace(day=1)
    window_start = add_months(this_month, -3)
    df = c.select(
        F.col("place_country").alias("country"),
        F.col("place_unit").alias("unit"),
        scored_area("total_square_meters_c", "product_class").alias("sqme"),
        collected.alias("collected"),
        done.alias("done"),
    )
    waiting = (F.col("collected") <= F.lit(as_of)) & (F.col("done").isNull() | (F.col("done") > F.lit(as_of)))
    built = (F.col("done") >= F.lit(window_start)) & (F.col("done") < F.lit(this_month))
    df = df.filter(waiting | built).groupBy("country", "unit").agg(
        F.count_if(waiting).alias("waiting_jobs"),
        F.coalesce(F.sum(F.when(waiting, F.col("sqme"))), F.lit(0.0)).alias("waiting_sqme"),
        F.min(F.when(waiting, F.col("collected"))).alias("oldest_collected"),
        F.coalesce(F.sum(F.when(built, F.col("sqme"))), F.lit(0.0)).alias("built_sqme_3m"),
    )
    return df.select("*", safe_div("waiting_sqme", F.col("built_sqme_3m") / 3).alias("months_of_work"))


def journey_flow(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Jobs by their step at one month end and at the next, those that stayed included (step 0: not begun).

    Moves are counted from the days on which jobs changed their step.  The jobs that stayed are those at the earlier
    date less those that moved away, so no job is paired with every date.
    """
    snaps = _snapshots(as_of)
    reached = _position_changes(t, as_of).groupBy("contract_id", _snapshot_of(F.col("step_date"), as_of).alias("as_of_date")).agg(
        F.max("position").alias("to_step_no"))
    earlier = F.lag("to_step_no").over(Window.partitionBy("contract_id").orderBy("as_of_date"))
    moves = reached.withColumn("from_step_no", F.coalesce(earlier, F.lit(0).cast("long"))).groupBy(
        "as_of_date", "from_step_no", "to_step_no").agg(F.count(F.lit(1)).alias("jobs")).filter(F.col("as_of_date") > F.lit(snaps[0]))
    next_date = t.spark.createDataFrame(list(zip(snaps, snaps[1:])), "_date date, _next date")
    there = journey_position_as_of(t, as_of).join(F.broadcast(next_date), F.col("as_of_date") == F.col("_date")).select(
        F.col("_next").alias("as_of_date"), F.col("step_no").alias("from_step_no"), F.col("jobs").alias("_there"))
    left = moves.groupBy("as_of_date", "from_step_no").agg(F.sum("jobs").alias("_left"))
    stayed = there.join(left, ["as_of_date", "from_step_no"], "left").select(
        "as_of_date", "from_step_no", F.col("from_step_no").alias("to_step_no"),
        (F.col("_there") - F.coalesce("_left", F.lit(0))).alias("jobs"))
    return moves.unionByName(stayed.filter(F.col("jobs") > 0))


# Cohort counts: column, journey step, days after signing.
COHORT_STEPS = (("paid_30d", "paid_enough", 30), ("paid_90d", "paid_enough", 90), ("started_90d", "started", 90),
                ("completed_180d", "completed", 180))


def signing_cohorts(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per country and signing month: jobs signed and lost, and those paid, started and completed in time.

    A count stays null until every job of the month has had its time.
    """
    date_of = lambda step: F.max(F.when(F.col("step") == step, F.col("step_date")))
    jobs = journey_events(t, as_of).groupBy("contract_id").agg(
        *(date_of(step).alias(step) for step in ("signed", "lost", "paid_enough", "started", "completed"))).filter(
        F.col("signed").isNotNull())
    place = with_place(t.contracts.select(F.col("id").alias("contract_id"), "umudugudu_c"), t, "umudugudu_c")
    month = F.trunc("signed", "month")
    counts = jobs.join(place.select("contract_id", F.col("place_country").alias("country")), "contract_id", "left").groupBy(
        "country", month.alias("month")).agg(
        F.count(F.lit(1)).alias("signed"), F.count("lost").alias("lost"),
        *(F.count_if(F.datediff(step, "signed") <= days).alias(name) for name, step, days in COHORT_STEPS))
    return counts.select("country", "month", "signed", "lost", *(
        F.when(F.date_add(F.last_day("month"), days) <= F.lit(as_of), F.col(name)).alias(name) for name, _, days in COHORT_STEPS))
