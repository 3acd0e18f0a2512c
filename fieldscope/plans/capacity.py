"""Capacity: builds, masons and stocks per place and period, and the shortfalls behind them.

People are counted distinct at every level and period, never summed.
Shortfalls are taken per unit, floored at zero, then summed, never netted.
Stocks (jobs on site, collected backlog) are read at a point in time.

Every distinct count first reduces facts to one row per (place, period,
person) so the partial aggregation collapses hot people (the crew account)
before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.columns import floor_at_zero, rounded_sum, safe_div, trimmed
from ..functions.products import product_text
from ..operators.calendar import complete_weeks, month_week_calendar, place_in_calendar, with_week
from ..operators.cash import cash_lines
from ..operators.contracts import contract_master, events_from_jobs, job_frame, live_stage
from ..functions.dates import wednesdays_in_month
from ..operators.places import UNASSIGNED, in_managed_units, with_place
from ..operators.presence import rolling_head_count
from ..operators.quality import qa_first_pass
from ..operators.targets import hierarchy_bridge
from ..operators.timesheets import LINE_COLUMNS, timesheet_events
from ..sources.tables import Tables, distinct_copies, live_contracts, not_true
from .masons import weekly_bar


def _counted_builds(t: Tables) -> DataFrame:
    """Completed Rwandan phase-1 contracts with their ``month`` and territory."""
    return with_place(live_contracts(t), t, "umudugudu_c").filter(
        (F.col("place_country") == rules.RWANDA)
        & (F.col("phase_c") == "1")
        & live_stage()
        & F.col("date_associated_project_completed_c").isNotNull()
        & F.col("place_territory").isNotNull()
    ).withColumn("month", F.trunc("date_associated_project_completed_c", "month"))


def _counted_lines(t: Tables) -> DataFrame:
    """Rwandan timesheet lines with a mason and an end date, with their ``month``; copies of a line are still there."""
    return t.timesheets.filter(
        not_true("fivetran_deleted") & not_true("is_deleted") & (F.col("country") == rules.RWANDA)
        & F.col("mason_id").isNotNull() & F.col("end_date").isNotNull() & trimmed("territory").isNotNull()
    ).withColumn("month", F.trunc("end_date", "month"))


def months_touched_since(t: Tables, since: _dt.date) -> list[_dt.date]:
    """Months in which territory capacity counts a contract or timesheet line that was replicated since a day."""
    new = F.col("_fivetran_synced") >= F.lit(since).cast("timestamp")
    months = _counted_builds(t).filter(new).select("month").unionByName(_counted_lines(t).filter(new).select("month"))
    return sorted(row["month"] for row in months.distinct().collect())


def territory_capacity_monthly(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF, months: list[_dt.date] | None = None) -> DataFrame:
    """Rwandan territory × month builds, distinct masons on timesheets, signed mason gap and builds per mason.

    With ``months`` only those are computed.
    """
    last_month = as_of.replace(day=1)
    wanted = F.lit(True) if months is None else F.col("month").isin(months)
    c = _counted_builds(t).filter(wanted)
    text = F.lower(product_text())
    weight = F.when(text.isNull() | text.contains("floor"), F.lit(rules.FLOOR_WEIGHT)).otherwise(F.lit(rules.OTHER_WEIGHT))
    builds = c.groupBy("month", F.col("place_territory").alias("territory")).agg(
        F.count(F.lit(1)).alias("builds_completed"),
        rounded_sum(F.coalesce(F.col("total_square_meters_c"), F.lit(0.0)) * weight).alias("sqme_built"),
    )
    # Alphabetically first village district: reduce to distinct names first (hash), then take the minimum.
    districts = c.groupBy("month", F.col("place_territory").alias("territory"), F.col("place_district").alias("district")).count()
    districts = districts.groupBy("month", "territory").agg(F.min("district").alias("district"))
    builds = builds.join(districts, ["month", "territory"], "left")
    ts = distinct_copies(_counted_lines(t).filter(wanted), ["month", "territory", "mason_id", "sqm"])
    ts = ts.withColumn("territory", trimmed("territory"))
    masons = ts.groupBy("month", "territory").agg(
        F.count_distinct("mason_id").alias("masons_active"),
        rounded_sum("sqm").alias("mason_sqm"),
    )
    df = builds.join(masons, ["month", "territory"], "full_outer").filter(F.col("month") <= F.lit(last_month))
    tt = t.territory_targets.select(
        "territory", "month", "build_target", "sqme_target",
        F.col("min_productive_masons").alias("min_masons"), "manager", F.lit(True).alias("has_targets"),
    )
    df = df.join(F.broadcast(tt), ["territory", "month"], "left")
    df = df.select(
        "month", "territory",
        F.coalesce("district", F.lit("Unassigned")).alias("district"),
        "manager",
        F.coalesce("builds_completed", F.lit(0)).cast("long").alias("builds_completed"),
        F.coalesce("sqme_built", F.lit(0.0)).alias("sqme_built"),
        F.coalesce("masons_active", F.lit(0)).cast("long").alias("masons_active"),
        F.coalesce("mason_sqm", F.lit(0.0)).alias("mason_sqm"),
        F.coalesce("has_targets", F.lit(False)).alias("has_targets"),
        "build_target", "sqme_target", "min_masons",
    )
    return df.select(
        "*",
        (F.col("min_masons") - F.col("masons_active")).alias("masons_short"),
        safe_div(F.col("builds_completed").cast("double"), F.col("masons_active").cast("double")).alias("builds_per_mason"),
    )


def unnetted_mason_shortfall(t: Tables) -> DataFrame:
    """Masons to hire per Rwandan territory, district, manager and country by month; never netted."""
    bridge = F.broadcast(hierarchy_bridge(t).filter(F.col("country") == rules.RWANDA).select("level", "name", "unit"))
    work = (
        timesheet_events(t)
        .filter((F.col("kind") == "ts") & (F.col("country") == rules.RWANDA))
        .select("unit", F.trunc("event_date", "month").alias("month"), "mason_id")
        .distinct()
    )
    unit_work = work.groupBy("unit", "month").agg(F.count(F.lit(1)).alias("working"))
    req = t.territory_targets.select(F.col("territory").alias("unit"), "month", F.col("min_productive_masons").alias("required"))
    units = unit_work.join(F.broadcast(req), ["unit", "month"], "full_outer").withColumn(
        "shortfall", floor_at_zero(F.col("required") - F.coalesce(F.col("working"), F.lit(0)))
    )
    unit_side = units.join(bridge, "unit").groupBy("level", "name", "month").agg(
        F.sum("required").alias("masons_required"),
        F.sum("shortfall").alias("masons_to_hire"),
        F.count_if(F.col("shortfall") > 0).alias("units_short"),
    )
    people = work.join(bridge, "unit").select("level", "name", "month", "mason_id").distinct()
    people = people.groupBy("level", "name", "month").agg(F.count(F.lit(1)).alias("masons_working"))
    out = unit_side.join(people, ["level", "name", "month"], "left")
    return out.select(
        "level", "name", "month", "masons_required",
        F.coalesce("masons_working", F.lit(0)).cast("long").alias("masons_working"),
        "masons_to_hire", F.col("units_short").cast("long").alias("units_short"),
    )


def mason_headcount_levels(t: Tables) -> DataFrame:
    """Distinct Rwandan masons on timesheets per territory, district and country by month."""
    lines = t.timesheets.filter(
        (F.col("country") == rules.RWANDA) & F.col("mason_id").isNotNull() & F.col("end_date").isNotNull()
        & not_true("fivetran_deleted") & not_true("is_deleted")
    ).transform(lambda df: distinct_copies(df, LINE_COLUMNS))
    levels = F.array(
        F.struct(F.lit("territory").alias("level"), trimmed("territory").alias("name")),
        F.struct(F.lit("district").alias("level"), trimmed("district").alias("name")),
        F.struct(F.lit("country").alias("level"), F.lit(rules.RWANDA).alias("name")),
    )
    df = lines.select(F.trunc("end_date", "month").alias("month"), "mason_id", "id", F.inline(levels))
    df = df.filter(F.col("name").isNotNull())
    return df.groupBy("level", "name", "month").agg(
        F.count_distinct("mason_id").alias("masons"),
        F.count(F.lit(1)).alias("lines"),
    )


def _interval_weeks(jobs: DataFrame, lo: str, hi: str, week_ends: DataFrame, kind: str) -> DataFrame:
    """Week ends E with lo <= E <= hi per job: explode the months the interval spans, equi-join, filter.

    Avoids a nested-loop range join: each job meets only the few calendar
    rows of the months its interval touches.
    """
    df = jobs.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    df = df.select(
        "contract_id", "country", "unit", F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month"))).alias("month"),
    )
    df = df.join(F.broadcast(week_ends), "month")
    return df.filter((F.col("week_end") >= F.col("_lo")) & (F.col("week_end") <= F.col("_hi"))).select(
        "country", "unit", "week_end", F.lit(kind).alias("stock")
    )


def stock_snapshots(
    t: Tables, start: _dt.date = rules.HORIZON_START, end: _dt.date | None = None, as_of: _dt.date = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Jobs on site and collected backlog per unit at each complete week end."""
    cal = month_week_calendar(t.spark, start, end, as_of).filter("complete").select("month", "week_end")
    jobs = job_frame(t).filter(F.col("phase") == "1")
    day_before_built = F.date_sub("built_date", 1)
    # On site at E: buildable in (E - 90, E], and built after E or (unbuilt and In Progress).
    on_site = jobs.filter(
        F.col("mason_id").isNotNull()
        & (F.col("built_date").isNotNull() | (F.col("project_status") == "In Progress"))
    ).select(
        "contract_id", "country", "unit", F.col("buildable_date").alias("lo"),
        F.when(F.col("built_date").isNull(), F.date_add("buildable_date", rules.ON_SITE_DAYS - 1))
        .otherwise(F.least(F.date_add("buildable_date", rules.ON_SITE_DAYS - 1), day_before_built)).alias("hi"),
    )
    # Backlog at E: collected in (E - 365, E], and not built by E.
    backlog = jobs.select(
        "contract_id", "country", "unit", F.col("collected_date").alias("lo"),
        F.when(F.col("built_date").isNull(), F.date_add("collected_date", rules.BACKLOG_DAYS - 1))
        .otherwise(F.least(F.date_add("collected_date", rules.BACKLOG_DAYS - 1), day_before_built)).alias("hi"),
    )
    stocks = _interval_weeks(on_site, "lo", "hi", cal, "on_site").unionByName(_interval_weeks(backlog, "lo", "hi", cal, "backlog"))
    return stocks.groupBy("country", "unit", "week_end").agg(
        F.count_if(F.col("stock") == "on_site").alias("on_site"),
        F.count_if(F.col("stock") == "backlog").alias("backlog"),
    )


def weekly_flow_totals(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per unit and business week: jobs and SQM-E sold, collected and built, value built and cash received."""
    ev = events_from_jobs(job_frame(t), as_of, keep=("amount",)).select(
        "country", "unit", "kind", "event_date", "phase", "scored_sqme", "amount"
    )
    cash = cash_lines(t, as_of).select(
        "country", "unit", F.lit("cash").alias("kind"), F.col("date_paid").alias("event_date"),
        F.lit(None).cast("string").alias("phase"), F.lit(0.0).alias("scored_sqme"), "amount",
    )
    facts = with_week(ev.unionByName(cash), "event_date")
    k, p1 = F.col("kind"), F.col("phase") == "1"
    return facts.groupBy("country", "unit", "month", "week_no").agg(
        F.count_if((k == "sold") & p1).alias("jobs_sold"),
        F.count_if((k == "collected") & p1).alias("jobs_collected"),
        F.count_if((k == "built") & p1).alias("jobs_built"),
        F.sum(F.when(k == "sold", F.col("scored_sqme")).otherwise(0.0)).alias("sqme_sold"),
        F.sum(F.when(k == "collected", F.col("scored_sqme")).otherwise(0.0)).alias("sqme_collected"),
        F.sum(F.when(k == "built", F.col("scored_sqme")).otherwise(0.0)).alias("sqme_built"),
        F.sum(F.when(k == "built", F.coalesce(F.col("amount"), F.lit(0.0))).otherwise(0.0)).alias("value_built"),
        F.sum(F.when(k == "cash", F.col("amount")).otherwise(0.0)).alias("cash"),
    )


def numbered_complete_weeks(t: Tables, start, end, as_of) -> DataFrame:
    """Complete business weeks numbered in order of week_start (a few hundred rows at most, from the parameters)."""
    rows = [(m, w, ws, i) for i, (m, w, ws, _) in enumerate(complete_weeks(start, end, as_of))]
    return t.spark.createDataFrame(rows, "month date, week_no long, week_start date, idx int")


def rolling_distinct_masons(
    t: Tables, start: _dt.date = rules.HORIZON_START, end: _dt.date | None = None, as_of: _dt.date = rules.DEFAULT_AS_OF
) -> DataFrame:
    """Distinct masons working and paid per country over the latest four complete weeks and the four before.

    A mason enters the count with a week of work or pay and leaves it four weeks after the last one.
    """
    weeks = numbered_complete_weeks(t, start, end, as_of)
    ev = place_in_calendar(timesheet_events(t), weeks, "event_date")
    seen = ev.select("country", "mason_id", "kind", F.col("idx").alias("w")).distinct()
    # Every country with facts × every complete week × both kinds: each country carries the (parameter-derived)
    # list inline, so no join is needed to build the grid.
    week_list = F.array(*[F.struct(F.lit(i).alias("w"), F.lit(ws).alias("week_start"), F.lit(kind).alias("kind"))
                          for i, (_, _, ws, _) in enumerate(complete_weeks(start, end, as_of)) for kind in ("ts", "pay")])
    grid = ev.select("country").distinct().select("country", F.inline(week_list))
    counts = rolling_head_count(seen, grid, ["country", "kind"], "mason_id", "w", 4)
    week_starts = weeks.select(F.col("idx").alias("w"), "week_start")
    # The block before counts only once it is whole.
    heads = {"4w": F.col("heads"), "prev_4w": F.when(F.col("w") >= 7, F.col("heads_before")).otherwise(0)}
    return counts.join(F.broadcast(week_starts), "w").groupBy("country", "week_start").agg(
        F.least(F.max("w") + 1, F.lit(4)).cast("long").alias("weeks_in_block"),
        *(F.sum(F.when(F.col("kind") == kind, value).otherwise(0)).cast("long").alias(f"{name}_{block}")
          for block, value in heads.items() for kind, name in (("ts", "working"), ("pay", "paid"))))


def territory_attainment_rank(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Monthly rank of Rwandan territories on SQM-E built against target, with movement."""
    cap = territory_capacity_monthly(t, as_of).filter(F.col("sqme_target") > 0)
    df = cap.select("month", "territory", (F.col("sqme_built") / F.col("sqme_target")).alias("attainment"))
    df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("month").orderBy(F.col("attainment").desc(), F.col("territory"))).cast("long")
    )
    w = Window.partitionBy("territory").orderBy("month")
    prev_month, prev_rank = F.lag("month").over(w), F.lag("rank").over(w)
    return df.select(
        "month", "territory", "attainment", "rank",
        F.when(F.add_months(prev_month, 1) == F.col("month"), prev_rank - F.col("rank")).cast("long").alias("movement"),
    )


def quality_monthly(t: Tables, window_start: _dt.date | None = None) -> DataFrame:
    """QA first-pass quality per country, unit and month of the first check.

    A job is measured once, in the month of its earliest first check; it passes
    when every first check of the compaction, screed and prior-paint stages
    passed.  The rate is passed over measured (a ratio of sums).
    """
    jobs = qa_first_pass(t, window_start)
    places = with_place(live_contracts(t).select("id", "umudugudu_c"), t, "umudugudu_c").select(
        F.col("id").alias("contract_id"), F.col("place_country").alias("country"), F.col("place_unit").alias("unit"))
    df = jobs.join(places, "contract_id", "left")
    out = df.groupBy("country", "unit", F.trunc("first_check_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("jobs_measured"), F.count_if("passed").alias("jobs_passed"))
    return out.select("*", (F.col("jobs_passed") / F.col("jobs_measured")).alias("pass_rate"))


def productive_masons_monthly(t: Tables) -> DataFrame:
    """Masons paid and productive per country, unit and month of end date.

    Productive: approved pay in the month at least the country's weekly bar
    times the Wednesdays in the month.  People are counted per unit and per
    country (a mason paid in two units counts once in the country row).
    """
    pay = timesheet_events(t).filter(F.col("kind") == "pay").withColumn("month", F.trunc("event_date", "month"))
    levels = F.array(
        F.struct(F.lit("unit").alias("level"), F.col("unit").alias("name")),
        F.struct(F.lit("country").alias("level"), F.col("country").alias("name")),
    )
    per_person = pay.select("country", "month", "mason_id", "amount", F.inline(levels)).groupBy(
        "country", "level", "name", "month", "mason_id").agg(F.sum("amount").alias("pay"))
    bar = weekly_bar() * wednesdays_in_month("month")
    out = per_person.groupBy("country", "level", "name", "month").agg(
        F.count(F.lit(1)).alias("masons_paid"),
        F.count_if(F.col("pay") >= bar).alias("masons_productive"),
        F.sum("pay").alias("approved_pay"),
    )
    return out.select("*", (F.col("masons_productive") / F.col("masons_paid")).alias("pct_productive"))


def four_week_comparison(t: Tables, start: _dt.date = rules.HORIZON_START, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Each place's latest four complete weeks beside the four before, for every complete week.

    Weeks run on across months.  Jobs are summed per week and then over a running frame of four; masons do not add up,
    so they are counted as they enter and leave the running block.
    """
    weeks = [(m, w, s, e, n) for n, (m, w, s, e) in enumerate(complete_weeks(start, None, as_of))]
    calendar = t.spark.createDataFrame(weeks, "month date, week_no long, week_start date, week_end date, n int")
    places = hierarchy_bridge(t).select("country", "level", "name", "unit")
    units = places.select("country", "unit").distinct()

    def per_week(events: DataFrame) -> DataFrame:
        return in_managed_units(place_in_calendar(events, calendar, "day"), units).filter(F.col("unit") != UNASSIGNED)

    floor, rwanda = F.col("product_class") == "Floor", F.col("location_country") == rules.RWANDA
    dated = lambda kind, day: F.struct(F.lit(kind).alias("kind"), day.alias("day"))
    jobs = contract_master(t).filter((F.col("opportunity_phase") == "1") & (F.col("product_class") != "House")).select(
        F.col("location_country").alias("country"), F.when(rwanda, F.col("location_territory")).otherwise(F.col("branch")).alias("unit"),
        F.col("adjusted_square_meters").alias("sqme"), F.inline(F.array(
            dated("sold", F.col("customer_signed_date")),
            dated("collected", F.when(floor, F.col("date_50pct_paid")).otherwise(F.col("date_100pct_paid"))),
            dated("built", F.col("completed_date"))))).filter(F.col("day").isNotNull())
    kind, keys = F.col("kind"), ["country", "level", "name", "n"]
    flows = per_week(jobs).groupBy("country", "unit", "n").agg(
        *(F.count_if(kind == k).alias(k) for k in ("sold", "collected", "built")),
        F.sum(F.when(kind == "built", F.col("sqme")).otherwise(0.0)).alias("sqme_built"))
    flows = flows.join(F.broadcast(places), ["country", "unit"]).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("sold", "collected", "built", "sqme_built")))
    work = timesheet_events(t).filter(F.col("kind") == "ts").select("country", "unit", "mason_id", F.col("event_date").alias("day"))
    present = per_week(work).select("country", "unit", "n", "mason_id").distinct().join(F.broadcast(places), ["country", "unit"])
    # Every place in every week: both sides are fixed by targets and parameters.
    spine = places.select("country", "level", "name").distinct().withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(len(weeks) - 1))))
    seen = present.select("country", "level", "name", "mason_id", "n").distinct()
    masons = rolling_head_count(seen, spine, ["country", "level", "name"], "mason_id", "n", 4).select(*keys, F.col("heads").alias("masons"))
    filled = spine.join(F.broadcast(calendar), "n").join(flows, keys, "left").join(masons, keys, "left").fillna(0)
    place = Window.partitionBy("country", "level", "name").orderBy("n")
    block = place.rowsBetween(-3, 0)
    sums = {c: F.sum(c).over(block) for c in ("sold", "collected", "built", "sqme_built")}
    blocks = filled.withColumns({**sums, "block_start": F.min("week_start").over(block), "block_end": F.col("week_end")})
    before = lambda c: F.when(F.col("n") >= 7, F.lag(c, 4).over(place))
    measures = ("sold", "collected", "built", "sqme_built", "masons")
    return blocks.select(
        "country", "level", "name", "week_start", "block_start", "block_end", before("block_start").alias("prev_start"),
        before("block_end").alias("prev_end"), *(c for m in measures for c in (F.col(m), before(m).alias(f"prev_{m}"))))
