"""Mason rosters: per place, mason and week; and per mason over a chosen set of weeks.

Timesheet lines are placed in their unit, then joined to the (small,
broadcast) list of places the roster covers; builds come from the contract
table placed the same way.  Week placement is an equi-join on
``(month, week_no)``; no range join is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions import dates
from ..functions.columns import safe_div
from ..functions.products import contract_product_class
from ..operators.calendar import with_week
from ..operators.contracts import collected_date, master_population, without_contractors
from ..operators.places import in_managed_units, with_place
from ..operators.quality import first_stage_checks
from ..operators.timesheets import EVENT_COLUMNS, placed_lines
from ..sources.tables import Tables
from .scorecard import CURRENCY, _const_map, unit_bridge, unit_targets

ROSTER_LOOKBACK_DAYS = 45
FORM_WEEKS = 5
SKILLS_DAYS = 90
SKILLS_SCAN_DAYS = 270


def _bar() -> Column:
    return _const_map(rules.WEEKLY_PAY_BAR, F.col("country"))


def _line_events(t: Tables, units: DataFrame, members: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """Work facts at start date and approved pay at end date, inside [lo, hi], for lines in the roster's places."""
    lines = placed_lines(t, [*EVENT_COLUMNS, "mason"], lo, with_unplaced=True).filter(F.col("country").isin(*rules.COUNTRIES))

    def within(c: str) -> Column:
        return F.col(c).between(F.lit(lo), F.lit(hi))

    pay_ok = (F.col("is_deleted") == F.lit(False)) & (F.col("status") == "Approved") & within("end_date")
    facts = F.array(
        F.struct(F.lit("ts").alias("kind"), F.col("start_date").alias("d"), F.lit(0.0).alias("amount"),
                 F.coalesce(within("start_date"), F.lit(False)).alias("_ok")),
        F.struct(F.lit("pay").alias("kind"), F.col("end_date").alias("d"),
                 F.coalesce("amount_of_payment", F.lit(0.0)).alias("amount"), F.coalesce(pay_ok, F.lit(False)).alias("_ok")),
    )
    ev = lines.select("country", "unit", "mason_id", F.col("mason").alias("mason_name"), F.inline(facts)).filter("_ok").drop("_ok")
    return in_managed_units(ev, units).join(F.broadcast(members), ["country", "unit"])


def mason_weekly_roster(
    t: Tables, level: str | None = None, name: str | None = None, week_end: _dt.date | None = None,
    as_of: _dt.date = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Per place, mason and business week: timesheets, approved pay, builds and a productive flag."""
    start = dates.first_of_month(week_end - _dt.timedelta(days=ROSTER_LOOKBACK_DAYS)) if week_end else \
        dates.add_months(as_of.replace(day=1), -18)
    end = min(week_end or as_of, as_of)
    members, _ = unit_bridge(t, list(rules.COUNTRIES))
    units = members.select("country", "unit").distinct()
    members = members.filter(F.col("level").isin("territory", "branch", "district"))
    if level is not None:
        members = members.filter(F.col("level") == level)
    if name is not None:
        members = members.filter(F.col("name") == name)
    ev = with_week(_line_events(t, units, members, start, end), "d")
    lines = ev.groupBy("country", "level", "name", "mason_id", "month", "week_no").agg(
        F.count_if(F.col("kind") == "ts").alias("timesheets"),
        F.sum(F.when(F.col("kind") == "pay", F.col("amount")).otherwise(0.0)).alias("earnings"),
        F.max("d").alias("last_seen"),
    )
    jobs = without_contractors(master_population(t), t)
    jobs = with_place(jobs, t, "umudugudu_c").filter(
        F.col("place_country").isin(*rules.COUNTRIES) & (F.col("phase_c") == "1") & (contract_product_class() != "House")
        & F.col("franchisee_mason_building_the_asset_c").isNotNull()
        & F.col("date_associated_project_completed_c").between(F.lit(start), F.lit(end))
    ).select(F.col("place_country").alias("country"), F.col("place_unit").alias("unit"),
             F.col("franchisee_mason_building_the_asset_c").alias("mason_id"), F.col("id").alias("contract_id"),
             F.col("date_associated_project_completed_c").alias("d"))
    builds = with_week(in_managed_units(jobs, units).join(F.broadcast(members), ["country", "unit"]), "d").groupBy(
        "country", "level", "name", "mason_id", "month", "week_no").agg(F.count_distinct("contract_id").alias("builds_completed"))
    keys = ["country", "level", "name", "mason_id", "month", "week_no"]
    k = lines.join(builds, keys, "full_outer").fillna(0, subset=["timesheets", "builds_completed"]).fillna(0.0, subset=["earnings"])
    latest_name = ev.filter(F.col("mason_name").isNotNull()).groupBy("mason_id").agg(
        F.max_by("mason_name", F.struct("d", "mason_name")).alias("_latest_name"))
    k = k.join(latest_name, "mason_id", "left")
    wk_start, wk_end = dates.week_start("month", "week_no"), dates.week_end("month", "week_no")
    wed = dates.weekday_count(wk_start, wk_end, 4)
    k = k.withColumns({"week_start": wk_start, "week_end": wk_end, "wednesdays": wed, "weekly_threshold": _bar()})
    threshold = F.col("weekly_threshold") * F.col("wednesdays")
    return k.select(
        "country", "level", "name", "mason_id", F.coalesce("_latest_name", "mason_id").alias("mason_name"),
        "month", "week_no", "week_start", "week_end",
        F.concat(F.lit("W"), F.col("week_no").cast("string"), F.lit(" ("), F.date_format("week_start", "dd"), F.lit("-"),
                 F.date_format("week_end", "dd MMM"), F.lit(")")).alias("week_label"),
        (F.col("week_end") < F.lit(as_of)).alias("is_complete_week"), "wednesdays",
        F.col("timesheets").cast("long").alias("timesheets"), "earnings",
        F.col("builds_completed").cast("long").alias("builds_completed"),
        _const_map(CURRENCY, F.col("country")).alias("currency"), "weekly_threshold", threshold.alias("threshold"),
        safe_div("earnings", threshold).alias("pct_of_threshold"), (F.col("earnings") >= threshold).alias("is_productive"),
    )


def period_calendar(start: _dt.date, end: _dt.date, weeks: str, as_of: _dt.date) -> list[dict]:
    """Business weeks from two months before ``start`` to the last chosen week, with selection and form-guide flags.

    ``weeks`` is a set key such as ``'13'`` or ``'Q'`` for every week.  A few
    dozen rows derived from the parameters alone.
    """
    period_end = min(end, as_of)
    first_month, last_month = start.replace(day=1), period_end.replace(day=1)
    m, rows = dates.add_months(first_month, -2), []
    while m <= last_month:
        for w in range(1, 5):
            ws = m + _dt.timedelta(days=7 * (w - 1))
            we = dates.last_of_month(m) if w == 4 else m + _dt.timedelta(days=7 * w - 1)
            if ws > period_end:
                continue
            selected = first_month <= m <= last_month and (weeks == "Q" or str(w) in weeks)
            rows.append({"month": m, "week_no": w, "week_start": ws, "week_end": we, "week_end_capped": min(we, as_of),
                         "is_complete": we < as_of, "is_selected": selected})
        m = dates.add_months(m, 1)
    last_selected = max((r["week_start"] for r in rows if r["is_selected"]), default=None)
    rows = [r for r in rows if last_selected is not None and r["week_start"] <= last_selected]
    for i, r in enumerate(sorted(rows, key=lambda r: r["week_start"], reverse=True)):
        r["on_form"] = i < FORM_WEEKS
    for r in rows:
        ws, we = r["week_start"], r["week_end"]
        r["wednesdays"] = sum(1 for d in range((we - ws).days + 1) if (ws + _dt.timedelta(days=d)).weekday() == 2)
    return sorted(rows, key=lambda r: r["week_start"])


def mason_period_roster(
    t: Tables, country: str | None = None, level: str = "country", name: str | None = None,
    start: _dt.date | None = None, end: _dt.date | None = None, weeks: str = "1234", as_of: _dt.date = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """Per mason in a place and set of weeks: status, output, work in hand, weeks of work needed, pay, form guide, QA."""
    start = start or as_of.replace(day=1)
    end = end or as_of
    cal_rows = period_calendar(start, end, weeks, as_of)
    selected = [r for r in cal_rows if r["is_selected"]]
    if not selected:
        raise ValueError("no started week is selected in that period")
    period_start = min(r["week_start"] for r in selected)
    period_end = max(r["week_end_capped"] for r in selected)
    period_wed = sum(r["wednesdays"] for r in selected)
    scan_from = min(r["week_start"] for r in cal_rows)
    spark = t.spark
    cal = spark.createDataFrame(
        [(r["month"], r["week_no"], r["week_start"], r["week_end"], r["wednesdays"], r["is_complete"], r["is_selected"], r["on_form"])
         for r in cal_rows],
        "month date, week_no long, week_start date, week_end date, wednesdays long, is_complete boolean, is_selected boolean, on_form boolean",
    )
    countries = [country] if country else list(rules.COUNTRIES)
    members, names = unit_bridge(t, countries)
    units = members.select("country", "unit").distinct()
    parents = names.filter(F.col("level").isin("territory", "branch")).select("country", F.col("name").alias("unit"), F.col("parent").alias("unit_parent"))
    members = members.filter(F.col("level") == level)
    if name is not None:
        members = members.filter(F.col("name") == name)
    members = members.join(F.broadcast(parents), ["country", "unit"], "left").select("country", "unit", "unit_parent")

    ev = with_week(_line_events(t, units, members, scan_from, period_end), "d").join(F.broadcast(cal), ["month", "week_no"])
    lines_week = ev.groupBy("country", "mason_id", "week_start", "is_selected", "on_form").agg(
        F.count_if(F.col("kind") == "ts").alias("timesheets"),
        F.sum(F.when(F.col("kind") == "pay", F.col("amount")).otherwise(0.0)).alias("earnings"),
        F.max_by("mason_name", F.when(F.col("mason_name").isNotNull(), F.struct("d", "mason_name"))).alias("mason_name"),
        F.max("d").alias("last_seen"),
    )
    lw = lines_week.groupBy("country", "mason_id").agg(
        F.max_by("mason_name", F.when(F.col("mason_name").isNotNull(), F.col("last_seen"))).alias("mason_name"),
        F.sum(F.when(F.col("is_selected"), F.col("timesheets")).otherwise(0)).alias("timesheets"),
        F.sum(F.when(F.col("is_selected"), F.col("earnings")).otherwise(0.0)).alias("earnings"),
        F.map_from_entries(F.collect_list(F.when(F.col("on_form"), F.struct("week_start", "earnings")))).alias("_form"),
    )
    ts_units = ev.filter((F.col("kind") == "ts") & F.col("is_selected")).groupBy("country", "mason_id", "unit", "unit_parent").agg(
        F.count(F.lit(1)).alias("_n"))
    ts_unit = ts_units.withColumn("_rk", F.row_number().over(
        Window.partitionBy("country", "mason_id").orderBy(F.col("_n").desc(), F.col("unit")))).filter(F.col("_rk") == 1).select(
        "country", "mason_id", F.struct("unit", "unit_parent").alias("ts_unit"))

    jobs = without_contractors(master_population(t), t)
    jobs = with_place(jobs, t, "umudugudu_c").filter(F.col("place_country").isin(*countries))
    jobs = jobs.withColumn("product", contract_product_class()).filter(
        (F.col("product") != "House") & F.col("franchisee_mason_building_the_asset_c").isNotNull())
    buildable = F.coalesce(collected_date("product"), F.col("customer_signed_date_c"))
    done = F.col("date_associated_project_completed_c")
    jobs = jobs.select(
        F.col("place_country").alias("country"), F.col("place_unit").alias("unit"),
        F.col("franchisee_mason_building_the_asset_c").alias("mason_id"), (F.col("phase_c") == "1").alias("is_job"),
        F.when(F.col("product").isin("Floor", "Plaster"), F.coalesce("total_square_meters_c", F.lit(0.0))
               * F.when(F.col("product") == "Floor", rules.FLOOR_WEIGHT).otherwise(rules.OTHER_WEIGHT)).otherwise(0.0).alias("sqme"),
        F.coalesce("total_payment_amount_c", F.lit(0.0)).alias("total_amount"), done.alias("completed_date"),
        F.col("build_on_time_c").alias("build_on_time"), buildable.alias("buildable_date"),
    ).filter(F.col("completed_date").between(F.lit(period_start), F.lit(period_end))
             | (F.col("buildable_date") >= F.lit(period_end - _dt.timedelta(days=rules.ON_SITE_DAYS))))
    jobs = in_managed_units(jobs, units).join(F.broadcast(members), ["country", "unit"])
    in_period = F.coalesce(F.col("completed_date").between(F.lit(period_start), F.lit(period_end)), F.lit(False))
    in_hand = F.coalesce(F.col("buildable_date").between(F.lit(period_end - _dt.timedelta(days=rules.ON_SITE_DAYS)), F.lit(period_end))
                         & (F.col("completed_date").isNull() | (F.col("completed_date") > F.lit(period_end))), F.lit(False))
    jobs = jobs.withColumns({"_done": in_period, "_hand": in_hand}).filter(F.col("_done") | F.col("_hand"))
    by_mason = jobs.groupBy("country", "mason_id").agg(
        F.count_if(F.col("_done") & F.col("is_job")).alias("builds_completed"),
        F.sum(F.when(F.col("_done"), F.col("sqme")).otherwise(0.0)).alias("sqme_completed"),
        F.sum(F.when(F.col("_done"), F.col("total_amount")).otherwise(0.0)).alias("revenue"),
        F.count_if(F.col("_done") & F.col("is_job") & (F.col("build_on_time") == 1)).alias("builds_on_time"),
        F.count_if(F.col("_done") & F.col("is_job") & (F.col("build_on_time") == 0)).alias("builds_late"),
        F.count_if(F.col("_hand") & F.col("is_job")).alias("jobs_in_hand"),
        F.sum(F.when(F.col("_hand"), F.col("sqme")).otherwise(0.0)).alias("sqme_in_hand"),
        F.min(F.when(F.col("_done"), F.struct("unit", "unit_parent"))).alias("built_unit"),
        F.min(F.when(F.col("_hand"), F.struct("unit", "unit_parent"))).alias("hand_unit"),
    )

    qa = first_stage_checks(t, period_end - _dt.timedelta(days=SKILLS_SCAN_DAYS)).filter(F.col("date_c") <= F.lit(period_end))
    qa = qa.groupBy(F.col("opportunity_name_c").alias("contract_id")).agg(
        F.min("date_c").alias("qa_date"), F.bool_and(F.coalesce(F.col("decision_c") == rules.PASS, F.lit(False))).alias("qa_passed"))
    qa = qa.filter(F.col("qa_date").between(F.lit(period_end - _dt.timedelta(days=SKILLS_DAYS)), F.lit(period_end)))
    owners = with_place(master_population(t).filter(F.col("franchisee_mason_building_the_asset_c").isNotNull()), t, "umudugudu_c").select(
        F.col("id").alias("contract_id"), F.col("place_country").alias("country"),
        F.col("franchisee_mason_building_the_asset_c").alias("mason_id"))
    skills = qa.join(owners, "contract_id").groupBy("country", "mason_id").agg(
        F.count(F.lit(1)).alias("qa_measured"), F.count_if("qa_passed").alias("qa_passed"))

    m = lw.join(by_mason, ["country", "mason_id"], "full_outer").join(ts_unit, ["country", "mason_id"], "left")
    unit = F.coalesce(F.col("ts_unit.unit"), F.col("built_unit.unit"), F.col("hand_unit.unit"))
    unit_parent = F.coalesce(F.col("ts_unit.unit_parent"), F.col("built_unit.unit_parent"), F.col("hand_unit.unit_parent"))
    m = m.withColumns({"unit": unit, "unit_parent": unit_parent})
    period_month = period_end.replace(day=1)
    rate = unit_targets(t, countries).filter(F.col("month") == F.lit(period_month)).select(
        "country", "unit", safe_div(safe_div("sqme_target", "min_productive_masons"), F.lit(rules.WEEKS_PER_MONTH)).alias("weekly_rate"))
    m = m.join(F.broadcast(rate), ["country", "unit"], "left").join(skills, ["country", "mason_id"], "left")
    staff_names = t.staff.select(F.col("id").alias("mason_id"), F.col("name").alias("_staff_name"))
    m = m.join(staff_names, "mason_id", "left")
    m = m.fillna(0, subset=["timesheets", "builds_completed", "builds_on_time", "builds_late", "jobs_in_hand", "qa_measured", "qa_passed"])
    m = m.fillna(0.0, subset=["sqme_completed", "revenue", "sqme_in_hand", "earnings"])
    bar = _bar()
    threshold = bar * F.lit(period_wed)
    form_weeks = [r for r in cal_rows if r["on_form"]]
    form = F.array(*[
        F.struct(
            F.lit(r["week_start"]).alias("week_start"), F.lit(r["week_end"]).alias("week_end"),
            F.lit(f"W{r['week_no']} {r['week_end'].strftime('%b')}").alias("week_label"),
            F.lit(r["is_complete"]).alias("is_complete"), F.lit(r["is_selected"]).alias("is_selected"),
            F.coalesce(F.element_at(F.col("_form"), F.lit(r["week_start"])), F.lit(0.0)).alias("earnings"),
            (bar * F.lit(r["wednesdays"])).alias("threshold"),
            safe_div(F.element_at(F.col("_form"), F.lit(r["week_start"])), bar * F.lit(r["wednesdays"])).alias("pct_of_threshold"),
            (F.coalesce(F.element_at(F.col("_form"), F.lit(r["week_start"])), F.lit(0.0)) >= bar * F.lit(r["wednesdays"])).alias("is_productive"),
        )
        for r in form_weeks
    ])
    out = m.filter((F.col("timesheets") > 0) | (F.col("builds_completed") > 0) | (F.col("jobs_in_hand") > 0))
    return out.select(
        "country", F.lit(level).alias("level"), F.lit(name).cast("string").alias("name"), "mason_id",
        F.coalesce("mason_name", "_staff_name", "mason_id").alias("mason_name"), "unit", "unit_parent",
        F.when((F.col("timesheets") > 0) | (F.col("builds_completed") > 0), "Working").otherwise("Assigned, not started").alias("status"),
        F.col("timesheets").cast("long").alias("timesheets"), F.col("builds_completed").cast("long").alias("builds_completed"),
        "sqme_completed", "revenue", F.col("builds_on_time").cast("long").alias("builds_on_time"),
        F.col("builds_late").cast("long").alias("builds_late"),
        safe_div("builds_on_time", F.col("builds_on_time") + F.col("builds_late")).alias("pct_on_time"),
        F.col("jobs_in_hand").cast("long").alias("jobs_in_hand"), "sqme_in_hand", "weekly_rate",
        safe_div("sqme_in_hand", "weekly_rate").alias("time_needed_weeks"), "earnings",
        _const_map(CURRENCY, F.col("country")).alias("currency"), bar.alias("weekly_threshold"), threshold.alias("threshold"),
        safe_div("earnings", threshold).alias("pct_of_threshold"), (F.col("earnings") >= threshold).alias("is_productive"),
        form.alias("weeks"), F.col("qa_measured").cast("long").alias("qa_measured"), F.col("qa_passed").cast("long").alias("qa_passed"),
        safe_div("qa_passed", "qa_measured").alias("pct_qa_pass"),
        F.lit(period_start).alias("period_start"), F.lit(period_end).alias("period_end"), F.lit(period_wed).cast("long").alias("wednesdays"),
    )
