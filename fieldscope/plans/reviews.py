"""Management reviews built on the scorecards: attainment trends, worst units, reconciliation and QA agreement."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions import dates
from ..functions.columns import safe_div
from ..functions.products import contract_product_class
from ..operators.cash import cash_lines
from ..operators.contracts import completed_population, contract_master, master_population, without_contractors
from ..operators.quality import qa_officer_check, with_stage
from ..operators.places import UNASSIGNED, in_managed_units, with_place
from ..operators.targets import hierarchy_bridge
from ..operators.timesheets import approved_lines, timesheet_events
from ..sources.tables import Tables, live_qa_checks
from .scorecard import DEFAULT_MONTHS_BACK, capacity_period, scorecard_parts, unit_bridge
from .weekly import weekly_rows

TREND_WEEKS = 5
# Builds a month that one mason is expected to finish.
MASON_BUILDS_PER_MONTH = 4


def attainment_trend(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF, country: str | None = None) -> DataFrame:
    """Monthly attainment per place from January, the last five complete weeks, and the watch list.

    ``series`` is ``month`` (whole months from January of ``as_of``'s year) or
    ``week`` (the last five complete weeks, each against its month's
    requirement).  ``on_watch`` marks units with a triggered drop in masons or
    pay per mason that are not already in focus.
    """
    jan, this_month = as_of.replace(month=1, day=1), as_of.replace(day=1)
    # One scorecard serves both series; the weeks need some months before them even early in the year.
    start = min(jan, dates.add_months(this_month, -DEFAULT_MONTHS_BACK))
    parts = scorecard_parts(t, country, this_month, start, as_of, quarters=False)
    months = parts["rows"].filter(F.col("is_whole_month") & (F.col("month") >= F.lit(jan)))
    month_rows = months.select(
        "country", "level", "name", F.lit("month").alias("series"), F.col("period_start"), "period_label",
        "sqme_built", "sqme_target", "pct_of_sqme_target", "contracts_built", "build_target", "pct_of_build_target",
        F.lit(False).alias("on_watch"),
    )
    weekly = weekly_rows(t, parts, as_of).filter(F.col("is_single_week") & F.col("is_complete_week"))
    recent = Window.partitionBy("country", "level", "name").orderBy(F.col("week_start").desc())
    weekly = weekly.withColumn("_rk", F.row_number().over(recent)).filter(F.col("_rk") <= TREND_WEEKS)
    watch = (F.col("trig_masons") | F.col("trig_earnings")) & ~F.col("is_focus") & F.col("level").isin("territory", "branch")
    latest = F.col("_rk") == 1
    week_rows = weekly.select(
        "country", "level", "name", F.lit("week").alias("series"), F.col("week_start").alias("period_start"),
        F.col("week_label").alias("period_label"), "sqme_built", F.col("sqme_target_week").alias("sqme_target"),
        "pct_of_sqme_target", "contracts_built", F.col("build_target_week").alias("build_target"), "pct_of_build_target",
        (watch & latest).alias("on_watch"),
    )
    return month_rows.unionByName(week_rows)


def worst_units(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Worst units of the last whole month on three rankings.

    * ``sales_collection``: mean of sales and collection attainment, per country;
    * ``sqme_in_region``: SQM-E attainment, within each region (Rwanda) or country;
    * ``productivity``: the weaker of build and sales productivity, per country.
    Units need a target to be ranked; ties go to the alphabetically first name.
    """
    month = dates.add_months(as_of.replace(day=1), -1)
    units = capacity_period(t, None, month, None, as_of, quarters=False).filter(
        (F.col("month") == F.lit(month)) & (F.col("week_key") == "1234") & F.col("level").isin("territory", "branch")
        & F.col("has_targets"))
    rankings = F.array(
        F.struct(F.lit("sales_collection").alias("ranking"), F.col("country").alias("scope"),
                 ((F.col("pct_of_sales_target") + F.col("pct_of_coll_target")) / 2).alias("score")),
        F.struct(F.lit("sqme_in_region").alias("ranking"), F.coalesce("region", "country").alias("scope"),
                 F.col("pct_of_sqme_target").alias("score")),
        F.struct(F.lit("productivity").alias("ranking"), F.col("country").alias("scope"),
                 F.least("pct_build_productivity", "pct_sales_productivity").alias("score")),
    )
    df = units.select("country", "level", "name", "month", F.inline(rankings)).filter(F.col("score").isNotNull())
    w = Window.partitionBy("ranking", "scope").orderBy(F.col("score").asc(), F.col("name"))
    df = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return df.select("ranking", "scope", F.col("rank").cast("long").alias("rank"), "country", "level", "name", "month", "score")


FLOW_CHECKS = ("contracts_sold", "contracts_collected", "contracts_built", "sqme_built", "revenue", "cash_received", "mason_earnings")
TABLE_CHECKS = ("contracts_built", "revenue", "cash_received", "mason_earnings")
PEOPLE_CHECKS = ("masons_on_timesheet", "masons_paid", "csos_active")


def reconciliation_report(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF, tolerance: float = 1e-6) -> DataFrame:
    """Audit the scorecard: its country totals equal the tables', weeks sum to months, distinct counts stay sub-additive.

    One row per check, place and month with ``expected`` and ``actual`` and whether the check holds.
    ``tables:*`` rows compare whole months of a country with sums taken straight from contracts, instalments and
    timesheets, so lost input shows.  ``unplaced_*`` rows count completed contracts and cash of no managed unit; the
    scorecard has them under its unassigned unit.
    """
    cp = capacity_period(t, None, None, None, as_of, quarters=False)
    keys = ["country", "level", "name", "month"]
    weeks = cp.filter(F.length("week_key") == 1).groupBy(*keys).agg(
        *[F.sum(c).alias(f"w_{c}") for c in FLOW_CHECKS],
        *[F.sum(c).alias(f"sum_{c}") for c in PEOPLE_CHECKS],
        *[F.max(c).alias(f"max_{c}") for c in PEOPLE_CHECKS],
        F.count(F.lit(1)).alias("_weeks"),
    )
    month = cp.filter(F.col("week_key") == "1234").select(*keys, *FLOW_CHECKS, *PEOPLE_CHECKS)
    j = month.join(weeks, keys).filter(F.col("_weeks") == 4)
    checks = [
        F.struct(F.lit(f"weeks_sum_to_month:{c}").alias("check"), F.col(f"w_{c}").cast("double").alias("expected"),
                 F.col(c).cast("double").alias("actual"),
                 (F.abs(F.col(f"w_{c}") - F.col(c)) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col(c)))).alias("ok"))
        for c in FLOW_CHECKS
    ] + [
        F.struct(F.lit(f"distinct_sub_additive:{c}").alias("check"), F.col(f"sum_{c}").cast("double").alias("expected"),
                 F.col(c).cast("double").alias("actual"),
                 ((F.col(c) <= F.col(f"sum_{c}")) & (F.col(c) >= F.col(f"max_{c}"))).alias("ok"))
        for c in PEOPLE_CHECKS
    ]
    consistency = j.select(*keys, F.inline(F.array(*checks)))
    totals = month.filter((F.col("level") == "country") & (F.last_day("month") < F.lit(as_of))).join(
        _table_totals(t, as_of), ["country", "month"], "left").fillna(0, subset=[f"t_{c}" for c in TABLE_CHECKS])
    against_tables = totals.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(f"tables:{c}").alias("check"), F.col(f"t_{c}").cast("double").alias("expected"),
                 F.col(c).cast("double").alias("actual"),
                 (F.abs(F.col(f"t_{c}") - F.col(c)) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col(c)))).alias("ok"))
        for c in TABLE_CHECKS])))
    members, _ = unit_bridge(t, list(rules.COUNTRIES))
    units = members.select("country", "unit").distinct()
    done = completed_population(t).select(
        F.col("place_country").alias("country"), F.col("place_unit").alias("unit"),
        F.trunc("date_associated_project_completed_c", "month").alias("month"),
        F.coalesce("total_payment_amount_c", F.lit(0.0)).alias("value"))
    cash = cash_lines(t, as_of, with_unplaced=True).select("country", "unit", F.trunc("date_paid", "month").alias("month"), F.col("amount").alias("value"))
    unplaced = done.withColumn("kind", F.lit("unplaced_completed")).unionByName(cash.withColumn("kind", F.lit("unplaced_cash")))
    unplaced = in_managed_units(unplaced, units).filter(F.col("unit") == UNASSIGNED)
    unplaced = unplaced.groupBy("kind", "country", "month").agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("value"))
    unplaced = unplaced.select(
        F.col("kind").alias("check"), "country", F.lit("country").alias("level"), F.col("country").alias("name"), "month",
        F.col("rows").cast("double").alias("expected"), F.col("value").alias("actual"), F.lit(True).alias("ok"))
    return consistency.unionByName(against_tables).select(
        "check", "country", "level", "name", "month", "expected", "actual", "ok").unionByName(unplaced)


def _table_totals(t: Tables, as_of: _dt.date) -> DataFrame:
    """Per country and month, what the scorecard's flows must add up to, without placing anything in a unit."""
    done = with_place(without_contractors(master_population(t), t), t, "umudugudu_c").filter(
        (contract_product_class() != "House") & (F.col("date_associated_project_completed_c") <= F.lit(as_of)))
    built = done.groupBy(F.col("place_country").alias("country"), F.trunc("date_associated_project_completed_c", "month").alias("month")).agg(
        F.count_if(F.col("phase_c") == "1").alias("t_contracts_built"),
        F.sum(F.coalesce("total_payment_amount_c", F.lit(0.0))).alias("t_revenue"))
    cash = cash_lines(t, as_of, with_unplaced=True).groupBy("country", F.trunc("date_paid", "month").alias("month")).agg(
        F.sum("amount").alias("t_cash_received"))
    pay = approved_lines(t).groupBy("country", F.trunc("end_date", "month").alias("month")).agg(
        F.sum(F.coalesce("amount_of_payment", F.lit(0.0))).alias("t_mason_earnings"))
    keys = ["country", "month"]
    return built.join(cash, keys, "full_outer").join(pay, keys, "full_outer")


def qa_agreement(t: Tables, window_start: _dt.date | None = None) -> DataFrame:
    """Territory-lead spot checks against the QA officer's first result on the same job and stage.

    Each side is first reduced to one row per job and stage (the lead's latest
    spot check, the officer's first check), so pairing never multiplies rows.
    A pair matches when both decisions are the same text.  Rows of ``level``
    lead are per country, stage and territory lead (null: a check without an
    evaluator), those of ``level`` country are totals.
    """
    checks = with_stage(live_qa_checks(t).filter(F.col("opportunity_name_c").isNotNull() & F.col("date_c").isNotNull()), t)
    if window_start is not None:
        checks = checks.filter(F.col("date_c") >= F.lit(window_start))
    is_lead = F.coalesce(F.lower("type_c").contains(rules.TERRITORY_LEAD_WORD), F.lit(False))
    key = ["opportunity_name_c", "stage_name"]
    qa = checks.filter(qa_officer_check()).withColumn("_rk", F.row_number().over(
        Window.partitionBy(*key).orderBy("date_c", "created_date", "id"))).filter(F.col("_rk") == 1).select(
        *key, F.col("decision_c").alias("qa_decision"))
    lead = checks.filter(is_lead).withColumn("_rk", F.row_number().over(
        Window.partitionBy(*key, "evaluator_c").orderBy(F.col("date_c").desc(), F.col("created_date").desc(), F.col("id")))).filter(
        F.col("_rk") == 1).select(*key, "evaluator_c", F.col("decision_c").alias("lead_decision"))
    pairs = lead.join(qa, key)
    contracts = with_place(t.contracts.select(F.col("id").alias("opportunity_name_c"), "umudugudu_c"), t, "umudugudu_c").select(
        "opportunity_name_c", F.col("place_country").alias("country"))
    pairs = pairs.join(contracts, "opportunity_name_c", "left")
    names = t.staff.select(F.col("id").alias("evaluator_c"), F.col("name").alias("lead_name"))
    pairs = pairs.join(names, "evaluator_c", "left")
    match = F.coalesce(F.col("lead_decision") == F.col("qa_decision"), F.lit(False))
    by_lead = pairs.groupBy("country", "stage_name", "evaluator_c", "lead_name").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(match).alias("matches"))
    total = pairs.groupBy("country", "stage_name").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(match).alias("matches")).select(
        F.lit("country").alias("level"), "country", "stage_name", F.lit(None).cast("string").alias("evaluator_c"), F.lit(None).cast("string").alias("lead_name"),
        "pairs", "matches")
    out = by_lead.withColumn("level", F.lit("lead")).unionByName(total)
    return out.select("level", "country", F.col("stage_name").alias("stage"), F.col("evaluator_c").alias("lead_id"), "lead_name",
                      "pairs", "matches", (F.col("matches") / F.col("pairs")).alias("match_rate"))


def staffing_gap_cause(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Whether a place misses its month for want of people or of output per person, for masons and sales officers.

    The output gap is how many of the people wanted their output would not have taken at the standard; the larger gap
    names the cause, people first.
    """
    months = capacity_period(t, None, None, None, as_of, quarters=False).filter(
        (F.col("week_key") == "1234") & F.col("min_masons").isNotNull())
    sales_target = F.lit(rules.SALES_FACTOR) * F.col("build_target")
    roles = F.array(
        F.struct(F.lit("mason").alias("role"), F.col("min_masons").alias("required"), F.col("masons_total").alias("in_place"),
                 F.col("masons_to_hire").alias("people_gap"), (F.col("contracts_built") / MASON_BUILDS_PER_MONTH).alias("needed")),
        F.struct(F.lit("sales officer").alias("role"), F.col("min_csos").cast("double").alias("required"), F.col("csos_active").alias("in_place"),
                 F.col("csos_short").cast("double").alias("people_gap"), safe_div(F.col("min_csos") * F.col("contracts_sold"), sales_target).alias("needed")))
    # Where nothing can be said about output (needed is null), the greatest of null and 0 is 0.
    rows = months.select("country", "level", "name", "month", F.inline(roles)).withColumn(
        "output_gap", F.greatest(F.col("required") - F.col("needed"), F.lit(0.0)))
    people = (F.col("people_gap") > 0) & (F.col("people_gap") >= F.col("output_gap"))
    cause = F.when(people, "people").when(F.col("output_gap") > 0, "output").otherwise("none")
    return rows.select("country", "level", "name", "month", "role", "required", F.col("in_place").cast("long").alias("in_place"),
                       "people_gap", "output_gap", cause.alias("cause"))


def unit_name_suggestions(t: Tables) -> DataFrame:
    """Place names that match no managed unit, what they hold back, and the unit they most likely mean.

    The suggestion is the unit of the country that takes the fewest edits, compared without case and ``Branch``.
    """
    def plain(name):
        return F.regexp_replace(F.trim(F.lower(name)), " branch$", "")

    units = hierarchy_bridge(t).select("country", "unit").distinct()
    typed = contract_master(t).filter(F.col("location_country").isin(*rules.COUNTRIES)).groupBy(
        F.col("location_country").alias("country"),
        F.when(F.col("location_country") == rules.RWANDA, F.col("location_territory")).otherwise(F.col("branch")).alias("name")).agg(
        F.count("*").alias("contracts"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("contract_value"))
    lines = timesheet_events(t).select("country", F.col("unit").alias("name"), "line_id").distinct().groupBy("country", "name").agg(
        F.count("*").alias("timesheet_lines"))
    # From here on one row per name, however many rows carry it.
    names = typed.unionByName(lines, allowMissingColumns=True).groupBy("country", "name").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("contracts", "contract_value", "timesheet_lines")))
    unmatched = names.join(F.broadcast(units.withColumnRenamed("unit", "name")), ["country", "name"], "left_anti")
    choices = units.groupBy("country").agg(F.collect_list("unit").alias("units"))
    nearest = F.array_min(F.transform("units", lambda unit: F.struct(
        F.levenshtein(plain(unit), plain(F.col("name"))).alias("distance"), unit.alias("unit"))))
    best = F.when(F.col("name").isNotNull(), nearest)
    return unmatched.join(F.broadcast(choices), "country", "left").withColumn("best", best).select(
        "country", "name", "contracts", "contract_value", "timesheet_lines", F.col("best.unit").alias("suggestion"),
        F.col("best.distance").cast("long").alias("distance"))
