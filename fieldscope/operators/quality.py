"""Quality-assurance checks: first-pass quality and outcome rates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.columns import safe_div, strip_branch_suffix
from ..sources.tables import Tables, is_false, live_qa_checks, not_true
from .places import with_place


def qa_officer_check() -> Column:
    """The evaluator is a QA officer or auditor, not the R&D team (case ignored)."""
    e = F.lower(F.col("type_c"))
    hit = F.lit(False)
    for word in rules.QA_EVALUATOR_WORDS:
        hit = hit | e.contains(word)
    return F.coalesce(hit & ~e.contains(rules.QA_EXCLUDED_WORD), F.lit(False))


def with_stage(checks: DataFrame, t: Tables) -> DataFrame:
    """Attach the QA stage name of each check from its record type."""
    rt = t.record_types.select(F.col("id").alias("_rt_id"), F.col("name").alias("stage_name"))
    return checks.join(F.broadcast(rt), F.col("record_type_id") == F.col("_rt_id"), "left").drop("_rt_id")


def first_stage_checks(t: Tables, window_start: _dt.date | None = None) -> DataFrame:
    """First QA-officer check per job and stage (compaction, screed, prior paint); ties all count as first."""
    df = live_qa_checks(t).filter(F.col("opportunity_name_c").isNotNull() & qa_officer_check())
    df = df.filter(F.col("date_c").isNotNull())
    if window_start is not None:
        df = df.filter(F.col("date_c") >= F.lit(window_start))
    df = with_stage(df, t)
    stage = F.lit(None).cast("string")
    for prefix in reversed(rules.FIRST_PASS_STAGES):
        stage = F.when(F.col("stage_name").startswith(prefix), F.lit(prefix)).otherwise(stage)
    df = df.withColumn("stage", stage).filter(F.col("stage").isNotNull())
    w = Window.partitionBy("opportunity_name_c", "stage").orderBy("date_c", "created_date")
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def qa_first_pass(t: Tables, window_start: _dt.date | None = None) -> DataFrame:
    """Per job: did every first check of the early stages pass, dated by the earliest first check."""
    first = first_stage_checks(t, window_start)
    return first.groupBy(F.col("opportunity_name_c").alias("contract_id")).agg(
        F.min("date_c").alias("first_check_date"),
        F.count_distinct("stage").alias("stages"),
        F.bool_and(F.coalesce(F.col("decision_c") == rules.PASS, F.lit(False))).alias("passed"),
    )


def qa_outcome_rates(t: Tables, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Per country and branch: QA checks, passes, wasted visits and rework, with rates."""
    df = live_qa_checks(t).filter(qa_officer_check())
    if start is not None:
        df = df.filter(F.col("date_c") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("date_c") <= F.lit(end))
    contracts = with_place(t.contracts.select(F.col("id").alias("_cid"), "umudugudu_c"), t, "umudugudu_c")
    df = df.join(contracts, F.col("opportunity_name_c") == F.col("_cid"), "left")
    d = F.col("decision_c")
    out = df.groupBy(F.col("place_country").alias("country"), strip_branch_suffix("place_branch").alias("branch")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(d == rules.PASS).alias("passes"),
        F.count_if(d == rules.NOT_READY).alias("wasted_visits"),
        F.count_if(d.isin(*rules.REWORK_DECISIONS)).alias("rework"),
    )
    return out.select(
        "*",
        (F.col("passes") / F.col("checks")).alias("pass_rate"),
        (F.col("wasted_visits") / F.col("checks")).alias("wasted_rate"),
        (F.col("rework") / F.col("checks")).alias("rework_rate"),
    )


def qa_officer_scorecard(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per quality officer and month: visits, jobs seen, outcomes, and evaluation tasks due and missed."""
    d = F.col("decision_c")
    visits = live_qa_checks(t).filter(
        qa_officer_check() & F.col("evaluator_c").isNotNull() & (F.col("date_c") <= F.lit(as_of))).groupBy(
        F.col("evaluator_c").alias("officer_id"), F.trunc("date_c", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("opportunity_name_c").alias("jobs"),
        F.count_if(d == rules.PASS).alias("passes"), F.count_if(d == rules.NOT_READY).alias("wasted_visits"),
        F.count_if(d.isin(*rules.REWORK_DECISIONS)).alias("rework"))
    tasks = t.table("qa_tasks").filter(
        is_false("_fivetran_deleted") & not_true("is_deleted") & F.col("assigned_to_c").isNotNull()
        & (F.col("due_date_c") < F.lit(as_of))).groupBy(
        F.col("assigned_to_c").alias("officer_id"), F.trunc("due_date_c", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("tasks_due"), F.count_if(F.col("status").isin("Not Started", "In Progress")).alias("tasks_missed"))
    counts = ["visits", "jobs", "passes", "wasted_visits", "rework", "tasks_due", "tasks_missed"]
    names = t.staff.select(F.col("id").alias("officer_id"), F.col("name").alias("officer_name"))
    both = visits.join(tasks, ["officer_id", "month"], "full_outer").fillna(0, subset=counts).join(names, "officer_id", "left")
    return both.select(
        "officer_id", "month", "officer_name", "visits", "jobs", "passes", "wasted_visits", "rework",
        safe_div("passes", "visits").alias("pass_rate"), "tasks_due", "tasks_missed")
