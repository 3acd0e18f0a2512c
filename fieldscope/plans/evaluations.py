"""Evaluation tasks and the checks that closed them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..operators.quality import qa_officer_check, with_stage
from ..sources.tables import Tables, is_false, live_qa_checks, not_true


def _live_tasks(t: Tables) -> DataFrame:
    return t.table("qa_tasks").filter(
        is_false("_fivetran_deleted") & not_true("is_deleted")
        & F.col("opportunity_c").isNotNull() & F.col("evaluation_type_c").isNotNull())


def qa_task_closure(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Every evaluation task with the quality check that closed it, its wait and its delay.

    Tasks of one contract and step form a queue: a check closes the task that has waited longest and finds none if the
    queue is empty.  So the n-th check that finds a task closes the n-th task, and the checks that find none are
    counted by how far checks ever ran ahead of tasks.  Both need only running sums over the events in their order.
    """
    tasks = _live_tasks(t).select(
        F.col("opportunity_c").alias("contract_id"), F.col("evaluation_type_c").alias("evaluation_type"),
        F.to_date("created_date").alias("day"), F.lit(0).alias("is_check"), F.col("created_date").alias("entered"), "id",
        "status", F.col("due_date_c").alias("due"), F.lit(None).cast("string").alias("decision"))
    checks = live_qa_checks(t).filter(
        qa_officer_check() & F.col("opportunity_name_c").isNotNull() & (F.col("date_c") <= F.lit(as_of)))
    checks = with_stage(checks, t).filter(F.col("stage_name").isNotNull()).select(
        F.col("opportunity_name_c").alias("contract_id"), F.col("stage_name").alias("evaluation_type"),
        F.col("date_c").alias("day"), F.lit(1).alias("is_check"), F.col("created_date").alias("entered"), "id",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("date").alias("due"), F.col("decision_c").alias("decision"))
    step = ["contract_id", "evaluation_type"]
    so_far = Window.partitionBy(*step).orderBy("day", "is_check", "entered", "id").rowsBetween(Window.unboundedPreceding, 0)
    events = tasks.unionByName(checks).withColumns({
        "n_checks": F.sum("is_check").over(so_far), "n_tasks": F.sum(1 - F.col("is_check")).over(so_far)})
    # Checks that found no task so far.
    idle = F.greatest(F.max(F.col("n_checks") - F.col("n_tasks")).over(so_far), F.lit(0))
    events = events.withColumn("idle", idle)
    events = events.withColumn("found", F.col("idle") == F.coalesce(F.lag("idle").over(Window.partitionBy(*step).orderBy(
        "day", "is_check", "entered", "id")), F.lit(0)))
    closing = events.filter((F.col("is_check") == 1) & F.col("found")).select(
        *step, (F.col("n_checks") - F.col("idle")).alias("n_tasks"), F.col("id").alias("check_id"),
        F.col("day").alias("checked"), F.col("decision").alias("check_decision"))
    closed = events.filter(F.col("is_check") == 0).join(closing, [*step, "n_tasks"], "left")
    late = F.greatest(F.date_diff(F.coalesce("checked", F.lit(as_of)), "due"), F.lit(0))
    return closed.select(
        F.col("id").alias("task_id"), "contract_id", "evaluation_type", "status", "check_id",
        F.col("check_decision").alias("decision"), F.date_diff("checked", "day").cast("long").alias("days_to_check"),
        F.when(F.col("due").isNotNull(), late).cast("long").alias("days_late"))
