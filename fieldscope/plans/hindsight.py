"""How figures read at earlier dates, and how long customers have waited, with what was still open then."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.products import contract_product_class
from ..operators.cash import cash_lines
from ..operators.places import with_place
from ..operators.timesheets import timesheet_events
from ..sources.tables import Tables
from .journey import journey_events


def waiting_time_curves(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Share of paid customers still waiting for their build, by days since they had paid enough.

    Unfinished jobs count as waiting until they were lost, or until ``as_of``, and then leave the estimate
    (Kaplan-Meier), so that recent sales do not make waits look short.
    """
    steps = journey_events(t, as_of).filter(F.col("step").isin("paid_enough", "completed", "lost")).groupBy("contract_id").agg(
        *(F.max(F.when(F.col("step") == step, F.col("step_date"))).alias(step) for step in ("paid_enough", "completed", "lost")))
    days = F.greatest(F.date_diff(F.coalesce("completed", "lost", F.lit(as_of)), "paid_enough"), F.lit(0)).cast("long")
    jobs = with_place(t.contracts, t, "umudugudu_c").select(
        F.col("id").alias("contract_id"), F.col("place_country").alias("country"), contract_product_class().alias("product_class"))
    # A row per day from here on: a few thousand per group at most, whatever the number of jobs.
    ends = steps.filter(F.col("paid_enough").isNotNull()).join(jobs, "contract_id").groupBy(
        "country", "product_class", days.alias("day")).agg(F.count("*").alias("ended"), F.count("completed").alias("completed"))
    group = Window.partitionBy("country", "product_class")
    risk = ends.withColumn("at_risk", F.sum("ended").over(group.orderBy(F.col("day").desc()))).filter("completed > 0")
    return risk.withColumn("share_waiting", F.product(1 - F.col("completed") / F.col("at_risk")).over(group.orderBy("day"))).select(
        "country", "product_class", "day", "at_risk", "completed", "share_waiting")


def month_restatements(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Cash, pay and paid masons of every month, as known at each later month end and at ``as_of``.

    A fact is known from the day its row was replicated.  Facts are summed by the first reading that knows them, and
    the readings are running sums, so no fact is copied to the readings after it.
    """
    def first_reading(synced: str, month: str):
        known = F.to_date(synced)
        end = F.greatest(F.last_day(month), F.last_day(known))
        return F.when(known <= F.lit(as_of), F.when(end < F.lit(as_of), end).otherwise(F.lit(as_of)))

    received = t.instalments.select(F.col("id").alias("instalment_id"), F.col("_fivetran_synced").alias("synced"))
    cash = cash_lines(t, as_of).join(received, "instalment_id").select(
        "country", F.trunc("date_paid", "month").alias("month"), "synced", F.col("amount").alias("cash"))
    cash = cash.groupBy("country", "month", first_reading("synced", "month").alias("known_on")).agg(F.sum("cash").alias("cash"))
    entered = t.timesheets.groupBy(F.col("id").alias("line_id")).agg(F.min("_fivetran_synced").alias("synced"))
    paid = timesheet_events(t).filter((F.col("kind") == "pay") & (F.col("event_date") <= F.lit(as_of))).join(entered, "line_id").select(
        "country", "mason_id", F.trunc("event_date", "month").alias("month"), "synced", "amount")
    paid = paid.groupBy("country", "month", "mason_id", first_reading("synced", "month").alias("known_on")).agg(F.sum("amount").alias("pay"))
    # A mason counts from the first reading that shows any of their pay.
    first = F.row_number().over(Window.partitionBy("country", "month", "mason_id").orderBy(F.col("known_on").asc_nulls_last())) == 1
    paid = paid.withColumn("new", first & F.col("known_on").isNotNull()).groupBy("country", "month", "known_on").agg(
        F.sum("pay").alias("pay"), F.count_if("new").alias("masons_paid"))
    changes = cash.unionByName(paid, allowMissingColumns=True)
    # Every month with a fact is read at all its month ends before ``as_of``, and then.
    ends = F.expr(f"filter(transform(sequence(month, DATE'{as_of.replace(day=1)}', INTERVAL 1 MONTH), m -> last_day(m)), d -> d < DATE'{as_of}')")
    grid = changes.select("country", "month").distinct().select(
        "country", "month", F.explode(F.concat(ends, F.array(F.lit(as_of)))).alias("known_on"))
    measures = ("cash", "pay", "masons_paid")
    read = changes.filter(F.col("known_on").isNotNull()).unionByName(grid, allowMissingColumns=True).groupBy("country", "month", "known_on").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures))
    so_far = Window.partitionBy("country", "month").orderBy("known_on")
    return read.select("country", "month", "known_on", *(F.sum(c).over(so_far).alias(c) for c in measures))
