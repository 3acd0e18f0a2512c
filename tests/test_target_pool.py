"""Pooled targets reach the scorecard, and a scorecard answers plain SQL."""

import datetime as dt

from fieldscope import jobs
from fieldscope.operators.targets import TargetPool
from fieldscope.plans.catalog import publish_function
from fieldscope.sources.tables import Tables

MONTH = dt.date(2026, 9, 1)


def test_scorecard_with_pooled_targets_by_sql(spark, sf_tiny):
    rows = [r for r in Tables(spark, sf_tiny).territory_targets.collect() if r["month"] == MONTH and r["build_target"]]
    first = rows[0]
    second = next(r for r in rows if r["district"] == first["district"] and r["territory"] != first["territory"])
    pool = [first["territory"], second["territory"]]
    pooled = TargetPool(pool, [*pool, "New Place"], (0.25, 0.5, 0.25), MONTH)

    def targets(name, target_pool):
        result = jobs.capacity_period(spark, sf_tiny, "Rwanda", MONTH, target_pool=target_pool)
        publish_function(result, name, ["level", "month", "week_key"])
        found = spark.sql(f"SELECT * FROM {name}(p_week_key => '1234')").collect()
        return {(r["level"], r["name"], r["month"]): r["build_target"] for r in found}

    plain, shared = targets("staffing_plain", None), targets("staffing_pooled", pooled)
    whole = first["build_target"] + second["build_target"]
    for name, share in zip(pooled.recipients, pooled.shares):
        assert abs(shared["territory", name, MONTH] - whole * share) < 1e-9
    moved = {("territory", name, MONTH) for name in pooled.recipients}
    # Totals of districts and the country, other territories and earlier months stay.
    assert len(plain) > 10 and all(shared[key] == plain[key] or abs(shared[key] - plain[key]) < 1e-6 for key in plain.keys() - moved)
