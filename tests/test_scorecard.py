"""Scorecard invariants: flows add up over weeks, head counts never do, shortfalls are never netted."""

import datetime as dt

from pyspark.sql import functions as F

from fieldscope.operators import targets
from fieldscope.plans import capacity, reviews
from fieldscope.sources.tables import Tables


def test_reconciliation_checks_all_hold(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    bad = reviews.reconciliation_report(t).filter(~F.col("ok")).collect()
    assert bad == []


def test_unnetted_shortfall_never_offsets(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    rows = capacity.unnetted_mason_shortfall(t).collect()
    bridge = targets.hierarchy_bridge(t).filter(F.col("country") == "Rwanda").collect()
    units = {(r["name"], r["month"]): r for r in rows if r["level"] == "territory"}
    members = {}
    for b in bridge:
        members.setdefault((b["level"], b["name"]), []).append(b["unit"])
    for r in rows:
        if r["level"] == "territory":
            continue
        unit_rows = [units.get((u, r["month"])) for u in members[(r["level"], r["name"])]]
        gaps = [u["masons_to_hire"] for u in unit_rows if u is not None and u["masons_to_hire"] is not None]
        if gaps:
            assert abs(r["masons_to_hire"] - sum(gaps)) < 1e-9
            assert r["masons_to_hire"] >= 0
        else:
            assert r["masons_to_hire"] is None
        assert r["masons_working"] <= sum(u["masons_working"] for u in unit_rows if u is not None)


def test_quality_monthly_counts_each_job_once(spark, sf_tiny):
    from fieldscope.operators.quality import qa_first_pass
    t = Tables(spark, sf_tiny)
    q = capacity.quality_monthly(t).agg(F.sum("jobs_measured").alias("m"), F.sum("jobs_passed").alias("p")).first()
    jobs = qa_first_pass(t).agg(F.count(F.lit(1)).alias("m"), F.count_if("passed").alias("p")).first()
    assert (q["m"], q["p"]) == (jobs["m"], jobs["p"])


def test_productive_masons_country_rows_are_distinct(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    rows = capacity.productive_masons_monthly(t).collect()
    units = {}
    for r in rows:
        if r["level"] == "unit":
            units.setdefault((r["country"], r["month"]), []).append(r["masons_paid"])
    for r in rows:
        if r["level"] == "country":
            parts = units[(r["country"], r["month"])]
            assert max(parts) <= r["masons_paid"] <= sum(parts)
