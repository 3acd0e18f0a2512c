"""Range and interval questions answered with equi-joins and running sums, checked against brute force."""

import datetime as dt
from collections import Counter, defaultdict

from fieldscope.functions.dates import last_of_month, add_months
from fieldscope.operators.calendar import month_week_calendar
from fieldscope.operators.contracts import job_frame
from fieldscope.operators.timesheets import timesheet_events
from fieldscope.plans import capacity, journey
from fieldscope.sources.tables import Tables

AS_OF = dt.date(2026, 10, 15)


def test_stock_snapshots_against_brute_force(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    got = {(r["country"], r["unit"], r["week_end"]): (r["on_site"], r["backlog"]) for r in capacity.stock_snapshots(t).collect()}
    ends = [r["week_end"] for r in month_week_calendar(spark, dt.date(2024, 1, 1), AS_OF, AS_OF).filter("complete").collect()]
    jobs = [r for r in job_frame(t).filter("phase = '1'").collect()]
    want = defaultdict(lambda: [0, 0])
    for e in ends:
        for j in jobs:
            b, c, done = j["buildable_date"], j["collected_date"], j["built_date"]
            if (j["mason_id"] is not None and b is not None and e - dt.timedelta(days=90) < b <= e
                    and ((done is not None and done > e) or (done is None and j["project_status"] == "In Progress"))):
                want[(j["country"], j["unit"], e)][0] += 1
            if c is not None and e - dt.timedelta(days=365) < c <= e and (done is None or done > e):
                want[(j["country"], j["unit"], e)][1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_journey_positions_against_brute_force(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    events = journey.journey_events(t, AS_OF).collect()
    got = {(r["as_of_date"], r["step_no"]): r["jobs"] for r in journey.journey_position_as_of(t, AS_OF).collect()}
    snaps, m = [], dt.date(2024, 1, 1)
    while m < AS_OF.replace(day=1):
        snaps.append(last_of_month(m))
        m = add_months(m, 1)
    snaps.append(AS_OF)
    by_job = defaultdict(list)
    for e in events:
        by_job[e["contract_id"]].append((e["step_date"], e["step_no"]))
    want = Counter()
    for d in snaps:
        for steps in by_job.values():
            reached = [n for day, n in steps if day <= d]
            if reached:
                want[(d, max(reached))] += 1
    assert got == dict(want)


def test_rolling_distinct_masons_against_brute_force(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    got = {(r["country"], r["week_start"]): r for r in capacity.rolling_distinct_masons(t).collect()}
    weeks = sorted((r["month"], r["week_no"], r["week_start"]) for r in
                   month_week_calendar(spark, dt.date(2024, 1, 1), AS_OF, AS_OF).filter("complete").collect())
    index = {(m, w): i for i, (m, w, _) in enumerate(weeks)}
    seen = defaultdict(set)
    for e in timesheet_events(t).collect():
        d = e["event_date"]
        key = (d.replace(day=1), min((d.day + 6) // 7, 4))
        if key in index:
            seen[(e["country"], e["kind"], index[key])].add(e["mason_id"])
    countries = {c for c, _, _ in seen}
    for c in countries:
        for i, (_, _, ws) in enumerate(weeks):
            def block(kind, lo, hi):
                out = set()
                for k in range(max(lo, 0), hi + 1):
                    out |= seen.get((c, kind, k), set())
                return len(out)
            r = got[(c, ws)]
            assert r["working_4w"] == block("ts", i - 3, i)
            assert r["paid_4w"] == block("pay", i - 3, i)
            assert r["working_prev_4w"] == (block("ts", i - 7, i - 4) if i >= 7 else 0)
            assert r["paid_prev_4w"] == (block("pay", i - 7, i - 4) if i >= 7 else 0)
            assert r["weeks_in_block"] == min(i + 1, 4)
