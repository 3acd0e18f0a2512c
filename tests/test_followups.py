"""Reports on gaps, flows and cohorts against plain walks over the events they are built from."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from fieldscope import jobs
from fieldscope.operators import cash
from fieldscope.sources import schemas
from fieldscope.sources.tables import Tables

AS_OF = dt.date(2026, 10, 15)


def month_of(d):
    return d.replace(day=1)


@pytest.fixture(scope="module")
def steps(spark, sf_tiny):
    found = defaultdict(dict)
    for r in jobs.journey_events(spark, sf_tiny).collect():
        found[r["contract_id"]][r["step_no"]] = r["step_date"]
    return found


def test_flow_between_month_ends(spark, sf_tiny, steps):
    ends = sorted({r["as_of_date"] for r in jobs.journey_position_as_of(spark, sf_tiny).collect()})
    at = lambda dates, end: max((no for no, d in dates.items() if d <= end), default=0)
    want = Counter((b, at(dates, a), at(dates, b)) for dates in steps.values() for a, b in zip(ends, ends[1:]) if at(dates, b))
    got = {tuple(r)[:3]: r["jobs"] for r in jobs.journey_flow(spark, sf_tiny).collect()}
    assert got == want


def test_cohorts(spark, sf_tiny, steps):
    got = defaultdict(lambda: [0] * 6)
    for r in jobs.signing_cohorts(spark, sf_tiny).collect():
        got[r["month"]] = [a if b is None else (a or 0) + b for a, b in zip(got[r["month"]], tuple(r)[2:])]
    want = defaultdict(lambda: [0] * 6)
    for dates in steps.values():
        if 1 in dates:
            row = want[month_of(dates[1])]
            within = lambda no, days: no in dates and (dates[no] - dates[1]).days <= days
            for k, hit in enumerate([True, 7 in dates, within(2, 30), within(2, 90), within(4, 90), within(6, 180)]):
                row[k] += hit
    for month, row in want.items():
        last = (month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        for k, days in enumerate((30, 90, 90, 180), 2):
            if last + dt.timedelta(days=days) > AS_OF:
                row[k] = 0
    assert dict(got) == dict(want)


def test_idle_months(spark, sf_tiny):
    staff = {r["id"] for r in Tables(spark, sf_tiny).staff.collect() if r["is_deleted"] is False and r["employee_status_c"] == "Active"}
    own, active = defaultdict(list), defaultdict(list)
    for r in jobs.cso_tenure_ratio(spark, sf_tiny).collect():
        if r["cso_id"] in staff:
            own[r["cso_id"]].append(r["month"])
    for r in jobs.contract_events(spark, sf_tiny).collect():
        if r["kind"] in ("sold", "collected"):
            active[r["person_id"]].append(r["event_date"])
    want = {}
    for officer, months in own.items():
        run = 0
        for month in sorted(months):
            busy = any(month_of(d) == month for d in active[officer])
            run = 0 if busy else run + 1
            if run:
                want[officer, month] = (run, max((d for d in active[officer] if d < month), default=None))
    got = {(r["cso_id"], r["month"]): (r["idle_months"], r["last_activity"]) for r in jobs.idle_sales_officers(spark, sf_tiny).collect()}
    assert got == want


def test_branch_year_to_date_is_a_ratio_of_sums(spark, sf_tiny):
    fin = [r for r in jobs.branch_financials(spark, sf_tiny).collect() if r["books_closed"] == 1]
    rows = jobs.branch_cost_to_serve(spark, sf_tiny).collect()
    assert len(rows) == len(fin)
    value = {}
    for r in rows:
        part = [f for f in fin if (f["country"], f["branch"], f["year"]) == (r["country"], r["branch"], r["month"].year)
                and f["month"] <= r["month"] and f["rate_per_usd"] and f["sqme_built"]]
        want = abs(sum(f["burn_usd"] for f in part)) / sum(f["sqme_built"] for f in part) if part else None
        assert r["ytd_cts_usd"] == (None if want is None else pytest.approx(want))
        value[r["country"], r["month"], r["branch"]] = r["ytd_cts_usd"]
    for r in rows:
        rivals = [v for (c, m, _), v in value.items() if (c, m) == (r["country"], r["month"]) and v is not None]
        own = r["ytd_cts_usd"]
        assert r["worst_rank"] == (None if own is None else 1 + sum(v > own for v in rivals))


def test_ledger_sets_doubles_and_orphans_apart(spark, tmp_path):
    # Made-up payments on two contracts, one of them deleted.
    day = dt.date(2026, 5, 1)
    def frame(schema, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    pay = lambda key, plan="p", amount=10.0, **more: {
        "id": key, "payment_c": plan, "installment_amount_c": amount, "date_paid_c": day, "_fivetran_deleted": False, **more}
    t = Tables(spark, str(tmp_path)).with_tables(
        contracts=frame(schemas.CONTRACTS, [{"id": "c", "_fivetran_deleted": False, "total_cash_paid_c": 25.0},
                                            {"id": "gone", "_fivetran_deleted": True}, {"id": "idle", "_fivetran_deleted": False}]),
        payment_plans=frame(schemas.PAYMENT_PLANS, [{"id": k, "opportunity_c": c, "_fivetran_deleted": False}
                                                    for k, c in (("p", "c"), ("q", "gone"), ("r", "missing"))]),
        instalments=frame(schemas.INSTALMENTS, [
            pay("2"), pay("1"), pay("3"), pay("4", amount=5.0), pay("5", "q"), pay("6", "r"), pay("7", "x"), pay("8", None),
            pay("0", status_c="Refunded"), pay("9", is_deleted=True)]))
    audited = cash.audited_instalments(t)
    assert {r["id"]: (r["verdict"], r["repeats"]) for r in audited.collect()} == {
        "1": ("counted", None), "2": ("double", "1"), "3": ("double", "1"), "4": ("counted", None), "5": ("left out", None),
        "6": ("no contract", None), "7": ("no plan", None), "8": ("no plan", None), "0": ("left out", None)}
    assert [tuple(r) for r in cash.cash_ledger_audit(t, audited).collect()] == [("c", 25.0, 15.0, 2, 20.0, 10.0, day)]


def test_four_week_blocks(spark, sf_tiny):
    rows = sorted(jobs.four_week_comparison(spark, sf_tiny, start="2025-11-01").collect(), key=lambda r: r["week_start"])
    country = [r for r in rows if (r["country"], r["level"]) == ("Kenya", "country")]
    starts = [r["week_start"] for r in country]
    assert len(starts) == len(set(starts)) > 40
    units = {places_key(r["unit"]) for r in jobs.hierarchy_bridge(spark, sf_tiny).collect() if r["country"] == "Kenya"}
    work = [(r["mason_id"], r["event_date"]) for r in jobs.timesheet_events(spark, sf_tiny).collect()
            if r["kind"] == "ts" and r["country"] == "Kenya" and places_key(r["unit"]) in units]
    built = [(r["completed_date"], r["adjusted_square_meters"]) for r in jobs.contract_master(spark, sf_tiny).collect()
             if r["location_country"] == "Kenya" and r["opportunity_phase"] == "1" and r["product_class"] != "House"
             and r["completed_date"] and r["branch"] and places_key(r["branch"]) in units]
    for k, r in enumerate(country):
        first, last = starts[max(0, k - 3)], r["block_end"]
        assert r["block_start"] == first
        assert r["masons"] == len({m for m, d in work if first <= d <= last})
        assert r["built"] == sum(first <= d <= last for d, _ in built)
        assert r["sqme_built"] == pytest.approx(sum(area for d, area in built if first <= d <= last))
        assert (r["prev_masons"], r["prev_built"], r["prev_end"]) == (
            (country[k - 4]["masons"], country[k - 4]["built"], country[k - 4]["block_end"]) if k >= 7 else (None, None, None))


def places_key(unit):
    return unit.strip().lower().removesuffix("branch").strip()
