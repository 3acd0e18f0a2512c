"""Task closure, customer search, late entries and waiting times against plain walks over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from fieldscope import jobs
from fieldscope.operators.cash import cash_lines
from fieldscope.operators.quality import qa_officer_check, with_stage
from fieldscope.operators.timesheets import timesheet_events
from fieldscope.plans import capacity, customers, evaluations, hindsight, nightly, reviews
from fieldscope.sources.tables import Tables, live_qa_checks

AS_OF = dt.date(2026, 10, 15)


def same_rows(left, right):
    return rows_equal([tuple(r) for r in left.collect()], [tuple(r) for r in right.select(left.columns).collect()])[0]


@pytest.fixture(scope="module")
def t(spark, sf_tiny):
    return Tables(spark, sf_tiny)


def test_each_check_closes_the_task_that_waited_longest(t):
    # Twelve contracts share all tasks and checks, so that queues form.
    shared = lambda column: F.when(F.col(column).isNotNull(), F.pmod(F.xxhash64(column), F.lit(12)).cast("string"))
    mixed = t.with_tables(qa_tasks=t.table("qa_tasks").withColumn("opportunity_c", shared("opportunity_c")),
                          qa_checks=t.qa_checks.withColumn("opportunity_name_c", shared("opportunity_name_c")))
    tasks = [r for r in mixed.table("qa_tasks").collect()
             if r["_fivetran_deleted"] is False and not r["is_deleted"] and r["opportunity_c"] and r["evaluation_type_c"]]
    checks = with_stage(live_qa_checks(mixed).filter(qa_officer_check() & (F.col("date_c") <= F.lit(AS_OF))), mixed).collect()
    closed = {}
    for c in sorted(checks, key=lambda r: (r["date_c"], r["created_date"], r["id"])):
        waiting = [r for r in tasks if (r["opportunity_c"], r["evaluation_type_c"]) == (c["opportunity_name_c"], c["stage_name"])
                   and r["id"] not in closed and r["created_date"].date() <= c["date_c"]]
        if waiting:
            closed[min(waiting, key=lambda r: (r["created_date"], r["id"]))["id"]] = c
    want = {}
    for r in tasks:
        c = closed.get(r["id"])
        end = c["date_c"] if c else AS_OF
        want[r["id"]] = (c and c["id"], c and c["decision_c"], c and (c["date_c"] - r["created_date"].date()).days,
                         r["due_date_c"] and max((end - r["due_date_c"]).days, 0))
    got = {r["task_id"]: tuple(r)[4:] for r in evaluations.qa_task_closure(mixed, AS_OF).collect()}
    assert got == want and len(closed) > 20


def test_search_finds_what_scanning_finds(spark, t, tmp_path):
    odd = spark.createDataFrame([("made-up 1", "  JOSÉ  d'Ávila", "+250 (078) 11-22", None, None), ("made-up 2", None, None, "07811 22", "Jo Seda"),
                                 ("made-up 3", "", "12", "٣", None)], t.table("customers").schema)
    people = t.table("customers").unionByName(odd)
    customers.store_search_table(t.with_tables(customers=people), str(tmp_path))
    terms = ["jose", "JO-SÉ", "781122", "sed", "MBE", "nyá ko", "07 82", "ab", "é", "", "no such name"]
    want = set()
    for r in people.collect():
        for term in terms:
            form = customers.compared_form(term)
            has = lambda *columns: any(form in (customers.compared_form(r[c]) or "") for c in columns)
            hits = (has("customer_name"), has("customer_phone", "customer_mobile_phone"), has("customer_sales_officer_name"))
            if len(form) >= 3 and any(hits):
                want.add((term, r["opportunity_id"], *hits))
    got = customers.find_customers(spark, str(tmp_path), terms).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {("jose", "made-up 1"), ("JO-SÉ", "made-up 2"), ("781122", "made-up 1"), ("781122", "made-up 2")} <= {w[:2] for w in want}
    assert customers.find_customers(spark, str(tmp_path), ["x"]).count() == 0


def test_months_as_known_later(t):
    synced = {r["id"]: r["_fivetran_synced"].date() for r in t.instalments.collect()}
    entered = {r["id"]: r["_fivetran_synced"].date() for r in t.timesheets.collect()}
    facts = [(r["country"], r["date_paid"].replace(day=1), synced[r["instalment_id"]], "cash", None, r["amount"]) for r in cash_lines(t, AS_OF).collect()]
    facts += [(r["country"], r["event_date"].replace(day=1), entered[r["line_id"]], "pay", r["mason_id"], r["amount"])
              for r in timesheet_events(t).collect() if r["kind"] == "pay" and r["event_date"] <= AS_OF]
    by_month = defaultdict(list)
    for country, month, *fact in facts:
        by_month[country, month].append(fact)
    want = {}
    for (country, month), own in by_month.items():
        ends, day = [AS_OF], month
        while (day := (day + dt.timedelta(days=32)).replace(day=1)) <= AS_OF:
            ends.append(day - dt.timedelta(days=1))
        for end in ends:
            known = [f for f in own if f[0] <= end]
            want[country, month, end] = (round(sum(f[3] for f in known if f[1] == "cash"), 2), round(sum(f[3] for f in known if f[1] == "pay"), 2),
                                         len({f[2] for f in known if f[1] == "pay"}))
    got = {tuple(r)[:3]: (round(r["cash"], 2), round(r["pay"], 2), r["masons_paid"]) for r in hindsight.month_restatements(t, AS_OF).collect()}
    assert got == want


def test_share_waiting(spark, sf_tiny, t):
    steps = defaultdict(dict)
    for r in jobs.journey_events(spark, sf_tiny).collect():
        steps[r["contract_id"]][r["step"]] = r["step_date"]
    place = {r["id"]: r["country_c"] for r in t.locations.collect()}
    classes = {r["id"]: r["product_class"] for r in jobs.classify_products(spark, sf_tiny).collect()}
    groups = defaultdict(list)
    for r in t.contracts.select("id", "umudugudu_c").collect():
        s = steps.get(r["id"], {})
        if "paid_enough" in s:
            end = s.get("completed") or s.get("lost") or AS_OF
            groups[place.get(r["umudugudu_c"]), classes[r["id"]]].append((max((end - s["paid_enough"]).days, 0), "completed" in s))
    want = {}
    for group, ends in groups.items():
        share = 1.0
        for day in sorted({d for d, done in ends if done}):
            risk, done = sum(d >= day for d, _ in ends), sum(x == (day, True) for x in ends)
            share *= 1 - done / risk
            want[*group, day] = (risk, done, pytest.approx(share))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in hindsight.waiting_time_curves(t, AS_OF).collect()} == want


def test_changed_months_are_replaced_and_no_others(spark, t, tmp_path):
    first = nightly.refresh_changed_months(t, str(tmp_path), dt.date(2026, 10, 1), AS_OF)
    assert same_rows(first.drop("refreshed"), capacity.territory_capacity_monthly(t, AS_OF))
    marked = {r["month"] for r in first.filter("refreshed").collect()}
    assert marked and marked < {r["month"] for r in first.collect()}
    # Pay of an old month that arrives now touches that month alone.
    line = t.timesheets.filter("country = 'Rwanda' AND territory IS NOT NULL AND mason_id IS NOT NULL AND NOT fivetran_deleted").limit(1)
    late = line.withColumns({"id": F.lit("late"), "mason_id": F.lit("a new mason"), "end_date": F.lit(dt.date(2026, 2, 3)), "is_deleted": F.lit(False),
                             "_fivetran_synced": F.lit(dt.datetime(2026, 10, 14, 12))})
    changed = t.with_tables(timesheets=t.timesheets.unionByName(late))
    second = nightly.refresh_changed_months(changed, str(tmp_path), dt.date(2026, 10, 14), AS_OF)
    assert dt.date(2026, 2, 1) in {r["month"] for r in second.filter("refreshed").collect()}
    assert same_rows(second.drop("refreshed"), capacity.territory_capacity_monthly(changed, AS_OF))
    third = nightly.refresh_changed_months(changed, str(tmp_path), dt.date(2026, 10, 16), AS_OF)
    assert third.filter("refreshed").count() == 0 and same_rows(third, second.withColumn("refreshed", F.lit(False)))


def edits(a, b):
    row = range(len(b) + 1)
    for k, x in enumerate(a, 1):
        new = [k]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggested_units(spark, sf_tiny, t):
    plain = lambda name: name.lower().strip().removesuffix(" branch")
    units = defaultdict(set)
    for r in jobs.hierarchy_bridge(spark, sf_tiny).collect():
        units[r["country"]].add(r["unit"])
    held = defaultdict(lambda: [0, 0.0, set()])
    for r in jobs.contract_master(spark, sf_tiny).collect():
        if r["location_country"] in units:
            own = held[r["location_country"], r["location_territory"] if r["location_country"] == "Rwanda" else r["branch"]]
            own[0] += 1
            own[1] += r["total_amount"] or 0.0
    for r in timesheet_events(t).collect():
        held[r["country"], r["unit"]][2].add(r["line_id"])
    want = {}
    for (country, name), (n, value, lines) in held.items():
        if name not in units[country]:
            best = min((edits(plain(u), plain(name)), u) for u in units[country]) if name is not None else (None, None)
            want[country, name] = (n, pytest.approx(value), len(lines), best[1], best[0])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in reviews.unit_name_suggestions(t).collect()} == want and want
