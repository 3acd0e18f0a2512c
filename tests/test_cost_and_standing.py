"""Cost to serve and officer standing, recomputed from the tables that they sum up."""

import datetime as dt
from collections import defaultdict

import pytest

from fieldscope.plans import finance, officers
from fieldscope.sources.tables import Tables

AS_OF = dt.date(2026, 10, 15)


@pytest.fixture(scope="module")
def t(spark, sf_tiny):
    return Tables(spark, sf_tiny)


@pytest.fixture(scope="module")
def closed(t):
    """Months with closed books, in order."""
    return sorted((r for r in finance.country_financials(t, AS_OF).collect() if r["books_closed"] == 1), key=lambda r: r["month"])


def close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) <= 1e-6 * max(1, abs(b)))


def test_cost_to_serve_against_the_budget_sheet(t, closed):
    budget = defaultdict(float)
    for r in t.budget_sheet.collect():
        for k, value in enumerate(r["by_month"] or ()):
            budget[r["country"], dt.date(r["year"], k + 1, 1), r["metric"]] += value or 0
    got = {(r["country"], r["month"]): r for r in finance.cost_to_serve_vs_budget(t, AS_OF).collect()}
    assert closed and got.keys() == {(r["country"], r["month"]) for r in closed}
    for r in closed:
        planned = lambda metric: budget[r["country"], r["month"], metric]
        burn = planned("revenue") - planned("cogs") - planned("district_expense") - planned("country_expense")
        want = abs(burn / planned("sqme")) if planned("sqme") else None
        row = got[r["country"], r["month"]]
        assert close(row["budget_local"], want) and close(row["cts_local"], r["cts_country"] and abs(r["cts_country"]))
        assert close(row["budget_usd"], want / r["rate_per_usd"] if want is not None and r["rate_per_usd"] else None)


def test_cost_to_serve_of_the_year_so_far(t, closed):
    spent, built, want = defaultdict(float), defaultdict(float), {}
    for r in closed:
        if r["rate_per_usd"] and r["sqme_built"]:
            year = r["country"], r["month"].year
            spent[year] += r["burn_country"] / r["rate_per_usd"]
            built[year] += r["sqme_built"]
            want[r["country"], r["month"]] = abs(spent[year]) / built[year]
    got = {(r["country"], r["month"]): r["ytd_cts_usd"] for r in finance.cost_to_serve_ytd(t, AS_OF).collect()}
    assert want and got.keys() == want.keys() and all(close(got[key], want[key]) for key in want)


def test_standing_by_the_last_whole_month(t):
    last, scores, homes = dt.date(2026, 9, 1), defaultdict(dict), {}
    for r in officers.cso_performance_territory(t, AS_OF).collect():
        both = r["pct_sales_productivity"], r["pct_coll_productivity"]
        if dt.date(2026, 5, 1) <= r["month"] <= last:
            scores[r["cso_id"]][r["month"]] = None if None in both else sum(both) / 2
        if r["month"] == last:
            homes[r["cso_id"]] = r["home_territory"]
    got = {r["cso_id"]: r for r in officers.cso_standing(t, AS_OF).collect()}
    assert homes and got.keys() == homes.keys()
    for officer, r in got.items():
        own = scores[officer]
        score = own[last]
        assert r["months_at_target"] == sum(s is not None and s >= 1 for s in own.values())
        assert [(x["month"], x["score"]) for x in r["last_five"]] == sorted(own.items())
        bands = [name for name, cut in officers.STANDING_BANDS if score is not None and score >= cut]
        assert r["standing"] == (bands[0] if bands else "no target")
        rivals = [scores[o][last] for o, home in homes.items() if home == homes[officer] and scores[o][last] is not None]
        if score is not None:  # equal scores go by officer id
            assert sum(s > score for s in rivals) < r["rank_in_territory"] <= sum(s >= score for s in rivals)
