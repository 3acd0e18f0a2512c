"""Rosters and officer reports on a few made-up rows with known answers."""

import datetime as dt

import pytest

from fieldscope import rules
from fieldscope.operators import quality, targets
from fieldscope.plans import officers, reviews, rosters
from fieldscope.sources import schemas
from fieldscope.sources.tables import Tables

AS_OF = dt.date(2026, 10, 15)
SEP = lambda day: dt.date(2026, 9, day)
LIVE = {"_fivetran_deleted": False}

PLACES = [
    {"id": "sector", "name": "sector", "country_c": "Rwanda", "territory_c": "North"},
    {"id": "village", "name": "village", "sector_c": "sector", "country_c": "Rwanda", "district_c": "Hills", "location_type_c": "Village"},
]
TARGETS = [{"territory": "North", "district": "Hills", "manager": "Made Up", "region": rules.EAST_REGION, "month": SEP(1),
            "n_territories": 1, "sqme_target": 400.0, "build_target": 20.0, "min_productive_masons": 10.0, "min_build_productivity": 2.0}]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def made(**rows):
        frames = {}
        for name, schema in (schemas.TABLE_SCHEMAS | schemas.MORE_SCHEMAS).items():
            columns = schema.fieldNames()
            frames[name] = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows.get(name, ())], schema)
        return Tables(spark, str(tmp_path_factory.mktemp("none"))).with_tables(**frames)
    return made


def contract(key, **fields):
    return {"id": key, "new_product_interest_c": "Floor_50", "total_square_meters_c": 20.0, "total_payment_amount_c": 100.0,
            "stage_name": "Closed Won", "phase_c": "1", "umudugudu_c": "village", "customer_signed_date_c": SEP(1), **LIVE, **fields}


def line(key, mason, start, end, pay, status="Approved", **fields):
    return {"id": key, "mason_id": mason, "mason": f"Name {mason}", "country": "Rwanda", "territory": " North ", "status": status,
            "start_date": start, "end_date": end, "amount_of_payment": pay, "is_deleted": False, "fivetran_deleted": False, **fields}


@pytest.fixture(scope="module")
def masons(tables):
    at_bar = line("b", "m1", SEP(2), SEP(3), 25000.0)
    return tables(
        locations=PLACES, territory_targets=TARGETS,
        timesheets=[line("a", "m1", SEP(22), SEP(24), 30000.0), at_bar, at_bar,
                    line("c", "m1", SEP(8), SEP(9), 99999.0, "Submitted"),
                    line("d", "m1", SEP(8), SEP(9), 99999.0, fivetran_deleted=True)],
        contracts=[contract("built", franchisee_mason_building_the_asset_c="m1", date_associated_project_completed_c=SEP(16)),
                   contract("waits", franchisee_mason_building_the_asset_c="m2"),
                   contract("house", franchisee_mason_building_the_asset_c="m2", new_product_interest_c="House")])


def test_weekly_roster(masons):
    for level, name in (("territory", "North"), ("district", "Hills")):
        rows = rosters.mason_weekly_roster(masons, level, None, None, AS_OF).orderBy("week_no").collect()
        assert {(r["name"], r["mason_id"], r["mason_name"]) for r in rows} == {(name, "m1", "Name m1")}
        # The last week has two Wednesdays, and so twice the bar.
        assert [(r["week_no"], r["timesheets"], r["earnings"], r["builds_completed"], r["threshold"], r["is_productive"]) for r in rows] == [
            (1, 1, 25000.0, 0, 25000.0, True), (2, 1, 0.0, 0, 25000.0, False), (3, 0, 0.0, 1, 25000.0, False), (4, 1, 30000.0, 0, 50000.0, False)]


def test_period_roster_of_chosen_weeks(masons):
    rows = {r["mason_id"]: r for r in rosters.mason_period_roster(
        masons, "Rwanda", "district", "Hills", SEP(1), SEP(30), "13", AS_OF).collect()}
    worked, waits = rows["m1"], rows["m2"]
    assert (worked["status"], worked["timesheets"], worked["builds_completed"], worked["earnings"], worked["threshold"]) == (
        "Working", 1, 1, 25000.0, 50000.0)
    assert worked["unit"] == "North" and not worked["is_productive"] and worked["jobs_in_hand"] == 0
    assert [(w["week_start"].day, w["earnings"], w["is_selected"]) for w in worked["weeks"] if w["week_start"] >= SEP(1)] == [
        (1, 25000.0, True), (8, 0.0, False), (15, 0.0, True)]
    assert (waits["status"], waits["jobs_in_hand"], waits["sqme_in_hand"]) == ("Assigned, not started", 1, 20.0)
    # Ten masons share 400 square metres a month.
    assert abs(waits["time_needed_weeks"] - 20 / (40 / rules.WEEKS_PER_MONTH)) < 1e-9
    assert rows.keys() == {"m1", "m2"}


def test_officer_cash_by_day_week_and_month(tables):
    paid = lambda key, day, amount, **fields: {
        "id": key, "payment_c": "plan", "date_paid_c": day, "installment_amount_c": amount, **LIVE, **fields}
    t = tables(
        locations=PLACES, staff=[{"id": "o1", "name": "Made Up"}], payment_plans=[{"id": "plan", "opportunity_c": "job", **LIVE}],
        contracts=[contract("job", signed_by_employee_c="o1", date_associated_project_completed_c=SEP(9))],
        instalments=[paid("1", SEP(10), 100.0), paid("2", SEP(10), 50.0, status_c="Refunded"), paid("3", SEP(8), 30.0),
                     paid("4", SEP(2), 70.0), paid("5", SEP(11), 500.0)],
        budget_sheet=[{"country": "Rwanda", "branch": "Hills", "metric": "revenue", "year": 2026, "by_month": [0.0] * 8 + [4330.0]}])
    days = {r["day"].day: (r["cash_received"], r["revenue_completed"], r["unit"]) for r in officers.cso_cash_daily(t, as_of=AS_OF).collect()}
    assert days == {2: (70.0, 0.0, "Hills"), 8: (30.0, 0.0, "Hills"), 9: (0.0, 100.0, "Hills"), 10: (100.0, 0.0, "Hills"), 11: (500.0, 0.0, "Hills")}
    [r] = officers.cso_cash_to_date(t, SEP(10), AS_OF).collect()
    assert (r["cso_name"], r["cash_day"], r["cash_week"], r["cash_month"], r["completed_value_month"]) == ("Made Up", 100.0, 130.0, 200.0, 100.0)
    # Five officers share the district's month of 4.33 weeks.
    assert abs(r["weekly_cash_target"] - 200) < 1e-9 and abs(r["pct_week_target"] - 0.65) < 1e-9


def check(key, job, who, decision, day, kind="Quality Assurance"):
    return {"id": key, "opportunity_name_c": job, "record_type_id": "stage", "type_c": kind, "evaluator_c": who, "decision_c": decision,
            "date_c": day, "created_date": dt.datetime(2026, 9, 1), **LIVE}


@pytest.fixture(scope="module")
def visits(tables):
    lead = "Territory Lead"
    return tables(
        locations=PLACES, contracts=[contract("a"), contract("b")], staff=[{"id": "q", "name": "Officer"}, {"id": "l", "name": "Lead"}],
        record_types=[{"id": "stage", "name": "Compaction Evaluation"}],
        qa_checks=[check("1", "a", "q", "Redo", SEP(3)), check("2", "a", "q", "Pass", SEP(5)), check("3", "b", "q", "Pass", SEP(3)),
                   # Of a lead's spot checks the latest counts; one of a job that no officer saw pairs with nothing.
                   check("4", "a", "l", "Pass", SEP(4), lead), check("5", "a", "l", "Redo", SEP(6), lead),
                   check("6", "b", "l", "Redo", SEP(4), lead), check("7", "unseen", "l", "Pass", SEP(4), lead)],
        qa_tasks=[{"id": str(k), "assigned_to_c": "q", "due_date_c": day, "status": status, **LIVE}
                  for k, (day, status) in enumerate([(SEP(9), "Not Started"), (SEP(9), "Completed"), (AS_OF, "Not Started")])])


def test_spot_checks_against_first_results(visits):
    got = {(r["level"], r["lead_name"]): (r["country"], r["pairs"], r["matches"], r["match_rate"]) for r in reviews.qa_agreement(visits).collect()}
    assert got == {("lead", "Lead"): ("Rwanda", 2, 1, 0.5), ("country", None): ("Rwanda", 2, 1, 0.5)}


def test_officer_visits_and_missed_tasks(visits):
    [r] = quality.qa_officer_scorecard(visits, AS_OF).collect()
    assert (r["officer_name"], r["month"], r["visits"], r["jobs"], r["passes"], r["rework"]) == ("Officer", SEP(1), 3, 2, 2, 1)
    assert (r["tasks_due"], r["tasks_missed"]) == (2, 1)


def test_weekly_shares_of_a_month(tables):
    rows = targets.weekly_target_shares(tables(territory_targets=TARGETS)).orderBy("week_no").collect()
    assert [tuple(r) for r in rows] == [("North", SEP(1), week, 5.0, 100.0, 6.5, 130.0, 10.0) for week in (1, 2, 3, 4)]


def test_branch_officers_sell_in_one_month_and_collect_in_another(tables):
    here = {"country_c": "Uganda", "umudugudu_c": "u", "signed_by_employee_c": "o1", "customer_signed_date_c": dt.date(2026, 8, 5)}
    t = tables(
        locations=[{"id": "u", "name": "u", "country_c": "Uganda", "branch_c": "Lake", "district_c": "Shore"}],
        staff=[{"id": "o1", "name": "Made Up", "country_c": "Uganda", "employee_status_c": "Active"}],
        contracts=[contract("at three quarters", **here, seventyfive_payment_made_c=SEP(3)),
                   contract("paid before it was signed", **here, date_50_of_total_payment_is_made_c=dt.date(2026, 7, 1)),
                   contract("free", **{**here, "total_payment_amount_c": 0.0}, date_100_of_total_payment_is_made_c=SEP(3)),
                   contract("lost", **here) | {"stage_name": "Closed Lost"},
                   contract("second phase", **here) | {"phase_c": "2"}])
    got = {r["month"]: (r["contracts_sold"], r["sqme_sold"], r["contracts_collected"], r["sqme_collected"])
           for r in officers.cso_performance_branch(t, AS_OF).collect()}
    # Later phases add area but are no contracts of their own; free work counts as neither.
    assert got == {dt.date(2026, 8, 1): (2, 60.0, 0, 0.0), SEP(1): (0, 0.0, 1, 20.0)}
