"""Monthly counts of officers and builds against loops over the rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from fieldscope.functions.products import contract_product_class
from fieldscope.operators.places import with_place
from fieldscope.plans import sales
from fieldscope.sources.tables import Tables, live_contracts

AS_OF = dt.date(2026, 8, 20)


def jobs(t):
    """Live contracts that count as work, with their product class."""
    rows = with_place(live_contracts(t), t, "umudugudu_c").withColumn("k", contract_product_class()).collect()
    return [r for r in rows if r["stage_name"] not in (None, "Closed Lost", "Houses meet criteria")
            and r["k"] in ("Floor", "Plaster", "Paint")]


def test_officers_with_a_sale_or_collection(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    active = {r["id"] for r in t.staff.collect() if r["employee_status_c"] == "Active"}
    officers, parents = defaultdict(set), defaultdict(set)
    for r in jobs(t):
        officer, signed = r["signed_by_employee_c"], r["customer_signed_date_c"]
        if r["place_country"] != "Rwanda" or r["phase_c"] != "1" or officer is None:
            continue
        paid = r["date_100_of_total_payment_is_made_c"]
        if r["k"] == "Floor":
            paid = r["date_50_of_total_payment_is_made_c"] or paid
        if paid and signed and paid < signed:
            paid = None
        for month in {day.replace(day=1) for day in (signed, paid) if day}:
            if month > AS_OF:
                continue
            for level, name in (("territory", r["place_territory"]), ("district", r["place_district"]), ("country", "Rwanda")):
                if name is not None:
                    officers[level, name, month, officer in active].add(officer)
                    if level == "territory" and r["place_district"] is not None:
                        parents[level, name, month, officer in active].add(r["place_district"])
    want = {key: (len(ids), min(parents[key], default=None)) for key, ids in officers.items()}
    got = sales.cso_headcount(t, AS_OF).collect()
    assert want and len(got) == len(want)
    assert {(r["level"], r["name"], r["month"], r["current_staff"]): (r["csos"], r["parent"]) for r in got} == want
