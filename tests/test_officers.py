"""Sales-officer months: a contract counts in its sale month and its collection month, once when they coincide."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from fieldscope.functions.products import contract_product_class
from fieldscope.operators.places import with_place
from fieldscope.plans import officers
from fieldscope.sources.tables import Tables, live_contracts

AS_OF = dt.date(2026, 10, 15)


def test_territory_officer_counts_against_brute_force(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    got = {(r["cso_id"], r["month"]): r for r in officers.cso_performance_territory(t, AS_OF).collect()}
    rows = with_place(live_contracts(t), t, "umudugudu_c").withColumn("k", contract_product_class()).filter(
        (F.col("place_country") == "Rwanda") & F.col("signed_by_employee_c").isNotNull()
        & F.col("stage_name").isNotNull() & ~F.col("stage_name").isin("Closed Lost", "Houses meet criteria")
        & F.col("k").isin("Floor", "Plaster", "Paint")).collect()
    sold, coll = Counter(), Counter()
    for r in rows:
        signed = r["customer_signed_date_c"]
        gate = (r["date_50_of_total_payment_is_made_c"] or r["date_100_of_total_payment_is_made_c"]) if r["k"] == "Floor" \
            else r["date_100_of_total_payment_is_made_c"]
        if gate is not None and signed is not None and gate < signed:
            gate = None
        if r["phase_c"] == "1":
            if signed is not None and signed.replace(day=1) <= AS_OF.replace(day=1):
                sold[(r["signed_by_employee_c"], signed.replace(day=1))] += 1
            if gate is not None and gate.replace(day=1) <= AS_OF.replace(day=1):
                coll[(r["signed_by_employee_c"], gate.replace(day=1))] += 1
    for key, n in sold.items():
        assert got[key]["contracts_sold"] == n
    for key, n in coll.items():
        assert got[key]["contracts_collected"] == n
    for key, r in got.items():
        assert r["contracts_sold"] == sold.get(key, 0) and r["contracts_collected"] == coll.get(key, 0)
        assert 0 < r["tenure_ratio"] <= 1
