"""Contract tables in buckets: the same rows, joined without shuffling contracts."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from fieldscope.plans.dossier import contract_dossier
from fieldscope.sources.buckets import bucketed_by_contract
from fieldscope.sources.tables import Tables

AS_OF = dt.date(2026, 8, 20)


def test_dossier_over_buckets(spark, sf_tiny, tmp_path):
    plain = Tables(spark, sf_tiny)
    t = bucketed_by_contract(plain, str(tmp_path))
    got = {r["contract_id"]: r for r in contract_dossier(t, AS_OF).collect()}

    contracts = {r["id"]: r for r in plain.contracts.collect() if r["_fivetran_deleted"] is False}
    plans = {r["id"]: r["opportunity_c"] for r in plain.payment_plans.collect() if r["_fivetran_deleted"] is False and not r["is_deleted"]}
    paid = defaultdict(list)
    for r in plain.instalments.collect():
        live = r["_fivetran_deleted"] is False and not r["is_deleted"] and r["status_c"] != "Refunded"
        if live and r["date_paid_c"] and r["date_paid_c"] <= AS_OF and r["installment_amount_c"] is not None:
            paid[plans.get(r["payment_c"])].append((r["date_paid_c"], r["installment_amount_c"]))
    assert got.keys() == contracts.keys() and paid.keys() & got.keys()
    for key, r in got.items():
        assert abs(r["paid"] - sum(amount for _, amount in paid[key])) < 1e-3
        assert (r["payment_days"], r["last_paid"]) == (len({d for d, _ in paid[key]}), max((d for d, _ in paid[key]), default=None))


def test_joins_by_contract_shuffle_nothing(spark, sf_tiny, tmp_path):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        def shuffles(t):
            checks = t.qa_checks.groupBy("opportunity_name_c").count()
            joined = t.contracts.select("id", "name").join(checks, F.col("id") == F.col("opportunity_name_c")).join(
                t.payment_plans.select("opportunity_c"), F.col("id") == F.col("opportunity_c"))
            return joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

        plain = Tables(spark, sf_tiny)
        assert (shuffles(plain), shuffles(bucketed_by_contract(plain, str(tmp_path)))) == (3, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
