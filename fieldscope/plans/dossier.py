"""One row per contract with what the other tables know of it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.products import contract_product_class
from ..operators.places import with_place
from ..operators.quality import qa_first_pass
from ..sources.tables import Tables, live_contracts
from .journey import counted_payments, gate_crossing_date


def contract_dossier(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Each live contract with its place, payment gate, payments up to ``as_of`` and first quality checks.

    Everything meets by contract id, so over tables in buckets by contract only instalments, which know just their
    payment plan, are shuffled.
    """
    contracts = with_place(live_contracts(t), t, "umudugudu_c").select(
        F.col("id").alias("contract_id"), F.col("place_country").alias("country"), F.col("place_unit").alias("unit"),
        contract_product_class().alias("product_class"), "stage_name", F.col("customer_signed_date_c").alias("signed_date"),
        F.col("date_associated_project_completed_c").alias("completed_date"), F.col("total_payment_amount_c").alias("price"))
    gate = gate_crossing_date(t).groupBy("contract_id").agg(F.min("gate_date").alias("gate_date"))
    paid = counted_payments(t).filter(F.col("day") <= F.lit(as_of)).groupBy("contract_id").agg(
        F.sum("paid").alias("paid"), F.count("*").alias("payment_days"), F.max("day").alias("last_paid"))
    checks = qa_first_pass(t).withColumnRenamed("passed", "first_checks_passed").drop("stages")
    dossier = contracts.join(gate, "contract_id", "left").join(paid, "contract_id", "left").join(checks, "contract_id", "left")
    return dossier.fillna(0, subset=["paid", "payment_days"]).withColumn("owed", F.greatest(F.col("price") - F.col("paid"), F.lit(0.0)))
