"""Cash instalments placed in their country and unit."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.products import contract_product_class
from ..sources.tables import Tables, is_false, live_contracts, live_instalments, live_plans, not_true
from .contracts import without_contractors
from .places import with_place


def cash_contracts(t: Tables) -> DataFrame:
    """Contracts that cash can be booked against: live, not Contractor, not House, placed in a country."""
    c = without_contractors(live_contracts(t), t)
    c = c.filter(contract_product_class() != "House")
    c = with_place(c, t, "umudugudu_c", "inner").filter(F.col("place_country").isin(*rules.COUNTRIES))
    return c.select(
        F.col("id").alias("contract_id"),
        F.col("place_country").alias("country"),
        F.col("place_unit").alias("unit"),
        F.col("signed_by_employee_c").alias("cso_id"),
    )


def valid_instalments(instalments: DataFrame, as_of: _dt.date | None) -> DataFrame:
    df = instalments.filter(
        (F.col("_fivetran_deleted") == F.lit(False))
        & ~F.coalesce(F.col("is_deleted"), F.lit(False))
        & ~F.coalesce(F.col("status_c") == "Refunded", F.lit(False))
        & F.col("date_paid_c").isNotNull()
    )
    if as_of is not None:
        df = df.filter(F.col("date_paid_c") <= F.lit(as_of))
    return df


def place_instalments(instalments: DataFrame, t: Tables, with_unplaced: bool = False) -> DataFrame:
    """Join instalments through their plan to a cash contract; rows with no unit drop unless ``with_unplaced``."""
    plans = live_plans(t).select(F.col("id").alias("plan_id"), F.col("opportunity_c").alias("plan_contract"))
    df = instalments.join(plans, F.col("payment_c") == F.col("plan_id"), "inner")
    df = df.join(cash_contracts(t), F.col("plan_contract") == F.col("contract_id"), "inner")
    return df if with_unplaced else df.filter(F.col("unit").isNotNull())


def cash_lines(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF, with_unplaced: bool = False) -> DataFrame:
    """Each valid cash instalment with its contract, country, unit, day and amount."""
    df = place_instalments(valid_instalments(t.instalments, as_of), t, with_unplaced)
    return df.select(
        F.col("id").alias("instalment_id"),
        "contract_id",
        "country",
        "unit",
        F.col("date_paid_c").alias("date_paid"),
        F.coalesce(F.col("installment_amount_c"), F.lit(0.0)).alias("amount"),
    )


def audited_instalments(t: Tables) -> DataFrame:
    """Every live instalment with its contract and ``verdict``.

    ``no plan`` and ``no contract`` are orphans, ``double`` repeats the counted instalment ``repeats`` (same plan, day
    and amount, smaller id), ``counted`` is the clean ledger, ``left out`` the rest (refunds and deleted contracts).
    """
    plans = t.payment_plans.select(
        F.col("id").alias("_plan"), F.col("opportunity_c").alias("contract_id"),
        (is_false("_fivetran_deleted") & not_true("is_deleted")).alias("_live_plan"))
    contracts = t.contracts.select(F.col("id").alias("_contract"), is_false("_fivetran_deleted").alias("_live_contract"))
    lines = live_instalments(t).select("id", "payment_c", "date_paid_c", F.col("installment_amount_c").alias("amount"), "status_c")
    # Instalments without a plan would all meet in one task of the join.
    placed = lines.filter(F.col("payment_c").isNotNull()).join(plans, F.col("payment_c") == F.col("_plan"), "left").join(
        contracts, F.col("contract_id") == F.col("_contract"), "left")
    counts = (F.col("_live_plan") & F.col("_live_contract") & (F.coalesce("status_c", F.lit("")) != "Refunded")
              & F.col("date_paid_c").isNotNull() & F.col("amount").isNotNull())
    placed = placed.withColumn("_counts", F.coalesce(counts, F.lit(False)))
    first = F.min("id").over(Window.partitionBy("payment_c", "date_paid_c", "amount", "_counts"))
    verdict = (
        F.when(F.col("_plan").isNull(), "no plan").when(F.col("_contract").isNull(), "no contract")
        .when(~F.col("_counts"), "left out").when(F.col("_first") < F.col("id"), "double").otherwise("counted")
    )
    columns = ["id", "payment_c", "contract_id", "date_paid_c", "amount", "verdict", "repeats"]
    judged = placed.withColumn("_first", first).withColumn("verdict", verdict).withColumn(
        "repeats", F.when(F.col("verdict") == "double", F.col("_first"))).select(*columns)
    none = F.lit(None).cast("string")
    return judged.unionByName(lines.filter(F.col("payment_c").isNull()).withColumns(
        {"contract_id": none, "verdict": F.lit("no plan"), "repeats": none}).select(*columns))


def cash_ledger_audit(t: Tables, audited: DataFrame) -> DataFrame:
    """Each contract's recorded cash beside the sum of its clean ledger, with its double entries."""
    counted, double = F.col("verdict") == "counted", F.col("verdict") == "double"
    total = lambda which: F.sum(F.when(which, F.col("amount")).otherwise(0.0))
    ledger = audited.filter(counted | double).groupBy("contract_id").agg(
        total(counted).alias("ledger_paid"), F.count_if(double).alias("double_entries"), total(double).alias("double_amount"),
        F.max(F.when(counted, F.col("date_paid_c"))).alias("last_paid"), F.lit(True).alias("_has"))
    recorded = live_contracts(t).select(F.col("id").alias("contract_id"), F.coalesce("total_cash_paid_c", F.lit(0.0)).alias("recorded_paid"))
    df = recorded.join(ledger, "contract_id", "left").filter(F.col("_has") | (F.col("recorded_paid") != 0)).fillna(
        0, subset=["ledger_paid", "double_entries", "double_amount"])
    return df.select("contract_id", "recorded_paid", "ledger_paid", "double_entries", "double_amount",
                     (F.col("recorded_paid") - F.col("ledger_paid")).alias("difference"), "last_paid")
