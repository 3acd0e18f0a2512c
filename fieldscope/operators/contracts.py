"""Contract populations, the flat contract table and dated contract events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.columns import null_if_before, spread_nulls
from ..functions.products import contract_product_class, product_text, scored_area
from ..sources.tables import Tables, live_contracts
from .places import with_place


def live_stage() -> Column:
    """Stage is set and is not lost or a pre-sale survey."""
    return F.col("stage_name").isNotNull() & ~F.col("stage_name").isin(*rules.DEAD_STAGES)


def without_contractors(df: DataFrame, t: Tables, key: str = "record_type_id") -> DataFrame:
    """Drop contracts whose record type is Contractor; a missing type is kept.

    Record types are a fixed-size table, so the anti-join is broadcast.
    """
    contractor = t.record_types.filter(F.col("name") == rules.CONTRACTOR_TYPE).select(F.col("id").alias("_ct_id"))
    return df.join(F.broadcast(contractor), df[key] == F.col("_ct_id"), "left_anti")


def master_population(t: Tables) -> DataFrame:
    """Live, not lost, signed from the horizon start on (or unsigned)."""
    signed = F.col("customer_signed_date_c")
    return live_contracts(t).filter(
        live_stage() & (signed.isNull() | (signed >= F.lit(rules.HORIZON_START)))
    )


def collected_date(klass: Column | str = "product_class") -> Column:
    """Date the contract crossed its payment gate.

    Floors count from the 50% date, else the 100% date; other classes from the
    100% date.  A gate date before signing does not count.
    """
    k = F.col(klass) if isinstance(klass, str) else klass
    gate = F.when(
        k == "Floor",
        F.coalesce(F.col("date_50_of_total_payment_is_made_c"), F.col("date_100_of_total_payment_is_made_c")),
    ).otherwise(F.col("date_100_of_total_payment_is_made_c"))
    return null_if_before(gate, "customer_signed_date_c")


def contract_master(t: Tables) -> DataFrame:
    """The flat contract table: place, product class, equivalent area, people and milestones."""
    df = with_place(master_population(t), t, "umudugudu_c")
    masons = t.staff.select(F.col("id").alias("_mason_id"), F.col("name").alias("mason_name"))
    df = df.join(masons, spread_nulls("franchisee_mason_building_the_asset_c", "id") == F.col("_mason_id"), "left")
    klass = contract_product_class()
    return df.select(
        F.col("id").alias("opportunity_id"),
        F.col("umudugudu_c").alias("location_id"),
        F.col("place_country").alias("location_country"),
        F.col("place_district").alias("location_district"),
        F.col("place_territory").alias("location_territory"),
        F.col("place_branch").alias("branch"),
        F.col("phase_c").alias("opportunity_phase"),
        F.col("stage_name").alias("opportunity_stage"),
        F.col("associated_project_status_c").alias("associated_project_status"),
        klass.alias("product_class"),
        F.col("signed_by_employee_c").alias("cso_id"),
        F.col("franchisee_mason_building_the_asset_c").alias("mason_id"),
        F.col("mason_name"),
        (F.coalesce(F.col("total_square_meters_c"), F.lit(0.0))
         * F.when(klass == "Floor", F.lit(rules.FLOOR_WEIGHT)).otherwise(F.lit(rules.OTHER_WEIGHT))).alias("adjusted_square_meters"),
        F.col("total_payment_amount_c").alias("total_amount"),
        F.col("build_on_time_c").alias("build_on_time"),
        F.col("customer_signed_date_c").alias("customer_signed_date"),
        F.col("date_50_of_total_payment_is_made_c").alias("date_50pct_paid"),
        F.col("date_100_of_total_payment_is_made_c").alias("date_100pct_paid"),
        F.col("date_associated_project_completed_c").alias("completed_date"),
    )


def completed_population(t: Tables) -> DataFrame:
    """Completed, live, non-contractor contracts placed in one of the three countries."""
    df = live_contracts(t).filter(F.col("date_associated_project_completed_c").isNotNull() & live_stage())
    df = without_contractors(df, t)
    df = with_place(df, t, "umudugudu_c")
    return df.filter(F.col("place_country").isin(*rules.COUNTRIES)).withColumn("product_class", contract_product_class())


def job_frame(t: Tables) -> DataFrame:
    """Contract-level facts behind the event log: the master population without contractors.

    Columns: contract id, country, unit, class, phase, scored area, people, and
    the sold, collected, buildable and built dates.
    """
    df = without_contractors(master_population(t), t)
    df = with_place(df, t, "umudugudu_c")
    df = df.withColumn("product_class", contract_product_class())
    collected = collected_date("product_class")
    return df.select(
        F.col("id").alias("contract_id"),
        F.col("place_country").alias("country"),
        F.col("place_unit").alias("unit"),
        F.col("product_class"),
        F.col("phase_c").alias("phase"),
        scored_area("total_square_meters_c", "product_class").alias("scored_sqme"),
        F.col("signed_by_employee_c").alias("cso_id"),
        F.col("franchisee_mason_building_the_asset_c").alias("mason_id"),
        F.col("customer_signed_date_c").alias("sold_date"),
        collected.alias("collected_date"),
        F.coalesce(collected, F.col("customer_signed_date_c")).alias("buildable_date"),
        F.col("date_associated_project_completed_c").alias("built_date"),
        F.col("associated_project_status_c").alias("project_status"),
        F.col("total_payment_amount_c").alias("amount"),
        F.col("build_on_time_c").alias("build_on_time"),
    )


def events_from_jobs(jobs: DataFrame, as_of: _dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot each job into dated ``sold``, ``collected`` and ``built`` facts, one scan, no union."""
    facts = F.array(
        F.struct(F.lit("sold").alias("kind"), F.col("sold_date").alias("event_date"), F.col("cso_id").alias("person_id")),
        F.struct(F.lit("collected").alias("kind"), F.col("collected_date").alias("event_date"), F.col("cso_id").alias("person_id")),
        F.struct(F.lit("built").alias("kind"), F.col("built_date").alias("event_date"), F.col("mason_id").alias("person_id")),
    )
    base = ["contract_id", "country", "unit", "product_class", "phase", "scored_sqme", *keep]
    out = jobs.select(*base, F.inline(facts))
    return out.filter(F.col("event_date").isNotNull() & (F.col("event_date") <= F.lit(as_of)))


def contract_events(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Dated facts per contract: sold and collected (sales officer) and built (mason)."""
    ev = events_from_jobs(job_frame(t), as_of)
    return ev.select("contract_id", "kind", "event_date", "person_id", "country", "unit", "product_class", "phase", "scored_sqme")


def classify_products(t: Tables) -> DataFrame:
    """Product class of every contract row, from its old-then-new product text."""
    text = product_text()
    return t.contracts.select("id", text.alias("product_text"), contract_product_class().alias("product_class"))
