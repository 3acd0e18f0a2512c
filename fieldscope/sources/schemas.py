"""Declared schemas of the twelve replicated input tables.

Reading with a declared schema keeps types stable whatever the files hold and
lets Parquet skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, B, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.BooleanType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CONTRACTS = _schema(
    ("id", S), ("name", S), ("record_type_id", S), ("country_c", S), ("umudugudu_c", S),
    ("signed_by_employee_c", S), ("franchisee_mason_building_the_asset_c", S), ("stage_name", S),
    ("type_c", S), ("phase_c", S), ("product_interest_c", S), ("new_product_interest_c", S),
    ("pre_house_assessment_result_c", S), ("compaction_evaluation_results_c", S),
    ("screed_evaluation_results_c", S), ("prior_paint_varnish_evaluation_result_c", S),
    ("final_floor_evaluation_result_c", S), ("total_square_meters_c", D), ("total_payment_amount_c", D),
    ("total_cash_paid_c", D), ("x_50_cso_commission_rw_c", D), ("x_100_cso_commission_rw_c", D),
    ("customer_signed_date_c", DT), ("dp_date_c", DT), ("date_50_of_total_payment_is_made_c", DT),
    ("seventyfive_payment_made_c", DT), ("date_100_of_total_payment_is_made_c", DT),
    ("last_payment_date_c", DT), ("close_date", DT), ("date_materials_confirmed_c", DT),
    ("actual_construction_start_date_c", DT), ("insecticide_movement_date_c", DT),
    ("anti_termite_movement_date_c", DT), ("varnish_movement_date_c", DT),
    ("plaster_paint_movement_date_c", DT), ("date_associated_project_completed_c", DT),
    ("pre_house_evaluation_date_c", DT), ("compaction_evaluation_date_c", DT),
    ("max_screed_evaluation_date_c", DT), ("final_evaluation_date_c", DT),
    ("associated_project_status_c", S), ("build_on_time_c", L), ("materials_available_c", B),
    ("created_date", TS), ("_fivetran_deleted", B), ("_fivetran_synced", TS),
)

PAYMENT_PLANS = _schema(
    ("id", S), ("opportunity_c", S), ("name", S), ("created_date", TS), ("_fivetran_deleted", B), ("is_deleted", B),
)

INSTALMENTS = _schema(
    ("id", S), ("payment_c", S), ("status_c", S), ("date_paid_c", DT), ("installment_amount_c", D),
    ("payment_method_c", S), ("_fivetran_deleted", B), ("is_deleted", B), ("_fivetran_synced", TS),
)

QA_CHECKS = _schema(
    ("id", S), ("opportunity_name_c", S), ("record_type_id", S), ("type_c", S), ("evaluator_c", S),
    ("decision_c", S), ("date_c", DT), ("created_date", TS), ("_fivetran_deleted", B), ("is_deleted", B),
)

TIMESHEETS = _schema(
    ("id", S), ("mason_id", S), ("mason", S), ("opportunity_id", S), ("location_id", S), ("country", S),
    ("district", S), ("territory", S), ("status", S), ("start_date", DT), ("end_date", DT),
    ("amount_of_payment", D), ("sqm", D), ("is_deleted", B), ("fivetran_deleted", B), ("_fivetran_synced", TS),
)

STAFF = _schema(
    ("id", S), ("name", S), ("phone", S), ("mobile_phone", S), ("country_c", S), ("employee_status_c", S),
    ("staff_position_c", S), ("work_location_c", S), ("employee_s_supervisor_c", S), ("hire_date_c", DT),
    ("is_deleted", B), ("_fivetran_synced", TS),
)

LOCATIONS = _schema(
    ("id", S), ("name", S), ("sector_c", S), ("country_c", S), ("district_c", S), ("branch_c", S),
    ("territory_c", S), ("location_type_c", S),
)

RECORD_TYPES = _schema(("id", S), ("name", S), ("sobject_type", S))

TERRITORY_TARGETS = _schema(
    ("territory", S), ("district", S), ("manager", S), ("region", S), ("month", DT), ("n_territories", L),
    ("sqme_target", D), ("build_target", D), ("min_productive_masons", D), ("min_build_productivity", D),
)

BRANCH_TARGETS = _schema(
    ("country", S), ("branch", S), ("target_date", DT), ("monthly_builds_target", D), ("monthly_sqme_target", D),
)

PL_LINES = _schema(
    ("country", S), ("branch", S), ("pl_group", S), ("account", S), ("month_start", DT), ("amount_local", D),
)

BUDGET_SHEET = _schema(
    ("country", S), ("branch", S), ("metric", S), ("year", L), ("by_month", T.ArrayType(D, True)),
)

# Input tables by name, in load order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "contracts": CONTRACTS,
    "payment_plans": PAYMENT_PLANS,
    "instalments": INSTALMENTS,
    "qa_checks": QA_CHECKS,
    "timesheets": TIMESHEETS,
    "staff": STAFF,
    "locations": LOCATIONS,
    "record_types": RECORD_TYPES,
    "territory_targets": TERRITORY_TARGETS,
    "branch_targets": BRANCH_TARGETS,
    "pl_lines": PL_LINES,
    "budget_sheet": BUDGET_SHEET,
}

QA_TASKS = _schema(
    ("id", S), ("opportunity_c", S), ("evaluation_type_c", S), ("status", S), ("assigned_to_c", S), ("due_date_c", DT),
    ("created_date", TS), ("_fivetran_deleted", B), ("is_deleted", B),
)

CUSTOMERS = _schema(
    ("opportunity_id", S), ("customer_name", S), ("customer_phone", S), ("customer_mobile_phone", S), ("customer_sales_officer_name", S),
)

# Tables that single jobs read besides; the nightly load leaves them out.
MORE_SCHEMAS: dict[str, T.StructType] = {"qa_tasks": QA_TASKS, "customers": CUSTOMERS}

# Tables whose first column is an id that must identify one row.
KEYED_TABLES = ("contracts", "payment_plans", "instalments", "qa_checks", "timesheets", "staff", "locations", "record_types")

# Soft-delete flags a replicated table may carry.
DELETE_FLAGS = ("_fivetran_deleted", "fivetran_deleted", "is_deleted")

# Tables that keep the same rows at every data size (safe to broadcast).
FIXED_SIZE_TABLES = ("locations", "record_types", "territory_targets", "branch_targets", "pl_lines", "budget_sheet")
