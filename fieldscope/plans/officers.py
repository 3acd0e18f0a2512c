"""Sales officers: monthly performance against prorated targets, daily cash, cash to date and standing.

A contract counts in its sale month and in its collection month (once when
they are the same): each contract row is exploded to its distinct activity
months, so no theta join is needed.  Targets are the home unit's, divided by
the unit's establishment of officers and prorated by tenure.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions import dates
from ..functions.columns import null_if_before, rounded_sum, safe_div, trimmed
from ..functions.products import contract_product_class, product_text
from ..operators.contracts import live_stage, without_contractors
from ..operators.places import branch_for_builds, unit_key, with_place
from ..operators.targets import branch_monthly_targets, budget_long
from ..sources.tables import Tables, live_contracts, live_instalments, live_plans
from .sales import commission_events


def _activity_months(sales_month: Column, coll_month: Column) -> Column:
    return F.array_distinct(F.filter(F.array(sales_month, coll_month), lambda m: m.isNotNull()))


def _top(df: DataFrame, keys: list[str], item: str) -> DataFrame:
    """Per keys, the item seen on most rows; ties go to the alphabetically first."""
    counted = df.filter(F.col(item).isNotNull()).groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(item))
    return counted.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk", "_n")


def _tenure(month: Column, hire: Column, as_of: _dt.date) -> tuple[Column, Column]:
    """Days in the month and days available (from hire date inside the month, to month end or today; at least 1)."""
    month_days = (F.datediff(F.last_day(month), month) + 1).cast("long")
    start = F.when(hire.isNull() | (hire <= month) | (hire > F.last_day(month)), month).otherwise(hire)
    end = F.least(F.last_day(month), F.greatest(F.lit(as_of), month))
    days = F.greatest(F.datediff(end, start) + 1, F.lit(1)).cast("long")
    return month_days, days


def _staff(t: Tables) -> DataFrame:
    sup = t.staff.select(F.col("id").alias("_sup_id"), F.col("name").alias("supervisor"))
    s = t.staff.select(
        F.col("id").alias("_sid"), F.col("name").alias("cso_name"), F.coalesce("phone", "mobile_phone").alias("cso_phone"),
        F.col("hire_date_c").alias("hire_date"), F.col("employee_status_c").alias("employee_status"),
        F.col("staff_position_c").alias("staff_position"), trimmed("work_location_c").alias("assigned_district"),
        trimmed("staff_position_c").alias("position"), F.col("employee_s_supervisor_c").alias("_sup"),
    )
    return s.join(sup, F.col("_sup") == F.col("_sup_id"), "left").drop("_sup", "_sup_id")


def _staff_flags(as_of: _dt.date) -> dict[str, Column]:
    return {
        "is_part_month": F.col("tenure_ratio") < 0.999,
        "is_new_cso": F.col("hire_date").isNotNull() & (F.col("hire_date") > F.add_months(F.col("month"), -2)),
        "is_active_staff": F.coalesce(F.col("employee_status"), F.lit("")) == "Active",
        "is_unverified_staff": F.col("employee_status").isNull() & F.col("hire_date").isNull(),
        "month_label": F.date_format("month", "MMMM yyyy"),
        "is_current_month": F.col("month") == F.lit(as_of.replace(day=1)),
    }


def cso_performance_territory(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Rwanda: per sales officer and month, jobs and SQM-E sold and collected against a prorated territory target."""
    c = with_place(live_contracts(t), t, "umudugudu_c").filter(
        (F.col("place_country") == rules.RWANDA) & F.col("signed_by_employee_c").isNotNull() & live_stage()
    ).withColumn("product", contract_product_class()).filter(F.col("product").isin("Floor", "Plaster", "Paint"))
    gate = F.when(F.col("product") == "Floor", F.coalesce("date_50_of_total_payment_is_made_c", "date_100_of_total_payment_is_made_c")) \
        .otherwise(F.col("date_100_of_total_payment_is_made_c"))
    ev = c.select(
        F.col("signed_by_employee_c").alias("cso_id"), F.col("place_territory").alias("territory"),
        F.col("place_district").alias("district"),
        F.round(F.coalesce("total_square_meters_c", F.lit(0.0)) * F.when(F.col("product") == "Floor", 1.0).otherwise(rules.OTHER_WEIGHT), 1).alias("sqme"),
        F.col("total_square_meters_c").isNull().alias("sqm_missing"),
        F.coalesce(F.col("phase_c") == "1", F.lit(False)).alias("is_phase1"),
        F.trunc("customer_signed_date_c", "month").alias("sales_month"),
        F.trunc(null_if_before(gate, "customer_signed_date_c"), "month").alias("coll_month"),
    )
    last = as_of.replace(day=1)
    act = ev.select("*", F.explode(_activity_months(F.col("sales_month"), F.col("coll_month"))).alias("month")).filter(
        F.col("month") <= F.lit(last)
    )
    sold, coll = F.col("sales_month") == F.col("month"), F.col("coll_month") == F.col("month")
    acty = act.groupBy("cso_id", "month").agg(
        F.count_if(sold & F.col("is_phase1")).alias("contracts_sold"),
        rounded_sum(F.when(sold, F.col("sqme")).otherwise(0.0), 1).alias("sqme_sold"),
        F.count_if(coll & F.col("is_phase1")).alias("contracts_collected"),
        rounded_sum(F.when(coll, F.col("sqme")).otherwise(0.0), 1).alias("sqme_collected"),
        F.count_if(sold & F.col("sqm_missing")).alias("sold_missing_sqm"),
    )
    terr = _top(act, ["cso_id", "month"], "territory")
    terr_district = act.filter(F.col("territory").isNotNull()).groupBy("cso_id", "month", "territory").agg(F.min("district").alias("district"))
    terr = terr.join(terr_district, ["cso_id", "month", "territory"], "left")
    home = _top(ev, ["cso_id"], "territory").withColumnRenamed("territory", "home_territory")
    home_d = ev.filter(F.col("territory").isNotNull()).groupBy("cso_id", F.col("territory").alias("home_territory")).agg(
        F.min("district").alias("home_district"))
    home = home.join(home_d, ["cso_id", "home_territory"], "left")
    df = acty.join(_staff(t), F.col("cso_id") == F.col("_sid"), "left").drop("_sid")
    df = df.join(terr, ["cso_id", "month"], "left").join(home, "cso_id", "left")
    month_days, days = _tenure(F.col("month"), F.col("hire_date"), as_of)
    df = df.withColumns({"month_days": month_days, "days_available": days})
    df = df.withColumn("tenure_ratio", F.least(F.col("days_available") / F.col("month_days"), F.lit(1.0)))
    # Use next month's targets only when this month has none for anyone and next month has.
    target_months = t.territory_targets.select(F.col("month").alias("_tm")).distinct()
    df = df.join(F.broadcast(target_months), F.col("month") == F.col("_tm"), "left").join(
        F.broadcast(target_months.withColumnRenamed("_tm", "_tn")), F.add_months(F.col("month"), 1) == F.col("_tn"), "left")
    df = df.withColumn("target_month", F.when(F.col("_tm").isNull() & F.col("_tn").isNotNull(), F.add_months("month", 1)).otherwise(F.col("month")))
    tg = t.territory_targets.select(F.col("territory").alias("_tt"), F.col("month").alias("_tgm"), "manager", "build_target", "sqme_target")
    df = df.join(F.broadcast(tg), (F.col("territory") == F.col("_tt")) & (F.col("target_month") == F.col("_tgm")), "left")
    est = rules.CSO_ESTABLISHMENT[rules.RWANDA]
    df = df.withColumns({
        "has_targets": F.col("_tt").isNotNull(),
        "min_sales_contracts_full": F.col("build_target") * rules.SALES_FACTOR / est,
        "min_coll_contracts_full": F.col("build_target") / est,
        "min_sales_sqme_full": F.col("sqme_target") * rules.SALES_FACTOR / est,
        "min_coll_sqme_full": F.col("sqme_target") / est,
    })
    df = df.withColumns({
        "min_sales_contracts": F.col("min_sales_contracts_full") * F.col("tenure_ratio"),
        "min_coll_contracts": F.col("min_coll_contracts_full") * F.col("tenure_ratio"),
        "min_sales_sqme": F.col("min_sales_sqme_full") * F.col("tenure_ratio"),
        "min_coll_sqme": F.col("min_coll_sqme_full") * F.col("tenure_ratio"),
    })
    df = df.withColumns({
        "pct_sales_productivity": safe_div("contracts_sold", "min_sales_contracts"),
        "pct_coll_productivity": safe_div("contracts_collected", "min_coll_contracts"),
        "pct_sales_sqme_productivity": safe_div("sqme_sold", "min_sales_sqme"),
        "pct_coll_sqme_productivity": safe_div("sqme_collected", "min_coll_sqme"),
        "is_away_from_home": F.coalesce(F.col("territory") != F.col("home_territory"), F.lit(False)),
        "is_outside_assigned_district": F.coalesce(F.col("assigned_district") != F.col("district"), F.lit(False)),
        **_staff_flags(as_of),
    })
    return df.select(
        "cso_id", "cso_name", "cso_phone", "month", "month_label", "hire_date", "employee_status", "staff_position",
        "assigned_district", "home_territory", "home_district", "territory", "district", "manager",
        "month_days", "days_available", "tenure_ratio", "sold_missing_sqm",
        "contracts_sold", "sqme_sold", "contracts_collected", "sqme_collected",
        "has_targets", "target_month", "build_target", "sqme_target",
        "min_sales_contracts_full", "min_coll_contracts_full", "min_sales_sqme_full", "min_coll_sqme_full",
        "min_sales_contracts", "min_coll_contracts", "min_sales_sqme", "min_coll_sqme",
        "pct_sales_productivity", "pct_coll_productivity", "pct_sales_sqme_productivity", "pct_coll_sqme_productivity",
        "is_away_from_home", "is_outside_assigned_district", "is_part_month", "is_new_cso", "is_active_staff",
        "is_unverified_staff", "is_current_month",
    )


# Staff positions ranked against each other on the branch leaderboards.
RANKED_POSITIONS = ("Customer Sales Officer", "Sales Agent", "Sales Rep")


def cso_performance_branch(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Uganda and Kenya: per sales officer and month, sales and collections through a three-step gate, against branch targets."""
    c = live_contracts(t).filter(
        F.col("country_c").isin(rules.UGANDA, rules.KENYA) & F.col("signed_by_employee_c").isNotNull()
        & live_stage() & F.col("customer_signed_date_c").isNotNull()
    ).withColumn("product", contract_product_class()).filter(F.col("product").isin("Floor", "Plaster", "Paint"))
    c = c.join(F.broadcast(branch_for_builds(t)), F.col("umudugudu_c") == F.col("place_id"), "left")
    branch = F.when(F.col("country_c") == rules.UGANDA, F.col("uganda_branch")).otherwise(F.col("kenya_branch"))
    value = F.coalesce("total_payment_amount_c", F.lit(0.0))
    donated = F.lower(F.coalesce(product_text(), F.lit(""))).contains("donatediscount") | (value <= 0)
    gate = (
        F.when(F.col("product") == "Floor", F.coalesce("date_50_of_total_payment_is_made_c", "seventyfive_payment_made_c", "date_100_of_total_payment_is_made_c"))
        .when(F.col("product") == "Plaster", F.coalesce("seventyfive_payment_made_c", "date_100_of_total_payment_is_made_c"))
        .otherwise(F.col("date_100_of_total_payment_is_made_c"))
    )
    raw = F.coalesce("total_square_meters_c", F.lit(0.0))
    ev = c.select(
        F.col("country_c").alias("country"), F.col("signed_by_employee_c").alias("cso_id"), branch.alias("branch"),
        "product", raw.alias("raw_sqm"), value.alias("contract_value"),
        F.coalesce(F.col("phase_c") == "1", F.lit(False)).alias("p1"), donated.alias("donated"),
        F.round(raw * F.when(F.col("product") == "Floor", 1.0).otherwise(rules.OTHER_WEIGHT), 1).alias("sqme"),
        F.trunc("customer_signed_date_c", "month").alias("sales_month"),
        F.trunc(null_if_before(gate, "customer_signed_date_c"), "month").alias("coll_month"),
    ).withColumn("scored", F.col("product").isin("Floor", "Plaster") & ~F.col("donated"))
    act = ev.select("*", F.explode(_activity_months(F.col("sales_month"), F.col("coll_month"))).alias("month")).filter(
        F.col("month") <= F.lit(as_of.replace(day=1)))
    s, cl = F.col("sales_month") == F.col("month"), F.col("coll_month") == F.col("month")
    sc, p1, paint = F.col("scored"), F.col("p1"), (F.col("product") == "Paint") & ~F.col("donated")

    def rsum(cond: Column, v: str, digits: int = 1) -> Column:
        return rounded_sum(F.when(cond, F.col(v)).otherwise(0.0), digits)

    acty = act.groupBy("cso_id", "month").agg(
        F.min("country").alias("country"),
        F.count_if(s & sc & p1).alias("contracts_sold"),
        F.count_if(s & sc & p1 & (F.col("product") == "Floor")).alias("floor_sold"),
        F.count_if(s & sc & p1 & (F.col("product") == "Plaster")).alias("plaster_sold"),
        rsum(s & sc, "sqme").alias("sqme_sold"),
        rsum(s & sc & (F.col("product") == "Floor"), "sqme").alias("floor_sqme_sold"),
        rsum(s & sc, "contract_value", 0).alias("value_sold"),
        F.count_if(cl & sc & p1).alias("contracts_collected"),
        rsum(cl & sc, "sqme").alias("sqme_collected"),
        F.count_if(s & paint & p1).alias("paint_sold"),
        rsum(s & paint, "raw_sqm").alias("paint_m2"),
        rsum(s & paint, "sqme").alias("paint_sqme"),
        F.count_if(cl & paint & p1).alias("paint_collected"),
        rsum(cl & paint, "sqme").alias("paint_collected_sqme"),
        rsum(s & paint, "contract_value", 0).alias("paint_value"),
        F.count_if(s & F.col("donated") & p1).alias("donated"),
        F.count_if(s & sc).alias("contracts_sold_all"),
        F.count_if(cl & sc).alias("contracts_collected_all"),
        F.count_if(s & paint).alias("paint_sold_all"),
        F.count_if(cl & paint).alias("paint_collected_all"),
        F.count_if(s & F.col("donated")).alias("donated_all"),
    )
    prim = _top(act, ["cso_id", "month"], "branch")
    home = _top(ev, ["cso_id"], "branch").withColumnRenamed("branch", "home_branch")
    df = acty.join(_staff(t), F.col("cso_id") == F.col("_sid"), "left").drop("_sid")
    df = df.join(prim, ["cso_id", "month"], "left").join(home, "cso_id", "left")
    df = df.withColumns({
        "home_branch": F.coalesce("home_branch", "branch", F.lit("Unassigned")),
        "branch": F.coalesce("branch", F.lit("Unassigned")),
    })
    month_days, days = _tenure(F.col("month"), F.col("hire_date"), as_of)
    df = df.withColumns({"month_days": month_days, "days_available": days})
    df = df.withColumn("tenure_ratio", F.least(F.col("days_available") / F.col("month_days"), F.lit(1.0)))
    tg = branch_monthly_targets(t).groupBy(
        F.col("country").alias("_tc"), unit_key("branch").alias("_tb"), F.col("month").alias("_tm")).agg(
        F.max("build_target").alias("build_target"), F.max("sqme_target").alias("sqme_target"))
    df = df.join(F.broadcast(tg), (F.col("country") == F.col("_tc")) & (unit_key("branch") == F.col("_tb")) & (F.col("month") == F.col("_tm")), "left")
    est = F.when(F.col("country") == rules.UGANDA, rules.CSO_ESTABLISHMENT[rules.UGANDA]).when(
        F.col("country") == rules.KENYA, rules.CSO_ESTABLISHMENT[rules.KENYA])
    df = df.withColumns({"establishment": est, "has_targets": F.col("_tb").isNotNull(), "target_month": F.col("month")})
    df = df.withColumns({
        "min_sales_contracts": safe_div(F.col("build_target") * rules.SALES_FACTOR, "establishment") * F.col("tenure_ratio"),
        "min_coll_contracts": safe_div("build_target", "establishment") * F.col("tenure_ratio"),
        "min_sales_sqme": safe_div(F.col("sqme_target") * rules.SALES_FACTOR, "establishment") * F.col("tenure_ratio"),
        "min_coll_sqme": safe_div("sqme_target", "establishment") * F.col("tenure_ratio"),
    })
    df = df.withColumns({
        "pct_sales_productivity": safe_div("contracts_sold", "min_sales_contracts"),
        "pct_coll_productivity": safe_div("contracts_collected", "min_coll_contracts"),
        "pct_sales_sqme_productivity": safe_div("sqme_sold", "min_sales_sqme"),
        "pct_coll_sqme_productivity": safe_div("sqme_collected", "min_coll_sqme"),
        "is_away_from_home": (F.col("branch") != F.col("home_branch")) & (F.col("branch") != "Unassigned") & (F.col("home_branch") != "Unassigned"),
        "is_ranked": F.col("position").isNull() | F.col("position").isin(*RANKED_POSITIONS),
        **_staff_flags(as_of),
    })
    return df.select(
        "cso_id", "cso_name", "cso_phone", "country", "month", "month_label", "branch", "home_branch", "is_away_from_home",
        "position", "is_ranked", "supervisor", "hire_date", "employee_status",
        "contracts_sold", "floor_sold", "plaster_sold", "sqme_sold", "floor_sqme_sold", "value_sold",
        "contracts_collected", "sqme_collected", "paint_sold", "paint_m2", "paint_sqme", "paint_collected",
        "paint_collected_sqme", "paint_value", "donated", "contracts_sold_all", "contracts_collected_all",
        "paint_sold_all", "paint_collected_all", "donated_all", "has_targets", "establishment", "build_target",
        "sqme_target", "target_month", "min_sales_contracts", "min_coll_contracts", "min_sales_sqme", "min_coll_sqme",
        "pct_sales_productivity", "pct_coll_productivity", "pct_sales_sqme_productivity", "pct_coll_sqme_productivity",
        "days_available", "month_days", "tenure_ratio", "is_part_month", "is_new_cso", "is_active_staff",
        "is_unverified_staff", "is_current_month",
    )


DEFAULT_CASH_SINCE = _dt.date(2026, 1, 1)


def cso_cash_daily(t: Tables, since: _dt.date = DEFAULT_CASH_SINCE, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per sales officer and day: cash received, completed contract value, commission, leading unit and weekly cash target."""
    c = with_place(live_contracts(t).filter(F.col("signed_by_employee_c").isNotNull()), t, "umudugudu_c", "inner").filter(
        F.col("place_country").isin(*rules.COUNTRIES))
    rev_unit = F.when(F.col("place_country") == rules.RWANDA, F.col("place_district")).otherwise(F.col("place_branch"))
    opp = c.select(
        F.col("id").alias("contract_id"), F.col("place_country").alias("country"), F.col("signed_by_employee_c").alias("cso_id"),
        rev_unit.alias("rev_unit"), F.col("place_territory").alias("territory"), contract_product_class().alias("product"),
        "record_type_id", "stage_name", "customer_signed_date_c",
        F.coalesce("total_payment_amount_c", F.lit(0.0)).alias("total_amount"),
        F.col("date_associated_project_completed_c").alias("completed_date"),
    )
    def in_window(d: Column) -> Column:
        return (d >= F.lit(since)) & (d <= F.lit(as_of))

    inst = live_instalments(t).filter(~F.coalesce(F.col("status_c") == "Refunded", F.lit(False)) & in_window(F.col("date_paid_c")))
    plans = live_plans(t).select(F.col("id").alias("_pid"), F.col("opportunity_c").alias("_pc"))
    cash = inst.join(plans, F.col("payment_c") == F.col("_pid")).join(
        opp.filter(F.col("product") != "House"), F.col("_pc") == F.col("contract_id")
    ).select("country", "cso_id", "rev_unit", "territory", F.col("date_paid_c").alias("day"),
             F.coalesce("installment_amount_c", F.lit(0.0)).alias("cash_received"),
             F.lit(0.0).alias("revenue_completed"), F.lit(0.0).alias("commission"))
    master = opp.filter(live_stage() & (F.col("customer_signed_date_c").isNull() | (F.col("customer_signed_date_c") >= F.lit(rules.HORIZON_START))))
    done = without_contractors(master, t).filter(in_window(F.col("completed_date"))).select(
        "country", "cso_id", "rev_unit", "territory", F.col("completed_date").alias("day"), F.lit(0.0).alias("cash_received"),
        F.col("total_amount").alias("revenue_completed"), F.lit(0.0).alias("commission"))
    comm = commission_events(t, since, as_of).join(opp.select("contract_id", "country", "rev_unit", "territory"), "contract_id").select(
        "country", "cso_id", "rev_unit", "territory", F.col("event_date").alias("day"), F.lit(0.0).alias("cash_received"),
        F.lit(0.0).alias("revenue_completed"), "commission")
    events = cash.unionByName(done).unionByName(comm)
    def lead(col: str) -> Column:
        """The value on the day's largest cash row among rows where it is set."""
        return F.max_by(col, F.when(F.col(col).isNotNull(), F.struct("cash_received", col)))

    daily = events.groupBy("country", "cso_id", "day").agg(
        lead("rev_unit").alias("unit"), lead("territory").alias("territory"),
        F.sum("cash_received").alias("cash_received"), F.sum("revenue_completed").alias("revenue_completed"),
        F.sum("commission").alias("commission"),
    )
    names = t.staff.select(F.col("id").alias("_sid"), F.col("name").alias("cso_name"))
    daily = daily.join(names, F.col("cso_id") == F.col("_sid"), "left").withColumn("month", F.trunc("day", "month"))
    rev = budget_long(t).filter((F.col("metric") == "revenue") & F.col("branch").isNotNull()).groupBy(
        F.col("country").alias("_rc"), unit_key("branch").alias("_rb"), F.col("month").alias("_rm")).agg(F.sum("value").alias("revenue_target"))
    daily = daily.join(F.broadcast(rev), (F.col("country") == F.col("_rc")) & (unit_key("unit") == F.col("_rb")) & (F.col("month") == F.col("_rm")), "left")
    per_unit = F.when(F.col("country") == rules.RWANDA, rules.CSO_ESTABLISHMENT[rules.RWANDA]).when(
        F.col("country") == rules.UGANDA, rules.CSO_ESTABLISHMENT[rules.UGANDA]).otherwise(rules.CSO_ESTABLISHMENT[rules.KENYA])
    return daily.select(
        "country", "cso_id", "cso_name", "day", "month", "unit", "territory", "cash_received", "revenue_completed", "commission",
        safe_div(safe_div("revenue_target", per_unit), F.lit(rules.WEEKS_PER_MONTH)).alias("weekly_cash_target"),
        per_unit.alias("csos_per_unit"),
    )


def cso_cash_to_date(t: Tables, day: _dt.date | None = None, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """A sales officer's cash, commission and completed value for a day, its business week and its month to date."""
    day = day or as_of
    month = day.replace(day=1)
    daily = cso_cash_daily(t, month, min(day, as_of)).filter(F.col("day") <= F.lit(day))
    wk_start = dates.week_start(F.lit(month), dates.week_no(F.lit(day)))
    in_day, in_week = F.col("day") == F.lit(day), F.col("day") >= wk_start

    def s(cond: Column, v: str) -> Column:
        return F.sum(F.when(cond, F.col(v)).otherwise(0.0))

    out = daily.groupBy("country", "cso_id").agg(
        F.max("cso_name").alias("cso_name"),
        F.max_by("unit", F.struct("cash_received", "unit")).alias("unit"),
        s(in_day, "cash_received").alias("cash_day"), s(in_week, "cash_received").alias("cash_week"),
        F.sum("cash_received").alias("cash_month"),
        s(in_day, "commission").alias("commission_day"), s(in_week, "commission").alias("commission_week"),
        F.sum("commission").alias("commission_month"),
        F.sum("revenue_completed").alias("completed_value_month"),
        F.max("weekly_cash_target").alias("weekly_cash_target"),
    )
    return out.select(
        F.lit(day).alias("day"), "*",
        (F.col("weekly_cash_target") * rules.WEEKS_PER_MONTH).alias("monthly_cash_target"),
        safe_div("cash_week", "weekly_cash_target").alias("pct_week_target"),
        safe_div("cash_month", F.col("weekly_cash_target") * rules.WEEKS_PER_MONTH).alias("pct_month_target"),
    )


# Standing bands on the mean of sales and collection attainment (our own cut-offs; 100% and 80% follow the board's pills).
STANDING_BANDS = (("on target", 1.0), ("close", 0.8), ("behind", 0.0))
STANDING_MONTHS = 5


def cso_standing(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Sales officer standing: rank in home territory, months at target, last five months and a band.

    Score per month is the mean of sales and collection attainment.  The
    standing month is the last whole month before ``as_of``.
    """
    perf = cso_performance_territory(t, as_of).select(
        "cso_id", "cso_name", "home_territory", "month",
        ((F.col("pct_sales_productivity") + F.col("pct_coll_productivity")) / 2).alias("score"),
    )
    month = dates.add_months(as_of.replace(day=1), -1)
    first = dates.add_months(month, -(STANDING_MONTHS - 1))
    recent = perf.filter((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(month)))
    hist = recent.groupBy("cso_id").agg(
        F.count_if(F.col("score") >= 1.0).alias("months_at_target"),
        F.array_sort(F.collect_list(F.struct("month", "score"))).alias("last_five"),
    )
    cur = perf.filter(F.col("month") == F.lit(month))
    w = Window.partitionBy("home_territory").orderBy(F.col("score").desc_nulls_last(), F.col("cso_id"))
    cur = cur.withColumn("rank_in_territory", F.when(F.col("score").isNotNull(), F.rank().over(w)))
    band = F.when(F.col("score").isNull(), F.lit("no target"))
    for name, cut in STANDING_BANDS:
        band = band.when(F.col("score") >= cut, F.lit(name))
    return cur.join(hist, "cso_id", "left").select(
        "cso_id", "cso_name", "home_territory", "month", "score", "rank_in_territory",
        F.coalesce("months_at_target", F.lit(0)).alias("months_at_target"), "last_five", band.alias("standing"),
    )
