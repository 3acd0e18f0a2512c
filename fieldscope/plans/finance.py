"""Completed value, profit and loss, cost to serve and the company headline.

Revenue is the contract value of completed builds; cash is instalments paid;
the two are never mixed.  Ratios are always a sum over a sum, never an average
of ratios.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.columns import safe_div, spread_nulls
from ..functions.products import product_class, scored_area
from ..operators.contracts import completed_population
from ..operators.targets import budget_long, country_budget
from ..sources.tables import Tables, live_contracts

# Profit-and-loss groups and the column each becomes.
PL_GROUPS = {
    "revenue": "Income",
    "cogs": "Cost of Goods Sold",
    "district_expense": "District Overheads",
    "country_expense": "Country Overheads",
    "global_expense": "Global Overheads",
    "other_income": "Other Income",
}


def completed_value_daily(t: Tables) -> DataFrame:
    """Contracts, phase-1 jobs and contract value completed per day and place, officer, mason and class."""
    df = completed_population(t)
    staff = t.staff.select(F.col("id").alias("_sid"), F.col("name").alias("_sname"))
    cso = staff.select(F.col("_sid").alias("_cso_id"), F.col("_sname").alias("cso_name"))
    mason = staff.select(F.col("_sid").alias("_mason_id"), F.col("_sname").alias("mason_name"))
    df = df.join(cso, F.col("signed_by_employee_c") == F.col("_cso_id"), "left")
    df = df.join(mason, spread_nulls("franchisee_mason_building_the_asset_c", "id") == F.col("_mason_id"), "left")
    keyed = df.select(
        F.col("place_country").alias("country"),
        F.col("place_branch").alias("branch"),
        F.col("place_territory").alias("territory"),
        F.col("signed_by_employee_c").alias("cso_id"),
        "cso_name",
        F.col("franchisee_mason_building_the_asset_c").alias("mason_id"),
        "mason_name",
        F.col("product_class").alias("product"),
        F.col("date_associated_project_completed_c").alias("completed_date"),
        F.col("phase_c"),
        F.col("total_payment_amount_c"),
    )
    keys = ["country", "branch", "territory", "cso_id", "cso_name", "mason_id", "mason_name", "product", "completed_date"]
    return keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("phase_c") == "1").alias("jobs"),
        F.sum(F.coalesce(F.col("total_payment_amount_c"), F.lit(0.0))).alias("completed_value"),
    )


def monthly_pl(t: Tables, by_branch: bool) -> DataFrame:
    """Sum P&L lines per country (and branch) and month into one column per group; absent is 0."""
    keys = ["country", "branch"] if by_branch else ["country"]
    df = t.pl_lines
    if by_branch:
        df = df.filter(F.col("branch").isNotNull())
    aggs = [
        F.coalesce(F.sum(F.when(F.col("pl_group") == group, F.col("amount_local"))), F.lit(0.0)).alias(name)
        for name, group in PL_GROUPS.items()
    ]
    return df.groupBy(*keys, F.col("month_start").alias("month")).agg(*aggs)


def built_sqme_monthly(t: Tables, by_branch: bool) -> DataFrame:
    """Scored SQM-E completed per country (and branch) and month; Floor and Plaster only."""
    df = completed_population(t).filter(F.col("product_class").isin("Floor", "Plaster"))
    keys = [F.col("place_country").alias("country")]
    if by_branch:
        keys.append(F.col("place_branch").alias("branch"))
    keys.append(F.trunc("date_associated_project_completed_c", "month").alias("month"))
    return df.groupBy(*keys).agg(F.sum(scored_area("total_square_meters_c", "product_class")).alias("sqme_built"))


def budget_metric_monthly(t: Tables, metric: str, name: str, agg=F.sum) -> DataFrame:
    long = budget_long(t).filter(F.col("metric") == metric)
    return long.groupBy("country", "month").agg(agg("value").alias(name))


def country_financials(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Country × month P&L, books-closed flag, three burn layers and cost to serve, local and USD."""
    pl = monthly_pl(t, by_branch=False).filter(F.col("month") <= F.lit(as_of.replace(day=1)))
    sq = built_sqme_monthly(t, by_branch=False)
    target = budget_metric_monthly(t, "sqme", "sqme_target")
    rate = budget_metric_monthly(t, "rate_per_usd", "rate_per_usd", F.max)
    df = pl.join(sq, ["country", "month"], "left").join(target, ["country", "month"], "left").join(rate, ["country", "month"], "left")
    burn_branch = F.col("revenue") - F.col("cogs") - F.col("district_expense")
    burn_country = burn_branch - F.col("country_expense")
    burn_company = burn_country - F.col("global_expense")
    df = df.select(
        "country", "month",
        F.year("month").cast("long").alias("year"),
        F.when(F.col("cogs") == 0, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("books_closed"),
        *PL_GROUPS.keys(),
        "sqme_built", "sqme_target", "rate_per_usd",
        burn_branch.alias("burn_branch"),
        burn_country.alias("burn_country"),
        burn_company.alias("burn_company"),
    )
    return df.select(
        "*",
        safe_div("burn_country", "rate_per_usd").alias("burn_country_usd"),
        safe_div("burn_company", "rate_per_usd").alias("burn_company_usd"),
        safe_div("burn_branch", "sqme_built").alias("cts_branch"),
        safe_div("burn_country", "sqme_built").alias("cts_country"),
        safe_div("burn_company", "sqme_built").alias("cts_company"),
        safe_div(safe_div("burn_country", "sqme_built"), "rate_per_usd").alias("cts_country_usd"),
        safe_div(safe_div("burn_company", "sqme_built"), "rate_per_usd").alias("cts_company_usd"),
    )


def branch_financials(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Branch × month actuals against budget: burn, cost to serve and USD burn, budgeted branches only."""
    keys = ["country", "branch", "month"]
    actual = monthly_pl(t, by_branch=True).drop("country_expense", "global_expense")
    long = budget_long(t).filter(F.col("branch").isNotNull())
    metrics = {"revenue": "revenue_target", "cogs": "cogs_target", "district_expense": "district_expense_target", "sqme": "sqme_target"}
    target = long.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0.0)).alias(name) for m, name in metrics.items()
    ])
    df = actual.join(target, keys, "full_outer").filter(F.col("month") <= F.lit(as_of.replace(day=1)))
    budgeted = t.budget_sheet.filter(F.col("branch").isNotNull()).select(F.col("branch").alias("_b")).distinct()
    df = df.join(F.broadcast(budgeted), F.col("branch") == F.col("_b"), "left_semi")
    df = df.fillna(0.0, subset=["revenue", "cogs", "district_expense", "other_income"])
    sq = built_sqme_monthly(t, by_branch=True)
    country_cogs = monthly_pl(t, by_branch=False).select("country", "month", F.col("cogs").alias("_country_cogs"))
    rate = budget_metric_monthly(t, "rate_per_usd", "rate_per_usd", F.max)
    df = df.join(sq, keys, "left").join(country_cogs, ["country", "month"], "left").join(rate, ["country", "month"], "left")
    burn = F.col("revenue") - F.col("cogs") - F.col("district_expense")
    burn_target = F.col("revenue_target") - F.col("cogs_target") - F.col("district_expense_target")
    df = df.select(
        "country", "branch", "month", F.year("month").cast("long").alias("year"),
        "revenue", "cogs", "district_expense", "other_income",
        "revenue_target", "cogs_target", "district_expense_target", "sqme_target", "sqme_built",
        F.when(F.coalesce(F.col("_country_cogs"), F.lit(0.0)) != 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("books_closed"),
        burn.alias("burn"), burn_target.alias("burn_target"), "rate_per_usd",
    )
    return df.select(
        "country", "branch", "month", "year", "revenue", "cogs", "district_expense", "other_income",
        "revenue_target", "cogs_target", "district_expense_target", "sqme_target", "sqme_built", "books_closed",
        "burn", "burn_target",
        safe_div("burn", "sqme_built").alias("cost_to_serve"),
        safe_div("burn_target", "sqme_target").alias("cost_to_serve_target"),
        safe_div("burn", "rate_per_usd").alias("burn_usd"),
        safe_div("burn_target", "rate_per_usd").alias("burn_target_usd"),
        "rate_per_usd",
    )


def cost_to_serve_vs_budget(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Absolute cost to serve of closed months against the budget's ratio-of-sums cost to serve."""
    fin = country_financials(t, as_of).filter(F.col("books_closed") == 1)
    budget = country_budget(t, year=None)
    metric = lambda m: F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("target_value"))), F.lit(0.0))
    b = budget.groupBy("country", "month").agg(
        (metric("revenue") - metric("cogs") - metric("district_expense") - metric("country_expense")).alias("budget_burn"),
        F.sum(F.when(F.col("metric") == "sqme", F.col("target_value"))).alias("budget_sqme"),
        F.sum(F.when(F.col("metric") == "rate_per_usd", F.col("target_value"))).alias("budget_rate"),
    )
    df = fin.join(b, ["country", "month"], "left")
    budget_local = F.abs(safe_div("budget_burn", "budget_sqme"))
    return df.select(
        "country", "month",
        F.abs("cts_country").alias("cts_local"),
        F.abs("cts_country_usd").alias("cts_usd"),
        budget_local.alias("budget_local"),
        safe_div(budget_local, "rate_per_usd").alias("budget_usd"),
    )


def cost_to_serve_ytd(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date cost to serve: closed months' USD spend, each at its own rate, over their SQM-E."""
    fin = country_financials(t, as_of).filter(
        (F.col("books_closed") == 1)
        & F.col("rate_per_usd").isNotNull() & (F.col("rate_per_usd") != 0)
        & F.col("sqme_built").isNotNull() & (F.col("sqme_built") != 0)
    )
    w = Window.partitionBy("country", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = fin.select(
        "country", "month",
        F.sum(F.col("burn_country") / F.col("rate_per_usd")).over(w).alias("ytd_spend_usd"),
        F.sum("sqme_built").over(w).alias("ytd_sqme"),
        F.count(F.lit(1)).over(w).cast("long").alias("months_in"),
    )
    return df.select("country", "month", "ytd_spend_usd", "ytd_sqme",
                     safe_div(F.abs("ytd_spend_usd"), "ytd_sqme").alias("ytd_cts_usd"), "months_in")


def company_kpi_monthly(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Scored SQM-E built per country and completion month against budget; paint and other products apart."""
    first, last = rules.HORIZON_START, as_of.replace(day=1)
    df = completed_population(t).withColumn("month", F.trunc("date_associated_project_completed_c", "month"))
    df = df.filter((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    area = F.coalesce(F.col("total_square_meters_c"), F.lit(0.0))
    k = F.col("product_class")
    built = df.groupBy(F.col("place_country").alias("country"), "month").agg(
        F.count_if(k.isin("Floor", "Plaster") & (F.col("phase_c") == "1")).alias("jobs_built"),
        F.sum(scored_area("total_square_meters_c", "product_class")).alias("scored_sqme"),
        F.sum(F.when(k == "Paint", area * rules.OTHER_WEIGHT).otherwise(0.0)).alias("paint_sqme"),
        F.sum(F.when(k.isin("Repair", "House", "Other", "Unknown"), area * rules.OTHER_WEIGHT).otherwise(0.0)).alias("other_sqme"),
    )
    target = budget_metric_monthly(t, "sqme", "sqme_target").filter(
        F.col("country").isin(*rules.COUNTRIES) & (F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last))
    )
    out = built.join(target, ["country", "month"], "full_outer").fillna(0, subset=["jobs_built"]).fillna(
        0.0, subset=["scored_sqme", "paint_sqme", "other_sqme"]
    )
    return out.select(
        "country", "month", F.col("jobs_built").cast("long").alias("jobs_built"), "scored_sqme", "paint_sqme", "other_sqme",
        "sqme_target", safe_div("scored_sqme", "sqme_target").alias("pct_of_target"),
    )


def classification_drift(t: Tables) -> DataFrame:
    """Contracts and area whose class changes when the new product field wins over the old one."""
    df = live_contracts(t).select(
        F.col("country_c").alias("country"),
        product_class(F.coalesce("product_interest_c", "new_product_interest_c")).alias("class_a"),
        product_class(F.coalesce("new_product_interest_c", "product_interest_c")).alias("class_b"),
        F.coalesce(F.col("total_square_meters_c"), F.lit(0.0)).alias("area"),
    ).filter(F.col("class_a") != F.col("class_b"))
    return df.groupBy("country", "class_a", "class_b").agg(F.count(F.lit(1)).alias("contracts"), F.sum("area").alias("area"))


def branch_cost_to_serve(t: Tables, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Cost to serve per branch and closed month against budget, with the year to date and a worst-first rank."""
    fin = branch_financials(t, as_of).filter(F.col("books_closed") == 1)
    comparable = (F.col("rate_per_usd") != 0) & (F.col("sqme_built") != 0)
    year = Window.partitionBy("country", "branch", "year").orderBy("month")
    so_far = lambda value: F.sum(F.when(comparable, F.col(value))).over(year)
    rows = fin.withColumns({"_burn": F.abs(so_far("burn_usd")), "_sqme": so_far("sqme_built")}).select(
        "country", "branch", "month", "sqme_built", safe_div("sqme_built", "sqme_target").alias("pct_of_sqme_target"),
        F.abs("cost_to_serve").alias("cts_local"), F.abs("cost_to_serve_target").alias("budget_local"),
        safe_div(F.abs("cost_to_serve"), "rate_per_usd").alias("cts_usd"),
        safe_div(F.abs("cost_to_serve_target"), "rate_per_usd").alias("budget_usd"),
        safe_div("_burn", "_sqme").alias("ytd_cts_usd"))
    worst = F.rank().over(Window.partitionBy("country", "month").orderBy(F.col("ytd_cts_usd").desc_nulls_last()))
    return rows.withColumn("worst_rank", F.when(F.col("ytd_cts_usd").isNotNull(), worst).cast("long"))
