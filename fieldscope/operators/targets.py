"""Targets: territory and branch targets, the budget sheet, and their reshaping.

All target tables keep the same rows at every data size, so they are joined
by broadcast.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .. import rules
from ..functions.columns import strip_branch_suffix
from ..sources.tables import Tables


def budget_long(t: Tables, year: int | None = None) -> DataFrame:
    """One row per budget-sheet row and month: element i of ``by_month`` is month i.

    Null elements are skipped; short arrays lack the later months.
    """
    df = t.budget_sheet
    if year is not None:
        df = df.filter(F.col("year") == F.lit(year))
    df = df.select("country", "branch", "metric", "year", F.posexplode("by_month").alias("pos", "value"))
    df = df.filter(F.col("value").isNotNull())
    return df.select(
        "country", "branch", "metric",
        F.make_date(F.col("year").cast("int"), (F.col("pos") + 1).cast("int"), F.lit(1)).alias("month"),
        "value",
    )


def country_budget(t: Tables, year: int | None = 2026) -> DataFrame:
    """Long country × month × metric budget; branch and country rows summed together."""
    long = budget_long(t, year)
    return long.groupBy("country", "month", "metric").agg(F.sum("value").alias("target_value"))


def branch_capacity_targets(t: Tables, year: int = 2026) -> DataFrame:
    """Ugandan and Kenyan branch build targets with SQM-E budget, masons and sales officers needed."""
    long = budget_long(t, year).filter(F.col("country").isin(rules.UGANDA, rules.KENYA) & F.col("branch").isNotNull())
    builds = long.filter(F.col("metric") == "builds").groupBy("country", "branch", "month").agg(F.max("value").alias("build_target"))
    sqme = long.filter(F.col("metric") == "sqme").groupBy("country", "branch", "month").agg(F.sum("value").alias("sqme_target"))
    out = builds.join(sqme, ["country", "branch", "month"], "left")
    csos = F.when(F.col("country") == rules.UGANDA, F.lit(rules.CSO_ESTABLISHMENT[rules.UGANDA])).otherwise(
        F.lit(rules.CSO_ESTABLISHMENT[rules.KENYA])
    )
    return out.select(
        "country", "branch", "month", "build_target", "sqme_target",
        (F.col("build_target") / F.lit(rules.BRANCH_BUILDS_PER_MASON)).alias("min_productive_masons"),
        F.lit(rules.BRANCH_BUILDS_PER_MASON).alias("min_build_productivity"),
        csos.alias("min_csos"),
    )


def branch_monthly_targets(t: Tables) -> DataFrame:
    """Collapse daily branch rows (a repeated monthly value) to one target per branch and month."""
    df = t.branch_targets.select(
        "country",
        strip_branch_suffix("branch").alias("branch"),
        F.trunc("target_date", "month").alias("month"),
        "monthly_builds_target",
        "monthly_sqme_target",
    )
    return df.groupBy("country", "branch", "month").agg(
        F.max("monthly_builds_target").alias("build_target"),
        F.max("monthly_sqme_target").alias("sqme_target"),
        F.count(F.lit(1)).alias("days"),
    )


def revenue_target_rollup(t: Tables) -> DataFrame:
    """Revenue targets per branch (a Rwandan district) and per country, by month.

    Each budget value is sent to both of its levels in one pass, then one
    aggregation sums every level: a single shuffle.
    """
    long = budget_long(t).filter(F.col("metric") == "revenue")
    levels = F.array(
        F.struct(F.lit("branch").alias("level"), F.col("branch").alias("name")),
        F.struct(F.lit("country").alias("level"), F.col("country").alias("name")),
    )
    df = long.select("country", "month", "value", F.inline(levels)).filter(F.col("name").isNotNull())
    return df.groupBy("country", "level", "name", "month").agg(F.sum("value").alias("revenue_target"))


def weekly_target_shares(t: Tables) -> DataFrame:
    """Each territory month's flow targets split into four equal weekly shares; head counts not divided."""
    df = t.territory_targets.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(4).cast("long"))).alias("week_no"))
    return df.select(
        "territory", "month", "week_no",
        (F.col("build_target") / 4).alias("build_target"),
        (F.col("sqme_target") / 4).alias("sqme_target"),
        (F.lit(rules.SALES_FACTOR) * F.col("build_target") / 4).alias("sales_target"),
        (F.lit(rules.SALES_FACTOR) * F.col("sqme_target") / 4).alias("sqme_sales_target"),
        F.col("min_productive_masons").alias("masons_required"),
    )


@dataclass(frozen=True)
class TargetPool:
    """Territories whose targets are put together from ``since`` on and shared out among ``recipients``."""

    pool: Sequence[str]
    recipients: Sequence[str]
    shares: Sequence[float] = rules.DEFAULT_REALLOCATION_SHARES
    since: _dt.date = rules.DEFAULT_REALLOCATION_SINCE

    def __post_init__(self):
        if len(self.recipients) != len(self.shares):
            raise ValueError(f"{len(self.recipients)} recipients but {len(self.shares)} shares")


def pooled_territory_targets(t: Tables, pooled: TargetPool) -> DataFrame:
    """The territory target table with the pool's targets shared out; recipients lose targets of their own."""
    tt = t.territory_targets
    later = F.col("month") >= F.lit(pooled.since)
    kept = tt.filter(~(later & F.col("territory").isin(*pooled.pool, *pooled.recipients)) | F.col("territory").isNull())
    added = ("sqme_target", "build_target", "min_productive_masons")
    together = tt.filter(later & F.col("territory").isin(*pooled.pool)).groupBy("month").agg(
        *(F.sum(c).alias(c) for c in added), F.max("min_build_productivity").alias("min_build_productivity"),
        *(F.min(c).alias(c) for c in ("district", "manager", "region")))
    parts = F.array(*(F.struct(F.lit(name).alias("territory"), F.lit(float(share)).alias("share"))
                      for name, share in zip(pooled.recipients, pooled.shares, strict=True)))
    split = together.withColumn("n_territories", F.lit(len(pooled.recipients)).cast("long")).select("*", F.inline(parts))
    return kept.unionByName(split.withColumns({c: F.col(c) * F.col("share") for c in added}).select(*tt.columns))


def with_target_pool(t: Tables, pooled: TargetPool | None) -> Tables:
    """The same tables with pooled targets, so that every scorecard and roster built on them follows the pool."""
    return t if pooled is None else t.with_tables(territory_targets=pooled_territory_targets(t, pooled))


def reallocate_targets(
    t: Tables,
    pool: Sequence[str] | None = None,
    recipients: Sequence[str] | None = None,
    shares: Sequence[float] = rules.DEFAULT_REALLOCATION_SHARES,
    since: _dt.date = rules.DEFAULT_REALLOCATION_SINCE,
) -> DataFrame:
    """From ``since``, pool two territories' targets and split them over recipients by fixed shares."""
    pooled = TargetPool(pool, recipients or (), shares, since) if pool else None
    return with_target_pool(t, pooled).territory_targets.select(
        "territory", "month", "district", "manager", "n_territories", "sqme_target", "build_target",
        "min_productive_masons", "min_build_productivity")


def latest_territory_rows(t: Tables) -> DataFrame:
    """Each territory's district and manager on its latest month (alphabetically first on ties)."""
    tt = t.territory_targets.select(
        "territory", "month",
        F.coalesce("district", F.lit("Unknown")).alias("district"),
        F.coalesce("manager", F.lit("Unassigned")).alias("manager"),
    )
    w = Window.partitionBy("territory").orderBy(F.col("month").desc(), F.col("district"), F.col("manager"))
    return tt.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select("territory", "district", "manager")


def latest_non_null(df: DataFrame, key: str, value: str, order: str = "month") -> DataFrame:
    """Per key, ``value`` on its latest ``order`` among rows where it is set (alphabetically first on ties)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc(), F.col(value))
    return (
        df.filter(F.col(value).isNotNull())
        .select(key, order, value)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(key, value)
    )


def manager_region(t: Tables) -> DataFrame:
    """Each manager's group, named by the region most of their territories carry (ties to East)."""
    tt = t.territory_targets
    mgr = latest_non_null(tt, "territory", "manager")
    reg = latest_non_null(tt, "territory", "region")
    df = mgr.join(reg, "territory", "left")
    out = df.groupBy("manager").agg(
        F.count_if(F.col("region") == rules.EAST_REGION).alias("east"),
        F.count_if(F.col("region") == rules.SOUTH_REGION).alias("south"),
    )
    return out.select(
        "manager", "east", "south",
        F.when(F.col("east") >= F.col("south"), F.lit(rules.EAST_GROUP)).otherwise(F.lit(rules.SOUTH_GROUP)).alias("group_name"),
    )


def hierarchy_bridge(t: Tables) -> DataFrame:
    """Each managed unit mapped to every level above it.

    Rwandan territories sit under themselves, their district, their manager
    and the country; Ugandan and Kenyan branches under themselves and their
    country.
    """
    terr = latest_territory_rows(t)
    rw_levels = F.array(
        F.struct(F.lit("territory").alias("level"), F.col("territory").alias("name"), F.col("district").alias("parent")),
        F.struct(F.lit("district").alias("level"), F.col("district").alias("name"), F.lit(rules.RWANDA).alias("parent")),
        F.struct(F.lit("manager").alias("level"), F.col("manager").alias("name"), F.lit(rules.RWANDA).alias("parent")),
        F.struct(F.lit("country").alias("level"), F.lit(rules.RWANDA).alias("name"), F.lit(None).cast("string").alias("parent")),
    )
    rw = terr.select(F.lit(rules.RWANDA).alias("country"), F.col("territory").alias("unit"), F.inline(rw_levels))
    br = t.branch_targets.select("country", strip_branch_suffix("branch").alias("unit")).distinct()
    br_levels = F.array(
        F.struct(F.lit("branch").alias("level"), F.col("unit").alias("name"), F.col("country").alias("parent")),
        F.struct(F.lit("country").alias("level"), F.col("country").alias("name"), F.lit(None).cast("string").alias("parent")),
    )
    br = br.select("country", "unit", F.inline(br_levels))
    rows = rw.unionByName(br).distinct()
    w = Window.partitionBy("country", "level", "name")
    return rows.select(
        "country", "level", "name", "unit", "parent",
        F.size(F.collect_set("unit").over(w)).cast("long").alias("units"),
    )
