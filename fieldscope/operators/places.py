"""Places: villages, their sectors, and the managed unit each falls in.

The place tree is a fixed-size dimension (one row per village or sector), so
it is resolved once into a small lookup and broadcast to the fact tables.
Units: a territory in Rwanda, a branch in Uganda and Kenya.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.columns import trimmed
from ..session import checkpointed
from ..sources.tables import Tables


def place_lookup(t: Tables) -> DataFrame:
    """One row per location id with its country, district, branch, territory and unit.

    * territory: the sector's ``territory_c``, Rwanda only;
    * branch: Rwanda the district; Uganda the trimmed ``branch_c``; Kenya the
      trimmed ``branch_c``, else the trimmed district;
    * unit: territory in Rwanda, branch elsewhere.
    """
    v = t.locations.alias("v")
    s = t.locations.select(F.col("id").alias("s_id"), F.col("territory_c").alias("s_territory"))
    country = F.col("country_c")
    branch = (
        F.when(country == rules.RWANDA, F.col("district_c"))
        .when(country == rules.UGANDA, trimmed("branch_c"))
        .when(country == rules.KENYA, F.coalesce(trimmed("branch_c"), trimmed("district_c")))
    )
    territory = F.when(country == rules.RWANDA, F.col("s_territory"))
    joined = v.join(F.broadcast(s), F.col("v.sector_c") == F.col("s_id"), "left")
    return joined.select(
        F.col("v.id").alias("place_id"),
        country.alias("place_country"),
        F.col("district_c").alias("place_district"),
        F.col("branch_c").alias("place_branch_raw"),
        branch.alias("place_branch"),
        territory.alias("place_territory"),
        F.when(country == rules.RWANDA, territory).otherwise(branch).alias("place_unit"),
    )


def with_place(df: DataFrame, t: Tables, key: str, how: str = "left") -> DataFrame:
    """Attach the place columns of ``df[key]`` (a location id). The lookup is broadcast: its size is fixed."""
    places = F.broadcast(place_lookup(t))
    return df.join(places, df[key] == places["place_id"], how).drop("place_id")


# Where rows go whose place is none of the managed units; it counts in its country's totals.
UNASSIGNED = "Unassigned"


def unit_key(unit: Column | str) -> Column:
    """A unit's name for comparison: trimmed, without a closing ``Branch``, in lower case."""
    return F.lower(F.trim(F.regexp_replace(unit, r"(?i)\s*\bbranch\s*$", "")))


def in_managed_units(df: DataFrame, units: DataFrame) -> DataFrame:
    """Replace ``unit`` as typed by the managed unit of (country, unit) that it stands for, else UNASSIGNED.

    The managed units come from the fixed-size target tables, so they are broadcast.
    """
    known = units.groupBy(F.col("country").alias("_country"), unit_key("unit").alias("_key")).agg(
        F.min("unit").alias("_managed"))
    matched = df.join(F.broadcast(known), (F.col("country") == F.col("_country")) & (unit_key("unit") == F.col("_key")), "left")
    return matched.withColumn("unit", F.coalesce("_managed", F.lit(UNASSIGNED))).drop("_country", "_key", "_managed")


def branch_of_district(district_branches: Mapping[str, str] | None) -> Column:
    """The branch that ``district_c`` reports to, null where the mapping has none."""
    pairs = [F.lit(text) for pair in (district_branches or {}).items() for text in pair]
    return F.create_map(*pairs)[F.col("district_c")] if pairs else F.lit(None).cast("string")


def branch_for_builds(t: Tables, district_branches: Mapping[str, str] | None = None) -> DataFrame:
    """Branch of each location as the branch build report reads it.

    Uganda: the trimmed ``branch_c``, else the branch its district reports to by
    ``district_branches``, else the district.  Kenya: the district.
    """
    loc = t.locations
    return loc.select(
        F.col("id").alias("place_id"),
        F.coalesce(trimmed("branch_c"), branch_of_district(district_branches), F.col("district_c")).alias("uganda_branch"),
        F.col("district_c").alias("kenya_branch"),
    )


def location_ancestry(t: Tables) -> DataFrame:
    """Resolve every place to its top ancestor through parent links.

    Walks all chains together, one parent step per join of the (fixed-size)
    place table, until every chain has ended at a root, a missing parent
    (broken) or a repeated id (cycle).  The path travelled is carried as an
    array so cycles are caught exactly.
    """
    spark = t.spark
    parents = F.broadcast(t.locations.select(F.col("id").alias("_pid"), F.col("sector_c").alias("_psector")))
    state = t.locations.select(
        F.col("id"), F.col("id").alias("cur"), F.col("sector_c").alias("nxt"),
        F.lit(0).cast("long").alias("depth"), F.array(F.col("id")).alias("path"),
        F.lit(None).cast("string").alias("status"),
    )
    done = None
    step = 0
    while True:
        active = state.filter(F.col("status").isNull())
        probe = active.join(parents, F.col("nxt") == F.col("_pid"), "left")
        status = (
            F.when(F.col("nxt").isNull(), F.lit("root"))
            .when(F.col("_pid").isNull(), F.lit("broken"))
            .when(F.array_contains("path", F.col("nxt")), F.lit("cycle"))
        )
        probe = probe.withColumn("status", status)
        finished = probe.filter(F.col("status").isNotNull()).select("id", "cur", "depth", "status")
        done = finished if done is None else done.unionByName(finished)
        state = probe.filter(F.col("status").isNull()).select(
            "id", F.col("nxt").alias("cur"), F.col("_psector").alias("nxt"), (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array("nxt")).alias("path"), "status",
        )
        state = checkpointed(state) if step % 8 == 7 else state
        step += 1
        if state.isEmpty():
            break
    cyc = F.col("status") == "cycle"
    return done.select(
        "id",
        F.when(cyc, F.lit(None).cast("string")).otherwise(F.col("cur")).alias("root_id"),
        F.when(cyc, F.lit(None).cast("long")).otherwise(F.col("depth")).alias("depth"),
        (F.col("status") == "broken").alias("broken"),
        cyc.alias("cycle"),
    )
