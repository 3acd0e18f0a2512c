"""The daily rebuild of stored tables, the recent-month refresh and the delimited export."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules
from ..functions.dates import add_months
from ..operators.contracts import contract_master
from ..operators.targets import branch_capacity_targets, country_budget
from ..sources import sinks, stored
from ..sources.loader import load_replicated_tables, loaded_folder
from ..sources.tables import Tables
from .capacity import months_touched_since, territory_capacity_monthly
from .finance import branch_financials, completed_value_daily, country_financials

TERRITORY_CAPACITY_STORED = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("territory", T.StringType()),
    T.StructField("district", T.StringType()), T.StructField("manager", T.StringType()),
    T.StructField("builds_completed", T.LongType()), T.StructField("sqme_built", T.DoubleType()),
    T.StructField("masons_active", T.LongType()), T.StructField("mason_sqm", T.DoubleType()),
    T.StructField("has_targets", T.BooleanType()), T.StructField("build_target", T.DoubleType()),
    T.StructField("sqme_target", T.DoubleType()), T.StructField("min_masons", T.DoubleType()),
    T.StructField("masons_short", T.DoubleType()), T.StructField("builds_per_mason", T.DoubleType()),
    T.StructField("built_at", T.TimestampType()),
])


def refresh_recent_months(
    t: Tables, table_path: str, as_of: _dt.date = rules.DEFAULT_AS_OF, hot_months: int = 3, stamp: _dt.datetime | None = None
) -> DataFrame:
    """Keep a stored territory capacity table current by recomputing only its latest months.

    Hot months are ``as_of``'s month and the ``hot_months - 1`` before it.
    Their partitions are replaced whole; older partitions stay as stored.
    Until a first run has finished, every month is computed.  Rows written by the run
    carry its start time in ``built_at``.
    """
    spark = t.spark
    stamp = stamp or sinks.run_stamp()
    fresh = territory_capacity_monthly(t, as_of).withColumn("built_at", F.lit(stamp).cast("timestamp"))
    fresh = fresh.select(*TERRITORY_CAPACITY_STORED.fieldNames())
    this_month = as_of.replace(day=1)
    hot = [add_months(this_month, -i) for i in range(hot_months)]
    first_run = stored.manifest(spark, table_path) is None
    stored.replace_partitions(fresh, table_path, F.col("month"), None if first_run else hot)
    return stored.read_table(spark, table_path, TERRITORY_CAPACITY_STORED)


def refresh_changed_months(t: Tables, table_path: str, last_run: _dt.date, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Keep a stored territory capacity table right by recomputing just the months that rows since ``last_run`` touch.

    Pay approved five months late changes a month of five months ago; this finds it by the day its row was replicated.
    The table starts from the rows before ``last_run``.  All touched months are replaced by one commit, so a run that
    stops leaves every month as it was.  ``refreshed`` marks the rows of touched months.
    """
    def before(table: DataFrame) -> DataFrame:
        return table.filter(F.col("_fivetran_synced") < F.lit(last_run).cast("timestamp"))

    if stored.manifest(t.spark, table_path) is None:
        earlier = t.with_tables(contracts=before(t.contracts), timesheets=before(t.timesheets))
        stored.replace_partitions(territory_capacity_monthly(earlier, as_of), table_path, F.col("month"))
    touched = months_touched_since(t, last_run)
    if touched:
        stored.replace_partitions(territory_capacity_monthly(t, as_of, touched), table_path, F.col("month"), touched)
    schema = T.StructType([field for field in TERRITORY_CAPACITY_STORED if field.name != "built_at"])
    return stored.read_table(t.spark, table_path, schema).withColumn("refreshed", F.col("month").isin(touched))


def export_completed_value(t: Tables, out_dir: str, sep: str = ",") -> DataFrame:
    """Export the daily completed-value table as delimited text, one folder per country, and read it back."""
    df = completed_value_daily(t)
    sinks.export_delimited(df, out_dir, sep=sep, by="country")
    columns = [f for f in df.schema.fields if f.name != "country"]
    back = sinks.read_delimited(t.spark, out_dir, T.StructType(columns + [T.StructField("country", T.StringType())]), sep)
    return back.select(*df.columns)


# Steps of the nightly rebuild in dependency order.
NIGHTLY_STEPS = (
    "load_replicated_tables", "contract_master", "country_budget", "branch_capacity_targets",
    "country_financials", "branch_financials", "refresh_recent_months",
)

STEP_ROWS = "table_name string, rows_written bigint"


def _step_marker(root: str, step: str, as_of: _dt.date) -> str:
    return f"{root}/_steps/{as_of.isoformat()}/{step}"


def nightly_build(spark: SparkSession, raw: Tables, root: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Load live tables, then rebuild stored tables in dependency order; resumable after a stop.

    Each finished step leaves a marker holding its row counts.  A rerun with
    the same ``as_of`` skips finished steps and starts at the first
    unfinished one; each stored table is published whole.
    """
    builders = {
        "contract_master": lambda live: contract_master(live),
        "country_budget": lambda live: country_budget(live, as_of.year),
        "branch_capacity_targets": lambda live: branch_capacity_targets(live, as_of.year),
        "country_financials": lambda live: country_financials(live, as_of),
        "branch_financials": lambda live: branch_financials(live, as_of),
    }
    for step in NIGHTLY_STEPS:
        marker = _step_marker(root, step, as_of)
        if stored.manifest(spark, marker) is not None:
            continue
        if step == "load_replicated_tables":
            counts = load_replicated_tables(spark, raw, f"{root}/loaded")
            rows = [("live_" + r["table_name"], r["rows_live"]) for r in counts.collect()]
            stored.replace_table(spark.createDataFrame(rows, STEP_ROWS).coalesce(1), marker)
            continue
        live = Tables(spark, f"{loaded_folder(spark, f'{root}/loaded')}/live")
        if step == "refresh_recent_months":
            table = refresh_recent_months(live, f"{root}/stored/territory_capacity_monthly", as_of)
            rows = [(step, table.count())]
        else:
            rows = [(step, stored.publish(builders[step](live), f"{root}/stored/{step}", step).count())]
        stored.replace_table(spark.createDataFrame(rows, STEP_ROWS).coalesce(1), marker)
    steps = (stored.read_table(spark, _step_marker(root, s, as_of)) for s in NIGHTLY_STEPS)
    done = reduce(DataFrame.unionAll, steps)
    return done.select("table_name", "rows_written", F.lit(as_of).alias("as_of"))
