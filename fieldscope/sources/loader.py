"""Load the replicated tables into clean live tables.

Per input table: drop rows a delete flag marks true, drop exact repeats, and
quarantine rows of keyed tables whose id is missing or shared by several
remaining rows.  A run writes all live and quarantine tables anew; they replace
the previous ones together, when the last is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..session import checkpointed
from . import schemas
from .stored import read_table, replace_table
from .tables import Tables

LOAD_COLUMNS = "table_name string, rows_read bigint, rows_deleted bigint, rows_duplicate bigint, rows_quarantined bigint, rows_live bigint"


def _deleted(df: DataFrame):
    flags = [F.coalesce(F.col(f), F.lit(False)) for f in schemas.DELETE_FLAGS if f in df.columns]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def tag_rows(df: DataFrame, keyed: bool) -> DataFrame:
    """Distinct remaining rows with ``_copies`` (how many times each appeared) and ``_status``.

    Deleted rows are counted apart by the caller.  Status is ``live``,
    ``null key`` or ``repeated key``.
    """
    cols = df.columns
    remaining = df.filter(~_deleted(df))
    distinct = remaining.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    if not keyed:
        return distinct.withColumn("_status", F.lit("live"))
    key = cols[0]
    # Rows without a key are told apart by a hash, so that they do not meet in one task.
    holders = F.count(F.lit(1)).over(Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(*cols))))
    status = (
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(holders > 1, F.lit("repeated key"))
        .otherwise(F.lit("live"))
    )
    return distinct.withColumn("_status", status)


def load_replicated_tables(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write one live and one quarantine table per input under ``out_dir``; return the row counts.

    :func:`loaded_folder` names the folder of the latest finished run, which
    holds ``live/<name>.parquet`` (so a :class:`Tables` over its ``live``
    reads them) and ``quarantine/<name>.parquet``, the latter with reasons.
    """
    counts = []
    run = f"{out_dir}/runs/{uuid.uuid4().hex}"
    for name in schemas.TABLE_SCHEMAS:
        raw = t.table(name)
        read = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(_deleted(raw)).alias("d")).first()
        tagged = checkpointed(tag_rows(raw, name in schemas.KEYED_TABLES))
        cols = raw.columns
        tagged.filter(F.col("_status") == "live").select(*cols).write.parquet(f"{run}/live/{name}.parquet")
        tagged.filter(F.col("_status") != "live").select(*cols, F.col("_status").alias("reason")).write.parquet(
            f"{run}/quarantine/{name}.parquet")
        summary = tagged.agg(
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("dup"),
            F.count_if(F.col("_status") != "live").alias("quar"),
            F.count_if(F.col("_status") == "live").alias("live"),
        ).first()
        counts.append((name, read["n"], read["d"], summary["dup"], summary["quar"], summary["live"]))
    replace_table(spark.createDataFrame([(run,)], "folder string").coalesce(1), f"{out_dir}/current")
    return spark.createDataFrame(counts, LOAD_COLUMNS)


def loaded_folder(spark: SparkSession, out_dir: str) -> str:
    """Where the latest finished run under ``out_dir`` has its live and quarantine tables."""
    return read_table(spark, f"{out_dir}/current").first()["folder"]
