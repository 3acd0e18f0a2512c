"""Cash received per country, unit and payment day, maintained from the instalment feed.

Instalments stream in; plans, contracts and places are the current tables,
joined stream-to-static.  Repeated instalment ids are dropped with streaming
state; each micro-batch's updated days are upserted into a table partitioned
by payment month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cash import place_instalments, valid_instalments
from ..sources.tables import Tables
from ..sources.stored import read_table
from .feeds import read_feed, run_available, state_root, upsert_partitions

CASH_DAY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("date_paid", T.DateType()), T.StructField("cash", T.DoubleType()),
    T.StructField("lines", T.LongType()), T.StructField("month", T.DateType()),
])


def daily_cash(placed: DataFrame) -> DataFrame:
    """Cash and line count per country, unit and payment day (batch or streaming input)."""
    return placed.groupBy("country", "unit", F.col("date_paid_c").alias("date_paid")).agg(
        F.sum(F.coalesce(F.col("installment_amount_c"), F.lit(0.0))).alias("cash"),
        F.count(F.lit(1)).alias("lines"),
    )


def unit_cash_daily_stream(spark: SparkSession, source: str, root: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Run the cash stream over everything available and return the maintained table."""
    root = root or state_root(spark, "unit_cash_daily", source)
    table = f"{root}/table"
    current = Tables(spark, source)
    feed = valid_instalments(read_feed(spark, source, "instalments", max_files_per_batch), None)
    updates = daily_cash(place_instalments(feed.dropDuplicates(["id"]), current))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "country", "unit", "date_paid", F.col("cash").cast("double").alias("cash"),
            F.col("lines").cast("long").alias("lines"), F.trunc("date_paid", "month").alias("month"),
        )
        upsert_partitions(rows, table, ["country", "unit", "date_paid"], "month", CASH_DAY_SCHEMA)

    run_available(
        updates.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
    )
    return read_table(spark, table, CASH_DAY_SCHEMA).select("country", "unit", "date_paid", "cash", "lines")


def unit_cash_daily_batch(t: Tables) -> DataFrame:
    """The same result computed in one batch, for checking the stream."""
    return daily_cash(place_instalments(valid_instalments(t.instalments, None).dropDuplicates(["id"]), t)).select(
        "country", "unit", "date_paid", "cash", "lines"
    )
