"""Running approved pay per mason and business week, maintained from the timesheet feed.

The stream drops repeated line ids with streaming state (no watermark, so a
late line is never dropped however old its week), aggregates per mason and
week in update mode, and upserts each micro-batch's updated weeks into a
stored table partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dates
from ..sources.stored import read_table
from .feeds import read_feed, run_available, state_root, upsert_partitions

PAY_WEEK_SCHEMA = T.StructType([
    T.StructField("mason_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("week_no", T.LongType()), T.StructField("week_start", T.DateType()),
    T.StructField("week_end", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("approved_lines", T.LongType()), T.StructField("approved_pay", T.DoubleType()),
])


def weekly_pay(lines: DataFrame) -> DataFrame:
    """Lines, approved lines and approved pay per mason and business week of end date.

    Works on a batch or a streaming DataFrame of distinct, counted lines.
    """
    approved = (F.col("status") == "Approved") & (F.col("is_deleted") == F.lit(False))
    df = lines.withColumns({"month": dates.month_start("end_date"), "week_no": dates.week_no("end_date")})
    return df.groupBy("mason_id", "month", "week_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(approved).alias("approved_lines"),
        F.sum(F.when(approved, F.coalesce(F.col("amount_of_payment"), F.lit(0.0))).otherwise(0.0)).alias("approved_pay"),
    )


def counted_lines(df: DataFrame) -> DataFrame:
    return df.filter(
        (F.col("fivetran_deleted") == F.lit(False)) & F.col("mason_id").isNotNull() & F.col("end_date").isNotNull()
    )


def _with_bounds(df: DataFrame) -> DataFrame:
    return df.select(
        "mason_id", "month", F.col("week_no").cast("long").alias("week_no"),
        dates.week_start("month", "week_no").alias("week_start"),
        dates.week_end("month", "week_no").alias("week_end"),
        F.col("lines").cast("long").alias("lines"),
        F.col("approved_lines").cast("long").alias("approved_lines"),
        F.col("approved_pay").cast("double").alias("approved_pay"),
    )


def mason_weekly_pay_stream(spark: SparkSession, source: str, root: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Run the pay stream over everything available and return the maintained table."""
    root = root or state_root(spark, "mason_weekly_pay", source)
    table = f"{root}/table"
    feed = counted_lines(read_feed(spark, source, "timesheets", max_files_per_batch))
    updates = weekly_pay(feed.dropDuplicates(["id"]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(_with_bounds(batch), table, ["mason_id", "month", "week_no"], "month", PAY_WEEK_SCHEMA)

    run_available(
        updates.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
    )
    return read_table(spark, table, PAY_WEEK_SCHEMA)


def mason_weekly_pay_batch(timesheets: DataFrame) -> DataFrame:
    """The same result computed in one batch, for checking the stream."""
    return _with_bounds(weekly_pay(counted_lines(timesheets).dropDuplicates(["id"])))
