"""Reading the replicated tables.

``Tables`` is the bundle every job takes: one lazily read DataFrame per input
table, each read with its declared schema so filters and column pruning reach
the Parquet scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema((schemas.TABLE_SCHEMAS | schemas.MORE_SCHEMAS)[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """The input tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.folder, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A bundle that reads the given frames in place of those tables."""
        return Tables(self.spark, self.folder, {**self._overrides, **frames})

    @cached_property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @cached_property
    def payment_plans(self) -> DataFrame:
        return self.table("payment_plans")

    @cached_property
    def instalments(self) -> DataFrame:
        return self.table("instalments")

    @cached_property
    def qa_checks(self) -> DataFrame:
        return self.table("qa_checks")

    @cached_property
    def timesheets(self) -> DataFrame:
        return self.table("timesheets")

    @cached_property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def record_types(self) -> DataFrame:
        return self.table("record_types")

    @cached_property
    def territory_targets(self) -> DataFrame:
        return self.table("territory_targets")

    @cached_property
    def branch_targets(self) -> DataFrame:
        return self.table("branch_targets")

    @cached_property
    def pl_lines(self) -> DataFrame:
        return self.table("pl_lines")

    @cached_property
    def budget_sheet(self) -> DataFrame:
        return self.table("budget_sheet")


def not_true(flag: str) -> Column:
    """A soft-delete flag that is false or null: the row stays."""
    return ~F.coalesce(F.col(flag), F.lit(False))


def is_false(flag: str) -> Column:
    """A soft-delete flag that is exactly false: a null flag drops the row."""
    return F.col(flag) == F.lit(False)


def live_contracts(t: Tables) -> DataFrame:
    """Contracts not soft-deleted by replication (a null flag drops the row)."""
    return t.contracts.filter(is_false("_fivetran_deleted"))


def live_plans(t: Tables) -> DataFrame:
    return t.payment_plans.filter(is_false("_fivetran_deleted") & not_true("is_deleted"))


def live_instalments(t: Tables) -> DataFrame:
    return t.instalments.filter(is_false("_fivetran_deleted") & not_true("is_deleted"))


def live_qa_checks(t: Tables) -> DataFrame:
    return t.qa_checks.filter(is_false("_fivetran_deleted") & not_true("is_deleted"))


def distinct_copies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop repeated copies of timesheet lines.

    Lines that share an id are exact copies, so removing copies is a plain
    ``distinct`` over the columns a job needs (``id`` always kept).  Unlike a
    keep-one-per-id deduplication, it runs as a hash aggregate on the keys,
    with no sort and no per-column ``first``.

    Most lines have no copy, so counting them out before the shuffle would only
    fill the memory of the tasks that read them: copies are brought together first.
    """
    if columns is not None:
        df = df.select("id", *[c for c in columns if c != "id"])
    return df.repartition(*df.columns).distinct()
