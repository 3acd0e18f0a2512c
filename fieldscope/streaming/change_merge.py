"""Apply the replicated contract change feed to a stored table by id.

The stored table keeps every distinct version of a contract, deletes included.
What is current is derived from them: per id the latest sync time that has
exactly one version.  Different versions with the same sync time are a feed
error and are quarantined.  As nothing depends on the order in which versions
arrive, late changes, repeated batches and other batch borders give the same
table.  Versions are stored in buckets by id, and a batch rewrites only the
buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..sources import schemas
from ..sources.stored import read_table, replace_partitions
from .feeds import read_feed, run_available, state_root

BUCKETS = 64
CONTRACT_COLUMNS = schemas.CONTRACTS.fieldNames()


def merge_changes(changes: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Add one batch of contract changes to the stored versions.

    The number of buckets holds for the life of a table; one whose buckets fit a task each suits its size.
    """
    changes = changes.select(*CONTRACT_COLUMNS).persist()
    try:
        bucket = F.pmod(F.xxhash64("id"), F.lit(buckets))
        touched = [row[0] for row in changes.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
        if touched:
            stored = read_table(changes.sparkSession, table, schemas.CONTRACTS, touched)
            replace_partitions(stored.select(*CONTRACT_COLUMNS).unionByName(changes).distinct(), table, bucket)
    finally:
        changes.unpersist()


def contracts_change_merge(spark: SparkSession, source: str, root: str | None = None,
                           max_files_per_batch: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run the change feed over everything available; return one current row per live contract."""
    root = root or state_root(spark, "contracts_change_merge", source)
    feed = read_feed(spark, source, "contracts", max_files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, versions_table(root), buckets)

    run_available(feed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint"))
    return current_contracts(spark, root)


def versions_table(root: str) -> str:
    return f"{root}/versions"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions, each with the number of versions that share its id and sync time."""
    same_time = Window.partitionBy("id", "_fivetran_synced")
    return read_table(spark, versions_table(root), schemas.CONTRACTS).withColumn("_rivals", F.count(F.lit(1)).over(same_time))


def current_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The latest undisputed version of each id, unless it deletes the contract."""
    latest = Window.partitionBy("id").orderBy(F.col("_fivetran_synced").desc())
    current = _versions(spark, root).filter(F.col("_rivals") == 1).withColumn("_rn", F.row_number().over(latest))
    return current.filter((F.col("_rn") == 1) & ~F.coalesce(F.col("_fivetran_deleted"), F.lit(False))).select(*CONTRACT_COLUMNS)


def quarantined_changes(spark: SparkSession, root: str) -> DataFrame:
    """Versions that clash with another one of the same id and sync time."""
    return _versions(spark, root).filter(F.col("_rivals") > 1).select(*CONTRACT_COLUMNS)
