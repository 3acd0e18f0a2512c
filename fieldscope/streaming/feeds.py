"""Reading replicated tables as change feeds with Structured Streaming, and upserting results.

A feed is a folder of Parquet change files (or one ``<name>.parquet`` file in
a data folder).  Streams run with ``availableNow``: they process every file
not yet recorded in their checkpoint, then stop, so a rerun resumes where the
last one ended and never applies a file twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from ..sources import schemas
from ..sources.stored import read_table, replace_partitions


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_feed(spark: SparkSession, source: str, name: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the change files of table ``name`` under ``source``."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    table_path = f"{source}/{name}.parquet"
    if _is_dir(spark, table_path):
        return reader.parquet(table_path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and result folder of a streaming job over one source (shared checkpoint folder)."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return scratch_path(spark, "fieldscope", "streams", job, tag)


def run_available(stream_writer) -> None:
    """Process everything available now, then stop; errors propagate."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_partitions(batch: DataFrame, table: str, keys: list[str], partition_col: str, schema: T.StructType) -> None:
    """Upsert ``batch`` rows by ``keys`` into a stored table partitioned by ``partition_col``.

    Only partitions that the batch touches are written anew: their stored rows
    lose the keys that the batch carries, and the batch rows take their place.
    A batch that was stopped leaves the table as it was, and applying one twice
    changes nothing.
    """
    spark = batch.sparkSession
    # Compute the micro-batch once: it is read again below, and recomputing it would re-read stream state.
    batch = batch.persist()
    try:
        # One value per month, district or the like: few, whatever the size of the batch.
        touched = [row[0] for row in batch.select(F.col(partition_col).cast("string")).distinct().collect()]
        if not touched:
            return
        kept = read_table(spark, table, schema, ["none" if value is None else value for value in touched])
        merged = kept.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*schema.fieldNames()))
        replace_partitions(merged.select(*schema.fieldNames()), table, F.col(partition_col))
    finally:
        batch.unpersist()
