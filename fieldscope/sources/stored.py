"""Stored tables that a stopped run cannot harm.

Every write goes to a folder of its own under ``<table>/data``.  It becomes part of the table by one small manifest,
which names the folders that hold each partition and appears under its final name in a single rename.  Nothing that a
manifest names is ever overwritten or deleted, so readers see the table before a commit or after it, and a run that
stops in between leaves the old one.  Folders that no current manifest names can be removed by whoever owns the store.

Paths are Hadoop paths: local folders in tests, a shared file system or object store on a cluster.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The partition of a table that is only ever replaced whole.
WHOLE = ""


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _manifest_names(spark: SparkSession, table: str) -> list[str]:
    fs, path = _file_system(spark, table)
    folder = path(f"{table}/manifests")
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return sorted(name for name in names if name.endswith(".json"))


def manifest(spark: SparkSession, table: str) -> dict[str, str] | None:
    """Folder by partition of the latest commit; None before the first."""
    names = _manifest_names(spark, table)
    if not names:
        return None
    lines = spark.read.text(f"{table}/manifests/{names[-1]}").collect()
    return json.loads("".join(row["value"] for row in lines))


def _commit(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    names = _manifest_names(spark, table)
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    fs, path = _file_system(spark, table)
    unfinished = path(f"{table}/manifests/{uuid.uuid4().hex}.tmp")
    out = fs.create(unfinished, False)
    out.write(bytearray(json.dumps(folders, sort_keys=True).encode()))
    out.close()
    if not fs.rename(unfinished, path(f"{table}/manifests/{number:010d}.json")):
        raise RuntimeError(f"another run has changed {table} meanwhile")


def replace_table(df: DataFrame, table: str) -> None:
    """Store ``df`` as the whole table."""
    folder = f"{table}/data/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    _commit(df.sparkSession, table, {WHOLE: folder})


def replace_partitions(df: DataFrame, table: str, key: Column, replaced: list | None = None) -> None:
    """Store ``df`` in place of the partitions that it has rows in, or of exactly the ``replaced`` ones.

    ``key`` gives a row's partition.  Replaced partitions without a row are gone afterwards.
    """
    spark = df.sparkSession
    folder = f"{table}/data/{uuid.uuid4().hex}"
    if replaced is not None:
        df = df.where(key.isin(*replaced))
    df.withColumn("_part", F.coalesce(key.cast("string"), F.lit("none"))).write.partitionBy("_part").parquet(folder)
    fs, path = _file_system(spark, folder)
    written = [status.getPath().getName() for status in fs.listStatus(path(folder)) if status.isDirectory()]
    folders = manifest(spark, table) or {}
    for value in replaced or ():
        folders.pop(f"_part={value}", None)
    _commit(spark, table, folders | {name: f"{folder}/{name}" for name in written if name.startswith("_part=")})


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None,
               partitions: list | None = None) -> DataFrame:
    """The table as of its latest commit, or only some of its partitions.

    Without a commit, or with no partition left, the table is empty if a ``schema`` is given, and else an error.
    """
    folders = manifest(spark, table)
    if folders is None and schema is None:
        raise FileNotFoundError(f"no stored table at {table}")
    wanted = [folder for name, folder in (folders or {}).items()
              if partitions is None or name in {f"_part={value}" for value in partitions}]
    if not wanted and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Each folder is read by itself, so the partition does not come back as a column.
    return reader.option("recursiveFileLookup", "true").parquet(*wanted)


def publish(df: DataFrame, table: str, view: str) -> DataFrame:
    """Store ``df`` as the whole table and keep ``view`` as the name that readers query; return the stored rows."""
    replace_table(df, table)
    stored = read_table(df.sparkSession, table)
    stored.createOrReplaceTempView(view)
    return stored
