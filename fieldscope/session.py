"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution with skew-join
# splitting and partition coalescing, and ANSI arithmetic.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # Do not record the caller's line for every column expression: large plans are built much faster without.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Remove a checkpoint's files once nothing refers to it, so the shared folder does not grow run after run.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "fieldscope") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stored state, making sure checkpoints go there.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is; without it, a cluster's session is an error, since its executors share
    no other folder.  A local session, as in tests, gets a scratch folder, once
    per process.
    """
    global _LOCAL_SCRATCH
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _LOCAL_SCRATCH is None:
        _LOCAL_SCRATCH = tempfile.mkdtemp(prefix="fieldscope-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_LOCAL_SCRATCH)
    return _LOCAL_SCRATCH


_LOCAL_SCRATCH: str | None = None


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes to cut lineage or keep state."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(scratch_root(spark), *parts)


def checkpointed(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
