"""Export delimited text and read it back.

Paths are Hadoop paths (local folders in tests, a shared file system or object
store on a cluster), handled through Spark and the Hadoop file-system API.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def export_delimited(df: DataFrame, path: str, sep: str = ",", by: str | None = None) -> None:
    """Write UTF-8 delimited text with a header line, optionally one folder per value of ``by``.

    Fields holding the separator, a quote or a line break are quoted, quotes
    doubled; nulls are empty fields; doubles are written so they read back
    exactly.
    """
    writer = df.write.mode("overwrite").option("header", True).option("sep", sep)
    writer = writer.option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
    # Else the writer trims text.
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if by:
        writer = writer.partitionBy(by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read back text written by :func:`export_delimited` with the given column types."""
    return (
        spark.read.schema(schema)
        .option("header", True).option("sep", sep)
        .option("quote", '"').option("escape", '"').option("multiLine", True).option("encoding", "UTF-8")
        .csv(path)
    )


def run_stamp() -> _dt.datetime:
    """The moment a run starts, in UTC (stored as ``built_at``)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
