"""Jobs for SQL users: every job is a view under its own name.

A view is made when a query first names it, so publishing a hundred jobs costs
nothing.  The product classifier is a SQL function, and queries can take named
parameters where a null means "all".
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.products import register_sql_function


def query_jobs(spark: SparkSession, data_dir: str, jobs: dict[str, Callable[[SparkSession, str], DataFrame]],
               sql: str, **params) -> DataFrame:
    """Run SQL over the jobs that it names (name: function of (spark, data_dir)), with named parameters."""
    register_sql_function(spark)
    for name in sorted(jobs.keys() & set(re.findall(r"\w+", sql))):
        jobs[name](spark, data_dir).createOrReplaceTempView(name)
    return spark.sql(sql, args=params)


# A parameterised read as SQL users write it: a null parameter means every value.
TERRITORY_MONTH_SQL = """
SELECT *
FROM territory_capacity_monthly
WHERE (:territory IS NULL OR territory = :territory)
  AND (:month IS NULL OR month = :month)
"""


def publish_function(result: DataFrame, name: str, filters: Sequence[str]) -> None:
    """Make a result a table function of SQL: ``SELECT * FROM name(p_country => 'Kenya')``.

    There is one optional parameter per filter column, ``p_`` and its name; null means all.  The filters reach the
    result's own plan, so a stored result is read only where they allow.
    """
    rows = f"{name}_rows"
    result.createOrReplaceTempView(rows)
    parameters = ", ".join(f"p_{column} {result.schema[column].dataType.simpleString()} DEFAULT NULL" for column in filters)
    wanted = " AND ".join(f"(p_{column} IS NULL OR {column} = p_{column})" for column in filters)
    result.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE RETURN SELECT * FROM {rows} WHERE {wanted}")
