"""Product classification of free product text.

The rule is an ordered ``CASE`` built from native Spark expressions, so it
stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules


def _as_col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def product_text(old: str = "product_interest_c", new: str = "new_product_interest_c") -> Column:
    """The product text a contract is classified on: the old field, else the new one."""
    return F.coalesce(F.col(old), F.col(new))


def product_class(text: Column | str) -> Column:
    """Classify product text; the first matching rule wins.

    Substring tests ignore case; the name lists match exactly, so case and
    surrounding spaces matter.
    """
    t = _as_col(text)
    low = F.lower(t)
    return (
        F.when(t.isNull(), F.lit("Unknown"))
        .when(low.contains("repair") | t.isin(*rules.REPAIR_NAMES), F.lit("Repair"))
        .when(low.contains("paint"), F.lit("Paint"))
        .when(low.contains("plaster"), F.lit("Plaster"))
        .when(low.contains("floor") | t.isin(*rules.FLOOR_NAMES), F.lit("Floor"))
        .when(low.contains("house"), F.lit("House"))
        .otherwise(F.lit("Other"))
    )


def contract_product_class() -> Column:
    """Class of a contract row, classified on old-then-new product text."""
    return product_class(product_text())


def equivalent_area(area: Column | str, klass: Column | str) -> Column:
    """Equivalent area of any product: floors 1.0, everything else 0.333; null area is 0."""
    a = F.coalesce(_as_col(area), F.lit(0.0))
    return a * F.when(_as_col(klass) == "Floor", F.lit(rules.FLOOR_WEIGHT)).otherwise(F.lit(rules.OTHER_WEIGHT))


def scored_area(area: Column | str, klass: Column | str) -> Column:
    """Scored equivalent area: Floor 1.0, Plaster 0.333, anything else 0."""
    a = F.coalesce(_as_col(area), F.lit(0.0))
    k = _as_col(klass)
    return (
        F.when(k == "Floor", a * F.lit(rules.FLOOR_WEIGHT))
        .when(k == "Plaster", a * F.lit(rules.OTHER_WEIGHT))
        .otherwise(F.lit(0.0))
    )


def register_sql_function(spark) -> None:
    """Expose the classifier to SQL users as ``product_class(text)``."""
    spark.sql(_PRODUCT_CLASS_SQL_FUNCTION)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_PRODUCT_CLASS_SQL_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION product_class(text STRING) RETURNS STRING RETURN
  CASE
    WHEN text IS NULL THEN 'Unknown'
    WHEN lower(text) LIKE '%repair%' OR text IN ({_sql_list(rules.REPAIR_NAMES)}) THEN 'Repair'
    WHEN lower(text) LIKE '%paint%' THEN 'Paint'
    WHEN lower(text) LIKE '%plaster%' THEN 'Plaster'
    WHEN lower(text) LIKE '%floor%' OR text IN ({_sql_list(rules.FLOOR_NAMES)}) THEN 'Floor'
    WHEN lower(text) LIKE '%house%' THEN 'House'
    ELSE 'Other'
  END
"""
