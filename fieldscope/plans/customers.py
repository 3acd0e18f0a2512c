"""Find contracts by any part of a customer's name, phone number or sales officer, however typed.

The search table holds one row for every three neighbouring characters of every field, sorted by them.  A search reads
only the rows of the rarest three characters of its term and compares the whole term there, so it never scans all
customers.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..sources import stored
from ..sources.tables import Tables

GRAM = 3
FIELDS = {"in_name": ("customer_name",), "in_phone": ("customer_phone", "customer_mobile_phone"),
          "in_officer": ("customer_sales_officer_name",)}
FOUND = "term string, contract_id string, in_name boolean, in_phone boolean, in_officer boolean"


def compared_form(text: str | None) -> str | None:
    """Lower case without accents and without anything but letters and digits."""
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if c.isalnum())


@pandas_udf(T.StringType())
def _compared(texts: pd.Series) -> pd.Series:
    return texts.map(compared_form)


def search_table(t: Tables) -> DataFrame:
    """Every run of three characters in every field: ``gram``, ``contract_id``, ``field`` and the field's compared ``text``."""
    fields = F.array(*(F.struct(F.lit(field).alias("field"), F.col(column).alias("raw"))
                       for field, columns in FIELDS.items() for column in columns))
    typed = t.table("customers").select(F.col("opportunity_id").alias("contract_id"), F.inline(fields)).filter("raw IS NOT NULL")
    texts = typed.select("contract_id", "field", _compared("raw").alias("text")).filter(F.length("text") >= GRAM)
    grams = F.expr(f"array_distinct(transform(sequence(1, length(text) - {GRAM - 1}), i -> substring(text, i, {GRAM})))")
    return texts.select(F.explode(grams).alias("gram"), "contract_id", "field", "text")


def store_search_table(t: Tables, table: str) -> None:
    """Build the search table and put it in place of the previous one."""
    # The contract splits the rows of very frequent runs over several files.
    order = ["gram", "contract_id"]
    stored.replace_table(search_table(t).repartitionByRange(*order).sortWithinPartitions(*order), table)


def find_customers(spark: SparkSession, table: str, terms: Sequence[str]) -> DataFrame:
    """Contracts in whose customer data each term occurs, and where; terms of fewer than three letters find nothing."""
    index = stored.read_table(spark, table)
    wanted = {term: form for term in dict.fromkeys(terms) if (form := compared_form(term)) and len(form) >= GRAM}
    grams = {form: {form[k:k + GRAM] for k in range(len(form) - GRAM + 1)} for form in wanted.values()}
    every = sorted(set().union(*grams.values())) if grams else []
    # A few rows: one per three characters of the terms.
    sizes = {row["gram"]: row["count"] for row in index.filter(F.col("gram").isin(every)).groupBy("gram").count().collect()} if every else {}
    rarest = {form: min(own, key=lambda gram: (sizes.get(gram, 0), gram)) for form, own in grams.items()}
    if not wanted:
        return spark.createDataFrame([], FOUND)
    asked = spark.createDataFrame([(term, form, rarest[form]) for term, form in wanted.items()], "term string, form string, gram string")
    hits = index.filter(F.col("gram").isin(sorted({*rarest.values()}))).join(F.broadcast(asked), "gram").filter(F.col("text").contains(F.col("form")))
    return hits.groupBy("term", "contract_id").agg(*(F.bool_or(F.col("field") == field).alias(field) for field in FIELDS))
