"""Product classification: first matching rule wins; substrings ignore case, name lists do not."""

import pytest
from pyspark.sql import functions as F

from fieldscope.functions.products import equivalent_area, product_class, register_sql_function, scored_area

CASES = [
    (None, "Unknown"),
    ("Floor repair", "Repair"),
    ("Rescreed", "Repair"),
    ("rescreed", "Other"),
    ("Paint_Interior_Cash", "Paint"),
    ("Plaster_Paint", "Paint"),
    ("Ceiling plaster_Interior", "Plaster"),
    ("floor_premium_cash", "Floor"),
    ("Ishema", "Floor"),
    ("Ishema ", "Other"),
    ("ISHEMA", "Other"),
    ("House_Standard_Loan", "House"),
    ("Full House", "House"),
    ("Bathroom tiles", "Other"),
    ("", "Other"),
    ("   ", "Other"),
    ("Subcontract Institutional - Partial LOMA", "Floor"),
]


def test_classifier_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    got = {r["text"]: r["cls"] for r in df.select("text", product_class(F.col("text")).alias("cls")).collect()}
    for text, expected in CASES:
        assert got[text] == expected, text


def test_sql_function_matches_column_rule(spark):
    register_sql_function(spark)
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    df.createOrReplaceTempView("product_texts")
    rows = spark.sql("SELECT text, product_class(text) AS cls FROM product_texts").collect()
    expected = dict(CASES)
    for r in rows:
        assert r["cls"] == expected[r["text"]]


@pytest.mark.parametrize("klass,area,eq,scored", [
    ("Floor", 10.0, 10.0, 10.0),
    ("Plaster", 10.0, 3.33, 3.33),
    ("Paint", 10.0, 3.33, 0.0),
    ("Floor", None, 0.0, 0.0),
])
def test_area_weights(spark, klass, area, eq, scored):
    df = spark.createDataFrame([(klass, area)], "k string, a double")
    r = df.select(equivalent_area("a", "k").alias("eq"), scored_area("a", "k").alias("sc")).first()
    assert r["eq"] == pytest.approx(eq)
    assert r["sc"] == pytest.approx(scored)
