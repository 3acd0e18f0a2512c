import datetime as dt

from fieldscope.plans.catalog import publish_function


def test_results_as_sql_functions(spark):
    months = [dt.date(2026, 8, 1), dt.date(2026, 9, 1)]
    result = spark.createDataFrame([(c, m, k) for k, c in enumerate(("Kenya", "Uganda")) for m in months], "country string, month date, n int")
    publish_function(result, "staffing", ["country", "month"])
    count = lambda call: spark.sql(f"SELECT * FROM {call}").count()
    assert (count("staffing()"), count("staffing(p_country => 'Kenya')"), count("staffing(NULL, DATE'2026-09-01')")) == (4, 2, 2)
    assert spark.sql("SELECT n FROM staffing('Uganda', DATE'2026-08-01')").first()["n"] == 1
