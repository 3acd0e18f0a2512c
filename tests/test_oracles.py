"""Each job with a reference SQL file beside it must return exactly what the SQL returns."""

from __future__ import annotations

from importlib import resources

import pytest

from compare import duckdb_rows, rows_equal
from fieldscope import jobs


def _reference_sql():
    root = resources.files("fieldscope")
    found = []
    for folder in ("operators", "plans", "sources", "streaming"):
        for entry in (root / folder).iterdir():
            if entry.name.endswith(".sql"):
                found.append((entry.name[:-4], entry.read_text(encoding="utf-8")))
    return sorted(found)


@pytest.mark.parametrize("name,sql", _reference_sql(), ids=[n for n, _ in _reference_sql()])
def test_job_matches_reference_sql(spark, sf_small, name, sql):
    df = getattr(jobs, name)(spark, sf_small)
    left = [tuple(r) for r in df.collect()]
    right = duckdb_rows(sql, sf_small, df.columns)
    ok, message = rows_equal(left, right)
    assert ok, message
