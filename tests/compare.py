"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "contracts", "payment_plans", "instalments", "qa_checks", "timesheets", "staff", "locations",
    "record_types", "territory_targets", "branch_targets", "pl_lines", "budget_sheet",
)


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in got]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else round(v, digits - 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_equal(left: list[tuple], right: list[tuple], digits: int = 4) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a, only_b = a - b, b - a
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"spark-only {list(only_a.items())[:5]}; sql-only {list(only_b.items())[:5]}"
    )
