"""Reference SQL kept beside the jobs it checks.

Each ``<name>.sql`` file in the package states, in plain DuckDB SQL over the
input tables, what the job of that name returns.  The tests run both and
compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_text(relative_path: str) -> str:
    """Text of a reference SQL file inside the package, e.g. ``plans/completed_value_daily.sql``."""
    package, _, name = relative_path.rpartition("/")
    root = resources.files("fieldscope")
    for part in package.split("/") if package else []:
        root = root / part
    return (root / name).read_text(encoding="utf-8")
