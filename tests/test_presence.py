"""Head counts from week bits and from running entries and exits, against counting the persons of every period."""

import datetime as dt
import random

import pytest

from fieldscope.operators.presence import rolling_head_count

MONTHS = [dt.date(2026, 7, 1), dt.date(2026, 8, 1), dt.date(2026, 9, 1)]
AS_OF = dt.date(2026, 9, 17)  # the third week of September has started, the fourth has not


def test_rolling_head_count_equals_sets(spark):
    rng = random.Random(3)
    seen = {(g, p, w) for g in "ab" for p in range(12) for w in range(20) if rng.random() < 0.12}
    seen |= {("a", None, 3), ("a", None, 4)}  # unknown persons count as one
    frame = spark.createDataFrame(sorted(seen, key=str), "g string, p int, w int")
    grid = spark.createDataFrame([(g, w) for g in "abc" for w in range(20)], "g string, w int")
    got = {(r["g"], r["w"]): (r["heads"], r["heads_before"]) for r in rolling_head_count(frame, grid, ["g"], "p", "w", 4).collect()}

    def heads(g, last):
        return len({p for h, p, w in seen if h == g and last - 4 < w <= last})

    assert got == {(g, w): (heads(g, w), heads(g, w - 4)) for g in "abc" for w in range(20)}


@pytest.fixture(scope="module")
def tallies():
    """Random tallies of two units of one district; the last person is unknown."""
    rng = random.Random(5)
    rows = []
    for unit in ("North", "South"):
        for person in [f"p{k}" for k in range(25)] + [None]:
            for month in MONTHS:
                for week in (1, 2, 3, 4):
                    if month == MONTHS[2] and week == 4:
                        continue
                    for kind in ("sold", "collected", "built", "ts", "pay", "onsite", "cash"):
                        if rng.random() < 0.15:
                            rows.append((unit, month, week, kind, person, float(rng.choice([5_000, 20_000, 60_000]))))
    return rows
