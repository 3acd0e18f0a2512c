"""Place tree resolution against a brute-force walk, with made-up broken links and cycles."""

from fieldscope.operators.places import location_ancestry
from fieldscope.sources import schemas
from fieldscope.sources.tables import Tables, distinct_copies


def _walk(parents, start):
    seen, cur, depth = {start}, start, 0
    while True:
        nxt = parents[cur]
        if nxt is None:
            return cur, depth, False, False
        if nxt not in parents:
            return cur, depth, True, False
        if nxt in seen:
            return None, None, False, True
        seen.add(nxt)
        cur, depth = nxt, depth + 1


def test_ancestry_matches_walk(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    # Made-up places: a chain of three, a loop of two, a self loop and a dangling parent.
    extra = [("X1", "X2"), ("X2", "X3"), ("X3", None), ("L1", "L2"), ("L2", "L1"), ("S", "S"), ("D", "missing")]
    extra_df = spark.createDataFrame([(i, i, p, None, None, None, None, "Village") for i, p in extra], schemas.LOCATIONS)
    locs = t.locations.unionByName(extra_df)
    t = t.with_tables(locations=locs)
    parents = {r["id"]: r["sector_c"] for r in locs.collect()}
    got = {r["id"]: (r["root_id"], r["depth"], r["broken"], r["cycle"]) for r in location_ancestry(t).collect()}
    assert got == {i: _walk(parents, i) for i in parents}
    assert got["X1"] == ("X3", 2, False, False)
    assert got["D"] == ("D", 0, True, False)
    assert got["L1"][3] and got["S"][3]


def test_copies_of_lines_are_dropped_where_they_meet(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("a", 1, "z"), (None, 2, "x"), (None, 2, "y"), (None, 3, "x")],
                                  "id string, mason_id int, other string")
    kept = distinct_copies(lines, ["mason_id"])
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("a", 1), ("b", 1), (None, 2), (None, 3)], key=str)
    # Tasks that read lines keep no table of them: there is one shuffle, and nothing is counted before it.
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]
