import math
import random

from fieldscope.llm import vector_search
from fieldscope.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_search(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = {}
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found[q] = [(i, -score) for score, i in scores[:k]]
    return found


def search(spark, rows, k):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {}
    for r in top_k(vectors.where("vec_id % 5 = 0"), vectors, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_matches_brute_force(spark):
    rng = random.Random(4)
    # Multiples of 1/8 make many equal scores; a few vectors are copies, broken, short or empty.
    rows = [(i, [rng.randint(-4, 4) / 8 for _ in range(6)], "x") for i in range(1500)]
    rows[7] = (7, rows[5][1], "x")
    rows += [(2000, None, "x"), (2005, [1.0, None], "x"), (2010, [float("nan"), 1.0], "x"), (2015, [float("inf")], "x"),
             (None, [1.0], "x"), (2020, [0.5], "x"), (2025, [], "x")]
    assert search(spark, rows, 5) == plain_search(rows, 5)


def test_fewer_candidates_than_asked(spark):
    rows = [(0, [1.0], "x"), (5, [2.0], "x"), (6, [3.0], "x")]
    assert search(spark, rows, 5) == {0: [(6, 196608), (5, 131072)], 5: [(6, 393216), (0, 131072)]}
    assert search(spark, rows[:1], 5) == {}
    assert search(spark, [], 5) == {}


def test_distant_blocks_are_ruled_out_and_nothing_is_lost(spark, monkeypatch):
    # Clusters far apart, in blocks of few rows that meet few others at once; a third of all vectors are copies.
    for name, size in (("QUERIES_PER_BLOCK", 8), ("CANDIDATES_PER_BLOCK", 16), ("BLOCKS_TOGETHER", 3)):
        monkeypatch.setattr(vector_search, name, size)
    kept = []
    every = vector_search._promising_pairs
    monkeypatch.setattr(vector_search, "_promising_pairs", lambda q, c: kept.append((every(q, c).count(), q.count() * c.count())) or every(q, c))
    rng = random.Random(9)
    axes = [[9.0 * (a == b) for b in range(6)] for a in range(6)]
    rows = [(i, axes[0] if i % 3 == 0 else [x + rng.random() for x in axes[i % 6]], "x") for i in range(900)]
    assert search(spark, rows, 4) == plain_search(rows, 4)
    [(left, all_pairs)] = kept
    assert 0 < left < all_pairs / 2


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(0, [1.0], "x"), (6, [2.0], "x"), (6, [3.0], "x")]
    assert search(spark, rows, 5) == {0: [(6, 196608), (6, 131072)]}
