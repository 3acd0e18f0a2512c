import random
import re

import xxhash
from pyspark.sql import functions as F

from fieldscope.llm import simhash_dedup as s
from fieldscope.llm.components import connected_components


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_fingerprints(docs, rows):
    got = sorted((r["doc"] or -1, r["fingerprint"] % 2 ** 64) for r in s.fingerprints(docs).collect())
    assert got == sorted((r[0] or -1, plain_fingerprint(r[1])) for r in rows)


def test_all_pairs_within_four_bits_are_found(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(6):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 4}
    assert {tuple(r) for r in s.near_fingerprints(table).collect()} == want and want


def test_groups_reach_over_links(docs, rows):
    got = s.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = {plain_fingerprint(r[1]) for r in rows}
    roots = plain_components(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            root = roots[plain_fingerprint(text)]
            smallest[root] = min(doc_id, smallest.get(root, doc_id))
    for r in got:
        assert r["component_id"] == smallest.get(roots[r["fingerprint"] % 2 ** 64])


def test_one_document_of_each_group_stays(docs, no_docs):
    left = s.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    groups = {r["component_id"] for r in s.near_duplicate_groups(docs).collect()}
    assert {r["doc_id"] for r in left.collect()} == groups
    assert s.drop_near_duplicates(no_docs).count() == 0


def test_long_chains_and_stars_connect(spark):
    rng = random.Random(6)
    edges = [(k, k + 1) for k in range(0, 120)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3), (900, 800)]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(90)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == plain_components({n for edge in real for n in edge}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
