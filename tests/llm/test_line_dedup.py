import random
from collections import Counter

import corpus
import numpy as np

from fieldscope.llm import line_dedup as ld


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, text, n):
    for _ in range(n):
        k = rng.randrange(len(text) or 1)
        text = text[:k] + rng.choice(["", "x", text[k:k + 1] + "é"]) + text[k + rng.randint(0, 1):]
    return text


def test_within_edits_matches_the_full_table():
    rng = random.Random(7)
    for _ in range(20_000):
        k, a = rng.randint(0, 4), "".join(rng.choices("abc", k=rng.randint(0, 12)))
        b = edited(rng, a, rng.randint(0, k + 2)) if a else "ab"
        assert ld.within_edits(a, b, k) == (distance(a, b) <= k)


def test_sketches_never_rule_out_a_near_line():
    rng = random.Random(9)
    for _ in range(3000):
        a, k = corpus.sentence(rng, 8), rng.randint(0, 3)
        b = edited(rng, a, k)
        n = distance(a, b)
        codes = np.frombuffer((a + b).encode("utf-32-le"), "<u4")
        x, y = map(int, ld._sketches(codes, np.array([0, len(a)])))
        assert (x ^ y).bit_count() <= 2 * n


def test_removes_lines_that_stood_earlier(spark):
    rng = random.Random(8)
    pool = [corpus.sentence(rng, rng.randint(6, 12)) for _ in range(25)] + ["short line"] * 2
    texts = ["\n".join(edited(rng, rng.choice(pool), rng.choice([0, 0, 1, 2, 3, 4])) for _ in range(rng.randint(1, 5)))
             for _ in range(60)]
    rows = [(k, text, None, None, None) for k, text in enumerate([*texts, None, "", "\n\n"])]
    earlier, want = [], {}
    for doc_id, text, *_ in rows:
        kept = []
        for line in text.split("\n") if text is not None else ():
            if not line.strip() or line not in earlier and not (len(line) >= ld.MIN_CHARS and any(
                    len(old) >= ld.MIN_CHARS and abs(len(line) - len(old)) <= 2 and distance(line, old) <= 2
                    for old in earlier)):
                kept.append(line)
            earlier.append(line)
        want[doc_id] = None if text is None else "\n".join(kept)
    got = ld.dedup_lines(corpus.frame(spark, rows))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_short_lines_go_where_they_are_repeated_exactly(spark):
    texts = ["All rights reserved.\n\n \u3000\nx", "All rights reserved\n\n \u3000\nx\nAll rights reserved.", "x"]
    got = ld.dedup_lines(corpus.frame(spark, [(k, text, None, None, None) for k, text in enumerate(texts)]))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [texts[0], "All rights reserved\n\n \u3000", ""]


def test_odd_rows_stay(docs, rows, no_docs):
    got = ld.dedup_lines(docs)
    assert got.columns == docs.columns
    assert Counter(r["doc_id"] for r in got.collect()) == Counter(r[0] for r in rows)
    assert ld.dedup_lines(no_docs).count() == 0


def test_sketches_of_neighbours_never_rule_out_a_near_line():
    rng = random.Random(10)
    for _ in range(3000):
        a, k = corpus.sentence(rng, 8), rng.randint(0, 3)
        b = edited(rng, a, k)
        codes = np.frombuffer((a + b).encode("utf-32-le"), "<u4")
        x, y = map(int, ld._pair_sketches(codes, np.array([0, len(a)])))
        assert (x ^ y).bit_count() <= 4 * distance(a, b)


def test_few_variants_of_a_sentence_become_pairs(spark):
    rng = random.Random(11)
    # Made up for the test: one sentence in which the last words have the same letters in another order.
    start = corpus.sentence(rng, 12)
    variants = [f"{start} {''.join(rng.sample('abcdefghijklmnop', 16))}" for _ in range(60)]
    texts = spark.createDataFrame([(line,) for line in variants], "text string")
    assert ld._candidates(texts, 2, 30).count() < 60 * 59 / 2 / 10


def test_lines_are_cut_from_more_documents_than_a_part_holds(spark):
    rng = random.Random(12)
    lines = [corpus.sentence(rng, 9) for _ in range(2 * ld.DOCS_AT_ONCE)]
    rows = [(k, f"{line}\n{lines[0]}", None, None, None) for k, line in enumerate(lines)]
    got = ld.dedup_lines(corpus.frame(spark, rows).coalesce(1))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == dict(enumerate(lines))


def test_segments_are_not_looked_up_again_as_substrings(spark):
    rng = random.Random(12)
    texts = spark.createDataFrame([("\n".join(corpus.sentence(rng, 12) for _ in range(20)),)], "text string")
    index, probes = ({(r["key"], r["line"]) for r in texts.mapInArrow(ld._key_batches(2, 30, p), ld._KEY).collect()}
                     for p in (False, True))
    assert len(index) == 20 * 3 and len(probes) == 20 * 9 and not index & probes


def test_the_index_is_shuffled_once(spark):
    rng = random.Random(12)
    lines = [corpus.sentence(rng, 12) for _ in range(20)]
    near = [line[:-1] + "é" for line in lines] + [line[:9] + line[10:] for line in lines]
    texts = spark.createDataFrame([(line,) for line in lines + near], "text string")
    found = ld._candidates(texts, 2, 30)
    assert len(found.collect()) == 3 * 20
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
