import random

from fieldscope.llm.periodic_runs import find_runs, periodic_runs


def every_run(words):
    """All maximal stretches with smallest period q of at least four periods and six words, by comparing every pair."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            run = words[start:at + q]
            if len(run) >= max(6, 4 * q) and not any(run[:-g] == run[g:] for g in range(1, q)):
                found.append((start, len(run), q))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(rng):
    words = []
    for _ in range(rng.randint(0, 4)):
        phrase = [rng.choice("abcdefghijklmnopqrst"[:rng.choice([1, 2, 3, 20])]).encode()
                  for _ in range(rng.randint(1, 30))]
        words += (phrase * rng.randint(1, 7))[:rng.randint(1, 200)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 6))]
        assert find_runs(texts) == [every_run(words) for words in texts]


def test_runs_of_documents(docs, rows):
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    want = [(words := (text or "").encode().split(), every_run(words)) for _, text, *_ in rows]
    listed = sorted((r["n_words"], [tuple(run) for run in r["runs"]]) for r in got)
    assert listed == sorted((len(words), runs) for words, runs in want)


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.createDataFrame([(1, "x " + "to be or not " * 5 + "y"), (2, None), (3, "no  repeats\there")],
                                 "doc_id long, text string")
    kept = {r["doc_id"]: r["collapsed"] for r in periodic_runs(docs).collect()}
    assert kept == {1: "x to be or not y", 2: "", 3: "no repeats here"}


def test_long_repetitive_text_is_searched_whole():
    words = [b"w%d" % (k % 5_000) for k in range(200_000)] + [b"a"] * 100_000
    assert find_runs([words]) == [[(0, 200_000, 5_000), (200_000, 100_000, 1)]]


def test_no_documents(no_docs):
    assert periodic_runs(no_docs).count() == 0
