import random
from collections import Counter

import corpus
import pytest

from fieldscope.llm import repeated_passages as rp


def plain_removal(texts, match):
    seen = Counter(t[k:k + match] for t in texts for k in range(len(t) - match + 1))
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - match + 1):
            if seen[text[k:k + match]] > 1:
                gone[k:k + match] = b"\x01" * match
        runs = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        yield len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone) if not x)


def passages(seed):
    """Texts that share passages at odd places, within a text too, and runs of a single or of two letters."""
    rng = random.Random(seed)
    shared = [corpus.sentence(rng, 40) for _ in range(6)]
    for k in range(40):
        parts = [corpus.sentence(rng, rng.randint(1, 20)) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            parts.insert(rng.randint(0, len(parts)), passage[cut:cut + rng.randint(60, 250)])
        yield k, "é".join(parts), None, None, None
    yield from [(100, "z" * 700, None, None, None), (101, "ab" * 300, None, None, None),
                (102, "z" * 90 + "ab" * 60, None, None, None)]


@pytest.mark.parametrize("bucket_pieces", [rp.BUCKET_PIECES, 1])
def test_matches_brute_force(spark, bucket_pieces):
    rows = [*corpus.documents(9), *passages(9)]
    got = rp.remove_repeated_passages(corpus.frame(spark, rows), match=80, bucket_pieces=bucket_pieces).collect()
    want = plain_removal([(r[1] or "").encode() for r in rows], 80)
    assert Counter((r[0], *r[1:4], bytes(r[4])) for r in got) == Counter(
        (row[0], *found) for row, found in zip(rows, want))
    assert sum(r["n_removed"] for r in got) > 5000


def test_small_blocks_sort_the_same(spark, monkeypatch):
    frame = corpus.frame(spark, list(passages(10)))
    whole = sorted(map(tuple, rp.remove_repeated_passages(frame, match=80).collect()))
    run = rp._sort_batches(80)
    monkeypatch.setattr(rp, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(rp, "_sort_batches", lambda match: run)
    assert sorted(map(tuple, rp.remove_repeated_passages(frame, match=80).collect())) == whole


def test_empty_table(no_docs):
    assert rp.remove_repeated_passages(no_docs).count() == 0


def test_passages_around_the_shortest_length(spark):
    # One byte decides: a shared passage of 399 bytes stays, one of 400 goes, and the texts around them stay.
    rng = random.Random(9)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    short, long = letters(399), letters(400)
    # The number of the text on both sides ends what two texts share.
    rows = [(k, f"{letters(700)}{k}{passage}{k}{letters(300)}") for k, passage in enumerate((short, short, long, long))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in rp.remove_repeated_passages(docs).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (400, 1), 3: (400, 1)}
