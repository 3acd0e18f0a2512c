"""All credentials in this file are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fieldscope.llm.automaton import compile_patterns
from fieldscope.llm.secret_scan import RULES, SecretRule, SecretScanner, find_secrets

PARTS = ["password", "PassWd", "secret", "token", "api_key", "AKIA", "=", ":", " ", '"', "'", "a1b2c3",
         "0123456789abcdef", "ABCDEF0123", "é", "😀", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "eyJab", ".", "ghp_",
         "xoxb-", "://", "user", "@", "/", "AIza", "x" * 30, "\n"]


def by_regular_expressions(text):
    found = []
    for number, rule in enumerate(RULES):
        pattern = re.compile(f"(?P<lead>{rule.lead}){rule.value}", re.A | (re.I if rule.any_case else 0))
        found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if m.end() - m.end("lead") >= rule.least]
    return [(RULES[number].kind, start, end) for start, number, end in sorted(found)]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def test_spans_equal_regular_expressions(scanner):
    rng = random.Random(4)
    n_found = 0
    for _ in range(15_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        want = by_regular_expressions(text)
        assert [tuple(span.values()) for span in scanner.spans(text.encode())] == want, text
        n_found += len(want)
    assert n_found > 1_000


def test_short_value_hides_what_stands_inside(scanner):
    # The value of the first match is too short, and the second keyword is part of that match.
    assert scanner.spans(b"secret=token:abcdefgh") == []
    assert scanner.spans(b"secret= ;token:abcdefgh") == [{"kind": "assign", "start": 9, "end": 23}]


def test_documents(spark, docs, rows):
    made_up = spark.createDataFrame([(1, "é password=hunter2hunter2"), (2, None), (3, "f" * 100_000)],
                                    "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(made_up).collect()}
    assert found == {1: [("assign", 2, 25)], 2: [], 3: [("hex", 0, 100_000)]}
    got = find_secrets(docs).where(F.size("spans") > 0).collect()
    # Only the document that repeats "ab" looks like a hexadecimal string.
    assert find_secrets(docs).count() == len(rows) and [r["spans"][0]["end"] for r in got] == [1_800]
    assert find_secrets(docs.where("false")).count() == 0


def test_own_rules():
    scanner = SecretScanner((SecretRule("pin", "[0-9]{4,6}", lead="pin ?"), SecretRule("word", "(ab|c)+d")))
    assert [tuple(s.values()) for s in scanner.spans(b"pin 1234567 abcabd")] == [("pin", 0, 10), ("word", 12, 18)]


def test_automaton_is_minimal():
    # Two spellings of one language: strings of a and b that end in abb need four states, and one for other bytes.
    for pattern in ("(a|b)*abb", "((a*b*)*)abb"):
        assert len(compile_patterns([(pattern, False)]).accepts) == 5
