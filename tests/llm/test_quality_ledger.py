import re
from collections import Counter

from fieldscope.llm import quality_ledger as q


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark, docs, rows):
    junk = "so ## so ## so ## so\nthe end | of it\nthe end | of it\n \n"
    more = spark.createDataFrame([(900, junk)], "doc_id long, text string")
    got = q.rule_ledger(docs.select("doc_id", "text").unionAll(more)).collect()
    want = [(r[0], *measured(r[1])) for r in [*rows, (900, junk)]]
    assert Counter(tuple(r[:6]) for r in got) == Counter(want)


def test_policies_and_ablation_read_the_bits(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4), (5, 1)], "doc_id long, fail_bits long")
    mask = q.policy_mask(("too_few_words", "repeats_itself"))
    assert [r[0] for r in ledger.where(q.fails_policy(mask)).orderBy("doc_id").collect()] == [2, 3, 5]
    counts = {r["rule"]: (r["n_failed"], r["n_only_this_rule"])
              for r in q.rule_ablation(ledger, ("too_few_words", "repeats_itself")).collect()}
    assert counts == {"too_few_words": (3, 2), "repeats_itself": (1, 0)}


def test_empty_table(no_docs):
    assert q.rule_ledger(no_docs).count() == 0
