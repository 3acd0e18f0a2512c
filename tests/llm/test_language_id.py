import random

from pyspark.sql import functions as F

from fieldscope.llm import language_id as lid

# Invented languages that share an alphabet and differ in their syllables.
SYLLABLES = {"aa": ["ba", "do", "ki", "lu"], "bb": ["ab", "od", "ik", "ul"], "cc": ["É", "ßa", "dé", "ku"]}


def texts(seed, n):
    rng = random.Random(seed)
    for k in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))
        yield k, " ".join(words), lang


def test_held_out_texts_are_recognised(spark):
    docs = spark.createDataFrame(list(texts(1, 400)), "doc_id long, text string, lang string").withColumn(
        "score", F.lit("clash"))
    counts = lid.train(docs.where("doc_id < 200"))
    got = lid.predict_language(docs.where("doc_id >= 200"), counts, keep=("doc_id", "lang")).collect()
    assert len(got) == 200 and all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in got)


def test_probabilities_after_a_context_sum_to_one(spark):
    docs = spark.createDataFrame(list(texts(2, 30)), "doc_id long, text string, lang string")
    lengths = lid._CodeLengths(lid.train(docs))
    one_byte = lambda before, b: 2.0 ** -lengths.of(before + bytes([b]))
    for before in (b"\n\n\n", b"bad", b"a b", b"zzz", b"zza", b"zba"):
        total = sum(one_byte(before, b) for b in range(256))
        assert abs(total - 1).max() < 1e-5


def test_odd_texts(spark):
    odd = [(1, None, "aa"), (2, "", None), (3, "12 34 !", "bb"), (4, "do ki " * 50_000, None), (5, "do ki ba", "aa")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    counts = lid.train(docs)
    got = {r[0]: r[1] for r in lid.predict_language(docs, counts).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] == got[5] == "aa"
    unlearned = lid.predict_language(docs, lid.train(docs.where("false"))).collect()
    assert {(r["lang_pred"], r["score"]) for r in unlearned} == {("und", 0.0)}
    assert lid.predict_language(docs.where("false"), counts).count() == 0
