from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_hand_on_documents(spark, docs, tmp_path):
    docs.select(COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = [current.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path)).cache()
        assert current.columns == COLUMNS
        counts.append(current.count())
    # Texts without a letter go first, later copies of a document third.
    assert counts[0] > counts[1] == counts[2] > counts[3] == counts[4]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == counts[4]


def test_documents_without_language_labels_stay(spark, docs, tmp_path):
    unlabelled = docs.select(COLUMNS).withColumn("lang", F.lit(None).cast("string"))
    for given in (unlabelled, unlabelled.fillna("und", ["lang"])):
        kept = corpus_pipeline.keep_known_languages(spark, given, str(tmp_path))
        want = [r["text"] for r in docs.collect() if r["text"] and any(map(str.isalpha, r["text"]))]
        assert want and sorted(r["text"] for r in kept.collect()) == sorted(want)


def test_tokens_keep_the_order_of_the_mix(spark, tmp_path):
    # Later files are larger, so a plain read starts with the last one.
    parts = spark.range(0, 600, 1, 6).selectExpr(
        "id AS doc_id", "repeat(concat('word ', id, ' '), CAST(1 + id AS int)) AS text")
    parts.write.parquet(f"{tmp_path}/mix")
    stored = spark.read.parquet(f"{tmp_path}/mix")
    assert [r["doc_id"] for r in stored.select("doc_id").collect()] != list(range(600))
    corpus_pipeline.encode_tokens(spark, stored, str(tmp_path)).write.parquet(f"{tmp_path}/tokens")
    tokens = spark.read.parquet(f"{tmp_path}/tokens")
    assert [r["doc_id"] for r in tokens.orderBy("position").collect()] == list(range(600))
    assert [r["doc_id"] for r in corpus_pipeline.in_stored_order(tokens).collect()] == list(range(600))


def test_language_stage_names_unlabelled_documents(spark, tmp_path):
    # Made-up sentences of two languages; every fifth document has no label, or one that says nothing.
    words = {"en": "the river walks over green stones and early bread with the quiet song".split(),
             "de": "der fluss geht über grüne steine und frühes brot mit dem stillen lied".split()}
    rows = []
    for k in range(200):
        lang = ("en", "de")[k % 2]
        text = " ".join(words[lang][(k * 7 + j * (1 + k % 5)) % 12] for j in range(20))
        rows.append((k, text, (None, "und")[k % 2] if k % 5 == 0 else lang, "s", len(text)))
    docs = spark.createDataFrame([*rows, (200, "12 34", "en", "s", 5)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()}
    assert kept == {k: ("en", "de")[k % 2] for k in range(200)}


def test_no_documents(spark, docs, tmp_path):
    docs.select(COLUMNS).where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
