"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.llm import (
    bpe_text, language_id, line_dedup, periodic_runs, quality_ledger, repeated_passages, secret_scan,
    simhash_dedup, source_mixing, token_alignment, token_files, vector_search,
)
from fieldscope.llm.url_filter import UrlRule, judge_urls
from fieldscope.llm.word_codec import tokenizer_file
from fieldscope.session import scratch_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the newest policy."""
    ledger = quality_ledger.rule_ledger(_table(spark, data_dir, "documents"))
    base = quality_ledger.policy_mask(quality_ledger.POLICIES["base"])
    newest = base | quality_ledger.policy_mask(quality_ledger.POLICIES["v2"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_ledger.fails_policy(base).alias("base_failed"),
        (~quality_ledger.fails_policy(newest)).alias("kept"),
        "fail_bits")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document in a mix that draws on each source by the square root of its size."""
    return source_mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "source", *source_mixing.ADDED)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids as equal-length sequences and read them back: place, length and checksum."""
    folder = f"{scratch_root(spark)}/token-files-{uuid.uuid4().hex}"
    manifest = token_files.write_token_files(
        _table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=2)
    return token_files.token_checksums(manifest)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_text.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_file()).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them and marked where held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    counts = language_id.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    return language_id.predict_language(docs.select("doc_id", held_out, "text"), counts, keep=("doc_id", "held_out"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stood earlier in the corpus, give or take two edits."""
    return line_dedup.dedup_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


PAGE_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: rules first, then trees learned from the pages that rules decide."""
    return judge_urls(_table(spark, data_dir, "pages"), PAGE_RULES)


# Kinds of secrets that are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def _span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the three most common kinds."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}")
              for kind in COUNTED_SECRETS]
    counted = F.filter("spans", lambda s: s["kind"].isin(*COUNTED_SECRETS))
    return found.select("doc_id", *counts, F.sha2(_span_text(counted), 256).alias("base_sha256"),
                        _span_text(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    return token_alignment.link_statistics(
        _table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run of words, with digests of all its runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    # The greatest length first, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
