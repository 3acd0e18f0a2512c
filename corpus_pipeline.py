"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored and read again as the next stage's
documents.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscope.llm import bpe_text, language_id, line_dedup, simhash_dedup, source_mixing
from fieldscope.llm.word_codec import tokenizer_file
from fieldscope.session import scratch_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and name the language of those without a label.

    Null texts and texts without a letter go.  A label that is there stays; a null or undetermined one is replaced by
    the prediction, so that later stages find a language in every document once any label was there to learn from.
    """
    labelled = F.col("lang") != language_id.UNDETERMINED
    counts = language_id.train(docs.where(labelled))
    if counts.empty:  # without labels no language can be told from another, but letters can
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.predict_language(docs, counts, keep=tuple(docs.columns))
    named = judged.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn(
        "lang", F.when(labelled, F.col("lang")).otherwise(F.col("lang_pred")))
    return named.select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that stood earlier in the corpus, give or take two edits; every document stays."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order all documents so that every stretch draws on the sources by their target weights."""
    return source_mixing.mix(docs).orderBy("slot", F.xxhash64("doc_id"), "doc_id").select(*docs.columns)


def in_stored_order(docs: DataFrame) -> DataFrame:
    """The rows of stored documents in the order in which they were written: a plain read takes large files first."""
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    return docs.orderBy(part, file, "_metadata.row_index")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them, in the stored order.

    ``position`` grows along that order, so that it can be had again from any copy of the result.
    """
    placed = in_stored_order(docs).withColumn("position", F.monotonically_increasing_id())
    encoded = bpe_text.round_trip_digests(
        placed.select(F.struct("position", "doc_id").alias("place"), "text"), tokenizer_file(), id_col="place")
    return encoded.select("place.*", *encoded.columns[1:])


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored in the session's shared folder."""
    folder = f"{scratch_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
