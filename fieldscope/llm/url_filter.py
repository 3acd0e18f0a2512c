"""URL filters: host and path rules first, then gradient-boosted trees on lexical features.

Defined results: a null URL, or one without ``://``, has an empty host and path, fits no rule and is judged by the
trees like any other; repeated rows are judged one by one; without labelled URLs every verdict is ``allow``, and
with labels of one kind only, that kind.  Other columns of the pages are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Labelled URLs that the trees are fitted on, in expectation, chosen by hash.
TRAINING_URLS = 20_000
# Host endings with a block rate of their own; rarer ones share the overall rate.
SUFFIXES = 1_000

FEATURES = ("url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy",
            "n_parameters", "suffix_rate")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


def split_url(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``, both empty where the URL has no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER),
        "path": F.regexp_extract(url, parts, 2)})


def apply_rules(split: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, or nulls."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(), own).otherwise(chosen)
    return split.withColumn("_chosen", chosen).withColumns(
        {"rule": F.col("_chosen.rule"), "rule_verdict": F.col("_chosen.verdict")}).drop("_chosen")


def _entropy(text: Column) -> Column:
    """Bits per character over the printable ASCII characters of a text."""
    printable = F.regexp_replace(text, "[^ -~]", "")
    length = F.greatest(F.length(printable), F.lit(1)).cast("double")
    letters = F.array_distinct(F.split(printable, ""))

    def add(total: Column, letter: Column) -> Column:
        share = (F.length(printable) - F.length(F.replace(printable, letter, F.lit("")))) / length
        return total + F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return F.aggregate(letters, F.lit(0.0), add)


def _suffix() -> Column:
    return F.substring_index(F.col("host"), ".", -1)


def lexical_features(split: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the features that need nothing but the URL."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.length(url)
    count = lambda text, char: F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return split.withColumns({
        "url_length": length, "host_length": F.length("host"), "host_depth": count(F.col("host"), "."),
        "path_depth": count(F.col("path"), "/"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "hyphens": count(url, "-"), "entropy": _entropy(url),
        "n_parameters": F.when(query == "", 0).otherwise(count(query, "&") + 1)})


class UrlModel:
    """Trees over lexical features and the block rates of host endings, both learned from labelled URLs."""

    def __init__(self, labelled: DataFrame, url_col: str = "url", label_col: str = "label",
                 training_urls: int = TRAINING_URLS):
        self._url_col = url_col
        known = labelled.where(F.col(label_col).isin(ALLOW, BLOCK)).withColumn(
            "_block", (F.col(label_col) == BLOCK).cast("double"))
        total = known.agg(F.count("*").alias("n"), F.avg("_block").alias("rate")).first()
        self._constant = None if total["n"] and 0 < total["rate"] < 1 else BLOCK if total["rate"] else ALLOW
        if self._constant:
            return
        self._prior = total["rate"]
        # Counts over all labelled URLs; the rate of a rare ending leans to the overall rate.
        self._suffixes = known.groupBy(_suffix().alias("_suffix")).agg(
            F.count("*").alias("_n"), ((F.sum("_block") + 20 * self._prior) / (F.count("*") + 20)).alias("suffix_rate")
        ).orderBy(F.desc("_n"), "_suffix").limit(SUFFIXES).drop("_n")
        buckets = 1 << 20
        share = min(buckets, training_urls * buckets // total["n"] + 1)
        sample = known.where(F.pmod(F.xxhash64(url_col), F.lit(buckets)) < share)
        training = self._assembled(sample).select("features", F.col("_block").alias("label"))
        self._trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1).fit(training.coalesce(4))

    def _assembled(self, split: DataFrame) -> DataFrame:
        # At most SUFFIXES rows are broadcast.
        rated = lexical_features(split, self._url_col).withColumn("_suffix", _suffix()).join(
            F.broadcast(self._suffixes), "_suffix", "left").fillna({"suffix_rate": self._prior})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rated)

    def judge(self, split: DataFrame) -> DataFrame:
        """Add ``model_verdict`` to URLs with their host and path."""
        if self._constant:
            return split.withColumn("model_verdict", F.lit(self._constant))
        verdict = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
        judged = self._trees.transform(self._assembled(split)).withColumn("model_verdict", verdict)
        return judged.select(*split.columns, "model_verdict")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], labelled: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page its id, ``host``, ``path``, ``rule`` and ``verdict``: the longest fitting rule's, or else the trees'.

    ``labelled`` holds URLs with a ``label`` of ``allow`` or ``block``; by default the trees learn from the pages
    that a rule decides.
    """
    chosen = pages.select(F.col(id_col).alias("_page"), F.col(url_col).alias("url"))
    ruled = apply_rules(split_url(chosen), rules)
    if labelled is None:
        labelled = ruled.select("url", "host", "path", F.col("rule_verdict").alias("label"))
    else:
        labelled = split_url(labelled.select(F.col(url_col).alias("url"), "label"))
    judged = UrlModel(labelled).judge(ruled)
    return judged.select(F.col("_page").alias(id_col), "host", "path", "rule",
                         F.coalesce("rule_verdict", "model_verdict").alias("verdict"))
