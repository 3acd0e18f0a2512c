"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per failed rule;
policies are versioned bit masks over that ledger, so changing a policy or asking what a rule costs never reads
a text again.

Defined results: a null or blank text has no words, so all its measurements are 0 and it fails the length rule.
Repeated rows are judged one by one.  An empty table gives an empty ledger.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_alpha_words")


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; ``fails`` is SQL that is true when the document breaks the rule."""

    name: str
    fails: str


# A rule keeps its place for ever, since its place is its bit in stored ledgers; new rules go at the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("few_alphabetic_words", "10 * n_alpha_words < 6 * n_words"),
)

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeats_itself"),
    "v1": ("too_few_words", "repeats_itself", "many_symbols", "odd_word_length"),
    "v2": tuple(rule.name for rule in RULES),
}


def _repeat_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for start, window in enumerate(windows):
        first = seen.setdefault(window, start)
        if first != start:
            covered[first:first + 3] = covered[start:start + 3] = b"\x01\x01\x01"
    return sum(covered)


def _measure(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - len(raw) + sum(map(len, words)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(words),
        len(lines),
        sum(map(_has_letter, words)),
    )


def _has_letter(word: bytes) -> bool:
    # Plain ASCII words are settled without decoding; the rest may hold letters of any script.
    return word.isalpha() or word[:1].isalpha() or any(map(str.isalpha, word.decode()))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_measure(text.as_py()) for text in batch.column(1)]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(list(c), pa.int64()) for c in columns)], names=["key", *MEASURES])


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``fail_bits`` (bit k set: rule k failed)."""
    key_type = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        _measure_batches, f"key {key_type}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("fail_bits", bits).withColumnRenamed("key", id_col)


def policy_mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    places = {rule.name: place for place, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def fails_policy(mask: int, bits: str = "fail_bits") -> Column:
    """True when the document breaks any rule of the mask."""
    return F.col(bits).bitwiseAND(F.lit(mask).cast("long")) != 0


def rule_ablation(ledger: DataFrame, names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by its failure bits, so at most one row per combination of bits is examined.
    """
    mask = policy_mask(names, rules)
    combos = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    places = [(rule.name, 1 << place) for place, rule in enumerate(rules) if rule.name in names]
    rule = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in places)))
    return combos.select("bits", "count", rule.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"))
