"""Find secrets in texts: passwords in assignments, access keys, long hexadecimal strings, tokens, private keys.

All rules are compiled into one deterministic byte automaton.  It reads a text once, from its end to its start, so
whenever it accepts, a match of some rule begins at that very byte.  Only there does the rule's own automaton read
forwards to find the longest match.  Each rule keeps its leftmost matches that do not overlap.

Defined results: a null or empty text has no secrets; repeated rows are judged one by one; an empty table gives an
empty result.  Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class SecretRule:
    """What a secret of one kind looks like: ``lead`` and ``value`` are patterns that follow each other.

    A match whose value is shorter than ``least`` bytes is no secret, yet nothing inside it is searched again.
    """

    kind: str
    value: str
    least: int = 1
    lead: str = ""
    any_case: bool = False


RULES = (
    SecretRule("assign", "[A-Za-z0-9+/_.=-]+", 6, any_case=True,
               lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+"),
    SecretRule("code_host", "gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("cloud_key", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("url_login", r"[^\x00-\x20/:@]+@", lead=r"://[^\x00-\x20/:@]+:"),
)

_SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class _Walker:
    """An automaton ready to read forwards from a given byte."""

    def __init__(self, automaton: Automaton):
        self._columns = automaton.columns
        self._start = automaton.rows()[0]

    def end_of(self, raw: bytes, at: int) -> int:
        """End of the longest match from ``at`` on (``at`` itself when there is none)."""
        row, end = self._start, at
        columns = self._columns
        for place in range(at, len(raw)):
            row = row[columns[raw[place]]]
            if row[-1]:
                end = place + 1
            elif all(after is row for after in row[:-1]):  # nothing can match any more
                break
        return end


class SecretScanner:
    """The rules compiled for searching texts."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        self._rules = rules
        self._begins = compile_patterns([(rule.lead + rule.value, rule.any_case) for rule in rules],
                                        backwards=True, anywhere=True)
        self._parts = [(compile_patterns([(rule.lead, rule.any_case)]), compile_patterns([(rule.value, rule.any_case)]))
                       for rule in rules]
        self._rows = None

    def __getstate__(self):
        return self.__dict__ | {"_rows": None, "_walkers": None}

    def _prepare(self) -> None:
        self._rows = self._begins.rows()
        self._walkers = [(_Walker(lead), _Walker(value)) for lead, value in self._parts]

    def _stretches(self, raw: bytes) -> list[tuple[int, int, int]]:
        """First and last byte of each stretch where matches begin, with the bits of their rules, from left to right."""
        row = self._rows[0]
        begins = ((place, row[-1]) for place, column in enumerate(raw.translate(self._begins.columns)[::-1], 1)
                  if (row := row[column])[-1])
        found: list[list[int]] = []
        for place, bits in begins:
            at = len(raw) - place
            if found and found[-1][0] == at + 1 and found[-1][2] == bits:
                found[-1][0] = at
            else:
                found.append([at, at, bits])
        return found[::-1]

    def find(self, raw: bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end of every secret, in bytes, in that order."""
        if self._rows is None:
            self._prepare()
        found = []
        free_from = [0] * len(self._rules)
        for first, last, bits in self._stretches(raw):
            for number, rule in enumerate(self._rules):
                while bits >> number & 1 and (at := max(first, free_from[number])) <= last:
                    lead, value = self._walkers[number]
                    begin = lead.end_of(raw, at)
                    end = free_from[number] = value.end_of(raw, begin)
                    if end - begin >= rule.least:
                        found.append((at, number, end))
        return sorted(found)

    def spans(self, raw: bytes) -> list[dict]:
        """Kind, start and end of every secret, counted in characters."""
        found = self.find(raw)
        if found and not raw.isascii():
            # A character starts at every byte that does not continue one.
            before = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)])
            found = [(int(before[start]), number, int(before[end])) for start, number, end in found]
        return [{"kind": self._rules[number].kind, "start": start, "end": end} for start, number, end in found]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row its id and ``spans``: kind, start and end (exclusive) of every secret, in characters.

    Spans are ordered by start, then by the order of the rules.  Spans of different kinds may overlap.
    """
    scanner = SecretScanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [scanner.spans(raw.as_py() or b"") for raw in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN_TYPE))],
                                             names=["key", "spans"])

    key_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        scan, f"key {key_type}, spans array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("key", id_col)
