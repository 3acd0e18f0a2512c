"""Periodic runs: stretches of words that repeat one phrase over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that no neighbouring word
extends.  Comparing every pair of places would take quadratic time, so only selected places are compared.  At each
scale t = 2, 4, 8, ... a place is selected when the smallest hash among the t-word windows that start within the next
t places stands at either end of that range.  Equal surroundings of 2t words thus select equal places (a string
synchronising set), and a run with a period between t and 2t holds two selected places one period apart.  The nearest
pairs with equal surroundings propose periods, and each proposal is widened by comparing the words themselves.

Windows that lie in a run of a far smaller period take no part, since all their hashes repeat; such runs are known
from smaller scales, and periods of one and two words are read off directly.

Defined results: a null, empty or blank text has no words and no runs; repeated rows are judged one by one; an empty
table gives an empty result.  A text is always taken whole, and no run crosses from one text into another.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.window_hash import mixed

MIN_REPEATS = 4
MIN_WORDS = 6
# Texts are searched together up to this many bytes; a longer text is searched alone.
BYTES_AT_ONCE = 4_000_000

Run = tuple[int, int, int]

_NONE = np.uint64(2 ** 64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items two arrays share."""
    at, step = 0, 64
    size = min(len(left), len(right))
    while at < size:
        differs = left[at:min(at + step, size)] != right[at:min(at + step, size)]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, step = at + step, 2 * step
    return size


def _widened(words: np.ndarray, at: int, period: int) -> Run:
    """The longest stretch around ``at`` in which words one period apart are equal."""
    ahead = _equal_ahead(words[at:], words[at + period:])
    behind = _equal_ahead(words[:at][::-1], words[:at + period][::-1])
    return at - behind, behind + ahead + period, period


def _tiny_periods(words: np.ndarray) -> list[Run]:
    """Runs of one or two words repeated at least ``MIN_REPEATS`` times."""
    runs = []
    for period in (1, 2):
        equal = np.concatenate([[False], words[:-period] == words[period:], [False]])
        starts, ends = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
        for start, end in zip(starts.tolist(), ends.tolist()):
            if end - start + period >= MIN_REPEATS * period and (period == 1 or words[start] != words[start + 1]):
                runs.append((start, end - start + period, period))
    return runs


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def _proposals(hashes: np.ndarray, doubled: np.ndarray, scale: int, runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods between ``scale`` and twice that, from neighbouring selected places with equal surroundings."""
    hashes = hashes.copy()
    for start, length, period in runs:
        if MIN_REPEATS * period <= scale <= length:
            hashes[start:start + length - scale + 1] = _NONE
    lowest = _lowest_ahead(hashes, scale + 1)[:len(doubled)]
    ends = (lowest == hashes[:len(lowest)]) | (lowest == hashes[scale:scale + len(lowest)])
    chosen = np.flatnonzero(ends & (lowest != _NONE))
    order = np.argsort(doubled[chosen], kind="stable")
    context, place = doubled[chosen][order], chosen[order]
    period = np.diff(place)
    found = (context[1:] == context[:-1]) & (period > scale) & (period <= 2 * scale)
    place, period = place[:-1][found], period[found]
    order = np.lexsort((place, period))
    return place[order], period[order]


def _repetitions(words: np.ndarray, longest_first: np.ndarray) -> list[Run]:
    """Every run of ``MIN_REPEATS`` periods or more in texts laid end to end.

    ``words`` holds a number per word and a number of its own after each text; ``longest_first`` holds the lengths
    of the texts with that end mark, in falling order, so the texts long enough for a scale stand in front.
    """
    runs = _tiny_periods(words)
    ends = np.cumsum(longest_first)
    scale, hashes = 1, mixed(words.astype(np.uint64) + np.uint64(1))
    while True:
        scale *= 2
        n_texts = int(np.searchsorted(-longest_first, -(MIN_REPEATS * (scale + 1)), side="right"))
        if not n_texts:
            return runs
        hashes = hashes[:ends[n_texts - 1]]
        half = scale // 2
        hashes = mixed(hashes[:-half] * _SPREAD + hashes[half:])
        doubled = mixed(hashes[:-scale] * _SPREAD + hashes[scale:])
        places, periods = _proposals(hashes, doubled, scale, runs)
        for period in np.unique(periods).tolist():
            own = places[np.searchsorted(periods, period):np.searchsorted(periods, period, side="right")].tolist()
            at = 0
            while at < len(own):
                run = _widened(words, own[at], period)
                if run[1] >= MIN_REPEATS * period:
                    runs.append(run)
                # Later proposals inside the same run would only find it again.
                at = max(at + 1, bisect_right(own, run[0] + run[1] - period - 2 * scale))


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """Per text, given as its words, the runs (start, length, period) in order of start and period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    numbers: dict[bytes, int] = {}
    laid: list[int] = []
    starts = []
    for rank, k in enumerate(order):
        starts.append(len(laid))
        laid += [numbers.setdefault(word, len(numbers)) for word in texts[k]]
        laid.append(-1 - rank)
    found: list[list[Run]] = [[] for _ in texts]
    if numbers:
        sizes = np.array([len(texts[k]) + 1 for k in order])
        for start, length, period in sorted(_repetitions(np.array(laid), sizes), key=lambda run: (run[0], run[2])):
            if length >= MIN_WORDS:
                rank = bisect_right(starts, start) - 1
                found[order[rank]].append((start - starts[rank], length, period))
    return found


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that any run repeats."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept).tolist()])


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, size = 0, 0
        for row in range(batch.num_rows):
            size += len(batch.column(1)[row].as_buffer() or b"") if batch.column(1)[row].is_valid else 0
            if size >= BYTES_AT_ONCE or row == batch.num_rows - 1:
                yield _search(batch.slice(start, row + 1 - start))
                start, size = row + 1, 0


def _search(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = [(raw or b"").split() for raw in part.column(1).to_pylist()]
    runs = find_runs(texts)
    listed = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(listed, pa.list_(_RUN_TYPE)),
         pa.array(map(_collapsed, texts, runs), pa.binary())], names=["key", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start (a word number from 0), length and period of every run of at least four periods and six
    words.  ``collapsed`` is the text with each run cut to its first period, its words joined by single spaces.
    Words end at ASCII white space.
    """
    key_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        _search_batches, f"key {key_type}, n_words long, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")
    return found.select(F.col("key").alias(id_col), "n_words", "runs", F.col("collapsed").cast("string"))
