"""Line deduplication within a few edits, by a segment-partition join.

A line is removed where the same line stood earlier in the corpus (by document id, then by place), or, from
``min_chars`` characters on, one within ``edits`` edits of it.  Of two lines within k edits, the shorter one has a
segment, when cut into k + 1 of them, that stands unchanged in the longer one at nearly the same place.  So every
distinct line is indexed by its segments and looks up the few substrings that can match them, by length.  Lines that share a segment but are further apart, such as
the variants of one sentence, are told apart by a sketch of their characters and of neighbouring ones before they become
a pair; the pairs left are verified with a banded bit-parallel edit distance.

Defined results: blank lines always stay, as do null texts; equal rows count as one, and rows
with equal or null ids but different texts are told apart by their text; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.batches import in_parts
from fieldscope.llm.window_hash import WindowHashes, mixed
from fieldscope.session import checkpointed

MAX_EDITS = 2
# Shorter lines are compared as a whole: two edits can turn one short line into another that says something else.
MIN_CHARS = 30
DOCS_AT_ONCE = 500
# Lines whose keys are made at once: the numbers for them take about a hundred bytes a character.
LINES_AT_ONCE = 1500
# Keys leave out 16 of their hash's bits, which makes them a quarter smaller when shuffled.  The 48 that stay keep lines
# apart well enough for trillions of keys: a chance match costs one comparison, never a line.
KEY_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)


def within_edits(a: str, b: str, k: int) -> bool:
    """Whether the edit distance of two texts is at most k, over a diagonal band of 2k + 2 cells held in one number."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > k:
        return False
    start, most = 0, len(a)
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if len(b) <= k:
        return True
    if not a:
        return False
    width = 2 * k + 2
    full, low_edge = (1 << width) - 1, 1 << width - 1
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        # Shifted by the band's width, so that cells above the first row read as no match.
        places[char] = places.get(char, 0) | 1 << i + width
    # Bit t stands for row j - k - 1 + t of the table; the last bit is the row that the distance is followed along.
    up, down, distance = full & ~((1 << k + 1) - 1), 0, min(k, len(a))
    row_edge = len(a) - k
    for j, char in enumerate(b):
        match = places.get(char, 0) >> j + width - k - 1 & full
        diagonal = (((match & up) + up) ^ up | match | down) & full
        right, left = (down | ~(diagonal | up)) & full, diagonal & up
        if j < row_edge:
            distance += not diagonal & low_edge
            # What is left can lower the distance by one for each column beyond the diagonal.
            if distance > 2 * k + len(b) - len(a):
                return False
        else:
            # The followed row has reached the end of a, and now moves up through the band.
            edge = low_edge >> j - row_edge + 1
            distance += bool(right & edge) - bool(left & edge)
        shifted = diagonal >> 1
        up, down = (left | ~(shifted | right)) & full, shifted & right
    return distance <= k


def _segment(length: np.ndarray, k: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment k when lines of the given lengths are cut into ``edits`` + 1 even segments."""
    short, longer = np.divmod(length, edits + 1)
    first_long = edits + 1 - longer  # the last segments take the characters left over
    return k * short + np.maximum(k - first_long, 0), short + (k >= first_long)


def _keys(hashes: WindowHashes, starts: np.ndarray, lengths: np.ndarray, edits: int,
          probes: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(line numbers, keys): the segments of each line, or the other substrings that can equal a segment of a near line.

    A probe for lines shorter by ``gap`` starts off a segment's place by no more than the edits to its left or to
    its right allow.  Lines of one length also share segments at the same place: the segments themselves show these.
    """
    for gap in range(edits + 1 if probes else 1):
        target = lengths - gap
        for k in range(edits + 1):
            place, size = _segment(target, k, edits)
            low, high = (max(-k, gap - (edits - k)), min(k, gap + edits - k)) if probes else (0, 0)
            for shift in range(low, high + 1):
                if probes and gap == shift == 0:
                    continue
                begin = place + shift
                fits = np.flatnonzero((begin >= 0) & (begin + size <= lengths))
                own = hashes.of(starts[fits] + begin[fits], size[fits])
                yield fits, mixed(own + (target[fits] * (edits + 1) + k).astype(np.uint64)) & KEY_BITS


# A sketch holds the parities of how often characters occur, by the last five bits of their codes: in most alphabets
# these tell every letter from the others.
_SKETCH_BITS = 32


def _sketches(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 32-bit sketch per line of joined lines."""
    return np.bitwise_xor.reduceat(np.uint64(1) << codes.astype(np.uint64) % np.uint64(_SKETCH_BITS), starts)


def _pair_sketches(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The same of neighbouring characters, which also tell lines with the same letters in another order apart."""
    pairs = np.zeros(len(codes), np.uint64)
    pairs[:-1] = np.uint64(1) << mixed((codes[:-1].astype(np.uint64) << np.uint64(32)) + codes[1:]) % np.uint64(_SKETCH_BITS)
    pairs[starts[1:] - 1] = 0  # the last character of a line has no neighbour
    return np.bitwise_xor.reduceat(pairs, starts)


def _sketches_allow(edits: int) -> Column:
    """False for lines further apart than ``edits``.

    An edit changes the counts of at most two characters (the lower half of a key's sketch) and of four pairs (the upper).
    """
    differ = F.col("i.sketch").bitwiseXOR(F.col("p.sketch"))
    return (F.bit_count(differ.bitwiseAND((1 << _SKETCH_BITS) - 1)) <= 2 * edits) & (
        F.bit_count(F.shiftrightunsigned(differ, _SKETCH_BITS)) <= 4 * edits)


def _key_batches(edits: int, min_chars: int, probes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for part in in_parts(batches, DOCS_AT_ONCE):
            # A line that comes back in the same part needs its keys once only.
            distinct = list({line for text in part.column(0).to_pylist() if text
                             for line in text.split("\n") if len(line) >= min_chars})
            for first in range(0, len(distinct), LINES_AT_ONCE):
                lines = distinct[first:first + LINES_AT_ONCE]
                ids = np.array([xxh64_intdigest(line, 42) for line in lines], np.uint64).view(np.int64)
                lengths = np.array(list(map(len, lines)))
                codes, starts = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), np.cumsum(lengths) - lengths
                sketches = (_sketches(codes, starts) | _pair_sketches(codes, starts) << np.uint64(_SKETCH_BITS)).view(np.int64)
                for own, keys in _keys(WindowHashes(codes), starts, lengths, edits, probes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(ids[own]), pa.array(sketches[own])],
                        names=["key", "line", "sketch"])
    return run


def _verify(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(a, b, edits) for a, b in zip(*(batch.column(c).to_pylist() for c in (2, 3)))]
            yield batch.filter(pa.array(near, pa.bool_())).select([0, 1])
    return run


_KEY = "key long, line long, sketch long"


def _candidates(texts: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Pairs (a < b) of line hashes that share a segment and have similar sketches, each pair once.

    A line that stands in many parts of the corpus is indexed once, else its copies would meet those of every near line.
    The index is shuffled once and joined twice: with itself and with the substrings that stand elsewhere.
    """
    index, probes = (texts.mapInArrow(_key_batches(edits, min_chars, p), _KEY) for p in (False, True))
    index = index.repartition("key").distinct()

    def meeting(others: DataFrame, once: Column) -> DataFrame:
        return index.alias("i").join(others.alias("p"), (F.col("i.key") == F.col("p.key")) & once & _sketches_allow(edits)).select(
            F.least("i.line", "p.line").alias("a"), F.greatest("i.line", "p.line").alias("b"))

    return meeting(index, F.col("i.line") < F.col("p.line")).union(
        meeting(probes, F.col("i.line") != F.col("p.line"))).distinct()


def _pick_lines(text_at: int):
    """Take the wanted lines out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, DOCS_AT_ONCE):
            found = [(want["line"], lines[want["place"]])
                     for text, wanted in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())
                     for lines in [text.split("\n")] for want in wanted]
            hashes, texts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(texts, pa.string())],
                                             names=["line", "text"])
    return run


def _near_lines(whole: DataFrame, firsts: DataFrame, edits: int, min_chars: int, text_col: str) -> DataFrame:
    """Pairs (a, b) of hashes of different lines within ``edits`` edits."""
    pairs = checkpointed(_candidates(whole.select(F.col(text_col).alias("text")), edits, min_chars))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(firsts, "line").groupBy(
        F.col("first.row").alias("_line_row")).agg(
        F.collect_list(F.struct("line", F.col("first.place").alias("place"))).alias("_line_wanted"))
    # All columns go along, so that this join and the final one can share one shuffle of the documents.
    found = whole.join(wanted, "_line_row").select(*whole.columns, "_line_wanted").mapInArrow(
        _pick_lines(whole.columns.index(text_col)), "line long, text string")
    return pairs.join(found.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a").join(
        found.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(_verify(edits), "a long, b long")


# A character other than white space, the wide and the unbreakable included.
_NOT_BLANK = r"[^\s\p{Z}]"


def _repeated_lines(whole: DataFrame, edits: int, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """The lines to remove: ``_line_row`` and ``_line_places``, their numbers in the text, from 0."""
    lines = whole.select(F.col(id_col).alias("doc"), F.col("_line_row").alias("row"), F.posexplode(
        F.split(text_col, "\n")).alias("place", "text")).where(F.col("text").rlike(_NOT_BLANK)).select(
        F.struct("doc", "row", "place").alias("at"), F.xxhash64("text").alias("line"))
    firsts = lines.groupBy("line").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    pairs = _near_lines(whole, firsts, edits, min_chars, text_col)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("p")).select(F.col("p.a").alias("line"), F.col("p.b").alias("other"))
    nearest = both.join(firsts.select(F.col("line").alias("other"), "first"), "other").groupBy("line").agg(
        F.min("first").alias("near"))
    earliest = firsts.join(nearest, "line", "left").where((F.col("n") > 1) | (F.col("near") < F.col("first"))).select(
        "line", F.least("first", "near").alias("earliest"))
    return lines.join(earliest, "line").where(F.col("at") > F.col("earliest")).groupBy(
        F.col("at.row").alias("_line_row")).agg(F.collect_set("at.place").alias("_line_places"))


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even where ids are null or repeated."""
    return F.xxhash64(id_col, text_col)


def _cut(text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, DOCS_AT_ONCE):
            texts = []
            for text, places in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if places:
                    gone = set(places)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
                texts.append(text)
            kept = batch.select(range(batch.num_columns - 1))
            yield kept.set_column(text_at, kept.schema.field(text_at), pa.array(texts, kept.schema.types[text_at]))
    return run


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents with their repeated lines removed; all rows and columns stay."""
    whole = docs.withColumn("_line_row", row_key(id_col, text_col))
    repeated = _repeated_lines(whole, edits, min_chars, id_col, text_col)
    return whole.join(repeated, "_line_row", "left").select(*docs.columns, "_line_places").mapInArrow(
        _cut(docs.columns.index(text_col)), docs.schema)
