"""Align the tokens of two tokenizers over the same texts and count which tokens stand for each other.

A byte-level BPE (A) and a SentencePiece BPE (B) cut the same bytes at different places.  Where both end a token, the
text can be cut for good, so the places are found by divide and conquer: look up the end near the middle in the other
tokenizer's ends by bisection, then treat both halves alike.  A stretch without such a place is one group.  Two tokens
are linked when their bytes overlap.

A token pair's count is the number of texts that link it.  Pairs that hold more than a fixed share of all counts are
few by definition, whatever the size of the corpus; they are sent to every task, and only the rest is joined by
shuffling.

Defined results: null and empty texts have no tokens, nor has a text that B does not give back byte by byte (for
instance one with U+2581, which B uses for a space).  Repeated rows are aligned and counted one by one.  An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.word_codec import load_pieces
from fieldscope.session import checkpointed

DOCS_AT_ONCE = 500
# Characters of distinct words that a task keeps with their ids.
TABLE_CHARS = 8_000_000
# Token pairs with at least this share of all counts go to every task: at most 1 / share of them exist.
FREQUENT_SHARE = 1 / 250_000

# Distinct words encoded together.
WORDS_AT_ONCE = 500

# A linked pair is one number: the id of A, then the id of B in this many bits.
ID_BITS = 20

# Both tokenizers start a token at a single space or line break between visible characters.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


@lru_cache(maxsize=1)
def _tokenizers(a_path: str, b_path: str) -> tuple:
    """Both tokenizers with the bytes of their tokens."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    a.no_truncation()
    a.no_padding()
    b = SentencePieceProcessor(model_file=b_path)
    b_bytes = [bytes([int(b.id_to_piece(k)[1:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
               for k in range(b.get_piece_size())]
    return a, b, load_pieces(a_path), b_bytes


def _distinct(*parts: np.ndarray) -> np.ndarray:
    """The distinct values of arrays of numbers above -1, in order."""
    values = np.sort(np.concatenate(parts), kind="stable")
    return values[np.diff(values, prepend=-1) > 0]


@dataclass(frozen=True)
class Alignment:
    """The tokens of several texts laid end to end, with the byte after each token.

    ``a_texts`` and ``b_texts`` hold the number of tokens before each text and after the last; ``a_groups`` and
    ``b_groups`` hold the number of tokens up to the end of each group.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_texts: np.ndarray
    b_texts: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray

    def group_texts(self) -> np.ndarray:
        """The number of groups before each text and after the last."""
        return np.searchsorted(self.a_groups, self.a_texts, side="right")

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``a_ids`` and ``b_ids`` of tokens that overlap: one pair per stretch without any token end."""
        ends = _distinct(self.a_ends, self.b_ends)
        return np.searchsorted(self.a_ends, ends), np.searchsorted(self.b_ends, ends)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Numbers of A tokens up to every byte where both tokenizers end a token.

    ``known`` holds 0 and the cuts known beforehand, up to the last token.  Every stretch between two cuts is searched
    from its middle outwards; the first shared end splits it, and both halves are searched alike.  All stretches
    advance together.
    """
    found = [known]
    low, high = known[:-1], known[1:]
    step = np.ones(len(low), np.int64)
    while True:
        left = step <= high - low - (high - low == 1)
        low, high, step = low[left], high[left], step[left]
        if not len(low):
            return _distinct(*found)
        # The middle first, then its neighbours on both sides; the last end of a stretch is a cut already.
        at = (low + high - 2) // 2 + np.where(step % 2 == 0, step // 2, -(step // 2))
        inside = (at >= low) & (at < high - 1)
        end = a_ends[at]
        hit = inside & (b_ends[np.searchsorted(b_ends, end)] == end)
        cut = at[hit] + 1
        found.append(cut)
        low, high, step = (np.concatenate(parts) for parts in (
            (low[~hit], low[hit], cut), (high[~hit], cut, high[hit]),
            (step[~hit] + 1, np.ones(2 * len(cut), np.int64))))


class TokenAligner:
    """Aligns texts; distinct words are encoded once by each tokenizer."""

    def __init__(self, a_path: str, b_path: str):
        self._a, self._b, a_bytes, self._b_bytes = _tokenizers(a_path, b_path)
        self._a_sizes = np.array([len(piece) for piece in a_bytes])
        self._b_sizes = np.array([len(piece) for piece in self._b_bytes])
        # Per word its ids as 32-bit integers, or None where the tokens do not give the word back.
        self._ids: dict[str, tuple[bytes, bytes] | None] = {}
        self._chars = 0

    def align(self, texts: list[str | None]) -> Alignment:
        """The tokens and groups of all texts; null, empty and unfaithfully encoded texts have none."""
        split = [_CUT.split(" " + text) if text else [] for text in texts]
        if self._chars > TABLE_CHARS:
            self._ids.clear()
            self._chars = 0
        self._learn([*set().union(*split).difference(self._ids)])
        a_parts, b_parts = [b""], [b""]
        for words in split:
            ids = [*map(self._ids.__getitem__, words)]
            a, b = zip(*ids) if ids and None not in ids else ((), ())
            a_parts.append(b"".join(a))
            b_parts.append(b"".join(b))
        a_texts, b_texts = (np.cumsum([len(part) // 4 for part in parts]) for parts in (a_parts, b_parts))
        a_ids, b_ids = (np.frombuffer(b"".join(parts), np.int32) for parts in (a_parts, b_parts))
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        a_groups = shared_cuts(a_ends, b_ends, a_texts)[1:]
        b_groups = np.searchsorted(b_ends, a_ends[a_groups - 1]) + 1
        return Alignment(a_ids, b_ids, a_ends, b_ends, a_texts, b_texts, a_groups, b_groups)

    def _learn(self, words: list[str]) -> None:
        # Words that could follow each other in a text are encoded as one, and their ids cut apart again.
        joinable = [word for word in words if not (word[1:2].isspace() or word[-1].isspace() or len(word) == 1)]
        for start in range(0, len(joinable), WORDS_AT_ONCE):
            self._learn_joined(joinable[start:start + WORDS_AT_ONCE])
        for word in words:
            if word not in self._ids:
                self._ids[word] = self._encoded(word)
            self._chars += len(word)

    def _encoded(self, text: str) -> tuple[bytes, bytes] | None:
        """Ids of a text that starts with a space or line break; None when B does not give it back as it was."""
        a = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        # B puts a space before every text: the text's own, or one to drop before a line break.
        b = self._b.encode(text[1:]) if text[0] == " " else self._b.encode(text)[1:]
        if b"".join(map(self._b_bytes.__getitem__, b)) != text.encode():
            return None
        return array("i", a).tobytes(), array("i", b).tobytes()

    def _learn_joined(self, words: list[str]) -> None:
        encoded = self._encoded("".join(words))
        if encoded:
            ends = np.cumsum([len(word.encode()) for word in words])
            parts = []
            for raw, sizes in zip(encoded, (self._a_sizes, self._b_sizes)):
                cuts = 4 * (np.searchsorted(np.cumsum(sizes[np.frombuffer(raw, np.int32)]), ends) + 1)
                parts.append([raw[start:end] for start, end in zip([0, *cuts[:-1].tolist()], cuts.tolist())])
            self._ids.update(zip(words, zip(*parts)))


class GroupWriter:
    """Writes groups as text: ids joined by commas, A and B apart by a bar, groups apart by semicolons."""

    def __init__(self, a_path: str, b_path: str):
        self._digits = [b"%d%c" % (k, end) for end in b",|;" for k in range(max(map(len, _tokenizers(a_path, b_path)[2:])))]

    def write(self, found: Alignment) -> list[bytes]:
        """The groups of each text."""
        size = len(self._digits) // 3
        a, b = found.a_ids.astype(np.int64), found.b_ids.astype(np.int64)
        a[found.a_groups - 1] += size
        b[found.b_groups - 1] += 2 * size
        # A token stands after all tokens of earlier groups, one of B also after those of A in its own group.
        a_counts, b_counts = (np.diff(groups, prepend=0) for groups in (found.a_groups, found.b_groups))
        mixed = np.empty(len(a) + len(b), np.int64)
        mixed[np.arange(len(a)) + np.repeat(found.b_groups - b_counts, a_counts)] = a
        mixed[np.arange(len(b)) + np.repeat(found.a_groups, b_counts)] = b
        bounds = (found.a_texts + found.b_texts).tolist()
        return [b"".join(map(self._digits.__getitem__, mixed[start:end].tolist()))[:-1]
                for start, end in zip(bounds, bounds[1:])]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DOCS_AT_ONCE):
            yield batch.slice(start, DOCS_AT_ONCE)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``groups``: the ids of A and of B between one shared cut and the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(a_path, b_path)
        for part in _parts(batches):
            found = aligner.align(part.column(1).to_pylist())
            sides = [pa.ListArray.from_arrays(np.append(0, groups).astype(np.int32), pa.array(ids))
                     for groups, ids in ((found.a_groups, found.a_ids), (found.b_groups, found.b_ids))]
            groups = pa.StructArray.from_arrays(sides, names=["a", "b"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(found.group_texts().astype(np.int32), groups)],
                names=["key", "groups"])

    key_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        run, f"key {key_type}, groups array<struct<a:array<int>,b:array<int>>>").withColumnRenamed("key", id_col)


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _measured(docs: DataFrame, a_path: str, b_path: str, key_type: str) -> DataFrame:
    """Per row (place, key, text) its figures, its distinct linked pairs and how often each links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, writer = TokenAligner(a_path, b_path), GroupWriter(a_path, b_path)
        for part in _parts(batches):
            found = aligner.align(part.column(2).to_pylist())
            digests = [text and hashlib.sha256(text).hexdigest() for text in writer.write(found)]
            a, b = found.links()
            n_a, n_b, n_groups = map(np.diff, (found.a_texts, found.b_texts, found.group_texts()))
            # Between two ends of either tokenizer lies one link, and shared ends count once.
            n_links = n_a + n_b - n_groups
            keys = np.repeat(np.arange(part.num_rows), n_links) << 2 * ID_BITS | _pair(found.a_ids[a], found.b_ids[b])
            keys, times = np.unique(keys, return_counts=True)
            offsets = np.searchsorted(keys, np.arange(part.num_rows + 1) << 2 * ID_BITS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *map(pa.array, (n_a, n_b, n_groups, n_links)),
                 pa.array([digest or "" for digest in digests], pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys & (1 << 2 * ID_BITS) - 1)),
                 pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
                names=["place", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.mapInArrow(run, f"place long, key {key_type}, {_MEASURES}")


def _pair(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << ID_BITS | b_ids


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair``, ``n`` (texts that link it) and ``best`` (no other pair of its A id has more), from one pair a row."""
    counts = checkpointed(pairs.groupBy("pair").agg(F.count("*").alias("n")))
    a_id = F.shiftright("pair", ID_BITS).alias("a_id")
    # One row per id of A: bounded by its vocabulary.
    highest = F.broadcast(counts.groupBy(a_id).agg(F.max("n").alias("highest")))
    return counts.select("pair", "n", a_id).join(highest, "a_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_statistics(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, how its tokens align, and how common its links are in the whole corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts; ``groups_sha256`` is the digest of the groups as text
    ('' without tokens); ``n_best`` counts the links whose pair is the most frequent of its A id, ties included;
    ``count_sum`` adds up the pair counts of all links.
    """
    key_type = docs.schema[id_col].dataType.simpleString()
    placed = docs.select(F.monotonically_increasing_id().alias("place"), F.col(id_col).alias("key"),
                         F.col(text_col).alias("text"))
    # Stored once, since the texts are counted first and looked up afterwards.
    measured = checkpointed(_measured(placed, a_path, b_path, key_type))
    counts = pair_counts(measured.select(F.explode("pairs").alias("pair")))
    total = measured.agg(F.sum(F.size("pairs"))).first()[0] or 0
    is_frequent = F.col("n") >= F.lit(total * FREQUENT_SHARE)
    links = measured.select("place", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "place", "link.times", F.col("link.pairs").alias("pair"))
    frequent = F.broadcast(counts.where(is_frequent))
    sums = (F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    known = links.join(frequent, "pair").groupBy("place").agg(*sums)
    rest = links.join(frequent, "pair", "left_anti").join(counts.where(~is_frequent), "pair").groupBy("place").agg(*sums)
    found = known.unionAll(rest).groupBy("place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return measured.join(found, "place", "left").select(
        F.col("key").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"))
