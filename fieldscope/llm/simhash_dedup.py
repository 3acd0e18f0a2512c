"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.components import connected_components
from fieldscope.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

_LOW_BITS = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of the 64-bit hashes."""
    counts = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 255 * 256):
        part = hashes[start:start + 255 * 256]
        rows = np.arange(0, len(part), 255)
        for bit in range(8):
            # Eight byte-wide counters are added at once; 255 additions cannot overflow them.
            sums = np.add.reduceat(part >> np.uint64(bit) & _LOW_BITS, rows)
            counts[:, bit] += sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprint(text: str | None, shingle_words: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words)) - 1
    pairs = zip(starts[:len(words) - width].tolist(), ends[width:].tolist())
    return _majority(np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], np.uint64))


def _fingerprint_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))],
                                             names=["doc", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row its id (``doc``) and the 64-bit SimHash of its word shingles, as a signed long."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprint_batches(shingle_words), f"doc {kind}, fingerprint long")


def _segments(max_bits: int, n_segments: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) per segment: fingerprints within ``max_bits`` agree up to the radius in one of them.

    With max_bits = n * a + b, either one of the first b + 1 segments differs in at most a bits, or one of the
    others in at most a - 1.
    """
    a, b = divmod(max_bits, n_segments)
    edges = [64 * k // n_segments for k in range(n_segments + 1)]
    radii = [a if k <= b else a - 1 for k in range(n_segments)]
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii) if r >= 0]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    masks = {0}
    for _ in range(radius):
        masks |= {mask | 1 << bit for mask in masks for bit in range(width)}
    return sorted(masks)


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, n_segments: int = 3) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints that differ in at most ``max_bits`` bits, by multi-index hashing.

    Each segment has a table from its value to the fingerprints that hold it.  A fingerprint looks up every value
    in a small Hamming ball around its own, and the matches are verified over all 64 bits.  A pair can be found in
    more than one table and is then listed more than once.
    """
    def keyed(entries: list[int], segment: int, lo: int, width: int):
        value = F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << width) - 1)
        keys = F.transform(F.array(*map(F.lit, entries)), lambda mask: value.bitwiseXOR(mask.cast("long")))
        return distinct.select("fingerprint", F.lit(segment).alias("segment"), F.explode(keys).alias("value"))

    segments = _segments(max_bits, n_segments)
    tables = _union([keyed([0], k, lo, width) for k, (lo, width, _) in enumerate(segments)])
    probes = _union([keyed(_ball(width, r), k, lo, width) for k, (lo, width, r) in enumerate(segments)])
    a, b = F.col("p.fingerprint"), F.col("t.fingerprint")
    return probes.alias("p").join(
        tables.alias("t"),
        (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value"))
        & (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)).select(a.alias("a"), b.alias("b"))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionAll(frame)
    return whole


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Fingerprints link when they differ in at most ``max_bits`` bits.  Defined results: texts without a word (null,
    empty, blank) have fingerprint 0 and link like any other; equal rows are in one group; a group whose ids are
    all null has a null ``component_id``; an empty table gives no rows.  Other columns are ignored.
    """
    # The fingerprints are read several times below, so they are stored once.
    rows = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = linked.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("doc").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows with the same id stay or go together; a null id counts as one.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    chosen = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.struct(id_col).alias("_own")).distinct()
    return docs.withColumn("_own", F.struct(id_col)).join(chosen, "_own", "left_semi").select(*docs.columns)
