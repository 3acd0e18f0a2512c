"""Removal of long passages that occur more than once, by blockwise suffix sorting.

Every string of ``match`` bytes that also starts anywhere else in the corpus is removed, all its occurrences included.
Two equal strings are found where the suffixes that begin with them stand side by side in sorted order:

1. The match starts of every text are cut into pieces that share an anchor, the least-hashed gram of the match.  Equal
   matches have their anchor at the same place, so they meet in the bucket of that anchor.
2. Equal pieces are counted, not compared, and buckets with a single occurrence are done.  Only one copy of every
   other piece is cut from its text and sent to its bucket.
3. A task sorts the suffixes of one block of buckets at a time.  Suffixes at every 32nd byte from the anchor are
   ranked first by doubling.  As equal matches are aligned by their anchor, these places are a difference cover for
   them: whatever tie is left after at most 31 bytes is resolved by the rank of the next cover place.
4. Buckets too large for a task are settled by counting the hashes of their matches, which Spark spreads over tasks.

Defined results: matches never cross documents; a null text is empty; texts shorter than ``match`` bytes stay whole;
equal rows count as two occurrences; an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldscope.llm.window_hash import WindowHashes
from fieldscope.session import checkpointed

MATCH_BYTES = 400
ANCHOR_BYTES = 32
COVER = 32
# Bytes handled at once by a task, unless a single text or bucket is longer.
BLOCK_BYTES = 1 << 21
# Buckets with more different pieces than this are settled by counting.
BUCKET_PIECES = 4000

_PIECE = "row long, at int, starts int, lead int, anchor long, piece long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima over blocks of that width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1:width - 1 + n])


def _pieces(rows: list[int], texts: list[bytes], match: int) -> pa.RecordBatch:
    """The pieces of some texts of at least ``match`` bytes each."""
    lengths = np.array(list(map(len, texts)))
    firsts = np.cumsum(lengths) - lengths
    hashes = WindowHashes(np.frombuffer(b"".join(texts), np.uint8))
    grams = hashes.windows(ANCHOR_BYTES)
    low = np.uint64(0xFFFFFFFF)
    # Among equal hashes the leftmost gram is taken.
    marked = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_min(marked, match - ANCHOR_BYTES + 1) & low).astype(np.int64)
    n_starts = lengths - match + 1
    text_of = np.repeat(np.arange(len(texts)), n_starts)
    starts = np.arange(len(text_of)) + (firsts - np.cumsum(n_starts) + n_starts)[text_of]
    own = anchors[starts]
    cuts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (text_of[1:] != text_of[:-1])))
    counts = np.diff(np.append(cuts, len(starts)))
    begins, own, text_of = starts[cuts], own[cuts], text_of[cuts]
    return pa.RecordBatch.from_arrays([
        pa.array(np.array(rows)[text_of]), pa.array((begins - firsts[text_of]).astype(np.int32)),
        pa.array(counts.astype(np.int32)), pa.array((own - begins).astype(np.int32)),
        pa.array(grams[own].view(np.int64)), pa.array(hashes.of(begins, counts + match - 1).view(np.int64))],
        names=["row", "at", "starts", "lead", "anchor", "piece"])


def _piece_batches(match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts, size = [], [], 0
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (text.as_py() or "").encode()
                if len(raw) < match:
                    continue
                rows.append(row)
                texts.append(raw)
                size += len(raw)
                if size >= BLOCK_BYTES:
                    yield _pieces(rows, texts, match)
                    rows, texts, size = [], [], 0
        if texts:
            yield _pieces(rows, texts, match)
    return run


def _cut_batches(match: int):
    """Cut the wanted pieces out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                raw = text.as_py().encode()
                made = [{**w, "raw": raw[w["at"]:w["at"] + w["starts"] + match - 1]} for w in wanted.as_py()]
                yield pa.RecordBatch.from_pylist(made, pa.schema([
                    ("anchor", pa.int64()), ("piece", pa.int64()), ("at", pa.int32()), ("starts", pa.int32()),
                    ("lead", pa.int32()), ("wide", pa.bool_()), ("raw", pa.binary())])).select(
                    ["anchor", "piece", "starts", "lead", "wide", "raw"])
    return run


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of the keys, and each key's rank (equal keys share one)."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]), dtype=np.uint64)[:len(keys)]
    return order, ranks


def _cover_ranks(text: np.ndarray, match: int) -> np.ndarray:
    """Ranks of the suffixes at every cover place, by at least their first ``match`` bytes."""
    words = text.view(">u8").reshape(-1, COVER // 8).astype(np.uint64)
    ranks = _dense_ranks(words[:, 0])[1]
    for column in range(1, COVER // 8):
        ranks = _dense_ranks(ranks << np.uint64(32) | _dense_ranks(words[:, column])[1])[1]
    reach = 1
    while reach * COVER < match:
        ahead = np.append(ranks[reach:], np.zeros(min(reach, len(ranks)), np.uint64))
        ranks = _dense_ranks(ranks << np.uint64(32) | ahead)[1]
        reach *= 2
    return ranks


def _repeated_starts(raws: list[bytes], starts: np.ndarray, leads: np.ndarray, match: int) -> tuple:
    """Sort the suffixes of one block; return piece numbers and first and last starts of every run of repeats."""
    lengths = np.array(list(map(len, raws)))
    # Pieces are laid out so that every anchor falls on a cover place.
    places, end = np.empty(len(raws), np.int64), 0
    for k, (length, lead) in enumerate(zip(lengths.tolist(), leads.tolist())):
        places[k] = end + -(end + lead) % COVER
        end = places[k] + length
    text = np.zeros(-(-end // COVER) * COVER + 2 * COVER, np.uint8)
    for place, raw in zip(places.tolist(), raws):
        text[place:place + len(raw)] = np.frombuffer(raw, np.uint8)
    is_start, needed = (_covered(len(text), places, starts + more) for more in (0, COVER - 1))
    windows = WindowHashes(text).windows(match)
    repeated = np.zeros(len(text), bool)

    def mark(ordered: np.ndarray) -> None:
        ordered = ordered[is_start[ordered]]
        same = windows[ordered[1:]] == windows[ordered[:-1]]
        repeated[ordered[1:][same]] = repeated[ordered[:-1][same]] = True

    ranks = _cover_ranks(text, match)
    mark(np.argsort(ranks) * COVER)
    # One class of suffixes after another, each sorted by its first byte and the rank of the suffix behind it.
    for before in range(1, COVER):
        members = np.arange(COVER - before, len(text), COVER)
        chosen = np.flatnonzero(needed[members])
        own = members[chosen]
        # The class before the cover place k + 1 is numbered k, and its successor's rank stands at k + 1.
        behind = ranks[chosen + 1] if before == 1 else ranks[chosen]
        order, new = _dense_ranks(text[own].astype(np.uint64) << np.uint64(32) | behind)
        ranks = np.zeros(len(members), np.uint64)
        ranks[chosen] = new
        mark(own[order])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2] - 1
    piece = np.searchsorted(places, first, "right") - 1
    return piece, first - places[piece], last - places[piece]


def _covered(n: int, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, places, 1)
    np.add.at(steps, np.minimum(places + lengths, n), -1)
    return np.cumsum(steps[:-1]) > 0


_RUN = "anchor long, piece long, first int, last int"


def _sort_batches(match: int):
    """Sort whole buckets, which arrive one after another, in blocks of bounded size."""
    def flush(block: list[dict]) -> pa.RecordBatch:
        piece, first, last = _repeated_starts(
            [p["raw"] for p in block], np.array([p["starts"] for p in block]), np.array([p["lead"] for p in block]), match)
        return pa.RecordBatch.from_arrays([
            *(pa.array(np.array([p[c] for p in block])[piece]) for c in ("anchor", "piece")),
            *(pa.array(x.astype(np.int32)) for x in (first, last))], names=["anchor", "piece", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for piece in (row for batch in batches for row in batch.to_pylist()):
            if size >= BLOCK_BYTES and piece["anchor"] != block[-1]["anchor"]:
                yield flush(block)
                block, size = [], 0
            block.append(piece)
            size += len(piece["raw"])
        if block:
            yield flush(block)
    return run


def _window_batches(match: int):
    """Every match of a piece by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (row for batch in batches for row in batch.to_pylist()):
            windows = WindowHashes(np.frombuffer(piece["raw"], np.uint8)).windows(match)
            n = len(windows)
            yield pa.RecordBatch.from_arrays([
                *(pa.array(np.full(n, piece[c])) for c in ("anchor", "piece")),
                pa.array(np.arange(n, dtype=np.int32)), pa.array(windows.view(np.int64))],
                names=["anchor", "piece", "first", "window"])
    return run


def repeated_spans(texts: DataFrame, match: int = MATCH_BYTES, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Where texts (row, text) hold repeated matches: ``row`` and ``spans``, byte ranges that may overlap."""
    pieces = texts.mapInArrow(_piece_batches(match), _PIECE)
    bucket = Window.partitionBy("anchor")
    # Used by all steps below; pieces without a second occurrence of their anchor are gone.
    live = checkpointed(pieces.groupBy("anchor", "piece", "starts", "lead").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("copy")).withColumns({
            "kinds": F.count("*").over(bucket), "total": F.sum("n").over(bucket)}).where("total > 1"))
    wanted = live.where("kinds > 1").groupBy(F.col("copy.row").alias("row")).agg(F.collect_list(F.struct(
        "anchor", "piece", "copy.at", "starts", "lead", (F.col("kinds") > bucket_pieces).alias("wide"))).alias("wanted"))
    cut = texts.join(wanted, "row").select("text", "wanted").mapInArrow(
        _cut_batches(match), "anchor long, piece long, starts int, lead int, wide boolean, raw binary")
    sorted_runs = cut.where("NOT wide").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_batches(match), _RUN)
    whole = live.where("n > 1").select("anchor", "piece", F.lit(0).alias("first"), (F.col("starts") - 1).alias("last"))
    runs = sorted_runs.unionAll(whole)
    if not live.where(F.col("kinds") > bucket_pieces).isEmpty():
        windows = cut.where("wide").mapInArrow(
            _window_batches(match), "anchor long, piece long, first int, window long")
        twice = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
        runs = runs.unionAll(windows.join(twice, ["anchor", "window"]).select(
            "anchor", "piece", "first", F.col("first").alias("last")))
    spans = runs.groupBy("anchor", "piece").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return pieces.select("row", "at", "anchor", "piece").join(spans, ["anchor", "piece"]).select(
        "row", F.explode("runs").alias("run"), "at").groupBy("row").agg(F.collect_list(F.struct(
            (F.col("at") + F.col("run.first")).alias("start"),
            (F.col("at") + F.col("run.last") + match).alias("end"))).alias("spans"))


def _remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_without(text.as_py(), spans.as_py()) for text, spans in zip(batch.column(1), batch.column(2))]
        n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)),
             pa.array(kept, pa.binary())], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def _without(text: str | None, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    raw = (text or "").encode()
    kept, end, n_spans = [], 0, 0
    for span in sorted(spans or (), key=lambda s: s["start"]):
        if span["start"] > end or not n_spans:
            n_spans += 1
            kept.append(raw[end:span["start"]])
        end = max(end, span["end"])
    kept.append(raw[end:])
    left = b"".join(kept)
    return len(raw), len(raw) - len(left), n_spans, left


def remove_repeated_passages(docs: DataFrame, match: int = MATCH_BYTES, bucket_pieces: int = BUCKET_PIECES,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs removed) and the ``kept`` bytes."""
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).withColumn(
        "row", F.xxhash64("doc", "text"))
    spans = repeated_spans(keyed.select("row", "text"), match, bucket_pieces)
    return keyed.join(spans, "row", "left").select("doc", "text", "spans").mapInArrow(
        _remove_batches, f"doc {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("doc", id_col)
